"""Text preparation for LLM training: filtering, deduplication, pseudonymization, formatting and mixing.

``jobs`` contains the runnable jobs, and each operator has its own module. Operators read the columns
``doc_id`` (an integer) and ``text``, and follow these conventions:

- A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- ``doc_id`` may be null or duplicated. When order matters, rows are sorted by ``doc_id`` with nulls last,
  and ties are broken by a hash of the text.
- Other columns never affect the result. Operators that add columns to their input pass the others
  through, except that an output column overwrites an input column of the same name.
- Texts are never truncated, regardless of length, and empty input produces empty output.
"""
