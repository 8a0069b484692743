import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfweek.llm.arrays import HashIndex, find_duplicates
from shelfweek.llm.words import Words, compute_slices, window_hashes
from tests.llm.corpora import split_words

TEXTS = st.lists(st.none() | st.text("ab \n\t\x00é😀\xa0", max_size=60), max_size=6)


@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_ngrams_match(texts, width):
    words = Words.verbatim(pa.array(texts, pa.string()))
    hashes = window_hashes(words.hashes(), words.windows(width)[0], width).tolist()
    ngrams = [
        tuple(tokens[i : i + width])
        for tokens in map(split_words, texts)
        for i in range(len(tokens) - width + 1)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_long_word_hash_depends_on_chunk_order():
    chunks = ["a" * 8, "b" * 8, "c" * 8]
    text = " ".join(
        "".join(chunks[i] for i in order) for order in ((0, 1, 2), (0, 2, 1), (1, 0, 2))
    )
    assert len(set(Words.verbatim(pa.array([text])).hashes())) == 3


def test_folded_words_ignore_case_and_punctuation():
    left, right = (
        Words.folded(pa.array([text])).hashes()
        for text in ("«Große» Straße, ÉTÉ!!", "grosse\nSTRASSE—été")
    )
    assert left.tolist() == right.tolist()


def test_slices_cover_all_texts_and_stay_near_size_limit():
    slices = compute_slices(pa.array(["x" * 744] * 10 + [None]), limit=3000)
    assert [(text_slice.start, text_slice.stop) for text_slice in slices] == [
        (0, 3),
        (3, 6),
        (6, 9),
        (9, 11),
    ]


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 300)))
def test_find_duplicates_and_hash_index_match_brute_force(values, queries):
    hashes = np.array(values, np.uint64)
    is_duplicate, is_representative = find_duplicates(hashes)
    assert is_duplicate.tolist() == [values.count(value) > 1 for value in values]
    assert sorted(hashes[is_representative]) == sorted(set(values))
    matched_indices, _ = HashIndex(hashes).find(np.array(queries, np.uint64))
    assert matched_indices.tolist() == [
        i for i, query in enumerate(queries) if query in values
    ]
