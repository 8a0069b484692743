"""String expressions for store names and postal codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    concat,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    translate,
    trim,
    when,
    zip_with,
)

UNKNOWN_POSTAL_CODE = "00000"


def store_display_name(sub_chain_name: Column, store_code: Column) -> Column:
    """Return the display name used to register a store, such as ``NORTE (0042)``."""
    return concat(sub_chain_name, lit(" ("), store_code, lit(")"))


def restore_postal_code(text: Column) -> Column:
    """Restore the placeholder postal code after a spreadsheet converted it to ``0``. Other values are not padded."""
    return when(trim(text).rlike(r"\A0+(\.0)?\z"), UNKNOWN_POSTAL_CODE).otherwise(text)


def normalize_name(name: Column) -> Column:
    """Normalize a name for matching: lowercase, strip accents, trim and collapse repeated spaces."""
    unaccented = translate(lower(name), "áéíóúüñ", "aeiouun")
    return regexp_replace(trim(unaccented), " {2,}", " ")


def common_affix_lengths(text: Column) -> Column:
    """Return a group's common prefix length (``start``) and combined common prefix and suffix length (``both``)."""

    def common_prefix_length(column: Column) -> Column:
        min_chars = split(F.min(column), "")
        max_chars = split(F.max(column), "")
        matches = zip_with(
            min_chars, max_chars, lambda left, right: left.eqNullSafe(right)
        )
        return array_position(array_append(matches, False), False) - 1

    prefix_len = common_prefix_length(text)
    suffix_len = common_prefix_length(reverse(text))
    return struct(
        prefix_len.alias("start"),
        least(prefix_len + suffix_len, F.min(length(text))).alias("both"),
    )


def strip_common_affixes(text: Column, affix_lengths: Column) -> Column:
    """Strip the prefix and suffix given by ``common_affix_lengths``. Edit distances within the group are unchanged."""
    return substr(
        text, affix_lengths["start"] + 1, length(text) - affix_lengths["both"]
    )
