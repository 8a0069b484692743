"""Keyed, format-preserving permutations of symbol arrays and strings, using only native Spark expressions."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat_ws,
    conv,
    length,
    lit,
    pmod,
    position,
    sha2,
    size,
    split,
    substr,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from shelfweek.llm.expressions import bind

ROUNDS = 10

DIGITS = (string.digits,)
# Each character is replaced by one from the same alphabet. The last alphabet holds the Latin-1 accented letters.
ALPHANUMERIC = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")
HEX_PRESERVING = (string.digits, string.ascii_lowercase[:6], string.ascii_lowercase[6:])


def permute(
    symbols: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to a mixed-radix array, in which each symbol is less than its radix.

    Uses an alternating Feistel network whose halves are the even and odd indices. Each round adds an offset
    to every symbol in one half, modulo its radix. Offsets are derived with SHA-256 from the key and the other half.
    """

    def apply_network(moduli: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            def shift_symbol(symbol: Column, i: Column, seed: Column) -> Column:
                offset = conv(
                    substring(sha2(concat_ws(":", seed, i), 256), 1, 12), 16, 10
                ).cast("long")
                shifted = pmod(
                    symbol - offset if inverse else symbol + offset, moduli[i]
                )
                return when(i % 2 == round_index % 2, shifted).otherwise(symbol)

            other_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)
            seed = sha2(
                concat_ws(
                    ":", key, round_index, size(state), other_half.cast("array<string>")
                ),
                256,
            )
            return bind(
                seed,
                lambda bound: transform(
                    state, lambda symbol, i: shift_symbol(symbol, i, bound)
                ),
            )

        round_indices = lit(sorted(range(ROUNDS), reverse=inverse))
        return aggregate(round_indices, symbols.cast("array<long>"), apply_round)

    return bind(radices, apply_network)


def permute_text(
    text: Column, alphabets: Sequence[str], key: Column, inverse: bool = False
) -> Column:
    """Permute a string, preserving each character's alphabet and case. Characters outside ``alphabets`` are unchanged.

    Inputs that differ only in case produce outputs that differ only in case.
    """
    charset = "".join(alphabets)

    def get_alphabet(char: Column) -> Column:
        return coalesce(
            *[when(lit(alphabet).contains(char), alphabet) for alphabet in alphabets],
            char
        )

    def permute_chars(lowered: Column) -> Column:
        symbols = transform(
            lowered, lambda char: position(char, get_alphabet(char)) - 1
        )
        radices = transform(lowered, lambda char: length(get_alphabet(char)))
        permuted = permute(symbols, radices, key, inverse)
        return zip_with(
            lowered,
            permuted,
            lambda char, symbol: substr(get_alphabet(char), symbol + 1, lit(1)),
        )

    def restore_case(old: Column, new: Column) -> Column:
        return when(lit(charset).contains(old), new).otherwise(
            translate(new, charset, charset.upper())
        )

    permuted_chars = bind(
        split(translate(text, charset.upper(), charset), ""), permute_chars
    )
    return array_join(zip_with(split(text, ""), permuted_chars, restore_case), "")
