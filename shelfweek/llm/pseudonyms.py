"""Format-preserving pseudonymization of PII using only native Spark expressions.

Each value is validated and then permuted within its format using a secret key, so card numbers and
dates remain valid. The mapping is deterministic across documents and runs, and needs no lookup table
or shuffle.
"""

import hashlib
from calendar import monthrange
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    date_format,
    floor,
    format_string,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_to_timestamp,
    when,
    year,
    zip_with,
)

from shelfweek.llm import feistel
from shelfweek.llm.expressions import bind, with_struct_fields

# The years 1900 to 2099 span 73,049 = 17 * 4,297 days, so a date is encoded as two mixed-radix digits.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
# Dates in a non-leap year whose day cannot be mistaken for a month. There are 49 = 7 * 7 leap years from 1904 to 2096.
LATE_DAYS = [
    f"{month:02d}-{day}"
    for month in range(1, 13)
    for day in range(13, monthrange(1900, month)[1] + 1)
]
YEARS, FIRST_LEAP_YEAR, LEAP_RADIX = 200, 1904, 7


@dataclass(frozen=True)
class Cipher:
    """A Feistel cipher with a fixed key and direction (forward or inverse)."""

    key: Column
    inverse: bool

    def numbers(self, values: Column, radices: Column) -> Column:
        """Permute an array of numbers, each below its radix."""
        return feistel.permute(values, radices, self.key, self.inverse)

    def text(self, value: Column, alphabets: Sequence[str] = feistel.DIGITS) -> Column:
        """Permute the characters of a string within their alphabets."""
        return feistel.permute_text(value, alphabets, self.key, self.inverse)


@dataclass(frozen=True)
class Format:
    """A text format for one type of PII. ``replace`` returns the pseudonym for a match, or null if it is invalid.

    ``first`` is a regex for the first character of a match. Consecutive formats with the same one share a lookahead.
    """

    kind: str
    pattern: str
    replace: Callable[[Column, Cipher], Column]
    first: str = "."


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    tld = substring_index(value, ".", -1)
    return concat(
        cipher.text(F.left(value, length(value) - length(tld)), feistel.ALPHANUMERIC),
        tld,
    )


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    digits = _extract_digits(value)
    body = F.left(digits, length(digits) - 1)
    new_body = concat(F.left(body, lit(1)), cipher.text(substr(body, lit(2))))
    return when(
        _with_luhn_digit(body) == digits,
        _replace_digits(value, bind(new_body, _with_luhn_digit)),
    )


def _with_luhn_digit(body: Column) -> Column:
    digits = reverse(split(body, "")).cast("array<int>")
    weighted = transform(
        digits,
        lambda digit, i: when((i % 2 == 0) & (digit < 9), 2 * digit % 9).otherwise(
            digit
        ),
    )
    return concat(
        body,
        pmod(aggregate(weighted, lit(0), lambda acc, digit: acc - digit), 10).cast(
            "string"
        ),
    )


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    compact = F.replace(value, lit(" "))
    add_prefix = partial(_with_iban_prefix, F.left(compact, lit(2)))
    account = substr(compact, lit(5))
    new_iban = bind(cipher.text(account, feistel.ALPHANUMERIC), add_prefix)
    formatted = regexp_replace(
        new_iban, lit("(.{4})(?=.)"), when(value.contains(" "), "$1 ").otherwise("$1")
    )
    return when(add_prefix(account) == compact, formatted)


def _with_iban_prefix(country: Column, account: Column) -> Column:
    values = transform(
        split(concat(account, country, lit("00")), ""),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    remainder = aggregate(
        values,
        lit(0),
        lambda acc, value: (acc * when(value < 10, 10).otherwise(100) + value) % 97,
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 001-899 (except 666), group 01-99 and serial 0001-9999."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(ssn: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            ssn[0] + 1 + (ssn[0] >= 665).cast("int"),
            ssn[1] + 1,
            ssn[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, bind(cipher.numbers(symbols, lit([898, 99, 9999])), format_ssn)
    )


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.").cast("array<int>")
    offsets = transform(
        octets, lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    permuted = cipher.numbers(
        zip_with(octets, offsets, lambda octet, offset: octet - offset), radices
    )
    formatted = concat_ws(
        ".",
        zip_with(
            permuted, offsets, lambda octet, offset: (octet + offset).cast("string")
        ),
    )
    return when((array_max(octets) <= 255) & ~value.rlike(r"\b0\d"), formatted)


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a phone number, preserving the country code so the number maps the same with or without it."""
    digits = _extract_digits(value)
    country = regexp_extract(value, r"^\+(\d{1,3}(?=\D)|\d)", 1)
    new_digits = concat(country, cipher.text(substr(digits, length(country) + 1)))
    return when(length(digits).between(8, 15), _replace_digits(value, new_digits))


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a date, preserving the time component of a timestamp."""
    n_blocks, block_days = DAY_RADICES
    fmt = coalesce(
        *[
            when(value.rlike(f"^{pattern}$"), fmt)
            for fmt, pattern in _DATE_LAYOUTS.items()
        ]
    )
    offset = date_diff(
        _parse_date(regexp_replace(value, _HOUR, ""), fmt), lit(FIRST_DAY)
    )
    permuted = cipher.numbers(
        array(floor(offset / block_days), offset % block_days), lit(list(DAY_RADICES))
    )
    new_date = date_add(
        lit(FIRST_DAY),
        bind(permuted, lambda pair: pair[0] * block_days + pair[1]).cast("int"),
    )
    formatted = concat(_format_date(new_date, fmt), regexp_extract(value, _HOUR, 0))
    return when(offset.between(0, n_blocks * block_days - 1), formatted)


def _pseudonymize_day_first_date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a day-first date, keeping the day above 12 so the result is not parsed as month-first."""
    fmt = when(length(value) == len("dd/MM/yyyy"), "dd/MM/yyyy").otherwise("dd/M/yyyy")
    parsed_date = _parse_date(value, fmt)
    month_days = split(lit(" ".join(LATE_DAYS)), " ")
    day_index = array_position(month_days, date_format(parsed_date, "MM-dd")) - 1
    permuted = cipher.numbers(
        array(year(parsed_date) - FIRST_DAY.year, day_index),
        lit([YEARS, len(LATE_DAYS)]),
    )
    new_date = bind(
        permuted,
        lambda pair: concat_ws(
            "-", pair[0] + FIRST_DAY.year, month_days[pair[1].cast("int")]
        ),
    )
    return when(day_index >= 0, _format_date(new_date.cast("date"), fmt))


def _parse_date(value: Column, fmt: Column) -> Column:
    return try_to_timestamp(value, fmt).cast("date")


def _format_date(date_col: Column, fmt: Column) -> Column:
    return call_function("date_format", date_col, fmt)


def _pseudonymize_leap_day(value: Column, cipher: Cipher) -> Column:
    """Map a slash-separated 29 February date to another leap year."""
    offset = F.right(value, lit(4)).cast("int") - FIRST_LEAP_YEAR
    index = floor(offset / 4)
    permuted = cipher.numbers(
        array(floor(index / LEAP_RADIX), index % LEAP_RADIX), lit([LEAP_RADIX] * 2)
    )
    new_year = bind(
        permuted, lambda pair: FIRST_LEAP_YEAR + 4 * (pair[0] * LEAP_RADIX + pair[1])
    )
    return when(
        (offset >= 0) & (offset % 4 == 0),
        concat_ws("/", substring_index(value, "/", 2), new_year),
    )


def _pseudonymize_credential(value: Column, cipher: Cipher) -> Column:
    prefix = regexp_extract(value, f"^(?:{_KEY_PREFIX}|{_SECRET_LABEL})", 0)
    return concat(
        prefix, cipher.text(substr(value, length(prefix) + 1), feistel.HEX_PRESERVING)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value`` with ``digits``, preserving all other characters."""
    return _interleave(split(value, r"\d"), split(digits, ""))


def _interleave(outer: Column, inner: Column) -> Column:
    return array_join(
        zip_with(outer, inner, lambda left, right: concat_ws("", left, right)), ""
    )


_KEY_PREFIX = r"A[KS]IA|gh[opsu]_"
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)\d\d"
_ANY_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_ANY_MONTH = r"(?:0?[1-9]|1[0-2])"
_LATE_DAY = r"(?:1[3-9]|2\d|3[01])"
_MONTH_NAME = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_HOUR, _NUMERIC = r"T\d\d", r"[\d+(]"

# Order matters: a date is parsed and formatted with the first layout that matches.
_DATE_LAYOUTS = {
    "yyyy-MM-dd": rf"{_YEAR}-{_MONTH}-{_DAY}(?:{_HOUR})?",
    "yyyy/MM/dd": rf"{_YEAR}/{_MONTH}/{_DAY}",
    "dd.MM.yyyy": rf"{_DAY}\.{_MONTH}\.{_YEAR}",
    "dd-MM-yyyy": rf"{_DAY}-{_MONTH}-{_YEAR}",
    "MM/dd/yyyy": rf"{_MONTH}/{_DAY}/{_YEAR}",
    "d.M.yyyy": rf"{_ANY_DAY}\.{_ANY_MONTH}\.{_YEAR}",
    "M/d/yyyy": rf"{_ANY_MONTH}/{_ANY_DAY}/{_YEAR}",
    "d MMMM yyyy": rf"{_ANY_DAY} {_MONTH_NAME} {_YEAR}",
    "MMMM d, yyyy": rf"{_MONTH_NAME} {_ANY_DAY}, {_YEAR}",
}

# If several formats match, the first that passes validation is used. Every quantifier that can fail is
# bounded, so matching takes linear time on any input.
FORMATS = (
    Format(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    Format(
        "credential",
        rf"(?:{_KEY_PREFIX})[A-Za-z0-9]{{16,255}}+",
        _pseudonymize_credential,
        "[Ag]",
    ),
    Format(
        "credential",
        rf"{_SECRET_LABEL}(?=[A-Za-z_+/-]{{0,64}}+\d)[\w+/-]{{8,4096}}+",
        _pseudonymize_credential,
        "[APSTapst]",
    ),
    Format(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
        "[A-Z]",
    ),
    Format(
        "card",
        r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
        _NUMERIC,
    ),
    Format("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn, _NUMERIC),
    Format(
        "ip",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _pseudonymize_ip_address,
        _NUMERIC,
    ),
    Format(
        "date",
        f"(?:{'|'.join(_DATE_LAYOUTS.values())})",
        _pseudonymize_date,
        r"[\dA-Z]",
    ),
    Format(
        "date",
        rf"{_LATE_DAY}/{_ANY_MONTH}/{_YEAR}",
        _pseudonymize_day_first_date,
        _NUMERIC,
    ),
    Format("date", rf"29/0?2/{_YEAR}", _pseudonymize_leap_day, _NUMERIC),
    Format(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        _pseudonymize_phone,
        _NUMERIC,
    ),
    Format(
        "phone",
        r"\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d",
        _pseudonymize_phone,
        _NUMERIC,
    ),
)


def pseudonymize(
    docs: DataFrame,
    secret: str,
    formats: Sequence[Format] = FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymize PII and credentials in ``text`` and add ``n_replaced``. Set ``inverse`` to restore the originals.

    Values that fail validation, such as a card number with a wrong check digit or 30 February, are not treated
    as PII and are left unchanged. Pseudonyms are consistent across separators for card and phone numbers, across
    letter case for email addresses, and across formats for dates. Anyone who has the secret, or can read the
    query plan, can reverse the pseudonymization.

    Slash-separated dates are parsed as month-first where possible. Day-first dates such as 25/12/2020 map to other
    day-first dates and are only consistent across slash-separated formats. Reversing restores every date, but may
    add or drop a leading zero if the date is unpadded or uses a month name.

    Null and empty texts are returned unchanged with a count of 0. Each row is processed independently.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    alternatives = "|".join(
        f"(?={first_char})(?:{'|'.join(fmt.pattern for fmt in group)})"
        for first_char, group in groupby(formats, attrgetter("first"))
    )
    pii_pattern = rf"(?<![\p{{L}}\p{{N}}])(?:{alternatives})(?![\p{{L}}\p{{N}}])"
    text = col("text")

    def pseudonymize_match(value: Column) -> Column:
        candidates = []
        for fmt in formats:
            cipher = Cipher(
                lit(hashlib.sha256(f"{fmt.kind}:{secret}".encode()).hexdigest()),
                inverse,
            )
            candidates.append(
                when(value.rlike(f"^{fmt.pattern}$"), fmt.replace(value, cipher))
            )
        return coalesce(*candidates)

    def replace_matches(matches: Column) -> Column:
        def build_result(pseudonyms: Column) -> Column:
            replacements = zip_with(
                pseudonyms, matches, lambda new, old: coalesce(new, old)
            )
            count = coalesce(array_size(array_compact(pseudonyms)), lit(0)).cast("long")
            new_text = when(
                count > 0, _interleave(split(text, pii_pattern), replacements)
            ).otherwise(text)
            return struct(new_text.alias("text"), count.alias("n_replaced"))

        return bind(transform(matches, pseudonymize_match), build_result)

    return with_struct_fields(
        docs, bind(regexp_extract_all(text, lit(pii_pattern), 0), replace_matches)
    )
