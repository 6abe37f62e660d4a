"""Payload decoding and byte-level payload checks, as JVM-side column expressions.

Every function here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation with no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.util import as_column

# Character sets an archive can decode, by canonical (upper-case) name.
SUPPORTED_CHARSETS = ("UTF-8", "ISO-8859-1", "US-ASCII")

REPLACEMENT_CHAR = "�"

# UTF-8 byte-order mark.
BOM_BYTES = b"\xef\xbb\xbf"


def decode_utf8(value: Column | str) -> Column:
    """Decode binary UTF-8, replacing each maximal ill-formed subsequence by U+FFFD.

    Nothing else changes: byte-order marks, CR, LF and white space are kept.
    A null payload stays null.
    """
    return F.make_valid_utf8(as_column(value).cast("string"))


def decode_latin1(value: Column | str) -> Column:
    """Decode ISO-8859-1: each byte becomes the code point of equal value."""
    return F.decode(as_column(value), "ISO-8859-1")


def decode_ascii(value: Column | str) -> Column:
    """Decode US-ASCII: bytes below 0x80 map to themselves, all others to U+FFFD."""
    return F.regexp_replace(decode_latin1(value), "[^\\x{00}-\\x{7F}]", REPLACEMENT_CHAR)


def canonical_charset(charset: Column | str) -> Column:
    """Upper-case a declared charset name; unknown or missing names fall back to UTF-8."""
    upper = F.upper(as_column(charset))
    return F.when(upper.isin(*SUPPORTED_CHARSETS), upper).otherwise(F.lit("UTF-8"))


def decode_payload(value: Column | str, charset: Column | str = "UTF-8") -> Column:
    """Decode a payload with a per-row (or fixed) canonical charset name."""
    value = as_column(value)
    if isinstance(charset, str) and charset.upper() in SUPPORTED_CHARSETS:
        name = charset.upper()
        if name == "ISO-8859-1":
            return decode_latin1(value)
        if name == "US-ASCII":
            return decode_ascii(value)
        return decode_utf8(value)
    cs = canonical_charset(charset)
    return (
        F.when(cs == "ISO-8859-1", decode_latin1(value))
        .when(cs == "US-ASCII", decode_ascii(value))
        .otherwise(decode_utf8(value))
    )


def is_well_formed_utf8(value: Column | str) -> Column:
    """True when binary ``value`` is well-formed UTF-8 (null stays null)."""
    return F.is_valid_utf8(as_column(value).cast("string"))


def contains_byte(value: Column | str, byte: int) -> Column:
    """True when binary ``value`` holds the given byte anywhere."""
    return F.expr(f"contains({_sql(value)}, X'{byte:02X}')")


def starts_with_bom(value: Column | str) -> Column:
    """True when binary ``value`` starts with the UTF-8 byte-order mark."""
    return F.expr(f"startswith({_sql(value)}, X'EFBBBF')")


def count_char(text: Column | str, char: str) -> Column:
    """Number of occurrences of one character in a string."""
    text = as_column(text)
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def utf8_bytes(text: Column | str) -> Column:
    """Byte length of a string in UTF-8."""
    return F.octet_length(as_column(text))


def _sql(value: Column | str) -> str:
    if isinstance(value, str):
        return f"`{value}`"
    raise TypeError("byte checks take a column name")
