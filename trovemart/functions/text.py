"""Text cleaning, and conversions between strings, numbers and binary ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_HEX_ID = r"\A0x[0-9A-Fa-f]{32}\z"
_BASE64_ID = r"\A[A-Za-z0-9+/]{22}==\z"
_WHITE_SPACE = " \t\r\n"


def text_length(text: Column) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def trim_white_space(text: Column) -> Column:
    """Remove spaces, tabs and line breaks from both ends."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def without_byte_order_mark(text: Column) -> Column:
    """Remove the byte-order mark (BOM) that some editors put at the start of a file."""
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def clean_name(name: Column) -> Column:
    """Remove angle brackets, keeping the text between them."""
    return F.translate(name, "<>", "")


def escape_quotes(text: Column) -> Column:
    """Escape single quotes by doubling them, for use in a SQL string literal."""
    return F.replace(text, F.lit("'"), F.lit("''"))


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation; null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def id_from_hex(text: Column) -> Column:
    """Decode a 16-byte id from ``0x`` followed by 32 hex digits; null if invalid."""
    return F.when(text.rlike(_HEX_ID), F.unhex(F.substring(text, 3, 32)))


def id_from_base64(text: Column) -> Column:
    """Decode a 16-byte id from padded base64; null if invalid."""
    return F.when(text.rlike(_BASE64_ID), F.try_to_binary(text, F.lit("base64")))


def id_to_hex(binary: Column) -> Column:
    """Encode a binary id as upper-case hex with a ``0x`` prefix."""
    return F.concat(F.lit("0x"), F.hex(binary))


def hex_encode_ids(df: DataFrame) -> DataFrame:
    """Encode every binary column as upper-case hex."""
    return df.withColumns(
        {name: F.hex(name) for name, dtype in df.dtypes if dtype == "binary"}
    )
