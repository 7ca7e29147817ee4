"""Parse CSV text stored in a string column.

Spark's CSV reader applies one header to all files, converts empty fields to nulls and hides each record's field
count. The load jobs need per-file headers, empty strings and field counts, so they use these expressions instead.

Fields are comma-delimited. A field that starts with a double quote runs to the closing quote, or to the end of
the input if there is none, and quotes inside it are escaped by doubling. All other quotes and all backslashes are
literal. All regex quantifiers are possessive, so matching runs in linear time without growing the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED_PART = rf'(?:"{_INSIDE_QUOTES}"?+)?+'
_FIELD_IN_RECORD = rf",({_QUOTED_PART}[^,]*+)"
_FIELD_IN_FILE = rf"{_QUOTED_PART}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_IN_FILE = rf"({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\r?\n|\z)"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*+)'
_UNTERMINATED_RECORD = (
    rf'\A(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'
)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a record's first line ends in an unterminated quoted field, indicating a multiline record."""
    return line.rlike(_UNTERMINATED_RECORD)


def split_csv_records(file_text: Column) -> Column:
    """Split a file into records on unquoted LF or CRLF, skipping empty lines."""
    return F.array_remove(F.regexp_extract_all(file_text, F.lit(_RECORD_IN_FILE)), "")


def split_csv_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_IN_RECORD)
    )
    return F.when(F.contains(record, F.lit('"')), regex_fields).otherwise(
        F.split(record, ",")
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a raw CSV field."""
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(
        F.startswith(field, F.lit('"')), F.concat(unescaped, suffix)
    ).otherwise(field)
