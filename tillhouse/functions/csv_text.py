"""Column expressions for splitting CSV text (RFC 4180) into records and fields.

A quote opens a quoted field only at the start of the field, and a backslash is not an escape character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching takes linear time and constant stack for any field length.
_QUOTED_TEXT = r'"(?:[^"]++|"")*+"'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f"(?:{_QUOTED_TEXT})?+{_UNQUOTED_TEXT}"
_CLOSED_FIELD = f'(?:{_QUOTED_TEXT}|(?!")){_UNQUOTED_TEXT}'

_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"
_NEXT_FIELD = rf"\G({_FIELD}),"
_FIRST_CLOSED_RECORD = rf"\A({_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\r?\n)"
_UNCLOSED_QUOTE = rf'\A(?:{_CLOSED_FIELD}(?:,|\r?\n))*+"'


def strip_bom(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\A\x{FEFF}", "")


def split_records(text: Column | str) -> Column:
    """Split CSV text into records without line terminators, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_NEXT_RECORD))


def split_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. An empty field is an empty string, never null."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        return F.when(
            field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD)), unquote
    )
    return F.when(record.contains('"'), parsed_fields).otherwise(F.split(record, ","))


def ends_inside_quotes(lines: Column) -> Column:
    """Check whether ``lines`` ends inside a quoted field. Expects complete lines starting at a record boundary."""
    return lines.rlike(_UNCLOSED_QUOTE)


def first_record_length(lines: Column) -> Column:
    """Return the character length of the first record and its terminator, or the full length if unterminated."""
    length = F.length(F.regexp_extract(lines, _FIRST_CLOSED_RECORD, 1))
    return F.coalesce(F.nullif(length, F.lit(0)), F.length(lines))
