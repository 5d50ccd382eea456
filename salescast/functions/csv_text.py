"""Strict parsing of RFC 4180 records and field values.

Spark's CSV reader is permissive: it pads short records, accepts stray quotes and trims numbers. A load
must reject such records with a reason, so these expressions are used to validate and cast fields instead.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescast.functions.dates import ISO_DATE

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
# Captures a quoted field's content, or an unquoted field up to the next comma. Assumes a well-formed record.
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?+,'

# Accepted input formats for each data type.
_TEXT_FORMATS = {
    "date": ISO_DATE,
    "boolean": r"(?i:true|false|t|f)",
    "int": r"[+-]?[0-9]+(\.0+)?",
    "double": r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
}
_PLAIN_INT = r"[+-]?[0-9]+"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def split_record(record: Column) -> Column:
    """Split a record into fields and strip their enclosing quotes. Return null if the quoting is malformed.

    Embedded quotes stay doubled until ``unescape`` is applied to the field.
    """
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_CONTENT), 1
    )
    return F.when(is_plain, F.split(record, ",")).when(
        _matches(record, f"{_FIELD}(?:,{_FIELD})*+"), fields
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``split_record``."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_value(text: Column, data_type: str, plain_ints: bool = False) -> Column:
    """Cast ``text`` to ``data_type``, returning null unless it is a valid value in an accepted format.

    DataFrame tools often export 12 as ``12.0``, which is accepted as an integer unless ``plain_ints`` is set.
    """
    if data_type == "string":
        return text
    pattern = (
        _PLAIN_INT if data_type == "int" and plain_ints else _TEXT_FORMATS[data_type]
    )
    value = (F.substring_index(text, ".", 1) if data_type == "int" else text).try_cast(
        data_type
    )
    is_valid = _matches(text, pattern)
    if data_type == "double":
        is_valid &= F.abs(value) < math.inf
    return F.when(is_valid, value)


def has_unpaired_quote(line: Column) -> Column:
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line parses as the start of a multiline record, ending in an unclosed quoted field."""
    return _matches(line, f'(?:{_FIELD},)*+"{_QUOTED_TEXT}')


def starts_inside_quotes(line: Column) -> Column:
    """Check whether a line parses as the end of a quoted field, followed by the rest of its record."""
    return _matches(line, rf'{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?')
