"""Parsing of ``<epoch ms>,<vehicle count>`` payloads as column expressions.

A payload parses when, split at commas, it has at least two fields and fields 1 and 2, after
removing leading and trailing characters of code point 32 or below, are each an optional ASCII
sign followed by ASCII digits only, field 1 fitting a BIGINT and field 2 an INT.  Further fields
are ignored.  No-break spaces, byte-order marks, full-width digits, decimals and NaN do not parse.

The fields are cut with ``substring_index`` rather than ``split`` so no array is built per row.
``try_cast`` removes the edge characters and checks digits and range in one pass over the bytes; what
it takes beyond this rule is refused before, without a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a payload is set aside, in the order they are tested.
PARSE_REASONS = ("null_value", "missing_field", "bad_time", "bad_count")

# A cast from text also takes a decimal point, and a delete character at either end.
_NOT_IN_AN_INTEGER = (".", "\x7f")


def _field1(value: Column) -> Column:
    return F.substring_index(value, ",", 1)


def _field2(value: Column) -> Column:
    return F.substring_index(F.substring_index(value, ",", 2), ",", -1)


def _integer(field: Column, sql_type: str) -> Column:
    """The field as ``sql_type`` when it is a signed ASCII integer in range, else NULL."""
    point, delete = (F.instr(field, character) == 0 for character in _NOT_IN_AN_INTEGER)
    return F.when(point & delete, field.try_cast(sql_type))


def parsed_time(value: Column) -> Column:
    """Field 1 as BIGINT, or NULL when the payload has no valid field 1."""
    return F.when(F.instr(value, ",") > 0, _integer(_field1(value), "bigint"))


def parsed_count(value: Column) -> Column:
    """Field 2 as INT, or NULL when the payload has no valid field 2."""
    return F.when(F.instr(value, ",") > 0, _integer(_field2(value), "int"))


def parse_reason(value: Column, time: Column, count: Column) -> Column:
    """The first reason the payload fails, or NULL when it parses.

    ``time`` and ``count`` are the columns produced by :func:`parsed_time` and
    :func:`parsed_count` for the same payload.
    """
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.instr(value, ",") == 0, F.lit("missing_field"))
        .when(time.isNull(), F.lit("bad_time"))
        .when(count.isNull(), F.lit("bad_count"))
    )


# Characters that some producers send: no-break space, byte-order mark, and full-width digits.
_INVISIBLE = "\u00a0\ufeff"
_FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def repaired(value: Column) -> Column:
    """The payload without no-break spaces and byte-order marks, its full-width digits as ASCII ones.

    A payload that parses as it is still parses to the same fields.
    """
    mended = F.translate(value, _FULL_WIDTH_DIGITS + _INVISIBLE, "0123456789")
    # All of these take more than one byte, so most payloads need no look at their characters.
    return F.when(F.octet_length(value) > F.length(value), mended).otherwise(value)
