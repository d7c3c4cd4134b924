"""CSV field handling as JVM-side column expressions.

Release files arrive as text lines. These helpers split a line into fields
and type each field without leaving the JVM, so parsing stays inside
whole-stage code generation instead of a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma splits fields only when an even number of double quotes follows it
# up to the end of the line, i.e. when it is not inside a quoted field.
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NOT_A_NUMBER = r"^\s*[+-]?NaN\s*$"
_INFINITY = r"^\s*[+-]?(Inf|Infinity)\s*$"
_BYTE_ORDER_MARK = "﻿"


def csv_fields(line: Column) -> Column:
    """Raw fields of one CSV line, quotes still on, as an array of strings.

    Lines without a double quote, the common case, split at every comma; only
    quoted lines pay for the quote-aware pattern.
    """
    return F.when(line.contains('"'), F.split(line, _COMMA_OUTSIDE_QUOTES, -1)).otherwise(
        F.split(line, ",", -1)
    )


def unquote(raw: Column) -> Column:
    """RFC 4180 field value: enclosing quotes dropped, doubled quotes undone.

    An empty unquoted field is NULL; a quoted empty field is the empty string.
    """
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.regexp_extract(raw, r'^"(.*)"$', 1), '""', '"')
    return F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string")).when(
        quoted, inner
    ).otherwise(raw)


def field(fields: Column, position: int | Column) -> Column:
    """Unquoted value of the 1-based field `position`; NULL when missing."""
    pos = position if isinstance(position, Column) else F.lit(position)
    return unquote(F.try_element_at(fields, pos))


def strip_byte_order_mark(text: Column) -> Column:
    return F.regexp_replace(text, "^" + _BYTE_ORDER_MARK, "")


def parse_int(text: Column) -> Column:
    """INT when the text is an optional sign plus digits within 32-bit range."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """DOUBLE when the text is a decimal number, else NULL.

    An exponent and surrounding white space are allowed. The words NaN, Inf
    and Infinity, optionally signed, give NaN and the infinities. Anything
    else, such as `NA`, `-` or an empty field, is NULL.
    """
    negative = text.rlike(r"^\s*-")
    return (
        F.when(text.rlike(_DECIMAL), text.try_cast("double"))
        .when(text.rlike(_NOT_A_NUMBER), F.lit(float("nan")))
        .when(
            text.rlike(_INFINITY),
            F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
    )


def is_decimal(text: Column) -> Column:
    """True when `parse_double` would give a number (NaN and infinities too)."""
    return F.coalesce(parse_double(text).isNotNull(), F.lit(False))
