"""Expressions over country and product codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradelens.functions.csv import parse_int


def country_key(code: Column) -> Column:
    """The integer a lookup's country code reads as: `040` is 40, `n/a` NULL.

    The explicit parse keeps the decode join from depending on ANSI mode,
    under which an implicit string-to-int comparison would throw.
    """
    return parse_int(code)


def product_label(code: Column, description: Column) -> Column:
    """`<code>: <description>`; the bare code when the description is NULL,
    the description alone when the code is NULL, NULL when both are."""
    return F.when(
        code.isNotNull() | description.isNotNull(), F.concat_ws(": ", code, description)
    )


def hs_chapter(product: Column) -> Column:
    """Two-digit chapter of a six-digit product code; NULL for anything else."""
    return F.when(product.rlike(r"^[0-9]{6}$"), F.substring(product, 1, 2))


def code_text(code: Column) -> Column:
    """A code as text; integers in plain decimal."""
    return code.cast("string")
