"""The published summaries: per country, and per country and product.

Both aggregate first, on codes, and decode names last, so the lookups join
with the small aggregated result rather than with the flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradelens.config import COUNTRY_SUMMARY_COLUMNS, PRODUCT_SUMMARY_COLUMNS
from tradelens.operators.lookups import decode_countries, decode_products
from tradelens.operators.totals import country_trade_totals, product_trade_totals


def trade_summary_per_country(flows: DataFrame, countries: DataFrame) -> DataFrame:
    """Exports, imports and balance per year and country name.

    A code matching several lookup rows gives one row per name; an unknown
    code gives one row with a NULL name.
    """
    totals = country_trade_totals(flows)
    return decode_countries(totals, countries).select(*COUNTRY_SUMMARY_COLUMNS)


def trade_by_hs_code(flows: DataFrame, countries: DataFrame, products: DataFrame) -> DataFrame:
    """Exports and imports per year, country name and product label."""
    totals = product_trade_totals(flows)
    named = decode_countries(totals, countries)
    return decode_products(named, products).select(*PRODUCT_SUMMARY_COLUMNS)


def trade_summary_by_revision(flows: DataFrame, countries: DataFrame) -> DataFrame:
    """The country summary of every revision at once, tagged by revision.

    The revision leads the grouping keys, so flows of different revisions
    never share a group or pair; one scan and one shuffle serve all revisions.
    """
    totals = country_trade_totals(flows, tags=("revision",))
    return decode_countries(totals, countries).select("revision", *COUNTRY_SUMMARY_COLUMNS)
