"""Leader boards: top exporters, importers, products, partners and balances.

Every ranking aggregates first and ranks the aggregated rows with
`row_number` over a window; a `rank <= n` filter on `row_number` lets Spark
cut each window partition to its first n rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.values import all_not_null, is_number, safe_ratio, zero_if_missing
from tradelens.operators.totals import EXPORTED, IMPORTED, by_direction, directional_sums


def top_n(df: DataFrame, partition: list[str], order: list[Column], n: int | None) -> DataFrame:
    """Adds `rank` (1, 2, ...) within each partition; keeps ranks 1..n."""
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*partition).orderBy(*order)).cast("int")
    )
    return ranked if n is None else ranked.where(F.col("rank") <= n)


def _top_traders(flows: DataFrame, side: str, total_name: str, n: int) -> DataFrame:
    kept = flows.where(all_not_null("year", side, "product"))
    totals = kept.groupBy("year", "product", F.col(side).alias("country")).agg(
        zero_if_missing(F.sum("value")).alias(total_name)
    )
    positive = totals.where(F.col(total_name) > 0)
    ranked = top_n(positive, ["year", "product"], [F.desc(total_name), F.asc("country")], n)
    return ranked.select("year", "product", "rank", "country", total_name)


def top_exporters(flows: DataFrame, n: int = 10) -> DataFrame:
    """The n largest exporters of each product and year (totals above 0)."""
    return _top_traders(flows, "exporter", EXPORTED, n)


def top_importers(flows: DataFrame, n: int = 10) -> DataFrame:
    """The n largest importers of each product and year (totals above 0)."""
    return _top_traders(flows, "importer", IMPORTED, n)


def leading_exporters(flows: DataFrame, n: int = 10) -> DataFrame:
    """The n largest exporters of each year with their share of world exports."""
    kept = flows.where(all_not_null("year", "exporter") & is_number(F.col("value")))
    totals = kept.groupBy("year", F.col("exporter").alias("country")).agg(
        F.sum("value").alias(EXPORTED)
    )
    world = F.sum(EXPORTED).over(Window.partitionBy("year"))
    shared = totals.withColumn("world_share", safe_ratio(F.col(EXPORTED), world))
    ranked = top_n(shared, ["year"], [F.desc(EXPORTED), F.asc("country")], n)
    return ranked.select("year", "rank", "country", EXPORTED, "world_share")


def leading_products(flows: DataFrame, n: int = 10) -> DataFrame:
    """The n most traded products of each year by world trade value."""
    kept = flows.where(all_not_null("year", "product") & is_number(F.col("value")))
    totals = kept.groupBy("year", "product").agg(F.sum("value").alias("total_value"))
    ranked = top_n(totals, ["year"], [F.desc("total_value"), F.asc("product")], n)
    return ranked.select("year", "rank", "product", "total_value")


def top_partners(flows: DataFrame, n: int = 5) -> DataFrame:
    """Each exporter's n main destinations per year, with their share."""
    kept = flows.where(all_not_null("year", "exporter", "importer") & is_number(F.col("value")))
    pairs = kept.groupBy("year", "exporter", "importer").agg(F.sum("value").alias("value"))
    exporter_total = F.sum("value").over(Window.partitionBy("year", "exporter"))
    shared = pairs.withColumn("share", safe_ratio(F.col("value"), exporter_total))
    ranked = top_n(
        shared.where(F.col("value") > 0),
        ["year", "exporter"],
        [F.desc("value"), F.asc("importer")],
        n,
    )
    return ranked.select("year", "exporter", "rank", "importer", "value", "share")


def country_balances(flows: DataFrame) -> DataFrame:
    """(year, country, exported, imported, balance) over flows with a number
    value and a year; every non-NULL code on either side gets a row."""
    kept = flows.where(F.col("year").isNotNull() & is_number(F.col("value")))
    stacked = by_direction(kept, "year", "value").where(F.col("country").isNotNull())
    sums = stacked.groupBy("year", "country").agg(
        *directional_sums(F.col("exporting"), F.col("value"))
    )
    return sums.select(
        "year",
        "country",
        F.coalesce(F.col(EXPORTED), F.lit(0.0)).alias(EXPORTED),
        F.coalesce(F.col(IMPORTED), F.lit(0.0)).alias(IMPORTED),
    ).withColumn("balance", F.col(EXPORTED) - F.col(IMPORTED))


def balance_ranking(flows: DataFrame) -> DataFrame:
    """All countries of each year ranked by balance, largest surplus first."""
    ranked = top_n(country_balances(flows), ["year"], [F.desc("balance"), F.asc("country")], None)
    return ranked.select("year", "rank", "country", EXPORTED, IMPORTED, "balance")
