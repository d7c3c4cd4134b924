"""Export and import totals per country, at the country or the product grain.

Rules shared by every total here:

* export groups are keyed by the exporter, import groups by the importer,
  and a NULL key is a group value like any other;
* a sum skips NULL, a group with no non-NULL value totals 0, and a group
  holding a NaN totals 0;
* an export group and an import group pair only when every key is equal and
  non-NULL; an unpaired group gets 0 on its missing side, so groups with a
  NULL key are never merged;
* a NULL year or country is reported as 0, a NULL product stays NULL.

Two equivalent plans are offered. The composition of `exports_by_*`,
`imports_by_*` and `merge_*_totals` mirrors the rules one step at a time:
two scans, two aggregations and a sort-merge full outer join. `trade_totals`
gets the same rows from a single scan and a single shuffle by emitting each
flow once per direction and aggregating once; it is what the summaries use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.values import any_null, zero_if_missing

EXPORTED = "total_exported_value"
IMPORTED = "total_imported_value"


def _grain(by_product: bool) -> list[str]:
    return ["product"] if by_product else []


def _direction_total(flows: DataFrame, side: str, by_product: bool, alias: str) -> DataFrame:
    extra = _grain(by_product)
    return flows.groupBy("year", F.col(side).alias("country"), *extra).agg(
        F.sum("value").alias(alias)
    )


def exports_by_country(flows: DataFrame) -> DataFrame:
    """Sum of value per (year, exporter), as (year, country, total_exported_value)."""
    return _direction_total(flows, "exporter", False, EXPORTED)


def imports_by_country(flows: DataFrame) -> DataFrame:
    """Sum of value per (year, importer), as (year, country, total_imported_value)."""
    return _direction_total(flows, "importer", False, IMPORTED)


def exports_by_product(flows: DataFrame) -> DataFrame:
    return _direction_total(flows, "exporter", True, EXPORTED)


def imports_by_product(flows: DataFrame) -> DataFrame:
    return _direction_total(flows, "importer", True, IMPORTED)


def fill_missing_totals(totals: DataFrame) -> DataFrame:
    """NULL and NaN become 0 in every numeric column; strings are untouched."""
    return totals.na.fill(0)


def merge_country_totals(exports: DataFrame, imports: DataFrame) -> DataFrame:
    """Full outer join on (year, country); NULL keys never match."""
    return fill_missing_totals(exports.join(imports, ["year", "country"], "full"))


def merge_product_totals(exports: DataFrame, imports: DataFrame) -> DataFrame:
    return fill_missing_totals(exports.join(imports, ["year", "country", "product"], "full"))


def trade_balance(totals: DataFrame) -> DataFrame:
    """Adds `trade_deficit` = exported minus imported; positive is a surplus."""
    return totals.withColumn("trade_deficit", F.col(EXPORTED) - F.col(IMPORTED))


def by_direction(flows: DataFrame, *keep: str) -> DataFrame:
    """Each flow twice: once under its exporter, once under its importer.

    Output columns: `keep`, then `country` and `exporting` (True for the
    exporter's copy). The copies come from one scan through a generator, so
    both directions share a single pass over the data.
    """
    sides = F.array(
        F.struct(F.col("exporter").alias("country"), F.lit(True).alias("exporting")),
        F.struct(F.col("importer").alias("country"), F.lit(False).alias("exporting")),
    )
    return flows.select(*keep, F.inline(sides))


def directional_sums(exporting: Column, value: Column) -> list[Column]:
    """Export and import sums of `value` over the direction copies."""
    return [
        F.sum(F.when(exporting, value)).alias(EXPORTED),
        F.sum(F.when(~exporting, value)).alias(IMPORTED),
    ]


def trade_totals(flows: DataFrame, by_product: bool = False, tags: tuple[str, ...] = ()) -> DataFrame:
    """Export and import totals per (year, country[, product]) in one pass.

    A hidden grouping column holds the direction whenever a key is NULL, which
    keeps an export group and an import group with a NULL key apart exactly
    as the outer join does, and is NULL otherwise so paired groups merge.
    `tags` are further leading keys, such as the revision, that split every
    group; they are returned first.
    """
    extra = _grain(by_product)
    keys = [*tags, "year", "country", *extra]
    stacked = by_direction(flows, *tags, "year", *extra, "value")
    unpaired_side = F.when(any_null(*keys), F.col("exporting")).alias("_unpaired_side")
    sums = stacked.groupBy(*keys, unpaired_side).agg(
        *directional_sums(F.col("exporting"), F.col("value"))
    )
    return sums.select(
        *tags,
        F.coalesce(F.col("year"), F.lit(0)).alias("year"),
        F.coalesce(F.col("country"), F.lit(0)).alias("country"),
        *extra,
        zero_if_missing(F.col(EXPORTED)).alias(EXPORTED),
        zero_if_missing(F.col(IMPORTED)).alias(IMPORTED),
    )


def country_trade_totals(flows: DataFrame, tags: tuple[str, ...] = ()) -> DataFrame:
    """Coded country summary: year, country, exported, imported, trade_deficit."""
    return trade_balance(trade_totals(flows, by_product=False, tags=tags))


def product_trade_totals(flows: DataFrame) -> DataFrame:
    """Coded product summary: year, country, product, exported, imported."""
    return trade_totals(flows, by_product=True)


def country_trade_totals_joined(flows: DataFrame) -> DataFrame:
    """The same rows as `country_trade_totals`, by two aggregates and a join."""
    merged = merge_country_totals(exports_by_country(flows), imports_by_country(flows))
    return trade_balance(merged).select(
        "year", "country", EXPORTED, IMPORTED, "trade_deficit"
    )


def product_trade_totals_joined(flows: DataFrame) -> DataFrame:
    merged = merge_product_totals(exports_by_product(flows), imports_by_product(flows))
    return merged.select("year", "country", "product", EXPORTED, IMPORTED)
