"""Checks on the stored data: unknown and conflicting codes, repeated flow
keys, completeness, and whether product totals add up to country totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.codes import country_key
from tradelens.functions.values import is_number, relative_difference, zero_if_missing
from tradelens.operators.totals import by_direction


def unknown_codes(flows: DataFrame, countries: DataFrame, products: DataFrame) -> DataFrame:
    """Exporter, importer and product codes that the lookups cannot name.

    Flows are first reduced to one row per (kind, code) with their count and
    value, so the lookups are matched against distinct codes, not flows. A
    NULL code is always unknown.
    """
    number_value = F.when(is_number(F.col("value")), F.col("value"))
    kinds = F.array(
        F.struct(F.lit("exporter").alias("kind"), F.col("exporter").alias("_int"), F.lit(None).cast("string").alias("_text")),
        F.struct(F.lit("importer").alias("kind"), F.col("importer").alias("_int"), F.lit(None).cast("string").alias("_text")),
        F.struct(F.lit("product").alias("kind"), F.lit(None).cast("int").alias("_int"), F.col("product").alias("_text")),
    )
    stacked = flows.select(number_value.alias("value"), F.inline(kinds))
    used = stacked.groupBy("kind", "_int", "_text").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("value").alias("total_value")
    )
    # One table of known keys for both kinds, matched on (kind, text): country
    # codes as the integers they read as, products as exact text.
    known = (
        countries.select(
            F.lit("country").alias("_kind"),
            country_key(F.col("country_code")).cast("string").alias("_key"),
        )
        .unionByName(products.select(F.lit("product").alias("_kind"), F.col("code").alias("_key")))
        .where(F.col("_key").isNotNull())
        .distinct()
    )
    match_kind = F.when(F.col("kind") == "product", F.lit("product")).otherwise(F.lit("country"))
    code = F.coalesce(F.col("_int").cast("string"), F.col("_text"))
    keyed = used.select("kind", code.alias("code"), match_kind.alias("_match"), "flows", "total_value")
    unknown = keyed.join(
        known, (keyed["_match"] == known["_kind"]) & (keyed["code"] == known["_key"]), "left_anti"
    )
    return unknown.select(
        "kind", "code", "flows", F.coalesce(F.col("total_value"), F.lit(0.0)).alias("total_value")
    )


def lookup_key_conflicts(countries: DataFrame, products: DataFrame) -> DataFrame:
    """Codes listed more than once in a lookup, with how many distinct labels."""
    country_dupes = (
        countries.select(country_key(F.col("country_code")).alias("_key"), "country_name")
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("country_name").alias("labels"))
        .where(F.col("entries") > 1)
        .select(
            F.lit("country").alias("lookup"),
            F.lit(None).cast("string").alias("revision"),
            F.col("_key").cast("string").alias("code"),
            "entries",
            "labels",
        )
    )
    product_dupes = (
        products.where(F.col("code").isNotNull())
        .groupBy("revision", "code")
        .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("description").alias("labels"))
        .where(F.col("entries") > 1)
        .select(F.lit("product").alias("lookup"), "revision", "code", "entries", "labels")
    )
    return country_dupes.unionByName(product_dupes)


FLOW_KEY = ["year", "exporter", "importer", "product"]
# Tasks that share the flows of one scan split.
TASKS_PER_SPLIT = 16


def repeated_flow_keys(flows: DataFrame) -> DataFrame:
    """Flow keys on more than one row; `copies` counts rows beyond the
    distinct (value, quantity) pairs. NULL keys and values compare equal, as
    do NaN values, which is how grouping treats them.

    Nearly every flow is a group of its own, so a task needs memory for all
    rows it gets. The number of tasks therefore follows that of the scan's
    splits, not the session's shuffle width. Equal rows are counted first, in
    parts that a key is spread over; then each part sends a key on once.
    """
    tasks = TASKS_PER_SPLIT * flows.rdd.getNumPartitions()
    # Many parts for each task, so that tasks get about the same number of rows.
    part = F.pmod(F.xxhash64(*FLOW_KEY, "value", "quantity"), F.lit(64 * tasks))
    per_pair = (
        flows.withColumn("_part", part)
        .repartition(tasks, "_part")
        .groupBy("_part", *FLOW_KEY, "value", "quantity")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.when(is_number(F.col("value")), F.col("value"))).alias("_s"),
        )
    )
    per_part = per_pair.groupBy("_part", *FLOW_KEY).agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_pairs"), F.sum("_s").alias("_s")
    )
    per_key = (
        per_part.repartition(tasks, *FLOW_KEY)
        .groupBy(*FLOW_KEY)
        .agg(F.sum("_n").alias("rows"), F.sum("_pairs").alias("_pairs"), F.sum("_s").alias("total_value"))
    )
    return per_key.where(F.col("rows") > 1).select(
        *FLOW_KEY,
        "rows",
        (F.col("rows") - F.col("_pairs")).alias("copies"),
        F.coalesce(F.col("total_value"), F.lit(0.0)).alias("total_value"),
    )


def flow_table_profile(tagged_flows: DataFrame) -> DataFrame:
    """Completeness per (revision, year): rows, NULLs, NaN, self-trade,
    distinct codes and the total of number values."""
    c = F.col

    def nulls(name: str):
        return F.count(F.when(c(name).isNull(), 1)).alias(f"null_{name}")

    sums = tagged_flows.groupBy("revision", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        nulls("exporter"),
        nulls("importer"),
        nulls("product"),
        nulls("value"),
        nulls("quantity"),
        F.count(F.when(F.isnan(c("value")), 1)).alias("nan_values"),
        F.count(F.when(c("exporter") == c("importer"), 1)).alias("self_trade"),
        F.countDistinct("exporter").alias("exporters"),
        F.countDistinct("importer").alias("importers"),
        F.countDistinct("product").alias("products"),
        F.sum(F.when(is_number(c("value")), c("value"))).alias("total_value"),
    )
    return sums.withColumn("total_value", F.coalesce(c("total_value"), F.lit(0.0)))


def reconcile_product_totals(flows: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Country-years whose per-product totals differ from their country total.

    Both totals follow the summary rule (0 when no number or any NaN); a NaN
    confined to one product zeroes the country total but only that product's
    total, which shows up here.
    """
    stacked = by_direction(flows.where(F.col("year").isNotNull()), "year", "product", "value")
    per_product = (
        stacked.where(F.col("country").isNotNull())
        .groupBy("year", "country", "product", "exporting")
        .agg(F.sum("value").alias("_raw"))
    )
    exp = F.col("exporting")
    per_country = per_product.groupBy("year", "country").agg(
        F.sum(F.when(exp, F.col("_raw"))).alias("_c_exp"),
        F.sum(F.when(exp, zero_if_missing(F.col("_raw")))).alias("_p_exp"),
        F.sum(F.when(~exp, F.col("_raw"))).alias("_c_imp"),
        F.sum(F.when(~exp, zero_if_missing(F.col("_raw")))).alias("_p_imp"),
    )
    out = per_country.select(
        "year",
        "country",
        zero_if_missing(F.col("_c_exp")).alias("country_exports"),
        zero_if_missing(F.col("_p_exp")).alias("product_exports"),
        zero_if_missing(F.col("_c_imp")).alias("country_imports"),
        zero_if_missing(F.col("_p_imp")).alias("product_imports"),
    )
    return out.where(
        relative_difference(F.col("country_exports"), F.col("product_exports"), tolerance)
        | relative_difference(F.col("country_imports"), F.col("product_imports"), tolerance)
    )


def revision_code_changes(products: DataFrame, old: str, new: str) -> DataFrame:
    """Product codes only in the new revision ('added') or only in the old
    one ('dropped'), in a single aggregation over the two code lists."""
    both = products.where(F.col("revision").isin(old, new) & F.col("code").isNotNull())
    presence = both.groupBy("code").agg(
        F.max((F.col("revision") == old).cast("int")).alias("_in_old"),
        F.max((F.col("revision") == new).cast("int")).alias("_in_new"),
    )
    return presence.where(F.col("_in_old") != F.col("_in_new")).select(
        "code", F.when(F.col("_in_new") == 1, F.lit("added")).otherwise(F.lit("dropped")).alias("change")
    )
