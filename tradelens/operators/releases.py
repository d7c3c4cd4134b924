"""Comparing two releases of the same revision before publishing the new one.

Both take flows tagged with the `archive` they were read from, so the two
releases are parsed in one pass and compared with one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.values import is_number
from tradelens.operators.totals import by_direction

FLOW_KEY = ["year", "exporter", "importer", "product"]


def release_total_changes(tagged: DataFrame, old: str, new: str) -> DataFrame:
    """Old and new exports and imports per (year, country); 0 where a release
    has none. Flows without a year or with a NULL or NaN value are left out."""
    kept = tagged.where(F.col("year").isNotNull() & is_number(F.col("value")))
    stacked = by_direction(kept, "archive", "year", "value").where(F.col("country").isNotNull())
    exp, arch, v = F.col("exporting"), F.col("archive"), F.col("value")

    def total(archive: str, exporting: bool) -> Column:
        side = exp if exporting else ~exp
        return F.coalesce(F.sum(F.when(side & (arch == archive), v)), F.lit(0.0))

    return stacked.groupBy("year", "country").agg(
        total(old, True).alias("old_exports"),
        total(new, True).alias("new_exports"),
        total(old, False).alias("old_imports"),
        total(new, False).alias("new_imports"),
    )


def _differs(a: Column, b: Column, tolerance: float) -> Column:
    """Values of a key in both releases differ: one NULL and the other not,
    NaN against a number, or a gap above `tolerance` times the larger
    magnitude. NaN equals NaN and an infinity equals itself."""
    a_nan, b_nan = F.isnan(a), F.isnan(b)
    infinite = (F.abs(a) == float("inf")) | (F.abs(b) == float("inf"))
    gap = F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    numbers_differ = ~a_nan & ~b_nan & (a != b) & (infinite | gap)
    return (a.isNull() != b.isNull()) | (
        a.isNotNull() & b.isNotNull() & ((a_nan != b_nan) | numbers_differ)
    )


def release_diff(tagged: DataFrame, old: str, new: str, tolerance: float = 1e-9) -> DataFrame:
    """Flow keys added, removed or revised between two releases.

    A key's value is the sum over its rows in a release (NULL when all are
    NULL, NaN when any is NaN). Grouping treats NULL keys as equal.
    """
    arch = F.col("archive")
    per_key = tagged.groupBy(*FLOW_KEY).agg(
        F.max((arch == old).cast("int")).alias("_in_old"),
        F.max((arch == new).cast("int")).alias("_in_new"),
        F.sum(F.when(arch == old, F.col("value"))).alias("old_value"),
        F.sum(F.when(arch == new, F.col("value"))).alias("new_value"),
    )
    in_old, in_new = F.col("_in_old") == 1, F.col("_in_new") == 1
    status = (
        F.when(in_new & ~in_old, F.lit("added"))
        .when(in_old & ~in_new, F.lit("removed"))
        .when(_differs(F.col("old_value"), F.col("new_value"), tolerance), F.lit("changed"))
    )
    return per_key.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *FLOW_KEY, "status", "old_value", "new_value"
    )


def flow_value_history(tagged: DataFrame, releases: list[tuple[str, str]], tolerance: float = 1e-9) -> DataFrame:
    """Each flow key's values through successive releases, with the releases they
    held in.

    `releases` lists (tag, archive) in order. A row stands for a run of releases
    that agree on a key's value: the value in the first of them, its tag, and the
    tag of the first release after the run (NULL when the run is still current). A
    key that is missing from a release starts a new run when it returns.

    A key's rows are summed for all releases at once, so they are dealt out by key
    a single time; neighbours are then compared where they are.
    """
    tags, archives = (
        F.array(*map(F.lit, names)).cast("array<string>") for names in (zip(*releases) if releases else ((), ()))
    )
    placed = tagged.withColumn("_place", F.array_position(archives, F.col("archive")).cast("int")).where("_place > 0")

    def in_release(place: int) -> Column:
        there = F.when(F.col("_place") == place, F.lit(1))
        value = F.when(F.col("_place") == place, F.col("value"))
        return F.struct(F.lit(place).alias("_place"), F.count(there).alias("_rows"), F.sum(value).alias("value"))

    each = F.array(*map(in_release, range(1, max(len(releases), 1) + 1)))
    sums = placed.groupBy(*FLOW_KEY).agg(each.alias("_sums")).select(*FLOW_KEY, F.inline("_sums")).where("_rows > 0")
    key = Window.partitionBy(*FLOW_KEY).orderBy("_place")
    follows = F.lag("_place").over(key) == F.col("_place") - 1
    agrees = follows & ~_differs(F.lag("value").over(key), F.col("value"), tolerance)
    marked = sums.withColumn("_starts", (~F.coalesce(agrees, F.lit(False))).cast("int"))
    runs = marked.withColumn("_run", F.sum("_starts").over(key)).groupBy(*FLOW_KEY, "_run").agg(
        F.min_by("value", "_place").alias("value"), F.min("_place").alias("_first"), F.max("_place").alias("_last")
    )
    return runs.select(
        *FLOW_KEY,
        "value",
        F.try_element_at(tags, F.col("_first")).alias("from_release"),
        F.try_element_at(tags, F.col("_last") + 1).alias("until_release"),
    )
