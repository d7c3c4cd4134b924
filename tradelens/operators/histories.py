"""Exports over many years: series across revisions, and how long links last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.values import all_not_null, is_finite, is_number

# Series start in the first of these, and link to the past through the first that can.
LINKED_REVISIONS = ("HS17", "HS12", "HS07", "HS02", "HS96", "HS92")


def linked_export_history(tagged_flows: DataFrame) -> DataFrame:
    """Each country's exports as one series, without jumps between revisions.

    The latest year has the exports of the newest revision. Each year before it
    follows from the growth between the two years in the newest revision that has
    both, so an older revision's level doesn't matter. A series ends where none has.

    `tagged_flows` carries a `revision` column. Flows without a year or exporter, or
    whose value isn't finite and above 0, don't count. Only the totals per country,
    year and revision are linked, whatever the number of flows.
    """
    kept = tagged_flows.where(
        F.col("revision").isin(*LINKED_REVISIONS)
        & all_not_null("year", "exporter")
        & is_finite(F.col("value"))
        & (F.col("value") > 0)
    )
    totals = kept.groupBy(F.col("exporter").alias("country"), "revision", "year").agg(F.sum("value").alias("total"))
    next_year = Window.partitionBy("country", "revision").orderBy("year").rangeBetween(1, 1)
    linked = totals.withColumn("step", F.col("total") / F.max("total").over(next_year))

    is_newest = F.col("revision") == LINKED_REVISIONS[0]
    country = Window.partitionBy("country")
    dated = linked.withColumn("last", F.max(F.when(is_newest, F.col("year"))).over(country))
    preference = F.array_position(F.array(*map(F.lit, LINKED_REVISIONS)), F.col("revision"))
    # The last year has the level itself in place of a step.
    step = F.when(F.col("year") < F.col("last"), F.col("step")).when(
        (F.col("year") == F.col("last")) & is_newest, F.col("total")
    )
    steps = (
        dated.withColumn("step", step)
        .where("step IS NOT NULL")
        .groupBy("country", "year", "last")
        .agg(F.min_by(F.struct("step", "revision"), preference).alias("best"))
    )
    backwards = country.orderBy(F.desc("year"))
    series = steps.select(
        "country",
        "year",
        F.product("best.step").over(backwards).alias("exports"),
        "best.revision",
        (F.col("last") - F.col("year") + 1 == F.row_number().over(backwards)).alias("unbroken"),
    )
    return series.where("unbroken").drop("unbroken")


def trade_link_survival(flows: DataFrame) -> DataFrame:
    """The share of each country's new export links that outlast their first year,
    their second, and so on (the Kaplan-Meier estimate).

    A link is a product sent to an importer. It starts anew after each year without
    flows. Links that exist in the first year of all are left out, as nobody knows
    when they started; those that last into the final year count up to the year
    before. Flows need a year, both countries, a product and a value above 0.
    """
    kept = flows.where(
        all_not_null("year", "exporter", "importer", "product") & is_number(F.col("value")) & (F.col("value") > 0)
    )
    link = ["exporter", "importer", "product"]
    # At most one entry per year, so a link's years fit into a row.
    years = kept.groupBy(*link).agg(F.array_sort(F.collect_set("year")).alias("years"))
    starts = F.filter("years", lambda year: ~F.array_contains("years", year - 1))
    ends = F.filter("years", lambda year: ~F.array_contains("years", year + 1))
    spells = years.select("exporter", F.inline(F.arrays_zip(starts.alias("start"), ends.alias("end"))))
    length = F.col("end") - F.col("start") + 1
    alike = spells.groupBy(F.col("exporter").alias("country"), "start", length.alias("length")).agg(
        F.count("*").alias("spells")
    )

    first = alike.select(F.min("start")).scalar()
    last = alike.select(F.max(F.col("start") + F.col("length") - 1)).scalar()
    seen = F.least("length", last - F.col("start"))
    ages = alike.where(F.col("start") > first).where(seen >= 1).select(
        "country", "length", "spells", F.explode(F.sequence(F.lit(1), seen)).alias("age")
    )
    risks = ages.groupBy("country", "age").agg(
        F.sum("spells").alias("at_risk"),
        F.sum(F.when(F.col("age") == F.col("length"), F.col("spells")).otherwise(0)).alias("ended"),
    )
    lasting = F.product(1 - F.col("ended") / F.col("at_risk"))
    return risks.withColumn("survival", lasting.over(Window.partitionBy("country").orderBy("age")))
