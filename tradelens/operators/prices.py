"""What goods cost: terms of trade, and flows at an unlikely price.

Both work on flows that have a year and a product, and a finite value and
quantity above 0. A price is value per quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.values import all_not_null, is_finite
from tradelens.operators.totals import by_direction

# Middle values are first sought among bins of this width.
_BIN_WIDTH = 0.001
# The median distance from the median of a normal distribution, in standard deviations.
_NORMAL_DEVIATION = 0.6745


def _priced(flows: DataFrame) -> DataFrame:
    value, quantity = F.col("value"), F.col("quantity")
    measured = is_finite(value) & (value > 0) & is_finite(quantity) & (quantity > 0)
    return flows.where(all_not_null("year", "product") & measured)


def terms_of_trade(flows: DataFrame) -> DataFrame:
    """How each country's export and import prices changed on the year before, and
    the one change divided by the other.

    A change is Fisher's price index over the products traded in both years: the
    geometric mean of the change of what the old basket costs and of what the new
    one does. Countries without such products on either side are left out.
    """
    stacked = by_direction(_priced(flows), "year", "product", "value", "quantity").where("country IS NOT NULL")
    totals = stacked.groupBy("country", "exporting", "product", "year").agg(
        F.sum("value").alias("v"), F.sum("quantity").alias("q")
    )
    year_before = Window.partitionBy("country", "exporting", "product").orderBy("year").rangeBetween(-1, -1)
    both = totals.select(
        "*", F.max("v").over(year_before).alias("v_before"), F.max("q").over(year_before).alias("q_before")
    ).where("v_before IS NOT NULL")

    def index(exporting: bool):
        def total(amount):
            return F.sum(F.when(F.col("exporting") == exporting, amount))

        v, q, v_before, q_before = (F.col(c) for c in ("v", "q", "v_before", "q_before"))
        old_basket = total(v / q * q_before) / total(v_before)
        new_basket = total(v) / total(v_before / q_before * q)
        return F.sqrt(old_basket * new_basket)

    indices = both.groupBy("year", "country").agg(
        index(True).alias("export_price"), index(False).alias("import_price")
    )
    return indices.where(all_not_null("export_price", "import_price")).withColumn(
        "terms_of_trade", F.col("export_price") / F.col("import_price")
    )


def exact_median(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """(`by`, median, n): the exact median of `value` in each group, the mean of the
    middle two where their number is even. Keys and values must not be NULL.

    No task holds a whole group: counts per narrow bin tell which bins have the
    middle values, and only the values in those are counted one by one.
    """
    binned = rows.select(*by, F.col(value).alias("_value"), F.floor(F.col(value) / _BIN_WIDTH).alias("_bin"))
    group = Window.partitionBy(*by)

    def with_middle(counts: DataFrame, order: str, before) -> DataFrame:
        """The rows that hold the middle values; `_before` counts the smaller ones."""
        placed = counts.withColumn("_before", before + F.sum("_n").over(group.orderBy(order)) - F.col("_n"))
        upper, lower = F.floor(F.col("n") / 2), F.floor((F.col("n") - 1) / 2)
        return placed.where((F.col("_before") <= upper) & (F.col("_before") + F.col("_n") > lower))

    bins = binned.groupBy(*by, "_bin").agg(F.count("*").alias("_n")).withColumn("n", F.sum("_n").over(group))
    middle_bins = with_middle(bins, "_bin", F.lit(0)).select(*by, "_bin", "n", F.col("_before").alias("_start"))
    values = binned.join(middle_bins, [*by, "_bin"]).groupBy(*by, "_value", "n", "_start").agg(F.count("*").alias("_n"))
    middle = with_middle(values, "_value", F.min("_start").over(group))
    return middle.groupBy(*by).agg(
        ((F.min("_value") + F.max("_value")) / 2).alias("median"), F.first("n").alias("n")
    )


def unit_value_outliers(flows: DataFrame, limit: float = 3.5, least: int = 10) -> DataFrame:
    """Flows whose price is far from what their product usually costs that year.

    `score` is the modified z-score of the price's logarithm: its distance from the
    median, measured by the median of all such distances, and negative for cheap
    flows. Flows that score above `limit` or below -`limit` are returned. Products
    with fewer than `least` flows in a year, or mostly of one price, have none.
    """
    group = ["year", "product"]
    price = F.round(F.ln("value") - F.ln("quantity"), 9)
    priced = _priced(flows).withColumn("_price", price)
    usual = exact_median(priced, group, "_price").where(F.col("n") >= least)
    compared = priced.join(usual.withColumnRenamed("median", "_usual").drop("n"), group)
    compared = compared.withColumn("_distance", F.abs(F.col("_price") - F.col("_usual")))
    spread = exact_median(compared, group, "_distance").where("median > 0").drop("n")
    score = F.lit(_NORMAL_DEVIATION) * (F.col("_price") - F.col("_usual")) / F.col("median")
    scored = compared.join(spread, group).withColumn("score", score).where(F.abs("score") > limit)
    return scored.select(
        "year",
        "exporter",
        "importer",
        "product",
        "value",
        "quantity",
        F.exp("_usual").alias("usual_unit_value"),
        "score",
    )
