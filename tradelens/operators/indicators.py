"""Trade indicators derived from the flows: balances, shares, concentration,
growth, comparative advantage, unit values and trends.

Each function takes flows (`exporter, importer, product, value, quantity,
year`) and states which flows it leaves out. All of them aggregate on the
JVM with partial (map-side) aggregation first, so a hot exporter or product
never reaches a single reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.codes import hs_chapter
from tradelens.functions.values import all_not_null, is_finite, is_number, safe_ratio
from tradelens.operators.totals import EXPORTED, IMPORTED, by_direction, directional_sums


def _valued(flows: DataFrame, *required: str) -> DataFrame:
    """Flows whose `required` columns are non-NULL and whose value is a number."""
    return flows.where(all_not_null(*required) & is_number(F.col("value")))


def bilateral_balance(flows: DataFrame) -> DataFrame:
    """Per year and pair a < b: what a sends b, what b sends a, and the difference.

    One aggregation keyed by the ordered pair; no self-join.
    """
    kept = _valued(flows, "year", "exporter", "importer").where(
        F.col("exporter") != F.col("importer")
    )
    a = F.least("exporter", "importer")
    b = F.greatest("exporter", "importer")
    sums = kept.groupBy("year", a.alias("country_a"), b.alias("country_b")).agg(
        F.sum(F.when(F.col("exporter") < F.col("importer"), F.col("value"))).alias("a_to_b"),
        F.sum(F.when(F.col("exporter") > F.col("importer"), F.col("value"))).alias("b_to_a"),
    )
    return sums.select(
        "year",
        "country_a",
        "country_b",
        F.coalesce(F.col("a_to_b"), F.lit(0.0)).alias("a_to_b"),
        F.coalesce(F.col("b_to_a"), F.lit(0.0)).alias("b_to_a"),
    ).withColumn("balance", F.col("a_to_b") - F.col("b_to_a"))


def _traded(kept: DataFrame, *by: str) -> DataFrame:
    """Exports and imports per year, country and `by`, 0 where a side has none.
    Flows without the country don't count on its side."""
    stacked = by_direction(kept, "year", *by, "value").where(F.col("country").isNotNull())
    sums = stacked.groupBy("year", "country", *by).agg(*directional_sums(F.col("exporting"), F.col("value")))
    return sums.fillna(0.0, [EXPORTED, IMPORTED])


def product_trade_balance(flows: DataFrame) -> DataFrame:
    """Net exports per (year, country, product)."""
    totals = _traded(_valued(flows, "year", "product"), "product")
    return totals.withColumn("net", F.col(EXPORTED) - F.col(IMPORTED))


def intra_industry_trade(flows: DataFrame) -> DataFrame:
    """Grubel-Lloyd index per year and country: the share of its trade that goes
    both ways within a product. Country-years whose trade adds up to 0 or less are
    left out."""
    exported, imported = F.col(EXPORTED), F.col(IMPORTED)
    sums = product_trade_balance(flows).groupBy("year", "country").agg(
        F.sum(exported + imported).alias("total_trade"),
        F.sum(2 * F.least(exported, imported)).alias("matched_trade"),
    )
    return sums.where(F.col("total_trade") > 0).withColumn("gl_index", F.col("matched_trade") / F.col("total_trade"))


def category_codes(products: DataFrame, word: str) -> DataFrame:
    """The codes with a description that has `word` in it, in any case, and no
    letter or digit right before or after it."""
    quoted = "\\Q" + word.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    alone = rf"(?iu)(?<![\p{{L}}\p{{Nd}}]){quoted}(?![\p{{L}}\p{{Nd}}])"
    return products.where(F.col("description").rlike(alone)).select("code")


def category_trade(flows: DataFrame, products: DataFrame, word: str) -> DataFrame:
    """Exports and imports per year and country of the goods that `word` names."""
    codes = category_codes(products, word)
    kept = _valued(flows, "year").join(codes, F.col("product") == F.col("code"), "left_semi")
    return _traded(kept)


def _concentration(flows: DataFrame, spread_by: str, count_name: str) -> DataFrame:
    kept = _valued(flows, "year", "exporter", spread_by)
    parts = kept.groupBy("year", "exporter", spread_by).agg(F.sum("value").alias("v"))
    per_country = parts.groupBy("year", F.col("exporter").alias("country")).agg(
        F.sum("v").alias(EXPORTED),
        F.count(F.lit(1)).alias(count_name),
        F.sum(F.col("v") * F.col("v")).alias("_sum_sq"),
    )
    positive = per_country.where(F.col(EXPORTED) > 0)
    return positive.select(
        "year",
        "country",
        EXPORTED,
        count_name,
        (F.col("_sum_sq") / (F.col(EXPORTED) * F.col(EXPORTED))).alias("hhi"),
    )


def product_concentration(flows: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of each country's exports over products."""
    return _concentration(flows, "product", "products")


def chapter_concentration(flows: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of each country's exports over two-digit
    chapters. Flows whose product has no chapter are left out."""
    return _concentration(flows.withColumn("chapter", hs_chapter(F.col("product"))), "chapter", "chapters")


def partner_concentration(flows: DataFrame) -> DataFrame:
    """Herfindahl-Hirschman index of each country's exports over destinations."""
    return _concentration(flows, "importer", "partners")


def new_export_products(flows: DataFrame) -> DataFrame:
    """Products a country exports in year y but not in y - 1, for countries
    that exported something in y - 1.

    The first condition is a one-year range window over the aggregated totals of a
    country's product, the second a semi-join with the country's years.
    """
    kept = _valued(flows, "year", "exporter", "product").where(F.col("value") > 0)
    totals = kept.groupBy("year", F.col("exporter").alias("country"), "product").agg(
        F.sum("value").alias(EXPORTED)
    )
    by_product = Window.partitionBy("country", "product").orderBy("year").rangeBetween(-1, -1)
    new = totals.withColumn("_before", F.count(F.lit(1)).over(by_product)).where("_before = 0").drop("_before")
    exporting = kept.groupBy((F.col("year") + 1).alias("year"), F.col("exporter").alias("country")).agg(F.lit(1))
    return new.join(exporting, ["year", "country"], "left_semi").select("year", "country", "product", EXPORTED)


def export_totals(flows: DataFrame) -> DataFrame:
    """(year, country, total) over flows with a year, an exporter and a number value."""
    return _side_totals(flows, "exporter", EXPORTED)


def _side_totals(flows: DataFrame, side: str, name: str) -> DataFrame:
    kept = _valued(flows, "year", side)
    return kept.groupBy("year", F.col(side).alias("country")).agg(F.sum("value").alias(name))


def _growth(totals: DataFrame, name: str) -> DataFrame:
    """Adds the previous year's total and the growth rate to yearly totals.

    The previous total comes from a one-year range window over the country's
    yearly totals (at most one row per year), not a self-join.
    """
    year_before = Window.partitionBy("country").orderBy("year").rangeBetween(-1, -1)
    with_previous = totals.withColumn("previous_value", F.max(name).over(year_before))
    return with_previous.select(
        "country",
        "year",
        name,
        "previous_value",
        (safe_ratio(F.col(name), F.col("previous_value")) - 1).alias("growth"),
    )


def export_growth(flows: DataFrame) -> DataFrame:
    """Year-over-year change of each country's total exports."""
    return _growth(export_totals(flows), EXPORTED)


def import_growth(flows: DataFrame) -> DataFrame:
    """Year-over-year change of each country's total imports: flows with a
    year, an importer and a number value; growth NULL without a previous
    year or when it totals 0."""
    return _growth(_side_totals(flows, "importer", IMPORTED), IMPORTED)


def world_market_share(flows: DataFrame) -> DataFrame:
    """Each exporter's share of world exports of a product in a year."""
    kept = _valued(flows, "year", "exporter", "product")
    totals = kept.groupBy("year", "product", F.col("exporter").alias("country")).agg(
        F.sum("value").alias(EXPORTED)
    )
    world = F.sum(EXPORTED).over(Window.partitionBy("year", "product"))
    shared = totals.withColumn("world_value", world)
    return shared.select(
        "year",
        "product",
        "country",
        EXPORTED,
        "world_value",
        safe_ratio(F.col(EXPORTED), F.col("world_value")).alias("share"),
    )


def revealed_comparative_advantage(flows: DataFrame) -> DataFrame:
    """Balassa index rca = (X(c,p) / X(c)) / (X(p) / X) per year.

    X(c,p) is aggregated once; the margins X(c) and X(p) are window sums over it,
    and the yearly totals X, a row for each year, are joined to it.
    """
    kept = _valued(flows, "year", "exporter", "product")
    cp = kept.groupBy("year", F.col("exporter").alias("country"), "product").agg(
        F.sum("value").alias(EXPORTED)
    )
    x = F.col(EXPORTED)
    margins = cp.select(
        "year",
        "country",
        "product",
        EXPORTED,
        F.sum(x).over(Window.partitionBy("year", "country")).alias("_x_c"),
        F.sum(x).over(Window.partitionBy("year", "product")).alias("_x_p"),
    ).join(cp.groupBy("year").agg(F.sum(x).alias("_x")), "year")
    rca = (x / F.col("_x_c")) / (F.col("_x_p") / F.col("_x"))
    return margins.select(
        "year",
        "country",
        "product",
        EXPORTED,
        F.when((F.col("_x_c") != 0) & (F.col("_x_p") != 0) & (F.col("_x") != 0), rca).alias("rca"),
    )


def trade_by_hs_chapter(flows: DataFrame) -> DataFrame:
    """Exports and imports per year, country and two-digit chapter."""
    kept = _valued(flows, "year").withColumn("chapter", hs_chapter(F.col("product")))
    return _traded(kept, "chapter")


def unit_values(flows: DataFrame) -> DataFrame:
    """Value per unit of quantity per (year, product), over flows with both."""
    kept = _valued(flows, "year", "product").where(
        is_number(F.col("quantity")) & (F.col("quantity") > 0)
    )
    sums = kept.groupBy("year", "product").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("value").alias("total_value"),
        F.sum("quantity").alias("total_quantity"),
    )
    return sums.withColumn(
        "unit_value", safe_ratio(F.col("total_value"), F.col("total_quantity"))
    )


def estimate_missing_quantities(flows: DataFrame) -> DataFrame:
    """Every flow, with a missing quantity (NULL or NaN) taken from its value and
    the unit value of its year and product, and whether it was.

    Flows whose value is not finite or below 0, or whose unit value is unknown, not
    finite or not above 0, stay as they are.
    """
    prices = unit_values(flows).select("year", "product", "unit_value")
    value, price = F.col("value"), F.col("unit_value")
    usable = is_finite(value) & (value >= 0) & is_finite(price) & (price > 0)
    estimated = F.coalesce(~is_number(F.col("quantity")) & usable, F.lit(False))
    return flows.join(prices, ["year", "product"], "left").select(
        "exporter",
        "importer",
        "product",
        "value",
        F.when(estimated, value / price).otherwise(F.col("quantity")).alias("quantity"),
        "year",
        estimated.alias("estimated"),
    )


def export_growth_sources(flows: DataFrame) -> DataFrame:
    """Each country's export growth on the year before, in three parts that add up
    to it: growth of the world's exports, how much faster the world's exports of
    the country's products grew, and what it won or lost of their markets.

    Flows count when they have a year, an exporter and a product, and a finite
    value above 0. The world's exports of a product in a year and the next come
    from windows over aggregated totals, at most countries x years rows each.
    """
    kept = flows.where(
        all_not_null("year", "exporter", "product") & is_finite(F.col("value")) & (F.col("value") > 0)
    )
    totals = kept.groupBy("year", F.col("exporter").alias("country"), "product").agg(F.sum("value").alias("x"))
    product = Window.partitionBy("product").orderBy("year")
    world_now, world_next = (F.sum("x").over(product.rangeBetween(step, step)) for step in (0, 1))
    grown = totals.withColumn("_as_world", F.col("x") * F.coalesce(world_next, F.lit(0.0)) / world_now)
    by_country = grown.groupBy("country", "year").agg(F.sum("x").alias("x"), F.sum("_as_world").alias("_as_world"))
    country = Window.partitionBy("country").orderBy("year")
    next_year = by_country.withColumn("_next", F.coalesce(F.sum("x").over(country.rangeBetween(1, 1)), F.lit(0.0)))

    # A row for each year, so neither join moves more than the yearly totals.
    world = totals.groupBy("year").agg(F.sum("x").alias("world"))
    following = world.select((F.col("year") - 1).alias("year"), F.col("world").alias("world_next"))
    compared = next_year.join(world.join(following, "year"), "year")
    growth = F.col("_next") / F.col("x") - 1
    world_effect = F.col("world_next") / F.col("world") - 1
    product_effect = F.col("_as_world") / F.col("x") - F.col("world_next") / F.col("world")
    return compared.select(
        "country",
        (F.col("year") + 1).alias("year"),
        F.round(growth, 9).alias("growth"),
        F.round(world_effect, 9).alias("world_effect"),
        F.round(product_effect, 9).alias("product_effect"),
        F.round(growth - world_effect - product_effect, 9).alias("share_effect"),
    )


def world_trade_by_year(flows: DataFrame) -> DataFrame:
    """World exports and imports per year; they differ only when a flow lacks
    a country."""
    kept = flows.where(F.col("year").isNotNull())
    number = is_number(F.col("value"))
    sums = kept.groupBy("year").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum(F.when(number & F.col("exporter").isNotNull(), F.col("value"))).alias(EXPORTED),
        F.sum(F.when(number & F.col("importer").isNotNull(), F.col("value"))).alias(IMPORTED),
    )
    return sums.select(
        "year",
        "flows",
        F.coalesce(F.col(EXPORTED), F.lit(0.0)).alias(EXPORTED),
        F.coalesce(F.col(IMPORTED), F.lit(0.0)).alias(IMPORTED),
    ).withColumn("gap", F.col(EXPORTED) - F.col(IMPORTED))


def compare_revisions(tagged_flows: DataFrame, old: str, new: str) -> DataFrame:
    """Exports per year and country under two revisions, side by side.

    `tagged_flows` carries a `revision` column and is already limited to the
    two revisions and the years compared.
    """
    kept = _valued(tagged_flows, "year", "exporter")
    sums = kept.groupBy("year", F.col("exporter").alias("country")).agg(
        F.sum(F.when(F.col("revision") == old, F.col("value"))).alias("exports_old"),
        F.sum(F.when(F.col("revision") == new, F.col("value"))).alias("exports_new"),
    )
    return sums.select(
        "year",
        "country",
        F.coalesce(F.col("exports_old"), F.lit(0.0)).alias("exports_old"),
        F.coalesce(F.col("exports_new"), F.lit(0.0)).alias("exports_new"),
    ).withColumn("difference", F.col("exports_new") - F.col("exports_old"))


def supplier_dependence(flows: DataFrame) -> DataFrame:
    """Per (year, importer, product): suppliers, the largest one and its share."""
    kept = _valued(flows, "year", "exporter", "importer", "product")
    by_supplier = kept.groupBy("year", "importer", "product", "exporter").agg(
        F.sum("value").alias("v")
    )
    # Largest value first; among equal values the lower code, hence -exporter.
    leader = F.max(F.struct(F.col("v"), (-F.col("exporter")).alias("neg"), F.col("exporter")))
    per_import = by_supplier.groupBy(
        "year", F.col("importer").alias("country"), "product"
    ).agg(
        F.sum("v").alias(IMPORTED),
        F.count(F.lit(1)).alias("suppliers"),
        leader.alias("_top"),
    )
    positive = per_import.where(F.col(IMPORTED) > 0)
    return positive.select(
        "year",
        "country",
        "product",
        IMPORTED,
        "suppliers",
        F.col("_top.exporter").alias("top_supplier"),
        (F.col("_top.v") / F.col(IMPORTED)).alias("top_share"),
    )


def export_trend_forecast(flows: DataFrame, forecast_year: int = 2024) -> DataFrame:
    """Least-squares line through each exporter's yearly totals.

    Uses Spark's regression aggregates, which accumulate centred moments, so
    the fit stays accurate with large values; the forecast is taken from the
    means (mean + slope * (year - mean year)) to avoid a large intercept.
    """
    totals = export_totals(flows)
    fit = totals.groupBy("country").agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_slope(F.col(EXPORTED), F.col("year").cast("double")).alias("slope"),
        F.avg(EXPORTED).alias("_mean_y"),
        F.avg(F.col("year").cast("double")).alias("_mean_x"),
    )
    return fit.where(F.col("years") >= 2).select(
        "country",
        "years",
        "slope",
        (F.col("_mean_y") + F.col("slope") * (F.lit(float(forecast_year)) - F.col("_mean_x"))).alias(
            "forecast"
        ),
    )


def approx_product_counts(flows: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct products per (year, exporter), HyperLogLog++."""
    kept = flows.where(all_not_null("year", "exporter", "product"))
    return kept.groupBy("year", F.col("exporter").alias("country")).agg(
        F.approx_count_distinct("product", rsd=relative_sd).alias("products")
    )


def approx_value_quantiles(flows: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimated median and 90th percentile of flow values per (year, product).

    Rank error is at most n / accuracy, so groups under `accuracy / 100`
    values get exact answers.
    """
    kept = _valued(flows, "year", "product")
    return kept.groupBy("year", "product").agg(
        F.count(F.lit(1)).alias("flows"),
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
        F.percentile_approx("value", 0.9, accuracy).alias("p90"),
    )
