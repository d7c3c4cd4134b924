"""Hand-worked cases for prices, linked series, link survival and spheres."""

import math
from statistics import median

import pytest
from pyspark.sql import functions as F

from flows import flows_df
from tradelens.operators.histories import linked_export_history, trade_link_survival
from tradelens.operators.network import trade_spheres
from tradelens.operators.prices import exact_median, terms_of_trade, unit_value_outliers

NAN, INF = float("nan"), float("inf")


def test_terms_of_trade_are_fisher_indices(spark):
    rows = [
        # Country 1 exports a and b to 9, and imports c. New goods (d) don't count.
        (1, 9, "a", 10.0, 10.0, 2020), (1, 9, "a", 40.0, 20.0, 2021),
        (1, 9, "b", 30.0, 10.0, 2020), (1, 9, "b", 30.0, 10.0, 2021),
        (1, 9, "d", 99.0, 1.0, 2021), (1, 9, "a", NAN, 1.0, 2021), (1, 9, "a", 5.0, None, 2021),
        (9, 1, "c", 10.0, 5.0, 2020), (9, 1, "c", 10.0, 10.0, 2021), (None, 2, "c", 1.0, 1.0, 2021),
    ]
    found = {(r.year, r.country): r for r in terms_of_trade(flows_df(spark, rows)).collect()}
    assert set(found) == {(2021, 1), (2021, 9)}
    # Old basket: 2 * 10 + 3 * 10 against 40; new basket: 70 against 1 * 20 + 3 * 10.
    expected = math.sqrt(50 / 40 * 70 / 50)
    assert found[2021, 1].export_price == pytest.approx(expected)
    assert found[2021, 1].import_price == pytest.approx(0.5)
    assert found[2021, 1].terms_of_trade == pytest.approx(expected / 0.5)
    assert found[2021, 9].terms_of_trade == pytest.approx(0.5 / expected)


@pytest.mark.parametrize(
    "values",
    [[3.0], [1.0, 2.0], [5.0, -7.0, 5.0], [0.0001, 0.0002, 0.0003, 0.0004], [-1.5, 900.0, -1.5, 2.25, 2.25, 1e6], [4.0] * 6],
)
def test_exact_median_matches_sorting(spark, values):
    rows = [("x", v) for v in values] + [("other", 1.0)]
    found = exact_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v")
    assert {tuple(r) for r in found.collect()} == {("x", median(values), len(values)), ("other", 1.0, 1)}


def test_exact_median_of_many_values(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("k"), (F.hash("id") / 1e8).alias("v"))
    expected = {r.k: r.m for r in rows.groupBy("k").agg(F.median("v").alias("m")).collect()}
    found = {r.k: r["median"] for r in exact_median(rows, ["k"], "v").collect()}
    assert found == pytest.approx(expected, rel=1e-12)


def test_outliers_lie_far_from_the_usual_price(spark):
    usual = [(1, i, "a", 10.0 + i, 1.0, 2020) for i in range(11)]
    odd = [(2, 1, "a", 15000.0, 1.0, 2020), (None, 1, "a", 0.015, 1.0, 2020)]
    one_price = [(1, i, "b", 5.0, 1.0, 2020) for i in range(12)] + [(1, 2, "b", 5000.0, 1.0, 2020)]
    few = [(1, i, "c", 5.0 + i, 1.0, 2020) for i in range(8)] + [(1, 2, "c", 5000.0, 1.0, 2020)]
    unmeasured = [(1, 2, "a", 1e9, q, 2020) for q in (None, 0.0, NAN, INF)]
    flows = flows_df(spark, usual + odd + one_price + few + unmeasured)
    found = unit_value_outliers(flows).collect()
    assert {(r.exporter, r.score > 0) for r in found} == {(2, True), (None, False)} and len(found) == 2
    assert all(r.usual_unit_value == pytest.approx(15.0) for r in found)
    assert {r.product for r in unit_value_outliers(flows, least=9).collect()} == {"a", "c"}


def history(spark, rows):
    tagged = spark.createDataFrame(rows, "revision string, exporter int, year int, value double")
    return [tuple(r) for r in linked_export_history(tagged).orderBy("country", "year").collect()]


def test_history_links_older_revisions_by_growth(spark):
    old = [("HS12", 1, 2015, 4.0), ("HS12", 1, 2016, 5.0), ("HS12", 1, 2017, 10.0)]
    new = [("HS17", 1, 2017, 100.0), ("HS17", 1, 2018, 60.0), ("HS17", 1, 2018, 60.0)]
    expected = [(1, 2015, 40.0, "HS12"), (1, 2016, 50.0, "HS12"), (1, 2017, 100.0, "HS17"), (1, 2018, 120.0, "HS17")]
    assert history(spark, old + new) == expected
    # The level of an older revision, other revisions and odd values change nothing.
    scaled = [(r, c, y, v * 8) for r, c, y, v in old]
    ignored = [("HS22", 1, 2018, 7.0), ("HS17", 1, 2019, NAN), ("HS17", 1, 2020, None), ("HS17", None, 2018, 1.0)]
    assert history(spark, scaled + new + ignored) == expected


def test_history_ends_at_a_gap_and_needs_the_newest_revision(spark):
    rows = [
        ("HS17", 1, 2020, 3.0), ("HS92", 1, 2018, 1.0), ("HS92", 1, 2017, 1.0),
        ("HS92", 2, 2018, 1.0), ("HS92", 1, 2021, 9.0), ("HS92", 1, 2020, 9.0),
    ]
    assert history(spark, rows) == [(1, 2020, 3.0, "HS17")]


def test_survival_counts_spells_after_the_first_year(spark):
    def link(product, *years):
        return [(1, 2, product, 1.0, None, year) for year in years]

    rows = link("known before", 2000, 2001) + link("lasts", 2001, 2002, 2003, 2004)
    rows += link("returns", 2001, 2003) + link("returns", 2003) + link("late", 2004)
    rows += [(1, 2, "lasts", NAN, None, 2005), (1, 2, "lasts", 0.0, None, 2005), (3, 2, "late", 1.0, None, 2004)]
    found = [tuple(r) for r in trade_link_survival(flows_df(spark, rows)).orderBy("age").collect()]
    # Of three new spells seen for a year, the two of "returns" ended.
    assert found == [(1, 1, 3, 2, pytest.approx(1 / 3)), (1, 2, 1, 0, pytest.approx(1 / 3)), (1, 3, 1, 0, pytest.approx(1 / 3))]


def test_spheres_follow_main_markets_to_a_hub(spark):
    sent = {(1, 2): 5.0, (2, 3): 20.0, (3, 4): 40.0, (4, 3): 90.0, (5, 1): 1.0, (5, 4): 0.6, (7, 8): 3.0, (8, 7): 3.2}
    rows = [(a, b, "p", value, None, 2020) for (a, b), value in sent.items()]
    rows += [(6, 6, "p", 9.0, None, 2020), (1, 9, "p", INF, None, 2020), (1, 2, "p", 1.0, None, 2021)]
    found = {(r.year, r.country): tuple(r)[2:] for r in trade_spheres(flows_df(spark, rows)).collect()}
    assert found == {
        (2020, 1): (2, 3, 2),
        (2020, 2): (3, 3, 1),
        (2020, 3): (4, 3, 0),
        (2020, 4): (3, 3, 1),
        # 1.0 and 0.6 are both 1 in whole USD, so the lower code is the main market.
        (2020, 5): (1, 3, 3),
        # Of two equal markets, the lower code counts as larger.
        (2020, 7): (8, 7, 0),
        (2020, 8): (7, 7, 1),
        (2021, 1): (2, 2, 1),
        (2021, 2): (None, 2, 0),
    }


def test_no_flows_give_no_rows(spark):
    empty = flows_df(spark, [])
    for analysis in (terms_of_trade, unit_value_outliers, trade_link_survival, trade_spheres):
        assert analysis(empty).count() == 0
