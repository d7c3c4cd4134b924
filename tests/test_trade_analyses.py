"""Hand-worked cases for histories, opportunities, growth, volumes and categories."""

import itertools
import math

import numpy as np
import pytest

from flows import flows_df
from tradelens import jobs
from tradelens.operators import indicators, network
from tradelens.operators.releases import flow_value_history
from tradelens.sources.releases import RunError

NAN = float("nan")


def history(spark, values):
    """Runs of one flow whose rows have these values in successive releases."""
    rows = [(f"a{i}", 1, 2, "p", v, 2020) for i, some in enumerate(values) for v in some]
    tagged = spark.createDataFrame(rows, "archive string, exporter int, importer int, product string, value double, year int")
    releases = [(f"r{i}", f"a{i}") for i in range(len(values))]
    runs = flow_value_history(tagged, releases).orderBy("from_release").collect()
    return [(row.value, row.from_release, row.until_release) for row in runs]


def test_history_starts_a_new_run_when_a_value_changes_or_returns(spark):
    assert history(spark, [[5.0], [2.0, 3.0], [6.0], [], [6.0]]) == [(5.0, "r0", "r2"), (6.0, "r2", "r3"), (6.0, "r4", None)]
    assert history(spark, [[], [1.0], [1.0 + 1e-12]]) == [(1.0, "r1", None)]


def test_history_compares_missing_and_odd_values(spark):
    runs = history(spark, [[None], [None], [0.0], [NAN], [NAN, 1.0], [math.inf], [math.inf]])
    assert [(f, u) for _, f, u in runs] == [("r0", "r2"), ("r2", "r3"), ("r3", "r5"), ("r5", None)]
    assert runs[0][0] is None and math.isnan(runs[2][0])


def test_history_leaves_out_other_archives(spark):
    tagged = spark.createDataFrame([("x", 1, 2, "p", 1.0, 2020)], "archive string, exporter int, importer int, product string, value double, year int")
    assert flow_value_history(tagged, []).count() == flow_value_history(tagged, [("r", "y")]).count() == 0


def dense_opportunities(matrix, n):
    """Ranked (country, product, density), each proximity counted on its own."""
    countries, products = matrix.shape
    held = matrix.sum(axis=0)

    def proximity(p, q):
        return 0 if p == q else sum(matrix[:, p] * matrix[:, q]) / max(held[p], held[q])

    rows = []
    for c in range(countries):
        found = []
        for p in range(products):
            total = sum(proximity(p, q) for q in range(products))
            near = sum(proximity(p, q) for q in range(products) if matrix[c, q])
            if not matrix[c, p] and near:
                found.append((-round(near / total, 9), f"{p:06}"))
        rows += [(c, rank, product, -density) for rank, (density, product) in enumerate(sorted(found)[:n], 1)]
    return rows


@pytest.mark.parametrize("at_once", [3, 512])
def test_opportunities_equal_a_dense_computation(spark, monkeypatch, at_once):
    monkeypatch.setattr(network, "_PRODUCTS_AT_ONCE", at_once)
    matrix = np.random.default_rng(3).random((9, 14)) < 0.3
    matrix = matrix[matrix.any(axis=1)][:, matrix.any(axis=0)].astype(int)
    cells = [(2020, c, f"{p:06}", 1.0 + p if matrix[c, p] else 0.99) for c, p in itertools.product(*map(range, matrix.shape))]
    cells += [(2021, 1, "000001", 2.0), (2021, 2, "000001", NAN), (2021, 3, "000002", None)]
    rca = spark.createDataFrame(cells, "year int, country int, product string, rca double")
    rows = network.export_opportunities(rca, 4).orderBy("country", "rank").collect()
    assert [(r.country, r.rank, r.product, pytest.approx(r.density, abs=2e-9)) for r in rows] == dense_opportunities(matrix, 4)
    assert {r.year for r in rows} == {2020}


def test_growth_splits_into_world_mix_and_share(spark):
    # World: 100 -> 150; product a 60 -> 120, product b 40 -> 30. Country 1 sells both.
    flows = [
        (1, 9, "a", 30.0, None, 2020), (2, 9, "a", 30.0, None, 2020), (1, 9, "b", 10.0, None, 2020), (2, 9, "b", 30.0, None, 2020),
        (1, 9, "a", 50.0, None, 2021), (2, 9, "a", 70.0, None, 2021), (2, 9, "b", 30.0, None, 2021),
        (1, 9, "a", -5.0, None, 2021), (1, 9, "a", NAN, None, 2020), (1, 9, None, 7.0, None, 2020), (3, 9, "a", 1.0, None, 2030),
    ]
    rows = {r.country: r for r in indicators.export_growth_sources(flows_df(spark, flows)).collect()}
    assert set(rows) == {1, 2} and {r.year for r in rows.values()} == {2021}
    one = rows[1]
    assert (one.growth, one.world_effect) == (0.25, 0.5)
    assert one.product_effect == pytest.approx((30 * 2 + 10 * 0.75) / 40 - 1.5, abs=1e-9)
    for row in rows.values():
        assert row.world_effect + row.product_effect + row.share_effect == pytest.approx(row.growth, abs=3e-9)


def test_quantities_are_estimated_where_a_price_is_known(spark):
    reported = [(1, 2, "a", 30.0, 10.0, 2020), (1, 2, "a", 10.0, 10.0, 2020), (1, 2, "b", -4.0, 2.0, 2020), (1, 2, "c", math.inf, 1.0, 2020)]
    missing = {
        (1, 2, "a", 8.0, None, 2020): 4.0,
        (1, 2, "a", 8.0, NAN, 2020): 4.0,
        (1, 2, "a", 0.0, None, 2020): 0.0,
        (1, 2, "a", -8.0, None, 2020): None,
        (1, 2, "a", math.inf, None, 2020): None,
        (1, 2, "a", None, None, 2020): None,
        (1, 2, "a", 8.0, None, 2021): None,
        (1, 2, "a", 8.0, None, None): None,
        (1, 2, "b", 8.0, None, 2020): None,
        (1, 2, "c", 8.0, None, 2020): None,
        (1, 2, None, 8.0, None, 2020): None,
    }
    flows = flows_df(spark, [*reported, *missing, *reported])
    found = indicators.estimate_missing_quantities(flows).collect()
    assert len(found) == len(reported) * 2 + len(missing)
    assert sorted(r.quantity for r in found if r.estimated) == sorted(q for q in missing.values() if q is not None)
    assert sum(r.quantity is None for r in found) == sum(q is None for q in missing.values())


def test_categories_are_whole_words_in_any_case(spark):
    texts = ["Coffee; not roasted", "coffees", "Écoffee", "de-COFFEE-in", "coffee2", "tea", None, "(coffee", "coffee"]
    codes = spark.createDataFrame([(f"{i}", t) for i, t in enumerate(texts)] + [("0", "coffee")], "code string, description string")
    assert {r.code for r in indicators.category_codes(codes, "coffee").collect()} == {"0", "3", "7", "8"}
    odd = spark.createDataFrame([("1", r"a.b\E*"), ("2", "aXb")], "code string, description string")
    assert [r.code for r in indicators.category_codes(odd, r"a.b\E*").collect()] == ["1"]
    flows = flows_df(spark, [(1, 2, "0", 5.0, None, 2020), (1, None, "0", 1.0, None, 2020), (1, 2, "00", 9.0, None, 2020)])
    assert sorted(map(tuple, indicators.category_trade(flows, codes, "coffee").collect())) == [(2020, 1, 6.0, 0.0), (2020, 2, 0.0, 5.0)]


def test_two_way_trade(spark):
    flows = flows_df(spark, [(1, 2, "a", 6.0, None, 2020), (2, 1, "a", 2.0, None, 2020), (1, 2, "b", 2.0, None, 2020)])
    rows = {r.country: r for r in indicators.intra_industry_trade(flows).collect()}
    assert (rows[1].total_trade, rows[1].matched_trade, rows[1].gl_index) == (10.0, 4.0, 0.4)
    assert rows[2].gl_index == 0.4


def test_preview_leaves_what_is_published_alone(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    published = jobs.refresh_trade_tables(spark, root)
    preview = jobs.trade_summary_latest_release(spark, root)
    assert sorted(map(repr, preview.collect())) != sorted(map(repr, published.collect()))
    assert spark.table("trade_summary_per_country").count() == published.count()
    for refused in ({"revision": "HS12"}, {"revision": "HS96", "as_of_year": 2020}, {"revision": "x"}):
        with pytest.raises(RunError):
            jobs.trade_summary_latest_release(spark, root, **refused)


def test_a_release_goes_live_only_if_every_year_is_close(spark, data_dir):
    def rows(summary):
        return sorted((r.year, r.country or "", f"{r.total_exported_value:.6e}") for r in summary.collect())

    def published():
        return rows(spark.table("trade_summary_per_country"))

    root = f"{data_dir}/sf0.001"
    before = rows(jobs.refresh_trade_tables(spark, root))
    refused = jobs.switch_to_latest_release(spark, root, limit=0.0).collect()
    assert not all(row.accepted for row in refused)
    assert published() == before
    accepted = jobs.switch_to_latest_release(spark, root, limit=1e9).collect()
    assert all(row.accepted for row in accepted) and len(accepted) == len(refused)
    assert published() == rows(jobs.trade_summary_latest_release(spark, root)) != before
    with pytest.raises(RunError):
        jobs.switch_to_latest_release(spark, root, revision="HS12")
