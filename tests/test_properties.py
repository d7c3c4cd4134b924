"""Properties of the totals over random flows rich in NULL, NaN and repeats."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flows import flows_df
from tradelens.operators.totals import (
    country_trade_totals,
    country_trade_totals_joined,
    product_trade_totals,
    product_trade_totals_joined,
)

codes = st.one_of(st.none(), st.integers(1, 4))
values = st.one_of(st.none(), st.just(float("nan")), st.integers(0, 50).map(float))
flow = st.tuples(codes, codes, st.one_of(st.none(), st.sampled_from(["01", "02"])), values, st.none(), st.one_of(st.none(), st.sampled_from([2020, 2021])))
finite_flow = st.tuples(st.integers(1, 4), st.integers(1, 4), st.sampled_from(["01", "02"]), st.integers(0, 50).map(float), st.none(), st.sampled_from([2020, 2021]))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=repr)


@SETTINGS
@given(st.lists(flow, max_size=25))
def test_single_pass_equals_join_form(spark, rows):
    flows = flows_df(spark, rows)
    assert _rows(country_trade_totals(flows)) == _rows(country_trade_totals_joined(flows))
    assert _rows(product_trade_totals(flows)) == _rows(product_trade_totals_joined(flows))


@SETTINGS
@given(st.lists(finite_flow, min_size=1, max_size=25))
def test_world_balance_and_product_sums(spark, rows):
    flows = flows_df(spark, rows)
    countries = country_trade_totals(flows).collect()
    for year in {r["year"] for r in countries}:
        ex = sum(r["total_exported_value"] for r in countries if r["year"] == year)
        im = sum(r["total_imported_value"] for r in countries if r["year"] == year)
        assert math.isclose(ex, im)
    products = product_trade_totals(flows).collect()
    for c in countries:
        parts = [p for p in products if p["year"] == c["year"] and p["country"] == c["country"]]
        assert math.isclose(sum(p["total_exported_value"] for p in parts), c["total_exported_value"])


@SETTINGS
@given(st.lists(finite_flow, min_size=1, max_size=25))
def test_swapping_directions_negates_the_balance(spark, rows):
    swapped = [(j, i, k, v, q, t) for i, j, k, v, q, t in rows]
    a = {(r["year"], r["country"]): r["trade_deficit"] for r in country_trade_totals(flows_df(spark, rows)).collect()}
    b = {(r["year"], r["country"]): r["trade_deficit"] for r in country_trade_totals(flows_df(spark, swapped)).collect()}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], -b[k], abs_tol=1e-9) for k in a)
