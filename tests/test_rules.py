"""Edge cases of the summary, parsing and release rules, one per rule."""

import datetime as dt
import math

import pytest

from flows import flows_df
from tradelens.operators.quality import repeated_flow_keys
from tradelens.operators.rankings import top_exporters
from tradelens.operators.totals import country_trade_totals, product_trade_totals
from tradelens.plans.summaries import trade_summary_per_country
from tradelens.sources.csv_files import raw_to_flows, read_products, read_raw_flows
from tradelens.sources.landing import archive_country_codes, archive_flows, flow_line_rejections, member_lines
from tradelens.sources.releases import RunError, chosen_archive, require_revision, select_release
from tradelens.config import LANDED_LINES_SCHEMA, RELEASE_ARCHIVES_SCHEMA


def coded(df):
    return sorted(
        (r["country"], r["total_exported_value"], r["total_imported_value"]) for r in df.collect()
    )


def test_null_keys_stay_on_separate_rows(spark):
    flows = flows_df(spark, [(None, 10, "p", 5.0, None, 2020), (10, None, "p", 7.0, None, 2020)])
    assert coded(country_trade_totals(flows)) == [(0, 0.0, 7.0), (0, 5.0, 0.0), (10, 7.0, 5.0)]


def test_null_product_stays_null_and_apart(spark):
    flows = flows_df(spark, [(1, 2, None, 5.0, None, 2020), (2, 1, None, 3.0, None, 2020)])
    rows = sorted(map(tuple, product_trade_totals(flows).collect()), key=repr)
    assert len(rows) == 4 and all(r[2] is None for r in rows)


def test_nan_in_a_group_makes_it_zero(spark):
    flows = flows_df(spark, [(1, 2, "p", 1.0, None, 2020), (1, 3, "p", float("nan"), None, 2020)])
    totals = {r["country"]: r["total_exported_value"] for r in country_trade_totals(flows).collect()}
    assert totals[1] == 0.0


def test_all_null_values_total_zero_and_self_trade_counts_twice(spark):
    flows = flows_df(spark, [(1, 2, "p", None, None, 2020), (3, 3, "p", 4.0, None, 2020)])
    got = {r["country"]: (r["total_exported_value"], r["total_imported_value"]) for r in country_trade_totals(flows).collect()}
    assert got[1] == (0.0, 0.0) and got[3] == (4.0, 4.0)


def test_repeated_flow_keys_get_more_tasks_as_flows_grow(spark):
    nan = float("nan")
    rows = [(1, 2, "a", value, None, 2020) for value in (5.0, 5.0, 6.0, nan, nan, None)]
    rows += [(None, 2, None, value, 1.0, None) for value in (0.0, -0.0)]
    once = flows_df(spark, [*rows, (1, 2, "b", 5.0, None, 2020)]).coalesce(1)
    small, large = repeated_flow_keys(once), repeated_flow_keys(once.unionByName(once).repartition(2))
    assert set(map(tuple, small.collect())) == {(2020, 1, 2, "a", 6, 2, 16.0), (None, None, 2, None, 2, 1, 0.0)}
    assert set(map(tuple, large.collect())) == {
        (2020, 1, 2, "a", 12, 8, 32.0),
        (2020, 1, 2, "b", 2, 1, 10.0),
        (None, None, 2, None, 4, 3, 0.0),
    }
    assert large.rdd.getNumPartitions() == 2 * small.rdd.getNumPartitions()


def test_repeated_and_non_numeric_lookup_codes(spark):
    # Made-up country names for the test.
    countries = spark.createDataFrame(
        [("10", "Arland"), ("010", "Arland again"), ("n/a", "Nowhere"), ("4.0", "Four")],
        "country_code string, country_name string",
    )
    flows = flows_df(spark, [(10, 4, "p", 1.0, None, 2020)])
    names = sorted((r["country"] or "") for r in trade_summary_per_country(flows, countries).collect())
    assert names == ["", "Arland", "Arland again"]


def test_top_exporters_break_ties_by_lower_code(spark):
    flows = flows_df(spark, [(7, 1, "p", 5.0, None, 2020), (3, 1, "p", 5.0, None, 2020), (9, 1, "p", 0.0, None, 2020)])
    rows = [(r["rank"], r["country"]) for r in top_exporters(flows, 10).orderBy("rank").collect()]
    assert rows == [(1, 3), (2, 7)]


def test_csv_flows_are_positional_and_permissive(spark, tmp_path):
    (tmp_path / "BACI_x.csv").write_text("t,j,i,k,v,q\n2020,1,2,000123,1.001\n2021,3,4,5,2,1,99\n")
    flows = raw_to_flows(read_raw_flows(spark, str(tmp_path))).orderBy("year").collect()
    assert (flows[0]["exporter"], flows[0]["importer"], flows[0]["product"]) == (1, 2, "000123")
    assert flows[0]["value"] == 1000.9999999999999 and flows[0]["quantity"] is None
    assert (flows[1]["exporter"], flows[1]["quantity"]) == (3, 1.0)


def test_lookup_csv_uses_doubled_quotes(spark, tmp_path):
    (tmp_path / "product_codes_x.csv").write_text('code,description\n730411,"Pipes 2"" wide, steel"\n')
    row = read_products(spark, str(tmp_path)).collect()[0]
    assert (row["code"], row["description"]) == ("730411", 'Pipes 2" wide, steel')


def test_csv_glob_without_match_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        read_raw_flows(spark, str(tmp_path)).collect()


def _lines(spark, member, texts, archive="a.zip", copies=()):
    stamp = dt.datetime(2025, 1, 1)
    rows = [(archive, member, i + 1, t, stamp) for i, t in enumerate(texts)]
    rows += [(archive, member, n, texts[n - 1], stamp + dt.timedelta(hours=5)) for n in copies]
    return spark.createDataFrame(rows, LANDED_LINES_SCHEMA)


def test_flow_lines_parse_by_position(spark):
    lines = _lines(
        spark,
        "BACI_x.csv",
        ["﻿t,i,j,k,v,q", '2019,4,8,"012345",1.5,NA', "2019.0,4,8,1,2,-", "",
         "2020,+7,9,55,NaN,-Inf", "2020,1,2,3,4", "2020,1,2,3,4,5,6,7", "99999999999,1,2,3, 1e3 ,x"],
        copies=(2,),
    )
    got = archive_flows(lines, "a.zip").orderBy("value").collect()
    assert len(got) == 6
    by_product = {r["product"]: r for r in got}
    assert by_product["012345"]["value"] == 1500.0 and by_product["012345"]["quantity"] is None
    assert by_product["1"]["year"] is None and by_product["1"]["quantity"] is None
    assert math.isnan(by_product["55"]["value"]) and by_product["55"]["quantity"] == float("-inf")
    assert by_product["55"]["exporter"] == 7
    threes = sorted(
        ((r["year"] or 0, r["value"], r["quantity"] or 0.0) for r in got if r["product"] == "3")
    )
    assert threes == [(0, 1e6, 0.0), (2020, 4000.0, 0.0), (2020, 4000.0, 5.0)]


def test_rejections_name_the_first_failed_check(spark):
    lines = _lines(
        spark,
        "BACI_x.csv",
        ["t,i,j,k,v,q", "2019,4,8,1,1.5,NA", "2019,4,8,1,1.5", "x,4,8,1,1,1", "2019,n/a,8,1,1,1",
         "2019,4,?,1,1,1", "2019,4,8,,1,1", "2019,4,8,1,NA,1", "2019,4,8,1,1,-", "2019,4,8,1,1,"],
    )
    reasons = {r["line_no"]: r["reason"] for r in flow_line_rejections(member_lines(lines, "a.zip", "BACI")).collect()}
    assert reasons == {3: "fields", 4: "year", 5: "exporter", 6: "importer", 7: "product", 8: "value", 9: "quantity"}


def test_country_list_reads_quoted_fields_by_header(spark):
    # Made-up country names for the test.
    lines = _lines(
        spark,
        "country_codes_V1.csv",
        ["country_name,country_code", '"The ""Free"" Isles, x",21', '"  Salegard ",035', ",44"],
    )
    rows = sorted(tuple(r) for r in archive_country_codes(lines, "a.zip").collect())
    assert rows == [("035", "  Salegard "), ("21", 'The "Free" Isles, x'), ("44", None)]


def _archives(spark, tags):
    stamp = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(f"raw/HS17/{t}.zip", "HS17", t, 1, stamp, "ok") for t in tags], RELEASE_ARCHIVES_SCHEMA
    )


def test_release_policies(spark):
    chosen = {
        (r["revision"], r["policy"]): r["release"]
        for r in select_release(spark, _archives(spark, ["202401b", "202501", "202502"]), 2025).collect()
    }
    assert chosen[("HS17", "first")] == "202501" and chosen[("HS17", "latest")] == "202502"
    assert chosen[("HS22", "first")] is None and len(chosen) == 14


def test_release_falls_back_a_year_then_fails(spark):
    archives = _archives(spark, ["202401b"])
    assert chosen_archive(spark, archives, "HS17", 2025, "first")[0] == "202401b"
    with pytest.raises(RunError):
        chosen_archive(spark, archives, "HS17", 2026, "first")


def test_revision_rules():
    assert require_revision() == "HS17"
    for bad in ("hs17", "HS17 ", "HS18"):
        with pytest.raises(RunError):
            require_revision(bad)


def test_overwrite_replaces_every_year_of_one_revision_only(spark, tmp_path):
    from tradelens.plans.pipeline import read_stored_flows, revision_path
    from tradelens.sinks.warehouse import write_flows

    store = str(tmp_path)
    write_flows(flows_df(spark, [(1, 2, "p", 1.0, None, 2020)]), revision_path(store, "HS17"))
    write_flows(flows_df(spark, [(1, 2, "p", 1.0, None, 2019)]), revision_path(store, "HS12"))
    write_flows(flows_df(spark, [(1, 2, "p", 2.0, None, 2021)]), revision_path(store, "HS17"))
    assert [r["year"] for r in read_stored_flows(spark, revision_path(store, "HS17")).collect()] == [2021]
    assert [r["year"] for r in read_stored_flows(spark, revision_path(store, "HS12")).collect()] == [2019]


def test_jobs_refuse_an_invalid_revision_before_reading(spark, tmp_path):
    from tradelens import jobs

    missing = str(tmp_path / "no_tables_here")
    with pytest.raises(RunError):
        jobs.validate_revision(spark, missing, "HS18")
    with pytest.raises(RunError):
        jobs.refresh_trade_tables(spark, missing, revision="hs17")
