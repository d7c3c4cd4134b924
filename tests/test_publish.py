"""Publishing replaces a table, also one the catalog has forgotten."""

import pytest

from flows import flows_df
from tradelens import jobs
from tradelens.operators import rankings
from tradelens.plans.pipeline import read_stored_flows, refresh_country_summary, revision_path, upsert_release_flows
from tradelens.plans.summaries import trade_summary_per_country
from tradelens.sinks.warehouse import latest_version, publish_table, switch_tables, write_flows, write_version
from tradelens.sources.landing import archive_flows
from tradelens.sources.releases import RunError
from tradelens.sources.tables import read_landed_lines, read_trade_flows


def test_second_publish_replaces_the_first(spark, tmp_path):
    location = str(tmp_path / "published")
    publish_table(flows_df(spark, [(1, 2, "p", 1.0, None, 2020)]), "published_once", location=location)
    publish_table(flows_df(spark, [(3, 4, "q", 2.0, None, 2021)] * 2), "published_once", location=location)
    rows = spark.table("published_once").collect()
    assert [(r["exporter"], r["year"]) for r in rows] == [(3, 2021), (3, 2021)]


def test_publish_over_files_left_by_an_earlier_session(spark, tmp_path):
    location = str(tmp_path / "left_behind")
    publish_table(flows_df(spark, [(1, 2, "p", 1.0, None, 2020)]), "left_behind", location=location)
    spark.sql("DROP TABLE left_behind")
    publish_table(flows_df(spark, [(5, 6, "r", 3.0, None, 2022)]), "left_behind", location=location)
    assert [r["exporter"] for r in spark.table("left_behind").collect()] == [5]


def test_failed_switch_leaves_all_tables_as_they_were(spark, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    flows_df(spark, [(1, 2, "p", 1.0, None, 2020)]).write.parquet(old)
    flows_df(spark, [(3, 4, "q", 2.0, None, 2021)]).write.parquet(new)
    switch_tables(spark, {"switched": old})
    with pytest.raises(Exception):
        switch_tables(spark, {"switched": new, "unseen": new, "not a name": new})
    assert [r["exporter"] for r in spark.table("switched").collect()] == [1]
    assert not spark.catalog.tableExists("unseen")
    switch_tables(spark, {"switched": new})
    assert [r["exporter"] for r in spark.table("switched").collect()] == [3]


def test_held_flows_survive_the_next_load(spark, tmp_path):
    path = str(tmp_path / "flows")
    held = spark.read.parquet(write_version(flows_df(spark, [(1, 2, "p", 1.0, None, 2020)]), path))
    newer = write_version(flows_df(spark, [(3, 4, "q", 2.0, None, 2021)]), path)
    assert latest_version(spark, path).endswith(newer.rpartition("/")[2])
    assert [r["exporter"] for r in held.collect()] == [1]


def test_unknown_revision_stops_a_job_before_it_publishes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = jobs.trade_summary_per_country(spark, root).count()
    with pytest.raises(RunError):
        jobs.trade_summary_per_country(spark, root, revision="hs17")
    assert spark.table("trade_summary_per_country").count() == rows


def test_refreshed_summary_keeps_other_years_when_a_new_year_is_null(spark, tmp_path):
    store = str(tmp_path / "flows")
    countries = spark.createDataFrame([("1", "One"), ("2", "Two")], "country_code string, country_name string")
    stored = [(1, 2, "p", 5.0, None, 2020), (1, 2, "p", 7.0, None, 2021), (2, 1, "p", 9.0, None, None)]
    write_flows(flows_df(spark, stored), store)
    publish_table(trade_summary_per_country(read_stored_flows(spark, store), countries), "summary_with_null_year")
    new = flows_df(spark, [(1, 2, "p", 70.0, None, 2021), (1, 2, "p", 3.0, None, None)])
    published = spark.table("summary_with_null_year")
    got = refresh_country_summary(spark, published, new, store, countries, "summary_with_null_year")
    full = trade_summary_per_country(read_stored_flows(spark, store), countries)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, full.collect()))
    assert {r["year"] for r in got.collect()} == {0, 2020, 2021}


def test_analyses_run_on_what_a_load_stored(spark, data_dir, tmp_path):
    root, store = f"{data_dir}/sf0.001", str(tmp_path)
    archive = "raw/HS17/BACI_HS17_V202501.zip"
    flows = archive_flows(read_landed_lines(spark, root), archive)
    for revision in ("HS17", "HS12"):
        write_version(flows.limit(5), revision_path(store, revision))
        write_version(flows, revision_path(store, revision))
    expected = sorted(map(repr, rankings.top_exporters(flows).collect()))
    assert sorted(map(repr, jobs.top_exporters(spark, store).collect())) == expected
    profile = jobs.flow_table_profile(spark, store).groupBy("revision").sum("rows").collect()
    assert sorted(map(tuple, profile)) == [("HS12", flows.count()), ("HS17", flows.count())]
    one_year = read_trade_flows(spark, store, years=[2021])
    assert "PartitionFilters: [isnotnull(year" in one_year._jdf.queryExecution().toString().replace("\n", "")
    with pytest.raises(FileNotFoundError):
        jobs.top_exporters(spark, store, revision="HS92")


def test_merging_the_same_release_again_changes_nothing(spark, tmp_path):
    stored = [(1, 2, "p", 5.0, None, 2020), (1, 2, "p", 7.0, None, 2021), (2, 1, None, 9.0, None, None), (3, 1, "q", 1.0, None, None)]
    new = [(1, 2, "p", 70.0, None, 2021), (1, 2, "p", 71.0, None, 2021), (2, 1, None, 3.0, None, None), (4, 1, "q", 8.0, None, 2022)]
    write_flows(flows_df(spark, stored), str(tmp_path))
    for _ in range(2):
        merged = upsert_release_flows(spark, flows_df(spark, new), str(tmp_path))
        assert sorted(map(repr, map(tuple, merged.collect()))) == sorted(map(repr, [stored[0], stored[3], *new]))
