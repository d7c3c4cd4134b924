"""Physical plans: one scan of the facts, broadcast lookups, pushed filters."""

from tradelens import jobs
from tradelens.plans.summaries import trade_summary_per_country
from tradelens.sources.tables import read_country_codes, read_trade_flows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_country_summary_scans_once_and_broadcasts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    df = trade_summary_per_country(read_trade_flows(spark, root), read_country_codes(spark, root))
    physical = plan(df)
    fact_scans = [line for line in physical.splitlines() if "FileScan" in line and "exporter" in line]
    assert len(fact_scans) == 1
    assert "BroadcastHashJoin" in physical or "BroadcastExchange" in physical
    assert "SortMergeJoin" not in physical


def test_revision_filter_and_pruning_reach_the_scan(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    df = jobs.country_trade_totals(spark, root)
    physical = plan(df)
    assert "PushedFilters: [IsNotNull(revision), EqualTo(revision,HS17)]" in physical
    scan = [line for line in physical.splitlines() if "trade_flows" in line][0]
    assert "quantity" not in scan.split("ReadSchema")[-1]


def test_year_filter_reaches_the_scan(spark, data_dir):
    df = jobs.trade_summary_for_year(spark, f"{data_dir}/sf0.001", 2021)
    assert "EqualTo(year,2021)" in plan(df)


def test_year_filter_prunes_store_partitions(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from tradelens.plans.pipeline import read_stored_flows, revision_path
    from tradelens.sinks.warehouse import write_flows

    path = revision_path(str(tmp_path), "HS17")
    write_flows(read_trade_flows(spark, f"{data_dir}/sf0.001"), path)
    df = read_stored_flows(spark, path).where(F.col("year") == 2021)
    assert "PartitionFilters: [isnotnull(year" in plan(df)


def test_lookups_too_large_to_broadcast_give_the_same_rows(spark, data_dir):
    from tradelens.operators.lookups import decode_countries, decode_products
    from tradelens.operators.totals import product_trade_totals
    from tradelens.sources.tables import read_product_codes

    root = f"{data_dir}/odd"
    totals = product_trade_totals(read_trade_flows(spark, root))
    countries, products = read_country_codes(spark, root), read_product_codes(spark, root)
    small = sorted(map(repr, decode_products(decode_countries(totals, countries), products).collect()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = decode_products(decode_countries(totals, countries), products)
        assert "BroadcastExchange" not in plan(large)
        assert sorted(map(repr, large.collect())) == small
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def shuffles(df):
    """The shuffles of a plan, without those that another step reuses."""
    return sum(line.strip(" :+-*()0123456789").startswith("Exchange ") for line in plan(df).splitlines())


def test_releases_are_compared_with_one_shuffle(spark):
    from tradelens.operators.releases import flow_value_history, release_diff

    columns = "archive string, exporter int, importer int, product string, value double, year int"
    tagged = spark.createDataFrame([("a", 1, 2, "p", 1.0, 2020)], columns)
    assert shuffles(release_diff(tagged, "a", "b")) == 1
    assert shuffles(flow_value_history(tagged, [("1", "a"), ("2", "b")])) == 1


def test_no_step_gathers_a_whole_year(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (jobs.revealed_comparative_advantage, jobs.new_export_products, jobs.export_growth_sources):
        windows = [line for line in plan(job(spark, root)).splitlines() if " Window " in line]
        assert windows
        assert not any(line.split("], [")[1].startswith("year#") and "," not in line.split("], [")[1] for line in windows)


def test_landed_lines_are_shuffled_with_one_copy_of_their_text(spark):
    from datetime import datetime

    from tradelens.sources.landing import dedupe_landed_lines

    early, late = datetime(2024, 1, 1), datetime(2024, 1, 2)
    rows = [("b", late), ("d", early), ("c", early), (None, late)]
    lines = spark.createDataFrame(
        [("a", "m", 2, *row) for row in rows] + [("a", "m", 3, "e", early), ("a", "m", 3, "f", None)],
        "archive string, member string, line_no long, line string, landed_at timestamp",
    )
    first = dedupe_landed_lines(lines).select("line_no", "line")
    sent = next(line for line in plan(first).splitlines() if "partial_" in line).split("output=[")[1]
    assert len(sent.split(",")) == 4
    assert sorted(map(tuple, first.collect())) == [(2, "c"), (3, "f")]
