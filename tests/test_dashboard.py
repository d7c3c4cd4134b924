"""The dashboard's views: computed from what was stored, published all at once."""

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows
from tradelens import jobs
from tradelens.operators import rankings
from tradelens.reference_sql import statement
from tradelens.sinks.warehouse import publish_and_read, publish_views, read_views
from tradelens.sources.releases import RunError


def expected_rows(root, scratch):
    """The SQL of each view over the flows that the SQL of the load gives."""
    import duckdb

    columns, rows = duckdb_rows(statement("ingest_flows"), root)
    kinds = {"product": "VARCHAR", "value": "DOUBLE", "quantity": "DOUBLE"}
    con = duckdb.connect()
    con.execute(f"CREATE TABLE f ({', '.join(f'{name} {kinds.get(name, 'INTEGER')}' for name in columns)})")
    con.executemany(f"INSERT INTO f VALUES ({', '.join('?' * len(columns))})", rows)
    con.execute(f"COPY (SELECT *, 'HS17' AS revision FROM f) TO '{scratch}/flows.parquet'")

    def view(name):
        found, rows = duckdb_rows(statement(name), root, trade_flows=f"{scratch}/flows.parquet")
        return [dict(zip(found, row)) for row in rows]

    deficits = [("deficit", r["year"], None, None, r["country"], r["trade_deficit"]) for r in view("deficit_countries")]
    tops = [
        (side, r["year"], r["product"], r["rank"], r["country"], r[total])
        for side, total in (("exporters", "total_exported_value"), ("importers", "total_imported_value"))
        for r in view(f"top_{side}")
    ]
    return deficits + tops


def rounded(rows):
    return sorted(((*row[:-1], f"{row[-1]:.6e}") for row in map(tuple, rows)), key=repr)


def test_failing_view_leaves_the_old_ones(spark, data_dir, tmp_path, monkeypatch):
    root, place = f"{data_dir}/sf0.001", str(tmp_path)
    before = jobs.publish_dashboard_tables(spark, root, place=place, n=2)
    failing = lambda flows, n: rankings._top_traders(flows, "importer", "total_imported_value", n).withColumn(
        "total_imported_value", F.raise_error(F.lit("made to fail")).cast("double")
    )
    monkeypatch.setattr(rankings, "top_importers", failing)
    with pytest.raises(Exception, match="made to fail"):
        jobs.publish_dashboard_tables(spark, root, place=place, n=3)
    assert rounded(read_views(spark, place, before.schema).collect()) == rounded(before.collect())


def test_text_formats_keep_spaces_quotes_and_nulls(spark, tmp_path):
    rows = [(" a ", 1.5), ('say "x", \\', float("inf")), (None, None), ("", -0.0)]
    df = spark.createDataFrame(rows, "product string, value double")
    for format in ("csv", "json"):
        published = publish_views({"one": df, "two": df.limit(0)}, str(tmp_path / format), format)
        assert sorted(map(repr, published.collect())) == sorted(map(repr, df.select(F.lit("one").alias("view"), "*").collect()))


def test_unusable_releases_stop_the_run(spark, data_dir):
    for refused in ({"revision": "HS12"}, {"revision": "hs17"}, {"as_of_year": 2001}):
        with pytest.raises(RunError):
            jobs.publish_dashboard_tables(spark, f"{data_dir}/sf0.001", **refused)


def test_summaries_go_to_any_format(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    options = {"path": str(tmp_path / "summary"), "header": "true", "inferSchema": "true"}
    elsewhere = jobs.trade_summary_per_country(spark, root, format="csv", options=options)
    assert elsewhere.count() == jobs.trade_summary_per_country(spark, root).count()


def test_rows_that_were_published_earlier_stay_readable(spark):
    first = publish_and_read(spark, spark.range(3), "republished")
    publish_and_read(spark, spark.range(5), "republished")
    assert (first.count(), spark.table("republished").count()) == (3, 5)


def test_comparisons_refuse_unknown_revisions(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (jobs.compare_revisions, jobs.revision_code_changes):
        for names in ({"old": "hs12"}, {"new": "HS18"}):
            with pytest.raises(RunError):
                job(spark, root, **names)


def test_strict_load_stores_what_passes_as_the_revision(spark, data_dir):
    from tradelens.plans.pipeline import revision_flows
    from tradelens.session import store_root

    root = f"{data_dir}/sf0.001"
    everything = jobs.ingest_flows(spark, root).count()
    rejected = jobs.quarantine_flow_lines(spark, root).count()
    assert rejected > 0
    assert revision_flows(spark, store_root(spark), "HS17").count() == everything - rejected
