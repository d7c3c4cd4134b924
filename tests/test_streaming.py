"""Streams over a landing folder that fills in several deliveries, with late
and repeated lines, stopped and restarted in between."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradelens import jobs
from tradelens.operators.totals import trade_totals
from tradelens.sources.landing import archive_flows, dedupe_landed_lines
from tradelens.sources.tables import read_landed_lines
from tradelens.streaming import landing as streams

ARCHIVE = "raw/HS17/BACI_HS17_V202501.zip"


def _rows(df):
    return sorted(
        (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()),
        key=repr,
    )


def batch_totals(lines):
    """The totals of all lines, from the batch summary's own totals."""
    flows = archive_flows(lines, ARCHIVE).where(F.col("year").isNotNull())
    return trade_totals(flows).where(F.col("country") != 0)


def assert_close(found, expected):
    found, expected = ({(r[0], r[1]): tuple(r)[2:4] for r in df.collect()} for df in (found, expected))
    assert found.keys() == expected.keys()
    for key, totals in expected.items():
        assert found[key] == pytest.approx(totals), key


@pytest.fixture(scope="module")
def deliveries(spark, data_dir, tmp_path_factory):
    """The landed lines in three deliveries by landing order; every repeated
    copy lands in a later delivery than its first copy."""
    lines = read_landed_lines(spark, f"{data_dir}/sf0.001")
    order = F.row_number().over(Window.partitionBy("archive", "member", "line_no").orderBy("landed_at"))
    ranked = lines.withColumn("_copy", order).withColumn(
        "_part", F.when(F.col("_copy") > 1, F.lit(2)).otherwise(F.abs(F.hash("line_no")) % 2)
    )
    folder = tmp_path_factory.mktemp("deliveries")
    parts = []
    for part in range(3):
        path = str(folder / f"part{part}")
        ranked.where(F.col("_part") == part).drop("_copy", "_part").write.parquet(path)
        parts.append(path)
    return lines, parts


def _land(parts, landing, upto):
    import glob
    import shutil

    for part in parts[:upto]:
        for f in glob.glob(f"{part}/*.parquet"):
            target = f"{landing}/{part.rsplit('/', 1)[-1]}-{f.rsplit('/', 1)[-1]}"
            shutil.copyfile(f, target)


def test_stream_ingest_equals_batch_after_restart(spark, deliveries, tmp_path):
    lines, parts = deliveries
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ck = str(tmp_path / "flows"), str(tmp_path / "ck")
    _land(parts, str(landing), 2)
    streams.run_until_caught_up(
        streams.stream_ingest_flows(streams.landed_stream(spark, str(landing), 1), ARCHIVE, out, ck)
    )
    _land(parts[2:], str(landing), 1)
    streams.run_until_caught_up(
        streams.stream_ingest_flows(streams.landed_stream(spark, str(landing), 1), ARCHIVE, out, ck)
    )
    assert _rows(streams.read_ingested(spark, out)) == _rows(archive_flows(lines, ARCHIVE))


def test_stream_totals_and_progress(spark, deliveries, tmp_path):
    lines, parts = deliveries
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(parts, str(landing), 3)
    stream = streams.landed_stream(spark, str(landing), 2)
    streams.run_until_caught_up(
        streams.stream_country_totals(stream, ARCHIVE, str(tmp_path / "totals"), str(tmp_path / "ck1"))
    )
    totals = streams.read_country_totals(spark, str(tmp_path / "totals"))
    assert_close(totals, batch_totals(lines))

    for q in streams.stream_landing_progress(streams.landed_stream(spark, str(landing), 2), str(tmp_path / "p"), str(tmp_path / "ck2")):
        streams.run_until_caught_up(q)
    progress = {(r["archive"], r["member"]): (r["lines"], r["copies"]) for r in streams.read_landing_progress(spark, str(tmp_path / "p")).collect()}
    distinct = dedupe_landed_lines(lines).groupBy("archive", "member").agg(F.count(F.lit(1)), F.sum("copies")).collect()
    assert progress == {(r[0], r[1]): (r[2], r[3] - r[2]) for r in distinct}


def test_stream_totals_survive_a_restart(spark, deliveries, tmp_path):
    lines, parts = deliveries
    landing = tmp_path / "landing"
    landing.mkdir()
    target, ck = str(tmp_path / "totals"), str(tmp_path / "ck")
    for upto in (1, 3):
        _land(parts[upto - 1 : upto] if upto == 1 else parts[1:], str(landing), 3)
        streams.run_until_caught_up(
            streams.stream_country_totals(streams.landed_stream(spark, str(landing), 1), ARCHIVE, target, ck)
        )
    assert_close(streams.read_country_totals(spark, target), batch_totals(lines))


def test_totals_with_a_nan_are_zero_on_that_side_only(spark, tmp_path):
    """The lines are made up for the test."""
    texts = ["t,i,j,k,v,q", "2020,1,2,a,5,", "2020,1,3,a,NaN,", "2020,2,1,a,,", "2020,3,1,b,7,", ",1,2,a,9,"]
    rows = [(ARCHIVE, "BACI_x.csv", i, text) for i, text in enumerate(texts, 1)]
    lines = spark.createDataFrame(rows, "archive string, member string, line_no long, line string")
    lines.selectExpr("*", "timestamp'2025-01-01' AS landed_at").write.parquet(str(tmp_path / "landing"))
    stream = streams.landed_stream(spark, str(tmp_path / "landing"))
    streams.run_until_caught_up(streams.stream_country_totals(stream, ARCHIVE, str(tmp_path / "t"), str(tmp_path / "ck")))
    totals = {tuple(row) for row in streams.read_country_totals(spark, str(tmp_path / "t")).collect()}
    assert totals == {(2020, 1, 0.0, 7000.0), (2020, 2, 0.0, 5000.0), (2020, 3, 7000.0, 0.0)}


def test_jobs_go_on_where_they_stopped(spark, deliveries, data_dir, tmp_path, monkeypatch):
    lines, parts = deliveries
    landing = tmp_path / "landed_lines.parquet"
    landing.mkdir()
    root, own = str(tmp_path), str(tmp_path / "own")
    _land(parts, str(landing), 1)
    first = jobs.stream_ingest_flows(spark, root, ARCHIVE, own).count()
    jobs.stream_country_totals(spark, root, ARCHIVE)
    jobs.landing_progress(spark, root)
    assert 0 < first < archive_flows(lines, ARCHIVE).count()

    # A batch that stops after it has written is replayed by the next run.
    _land(parts[1:], str(landing), 2)
    replace = streams._replace_with_batch

    def stopping(target):
        def write(batch, batch_id):
            replace(target)(batch, batch_id)
            raise RuntimeError("stopped by the test")

        return write

    monkeypatch.setattr(streams, "_replace_with_batch", stopping)
    with pytest.raises(Exception, match="stopped by the test"):
        jobs.stream_country_totals(spark, root, ARCHIVE)
    monkeypatch.undo()
    assert_close(jobs.stream_country_totals(spark, root, ARCHIVE), batch_totals(lines))
    for _ in range(2):
        assert _rows(jobs.stream_ingest_flows(spark, root, ARCHIVE, own)) == _rows(archive_flows(lines, ARCHIVE))
    counts = dedupe_landed_lines(lines).groupBy("archive", "member").agg(F.count("*"), F.sum("copies") - F.count("*"))
    assert _rows(jobs.landing_progress(spark, root).select("archive", "member", "lines", "copies")) == _rows(counts)
