"""Structured Streaming over the landing area.

Landed lines arrive as Parquet files in a landing folder, late, out of order
and sometimes twice. These queries keep the fact table and running totals in
step with the landing area. Each query has a checkpoint location, so a
restart resumes from the last committed batch without losing or repeating
lines; `run_until_caught_up` processes what has landed and stops.

Copies of a line are recognised by (archive, member, line_no) with
`dropDuplicates` and no watermark: a copy is skipped however late it comes.
That state grows with the number of distinct lines, so on a cluster use the
RocksDB state store (`spark.sql.streaming.stateStore.providerClass`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelens.config import FLOW_COLUMNS, FLOW_SCHEMA, LANDED_LINES_SCHEMA
from tradelens.functions.values import zero_if_missing
from tradelens.sinks.warehouse import latest_version
from tradelens.sources.landing import LINE_KEY, parse_flow_lines, top_level_csv
from tradelens.operators.totals import EXPORTED, IMPORTED, by_direction, directional_sums


def source_pattern(path: str) -> str:
    """A file-source path for `path`: a landing folder as is, a single file
    as a glob that matches exactly that file (file sources list folders)."""
    if os.path.isdir(path) or "://" in path and not path.endswith(".parquet"):
        return path
    folder, name = os.path.split(path.rstrip("/"))
    return f"{folder}/[{name[0]}]{name[1:]}"


def landed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed lines from a folder (or file) of Parquet."""
    reader = spark.readStream.schema(LANDED_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_pattern(path))


def distinct_flow_lines(lines: DataFrame, archive: str) -> DataFrame:
    """Each flow-member line of `archive` once, whenever its copies arrive."""
    selected = lines.where((F.col("archive") == archive) & top_level_csv(prefix="BACI"))
    return selected.dropDuplicates(LINE_KEY)


def distinct_flows(lines: DataFrame, archive: str) -> DataFrame:
    """Typed flows of `archive`, one per distinct line, parsed as each line
    first arrives (copies of a line carry the same text)."""
    parsed = parse_flow_lines(distinct_flow_lines(lines, archive), keep=LINE_KEY)
    return parsed.select(*FLOW_COLUMNS)


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_flows(
    lines: DataFrame, archive: str, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append newly landed flow lines of `archive` to the year-partitioned
    fact table at `table_path` (exactly once, through the file sink's log)."""
    flows = distinct_flows(lines, archive)
    writer = (
        flows.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("year")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(FLOW_SCHEMA).parquet(table_path).select(*FLOW_COLUMNS)


def running_country_totals(lines: DataFrame, archive: str) -> DataFrame:
    """Streaming (year, country) export and import totals of `archive`.

    NULL values are skipped, and a NaN makes its sum NaN.
    """
    flows = distinct_flows(lines, archive)
    stacked = by_direction(flows.where(F.col("year").isNotNull()), "year", "value").where(
        F.col("country").isNotNull()
    )
    return stacked.groupBy("year", "country").agg(
        *directional_sums(F.col("exporting"), F.col("value"))
    )


def _replace_with_batch(target: str):
    """Writes each batch's whole result to a folder of its own in `target`.

    A batch that is replayed after a stop writes to its old folder again. Readers
    take the newest complete one, so they never see half a result. Of the folders
    that this run has written, the last two stay.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{target}/version={batch_id:020d}"
        batch.write.mode("overwrite").parquet(folder)
        if folder not in written:
            written.append(folder)
        while len(written) > 2:
            path = batch.sparkSession._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            path.getFileSystem(batch.sparkSession._jsc.hadoopConfiguration()).delete(path, True)

    return write


def stream_country_totals(
    lines: DataFrame, archive: str, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the totals table at `target` current as lines land.

    The result is bounded by countries x years, so each batch writes all of it
    (complete mode), see `_replace_with_batch`.
    """
    writer = (
        running_country_totals(lines, archive)
        .writeStream.outputMode("complete")
        .foreachBatch(_replace_with_batch(target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_country_totals(spark: SparkSession, target: str) -> DataFrame:
    """The totals as of the last complete batch. As in the published summaries, a
    total without values, or with a NaN among them, is 0."""
    totals = spark.read.parquet(latest_version(spark, target))
    return totals.select("year", "country", *[zero_if_missing(F.col(side)).alias(side) for side in (EXPORTED, IMPORTED)])


def stream_landing_progress(
    lines: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Per (archive, member): rows landed with first and last landing time,
    and distinct lines. Two queries, since the distinct count needs a
    deduplicated stream; both results are bounded by the member count, and each
    batch writes all of them."""
    rows = lines.groupBy("archive", "member").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    distinct = lines.dropDuplicates(LINE_KEY).groupBy("archive", "member").agg(
        F.count(F.lit(1)).alias("lines")
    )
    queries = []
    for name, df in (("rows", rows), ("lines", distinct)):
        writer = (
            df.writeStream.outputMode("complete")
            .foreachBatch(_replace_with_batch(f"{target}/{name}"))
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def read_landing_progress(spark: SparkSession, target: str) -> DataFrame:
    rows, lines = (spark.read.parquet(latest_version(spark, f"{target}/{part}")) for part in ("rows", "lines"))
    joined = rows.join(lines, ["archive", "member"])
    return joined.select(
        "archive",
        "member",
        "lines",
        (F.col("rows") - F.col("lines")).alias("copies"),
        "first_landed_at",
        "last_landed_at",
    )
