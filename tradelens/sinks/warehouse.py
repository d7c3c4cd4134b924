"""Publishing results as warehouse tables and storing the fact table."""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.session import store_root


def publish_table(
    df: DataFrame,
    name: str,
    format: str | None = None,
    options: dict[str, str] | None = None,
    location: str | None = None,
) -> None:
    """Replace the table `name` with the rows of `df`.

    With no format the table goes to the session catalog as Parquet. Its
    files live at `location` (default: the store's `tables/<name>` folder),
    so a new session can replace a table that an earlier session published
    even when the catalog does not remember it. With a format, such as
    `jdbc` or `bigquery`, the rows are written through that data source with
    `options` (for example `url` and `dbtable`, or `table` and
    `temporaryGcsBucket`), in overwrite mode.
    """
    writer = df.write.mode("overwrite")
    if options:
        writer = writer.options(**options)
    if format is None:
        path = location or f"{store_root(df.sparkSession)}/tables/{name}"
        writer.format("parquet").option("path", path).saveAsTable(name)
    else:
        writer.format(format).save()


def publish_and_read(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    format: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish `df` as `name` and return what was published.

    In the catalog, the table shows the new rows once all of them are written,
    and readers of the old ones keep them. With a format, the rows go to that
    data source with `options`, which say where, and are read back from there.
    """
    if format is not None:
        publish_table(df, name, format, options)
        return spark.read.format(format).options(**(options or {})).load()
    folder = new_version(f"{store_root(spark)}/published/{name}")
    df.write.parquet(folder)
    switch_tables(spark, {name: folder})
    return spark.read.schema(df.schema).parquet(folder)


# How to write text files so that they are read back as they were.
_LOSSLESS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}
_FILE_FORMATS = ("parquet", "orc", "json", "csv")


def publish_views(
    views: dict[str, DataFrame],
    place: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Publish several results of one schema together, each row under its result's
    name in the first column, `view`. Returns what was published.

    Files go to a new folder in `place`, with a folder for each view. The job that
    writes them marks it complete at its end, and `read_views` takes the newest
    complete folder, so readers see all new views or all old ones. Other formats,
    such as `jdbc`, have no such mark: there the views are computed and kept in the
    folder `place` first, and then replace what `options` name in one write.
    """
    tagged = [df.select(F.lit(name).alias("view"), "*") for name, df in views.items()]
    everything = reduce(DataFrame.unionByName, tagged)
    spark = everything.sparkSession
    writer = everything.write.partitionBy("view").format(format if format in _FILE_FORMATS else "parquet")
    if format in _FILE_FORMATS:
        writer = writer.options(**(_LOSSLESS.get(format, {}) | (options or {})))
    writer.save(new_version(place))
    if format not in _FILE_FORMATS:
        staged = read_views(spark, place, everything.schema)
        staged.write.mode("overwrite").format(format).options(**(options or {})).save()
    return read_views(spark, place, everything.schema, format, options)


def read_views(
    spark: SparkSession,
    place: str,
    schema: StructType,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The newest complete views that `publish_views` left in `place`."""
    if format not in _FILE_FORMATS:
        return spark.read.format(format).options(**(options or {})).load().select(*schema.names)
    reader = spark.read.schema(schema).format(format).options(**(_LOSSLESS.get(format, {}) | (options or {})))
    return reader.load(latest_version(spark, place)).select(*schema.names)


def _location(spark: SparkSession, name: str) -> str | None:
    """Where the files of a published table are; None without such a table."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def _point_table(spark: SparkSession, name: str, folder: str) -> None:
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet")


def switch_tables(spark: SparkSession, folders: dict[str, str]) -> None:
    """Let each named table show the Parquet files of its new folder.

    The files are complete before, so readers never find a half-written table.
    If one switch fails, the tables switched before it go back to their old
    files. The old files stay, for readers that still hold them.
    """
    before: dict[str, str | None] = {}
    try:
        for name, folder in folders.items():
            old = _location(spark, name)
            _point_table(spark, name, folder)
            before[name] = old
    except Exception:
        for name, old in before.items():
            if old is None:
                spark.sql(f"DROP TABLE {name}")
            else:
                _point_table(spark, name, old)
        raise


def new_version(path: str) -> str:
    """A folder under `path` that sorts after all earlier ones."""
    return f"{path}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(flows: DataFrame, path: str, rebalance: bool = False) -> str:
    """Write a revision's fact table beside its earlier versions; return its
    folder. Readers find it once it is complete, and loads that run at the same
    time don't touch each other's files."""
    folder = new_version(path)
    write_flows(flows, folder, rebalance)
    return folder


def latest_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version under `path`."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = sorted(file.getPath().getParent().toString() for file in found or [])
    if not folders:
        raise FileNotFoundError(f"no complete version under {path}")
    return folders[-1]


def write_flows(flows: DataFrame, path: str, rebalance: bool = False) -> None:
    """Replace a revision's fact table with Parquet partitioned by year.

    The overwrite is static: every year of the revision is replaced, including
    years absent from the new data. Flows read from release files need no
    shuffle first, since each file holds one year. Flows that come out of a
    shuffle keyed by line (deduplicated landed lines) hold every year in every
    task; `rebalance` regroups them by year first, so each year is written as
    a few files of the advisory size instead of one file per task, with large
    years split across tasks.
    """
    if rebalance:
        flows = flows.hint("rebalance", "year")
    (
        flows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year")
        .parquet(path)
    )


def replace_years(flows: DataFrame, path: str, rebalance: bool = False) -> None:
    """Replace only the year partitions that occur in `flows`."""
    if rebalance:
        flows = flows.hint("rebalance", "year")
    (
        flows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )
