"""Readers for a folder of Parquet tables, one `<name>.parquet` per table.

The folder holds the stored fact table with a `revision` column
(`trade_flows`), the two code lists, and the landing area of release archives
(`release_archives`, `landed_lines`). Each reader declares its schema, so no
footer is inferred, and returns only the columns a job asks for; filters on
`revision` and `year` reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.config import (
    ALLOWED_REVISIONS,
    DEFAULT_REVISION,
    DOWNLOADED_FILES_SCHEMA,
    FLOW_COLUMNS,
    FLOW_SCHEMA,
    LANDED_LINES_SCHEMA,
    RELEASE_ARCHIVES_SCHEMA,
)
from tradelens.sinks.warehouse import latest_version
from tradelens.sources.releases import require_revision

TRADE_FLOWS_SCHEMA = T.StructType(
    FLOW_SCHEMA.fields + [T.StructField("revision", T.StringType())]
)
COUNTRY_CODES_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_iso2", T.StringType()),
        T.StructField("country_iso3", T.StringType()),
    ]
)
PRODUCT_CODES_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("revision", T.StringType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(root, name))


def has_flat_flows(spark: SparkSession, root: str) -> bool:
    """Whether the folder has all its flows in one table, with their revision."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, "trade_flows"))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _read_stored_flows(spark: SparkSession, store: str, revision: str | None) -> DataFrame:
    """The newest versions of one or all revisions in a store."""
    tagged = []
    for name in ALLOWED_REVISIONS if revision is None else [revision]:
        try:
            version = latest_version(spark, f"{store.rstrip('/')}/flows/revision={name}")
        except FileNotFoundError:
            continue
        flows = spark.read.schema(FLOW_SCHEMA).parquet(version)
        tagged.append(flows.select(*FLOW_COLUMNS, F.lit(name).alias("revision")))
    if not tagged:
        raise FileNotFoundError(f"no flows of {revision or 'any revision'} in {store}")
    return reduce(DataFrame.unionByName, tagged)


def read_trade_flows(
    spark: SparkSession,
    root: str,
    revision: str | None = DEFAULT_REVISION,
    years: list[int] | None = None,
    with_revision: bool = False,
) -> DataFrame:
    """Flows of one revision (all revisions when `revision` is None).

    `root` is a folder of tables, or a store that loads have written to. Of a
    store, the newest complete version of each revision is read, and of that only
    the folders of the years asked for.
    """
    if revision is not None:
        require_revision(revision)
    if has_flat_flows(spark, root):
        flows = _read(spark, root, "trade_flows", TRADE_FLOWS_SCHEMA)
        if revision is not None:
            flows = flows.where(F.col("revision") == revision)
    else:
        flows = _read_stored_flows(spark, root, revision)
    if years is not None:
        flows = flows.where(F.col("year").isin(list(years)))
    columns = FLOW_COLUMNS + (["revision"] if with_revision else [])
    return flows.select(*columns)


def read_country_codes(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "country_codes", COUNTRY_CODES_SCHEMA).select(
        "country_code", "country_name"
    )


def read_product_codes(
    spark: SparkSession, root: str, revision: str | None = DEFAULT_REVISION
) -> DataFrame:
    codes = _read(spark, root, "product_codes", PRODUCT_CODES_SCHEMA)
    if revision is not None:
        codes = codes.where(F.col("revision") == require_revision(revision))
    return codes


def read_landed_lines(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    lines = _read(spark, root, "landed_lines", LANDED_LINES_SCHEMA)
    if archive is not None:
        lines = lines.where(F.col("archive") == archive)
    return lines


def read_release_archives(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "release_archives", RELEASE_ARCHIVES_SCHEMA)


def read_downloaded_files(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "downloaded_files", DOWNLOADED_FILES_SCHEMA)
