"""Release CSV files as delivered: flows and the two code lists.

Flows are read by position with a fixed schema (header names are ignored),
permissively: a field that does not parse becomes NULL and the row stays.
Code lists are read with every column as text, RFC 4180 quoting, and only
the key and label columns kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.config import FLOW_COLUMNS, RAW_FLOW_SCHEMA, RAW_TO_FLOW_NAMES, VALUE_SCALE


def read_raw_flows(spark: SparkSession, folder: str, pattern: str = "BACI*.csv", **options) -> DataFrame:
    """Every flow file in `folder` as one table of t, i, j, k, v, q.

    A glob that matches nothing is an error. Extra reader options (such as
    `mode`) pass through to the CSV reader.
    """
    reader = spark.read.schema(RAW_FLOW_SCHEMA).option("header", True).option("mode", "PERMISSIVE")
    if options:
        reader = reader.options(**options)
    return reader.csv(f"{folder.rstrip('/')}/{pattern}")


def rename_flows(raw: DataFrame) -> DataFrame:
    """The six raw columns under the fact table's names."""
    return raw.withColumnsRenamed(RAW_TO_FLOW_NAMES)


def value_to_usd(flows: DataFrame) -> DataFrame:
    """Value from thousands of dollars to dollars, per row, unrounded."""
    return flows.withColumn("value", F.col("value") * F.lit(VALUE_SCALE))


def raw_to_flows(raw: DataFrame) -> DataFrame:
    return value_to_usd(rename_flows(raw)).select(*FLOW_COLUMNS)


def _read_lookup(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .csv(f"{folder.rstrip('/')}/{pattern}")
    )


def read_countries(spark: SparkSession, folder: str, pattern: str = "country_codes_*.csv") -> DataFrame:
    """(country_code, country_name) as text; other columns dropped."""
    return _read_lookup(spark, folder, pattern).select("country_code", "country_name")


def read_products(spark: SparkSession, folder: str, pattern: str = "product_codes_*.csv") -> DataFrame:
    """(code, description) as text, leading zeros kept."""
    return _read_lookup(spark, folder, pattern).select("code", "description")
