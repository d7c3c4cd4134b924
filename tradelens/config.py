"""Fixed vocabulary of the data: revisions, release tags and table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven editions of the Harmonized System the data is published under.
# Comparison is exact: case and spaces count.
ALLOWED_REVISIONS = ("HS92", "HS96", "HS02", "HS07", "HS12", "HS17", "HS22")

# Revision used when a run names none.
DEFAULT_REVISION = "HS17"

# Release tag suffixes after the four-digit year, in the order a release is
# looked for: first publication of the year, then its corrections.
RELEASE_SUFFIXES = ("01", "01b", "01c", "02", "02b", "02c", "03", "03b", "03c")

# Stored fact table, in the column order the ingest job writes. `year` is the
# partition column and comes last when the table is read back.
FLOW_SCHEMA = T.StructType(
    [
        T.StructField("exporter", T.IntegerType()),
        T.StructField("importer", T.IntegerType()),
        T.StructField("product", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)
FLOW_COLUMNS = [f.name for f in FLOW_SCHEMA.fields]

# Raw release CSV files: six positional columns with one-letter names.
RAW_FLOW_SCHEMA = T.StructType(
    [
        T.StructField("t", T.IntegerType()),
        T.StructField("i", T.IntegerType()),
        T.StructField("j", T.IntegerType()),
        T.StructField("k", T.StringType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("q", T.DoubleType()),
    ]
)

# Raw column name -> stored column name.
RAW_TO_FLOW_NAMES = {
    "t": "year",
    "i": "exporter",
    "j": "importer",
    "k": "product",
    "v": "value",
    "q": "quantity",
}

# Raw values are in thousands of US dollars; the fact table stores dollars.
VALUE_SCALE = 1000.0

LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

RELEASE_ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("revision", T.StringType()),
        T.StructField("release", T.StringType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

DOWNLOADED_FILES_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())]
)

COUNTRY_SUMMARY_COLUMNS = [
    "year",
    "total_exported_value",
    "total_imported_value",
    "trade_deficit",
    "country",
]
PRODUCT_SUMMARY_COLUMNS = [
    "year",
    "total_exported_value",
    "total_imported_value",
    "country",
    "HS_code",
]
