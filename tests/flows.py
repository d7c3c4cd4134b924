"""Building small flow tables for tests."""

from tradelens.config import FLOW_SCHEMA


def flows_df(spark, rows):
    """rows: (exporter, importer, product, value, quantity, year) tuples."""
    return spark.createDataFrame(rows, FLOW_SCHEMA)
