"""Documents dealt to shards of nearly equal size.

Keys sampled in proportion to document size give the splitters of many ranges
of about equal size; a range that comes out overfull, because one key fills it,
is subdivided. With the size of every range known, each document's place in the
whole order follows from its own range, and the order is cut into shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

ROW_BYTES = 16
RANGES_PER_SHARD = 8
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 30


def _splitters(rows: DataFrame, ranges: int) -> np.ndarray:
    """Range boundaries: quantiles of a sample in which a document's chance
    grows with its size (the smallest of exponential draws scaled by size)."""
    draw = (F.xxhash64("key", "copies", F.lit(1)).cast("double") / 2.0**64 + 0.5 + 2.0**-54) * (1 - 2.0**-53)
    sample = rows.select("copies", (-F.log(draw) / F.col("size")).alias("wait")).orderBy("wait")
    keys = np.sort([row.copies for row in sample.limit(ranges * SAMPLES_PER_RANGE).collect()])
    return np.unique(keys[np.arange(1, ranges) * len(keys) // ranges]) if len(keys) else np.array([], np.int64)


def _ranged(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), "right").astype("int32"))

    return rows.withColumn("range", range_of("copies"))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, shard, slot) for each row of `docs`.

    A row's size is its text's UTF-8 bytes plus 16; a null text has none. Every
    shard's total is within one document of an equal share, unless documents
    are larger than a share. `slot` numbers the rows of a shard from 0 without
    gaps. Copies of a text lie side by side, so most stay in one shard, while a
    text with more copies than a shard holds is spread. Equal rows get slots of
    their own. Null keys are allowed; other columns are left out.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        docs.select(
            F.col(key).alias("key"),
            (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            F.xxhash64(content).alias("copies"),
        ),
        "shard-sizes",
    )
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * RANGES_PER_SHARD, n // ROWS_PER_RANGE)
    ranged = _ranged(rows, _splitters(rows, ranges))

    # One row per range: at most `ranges`, and after subdividing at most twice that.
    share = max(total / ranges, 1)
    parts = ranged.groupBy("range").agg(F.ceil(F.sum("size") / F.lit(2 * share)).cast("int").alias("parts"))
    parted = ranged.join(F.broadcast(parts), "range").withColumn(
        "part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("key", F.lit(2)), F.col("parts"))).otherwise(0)
    )
    in_order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        parted.groupBy("range", "part")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .coalesce(1)
        .select(
            "range",
            "part",
            F.coalesce(F.sum("bytes").over(in_order), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(in_order), F.lit(0)).alias("rows_before"),
        )
    )
    by_range = Window.partitionBy("range", "part").orderBy("copies", "key")
    middle = F.sum("size").over(by_range.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = stored(
        parted.join(F.broadcast(before), ["range", "part"]).select(
            "key",
            "size",
            "text_crc32",
            F.least(F.floor((F.col("bytes_before") + middle) * shards / F.lit(max(total, 1))), F.lit(shards - 1))
            .cast("int")
            .alias("shard"),
            (F.col("rows_before") + F.row_number().over(by_range) - 1).alias("place"),
        ),
        "shard-places",
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id", rows_per_file: int = 100_000):
    """Write `docs` as Parquet, one folder per shard, in the order of the slots.

    Keys must be unique and not null. A shard is written as files of
    `rows_per_file` consecutive slots, so that many tasks share a large one.
    """
    file = F.floor(F.col("slot") / rows_per_file)
    places = assigned.select(key, "shard", "slot")
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    (
        docs.select(*columns)
        .join(places, key)
        .repartition("shard", file)
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
