"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import gc
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tradelens.session import checkpoint_root

_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no earlier or parallel run uses."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet in the shared folder and read back.

    Later steps start from the files instead of recomputing `df`, also after
    executors are lost.
    """
    spark = df.sparkSession
    # Spark deletes the shuffle files of earlier steps when Python and the JVM
    # find them unused, which they may not look for before the disks are full.
    # What the first search frees can hold on to more.
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
    path = new_folder(spark, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _paths[table] = path
    return table


def release(table: DataFrame) -> None:
    """Delete the files of a table that `stored` returned and that no later
    step reads."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_paths.pop(table))
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
