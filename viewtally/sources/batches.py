"""Tables that a stream adds to batch by batch.

Each batch has a partition of its own.  One that is repeated after a failure
replaces what it wrote before, so nothing is there twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder unless it is there, so that it can be read before anything is written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder)


def _folded(batches: int) -> list[int]:
    """Which folders of ``fold_batch`` hold the rows of the first ``batches`` batches."""
    found = []
    while batches:
        found.append(batches)
        batches &= batches - 1
    return found


def fold_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Keep the rows of a batch for ``read_folded``.

    The batch also takes in the rows of some batches before it, chosen so that after
    n batches all rows lie in log n folders at most, and each is written log n times.
    """
    spark, start = rows.sparkSession, (batch_id + 1) & batch_id
    for n in _folded(batch_id):
        if n > start:
            rows = rows.union(spark.read.schema(rows.schema).parquet(make_folder(spark, f"{folder}/{n}")))
    rows.write.mode("overwrite").parquet(f"{folder}/{batch_id + 1}")


def read_folded(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame | None:
    """The rows of all batches before ``batch_id``; None for the first."""
    folders = [make_folder(spark, f"{folder}/{n}") for n in _folded(batch_id)]
    return spark.read.schema(schema).parquet(*folders) if folders else None


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows written so far, with ``batch_id``; none if no batch has come yet."""
    return spark.read.schema(f"{schema}, batch_id long").parquet(make_folder(spark, folder))
