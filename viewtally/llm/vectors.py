"""Tables of vectors: which rows can be used, and their numbers as matrices."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.sources.topics import spread_narrow_scan


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are numbers."""
    entries = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(vector.isNotNull() & entries, F.lit(False))


def write_vectors(spark: SparkSession, rows: DataFrame, vector: str, entry: Callable[[Column], Column], path: str) -> tuple[DataFrame, int]:
    """Write the usable rows, their vectors as whole numbers, and read them back; also the vectors' length.

    ``entry`` turns an entry, as double, into its whole number.  Rows are left
    out whose vector is null, holds an entry that is no finite number, or has
    another length than most.
    """
    usable = rows.where(is_finite(F.col(vector)))
    lengths = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    numbers = F.transform(vector, lambda c: entry(c.cast("double")).cast("long"))
    kept = spread_narrow_scan(spark, usable.where(F.size(vector) == length))
    kept.withColumn(vector, numbers).write.parquet(path)
    return spread_narrow_scan(spark, spark.read.parquet(path)), length


def matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Whole-number vectors of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), length)
