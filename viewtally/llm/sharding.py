"""Reproducible corpus shuffle: a Feistel permutation over global row numbers.

Every row gets its rank in key order as a global number; a keyed permutation
of those numbers gives its place in the shuffled corpus, and the place alone
gives shard and slot.  Shards differ by at most one row, slots have no gaps,
and the same rows, seed and shard count always give the same result, whatever
the partitioning.  Only built-in column functions run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.config import fresh_work_dir

ROUNDS = 6


def number_rows(spark: SparkSession, df: DataFrame, order_by: list[str], name: str = "row_no") -> DataFrame:
    """Add gapless row numbers from 0 in the order of ``order_by``.

    Rows are range-partitioned and numbered inside their partition; the
    partitions' counts (one row for each partition) turn that into global
    numbers.  The numbered rows are written once, because range boundaries
    are sampled and must not be drawn again between counting and use.  Rows
    that tie in every ordering column are interchangeable.
    """
    folder = fresh_work_dir(spark, "row-numbers")
    (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
     .withColumn("_at", F.monotonically_increasing_id())
     .write.parquet(folder))
    rows = (spark.read.parquet(folder)
            .withColumn("_part", F.shiftright("_at", 33))
            .withColumn("_in_part", F.col("_at").bitwiseAND((1 << 33) - 1)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (rows.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_in_part"))
            .drop("_at", "_part", "_in_part", "_start"))


def permuted(number: str, n_rows: int, seed: int) -> str:
    """SQL expression: the place of row ``number`` in a keyed permutation of 0 to ``n_rows`` - 1.

    Numbers are split into two digits of almost equal base, and each round
    shifts one digit by a hash of the other.  The digit grid holds fewer than
    sqrt(n_rows) numbers too many; a place among those walks on along its
    cycle until it is below ``n_rows``, which takes no more steps than there
    are such numbers.
    """
    high = max(1, math.isqrt(max(0, n_rows - 1)) + 1)
    low = max(1, -(-n_rows // high))
    spare = high * low - n_rows

    def encrypt(x: str) -> str:
        return (
            f"aggregate(sequence(1, {ROUNDS}), named_struct('h', {x} div {low}L, 'l', {x} % {low}L), (d, k) -> if(k % 2 = 0,"
            f" named_struct('h', pmod(d.h + pmod(xxhash64({seed}L, k, d.l), {high}L), {high}L), 'l', d.l),"
            f" named_struct('h', d.h, 'l', pmod(d.l + pmod(xxhash64({seed}L, k, d.h), {low}L), {low}L))),"
            f" d -> d.h * {low}L + d.l)")

    first = encrypt(number)
    if not spare:
        return first
    return (f"aggregate(array({first}), 0L, (a, y) -> if(y < {n_rows}L, y,"
            f" aggregate(sequence(1, {spare}), y, (z, i) -> if(z < {n_rows}L, z, {encrypt('z')}))))")


def assign_shards(spark: SparkSession, df: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    An empty table gives an empty table; null keys sort first and are dealt
    like any other.
    """
    numbered = number_rows(spark, df, order_by, "_row_no")
    n_rows = numbered.count()
    return (numbered.withColumn("_place", F.expr(permuted("_row_no", max(1, n_rows), seed)))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.expr(f"_place div {shards}L"))
            .drop("_row_no", "_place"))


def document_shards(spark: SparkSession, documents: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Shard, slot, size and checksum of each document.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty.
    The row counts of the shards differ by at most one (law ``rows``), so a
    further shard deals all rows anew and ``grown_shard`` is null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keys = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(spark, keys, ["doc_id", "size", "text_crc32"], shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
