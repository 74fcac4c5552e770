"""Running aggregates over long ordered groups, split into blocks.

A running value over a group ordered by offset (the clock of a topic
partition, the revisions of a hot report row) would put the whole group in
one task if written as one window.  Here the order column is cut into
blocks of ``span`` consecutive values.  Each block is summarised by an
aggregate, the summaries of earlier blocks are combined by a window over the
(much smaller) block table, and rows are finished by a window within their
own block.  No task ever holds more than one block of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewtally.operators.sizing import DEFAULT_BROADCAST_ROWS, checked_broadcast

DEFAULT_BLOCK_ROWS = 1 << 20
#: Blocks that one task gets on average, however many there are.
BLOCKS_PER_TASK = 4


def block_of(order_col: str, span: int):
    c = F.col(order_col)
    return ((c - F.pmod(c, F.lit(span))) / F.lit(span)).cast("long")


def choose_span(df: DataFrame, group_cols: list[str], order_col: str,
                rows_per_block: int = DEFAULT_BLOCK_ROWS) -> int:
    """Span of order values giving about ``rows_per_block`` rows per block.

    One small aggregate over the order column's range and row count per
    group; the densest group sets the span.
    """
    stats = (
        df.groupBy(*group_cols)
        .agg(
            (F.max(order_col) - F.min(order_col) + 1).alias("width"),
            F.count(F.lit(1)).alias("n"),
        )
        .agg(F.min(F.col("width") / F.col("n")).alias("density"))
        .first()
    )
    density = stats["density"] if stats and stats["density"] else 1.0
    return max(1, int(density * rows_per_block))


class BlockPlan:
    """How an ordered column is cut into blocks, and a bound on the block count.

    Built from per-group offset statistics (``min``, ``max`` and row count of
    the order column), which a Parquet scan of two columns yields cheaply.
    ``blocks`` bounds the number of (group, block) pairs, so a table with one
    row per block is known to be small without counting it.
    """

    def __init__(self, span: int, blocks: int):
        self.span = span
        self.blocks = blocks

    @classmethod
    def from_offsets(cls, offsets: DataFrame, group_cols: list[str], order_col: str,
                     rows_per_block: int = DEFAULT_BLOCK_ROWS) -> "BlockPlan":
        stats = offsets.groupBy(*group_cols).agg(
            F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")
        ).agg(
            F.min((F.col("hi") - F.col("lo") + 1) / F.col("n")).alias("density"),
            F.collect_list(F.struct("lo", "hi")).alias("ranges"),
        ).first()
        if not stats or stats["density"] is None:
            return cls(1, 0)
        span = max(1, int(stats["density"] * rows_per_block))
        blocks = sum(r["hi"] // span - r["lo"] // span + 1 for r in stats["ranges"])
        return cls(span, blocks)


def running_max(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    span: int,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    blocks: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """``out_col`` = max of ``value_col`` over rows of the group with order <= this row's.

    ``blocks``, when known (see ``BlockPlan``), bounds the per-block table,
    which is then broadcast without counting it first.  With ``distinct``, rows
    of a group with the same order are copies, of which one stays; they lie side
    by side here, so dropping them takes no shuffle of its own.
    """
    blk = df.withColumn("_blk", block_of(order_col, span))
    per_block = blk.groupBy(*group_cols, "_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = per_block.select(*group_cols, "_blk", F.max("_bmax").over(earlier).alias("_prior"))
    if blocks is not None:
        prior = F.broadcast(prior) if blocks <= broadcast_rows else prior
    else:
        prior = checked_broadcast(prior, broadcast_rows)
    joined = blk.join(prior, [*group_cols, "_blk"], "inner")
    if blocks and blocks > BLOCKS_PER_TASK * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        joined = joined.repartition(blocks // BLOCKS_PER_TASK, *group_cols, "_blk")
    ordered = Window.partitionBy(*group_cols, "_blk").orderBy(order_col)
    within = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.withColumn(out_col, F.greatest(F.col("_prior"), F.max(value_col).over(within)))
    if distinct:
        out = out.withColumn("_before", F.lag(order_col).over(ordered)).where(~F.col("_before").eqNullSafe(F.col(order_col))).drop("_before")
    return out.drop("_blk", "_prior")


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    block_col: str,
    count_col: str,
    sum_specs: dict[str, str],
    first_specs: dict[str, str],
    span: int,
) -> DataFrame:
    """Running count, sums and first values per group in order.

    ``count_col`` receives the running row count, each ``sum_specs`` entry
    (output -> input) a running sum and each ``first_specs`` entry (output ->
    input) the input's value on the group's first row.  ``block_col`` is the
    order column cut into blocks (it must be non-decreasing in the order).
    """
    blk = df.withColumn("_blk", block_of(block_col, span))
    order = F.struct(*order_cols)
    aggs = [F.count(F.lit(1)).alias("_bn")]
    aggs += [F.sum(src).alias(f"_bs_{out}") for out, src in sum_specs.items()]
    aggs += [F.min_by(src, order).alias(f"_bf_{out}") for out, src in first_specs.items()]
    per_block = blk.groupBy(*group_cols, "_blk").agg(*aggs)
    earlier = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    from_start = Window.partitionBy(*group_cols).orderBy("_blk")
    prior_cols = [F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_pn")]
    prior_cols += [
        F.coalesce(F.sum(f"_bs_{out}").over(earlier), F.lit(0)).alias(f"_ps_{out}")
        for out in sum_specs
    ]
    prior_cols += [
        F.first(f"_bf_{out}").over(from_start).alias(f"_pf_{out}") for out in first_specs
    ]
    prior = per_block.select(*group_cols, "_blk", *prior_cols)
    joined = blk.join(prior, [*group_cols, "_blk"], "inner")
    within = Window.partitionBy(*group_cols, "_blk").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = joined.withColumn(count_col, F.col("_pn") + F.count(F.lit(1)).over(within))
    for name, src in sum_specs.items():
        out = out.withColumn(name, F.col(f"_ps_{name}") + F.sum(src).over(within))
    for name in first_specs:
        out = out.withColumn(name, F.col(f"_pf_{name}"))
    drop = ["_blk", "_pn"] + [f"_ps_{o}" for o in sum_specs] + [f"_pf_{o}" for o in first_specs]
    return out.drop(*drop)
