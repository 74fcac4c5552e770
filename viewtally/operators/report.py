"""The per-key, per-window views report and its lateness rules.

A report row summarises the enriched views of one message key and one
tumbling window of record time:

* ``view_count`` - number of views (a resent payload counts again);
* ``avg_duration`` - mean whole-second duration, rounded by
  ``floor(x * 100 + 0.5) / 100``;
* ``campaign_id``, ``network_id`` - from the last view to arrive (highest
  offset);
* ``minute_ts`` - start time of the first view to arrive, cut to the
  minute, which may differ from the window.

The aggregation is a plain ``groupBy`` with partial aggregation, so a hot key
is combined map-side before the single shuffle.

Lateness: a view is dropped once its partition's clock - the greatest
record time among enriched views of the same topic partition up to and
including it - reaches the window end plus the grace period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.measures import (
    MICROS_PER_SECOND,
    average_duration,
    duration_seconds,
    minute_of,
    window_start,
)
from viewtally.operators.scan import BlockPlan, choose_span, running_max, running_totals
from viewtally.schemas import REPORT_COLUMNS

def _arrival():
    """Arrival order of views: offset, then partition."""
    return F.struct("seq", "part_id")


def with_window(enriched: DataFrame, size_seconds: int = 60, time_col: str = "record_ts") -> DataFrame:
    return enriched.withColumn("window_start", window_start(F.col(time_col), size_seconds))


def with_duration(df: DataFrame) -> DataFrame:
    return df.withColumn("duration_s", duration_seconds(F.col("start_ts"), F.col("end_ts")))


def aggregate_report(windowed: DataFrame, with_offset: bool = False) -> DataFrame:
    """Report rows from views carrying ``window_start`` (and ``duration_s``).

    ``with_offset`` adds what the stored report needs beside: ``seq`` and ``part_id`` of each row's last view, ``first_seq``
    of its first one and ``total_duration_s``.
    """
    if "duration_s" not in windowed.columns:
        windowed = with_duration(windowed)
    agg = windowed.groupBy("msg_key", "window_start").agg(
        F.count(F.lit(1)).alias("view_count"),
        F.sum("duration_s").alias("_total"),
        F.max_by(F.struct("campaign_id", "network_id"), _arrival()).alias("_last"),
        F.min_by("start_ts", _arrival()).alias("_first_start"),
        F.max(_arrival()).alias("_last_offset"),
        F.min("seq").alias("first_seq"),
    )
    offset = [F.col("_last_offset.seq").alias("seq"), F.col("_last_offset.part_id").alias("part_id"),
              "first_seq", F.col("_total").alias("total_duration_s")]
    return agg.select(
        "msg_key",
        "window_start",
        F.col("_last.campaign_id").alias("campaign_id"),
        F.col("_last.network_id").alias("network_id"),
        minute_of(F.col("_first_start")).alias("minute_ts"),
        average_duration(F.col("_total"), F.col("view_count")).alias("avg_duration"),
        F.col("view_count"),
        *(offset if with_offset else []),
    )


def views_report(enriched: DataFrame, size_seconds: int = 60, time_col: str = "record_ts") -> DataFrame:
    """Report over every enriched view (no lateness rule)."""
    return aggregate_report(with_window(enriched, size_seconds, time_col)).select(*REPORT_COLUMNS)


def with_partition_clock(enriched: DataFrame, plan: BlockPlan | None = None, distinct: bool = False) -> DataFrame:
    """Add ``clock_ts``: greatest record time in the view's topic partition up to its offset.

    ``plan`` cuts each partition's offsets into blocks (built from the
    topic's offset statistics); without it the span is measured on the views.
    With ``distinct`` redelivered copies are dropped.
    """
    if plan is None:
        plan = BlockPlan(choose_span(enriched, ["part_id"], "seq"), None)
    return running_max(enriched, ["part_id"], "seq", "record_ts", "clock_ts", plan.span, blocks=plan.blocks, distinct=distinct)


def mark_late(
    enriched: DataFrame,
    size_seconds: int = 60,
    grace_seconds: int = 10,
    plan: BlockPlan | None = None,
    clocks: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``window_start``, ``clock_ts`` and ``late`` (clock at or past window end + grace).

    ``clocks`` (``part_id, clock_ts``) are the clocks that earlier views left, if there were any.
    With ``distinct`` redelivered copies are dropped.
    """
    clocked = with_partition_clock(with_window(enriched, size_seconds), plan, distinct)
    if clocks is not None:
        before = F.broadcast(clocks.select("part_id", F.col("clock_ts").alias("_before")))
        clocked = clocked.join(before, "part_id", "left").withColumn("clock_ts", F.greatest("clock_ts", "_before")).drop("_before")
    deadline = F.timestamp_micros(
        F.unix_micros(F.col("window_start")) + (size_seconds + grace_seconds) * MICROS_PER_SECOND
    )
    return clocked.withColumn("late", F.col("clock_ts") >= deadline)


def late_views(marked: DataFrame, size_seconds: int = 60) -> DataFrame:
    """Dropped views with the clock that made them late."""
    end_us = F.unix_micros(F.col("window_start")) + size_seconds * MICROS_PER_SECOND
    late_ms = F.floor((F.unix_micros(F.col("clock_ts")) - end_us) / 1000).cast("long")
    return marked.filter("late").select(
        "part_id", "seq", "msg_key", "record_ts", "window_start", "clock_ts",
        late_ms.alias("late_ms"),
    )


def report_revisions(kept: DataFrame, plan: BlockPlan | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """One report revision per kept view, over its group's views up to it.

    The running count and duration sum are computed block-wise (see
    ``viewtally.operators.scan``), so a hot report row is split across tasks.
    The last view to arrive is the view itself; the first is the group's
    lowest offset.  ``extra`` names further columns: those of views, ``total_duration_s`` and ``first_seq``.
    """
    if "duration_s" not in kept.columns:
        kept = with_duration(kept)
    span = plan.span if plan is not None else choose_span(kept, ["part_id"], "seq")
    run = running_totals(
        kept,
        group_cols=["msg_key", "window_start"],
        order_cols=["seq", "part_id"],
        block_col="seq",
        count_col="view_count",
        sum_specs={"total_duration_s": "duration_s"},
        first_specs={"_first_start": "start_ts", "first_seq": "seq"},
        span=span,
    )
    return run.select(
        "part_id",
        "seq",
        "msg_key",
        "window_start",
        "campaign_id",
        "network_id",
        minute_of(F.col("_first_start")).alias("minute_ts"),
        average_duration(F.col("total_duration_s"), F.col("view_count")).alias("avg_duration"),
        F.col("view_count").cast("long").alias("view_count"),
        *extra,
    )


def report_with_last_offset(kept: DataFrame, size_seconds: int = 60) -> DataFrame:
    """Report rows with the offset of their last view: each row's final revision."""
    if "window_start" not in kept.columns:
        kept = with_window(kept, size_seconds)
    return aggregate_report(kept, with_offset=True)
