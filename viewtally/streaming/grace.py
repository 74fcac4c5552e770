"""The lateness rule and the open report rows of a stream of views.

``judge_backlog`` judges a batch of any size: the views of a topic partition are
spread over many tasks, as ``operators.report.mark_late`` does, and only clocks,
open rows and the offsets seen pass from one batch to the next.

``judge_views`` is for small batches, whose views it judges one partition at a time
with clocks and open rows in the state of the streaming query.  Views are grouped by topic partition.  Of each partition the state holds its
clock, the greatest record time so far, and the running sums of the report rows
whose windows the clock has not closed.  A row leaves the state as soon as no
further view can count for it, so the state stays as small as the traffic of
about one window.

Offsets order the views of a partition, so one task works through those that a
partition brings in a batch; the size of a batch bounds its memory.  Times are
numbers of microseconds here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from viewtally.functions.measures import MICROS_PER_SECOND, duration_seconds, minute_of
from viewtally.operators.report import mark_late, with_duration
from viewtally.operators.scan import BlockPlan
from viewtally.operators.sizing import checked_broadcast

VIEW = "seq long, msg_key string, record_us long, start_us long, duration_s long, campaign_id int, network_id int, " \
       "view_id string, banner_id long"
JUDGED = f"part_id int, {VIEW}, window_us long, clock_us long, late boolean, view_count long, total_duration_s long, " \
         "first_seq long, first_us long"
ROW = ["msg_key", "window_us", "view_count", "total_duration_s", "first_seq", "first_us"]
SUMS = ROW[2:]
CLOCKS = "part_id int, clock_ts timestamp"
OFFSETS = "part_id int, seq long"
REPORT_SUMS = ("msg_key string, window_start timestamp, part_id int, seq long, campaign_id int, network_id int, "
               "first_seq long, minute_ts timestamp, view_count long, total_duration_s long")
#: Views of a topic partition that one task judges at a time.
BLOCK_ROWS = 1 << 17


class GraceRule(StatefulProcessor):
    """Marks late views, and gives every other the sums of its report row up to it."""

    def __init__(self, size_seconds: int, grace_seconds: int):
        self.size = size_seconds * MICROS_PER_SECOND
        self.deadline = self.size + grace_seconds * MICROS_PER_SECOND

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clock = handle.getValueState("clock", "record_us long")
        self.rows = handle.getListState("rows", "msg_key string, window_us long, view_count long, total_duration_s long, "
                                                "first_seq long, first_us long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        clock = self.clock.get()
        open_rows = pd.DataFrame(list(self.rows.get()), columns=ROW)
        judged, now, open_rows = self.judge(pd.concat(list(rows)), clock[0] if clock else None, open_rows)
        self.clock.update((now,))
        if len(open_rows):
            self.rows.put(list(open_rows.itertuples(index=False, name=None)))
        else:
            self.rows.clear()
        yield judged

    def judge(self, views: pd.DataFrame, clock: int | None, open_rows: pd.DataFrame) -> tuple[pd.DataFrame, int, pd.DataFrame]:
        """The views in order of their offsets with all columns of ``JUDGED``, the new clock and the rows still open."""
        views = views.sort_values("seq", ignore_index=True)
        clocks = np.maximum.accumulate(views["record_us"].to_numpy())
        if clock is not None:
            clocks = np.maximum(clocks, clock)
        views["window_us"] = views["record_us"] - views["record_us"] % self.size
        views["clock_us"] = clocks
        views["late"] = clocks >= views["window_us"] + self.deadline
        kept = views[~views["late"]]
        groups = kept.groupby(["msg_key", "window_us"], sort=False)
        open_rows = open_rows.astype(dict.fromkeys(ROW[1:], np.int64))
        before = kept[["msg_key", "window_us"]].merge(open_rows, how="left", on=["msg_key", "window_us"])
        new = before["view_count"].isna().to_numpy()
        earlier = {c: before[c].fillna(0).to_numpy(np.int64) for c in SUMS}
        sums = pd.DataFrame({
            "view_count": groups.cumcount() + 1 + earlier["view_count"],
            "total_duration_s": groups["duration_s"].cumsum() + earlier["total_duration_s"],
            "first_seq": np.where(new, groups["seq"].transform("first"), earlier["first_seq"]),
            "first_us": np.where(new, groups["start_us"].transform("first"), earlier["first_us"]),
        }, index=kept.index)
        views[SUMS] = sums.reindex(views.index, fill_value=0).astype(np.int64)
        open_rows = pd.concat([open_rows, views.loc[kept.index, ROW]]).drop_duplicates(["msg_key", "window_us"], keep="last")
        now = int(clocks[-1])
        return views, now, open_rows[open_rows["window_us"] + self.deadline > now]


def judge_views(enriched: DataFrame, size_seconds: int = 60, grace_seconds: int = 10) -> DataFrame:
    """A stream of enriched views with the clock that each met, whether it is late, and its report row's sums up to it.

    Redelivered copies are dropped.  The rule itself is that of ``operators.report.mark_late``.
    """
    narrow = enriched.dropDuplicates(["part_id", "seq"]).select(
        "part_id", "seq", "msg_key", F.unix_micros("record_ts").alias("record_us"), F.unix_micros("start_ts").alias("start_us"),
        duration_seconds(F.col("start_ts"), F.col("end_ts")).alias("duration_s"), "campaign_id", "network_id", "view_id", "banner_id")
    judged = narrow.groupBy("part_id").transformWithStateInPandas(
        GraceRule(size_seconds, grace_seconds), outputStructType=JUDGED, outputMode="Append", timeMode="None")
    times = {"record_ts": "record_us", "start_ts": "start_us", "window_start": "window_us", "clock_ts": "clock_us", "first_start": "first_us"}
    return judged.withColumns({name: F.timestamp_micros(column) for name, column in times.items()}).drop(*times.values())


def timed_views(enriched: DataFrame) -> DataFrame:
    """Enriched views with the columns that ``judge_backlog`` needs."""
    return with_duration(enriched).drop("end_ts")


def judge_backlog(views: DataFrame, clocks: DataFrame, size_seconds: int = 60, grace_seconds: int = 10,
                  seen: DataFrame | None = None) -> DataFrame:
    """A batch of views, each once, with ``window_start``, ``clock_ts`` and ``late``.

    ``clocks`` are those that earlier batches left, ``seen`` the offsets of their
    views, which are left out.  Copies of a view never move a clock.
    """
    plan = BlockPlan.from_offsets(views, ["part_id"], "seq", BLOCK_ROWS)
    judged = mark_late(views, size_seconds, grace_seconds, plan, clocks, distinct=True)
    if seen is None or not plan.blocks:
        return judged
    low, high = views.agg(F.min("seq"), F.max("seq")).first()
    return judged.join(checked_broadcast(seen.where(F.col("seq").between(low, high))), ["part_id", "seq"], "left_anti")


def later_clocks(views: DataFrame, clocks: DataFrame) -> DataFrame:
    """The clock of each topic partition after a batch of views."""
    return views.select("part_id", F.col("record_ts").alias("clock_ts")).union(clocks).groupBy("part_id").agg(F.max("clock_ts").alias("clock_ts"))


def minute_sums(kept: DataFrame) -> DataFrame:
    """The sums that kept views of one partition and network add to each report row.

    All running values are plain numbers, which Spark adds up by hashing, without a sort.
    """
    return kept.groupBy("msg_key", "window_start", "part_id", "network_id").agg(
        F.max("seq").alias("seq"), F.max_by("campaign_id", "seq").alias("campaign_id"), F.min("seq").alias("first_seq"),
        F.min_by(minute_of(F.col("start_ts")), "seq").alias("minute_ts"), F.count(F.lit(1)).alias("view_count"),
        F.sum("duration_s").alias("total_duration_s"))


def continued_rows(sums: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Open report rows continued by the sums of a batch; ``changed`` marks those that it brought views for."""
    columns = [field.split()[0] for field in REPORT_SUMS.split(", ")]
    both = sums.select(*columns, F.lit(True).alias("changed")).union(open_rows.select(*columns, F.lit(False)))
    rows = both.groupBy("msg_key", "window_start").agg(
        F.max(F.struct("seq", "part_id", "campaign_id", "network_id")).alias("_last"),
        F.min(F.struct("first_seq", F.col("part_id").alias("_part"), "minute_ts")).alias("_first"),
        F.sum("view_count").alias("view_count"), F.sum("total_duration_s").alias("total_duration_s"), F.max("changed").alias("changed"))
    return rows.select("msg_key", "window_start", "_last.*", "_first.first_seq", "_first.minute_ts", "view_count", "total_duration_s", "changed")
