"""The stored report: one row for each campaign key and window, partitioned by network and date.

A row is stored as sums that can be added up: the number of views, their whole
seconds, and what the first and the last view say.  Average durations, and totals
over networks or hours, follow from these without the views.

Two datasets make up a store.  ``changes`` gets the rows that each merge brings,
and ``report`` is rebuilt from it, only for the days and networks that a merge
touches.  Of a row's revisions the one that counts the most views is valid, so
merging twice, or in another order, gives the same report, and a merge that was
interrupted is made good when it is repeated.  Views that came too late for the
report are merged as sums of their own (``late``), beside those of the revisions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.measures import average_duration, hour_of, minute_of
from viewtally.operators.sizing import checked_broadcast
from viewtally.schemas import REPORT_COLUMNS

KEY = ["msg_key", "window_start"]
SUMS = ["seq", "part_id", "campaign_id", "network_id", "first_seq", "minute_ts", "view_count", "total_duration_s"]
PARTITIONS = ["network_id", "report_date", "window_date"]
CHANGES = ("msg_key string, window_start timestamp, seq long, part_id int, campaign_id int, network_id int, first_seq long, "
           "minute_ts timestamp, view_count long, total_duration_s long, late boolean, window_date date, merge string")
REPORT = ("msg_key string, window_start timestamp, campaign_id int, minute_ts timestamp, avg_duration double, view_count long, "
          "total_duration_s long, late_views long, merge string, network_id int, report_date date, window_date date")


def _valid(changes: DataFrame, *more: str) -> DataFrame:
    """Of each row's revisions, and of its sums of late views, those that count the most views."""
    key = [*KEY, "late", *more]
    return changes.groupBy(*key).agg(F.max_by(F.struct(*SUMS), F.struct("view_count", "seq", "part_id")).alias("sums")).select(*key, "sums.*")


def _report_rows(changes: DataFrame) -> DataFrame:
    """The report rows that follow from all that was merged."""
    last = F.max_by(F.struct("campaign_id", "network_id"), F.struct("seq", "part_id"))
    rows = _valid(changes).groupBy(*KEY).agg(
        last.alias("last"), F.min_by("minute_ts", "first_seq").alias("minute_ts"),
        F.sum("view_count").alias("view_count"), F.sum("total_duration_s").alias("total_duration_s"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("view_count"))), F.lit(0)).alias("late_views"))
    return rows.select(
        *KEY, "last.*", "minute_ts", average_duration(F.col("total_duration_s"), F.col("view_count")).alias("avg_duration"),
        "view_count", "total_duration_s", "late_views",
        F.to_date("minute_ts").alias("report_date"), F.to_date("window_start").alias("window_date"))


def merge_revisions(spark: SparkSession, path: str, revisions: DataFrame, late: bool = False) -> DataFrame:
    """Merge report rows, given by their sums, into the store at ``path`` (created if absent).

    Returns the stored rows of all network minutes that this can have changed; a
    minute that is left without any gives one row without values.
    """
    changes, report, merge = f"{path}/changes", f"{path}/report", uuid.uuid4().hex
    tagged = revisions.select(*KEY, *SUMS, F.lit(late).alias("late"), F.to_date("window_start").alias("window_date"), F.lit(merge).alias("merge"))
    _valid(tagged, "window_date", "merge").write.mode("append").partitionBy("window_date", "merge").parquet(changes)
    merged = spark.read.schema(CHANGES).parquet(changes)
    incoming = merged.where(F.col("merge") == merge)
    dates = [row["window_date"] for row in incoming.select("window_date").distinct().collect()]
    known = merged.where(F.col("window_date").isin(dates))
    touched = known.join(incoming.select(*KEY), KEY, "left_semi")
    networks = checked_broadcast(touched.select("network_id").distinct())
    rows = _report_rows(known).join(networks, "network_id", "left_semi").withColumn("merge", F.lit(merge))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(report)
    # Of the touched networks and days, partitions that were not written now have lost their last row.
    stored = spark.read.schema(REPORT).parquet(report)
    left = stored.where(F.col("window_date").isin(dates) & (F.col("merge") != merge)).join(networks, "network_id", "left_semi")
    for place in left.select(*PARTITIONS).distinct().collect():
        folder = "/".join(f"{name}={place[name]}" for name in PARTITIONS)
        spark.createDataFrame([], stored.drop(*PARTITIONS).schema).write.mode("overwrite").parquet(f"{report}/{folder}")
    minutes = touched.groupBy(*KEY).agg(F.collect_set("network_id").alias("networks"), F.collect_set("minute_ts").alias("minutes"))
    minutes = minutes.select(F.explode("networks").alias("network_id"), "minutes").select("network_id", F.explode("minutes").alias("minute_ts"))
    return minutes.distinct().join(spark.read.schema(REPORT).parquet(report), ["network_id", "minute_ts"], "left")


def merge_late_views(spark: SparkSession, path: str, late_views: DataFrame) -> DataFrame:
    """Merge views that the lateness rule dropped, so that the stored report counts every view.

    ``late_views`` are all late views of their rows so far, each once, with their window.
    """
    order = F.struct("seq", "part_id")
    sums = late_views.groupBy(*KEY).agg(
        F.max(order).alias("_last"), F.max_by(F.struct("campaign_id", "network_id"), order).alias("_from"),
        F.min("seq").alias("first_seq"), minute_of(F.min_by("start_ts", order)).alias("minute_ts"),
        F.count(F.lit(1)).alias("view_count"), F.sum("duration_s").alias("total_duration_s"))
    return merge_revisions(spark, path, sums.select("*", "_last.*", "_from.*"), late=True)


def stored_report(spark: SparkSession, path: str, *more: str) -> DataFrame:
    """The report columns and ``report_date`` of every stored row, and ``more`` (``total_duration_s``, ``late_views``)."""
    return spark.read.schema(REPORT).parquet(f"{path}/report").select(*REPORT_COLUMNS, "report_date", *more)


def hourly_billing(stored: DataFrame) -> DataFrame:
    """Views and exact average duration by network and hour, from stored rows with ``total_duration_s`` alone."""
    hours = stored.groupBy("network_id", hour_of(F.col("window_start")).alias("hour_start")).agg(
        F.sum("view_count").alias("views"), F.sum("total_duration_s").alias("total_duration_s"))
    return hours.withColumn("avg_duration", average_duration(F.col("total_duration_s"), F.col("views")))
