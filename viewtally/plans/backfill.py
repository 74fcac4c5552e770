"""Hour-by-hour rebuilds of the report.

Each run rebuilds the report rows of one UTC hour of record time from the
enriched views of that hour (one-minute windows never straddle an hour) and
writes them with dynamic partition overwrite into the table partitioned by
``report_hour``, so a run replaces only its own hour and running it again
changes nothing.  The hour's range is applied to the topic scan, before
decoding, so it reaches the Parquet reader as a pushed filter and a run
reads only its hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.measures import hour_of
from viewtally.operators.report import views_report
from viewtally.schemas import REPORT_COLUMNS


def hours_present(messages: DataFrame) -> list[int]:
    """Start of each UTC hour holding messages, in epoch seconds and in order.

    Numbers mean the same whatever the driver's own time zone is.
    """
    rows = messages.select(F.unix_seconds(hour_of(F.col("record_ts"))).alias("h")).distinct().orderBy("h").collect()
    return [r["h"] for r in rows]


def hour_range(hour: int) -> Column:
    """Condition selecting record times within the hour that starts at ``hour``, in epoch seconds."""
    start, end = F.timestamp_seconds(F.lit(hour)), F.timestamp_seconds(F.lit(hour + 3600))
    return (F.col("record_ts") >= start) & (F.col("record_ts") < end)


def run_report_hour(spark: SparkSession, enriched_for: Callable[[Column], DataFrame], store: str,
                    hour: int, size_seconds: int = 60) -> None:
    """Rebuild and store the report rows of the windows of one hour.

    ``enriched_for(condition)`` gives the enriched views of the messages
    meeting the condition; the hour's range is passed down to the topic scan.
    """
    views = enriched_for(hour_range(hour))
    rows = views_report(views, size_seconds).withColumn("report_hour", hour_of(F.col("window_start")))
    (
        rows.select(*REPORT_COLUMNS, "report_hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_hour")
        .parquet(store)
    )
