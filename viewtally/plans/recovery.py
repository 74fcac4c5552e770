"""Views that the application lost at first, and an account of where every view message went.

The enrichment stage sets aside what it can't use: messages that can't be
decoded, and views without a campaign.  Two jobs publish such views after all,
as enriched views with their own record time:

* ``recover_early_views`` those that came before their campaign was published,
* ``replay_lost_views`` those whose key or quotes were wrong.

What is published leaves the tables of what was set aside, so neither job
publishes a view again.  The aggregation stage treats these views like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally.functions.measures import hour_of
from viewtally.operators.decode import classify_campaign_messages
from viewtally.operators.repair import repaired_views
from viewtally.operators.storage import enriched_messages
from viewtally.plans.app import AppPaths, late_views, quarantined_views, stored_report
from viewtally.sources.batches import make_folder, read_batches, write_batch
from viewtally.sources.topics import load_topic, publish, stream_topic
from viewtally.streaming import stages as ST
from viewtally.streaming.waiting import recovered_views

RECOVERED_DDL = ("part_id int, seq bigint, msg_key string, record_ts timestamp, view_id string, start_ts timestamp, end_ts timestamp, "
                 "banner_id bigint, campaign_id int, network_id int, published_ts timestamp, early boolean")
REPLAYED_DDL = ("part_id int, seq bigint, msg_key string, repaired_key string, record_ts timestamp, view_id string, start_ts timestamp, "
                "end_ts timestamp, banner_id bigint, campaign_id int, network_id int")
SETS = ("delivered", "rejected", "no_campaign", "late", "reported")


def replayed_views(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """The repaired views published so far."""
    return read_batches(spark, f"{paths.out}/replayed", REPLAYED_DDL)


def recovered_early_views(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """The views published so far that had to wait for their campaign; ``early`` is false if only its message was delayed."""
    return read_batches(spark, f"{paths.out}/recovered", RECOVERED_DDL).drop("batch_id")


def lost_messages(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """Quarantined view messages that have not been repaired."""
    return quarantined_views(spark, paths).join(replayed_views(spark, paths), ["part_id", "seq"], "left_anti")


def unmatched_views(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """Views that still have no campaign."""
    published = replayed_views(spark, paths).select("part_id", "seq").union(recovered_early_views(spark, paths).select("part_id", "seq"))
    unmatched = read_batches(spark, f"{paths.out}/unmatched", ST.UNMATCHED_DDL).drop("batch_id").dropDuplicates(["part_id", "seq"])
    return unmatched.join(published, ["part_id", "seq"], "left_anti")


def replay_lost_views(spark: SparkSession, paths: AppPaths, campaigns: DataFrame) -> None:
    """Publish the lost views that can be repaired, under the key of their campaign in the table ``campaigns``.

    An interrupted replay is made good by the next; consumers drop messages that come twice.
    """
    found = repaired_views(lost_messages(spark, paths), unmatched_views(spark, paths), campaigns).checkpoint()
    if found.isEmpty():
        return
    replay = (replayed_views(spark, paths).agg(F.max("batch_id")).first()[0] or 0) + 1
    publish(enriched_messages(found.withColumn("msg_key", F.col("repaired_key"))), paths.enriched, replay, "replayed")
    write_batch(found, f"{paths.out}/replayed", replay)


def recover_early_views(spark: SparkSession, paths: AppPaths, campaign_topic: str, once: bool = True, interval: str = "1 second",
                        max_files: int | None = None) -> StreamingQuery:
    """A fourth stage beside those of ``run_application``: early views wait for their campaign and are then published."""

    def run(found: DataFrame, batch_id: int) -> None:
        publish(enriched_messages(found), paths.enriched, batch_id, "recovered")
        write_batch(found.select(*(field.split()[0] for field in RECOVERED_DDL.split(", "))), f"{paths.out}/recovered", batch_id)

    unmatched = spark.readStream.schema(f"{ST.UNMATCHED_DDL}, batch_id long").parquet(make_folder(spark, f"{paths.out}/unmatched"))
    changes = classify_campaign_messages(stream_topic(spark, campaign_topic, max_files=max_files))
    return ST.start(recovered_views(unmatched.where("early"), changes), paths.checkpoint("recover"), ST.reading_once(run), once=once, interval=interval)


def delivery_audit(spark: SparkSession, paths: AppPaths, view_topic: str) -> DataFrame:
    """Per hour of record time: messages delivered, and how many were rejected, without campaign, late or reported.

    ``reported`` comes from the stored report alone, so ``unaccounted`` shows
    report rows that were lost or doubled.  Late views that were merged into the
    report count as reported.
    """
    delivered = load_topic(spark, view_topic).select("part_id", "seq", "record_ts").dropDuplicates(["part_id", "seq"])
    report = stored_report(spark, paths, "late_views")
    one = F.lit(1).cast("long")
    counts = [
        (delivered, "record_ts", "delivered", one), (lost_messages(spark, paths), "record_ts", "rejected", one),
        (unmatched_views(spark, paths), "record_ts", "no_campaign", one), (late_views(spark, paths), "record_ts", "late", one),
        (report, "window_start", "late", -F.col("late_views")), (report, "window_start", "reported", F.col("view_count"))]
    hours = None
    for rows, time, name, count in counts:
        part = rows.select(hour_of(F.col(time)).alias("hour_start"), *((count if name == s else F.lit(0).cast("long")).alias(s) for s in SETS))
        hours = hours.union(part) if hours else part
    return hours.groupBy("hour_start").agg(*(F.sum(s).alias(s) for s in SETS)).withColumn(
        "unaccounted", F.expr("delivered - rejected - no_campaign - late - reported"))
