"""The whole application: enrich, aggregate and persist, from raw topics to the stored report.

``run_application`` starts the three stages as streaming queries, each with its own
checkpoint, linked by a topic of enriched views and one of report revisions.  Every
topic can be a folder or a Kafka topic.  With ``once`` each stage works through what
is there and stops, one after the other; otherwise the queries keep running and are
returned.  Running it again over the same paths goes on where each stage stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally.config import checkpoint_root
from viewtally.functions.measures import average_duration
from viewtally.operators.storage import decode_enriched_messages, decode_revision_messages
from viewtally.schemas import REPORT_COLUMNS, REPORT_ENVELOPE
from viewtally.sources import campaign_files as CF
from viewtally.sources import report_store as RS
from viewtally.sources.batches import make_folder, read_batches, write_batch
from viewtally.sources.minute_files import write_minute_files
from viewtally.sources.topics import kafka_address, load_topic, publish, stream_topic
from viewtally.streaming import stages as ST
from viewtally.streaming.grace import judge_views, timed_views

REPORT_DDL = ("msg_key string, window_start timestamp, campaign_id int, network_id int, minute_ts timestamp, "
              "avg_duration double, view_count bigint")
STAGES = ("enrich", "aggregate", "persist")


@dataclass(frozen=True)
class AppPaths:
    """Where one deployment of the application keeps its data; the topics between the stages may be elsewhere."""

    out: str
    enriched_topic: str = ""
    report_topic: str = ""

    @property
    def enriched(self) -> str:
        return self.enriched_topic or f"{self.out}/enriched"

    @property
    def revisions(self) -> str:
        return self.report_topic or f"{self.out}/revisions"

    @property
    def store(self) -> str:
        return f"{self.out}/report"

    @property
    def minutes(self) -> str:
        return f"{self.out}/report_minutes"

    def checkpoint(self, stage: str) -> str:
        return f"{self.out}/checkpoints/{stage}"


def load_campaigns(lines: DataFrame, topic: str, out: str) -> None:
    """Publish the records of campaign files, valid from before any view, and quarantine the lines that can't be used.

    Their negative partition numbers keep them apart from the messages that others
    publish, which take over from their own record time on.
    """
    classified = CF.classify_records(lines)
    CF.campaign_record_rejects(classified).write.mode("overwrite").parquet(f"{out}/campaign_line_rejects")
    messages = CF.published_messages(CF.campaign_records(classified))
    publish(messages.select("msg_key", "value", F.timestamp_seconds(F.lit(0)).alias("record_ts"),
                            (-1 - F.col("part_id")).alias("part_id"), "seq"), topic)


def run_application(
    spark: SparkSession,
    view_topic: str,
    campaign_topic: str | None,
    paths: AppPaths,
    size_seconds: int = 60,
    grace_seconds: int = 10,
    once: bool = True,
    max_files: int | None = None,
    max_offsets: int | None = None,
    interval: str = "1 second",
    through: str = "persist",
    campaign_lines: DataFrame | None = None,
    live: bool = True,
    distinct: bool = False,
) -> tuple[StreamingQuery, ...]:
    """Run the stages up to ``through`` ('enrich', 'aggregate' or 'persist') and return their queries.

    Campaigns come from ``campaign_topic``, from the lines of campaign files
    (``file_name, line_no, line``), which are published before the first view is
    read, or from both.  ``max_files`` and ``max_offsets`` bound the batches of all
    stages; their views are then judged with Spark's keyed state, otherwise in a way
    that suits any backlog.  A deployment keeps to one of the two.  ``distinct`` drops redelivered messages before they are
    enriched, for readers that can't do so themselves.
    """
    checkpoint_root(spark)
    campaigns = [campaign_topic] if campaign_topic else []
    if campaign_lines is not None:
        campaigns.append(f"{paths.out}/loaded_campaigns")
        load_campaigns(campaign_lines, campaigns[-1], paths.out)
    for topic in (paths.enriched, paths.revisions):
        if not kafka_address(topic):
            make_folder(spark, topic)
    bounds = {"max_files": max_files, "max_offsets": max_offsets}

    def enrich() -> tuple[DataFrame, ST.Body]:
        views = stream_topic(spark, view_topic, **bounds)
        return ST.distinct_stream(views) if distinct else views, ST.enrich_stage(
            campaigns, paths.enriched, paths.out, live, in_order=max_files is not None, spread=not distinct)

    def aggregate() -> tuple[DataFrame, ST.Body]:
        enriched = decode_enriched_messages(stream_topic(spark, paths.enriched, published=True, **bounds))
        if not any(bounds.values()):
            return timed_views(enriched), ST.backlog_stage(paths.revisions, paths.out, size_seconds, grace_seconds)
        return judge_views(enriched, size_seconds, grace_seconds), ST.aggregate_stage(paths.revisions, paths.out)

    def persist() -> tuple[DataFrame, ST.Body]:
        return stream_topic(spark, paths.revisions, schema=REPORT_ENVELOPE, published=True), ST.persist_stage(paths.store, paths.minutes)

    queries = []
    for name, stage in zip(STAGES[:STAGES.index(through) + 1], (enrich, aggregate, persist)):
        stream, body = stage()
        queries.append(ST.start(stream, paths.checkpoint(name), body, once=once, interval=interval))
    return tuple(queries)


def enriched_views(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """The enriched views published so far, each once."""
    return decode_enriched_messages(load_topic(spark, paths.enriched, published=True).dropDuplicates(["part_id", "seq"]))


def stored_report(spark: SparkSession, paths: AppPaths, *more: str) -> DataFrame:
    return RS.stored_report(spark, paths.store, *more)


def latest_revisions(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """The latest revision of each report row among all that were published."""
    revisions = decode_revision_messages(load_topic(spark, paths.revisions, REPORT_ENVELOPE, published=True))
    last = revisions.groupBy("msg_key", "window_start").agg(F.max_by(F.struct(*REPORT_COLUMNS[2:]), "view_count").alias("_r"))
    return last.select("msg_key", "window_start", "_r.*")


def late_views(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """The views that the lateness rule dropped, with all their columns."""
    return read_batches(spark, f"{paths.out}/late", ST.LATE_DDL).drop("batch_id")


def quarantined_views(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """The view messages that can't be decoded, each once."""
    return read_batches(spark, f"{paths.out}/rejects", ST.REJECT_DDL).drop("batch_id").dropDuplicates(["part_id", "seq"])


def true_up(spark: SparkSession, paths: AppPaths) -> None:
    """Merge all late views set aside so far into the stored report and the network-minute folders."""
    changed = RS.merge_late_views(spark, paths.store, late_views(spark, paths))
    write_minute_files(changed, paths.minutes, "latest").write.format("noop").mode("overwrite").save()


def network_minutes(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """Totals of the kept views by the network and minute of each view, summed over the batches."""
    batches = read_batches(spark, f"{paths.out}/network_minutes", ST.NETWORK_MINUTE_DDL)
    totals = batches.groupBy("network_id", "window_start").agg(
        F.sum("views").alias("views"), F.sum("total_duration_s").alias("total_duration_s"))
    return totals.withColumn("avg_duration", average_duration(F.col("total_duration_s"), F.col("views")))


def update_watermark_report(spark: SparkSession, paths: AppPaths, size: str = "1 minute", delay: str = "10 seconds") -> int:
    """Bring the report by event-time watermark up to date with the enriched views; returns how many rows came too late for it.

    The watermark moves on between batches, so a view is dropped if an earlier
    batch has closed its window.
    """
    report = ST.watermark_report(decode_enriched_messages(stream_topic(spark, paths.enriched, published=True)), size, delay)
    query = ST.start(report, paths.checkpoint("watermark"), lambda batch, batch_id: write_batch(batch, f"{paths.out}/watermark_updates", batch_id),
                     mode="update")
    return sum(operator["numRowsDroppedByWatermark"] for progress in query.recentProgress for operator in progress["stateOperators"])


def watermark_report(spark: SparkSession, paths: AppPaths) -> DataFrame:
    """The latest state of each row of the report by event-time watermark."""
    updates = read_batches(spark, f"{paths.out}/watermark_updates", REPORT_DDL)
    last = updates.groupBy("msg_key", "window_start").agg(F.max_by(F.struct(*REPORT_COLUMNS[2:]), "batch_id").alias("_r"))
    return last.select("msg_key", "window_start", "_r.*")
