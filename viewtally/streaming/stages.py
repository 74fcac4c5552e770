"""The three stages of the application as Structured Streaming queries, linked by keyed messages.

* **Enrich** reads the view topic, quarantines messages that can't be decoded, joins
  the rest to the campaign of their key, sets aside those without one and publishes
  enriched messages that keep key, record time and offset.  The campaign topic is read again for every batch, so
  new campaigns are seen.
* **Aggregate** reads the enriched messages, applies the lateness rule with one clock
  for each topic partition (``viewtally.streaming.grace``), sets late views aside and
  publishes the revisions of the report rows that a batch changes.
* **Persist** reads the revisions, merges them into the stored report and rewrites the
  network-minute folders that this changes.

What a stage remembers between batches - offsets read, messages seen, clocks and
open rows - is in the checkpoint of its query.  A batch that is repeated after a
failure replaces its own output.  Enrichment passes copies of messages on; whoever
reads its outputs drops them by partition and offset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtally.functions.measures import average_duration, minute_of
from viewtally.operators import campaigns as C
from viewtally.operators.decode import accepted_views, classify_views, rejected_messages
from viewtally.operators.enrich import enrich_views, enrich_views_as_of, views_without_campaign
from viewtally.operators.report import with_duration
from viewtally.operators.storage import decode_revision_messages, enriched_messages, revision_messages
from viewtally.sources import report_store as RS
from viewtally.sources.batches import fold_batch, make_folder, read_folded, write_batch
from viewtally.sources.minute_files import write_minute_files
from viewtally.sources.topics import load_topic, publish, spread_messages
from viewtally.streaming.grace import CLOCKS, OFFSETS, REPORT_SUMS, continued_rows, judge_backlog, later_clocks, minute_sums

REJECT_DDL = "part_id int, seq bigint, msg_key string, value string, record_ts timestamp, reason string"
UNMATCHED_DDL = ("part_id int, seq bigint, msg_key string, record_ts timestamp, view_id string, start_ts timestamp, end_ts timestamp, "
                 "banner_id bigint, campaign_id int, early boolean")
LATE_DDL = ("part_id int, seq bigint, msg_key string, record_ts timestamp, window_start timestamp, clock_ts timestamp, "
            "start_ts timestamp, duration_s bigint, campaign_id int, network_id int, view_id string, banner_id bigint")
NETWORK_MINUTE_DDL = "network_id int, window_start timestamp, views bigint, total_duration_s bigint"

Body = Callable[[DataFrame, int], None]


def reading_once(body: Body) -> Body:
    """A batch body whose rows are computed once, whatever the number of its outputs."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            body(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def decoding_once(body: Body, spread: bool = False) -> Body:
    """As ``reading_once``, for batches of view messages: ``body`` gets them decoded, with only the columns that are used.

    With ``spread`` they are first dealt to all cores.  A batch that comes straight from files needs this: a
    task reads whole row groups, however large, and would decode and keep all their messages.
    """
    once = reading_once(body)

    def run(batch: DataFrame, batch_id: int) -> None:
        messages = spread_messages(batch, batch.rdd.getNumPartitions()) if spread else batch
        decoded = classify_views(messages).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
        once(decoded.drop("_j", "_start_txt", "_end_txt", "_banner_txt", "_campaign_txt"), batch_id)

    return run


def distinct_stream(messages: DataFrame) -> DataFrame:
    """Each message once, whenever its copies arrive; the offsets seen are part of the query's state."""
    return messages.dropDuplicates(["part_id", "seq"])


def enrich_stage(campaign_topics: list[str], enriched_topic: str, out: str, live: bool = True, in_order: bool = True,
                 spread: bool = True) -> Body:
    """Batches of the view topic enriched and published; views without a campaign are set aside.

    Views get the campaign as it stood at their record time or, unless ``live``, as it stands now.
    For ``in_order`` see ``publish``, for ``spread`` ``decoding_once``.
    """

    def run(classified: DataFrame, batch_id: int) -> None:
        spark = classified.sparkSession
        write_batch(rejected_messages(classified), f"{out}/rejects", batch_id)
        campaigns = load_topic(spark, campaign_topics[0])
        for topic in campaign_topics[1:]:
            campaigns = campaigns.unionByName(load_topic(spark, topic))
        C.campaign_message_rejects(campaigns).write.mode("overwrite").parquet(f"{out}/campaign_rejects")
        views = accepted_views(classified)
        known = (C.campaign_timeline if live else C.campaign_table)(campaigns)
        write_batch(views_without_campaign(views, known, live), f"{out}/unmatched", batch_id)
        enriched = (enrich_views_as_of if live else enrich_views)(views, known)
        publish(enriched_messages(enriched), enriched_topic, batch_id, in_order=in_order)

    return decoding_once(run, spread)


def aggregate_stage(report_topic: str, out: str) -> Body:
    """Batches of judged views (``grace.judge_views``): late ones set aside, changed report rows published.

    A batch gives one revision for each row that it changes, the last.
    """

    def run(judged: DataFrame, batch_id: int) -> None:
        write_batch(judged.where("late").select(*(field.split()[0] for field in LATE_DDL.split(", "))), f"{out}/late", batch_id)
        kept = judged.where("not late")
        last = F.max_by(F.struct("part_id", "seq", "campaign_id", "network_id", "first_start", "view_count", "total_duration_s", "first_seq"), "view_count")
        revisions = kept.groupBy("msg_key", "window_start").agg(last.alias("_r")).select(
            "msg_key", "window_start", "_r.*", minute_of(F.col("_r.first_start")).alias("minute_ts"))
        publish(revision_messages(revisions), report_topic, batch_id)
        minutes = kept.groupBy("network_id", "window_start").agg(
            F.count(F.lit(1)).alias("views"), F.sum("duration_s").alias("total_duration_s"))
        write_batch(minutes, f"{out}/network_minutes", batch_id)

    return reading_once(run)


def backlog_stage(report_topic: str, out: str, size_seconds: int = 60, grace_seconds: int = 10) -> Body:
    """As ``aggregate_stage``, for batches of any size (``grace.timed_views``), which are judged here.

    The clocks, open rows and offsets that a batch leaves are tables of their own, which
    the next batch reads; a repeated batch starts from the same ones again.  A row
    is open until the clocks of all partitions have closed its window.
    """

    def run(views: DataFrame, batch_id: int) -> None:
        spark = views.sparkSession
        clocks, open_rows = (spark.read.schema(schema).parquet(make_folder(spark, f"{out}/{name}/{batch_id - 1}"))
                             for name, schema in (("clocks", CLOCKS), ("open_rows", REPORT_SUMS)))
        seen = read_folded(spark, f"{out}/offsets", OFFSETS, batch_id)
        judged = judge_backlog(views, clocks, size_seconds, grace_seconds, seen).persist()
        write_batch(judged.where("late").select(*(field.split()[0] for field in LATE_DDL.split(", "))), f"{out}/late", batch_id)
        sums = minute_sums(judged.where("not late")).persist()
        minutes = sums.groupBy("network_id", "window_start").agg(
            F.sum("view_count").alias("views"), F.sum("total_duration_s").alias("total_duration_s"))
        write_batch(minutes, f"{out}/network_minutes", batch_id)
        fold_batch(judged.select("part_id", "seq"), f"{out}/offsets", batch_id)
        judged.unpersist()
        later_clocks(views, clocks).coalesce(1).write.mode("overwrite").parquet(f"{out}/clocks/{batch_id}")
        slowest = spark.read.schema(CLOCKS).parquet(f"{out}/clocks/{batch_id}").agg(F.min("clock_ts")).first()[0]
        rows = continued_rows(sums, open_rows).persist()
        publish(revision_messages(rows.where("changed")), report_topic, batch_id, in_order=False)
        still_open = F.col("window_start") + F.expr(f"interval {size_seconds + grace_seconds} seconds") > F.lit(slowest)
        rows.where(still_open).drop("changed").coalesce(8).write.mode("overwrite").parquet(f"{out}/open_rows/{batch_id}")
        rows.unpersist()
        sums.unpersist()

    return reading_once(run)


def persist_stage(store: str, minutes: str) -> Body:
    """Batches of report messages merged into the store; the folders of the minutes that this changes are written anew."""

    def run(batch: DataFrame, batch_id: int) -> None:
        changed = RS.merge_revisions(batch.sparkSession, store, decode_revision_messages(batch))
        write_minute_files(changed, minutes, "latest").write.format("noop").mode("overwrite").save()

    return run


def reject_stage(out: str) -> Body:
    """Batches of the view topic: rejected messages quarantined, and counted by minute and reason."""

    def run(decoded: DataFrame, batch_id: int) -> None:
        rejects = rejected_messages(decoded)
        write_batch(rejects, f"{out}/quarantine", batch_id)
        counts = rejects.groupBy(minute_of(F.col("record_ts")).alias("minute_ts"), "reason").agg(F.count(F.lit(1)).alias("rejects"))
        write_batch(counts, f"{out}/alerts", batch_id)

    return decoding_once(run)


def start(stream: DataFrame, checkpoint: str, body: Body | None = None, folder: str | None = None, partition_by: tuple[str, ...] = (),
          once: bool = True, interval: str = "1 second", mode: str = "append") -> StreamingQuery:
    """Start a query that hands its batches to ``body`` or appends them to ``folder``.

    With ``once`` it works through what is there and stops.  The state is dealt
    to the session's number of shuffle partitions, or one for each core if those
    are more; that number is fixed by the first start of a checkpoint.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(body) if body else writer.format("parquet").option("path", folder).partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    partitions = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {"spark.sql.shuffle.partitions": str(partitions),
                "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
    if once:
        query.awaitTermination()
    return query


def watermark_report(views_stream: DataFrame, size: str = "1 minute", delay: str = "10 seconds") -> DataFrame:
    """Streaming report with Spark's global event-time watermark (update output).

    The watermark trails the greatest record time seen by ``delay`` across
    all partitions and advances between micro-batches, so it drops a
    different set of late views than the per-partition grace clock.
    """
    w = with_duration(views_stream).withWatermark("record_ts", delay)
    arrival = F.struct("seq", "part_id")
    agg = w.groupBy("msg_key", F.window("record_ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("view_count"),
        F.sum("duration_s").alias("_total"),
        F.max_by(F.struct("campaign_id", "network_id"), arrival).alias("_last"),
        F.min_by("start_ts", arrival).alias("_first_start"),
    )
    return agg.select(
        "msg_key",
        F.col("w.start").alias("window_start"),
        F.col("_last.campaign_id").alias("campaign_id"),
        F.col("_last.network_id").alias("network_id"),
        minute_of(F.col("_first_start")).alias("minute_ts"),
        average_duration(F.col("_total"), F.col("view_count")).alias("avg_duration"),
        F.col("view_count"),
    )
