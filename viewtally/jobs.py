"""Jobs: each takes a Spark session and the folder holding the input tables.

Every job reads the whole tables and returns a DataFrame; jobs with sinks
write their datasets under the session's shared checkpoint folder and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally import inputs as P
from viewtally.config import checkpoint_root, prepare_session
from viewtally.operators import analytics as A
from viewtally.operators import quality as Q
from viewtally.functions.measures import duration_seconds, window_start
from viewtally.operators import campaigns as C
from viewtally.operators import report as R
from viewtally.schemas import REPORT_COLUMNS


def _graced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.aggregate_report(P.kept_views(spark, tables_dir)).select(*REPORT_COLUMNS)


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.kept_views(spark, tables_dir)


def view_log_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed view rows of every accepted view message; skipped ones are counted by reason."""
    return P.decoded_views(spark, tables_dir, counts="view_messages")


def view_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View messages that cannot become views, with the first reason that applies."""
    return P.view_rejects(spark, tables_dir)


def campaign_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current campaign lookup table from the campaign topic."""
    return P.campaign_table(spark, tables_dir)


def campaign_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign messages that cannot be applied, with the reason."""
    return C.campaign_message_rejects(P.campaign_messages(spark, tables_dir))


def campaign_network_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each campaign key with validity intervals."""
    return C.campaign_versions(P.campaign_messages(spark, tables_dir))


def enrich_live_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views enriched with the campaign as it stood at their record time."""
    return P.live_enriched_views(spark, tables_dir)


def view_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-second duration of every accepted view."""
    v = P.decoded_views(spark, tables_dir)
    return v.select("part_id", "seq", "view_id",
                    duration_seconds(F.col("start_ts"), F.col("end_ts")).alias("duration_s"))


def view_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute record-time window of every enriched view."""
    e = P.enriched_views(spark, tables_dir)
    ws = window_start(F.col("record_ts"), 60)
    return e.select("part_id", "seq", "msg_key", "record_ts", ws.alias("window_start"),
                    (ws + F.expr("INTERVAL 1 MINUTE")).alias("window_end"))


def views_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: per key and minute, all enriched views kept."""
    return R.views_report(P.enriched_views(spark, tables_dir))


def views_report_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with the per-partition 10-second grace rule."""
    return R.aggregate_report(P.kept_views(spark, tables_dir)).select(*REPORT_COLUMNS)


def late_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched views the grace rule drops, with the clock that dropped them."""
    return R.late_views(P.marked_views(spark, tables_dir))


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report revision per kept view, the report's changelog."""
    return R.report_revisions(P.kept_views(spark, tables_dir), P.offset_plan(spark, tables_dir))


def report_by_start_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report windowed by view start time instead of record time."""
    return R.views_report(P.enriched_views(spark, tables_dir), time_col="start_ts")


def report_custom_window(spark: SparkSession, tables_dir: str,
                         size_seconds: int = 300, grace_seconds: int = 30) -> DataFrame:
    """The graced report with five-minute windows and 30 seconds of grace."""
    kept = P.kept_views(spark, tables_dir, size_seconds=size_seconds, grace_seconds=grace_seconds)
    return R.aggregate_report(kept).select(*REPORT_COLUMNS)


# --- campaign exports -------------------------------------------------------

def _classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from viewtally.sources import campaign_files as CF

    prepare_session(spark)
    return CF.classify_records(CF.read_campaign_lines(spark, tables_dir))


def campaign_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign records the start-up load accepts from the CSV exports."""
    from viewtally.sources import campaign_files as CF

    return CF.campaign_records(_classified_lines(spark, tables_dir))


def campaign_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign CSV records the load rejects, with the reason."""
    from viewtally.sources import campaign_files as CF

    return CF.campaign_record_rejects(_classified_lines(spark, tables_dir))


def campaign_csv_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns listed more than once and the network the last listing sets."""
    from viewtally.sources import campaign_files as CF

    return CF.csv_duplicates(CF.campaign_records(_classified_lines(spark, tables_dir)))


def campaign_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, blanks, kept records and rejects by reason."""
    from viewtally.sources import campaign_files as CF

    return CF.file_summary(_classified_lines(spark, tables_dir))


# --- analytics ----------------------------------------------------------------

def campaign_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, durations and distinct banners per campaign key and hour."""
    return A.campaign_hourly_summary(P.enriched_views(spark, tables_dir))


def network_minute_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and average duration per network and minute."""
    return A.network_minute_totals(P.enriched_views(spark, tables_dir))


def network_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-network traffic summary."""
    return A.network_daily_summary(P.enriched_views(spark, tables_dir))


def _bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    from viewtally.sources.topics import read_table

    return read_table(spark, tables_dir, "campaign_targets")


def _hourly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views by campaign key and hour, written once because they are read several times."""
    checkpoint_root(spark)
    return A.hourly_views(P.enriched_views(spark, tables_dir)).checkpoint()


def campaign_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views booked and delivered so far, by campaign and hour."""
    from viewtally.operators.targets import delivery_report

    return delivery_report(_bookings(spark, tables_dir), _hourly_views(spark, tables_dir))


def campaign_pacing_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns that will miss or exceed their target in the latest hour, by a forecast from the hours before."""
    from viewtally.operators.targets import pacing_alerts

    return pacing_alerts(_bookings(spark, tables_dir), _hourly_views(spark, tables_dir))


def peak_concurrent_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most views running at the same time, by network and hour."""
    from viewtally.operators.concurrency import peak_concurrent_views as peaks

    return peaks(P.enriched_views(spark, tables_dir))


def late_data_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute, enriched views and how many the grace rule drops."""
    return A.late_data_by_minute(P.marked_views(spark, tables_dir))


def partition_clock_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-order arrival per topic partition."""
    from viewtally.operators.scan import running_max
    from viewtally.sources.topics import distinct_messages

    msgs = distinct_messages(P.view_messages(spark, tables_dir)).select("part_id", "seq", "record_ts")
    plan = P.offset_plan(spark, tables_dir)
    return A.partition_clock_lag(
        running_max(msgs, ["part_id"], "seq", "record_ts", "clock_ts", plan.span, blocks=plan.blocks))


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of whole-second durations per campaign key."""
    return A.duration_histogram(P.enriched_views(spark, tables_dir))


def negative_duration_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted views that end before they start."""
    return A.negative_duration_views(P.decoded_views(spark, tables_dir))


def top_banners_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most viewed banners of each campaign key."""
    return A.top_banners_per_campaign(P.enriched_views(spark, tables_dir))


def top_campaigns_per_network_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most viewed campaign keys per network and hour."""
    return A.top_campaigns_per_network_hour(P.enriched_views(spark, tables_dir))


def campaign_minute_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign minutes far above the key's level over the preceding 30 minutes."""
    return A.campaign_minute_spikes(R.views_report(P.enriched_views(spark, tables_dir)))


def named_campaign_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graced report with each campaign's current name."""
    from viewtally.operators.sizing import checked_broadcast

    report = _graced(spark, tables_dir)
    names = checked_broadcast(P.campaign_table(spark, tables_dir).select("msg_key", "campaign_name"))
    return report.join(names, "msg_key", "left").select(*REPORT_COLUMNS, "campaign_name")


def approx_banner_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct banners per campaign key and hour (HyperLogLog++)."""
    return A.approx_banner_reach(P.enriched_views(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 95th percentile duration per campaign key."""
    return A.approx_duration_quantiles(P.enriched_views(spark, tables_dir))


def approx_distinct_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct view ids per network and hour."""
    return A.approx_distinct_views(P.enriched_views(spark, tables_dir))


def heavy_hitter_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign keys carrying at least 5% of an hour's views."""
    return A.heavy_hitter_campaigns(P.enriched_views(spark, tables_dir))


def report_minute_label_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graced report rows whose minute label differs from their window."""
    return A.report_minute_label_mismatch(_graced(spark, tables_dir))


def mixed_network_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report windows whose live-enriched views carry several networks."""
    return A.mixed_network_windows(P.live_enriched_views(spark, tables_dir))


def report_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows reconciled with the kept views per network and day."""
    kept = P.kept_views(spark, tables_dir)
    return A.report_totals_check(R.aggregate_report(kept), kept)


# --- data quality -------------------------------------------------------------

def unmatched_view_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of accepted views that find no campaign, with the views lost."""
    return Q.unmatched_view_keys(P.decoded_views(spark, tables_dir), P.campaign_table(spark, tables_dir))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted views whose key is not the decimal text of their payload id."""
    return Q.key_payload_mismatch(P.decoded_views(spark, tables_dir), P.campaign_table(spark, tables_dir))


def repeated_view_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View ids carried by more than one accepted message."""
    return Q.repeated_view_ids(P.decoded_views(spark, tables_dir, whole=True))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope rows delivered more than once (same partition and offset)."""
    return Q.redelivered_messages(P.view_messages(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined view messages per partition and reason."""
    return Q.reject_reason_counts(P.view_rejects(spark, tables_dir))


def enrichment_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views whose live-enriched network differs from the final table's."""
    from viewtally.operators.enrich import live_network

    live = live_network(P.decoded_views(spark, tables_dir), P.campaign_timeline(spark, tables_dir))
    return Q.enrichment_drift(live, P.campaign_table(spark, tables_dir))


# --- messages between stages and the stored report ------------------------------

def stored_report_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graced report rows in the stored schema."""
    from viewtally.operators.storage import stored_projection

    return stored_projection(_graced(spark, tables_dir))


def report_group_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-minute group key of each graced report row, split back."""
    from viewtally.operators.storage import group_keys

    return group_keys(_graced(spark, tables_dir))


def report_message_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary windowed message key of each graced report row, as hex."""
    from viewtally.operators.storage import windowed_key

    report = _graced(spark, tables_dir)
    return report.select("msg_key", "window_start",
                         F.hex(windowed_key(F.col("msg_key"), F.col("window_start"))).alias("key_hex"))


def report_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graced report rows encoded as report messages and decoded again."""
    from viewtally.operators.storage import decode_report_messages, report_messages

    return decode_report_messages(report_messages(_graced(spark, tables_dir)))


def enriched_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched views encoded as enriched messages and decoded again."""
    from viewtally.operators.storage import decode_enriched_messages, enriched_messages

    return decode_enriched_messages(enriched_messages(P.enriched_views(spark, tables_dir, whole=True)))


def network_minute_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report revisions listed per network and minute label in offset order."""
    from viewtally.operators.storage import collect_by_network_minute

    return collect_by_network_minute(R.report_revisions(_kept(spark, tables_dir), P.offset_plan(spark, tables_dir)))


def _latest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final report rows of the live-enriched, graced report, with their last offsets."""
    return R.report_with_last_offset(P.kept_views(spark, tables_dir, live=True))


def _stored_latest(spark: SparkSession, tables_dir: str) -> str:
    from viewtally.config import fresh_work_dir
    from viewtally.sources import report_store as RS

    store = fresh_work_dir(spark, "report_store")
    RS.merge_revisions(spark, store, _latest_report(spark, tables_dir))
    return store


def report_persist_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest report rows stored partitioned by network and date, read back."""
    from viewtally.sources import report_store as RS

    return RS.stored_report(spark, _stored_latest(spark, tables_dir))


def report_table_upsert(spark: SparkSession, tables_dir: str,
                        split: str = "2024-03-04 00:00:00") -> DataFrame:
    """Graced revisions merged into the stored report in two batches (the second twice)."""
    from viewtally.config import fresh_work_dir
    from viewtally.sources import report_store as RS

    revisions = R.report_revisions(
        _kept(spark, tables_dir), P.offset_plan(spark, tables_dir), extra=("record_ts", "total_duration_s", "first_seq")
    ).checkpoint()
    before = F.col("record_ts") < F.to_timestamp(F.lit(split))
    store = fresh_work_dir(spark, "report_upsert")
    RS.merge_revisions(spark, store, revisions.filter(before))
    RS.merge_revisions(spark, store, revisions.filter(~before))
    RS.merge_revisions(spark, store, revisions.filter(~before))
    return RS.stored_report(spark, store)


def _written_minute_tree(spark: SparkSession, tables_dir: str) -> str:
    from viewtally.config import fresh_work_dir
    from viewtally.sources.minute_files import write_minute_files

    base = fresh_work_dir(spark, "report_minutes")
    write_minute_files(_latest_report(spark, tables_dir), base, "0").write.format("noop").mode("overwrite").save()
    return base


def report_minute_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest report rows written to network-minute folders; rows and views per folder."""
    from viewtally.sources.minute_files import directory_summary, read_minute_files

    return directory_summary(read_minute_files(spark, _written_minute_tree(spark, tables_dir)))


def report_directory_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The network-minute folder tree read back with network and minute from the paths."""
    from viewtally.sources.minute_files import read_minute_files

    return read_minute_files(spark, _written_minute_tree(spark, tables_dir)).drop("dir_path")


def report_file_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder tree compacted into a dataset partitioned by network and day."""
    from viewtally.config import fresh_work_dir
    from viewtally.sources.minute_files import compact_minute_files

    out = fresh_work_dir(spark, "report_compacted")
    return compact_minute_files(spark, _written_minute_tree(spark, tables_dir), out)


def hourly_incremental_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report rebuilt hour by hour; every hour runs alone and one hour runs twice."""
    from viewtally.config import fresh_work_dir
    from viewtally.plans.backfill import hours_present, run_report_hour

    def enriched_for(condition):
        return P.enriched_views(spark, tables_dir, where=condition)

    store = fresh_work_dir(spark, "report_hourly")
    hours = hours_present(P.view_messages(spark, tables_dir))
    for hour in reversed(hours):
        run_report_hour(spark, enriched_for, store, hour)
    if hours:
        run_report_hour(spark, enriched_for, store, hours[0])
    return spark.read.parquet(store).select(*REPORT_COLUMNS)


# --- campaign topic maintenance -------------------------------------------------

def campaign_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted CSV campaigns published as keyed JSON messages, read back from the topic."""
    from viewtally.config import fresh_work_dir
    from viewtally.operators.decode import classify_campaign_messages
    from viewtally.sources import campaign_files as CF

    topic = fresh_work_dir(spark, "campaign_topic")
    messages = CF.published_messages(CF.campaign_records(_classified_lines(spark, tables_dir)))
    messages.withColumn("record_ts", F.current_timestamp()).write.mode("overwrite").parquet(topic)
    back = classify_campaign_messages(spark.read.parquet(topic))
    return back.select("file_name", "line_no", "pub_order", "msg_key", "value",
                       "network_id", "campaign_id", "campaign_name")


def campaign_republish_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a restart, which publishes the campaign files again, would undo in the campaign table."""
    from viewtally.sources.campaign_files import campaign_records

    return C.republish_preview(campaign_records(_classified_lines(spark, tables_dir)), P.campaign_table(spark, tables_dir))


def campaign_dimension_merge(spark: SparkSession, tables_dir: str,
                             split: str = "2024-03-04 00:00:00") -> DataFrame:
    """Campaign table kept by merging two batches of messages (the second twice)."""
    from viewtally.config import fresh_work_dir
    from viewtally.sources import campaign_store as CS

    messages = P.campaign_messages(spark, tables_dir)
    before = F.col("record_ts") < F.to_timestamp(F.lit(split))
    store = fresh_work_dir(spark, "campaign_store")
    CS.merge_campaign_messages(spark, store, messages.filter(before))
    CS.merge_campaign_messages(spark, store, messages.filter(~before))
    CS.merge_campaign_messages(spark, store, messages.filter(~before))
    return CS.stored_campaigns(spark, store)


# --- streaming stages and the whole application ---------------------------------

def _app_run(spark: SparkSession, tables_dir: str, job: str, through: str = "persist", **settings):
    from viewtally.config import fresh_work_dir
    from viewtally.plans.app import AppPaths, run_application
    from viewtally.sources.topics import CAMPAIGN_TOPIC, VIEW_TOPIC, table_path

    prepare_session(spark)
    paths = AppPaths(fresh_work_dir(spark, job))
    run_application(spark, table_path(tables_dir, VIEW_TOPIC), table_path(tables_dir, CAMPAIGN_TOPIC),
                    paths, through=through, **settings)
    return paths


def view_enrich_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment stage over the view topic, with the current campaign table; the enriched messages read back."""
    from viewtally.plans.app import enriched_views

    return enriched_views(spark, _app_run(spark, tables_dir, "enriched", "enrich", live=False))


def views_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed report (live campaigns, per-partition grace): latest revision per row."""
    from viewtally.plans.app import latest_revisions

    return latest_revisions(spark, _app_run(spark, tables_dir, "report_stream", "aggregate"))


def late_view_side_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views the streamed report drops as late, from its side table."""
    from viewtally.plans.app import late_views as side_table

    return side_table(spark, _app_run(spark, tables_dir, "late_side", "aggregate")).select(
        "part_id", "seq", "msg_key", "record_ts", "window_start", "clock_ts")


def network_minute_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-network, per-minute totals of the views the streamed report keeps."""
    from viewtally.plans.app import network_minutes

    return network_minutes(spark, _app_run(spark, tables_dir, "network_minutes", "aggregate"))


def app_backfill_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three stages over all available input; the stored report read back."""
    from viewtally.plans.app import stored_report

    return stored_report(spark, _app_run(spark, tables_dir, "app_backfill"))


def network_hour_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and exact average duration by network and hour, from the stored report alone."""
    from viewtally.sources import report_store as RS

    return RS.hourly_billing(RS.stored_report(spark, _stored_latest(spark, tables_dir), "total_duration_s"))


def view_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the view messages of each hour went, from what a full run stored."""
    from viewtally.plans.recovery import delivery_audit
    from viewtally.sources.topics import VIEW_TOPIC, table_path

    return delivery_audit(spark, _app_run(spark, tables_dir, "delivery_audit"), table_path(tables_dir, VIEW_TOPIC))


def early_view_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views that came before their campaign was published, enriched once it appeared."""
    from viewtally.plans.recovery import recover_early_views, recovered_early_views
    from viewtally.sources.topics import CAMPAIGN_TOPIC, table_path

    paths = _app_run(spark, tables_dir, "early_views", "enrich")
    recover_early_views(spark, paths, table_path(tables_dir, CAMPAIGN_TOPIC))
    return recovered_early_views(spark, paths).where("early").drop("early")


def lost_view_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views that a bad key or single quotes kept out of the enriched topic, repaired and published."""
    from viewtally.plans.recovery import replay_lost_views, replayed_views

    paths, campaigns = _app_run(spark, tables_dir, "lost_views", "enrich", live=False), P.campaign_table(spark, tables_dir)
    replay_lost_views(spark, paths, campaigns)
    return replayed_views(spark, paths).drop("batch_id")


def report_late_true_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored report after the views that came too late were merged into it; merging them twice changes nothing."""
    from viewtally.plans.app import stored_report, true_up

    paths = _app_run(spark, tables_dir, "true_up")
    true_up(spark, paths)
    true_up(spark, paths)
    return stored_report(spark, paths, "late_views")


def _view_stream(spark: SparkSession, tables_dir: str, job: str):
    """The view topic as a stream without copies, and a new folder for what is made of it."""
    from viewtally.config import fresh_work_dir
    from viewtally.sources.topics import VIEW_TOPIC, stream_topic, table_path
    from viewtally.streaming.stages import distinct_stream

    prepare_session(spark)
    return distinct_stream(stream_topic(spark, table_path(tables_dir, VIEW_TOPIC))), fresh_work_dir(spark, job)


def view_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view topic streamed with redelivered copies removed."""
    from viewtally.streaming.stages import start

    messages, out = _view_stream(spark, tables_dir, "view_dedup")
    start(messages, f"{out}/checkpoint", folder=f"{out}/messages")
    return spark.read.parquet(f"{out}/messages")


def view_log_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view topic landed once per message, partitioned by date and hour."""
    from viewtally.streaming.stages import start

    messages, out = _view_stream(spark, tables_dir, "view_landing")
    dated = messages.withColumns({"land_date": F.to_date("record_ts"), "land_hour": F.hour("record_ts")})
    start(dated, f"{out}/checkpoint", folder=f"{out}/landed", partition_by=("land_date", "land_hour"))
    return spark.read.parquet(f"{out}/landed")


def reject_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of quarantined view messages per minute and reason, from the stream's alerts."""
    from viewtally.sources.batches import read_batches
    from viewtally.streaming.stages import reject_stage, start

    messages, out = _view_stream(spark, tables_dir, "reject_alerts")
    start(messages, f"{out}/checkpoint", reject_stage(out))
    alerts = read_batches(spark, f"{out}/alerts", "minute_ts timestamp, reason string, rejects bigint")
    return alerts.groupBy("minute_ts", "reason").agg(F.sum("rejects").alias("rejects"))


def banner_duration_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's banners compared by how long their views last."""
    from viewtally.operators.banners import compare_banner_durations

    return compare_banner_durations(P.enriched_views(spark, tables_dir))


# --- learned traffic models -------------------------------------------------------

def campaign_traffic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign keys clustered by the shape of their minute traffic (k-means)."""
    from viewtally.operators.modeling import traffic_clusters

    return traffic_clusters(P.enriched_views(spark, tables_dir))


def view_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-hour view forecast per campaign key from its recent hours."""
    from viewtally.operators.modeling import forecast_next_hour

    return forecast_next_hour(P.enriched_views(spark, tables_dir))


def report_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative snapshot files, one per revision; summary per directory."""
    from viewtally.config import fresh_work_dir
    from viewtally.sources.minute_files import snapshot_summary, write_snapshots

    revisions = R.report_revisions(_kept(spark, tables_dir), P.offset_plan(spark, tables_dir)).checkpoint()
    base = fresh_work_dir(spark, "report_snapshots")
    write_snapshots(revisions, base).write.format("noop").mode("overwrite").save()
    return snapshot_summary(spark, base, revisions)
