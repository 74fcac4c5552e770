"""Streamed stages give the batch results; the side outputs account for every view."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import rows
from viewtally import inputs, jobs
from viewtally.config import fresh_work_dir
from viewtally.inputs import marked_views
from viewtally.operators.campaigns import campaign_message_rejects
from viewtally.operators.decode import classify_views, rejected_messages
from viewtally.operators.report import report_with_last_offset
from viewtally.operators.storage import decode_revision_messages, revision_messages
from viewtally.plans import app
from viewtally.schemas import REPORT_COLUMNS, REPORT_ENVELOPE
from viewtally.sources.batches import make_folder, read_batches, write_batch
from viewtally.sources.topics import distinct_messages, load_topic, publish, read_topic, stream_topic
from viewtally.streaming import grace
from viewtally.streaming.grace import ROW, GraceRule
from viewtally.streaming.stages import LATE_DDL, backlog_stage, distinct_stream, start


def same(a, b, columns=None):
    columns = columns or list(a.columns)
    assert rows(a.select(*columns).toPandas(), columns) == rows(b.select(*columns).toPandas(), columns)


def test_stream_report_equals_live_graced_batch(spark, odd):
    streamed = jobs.views_report_stream(spark, odd)
    same(streamed, jobs.report_persist_latest(spark, odd), REPORT_COLUMNS)


def test_backfill_run_equals_persisted_report(spark, odd):
    same(jobs.app_backfill_run(spark, odd), jobs.report_persist_latest(spark, odd))


def test_late_side_table_and_kept_views_cover_live_views(spark, odd):
    late = jobs.late_view_side_stream(spark, odd)
    marked = marked_views(spark, odd, live=True)
    same(late, marked.filter("late"), ["part_id", "seq", "msg_key", "record_ts", "window_start", "clock_ts"])
    totals = jobs.network_minute_stream(spark, odd)
    kept = marked.filter(~F.col("late")).count()
    assert totals.agg(F.sum("views")).first()[0] == kept


def test_dedup_and_landing_keep_each_message_once(spark, odd):
    distinct = distinct_messages(read_topic(spark, odd, "view_log_messages"))
    cols = ["msg_key", "value", "record_ts", "part_id", "seq"]
    same(jobs.view_dedup_stream(spark, odd), distinct, cols)
    landed = jobs.view_log_landing(spark, odd)
    same(landed, distinct, cols)
    assert landed.filter(F.col("land_hour") != F.hour("record_ts")).count() == 0


def test_reject_alerts_count_quarantined_messages(spark, odd):
    alerts = jobs.reject_alert_stream(spark, odd)
    rejects = rejected_messages(classify_views(distinct_messages(read_topic(spark, odd, "view_log_messages"))))
    expected = rejects.groupBy(F.date_trunc("minute", "record_ts").alias("minute_ts"), "reason").agg(
        F.count(F.lit(1)).alias("rejects"))
    same(alerts, expected)


def test_files_with_lower_offsets_lose_no_message(spark):
    """Offsets 10 to 19 arrive before 0 to 9, then all come again; each time the stream starts anew from its checkpoint."""
    out = make_folder(spark, fresh_work_dir(spark, "order"))
    message = [F.lit("1").alias("msg_key"), F.lit("{}").alias("value"), F.current_timestamp().alias("record_ts"),
               F.lit(0).alias("part_id"), F.col("id").alias("seq")]
    for low, high in [(10, 20), (0, 10), (0, 20)]:
        spark.range(low, high).select(*message).write.mode("append").parquet(f"{out}/topic")
        start(distinct_stream(stream_topic(spark, f"{out}/topic")), f"{out}/checkpoint", folder=f"{out}/found")
    assert sorted(r["seq"] for r in spark.read.parquet(f"{out}/found").collect()) == list(range(20))


def test_repeated_batch_replaces_itself(spark):
    folder = fresh_work_dir(spark, "repeated")
    for batch_id, rows in [(0, 5), (1, 7), (0, 5)]:
        write_batch(spark.range(rows), folder, batch_id)
    assert read_batches(spark, folder, "id long").count() == 12


def test_unusable_campaign_messages_are_quarantined(spark, odd):
    paths = jobs._app_run(spark, odd, "campaign_rejects", "enrich")
    same(spark.read.parquet(f"{paths.out}/campaign_rejects"), campaign_message_rejects(inputs.campaign_messages(spark, odd)))


def made_up_views(size: int) -> pd.DataFrame:
    """Views of one partition: record times mostly rise, some come much later than they should."""
    rng = np.random.default_rng(size)
    second = np.arange(size) * 2 - np.where(rng.random(size) < 0.2, rng.integers(0, 200, size), 0)
    return pd.DataFrame({
        "part_id": 0, "seq": np.arange(size), "msg_key": rng.choice(["a", "b"], size), "record_us": second * 1_000_000,
        "start_us": rng.integers(0, 10**9, size), "duration_s": rng.integers(-5, 60, size), "campaign_id": 1, "network_id": 2,
        "view_id": "", "banner_id": 0})


@pytest.mark.parametrize("cuts", [[], [1], [100, 101, 250], list(range(1, 300, 7))])
def test_lateness_and_sums_do_not_depend_on_batches(cuts):
    """Compared with a plain loop over all views; rows of closed windows leave the state."""
    views, rule = made_up_views(300), GraceRule(60, 10)
    clock, rows, found = None, pd.DataFrame(columns=ROW), []
    for low, high in zip([0, *cuts], [*cuts, len(views)]):
        judged, clock, rows = rule.judge(views[low:high].sample(frac=1, random_state=low), clock, rows)
        found.append(judged)
        assert (rows["window_us"] + 70_000_000 > clock).all()
    now, sums = -10**18, {}
    for view, judged in zip(views.itertuples(), pd.concat(found).itertuples()):
        now, window = max(now, view.record_us), view.record_us // 60_000_000 * 60_000_000
        assert (judged.seq, judged.clock_us, judged.window_us, judged.late) == (view.seq, now, window, now >= window + 70_000_000)
        if not judged.late:
            count, total, first, began = sums.get((view.msg_key, window), (0, 0, view.seq, view.start_us))
            sums[view.msg_key, window] = count + 1, total + view.duration_s, first, began
            assert (judged.view_count, judged.total_duration_s, judged.first_seq, judged.first_us) == sums[view.msg_key, window]


@pytest.mark.parametrize("cuts", [[], [100, 101, 250]])
def test_a_backlog_is_judged_by_many_tasks_as_by_one(spark, monkeypatch, cuts):
    """Blocks of 20 views give the clocks, late views and last sums that one task finds over the whole partition."""
    monkeypatch.setattr(grace, "BLOCK_ROWS", 20)
    views, out = made_up_views(300), make_folder(spark, fresh_work_dir(spark, "backlog"))
    times = {"record_ts": F.timestamp_micros("record_us"), "start_ts": F.timestamp_micros("start_us")}
    body = backlog_stage(make_folder(spark, f"{out}/revisions"), out)
    for n, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(views)])):
        part = views[low:high].sample(frac=1, random_state=n)
        body(spark.createDataFrame(part).withColumns({**times, "part_id": F.lit(0), "campaign_id": F.lit(1), "network_id": F.lit(2)}), n)
    judged, _, _ = GraceRule(60, 10).judge(views, None, pd.DataFrame(columns=ROW))
    late = read_batches(spark, f"{out}/late", LATE_DDL).select("seq", F.unix_micros("clock_ts")).collect()
    assert sorted(map(tuple, late)) == list(judged.loc[judged["late"], ["seq", "clock_us"]].itertuples(index=False, name=None))
    revisions = decode_revision_messages(load_topic(spark, f"{out}/revisions", REPORT_ENVELOPE, published=True))
    last = revisions.groupBy("msg_key", F.unix_micros("window_start")).agg(
        F.max("view_count"), *(F.max_by(name, "view_count") for name in ("total_duration_s", "first_seq", "seq"))).collect()
    expected = judged[~judged["late"]].drop_duplicates(["msg_key", "window_us"], keep="last")
    assert sorted(map(tuple, last)) == sorted(expected[[*ROW[:5], "seq"]].itertuples(index=False, name=None))


def test_copies_count_once_in_whatever_batch_they_come(spark):
    """Made-up views: each batch brings ten new ones twice, and all those of the batches before it again."""
    out = make_folder(spark, fresh_work_dir(spark, "backlog_copies"))
    body, time = backlog_stage(make_folder(spark, f"{out}/revisions"), out), F.to_timestamp(F.lit("2024-03-03 21:15:09"))
    for n in range(5):
        seqs = spark.range(10 * n + 10).union(spark.range(10 * n, 10 * n + 10))
        body(seqs.select(
            F.lit(0).alias("part_id"), F.col("id").alias("seq"), F.lit("10").alias("msg_key"), time.alias("record_ts"), F.lit("v").alias("view_id"),
            time.alias("start_ts"), F.lit(1).cast("long").alias("banner_id"), F.lit(10).alias("campaign_id"), F.lit(5).alias("network_id"),
            F.lit(2).cast("long").alias("duration_s")), n)
    minutes = read_batches(spark, f"{out}/network_minutes", "network_id int, views long").groupBy("batch_id").agg(F.sum("views")).collect()
    assert sorted(map(tuple, minutes)) == [(n, 10) for n in range(5)]
    revisions = decode_revision_messages(load_topic(spark, f"{out}/revisions", REPORT_ENVELOPE, published=True))
    assert sorted(r["view_count"] for r in revisions.collect()) == [10, 20, 30, 40, 50]


def test_copies_of_a_message_pass_enrichment_and_count_once(spark):
    """Made-up messages: one that can't be read and one view, each delivered three times in two files."""
    out = fresh_work_dir(spark, "copies")
    value = '{"viewId":"v","startTimestamp":"2024-03-03T21:15:00","endTimestamp":"2024-03-03T21:15:08","campaignId":10}'
    messages = spark.createDataFrame([("10", value, 0, 1), ("10", "{", 0, 2)], "msg_key string, value string, part_id int, seq long").withColumn(
        "record_ts", F.to_timestamp(F.lit("2024-03-03 21:15:09")))
    messages.union(messages).write.parquet(f"{out}/views")
    messages.write.mode("append").parquet(f"{out}/views")
    lines = spark.createDataFrame([("a.csv", 1, "network_id,campaign_id,campaign_name"), ("a.csv", 2, "5,10,Ten")],
                                  "file_name string, line_no int, line string")
    paths = app.AppPaths(f"{out}/app")
    app.run_application(spark, f"{out}/views", None, paths, campaign_lines=lines)
    assert load_topic(spark, paths.enriched, published=True).count() == 3
    assert app.enriched_views(spark, paths).count() == app.quarantined_views(spark, paths).count() == 1
    assert [r["view_count"] for r in app.stored_report(spark, paths).collect()] == [1]


def test_revision_messages_keep_every_value(spark, odd):
    revisions = report_with_last_offset(inputs.kept_views(spark, odd, live=True)).checkpoint()
    topic = fresh_work_dir(spark, "revisions")
    publish(revision_messages(revisions), topic)
    same(decode_revision_messages(load_topic(spark, topic, REPORT_ENVELOPE, published=True)), revisions)


def test_application_from_campaign_files_to_minute_folders(spark):
    """Made-up campaign lines and views: key 10 is in the file, key 11 is not."""
    import json

    from viewtally.plans.app import AppPaths, run_application, stored_report
    from viewtally.sources.minute_files import read_minute_files

    out = fresh_work_dir(spark, "from_files")
    value = lambda key: json.dumps({"viewId": "v", "startTimestamp": "2024-03-03T21:15:00",
                                    "endTimestamp": "2024-03-03T21:15:08", "bannerId": 1, "campaignId": key})
    views = spark.createDataFrame([(str(key), value(key), 0, n) for n, key in enumerate([10, 10, 11])],
                                  "msg_key string, value string, part_id int, seq long")
    views.withColumn("record_ts", F.to_timestamp(F.lit("2024-03-03 21:15:09"))).write.parquet(f"{out}/views")
    lines = spark.createDataFrame([("a.csv", 1, "network_id,campaign_id,campaign_name"), ("a.csv", 2, "5,10,Ten")],
                                  "file_name string, line_no int, line string")
    paths = AppPaths(f"{out}/app")
    run_application(spark, f"{out}/views", None, paths, campaign_lines=lines)
    assert [(r["msg_key"], r["network_id"], r["avg_duration"], r["view_count"])
            for r in stored_report(spark, paths).collect()] == [("10", 5, 8.0, 2)]
    assert [(r["dir_path"], r["viewCount"]) for r in read_minute_files(spark, paths.minutes).collect()] == [
        ("5/2024/03/03/21/15", 2)]


@pytest.mark.parametrize("max_files", [None, 1])
def test_a_busy_partition_is_published_by_several_tasks(spark, max_files):
    """Unless files are read a few at a time: then a partition's messages need to be in order, in one file for each batch."""
    from viewtally.plans.app import AppPaths, run_application

    out = fresh_work_dir(spark, "busy")
    value = '{"viewId":"v","startTimestamp":"2024-03-03T21:15:00","endTimestamp":"2024-03-03T21:15:08","campaignId":10}'
    spark.range(0, 200, 1, 1).select(
        F.lit("10").alias("msg_key"), F.lit(value).alias("value"), F.to_timestamp(F.lit("2024-03-03 21:15:09")).alias("record_ts"),
        F.lit(0).alias("part_id"), F.col("id").alias("seq")).write.parquet(f"{out}/views")
    lines = spark.createDataFrame([("a.csv", 1, "network_id,campaign_id,campaign_name"), ("a.csv", 2, "5,10,Ten")],
                                  "file_name string, line_no int, line string")
    paths = AppPaths(f"{out}/app")
    run_application(spark, f"{out}/views", None, paths, campaign_lines=lines, through="enrich", max_files=max_files)
    enriched = load_topic(spark, paths.enriched, published=True)
    files = enriched.select(F.input_file_name()).distinct().count()
    assert enriched.count() == 200 and (files == 1 if max_files else files > 1)


def test_one_large_row_group_is_decoded_by_several_tasks(spark):
    """Made-up messages in a file of many splits, of which only one has rows; read at once and as a stream."""
    out = fresh_work_dir(spark, "row_group")
    value = '{"viewId":"v","startTimestamp":"2024-03-03T21:15:00","endTimestamp":"2024-03-03T21:15:08","campaignId":10}'
    spark.range(0, 20_000, 1, 1).select(
        F.lit("10").alias("msg_key"), F.lit(value).alias("value"), F.to_timestamp(F.lit("2024-03-03 21:15:09")).alias("record_ts"),
        F.lit(0).alias("part_id"), F.col("id").alias("seq")).write.parquet(f"{out}/view_log_messages.parquet")
    lines = spark.createDataFrame([("a.csv", 1, "network_id,campaign_id,campaign_name"), ("a.csv", 2, "5,10,Ten")],
                                  "file_name string, line_no int, line string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert spark.read.parquet(f"{out}/view_log_messages.parquet").rdd.getNumPartitions() > 8
        read = read_topic(spark, out, "view_log_messages").groupBy(F.spark_partition_id()).count().collect()
        paths = app.AppPaths(f"{out}/app")
        app.run_application(spark, f"{out}/view_log_messages.parquet", None, paths, campaign_lines=lines, through="enrich")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(read) >= 8 and max(r["count"] for r in read) < 5_000
    published = load_topic(spark, paths.enriched, published=True).groupBy(F.input_file_name()).count().collect()
    assert len(published) >= 8 and sum(r["count"] for r in published) == 20_000
