"""Stage messages, stored report layout and the merged stores keep every value."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows
from viewtally import jobs
from viewtally.config import fresh_work_dir
from viewtally.operators.storage import group_keys, revision_messages, windowed_key
from viewtally.schemas import REPORT_COLUMNS
from viewtally.sources import report_store as RS
from viewtally.sources.minute_files import read_minute_files
from viewtally.streaming.stages import persist_stage


def same(a, b, columns=None):
    columns = columns or list(a.columns)
    assert rows(a.select(*columns).toPandas(), columns) == rows(b.select(*columns).toPandas(), columns)


def test_windowed_key_bytes(spark):
    df = spark.createDataFrame([("10", dt.datetime(2024, 1, 1))], "k string, w timestamp")
    got = df.select(F.hex(windowed_key(F.col("k"), F.col("w"))).alias("h")).first()["h"]
    assert got == "31300000018CC251F400"


def test_group_key_keeps_negative_network(spark):
    df = spark.createDataFrame(
        [("k", dt.datetime(2024, 3, 3, 21, 5), -1, dt.datetime(2024, 3, 3, 21, 5))],
        "msg_key string, window_start timestamp, network_id int, minute_ts timestamp",
    )
    r = group_keys(df).first()
    assert r["group_key"] == "-1-2024/03/03/21/05"
    assert r["key_network_id"] == -1 and r["key_minute_path"] == "2024/03/03/21/05"


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_round_trips_are_exact(spark, request, tables):
    folder = request.getfixturevalue(tables)
    same(jobs.enriched_round_trip(spark, folder), jobs.view_enrich_job(spark, folder))
    back = jobs.report_round_trip(spark, folder)
    keys = jobs.report_message_keys(spark, folder)
    graced = jobs.views_report_exact(spark, folder).join(keys, ["msg_key", "window_start"])
    cols = ["key_hex", "campaign_id", "network_id", "minute_ts", "avg_duration", "view_count"]
    same(back, graced, cols)


def test_stored_projection_text_minute(spark, sf0001):
    out = jobs.stored_report_projection(spark, sf0001)
    assert out.count() == jobs.views_report_exact(spark, sf0001).count()
    bad = out.filter(~F.col("minuteTimestamp").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$")).count()
    assert bad == 0
    assert dict(out.dtypes)["viewCount"] == "int"


def test_upsert_equals_graced_report(spark, odd):
    same(jobs.report_table_upsert(spark, odd), jobs.views_report_exact(spark, odd), REPORT_COLUMNS)


def test_hourly_backfill_equals_report(spark, odd):
    same(jobs.hourly_incremental_backfill(spark, odd), jobs.views_report(spark, odd), REPORT_COLUMNS)


def test_campaign_merge_equals_table(spark, odd):
    same(jobs.campaign_dimension_merge(spark, odd), jobs.campaign_table(spark, odd))


def test_minute_tree_laws(spark, odd):
    tree = jobs.report_directory_read(spark, odd)
    assert tree.filter(F.col("dir_network_id") != F.col("networkId")).count() == 0
    fmt = F.date_format("dir_minute_ts", "yyyy-MM-dd'T'HH:mm")
    assert tree.filter(fmt != F.col("minuteTimestamp")).count() == 0
    latest = jobs.report_persist_latest(spark, odd)
    assert tree.count() == latest.count()
    summary = jobs.report_minute_files(spark, odd)
    assert summary.agg(F.sum("views")).first()[0] == latest.agg(F.sum("view_count")).first()[0]
    compacted = jobs.report_file_compaction(spark, odd)
    stored = ["campaignId", "networkId", "minuteTimestamp", "avgDuration", "viewCount"]
    same(compacted, tree, stored)


def test_collect_lists_every_revision(spark, odd):
    lists = jobs.network_minute_collect(spark, odd)
    total = lists.select(F.sum(F.size("reports"))).first()[0]
    assert total == jobs.report_revisions(spark, odd).count()


def test_publish_decodes_back(spark, odd):
    pub = jobs.campaign_publish(spark, odd)
    load = jobs.campaign_csv_load(spark, odd)
    same(pub, load, ["file_name", "line_no", "campaign_id", "network_id", "campaign_name"])
    orders = [r["pub_order"] for r in pub.orderBy("file_name", "line_no").collect()]
    assert orders == list(range(1, len(orders) + 1))
    assert pub.filter(F.col("msg_key") != F.col("campaign_id").cast("string")).count() == 0


def test_snapshots_hold_every_prefix(spark, odd):
    from viewtally.operators.storage import dir_path

    out = jobs.report_snapshots(spark, odd)
    assert out.filter(F.col("snapshot_rows") != F.col("snapshots") * (F.col("snapshots") + 1) / 2).count() == 0
    revisions = jobs.report_revisions(spark, odd)
    per_dir = revisions.groupBy(dir_path(F.col("network_id"), F.col("minute_ts")).alias("dir_path")).agg(
        F.count(F.lit(1)).alias("n"))
    joined = out.join(per_dir, "dir_path", "full")
    assert joined.filter(F.col("n").isNull() | (F.col("n") != F.col("snapshots"))).count() == 0
    assert out.agg(F.sum("latest_rows")).first()[0] == jobs.views_report_exact(spark, odd).count()


def test_kafka_header_round_trip(spark, odd):
    from viewtally.sources.topics import headers_envelope, kafka_records, read_topic

    env = read_topic(spark, odd, "view_log_messages").dropDuplicates(["part_id", "seq"])
    back = headers_envelope(kafka_records(env).withColumn("key", F.col("key").cast("binary"))
                            .withColumn("value", F.col("value").cast("binary")))
    same(back, env, ["msg_key", "value", "record_ts", "part_id", "seq"])


REVISION = ("part_id int, seq long, msg_key string, window_start timestamp, campaign_id int, network_id int, "
            "minute_ts timestamp, view_count long, total_duration_s long, first_seq long")
MINUTE = dt.datetime(2024, 3, 3, 21, 5)


def revision(spark, *rows, minute=MINUTE):
    """Revisions from (offset, key, network, views); every view lasts two seconds."""
    return spark.createDataFrame([(0, seq, key, MINUTE, 7, network, minute, views, 2 * views, 1) for seq, key, network, views in rows],
                                 REVISION)


def test_minute_folders_follow_each_batch(spark):
    """Key a moves from network 1 to 2: its old folder is emptied, also if the batch comes twice."""
    out = fresh_work_dir(spark, "persist")
    stage = persist_stage(f"{out}/report", f"{out}/minutes")
    found = lambda: sorted((r["dir_network_id"], r["networkId"], r["viewCount"], r["avgDuration"])
                           for r in read_minute_files(spark, f"{out}/minutes").collect())
    stage(revision_messages(revision(spark, (1, "a", 1, 1), (2, "b", 3, 1))), 0)
    assert found() == [(1, 1, 1, 2.0), (3, 3, 1, 2.0)]
    for _ in range(2):
        stage(revision_messages(revision(spark, (3, "a", 2, 2))), 1)
        assert found() == [(2, 2, 2, 2.0), (3, 3, 1, 2.0)]


def test_lost_partition_comes_back_with_the_repeated_merge(spark):
    """As after an interruption: the old partition is gone, and the new one was never written."""
    import shutil

    store = fresh_work_dir(spark, "interrupted")
    RS.merge_revisions(spark, store, revision(spark, (1, "a", 1, 1), (2, "b", 1, 1)))
    shutil.rmtree(f"{store.removeprefix('file:')}/report/network_id=1")
    for _ in range(2):
        RS.merge_revisions(spark, store, revision(spark, (3, "a", 1, 2)))
    assert {r["msg_key"]: r["view_count"] for r in RS.stored_report(spark, store).collect()} == {"a": 2, "b": 1}


def test_late_views_are_added_to_the_stored_row(spark):
    """A late view moves key a to network 5 and key b, which had no row, gets one of another day; twice is like once."""
    store = fresh_work_dir(spark, "late")
    RS.merge_revisions(spark, store, revision(spark, (1, "a", 1, 3)))
    late = spark.createDataFrame([(0, 9, "a", MINUTE, dt.datetime(2024, 3, 2), 8, 5, 10), (0, 10, "b", MINUTE, dt.datetime(2024, 3, 2, 7), 8, 5, -1)],
                                 "part_id int, seq long, msg_key string, window_start timestamp, start_ts timestamp, campaign_id int, "
                                 "network_id int, duration_s long")
    for _ in range(2):
        RS.merge_late_views(spark, store, late)
        found = {r["msg_key"]: tuple(r)[2:] for r in RS.stored_report(spark, store, "late_views").collect()}
        assert found == {"a": (8, 5, MINUTE, 4.0, 4, MINUTE.date(), 1), "b": (8, 5, dt.datetime(2024, 3, 2, 7), -1.0, 1, dt.date(2024, 3, 2), 1)}
    RS.merge_revisions(spark, store, revision(spark, (4, "a", 1, 4)))  # a revision that comes after the merge
    assert {r["msg_key"]: r["view_count"] for r in RS.stored_report(spark, store).collect()} == {"a": 5, "b": 1}


def test_a_minute_of_snapshots_is_converted_once(tmp_path, monkeypatch):
    """Made-up revisions of one folder: file n holds the first n, and all are cut from the same table."""
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    from viewtally.sources.minute_files import _snapshot_writer

    made, convert = [], pa.Table.from_pandas
    monkeypatch.setattr(pa, "Table", type("Table", (), {"from_pandas": staticmethod(lambda *a, **k: made.append(1) or convert(*a, **k))}))
    revisions = pd.DataFrame({"seq": [30, 10, 20], "part_id": 0, "campaignId": [3, 1, 2], "networkId": 5, "minuteTimestamp": "2024-03-03T21:15",
                              "avgDuration": 1.0, "viewCount": 1, "dir_path": "5/2024/03/03/21/15"})
    _snapshot_writer(f"file:{tmp_path}")(revisions)
    files = sorted((tmp_path / "5/2024/03/03/21/15").glob("*.parquet"))
    assert [pq.ParquetFile(f).read().column("campaignId").to_pylist() for f in files] == [[1], [1, 2], [1, 2, 3]]
    assert len(made) == 1
