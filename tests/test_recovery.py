"""Views lost at first are published after all, and every message is accounted for."""

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_connection, run_duck
from viewtally import jobs
from viewtally.config import fresh_work_dir
from viewtally.operators import targets_sql
from viewtally.operators.banners import compare_banner_durations
from viewtally.plans import recovery, recovery_sql
from viewtally.plans.app import AppPaths, enriched_views, run_application, true_up
from viewtally.sources import report_store
from viewtally.streaming.waiting import FOUND, MESSAGE, VIEW, settled

STATEMENTS = {
    "banner_duration_comparison": targets_sql.BANNER_DURATION_COMPARISON_SQL,
    "early_view_recovery": recovery_sql.EARLY_VIEW_RECOVERY_SQL,
    "lost_view_replay": recovery_sql.LOST_VIEW_REPLAY_SQL,
    "view_delivery_audit": recovery_sql.VIEW_DELIVERY_AUDIT_SQL,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_equals_its_statement(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), run_duck(duck_connection(odd), STATEMENTS[name]))


def made_up_topics(spark, out: str):
    """Functions that add made-up views, given as (seq, key, payload campaign, second, quote), and campaign messages to two topics."""

    def views(*rows):
        value = lambda campaign, quote: json.dumps({"viewId": "v", "startTimestamp": "2024-03-03T21:15:00", "endTimestamp": "2024-03-03T21:15:08",
                                                    "bannerId": 1, "campaignId": campaign}).replace('"', quote)
        add(f"{out}/views", [(key, value(campaign, quote), second, 0, seq) for seq, key, campaign, second, quote in rows])

    def campaigns(*rows):
        add(f"{out}/campaigns", [(key, network and json.dumps({"networkId": network, "campaignId": 1}), second, 0, seq) for seq, key, network, second in rows])

    def add(topic, rows):
        frame = spark.createDataFrame(rows, "msg_key string, value string, second long, part_id int, seq long")
        frame.withColumn("record_ts", F.timestamp_seconds("second")).drop("second").write.mode("append").parquet(topic)

    return views, campaigns


def test_early_views_wait_across_restarts(spark):
    """Key 1 appears between two runs; key 2 has only been deleted; the message of key 3 was recorded in time but comes late."""
    out = fresh_work_dir(spark, "waiting")
    views, campaigns = made_up_topics(spark, out)
    paths = AppPaths(f"{out}/app")

    def run():
        run_application(spark, f"{out}/views", f"{out}/campaigns", paths, through="enrich")
        recovery.recover_early_views(spark, paths, f"{out}/campaigns")
        rows = recovery.recovered_early_views(spark, paths).selectExpr("msg_key", "seq", "network_id", "unix_seconds(published_ts)", "early").collect()
        assert enriched_views(spark, paths).count() == len(rows)
        return sorted(map(tuple, rows))

    views((0, "1", 1, 100, '"'), (1, "2", 2, 100, '"'), (2, "3", 3, 100, '"'))
    campaigns((0, "2", None, 150))
    assert run() == []
    campaigns((1, "1", 7, 200), (2, "1", 8, 300), (3, "3", 9, 50))
    first = [("1", 0, 7, 200, True), ("3", 2, 9, 50, False)]
    assert run() == first
    assert run() == first
    assert [r["msg_key"] for r in recovery.unmatched_views(spark, paths).collect()] == ["2"]


def test_settled_views_take_the_campaign_of_their_time():
    names = lambda schema: [field.split()[0] for field in schema.split(", ")]
    messages = pd.DataFrame([(0, 5, 50, False, 3), (0, 4, 60, False, 2), (0, 6, 80, True, 0)], columns=names(MESSAGE))
    views = pd.DataFrame([(0, n, at, "v", 0, 0, 0, 1) for n, at in enumerate([10, 50, 70, 90])], columns=names(VIEW))
    found = settled("k", views, messages)
    assert list(found.columns) == names(FOUND)
    assert list(zip(found["seq"], found["network_id"], found["early"])) == [(0, 2, True), (1, 3, False), (2, 3, False)]


def test_replay_publishes_each_repaired_view_once(spark):
    """Padded, missing and unknown keys and single quotes are repaired; a campaign that nobody knows is not."""
    out = fresh_work_dir(spark, "replay")
    views, campaigns = made_up_topics(spark, out)
    views((0, "1", 1, 100, '"'), (1, "01", 1, 100, '"'), (2, None, 1, 100, '"'), (3, "1", 1, 100, "'"), (4, None, 1, 100, "'"), (5, "9", 9, 100, '"'), (6, "1", 1, 100, "?"))
    campaigns((0, "1", 7, 0))
    paths = AppPaths(f"{out}/app")
    run_application(spark, f"{out}/views", f"{out}/campaigns", paths, through="enrich", live=False)
    table = spark.createDataFrame([("1", 7)], "msg_key string, network_id int")
    for _ in range(2):
        recovery.replay_lost_views(spark, paths, table)
        assert sorted((r["seq"], r["msg_key"], r["batch_id"]) for r in recovery.replayed_views(spark, paths).collect()) == [
            (1, "01", 1), (2, None, 1), (3, "1", 1), (4, None, 1)]
    assert sorted((r["seq"], r["msg_key"]) for r in enriched_views(spark, paths).collect()) == [(n, "1") for n in range(5)]
    assert [r["seq"] for r in recovery.lost_messages(spark, paths).collect()] == [6]


def test_audit_shows_doubled_rows_and_stays_even_after_late_views_are_merged(spark, odd):
    paths = jobs._app_run(spark, odd, "audit")
    topic = f"{odd}/view_log_messages.parquet"
    true_up(spark, paths)
    assert recovery.delivery_audit(spark, paths, topic).where("unaccounted <> 0 or late <> 0").isEmpty()
    extra = spark.sql("select 'made up' msg_key, timestamp'2024-03-03 22:10:00' window_start, 0L seq, 0 part_id, 1 campaign_id, 1 network_id, "
                      "0L first_seq, timestamp'2024-03-03 22:10:00' minute_ts, 5L view_count, 9L total_duration_s")
    report_store.merge_revisions(spark, paths.store, extra)
    wrong = recovery.delivery_audit(spark, paths, topic).where("unaccounted <> 0").collect()
    assert [(r["hour_start"].hour, r["unaccounted"]) for r in wrong] == [(22, -5)]


def test_banners_without_rivals_have_no_share(spark):
    views = spark.sql("select * from values ('a', 1L, 5), ('a', 2L, 5), ('a', 2L, -9), ('b', 1L, 3) t(msg_key, banner_id, s)").selectExpr(
        "msg_key", "banner_id", "timestamp_seconds(100) start_ts", "timestamp_seconds(100 + s) end_ts")
    found = {(r["msg_key"], r["banner_id"]): (r["views"], r["longer_share"]) for r in compare_banner_durations(views).collect()}
    assert found == {("a", 1): (1, 0.75), ("a", 2): (2, 0.25), ("b", 1): (1, None)}
    assert compare_banner_durations(views.limit(0)).isEmpty()
