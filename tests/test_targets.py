"""Pacing alerts, running views and the preview of a republished campaign file."""

import datetime as dt

import pytest

from viewtally import jobs
from viewtally.operators.campaigns import republish_preview
from viewtally.operators.concurrency import peak_concurrent_views
from viewtally.operators.targets import pacing_alerts


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_forecast_is_not_much_worse_than_the_hour_before(spark, request, tables):
    folder = request.getfixturevalue(tables)
    alerts, views = jobs.campaign_pacing_alerts(spark, folder).collect(), jobs._hourly_views(spark, folder).collect()
    by_hour = {(r["msg_key"], r["hour_start"]): r["views"] for r in views}
    latest = max(r["hour_start"] for r in views)
    before = lambda campaign, hours: by_hour.get((str(campaign), latest - dt.timedelta(hours=hours)), 0)
    assert all(a["last_views"] == before(a["campaign_id"], 1) and a["hour_start"] == latest for a in alerts)
    missed = sum(abs(a["last_forecast"] - a["last_views"]) for a in alerts)
    assert missed <= 1.25 * sum(abs(before(a["campaign_id"], 2) - a["last_views"]) for a in alerts)


def test_alerts_for_every_valid_target(spark):
    hours = [dt.datetime(2024, 3, 3, h) for h in range(4)]
    hourly = spark.createDataFrame([("1", h, 10) for h in hours] + [("2", hours[0], 7), ("x", hours[1], 5)], "msg_key string, hour_start timestamp, views long")
    bookings = spark.createDataFrame(
        [(1, 1, "hour", 99), (2, 1, "day", 240), (3, 1, "hour", None), (4, 2, "hour", 5), (5, 3, "week", 5), (6, None, "day", 5), (7, 4, "hour", 0), (8, 5, "hour", 1)],
        "target_id long, campaign_id long, period string, view_target long")
    found = {r["campaign_id"]: (r["hourly_target"], r["last_views"], r["status"]) for r in pacing_alerts(bookings, hourly).collect()}
    assert found == {1: (10.0, 10, "on_track"), 2: (5.0, 0, "under"), 5: (1.0, 0, "under")}
    assert pacing_alerts(bookings, hourly.limit(0)).isEmpty()


def test_running_views_over_several_hours(spark):
    """One view lasts from 0:30 to 3:10; those that end when another starts don't overlap it."""
    at = lambda h, m: dt.datetime(2024, 3, 3, h, m)
    views = [(1, at(0, 30), at(3, 10)), (1, at(2, 5), at(2, 10)), (1, at(2, 10), at(2, 20)), (1, at(3, 20), at(3, 20)), (1, at(3, 30), at(3, 40)), (2, at(1, 0), at(1, 1))]
    table = spark.createDataFrame(views, "network_id int, start_ts timestamp, end_ts timestamp")
    for block in (60, 7200):
        assert sorted(map(tuple, peak_concurrent_views(table, block).collect())) == [
            (1, at(0, 0), 1, at(0, 30)), (1, at(2, 0), 2, at(2, 5)), (1, at(3, 0), 1, at(3, 0)), (2, at(1, 0), 1, at(1, 0))]


def test_republishing_restores_and_reverts(spark):
    records = spark.createDataFrame([("a", 2, 1, 5, "One"), ("a", 3, 1, 6, "One"), ("b", 2, 2, 5, ""), ("b", 3, 3, 5, "Three")],
                                    "file_name string, line_no int, campaign_id int, network_id int, campaign_name string")
    table = spark.createDataFrame([("1", 6, "one"), ("2", 5, None), ("4", 5, "Four")], "msg_key string, network_id int, campaign_name string")
    assert sorted(map(tuple, republish_preview(records, table).collect())) == [
        ("1", "changed", 6, "one", 6, "One"), ("2", "changed", 5, None, 5, ""), ("3", "added", None, None, 5, "Three")]
    published = records.where("line_no = 3 or campaign_id = 2").selectExpr("string(campaign_id) msg_key", "network_id", "campaign_name")
    assert republish_preview(records, published).isEmpty()
