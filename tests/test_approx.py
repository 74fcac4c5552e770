"""Approximate queries stay within their stated error bounds of exact answers."""

from pyspark.sql import functions as F

from viewtally import jobs
from viewtally.functions.measures import duration_seconds, hour_of
from viewtally.inputs import enriched_views
from viewtally.operators.analytics import approx_banner_reach


def test_banner_reach_within_five_percent(spark, sf001):
    est = jobs.approx_banner_reach(spark, sf001)
    exact = enriched_views(spark, sf001).groupBy("msg_key", hour_of(F.col("record_ts")).alias("hour_start")).agg(
        F.countDistinct("banner_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    both = est.join(exact, ["msg_key", "hour_start"], "full")
    assert both.filter(F.col("exact").isNull() | F.col("banners_est").isNull()).count() == 0
    assert both.filter(F.col("views") != F.col("n")).count() == 0
    assert both.filter(F.abs(F.col("banners_est") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_distinct_views_within_three_percent(spark, sf001):
    est = jobs.approx_distinct_views(spark, sf001)
    exact = enriched_views(spark, sf001).groupBy("network_id", hour_of(F.col("record_ts")).alias("hour_start")).agg(
        F.countDistinct("view_id").alias("exact"))
    both = est.join(exact, ["network_id", "hour_start"], "full")
    assert both.filter(F.col("exact").isNull() | F.col("distinct_views_est").isNull()).count() == 0
    assert both.filter(F.abs(F.col("distinct_views_est") - F.col("exact")) > 0.03 * F.col("exact")).count() == 0


def test_quantiles_within_rank_error(spark, sf001):
    est = jobs.approx_duration_quantiles(spark, sf001)
    d = enriched_views(spark, sf001).select(
        "msg_key", duration_seconds(F.col("start_ts"), F.col("end_ts")).alias("d"))
    joined = d.join(est, "msg_key")
    ranks = joined.groupBy("msg_key", "views", "p50_s", "p95_s").agg(
        F.count(F.when(F.col("d") < F.col("p50_s"), 1)).alias("lt50"),
        F.count(F.when(F.col("d") <= F.col("p50_s"), 1)).alias("le50"),
        F.count(F.when(F.col("d") < F.col("p95_s"), 1)).alias("lt95"),
        F.count(F.when(F.col("d") <= F.col("p95_s"), 1)).alias("le95"),
    )
    for r in ranks.collect():
        n = r["views"]
        allow = 1 if n < 100 else 0.01 * n
        for q, lo, hi in ((0.5, r["lt50"] + 1, r["le50"]), (0.95, r["lt95"] + 1, r["le95"])):
            target = q * n
            assert lo - allow <= target <= hi + allow, (r["msg_key"], q, lo, hi, target)


def test_heavy_hitters_meet_share_rules(spark, sf001):
    hh = {(r["hour_start"], r["msg_key"]): r["views_est"] for r in jobs.heavy_hitter_campaigns(spark, sf001).collect()}
    counts = enriched_views(spark, sf001).groupBy(hour_of(F.col("record_ts")).alias("h"), "msg_key").agg(
        F.count(F.lit(1)).alias("c"))
    totals = {r["h"]: r["n"] for r in counts.groupBy("h").agg(F.sum("c").alias("n")).collect()}
    for r in counts.collect():
        n, c, key = totals[r["h"]], r["c"], (r["h"], r["msg_key"])
        if c >= 0.05 * n:
            assert key in hh
        if c < 0.04 * n:
            assert key not in hh
        if key in hh:
            assert abs(hh[key] - c) <= 0.01 * n


def test_groups_of_few_banners_are_counted_exactly(spark):
    """A small group's sketch lists its banners instead of filling registers, which would take as much memory as a large group's."""
    views = spark.range(20_000).select(
        (F.col("id") % 10).cast("string").alias("msg_key"), (F.col("id") % 10_000).alias("banner_id"),
        F.timestamp_seconds(F.lit(1_709_500_000)).alias("record_ts"))
    assert {(r["views"], r["banners_est"]) for r in approx_banner_reach(views).collect()} == {(2000, 1000.0)}
