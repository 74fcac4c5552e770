"""Traffic clusters and forecasts: checked on held-out hours and on their invariants."""

import pytest
from pyspark.sql import functions as F

from viewtally import jobs
from viewtally.operators.banners import compare_banner_durations
from viewtally.operators.modeling import forecast_next_hour, held_out_error, traffic_clusters, traffic_shapes
from viewtally.inputs import enriched_views


def test_clusters_cover_every_key(spark, sf001):
    clusters = jobs.campaign_traffic_clusters(spark, sf001)
    keys = enriched_views(spark, sf001).select("msg_key").distinct().count()
    assert clusters.count() == keys
    assert clusters.filter(~F.col("cluster").between(0, 3)).count() == 0


def test_shapes_are_shares(spark, sf001):
    shapes = traffic_shapes(enriched_views(spark, sf001), buckets=6)
    total = sum(F.col(f"s{b}") for b in range(6))
    assert shapes.filter(F.abs(total - 1.0) > 1e-9).count() == 0


def test_forecast_beats_nothing_on_held_out_hour(spark, sf001):
    err = held_out_error(enriched_views(spark, sf001)).first()
    assert err["keys"] > 0
    assert err["model_mae"] is not None and err["model_mae"] >= 0
    forecast = jobs.view_count_forecast(spark, sf001)
    assert forecast.filter(F.col("forecast_views") < 0).count() == 0


@pytest.mark.parametrize("job", [forecast_next_hour, traffic_clusters, compare_banner_durations])
def test_views_are_not_read_again_for_each_use_of_their_counts(spark, job):
    """Made-up views of four keys; what follows from their counts must not go back to them."""
    second = F.timestamp_seconds(1_709_500_000 + F.col("id") * 60)
    views = spark.range(400).select(
        (F.col("id") % 4).cast("string").alias("msg_key"), (F.col("id") % 12).alias("banner_id"), second.alias("record_ts"),
        second.alias("start_ts"), (second + F.expr("make_dt_interval(0, 0, 0, id % 7)")).alias("end_ts"))
    found = job(views)
    assert found.select("msg_key").distinct().count() == 4
    assert "Range (" not in found._jdf.queryExecution().optimizedPlan().toString()
