"""Traffic analytics over enriched views and report rows.

All of them are grouped aggregates with map-side combining; rankings are
taken over already aggregated (small) tables, never over raw views.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewtally.functions.measures import MICROS_PER_SECOND, average_duration, hour_of, window_start
from viewtally.operators.report import with_duration

# Duration buckets of the histogram: label and inclusive lower bound, in order.
DURATION_BUCKETS = [
    ("negative", None),
    ("zero", 0),
    ("1-4", 1),
    ("5-14", 5),
    ("15-59", 15),
    ("60-299", 60),
    ("300+", 300),
]


def _totals(df: DataFrame, keys: list, extra: list | None = None) -> DataFrame:
    d = with_duration(df) if "duration_s" not in df.columns else df
    agg = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("duration_s").alias("total_duration_s"),
        *(extra or []),
    )
    return agg.withColumn("avg_duration", average_duration(F.col("total_duration_s"), F.col("views")))


def campaign_hourly_summary(enriched: DataFrame) -> DataFrame:
    df = enriched.withColumn("hour_start", hour_of(F.col("record_ts")))
    out = _totals(df, ["msg_key", "hour_start"], [F.countDistinct("banner_id").alias("banners")])
    return out.select("msg_key", "hour_start", "views", "total_duration_s", "avg_duration", "banners")


def hourly_views(enriched: DataFrame) -> DataFrame:
    """Views per campaign key and hour."""
    return enriched.groupBy("msg_key", hour_of(F.col("record_ts")).alias("hour_start")).agg(F.count(F.lit(1)).alias("views"))


def network_minute_totals(enriched: DataFrame) -> DataFrame:
    df = enriched.withColumn("window_start", window_start(F.col("record_ts"), 60))
    out = _totals(df, ["network_id", "window_start"], [F.countDistinct("msg_key").alias("campaigns")])
    return out.select("network_id", "window_start", "views", "total_duration_s", "avg_duration", "campaigns")


def network_daily_summary(enriched: DataFrame) -> DataFrame:
    df = with_duration(enriched).withColumn("view_date", F.to_date("record_ts"))
    out = _totals(
        df,
        ["network_id", "view_date"],
        [
            F.countDistinct("msg_key").alias("campaigns"),
            F.count(F.when(F.col("duration_s") < 0, 1)).alias("negative_views"),
        ],
    )
    repeated = (
        df.groupBy("network_id", "view_date", "view_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
        .groupBy("network_id", "view_date")
        .agg(F.count(F.lit(1)).alias("repeated_view_ids"))
    )
    return out.join(repeated, ["network_id", "view_date"], "left").select(
        "network_id", "view_date", "views", "campaigns", "total_duration_s", "avg_duration",
        "negative_views",
        F.coalesce(F.col("repeated_view_ids"), F.lit(0)).cast("long").alias("repeated_view_ids"),
    )


def late_data_by_minute(marked: DataFrame) -> DataFrame:
    out = marked.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("views"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    )
    return out.withColumn("late_share", F.col("late").cast("double") / F.col("views").cast("double"))


def partition_clock_lag(clocked: DataFrame) -> DataFrame:
    """Out-of-order arrival per partition, from messages carrying ``clock_ts``.

    With the inclusive running maximum, a message is out of order exactly
    when its record time is below the maximum, and the lag is the gap.
    """
    lag_us = F.unix_micros(F.col("clock_ts")) - F.unix_micros(F.col("record_ts"))
    late = F.col("record_ts") < F.col("clock_ts")
    return clocked.groupBy("part_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(late, 1)).alias("out_of_order"),
        F.coalesce(F.max(F.when(late, F.floor(lag_us / 1000))), F.lit(0)).cast("long").alias("max_lag_ms"),
        F.min("record_ts").alias("min_record_ts"),
        F.max("record_ts").alias("max_record_ts"),
    )


def duration_bucket(d) -> F.Column:
    """Bucket label of a whole-second duration (see ``DURATION_BUCKETS``)."""
    labels = DURATION_BUCKETS[1:]
    expr = F.when(d < 0, DURATION_BUCKETS[0][0])
    for (label, _low), (_next, high) in zip(labels, labels[1:]):
        expr = expr.when(d < high, label)
    return expr.otherwise(labels[-1][0])


def duration_histogram(enriched: DataFrame) -> DataFrame:
    df = with_duration(enriched).withColumn("bucket", duration_bucket(F.col("duration_s")))
    return df.groupBy("msg_key", "bucket").agg(F.count(F.lit(1)).alias("views"))


def negative_duration_views(views: DataFrame) -> DataFrame:
    return with_duration(views).filter(F.col("end_ts") < F.col("start_ts")).select(
        "part_id", "seq", "msg_key", "view_id", "start_ts", "end_ts", "duration_s"
    )


def top_k_per_group(counts: DataFrame, group_cols: list[str], order: list, k: int,
                    rank_col: str, spread_col: str, buckets: int = 64) -> DataFrame:
    """The ``k`` first rows of each group by ``order`` (a total order), ranked from 1.

    Ranking is done in two steps so a group with very many candidates is
    never sorted by one task: candidates are spread over ``buckets`` by a
    hash of ``spread_col`` and the top ``k`` of each bucket kept; the final
    ranking sorts at most ``k * buckets`` rows per group.  Because the order
    is total, the group's top ``k`` is always among the kept rows.
    """
    bucket = F.pmod(F.xxhash64(spread_col), F.lit(buckets))
    first = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    local = counts.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = local.withColumn(rank_col, F.row_number().over(final).cast("int"))
    return ranked.filter(F.col(rank_col) <= k)


def top_banners_per_campaign(enriched: DataFrame, k: int = 3) -> DataFrame:
    counts = enriched.groupBy("msg_key", "banner_id").agg(F.count(F.lit(1)).alias("views"))
    ranked = top_k_per_group(counts, ["msg_key"], [F.col("views").desc(), F.col("banner_id").asc()],
                             k, "banner_rank", "banner_id")
    return ranked.select("msg_key", "banner_rank", "banner_id", "views")


def top_campaigns_per_network_hour(enriched: DataFrame, k: int = 5) -> DataFrame:
    df = enriched.withColumn("hour_start", hour_of(F.col("record_ts")))
    counts = df.groupBy("network_id", "hour_start", "msg_key").agg(F.count(F.lit(1)).alias("views"))
    ranked = top_k_per_group(counts, ["network_id", "hour_start"],
                             [F.col("views").desc(), F.col("msg_key").asc()], k, "campaign_rank", "msg_key")
    return ranked.select("network_id", "hour_start", "campaign_rank", "msg_key", "views")


def campaign_minute_spikes(report: DataFrame, lookback_minutes: int = 30,
                           min_views: int = 10, factor: float = 3.0) -> DataFrame:
    """Report rows far above the key's mean over the preceding minutes.

    Each row contributes its count to the baselines of the ``lookback``
    minutes after it: a fixed fan-out, aggregated by (key, minute) and
    joined back, so no task ever orders a key's whole history.
    """
    contributions = report.select(
        "msg_key",
        F.explode(F.sequence(F.lit(1), F.lit(lookback_minutes))).alias("_d"),
        "window_start",
        "view_count",
    ).select(
        "msg_key",
        F.timestamp_micros(F.unix_micros("window_start") + F.col("_d") * 60 * MICROS_PER_SECOND).alias("window_start"),
        "view_count",
    )
    sums = contributions.groupBy("msg_key", "window_start").agg(F.sum("view_count").alias("_prior"))
    base = report.join(sums, ["msg_key", "window_start"], "left").withColumn(
        "baseline", F.coalesce(F.col("_prior"), F.lit(0)).cast("double") / float(lookback_minutes)
    )
    flagged = base.filter((F.col("view_count") >= min_views) & (F.col("view_count") > factor * F.col("baseline")))
    return flagged.select("msg_key", "window_start", "view_count", "baseline")


def approx_banner_reach(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct banners per campaign key and hour, with relative standard deviation ``rsd``.

    Most groups show few banners.  These sketches grow with the values they have
    seen, so a group takes a few bytes for each banner until it has very many.
    """
    # A sketch of k registers strays by 1.04 / sqrt(k).
    log2_k = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    df = enriched.withColumn("hour_start", hour_of(F.col("record_ts")))
    return df.groupBy("msg_key", "hour_start").agg(
        F.count(F.lit(1)).alias("views"),
        F.hll_sketch_estimate(F.hll_sketch_agg("banner_id", log2_k)).cast("double").alias("banners_est"),
    )


def approx_duration_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    df = with_duration(enriched)
    q = F.percentile_approx("duration_s", [0.5, 0.95], accuracy)
    out = df.groupBy("msg_key").agg(F.count(F.lit(1)).alias("views"), q.alias("q"))
    return out.select(
        "msg_key", "views",
        F.col("q")[0].cast("double").alias("p50_s"),
        F.col("q")[1].cast("double").alias("p95_s"),
    )


def approx_distinct_views(enriched: DataFrame, rsd: float = 0.005) -> DataFrame:
    df = enriched.withColumn("hour_start", hour_of(F.col("record_ts")))
    return df.groupBy("network_id", "hour_start").agg(
        F.count(F.lit(1)).alias("views"),
        F.approx_count_distinct("view_id", rsd).cast("double").alias("distinct_views_est"),
    )


def heavy_hitter_campaigns(enriched: DataFrame, share: float = 0.05) -> DataFrame:
    """Keys carrying at least ``share`` of an hour's views.

    Counts per (hour, key) are combined map-side, so memory per task is
    bounded by the keys it sees; the hour totals are a second tiny
    aggregate.  Counts are exact, which meets any error allowance.
    """
    df = enriched.withColumn("hour_start", hour_of(F.col("record_ts")))
    per_key = df.groupBy("hour_start", "msg_key").agg(F.count(F.lit(1)).alias("views_est"))
    totals = per_key.groupBy("hour_start").agg(F.sum("views_est").alias("_n"))
    return (
        per_key.join(totals, "hour_start")
        .filter(F.col("views_est") >= F.lit(share) * F.col("_n"))
        .select("hour_start", "msg_key", "views_est")
    )


def report_minute_label_mismatch(report: DataFrame) -> DataFrame:
    lag = (F.unix_micros(F.col("window_start")) - F.unix_micros(F.col("minute_ts"))) / (60 * MICROS_PER_SECOND)
    return report.filter(F.col("minute_ts") != F.col("window_start")).withColumn(
        "label_lag_minutes", F.floor(lag).cast("long")
    )


def mixed_network_windows(enriched: DataFrame) -> DataFrame:
    df = enriched.withColumn("window_start", window_start(F.col("record_ts"), 60))
    agg = df.groupBy("msg_key", "window_start").agg(
        F.array_sort(F.collect_set("network_id")).alias("network_ids"),
        F.max_by("network_id", F.struct("seq", "part_id")).alias("reported_network_id"),
        F.count(F.lit(1)).alias("view_count"),
    )
    return agg.filter(F.size("network_ids") >= 2)


def report_totals_check(report: DataFrame, kept: DataFrame) -> DataFrame:
    rows = report.withColumn("report_date", F.to_date("window_start"))
    per_row = rows.groupBy("network_id", "report_date").agg(
        F.count(F.lit(1)).alias("report_rows"), F.sum("view_count").alias("report_views")
    )
    groups = rows.select("msg_key", "window_start", "network_id", "report_date")
    kept_counts = (
        kept.groupBy("msg_key", "window_start").agg(F.count(F.lit(1)).alias("n"))
        .join(groups, ["msg_key", "window_start"])
        .groupBy("network_id", "report_date").agg(F.sum("n").alias("kept_views"))
    )
    return per_row.join(kept_counts, ["network_id", "report_date"], "left").select(
        "network_id", "report_date", "report_rows", "report_views",
        F.coalesce(F.col("kept_views"), F.lit(0)).cast("long").alias("kept_views"),
    )
