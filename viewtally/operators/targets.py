"""Booked views of campaigns against what they deliver: progress by hour, and alerts from a forecast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: How much the newest hour may count in a forecast beside those before it; 1 repeats the newest hour.  Smaller weights
#: smooth more, but a campaign that starts, ends or moves its traffic would be followed too late.
WEIGHTS = (1.0, 0.9, 0.8, 0.7)

UNDER, OVER = 0.9, 1.1


def hourly_targets(bookings: DataFrame) -> DataFrame:
    """Each campaign's target per hour, from its newest booking that has one."""
    valid = bookings.where("campaign_id is not null and view_target >= 1 and period in ('hour', 'day')")
    newest = valid.groupBy("campaign_id").agg(F.max_by(F.struct("view_target", "period"), "target_id").alias("b"))
    return newest.select("campaign_id", (F.col("b.view_target") / F.when(F.col("b.period") == "day", 24).otherwise(1)).cast("double").alias("hourly_target"))


def targeted_hours(bookings: DataFrame, hourly: DataFrame) -> DataFrame:
    """Every campaign with a target in every hour from the first to the last one with views of any campaign.

    ``hourly`` has the views by ``msg_key`` and ``hour_start``; an hour without
    views counts 0.  Keys match a campaign's number as plain text.
    """
    first, last = hourly.agg(F.min(F.unix_seconds("hour_start")), F.max(F.unix_seconds("hour_start"))).first()
    seconds = F.sequence(F.lit(first), F.lit(last), F.lit(3600)) if last is not None else F.array().cast("array<long>")
    grid = hourly_targets(bookings).select("campaign_id", "hourly_target", F.explode(seconds).alias("second")).select(
        "campaign_id", "hourly_target", F.timestamp_seconds("second").alias("hour_start"))
    views = hourly.select(F.col("msg_key").alias("key"), F.col("hour_start").alias("hour"), "views")
    return grid.join(views, (F.col("campaign_id").cast("string") == F.col("key")) & (F.col("hour_start") == F.col("hour")), "left").select(
        "campaign_id", "hourly_target", "hour_start", F.coalesce("views", F.lit(0)).alias("views"))


def delivery_report(bookings: DataFrame, hourly: DataFrame) -> DataFrame:
    """Hour by hour the views booked and delivered so far."""
    so_far = Window.partitionBy("campaign_id").orderBy("hour_start")
    rows = targeted_hours(bookings, hourly).select(
        "campaign_id", "hour_start", "views", (F.col("hourly_target") * F.row_number().over(so_far)).alias("booked_so_far"),
        F.sum("views").over(so_far).alias("delivered_so_far"))
    return rows.withColumn("delivery_rate", F.col("delivered_so_far") / F.col("booked_so_far"))


def _smoothed(views: Column, weight: float) -> Column:
    """The level at which a campaign's hours end, and by how many views it missed each hour from the second on."""
    start = F.struct(F.lit(None).cast("double").alias("level"), F.lit(0.0).alias("error"))

    def step(state: Column, x: Column) -> Column:
        level = F.coalesce(state["level"] * (1 - weight) + x * weight, x.cast("double"))
        return F.struct(level.alias("level"), (state["error"] + F.coalesce(F.abs(state["level"] - x), F.lit(0.0))).alias("error"))

    return F.aggregate(views, start, step)


def _forecast(series: DataFrame, views: Column, name: str) -> DataFrame:
    """Add the views expected after those hours, with the weight that would have served all campaigns best in them."""
    tried = series.select("*", *(_smoothed(views, weight).alias(f"_{n}") for n, weight in enumerate(WEIGHTS)))
    errors = tried.agg(*(F.sum(f"_{n}.error") for n in range(len(WEIGHTS)))).first()
    best = min(range(len(WEIGHTS)), key=lambda n: errors[n] or 0.0)
    return tried.select(*series.columns, F.coalesce(f"_{best}.level", F.lit(0.0)).alias(name))


def pacing_alerts(bookings: DataFrame, hourly: DataFrame) -> DataFrame:
    """Whether each campaign will reach its target in the latest hour, forecast from the hours before.

    ``last_forecast`` is made in the same way for the hour before that, from still
    earlier hours, and can be compared with ``last_views``.
    """
    hours = targeted_hours(bookings, hourly).groupBy("campaign_id", "hourly_target").agg(
        F.max("hour_start").alias("hour_start"), F.sort_array(F.collect_list(F.struct("hour_start", "views"))).alias("hours"))
    series = hours.select("campaign_id", "hour_start", "hourly_target", F.col("hours.views").alias("_all"))
    earlier = lambda hours_less: F.slice("_all", F.lit(1), F.greatest(F.size("_all") - hours_less, F.lit(0)))
    known = reduce(lambda df, part: _forecast(df, earlier(part[0]), part[1]), [(1, "forecast_views"), (2, "last_forecast")], series)
    views, target = F.col("forecast_views"), F.col("hourly_target")
    return known.select(
        "campaign_id", "hour_start", "hourly_target", "forecast_views",
        F.coalesce(F.get("_all", F.size("_all") - 2), F.lit(0)).alias("last_views"), "last_forecast",
        F.when(views < UNDER * target, "under").when(views > OVER * target, "over").otherwise("on_track").alias("status"))
