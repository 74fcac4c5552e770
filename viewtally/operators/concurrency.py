"""How many views of a network run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.functions.measures import MICROS_PER_SECOND, floor_div
from viewtally.operators.scan import running_totals

HOUR = 3600 * MICROS_PER_SECOND

#: Instants of a network that one task orders together span this long; shorten it for traffic that is too dense for that.
BLOCK_SECONDS = 60


def peak_concurrent_views(views: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Per network and hour in which a view starts, the most views running at one instant, and the first such instant.

    A view runs from its start until just before its end.  Starts and ends are
    summed per instant, then added up over time: first by block, then within
    each block, so neither a long history nor a large network lies in one task.
    """
    micros = views.select("network_id", F.unix_micros("start_ts").alias("start"), F.unix_micros("end_ts").alias("end")).where("end > start")
    ends = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
                   F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")))
    instants = micros.select("network_id", F.inline(ends)).groupBy("network_id", "at").agg(
        F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    running = running_totals(instants, ["network_id"], ["at"], "at", "n", {"running": "change"}, {}, block_seconds * MICROS_PER_SECOND)
    hour = floor_div(F.col("at"), HOUR).cast("long") * HOUR
    hours = running.withColumn("hour", hour).groupBy("network_id", "hour").agg(
        F.sum("starts").alias("starts"), F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("peak"),
        F.min(F.struct("at", (F.col("running") - F.col("change")).alias("running"))).alias("first"))
    # Views that began earlier run at the very start of the hour, unless something changes just then.
    carried = F.when(F.col("first.at") > F.col("hour"), F.struct(F.col("first.running").alias("running"), (-F.col("hour")).alias("before")))
    peak = hours.where("starts > 0").withColumn("peak", F.greatest("peak", carried))
    return peak.select("network_id", F.timestamp_micros("hour").alias("hour_start"), F.col("peak.running").alias("peak_views"),
                       F.timestamp_micros(-F.col("peak.before")).alias("peak_ts"))
