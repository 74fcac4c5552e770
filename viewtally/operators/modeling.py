"""Traffic shape clusters and next-hour view forecasts per campaign key.

Both learn with Spark ML on small per-key feature tables built by grouped
aggregates over the enriched views, so the views themselves are only ever
scanned and aggregated, never collected.  Fitting reads its features many times;
the aggregates are therefore written once, in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewtally.config import checkpoint_root
from viewtally.functions.measures import window_start
from viewtally.operators.analytics import hourly_views


def traffic_shapes(enriched: DataFrame, buckets: int = 24) -> DataFrame:
    """Per key, the share of its views in each of ``buckets`` equal slices of the traffic span.

    The span is the first to the last record minute of the whole input (one
    small aggregate); each key's shares add up to 1, so keys of any volume
    compare by shape alone.
    """
    checkpoint_root(enriched.sparkSession)
    minute = F.unix_seconds(window_start(F.col("record_ts"), 60)).alias("m")
    minutes = enriched.groupBy("msg_key", minute).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    lo, hi = minutes.agg(F.min("m"), F.max("m")).first()
    if lo is None:
        lo, hi = 0, 0
    width = (hi - lo + 60) / buckets
    slot = F.least(F.floor((F.col("m") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1)).cast("int")
    counts = minutes.groupBy("msg_key", slot.alias("slot")).agg(F.sum("n").alias("n"))
    wide = counts.groupBy("msg_key").pivot("slot", list(range(buckets))).agg(F.first("n")).na.fill(0)
    total = sum(F.col(str(b)) for b in range(buckets))
    return wide.select(
        "msg_key",
        total.cast("long").alias("views"),
        *[(F.col(str(b)) / total).alias(f"s{b}") for b in range(buckets)],
    )


def traffic_clusters(enriched: DataFrame, k: int = 4, buckets: int = 24, max_iter: int = 100,
                     tol: float = 1e-6, seed: int = 7) -> DataFrame:
    """Cluster keys by traffic shape with k-means, iterating until the centres settle."""
    shapes = traffic_shapes(enriched, buckets).checkpoint()
    assembler = VectorAssembler(inputCols=[f"s{b}" for b in range(buckets)], outputCol="shape")
    kmeans = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="shape", predictionCol="cluster")
    model = Pipeline(stages=[assembler, kmeans]).fit(shapes)
    peak = F.array_position(F.array(*[F.col(f"s{b}") for b in range(buckets)]),
                            F.array_max(F.array(*[F.col(f"s{b}") for b in range(buckets)]))) - 1
    return model.transform(shapes).select(
        "msg_key", F.col("cluster").cast("int"), "views", peak.cast("int").alias("peak_slot")
    )


def hourly_counts(enriched: DataFrame) -> DataFrame:
    """Views per key and hour, with every hour of the key's active range present (zeros filled)."""
    checkpoint_root(enriched.sparkSession)
    counts = hourly_views(enriched).checkpoint()
    ranges = counts.groupBy("msg_key").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = ranges.select(
        "msg_key", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    return grid.join(counts, ["msg_key", "hour_start"], "left").na.fill(0, ["views"])


LAGS = 3


def _with_lags(hourly: DataFrame) -> DataFrame:
    w = Window.partitionBy("msg_key").orderBy("hour_start")
    out = hourly
    for i in range(1, LAGS + 1):
        out = out.withColumn(f"lag{i}", F.coalesce(F.lag("views", i).over(w), F.lit(0)).cast("double"))
    return out.withColumn("hour_of_day", F.hour("hour_start").cast("double"))


def _model():
    features = [f"lag{i}" for i in range(1, LAGS + 1)] + ["hour_of_day"]
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0),
    ])


def forecast_next_hour(enriched: DataFrame) -> DataFrame:
    """Forecast each key's views in the hour after its last active hour.

    A linear model over the previous three hours' counts and the hour of day
    is fit on every (key, hour) of the input, then applied to each key's
    next hour.  Forecasts are floored at zero.
    """
    hourly = hourly_counts(enriched)
    train = _with_lags(hourly).withColumn("label", F.col("views").cast("double"))
    model = _model().fit(train)
    last = hourly.groupBy("msg_key").agg(F.max("hour_start").alias("last_hour"))
    nxt = last.select("msg_key", (F.col("last_hour") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
                      F.lit(None).cast("long").alias("views"))
    extended = _with_lags(hourly.unionByName(nxt)).join(
        nxt.select("msg_key", "hour_start"), ["msg_key", "hour_start"], "left_semi"
    )
    scored = model.transform(extended)
    return scored.select(
        "msg_key",
        F.col("hour_start").alias("forecast_hour"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_views"),
        F.col("lag1").cast("long").alias("last_hour_views"),
    )


def held_out_error(enriched: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast on each key's last hour, against repeating the previous hour.

    The model is fit without the last hour of every key and scored on it.
    """
    hourly = _with_lags(hourly_counts(enriched)).withColumn("label", F.col("views").cast("double"))
    last = hourly.groupBy("msg_key").agg(F.max("hour_start").alias("_last"))
    marked = hourly.join(last, "msg_key").withColumn("_held", F.col("hour_start") == F.col("_last"))
    model = _model().fit(marked.filter(~F.col("_held")))
    scored = model.transform(marked.filter("_held"))
    return scored.agg(
        F.avg(F.abs(F.greatest(F.col("prediction"), F.lit(0.0)) - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(F.col("lag1") - F.col("label"))).alias("previous_hour_mae"),
        F.count(F.lit(1)).alias("keys"),
    )
