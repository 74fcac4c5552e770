"""Which banners of a campaign hold their viewers longer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.config import checkpoint_root
from viewtally.functions.measures import duration_seconds
from viewtally.operators.scan import running_totals

#: Durations, in seconds, that one task adds up together.
BLOCK_SECONDS = 3600


def compare_banner_durations(views: DataFrame) -> DataFrame:
    """Per key and banner, how often one of its views lasts longer than one of the key's other banners.

    ``longer_share`` is the share of such pairs of views, equal durations
    counting half (a rank-sum test), and ``std_error`` how far it strays from
    0.5 by chance.  No pair is formed: views are counted by duration, and the
    views of the whole key that last less are summed up to each duration.  A
    banner's views against each other make up half of all their pairs, which is
    taken off again.
    """
    checkpoint_root(views.sparkSession)
    seconds = duration_seconds(F.col("start_ts"), F.col("end_ts")).alias("duration_s")
    # The counts are read in several places below; written once, they spare reading the views again for each.
    counted = views.groupBy("msg_key", "banner_id", seconds).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    by_duration = counted.groupBy("msg_key", "duration_s").agg(F.sum("n").alias("same"))
    ranked = running_totals(by_duration, ["msg_key"], ["duration_s"], "duration_s", "rank", {"up_to": "same"}, {}, BLOCK_SECONDS)
    # Twice the pairs won, so that ties count as whole numbers.
    won = F.col("n").cast("decimal(19,0)") * (2 * F.col("up_to") - F.col("same")).cast("decimal(19,0)")
    banners = counted.join(ranked.select("msg_key", "duration_s", "up_to", "same"), ["msg_key", "duration_s"]).groupBy("msg_key", "banner_id").agg(
        F.sum("n").alias("views"), F.sum(won).alias("won"))
    totals = banners.groupBy("msg_key").agg(F.sum("views").alias("all_views"))
    n, m = F.col("views").cast("double"), (F.col("all_views") - F.col("views")).cast("double")
    own = F.col("views").cast("decimal(19,0)") * F.col("views").cast("decimal(19,0)")
    return banners.join(totals, "msg_key").select(
        "msg_key", "banner_id", "views", F.try_divide((F.col("won") - own).cast("double"), 2 * n * m).alias("longer_share"),
        F.sqrt(F.try_divide(n + m + 1, 12 * n * m)).alias("std_error"))
