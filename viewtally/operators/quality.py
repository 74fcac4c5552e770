"""Data-quality findings on the view topic: what is lost, repeated or mismatched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.sizing import checked_broadcast


def unmatched_view_keys(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Keys of accepted views that match no campaign key exactly as text."""
    keys = checked_broadcast(campaigns.select("msg_key"))
    lost = views.join(keys, "msg_key", "left_anti")
    return lost.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("views"),
        F.min("record_ts").alias("first_record_ts"),
        F.max("record_ts").alias("last_record_ts"),
        F.array_sort(F.collect_set("campaign_id")).alias("payload_ids"),
    )


def key_payload_mismatch(views: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Accepted views whose key is not the plain decimal text of their payload id."""
    keys = checked_broadcast(campaigns.select("msg_key", F.lit(True).alias("matched")))
    odd = views.filter(~F.col("msg_key").eqNullSafe(F.col("campaign_id").cast("string")))
    return odd.join(keys, "msg_key", "left").select(
        "part_id", "seq", "msg_key", "campaign_id",
        F.coalesce(F.col("matched"), F.lit(False)).alias("matched"),
    )


def repeated_view_ids(views: DataFrame) -> DataFrame:
    agg = views.groupBy("view_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.array_sort(F.collect_set("msg_key")).alias("keys"),
        F.min("record_ts").alias("first_record_ts"),
        F.max("record_ts").alias("last_record_ts"),
    )
    return agg.filter(F.col("messages") >= 2)


def redelivered_messages(envelopes: DataFrame) -> DataFrame:
    agg = envelopes.groupBy("part_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("msg_key").alias("msg_key"),
        F.first("record_ts").alias("record_ts"),
    )
    return agg.filter(F.col("copies") >= 2)


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("part_id", "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.min("record_ts").alias("first_record_ts"),
        F.max("record_ts").alias("last_record_ts"),
    )


def enrichment_drift(live: DataFrame, final_campaigns: DataFrame) -> DataFrame:
    """Views whose live network differs from their network under the final table.

    ``live`` holds every accepted view with ``live_network_id`` (null when
    its key had no live campaign).
    """
    final = checked_broadcast(
        final_campaigns.select("msg_key", F.col("network_id").alias("final_network_id"))
    )
    both = live.join(final, "msg_key", "left")
    differ = ~F.col("live_network_id").eqNullSafe(F.col("final_network_id"))
    return both.filter(differ).select(
        "part_id", "seq", "msg_key", "record_ts", "live_network_id", "final_network_id"
    )
