"""Repair of view messages that missed the report because of a bad key or single quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.decode import accepted_views, classify_views
from viewtally.operators.sizing import checked_broadcast
from viewtally.schemas import VIEW_COLUMNS


def _readable(messages: DataFrame) -> DataFrame:
    """Messages decoded as if each had a key; ``sent_key`` is the one it came with."""
    return classify_views(messages.withColumn("msg_key", F.coalesce("sent_key", F.lit(""))))


def repaired_views(rejects: DataFrame, unmatched: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The views, out of rejected messages and views without a campaign, that belong to a campaign by their payload.

    A value that can't be read as it stands is read with double quotes in place
    of single ones.  ``repaired_key`` is the payload's campaign id as text;
    ``msg_key`` stays as it was sent.
    """
    sent = rejects.select("part_id", "seq", "record_ts", "value", F.col("msg_key").alias("sent_key"))
    as_sent = _readable(sent)
    requoted = _readable(as_sent.where("reason is not null and contains(value, \"'\")").select(*sent.columns[:3], F.translate("value", "'", '"').alias("value"), "sent_key"))
    read = accepted_views(as_sent, "sent_key").union(accepted_views(requoted, "sent_key"))
    lost = read.withColumn("msg_key", F.col("sent_key")).select(*VIEW_COLUMNS).union(unmatched.select(*VIEW_COLUMNS))
    known = checked_broadcast(campaigns.select(F.col("msg_key").alias("repaired_key"), "network_id"))
    return lost.withColumn("repaired_key", F.col("campaign_id").cast("string")).join(known, "repaired_key").select(
        "part_id", "seq", "msg_key", "repaired_key", "record_ts", "view_id", "start_ts", "end_ts", "banner_id", "campaign_id", "network_id")
