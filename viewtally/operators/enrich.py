"""Joining views to campaigns on the message key.

The key is compared exactly as text: ``'077001'`` misses campaign 77001 and
the payload's campaign id plays no part.  The campaign side is broadcast
only when a bounded count proves it small; otherwise the join is shuffled
and adaptive execution splits the hot keys of the view side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.sizing import DEFAULT_BROADCAST_ROWS, checked_broadcast
from viewtally.schemas import ENRICHED_COLUMNS, VIEW_COLUMNS


def enrich_views(
    views: DataFrame, campaigns: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Inner join of views to the campaign table; adds ``network_id``."""
    dim = checked_broadcast(campaigns.select("msg_key", "network_id"), broadcast_rows)
    return views.join(dim, "msg_key", "inner").select(*ENRICHED_COLUMNS)


def enrich_views_as_of(
    views: DataFrame, timeline: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Enrich each view with its key's campaign as it stood at the view's record time.

    ``timeline`` holds non-overlapping validity intervals per key (see
    ``campaign_timeline``), so each view matches at most one interval; the
    range condition is checked while probing the key's few intervals.
    """
    dim = checked_broadcast(
        timeline.select(
            F.col("msg_key").alias("_k"), "valid_from", "valid_to", "kind",
            F.col("network_id").alias("_network_id"),
        ),
        broadcast_rows,
    )
    cond = (
        (F.col("msg_key") == F.col("_k"))
        & (F.col("record_ts") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("record_ts") < F.col("valid_to")))
    )
    joined = views.join(dim, cond, "inner").filter(F.col("kind") == "value")
    return joined.withColumn("network_id", F.col("_network_id")).select(*ENRICHED_COLUMNS)


def live_network(
    views: DataFrame, timeline: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Views with the network of their live campaign, null when none (left join)."""
    dim = checked_broadcast(
        timeline.select(
            F.col("msg_key").alias("_k"), "valid_from", "valid_to",
            F.when(F.col("kind") == "value", F.col("network_id")).alias("live_network_id"),
        ),
        broadcast_rows,
    )
    cond = (
        (F.col("msg_key") == F.col("_k"))
        & (F.col("record_ts") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("record_ts") < F.col("valid_to")))
    )
    return views.join(dim, cond, "left").drop("_k", "valid_from", "valid_to")


def views_without_campaign(views: DataFrame, campaigns: DataFrame, live: bool = True) -> DataFrame:
    """The views that enrichment leaves out, with ``early``: no campaign message of their key was recorded by then.

    ``campaigns`` is the timeline or, unless ``live``, the campaign table; there
    a view can only be without a campaign, never early.
    """
    if not live:
        return views.join(checked_broadcast(campaigns.select("msg_key")), "msg_key", "left_anti").select(*VIEW_COLUMNS, F.lit(False).alias("early"))
    known = checked_broadcast(campaigns.select(F.col("msg_key").alias("_k"), "valid_from", "valid_to", "kind"))
    then = (F.col("msg_key") == F.col("_k")) & (F.col("record_ts") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("record_ts") < F.col("valid_to")))
    found = views.join(known, then, "left")
    return found.where("kind is null or kind <> 'value'").select(*VIEW_COLUMNS, F.col("kind").isNull().alias("early"))
