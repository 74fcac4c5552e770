"""The stored campaign table, maintained by merging batches of campaign messages.

Each merge adds, per key, the applicable message with the highest
``(seq, part_id)`` of its batch, tombstones included: a deleted key must
remember its deletion, or an older value arriving in a later batch would
bring it back.  The table is the latest of these per key, so merging the same
batch twice, or batches in any order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators.campaigns import campaign_changes, latest_per_key

STATE = ["msg_key", "seq", "part_id", "kind", "network_id", "campaign_id", "campaign_name"]


def merge_campaign_messages(spark: SparkSession, path: str, messages: DataFrame) -> None:
    """Merge a batch of campaign topic messages into the store at ``path`` (created if absent)."""
    row = F.struct(*STATE)
    latest = campaign_changes(messages).groupBy("msg_key").agg(F.max_by(row, F.struct("seq", "part_id")).alias("_r"))
    latest.select("_r.*").write.mode("append").parquet(path)


def stored_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """Present keys of the store: the campaign table."""
    return latest_per_key(spark.read.parquet(path))
