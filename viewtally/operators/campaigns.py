"""The campaign table built from the campaign topic's change log.

The latest valid value per key wins and a null value (tombstone) deletes the
key.  Keys compare exactly as text.  Latest-per-key is an aggregate
(``max_by`` over ``(seq, part_id)``), which combines map-side and never needs
a whole key's history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewtally.operators.decode import REJECT_COLUMNS, classify_campaign_messages
from viewtally.schemas import CAMPAIGN_COLUMNS
from viewtally.sources.topics import distinct_messages

def _order():
    """Arrival order of messages: offset, then partition."""
    return F.struct("seq", "part_id")


def campaign_changes(messages: DataFrame) -> DataFrame:
    """Distinct, keyed, applicable messages: valid values and tombstones."""
    classified = classify_campaign_messages(distinct_messages(messages))
    return classified.filter(F.col("kind").isin("value", "tombstone"))


def latest_per_key(changes: DataFrame) -> DataFrame:
    """The latest change per key, tombstones removed."""
    last = changes.groupBy("msg_key").agg(
        F.max_by(
            F.struct("kind", "network_id", "campaign_id", "campaign_name"), _order()
        ).alias("last")
    )
    return last.filter(F.col("last.kind") == "value").select(
        "msg_key", "last.network_id", "last.campaign_id", "last.campaign_name"
    )


def campaign_table(messages: DataFrame) -> DataFrame:
    """Current campaign lookup table: one row per present key."""
    return latest_per_key(campaign_changes(messages)).select(*CAMPAIGN_COLUMNS)


def republish_preview(records: DataFrame, table: DataFrame) -> DataFrame:
    """What publishing the records of the campaign files again would add to the campaign table or change in it.

    A campaign's last record stands, by file name and then line.  Keys that no
    file lists stay as they are.
    """
    published = records.groupBy(F.col("campaign_id").cast("string").alias("msg_key")).agg(
        F.max_by(F.struct("network_id", "campaign_name"), F.struct("file_name", "line_no")).alias("new"))
    current = table.select("msg_key", F.struct("network_id", "campaign_name").alias("current"))
    differs = published.join(current, "msg_key", "left").where(~F.col("new").eqNullSafe(F.col("current")))
    return differs.select(
        "msg_key", F.when(F.col("current").isNull(), "added").otherwise("changed").alias("change"),
        F.col("current.network_id").alias("current_network_id"), F.col("current.campaign_name").alias("current_name"),
        F.col("new.network_id").alias("new_network_id"), F.col("new.campaign_name").alias("new_name"))


def campaign_message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be applied: null keys and unusable values."""
    classified = classify_campaign_messages(distinct_messages(messages))
    reason = (
        F.when(F.col("kind") == "unkeyed", "null_key")
        .when(F.col("kind") == "invalid", "malformed")
    )
    return (
        classified.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def campaign_versions(messages: DataFrame) -> DataFrame:
    """Version history per key with validity intervals.

    A message opens a version when the key is absent or any attribute
    differs from the open version; identical repeats change nothing.  A
    differing message or a tombstone closes the open version at its record
    time.  Each key's change log is small (a few messages per campaign), so
    ordering it with a window per key is cheap.
    """
    ch = campaign_changes(messages)
    w = Window.partitionBy("msg_key").orderBy("seq", "part_id")
    attrs = F.struct("network_id", "campaign_id", "campaign_name")
    prev_kind = F.lag("kind").over(w)
    prev_attrs = F.lag(attrs).over(w)
    opens = (F.col("kind") == "value") & (
        prev_kind.isNull()
        | (prev_kind == "tombstone")
        | ~prev_attrs.eqNullSafe(attrs)
    )
    # A row changes state when it opens a version or is a tombstone that
    # follows a value; the next such change closes the open version.
    marked = ch.withColumn("_opens", opens).withColumn(
        "_closes_prev",
        (F.col("kind") == "tombstone") & (prev_kind == "value") | F.col("_opens") & (prev_kind == "value"),
    )
    changes = marked.filter(F.col("_opens") | F.col("_closes_prev"))
    w2 = Window.partitionBy("msg_key").orderBy("seq", "part_id")
    nxt = changes.withColumn("_next_ts", F.lead("record_ts").over(w2))
    versions = nxt.filter("_opens").withColumn(
        "version", F.row_number().over(Window.partitionBy("msg_key").orderBy("seq", "part_id"))
    )
    return versions.select(
        "msg_key",
        F.col("version").cast("int").alias("version"),
        "network_id",
        "campaign_id",
        "campaign_name",
        F.col("record_ts").alias("valid_from"),
        F.col("_next_ts").alias("valid_to"),
        F.col("_next_ts").isNull().alias("is_current"),
    )


def campaign_timeline(messages: DataFrame) -> DataFrame:
    """Intervals of record time during which each key's live state holds.

    For a time t the live state of a key is its applicable message with the
    highest seq among those recorded at or before t.  That state only changes
    at the record times of the key's messages, so the timeline is built from
    the change log alone: at each distinct record time, the running
    ``max_by`` over seq.  Rows: ``msg_key, valid_from, valid_to`` (exclusive,
    null while open) and the live ``kind, network_id, campaign_id,
    campaign_name``.
    """
    ch = campaign_changes(messages)
    state = F.struct("seq", "part_id", "kind", "network_id", "campaign_id", "campaign_name")
    at_time = ch.groupBy("msg_key", "record_ts").agg(F.max_by(state, _order()).alias("s"))
    w = Window.partitionBy("msg_key").orderBy("record_ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    live = at_time.withColumn("live", F.max_by("s", F.struct("s.seq", "s.part_id")).over(w))
    nxt = Window.partitionBy("msg_key").orderBy("record_ts")
    return live.select(
        "msg_key",
        F.col("record_ts").alias("valid_from"),
        F.lead("record_ts").over(nxt).alias("valid_to"),
        F.col("live.kind").alias("kind"),
        F.col("live.network_id").alias("network_id"),
        F.col("live.campaign_id").alias("campaign_id"),
        F.col("live.campaign_name").alias("campaign_name"),
    )
