"""Building blocks that read the topics and produce the standard inputs.

Every job starts from the same few derived DataFrames: the distinct view
messages decoded into typed rows, the campaign table, and the enriched
views.  They are defined once here so that every job reads the whole
tables the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import checkpoint_root, prepare_session
from viewtally.operators import campaigns as C
from viewtally.operators.decode import accepted_views, classify_views, counted, rejected_messages
from viewtally.operators.enrich import enrich_views, enrich_views_as_of
from viewtally.operators.report import mark_late
from viewtally.operators.scan import BlockPlan
from viewtally.schemas import VIEW_COLUMNS
from viewtally.sources.topics import (
    CAMPAIGN_TOPIC,
    VIEW_TOPIC,
    distinct_messages,
    read_topic,
)


def view_messages(spark: SparkSession, tables_dir: str, where=None) -> DataFrame:
    prepare_session(spark)
    return read_topic(spark, tables_dir, VIEW_TOPIC, where)


def campaign_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_topic(spark, tables_dir, CAMPAIGN_TOPIC)


def decoded_views(spark: SparkSession, tables_dir: str, counts: str | None = None, whole: bool = False) -> DataFrame:
    """Accepted views, one row per distinct message.

    Decoding is deterministic, so copies decode alike; collapsing them after
    decoding shuffles only the narrow typed columns, not the raw payloads.
    ``counts`` names an observation of the delivered and the skipped messages.
    For ``whole`` see ``distinct_messages``.
    """
    classified = classify_views(view_messages(spark, tables_dir))
    views = accepted_views(counted(classified, counts) if counts else classified)
    return distinct_messages(views, whole).select(*VIEW_COLUMNS)


def view_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    rejects = rejected_messages(classify_views(view_messages(spark, tables_dir)))
    return distinct_messages(rejects)


def campaign_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.campaign_table(campaign_messages(spark, tables_dir))


def campaign_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.campaign_timeline(campaign_messages(spark, tables_dir))


def enriched_views(spark: SparkSession, tables_dir: str, where=None, whole: bool = False) -> DataFrame:
    """Views joined to the final campaign table on the message key.

    ``where`` restricts the view messages read (see ``read_topic``); for ``whole`` see ``distinct_messages``.
    """
    views = accepted_views(classify_views(view_messages(spark, tables_dir, where)))
    enriched = enrich_views(views, campaign_table(spark, tables_dir))
    return distinct_messages(enriched, whole)


def live_enriched_views(spark: SparkSession, tables_dir: str, whole: bool = False) -> DataFrame:
    """Views joined to the campaign as it stood at each view's record time."""
    views = accepted_views(classify_views(view_messages(spark, tables_dir)))
    enriched = enrich_views_as_of(views, campaign_timeline(spark, tables_dir))
    return distinct_messages(enriched, whole)


def offset_plan(spark: SparkSession, tables_dir: str) -> BlockPlan:
    """Block plan of the view topic's offsets per partition (two-column scan)."""
    return BlockPlan.from_offsets(view_messages(spark, tables_dir).select("part_id", "seq"), ["part_id"], "seq")


def marked_views(spark: SparkSession, tables_dir: str, live: bool = False,
                 size_seconds: int = 60, grace_seconds: int = 10) -> DataFrame:
    """Enriched views with ``window_start``, partition clock and the ``late`` flag.

    The clock is computed block-wise, which reads the views in several
    branches; the enriched views are therefore materialised once with a
    reliable checkpoint in the shared folder instead of decoding the topic
    once per branch.  The checkpoint also cuts the lineage, so a lost
    executor does not send the job back to the raw topic.
    """
    checkpoint_root(spark)
    enriched = (live_enriched_views if live else enriched_views)(spark, tables_dir, whole=True)
    return mark_late(enriched.checkpoint(), size_seconds, grace_seconds, offset_plan(spark, tables_dir))


def kept_views(spark: SparkSession, tables_dir: str, live: bool = False,
               size_seconds: int = 60, grace_seconds: int = 10) -> DataFrame:
    """Enriched views the grace rule keeps."""
    return marked_views(spark, tables_dir, live, size_seconds, grace_seconds).filter(~F.col("late"))
