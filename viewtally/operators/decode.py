"""Decoding of view and campaign messages, with quarantine of the rest.

Each message is parsed once with ``from_json`` into a struct of text fields;
the typed checks that follow are plain column expressions.  Nothing throws
on bad input: every message is either accepted or rejected with the first
reason that applies, so a bad producer never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.parsing import int32_or_null, int64_or_null
from viewtally.functions.timestamps import parse_local_datetime

# Payload fields are captured as text so that quoted numbers and both
# timestamp forms survive parsing; single quotes and non-standard numbers are
# refused, as a strict JSON reader would.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
}

VIEW_PAYLOAD = (
    "viewId string, startTimestamp string, endTimestamp string, "
    "bannerId string, campaignId string"
)

CAMPAIGN_PAYLOAD = "networkId string, campaignId string, campaignName string"

REJECT_COLUMNS = ["part_id", "seq", "msg_key", "value", "record_ts", "reason"]


def _parsed(messages: DataFrame, schema: str) -> DataFrame:
    """The messages with ``_j``, the fields of the JSON object in ``value``; null for any other text.

    The parser stops at the end of a value, so the text is read as the first
    of two items: whatever follows the object then breaks the list.  The items
    are a column of their own, as an expression used twice would be parsed twice.
    """
    items = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit(",{}]")), f"array<struct<{schema}>>", JSON_OPTIONS)
    first = F.when(F.size("_items") == 2, F.get("_items", F.lit(0)))
    return messages.select("*", items.alias("_items")).select(*messages.columns, first.alias("_j"))


def _wrong_kind() -> Column:
    """Whether ``viewId`` is an object or array, or a timestamp an array inside quotes.

    Parsed fields are text whatever they were, so the few messages that look
    like this are read again with their types.  Plain comparisons come first:
    they spare nearly all messages the search through their whole text.
    """
    def opens(name, brackets):
        return F.coalesce(F.substring(name, 1, 1).isin(*brackets), F.lit(False))

    unusual = opens("_view_id", "[{") | ((opens("_start_txt", "[") | opens("_end_txt", "[")) & F.col("value").contains('"['))
    suspicious = unusual & F.col("value").rlike(r'"viewId"\s*:\s*[\[{]|"(start|end)Timestamp"\s*:\s*"\s*\[')

    def kind(name):
        field = F.try_variant_get(F.try_parse_json("value"), f"$.{name}", "variant")
        return F.coalesce(F.schema_of_variant(field), F.lit(""))

    quoted_array = (
        ((kind("startTimestamp") == "STRING") & F.coalesce(F.ltrim("_start_txt").startswith("["), F.lit(False)))
        | ((kind("endTimestamp") == "STRING") & F.coalesce(F.ltrim("_end_txt").startswith("["), F.lit(False)))
    )
    return F.when(suspicious, kind("viewId").rlike("^(OBJECT|ARRAY)") | quoted_array).otherwise(F.lit(False))


def _view_fields(messages: DataFrame) -> DataFrame:
    return _parsed(messages, VIEW_PAYLOAD).select(
        "*",
        F.col("_j.viewId").alias("_view_id"),
        F.col("_j.startTimestamp").alias("_start_txt"),
        F.col("_j.endTimestamp").alias("_end_txt"),
        F.col("_j.bannerId").alias("_banner_txt"),
        F.col("_j.campaignId").alias("_campaign_txt"),
    ).select(
        "*",
        parse_local_datetime(F.col("_start_txt")).alias("_start_ts"),
        parse_local_datetime(F.col("_end_txt")).alias("_end_ts"),
        int64_or_null(F.col("_banner_txt")).alias("_banner_id"),
        int32_or_null(F.col("_campaign_txt")).alias("_campaign_id"),
    )


def _view_reason() -> Column:
    malformed = (
        F.col("_j").isNull()
        | _wrong_kind()
        | (F.col("_start_txt").isNotNull() & F.col("_start_ts").isNull())
        | (F.col("_end_txt").isNotNull() & F.col("_end_ts").isNull())
        | (F.col("_banner_txt").isNotNull() & F.col("_banner_id").isNull())
        | (F.col("_campaign_txt").isNotNull() & F.col("_campaign_id").isNull())
    )
    null_field = (
        F.col("_view_id").isNull()
        | F.col("_start_txt").isNull()
        | F.col("_end_txt").isNull()
        | F.col("_campaign_txt").isNull()
    )
    return (
        F.when(F.col("msg_key").isNull(), "null_key")
        .when(F.col("value").isNull(), "null_value")
        .when(malformed, "malformed")
        .when(null_field, "null_field")
    )


def parse_barrier(df: DataFrame) -> DataFrame:
    """Materialise the parsed columns once per row.

    Filters on the classification (accepted or rejected) would otherwise be
    pushed below the parse, inlining it into the filter and evaluating it
    twice.  A one-row ``inline`` is a generator the optimizer does not push
    filters through; it stays inside whole-stage code generation.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def classify_views(messages: DataFrame) -> DataFrame:
    """Decode view messages; ``reason`` is null for accepted ones."""
    return parse_barrier(_view_fields(messages).withColumn("reason", _view_reason()))


def counted(classified: DataFrame, name: str) -> DataFrame:
    """Count messages and rejects by reason as they pass; query listeners find the counts under ``name``."""
    reasons = ("null_key", "null_value", "malformed", "null_field")
    return classified.observe(name, F.count(F.lit(1)).alias("messages"),
                              *(F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in reasons))


def accepted_views(classified: DataFrame, *more: str) -> DataFrame:
    """Typed view rows of the accepted messages, with ``more`` of their columns."""
    return classified.filter(F.col("reason").isNull()).select(
        "part_id",
        "seq",
        "msg_key",
        "record_ts",
        F.col("_view_id").alias("view_id"),
        F.col("_start_ts").alias("start_ts"),
        F.col("_end_ts").alias("end_ts"),
        F.coalesce(F.col("_banner_id"), F.lit(0).cast("bigint")).alias("banner_id"),
        F.col("_campaign_id").alias("campaign_id"),
        *more,
    )


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Quarantine rows: the message unchanged plus its reason."""
    return classified.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def classify_campaign_messages(messages: DataFrame) -> DataFrame:
    """Decode campaign messages.

    ``kind`` is 'value' for a valid value, 'tombstone' for a null value,
    'invalid' for an unusable value and 'unkeyed' for a null key.
    """
    df = _parsed(messages, CAMPAIGN_PAYLOAD).select(
        "*",
        int32_or_null(F.col("_j.networkId")).alias("network_id"),
        int32_or_null(F.col("_j.campaignId")).alias("campaign_id"),
        F.col("_j.campaignName").alias("campaign_name"),
    )
    valid = (
        F.col("_j").isNotNull()
        & F.col("network_id").isNotNull()
        & (F.col("_j.campaignId").isNull() | F.col("campaign_id").isNotNull())
    )
    kind = (
        F.when(F.col("msg_key").isNull(), "unkeyed")
        .when(F.col("value").isNull(), "tombstone")
        .when(valid, "value")
        .otherwise("invalid")
    )
    return parse_barrier(df.withColumn("kind", kind).drop("_j"))
