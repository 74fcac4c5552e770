"""Messages between the stages and the stored report layout.

* Enriched views travel as JSON messages under the view's key, keeping the
  record time; timestamps are written as ``[y, M, d, H, m, s, nanos]``
  arrays, so a round trip is exact to the microsecond.
* Report rows travel under a binary windowed key: the UTF-8 bytes of the
  message key, then the window start as 8 big-endian bytes of epoch
  milliseconds.
* The stored report uses camel-case names, a 32-bit count and the minute as
  ``yyyy-MM-dd'T'HH:mm`` text; a row's directory is
  ``<network_id>/yyyy/MM/dd/HH/mm``.

Everything here is a built-in column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.measures import average_duration
from viewtally.functions.parsing import int32_or_null, int64_or_null
from viewtally.functions.timestamps import parse_local_datetime
from viewtally.operators.decode import JSON_OPTIONS, parse_barrier
from viewtally.schemas import ENRICHED_COLUMNS

MINUTE_PATH_FORMAT = "yyyy/MM/dd/HH/mm"
STORED_MINUTE_FORMAT = "yyyy-MM-dd'T'HH:mm"

ENRICHED_PAYLOAD = (
    "viewId string, startTimestamp string, endTimestamp string, "
    "bannerId string, campaignId string, networkId string, _corrupt string"
)

REPORT_PAYLOAD = (
    "campaignId string, networkId string, minuteTimestamp string, "
    "avgDuration double, viewCount string, _corrupt string"
)


def _timestamp_array(ts: Column, with_seconds: bool) -> Column:
    parts = [F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts)]
    if with_seconds:
        nanos = F.pmod(F.unix_micros(ts), F.lit(1_000_000)) * F.lit(1000)
        parts += [F.second(ts), nanos]
    return F.array(*[p.cast("long") for p in parts])


# --- stored report ------------------------------------------------------------

def minute_path(ts: Column) -> Column:
    return F.date_format(ts, MINUTE_PATH_FORMAT)


def dir_path(network_id: Column, minute_ts: Column) -> Column:
    """Relative directory of a report row: ``<network>/yyyy/MM/dd/HH/mm``."""
    return F.concat_ws("/", network_id.cast("string"), minute_path(minute_ts))


def stored_projection(report: DataFrame) -> DataFrame:
    """Report rows in the stored schema."""
    return report.select(
        F.col("campaign_id").cast("int").alias("campaignId"),
        F.col("network_id").cast("int").alias("networkId"),
        F.date_format("minute_ts", STORED_MINUTE_FORMAT).alias("minuteTimestamp"),
        F.col("avg_duration").cast("double").alias("avgDuration"),
        F.col("view_count").cast("int").alias("viewCount"),
    )


def group_keys(report: DataFrame) -> DataFrame:
    """Network-minute group key of each report row, and its split at the last hyphen.

    The minute path holds no hyphen, so the last one always separates the
    network, whose own minus sign survives the split.
    """
    key = F.concat(F.col("network_id").cast("string"), F.lit("-"), minute_path(F.col("minute_ts")))
    return report.select("msg_key", "window_start", key.alias("group_key")).select(
        "msg_key",
        "window_start",
        "group_key",
        F.regexp_extract("group_key", r"^(.*)-([^-]*)$", 1).cast("int").alias("key_network_id"),
        F.regexp_extract("group_key", r"^(.*)-([^-]*)$", 2).alias("key_minute_path"),
    )


# --- report messages ----------------------------------------------------------

def windowed_key(msg_key: Column, window_start: Column) -> Column:
    """Binary key: UTF-8 key bytes, then 8 big-endian bytes of epoch milliseconds."""
    millis = F.lpad(F.hex(F.unix_millis(window_start)), 16, "0")
    return F.concat(F.encode(msg_key, "UTF-8"), F.unhex(millis))


def report_messages(report: DataFrame) -> DataFrame:
    """Report rows as keyed JSON messages (``key`` binary, ``value`` text)."""
    payload = F.struct(
        F.col("campaign_id").alias("campaignId"),
        F.col("network_id").alias("networkId"),
        _timestamp_array(F.col("minute_ts"), with_seconds=False).alias("minuteTimestamp"),
        F.col("avg_duration").alias("avgDuration"),
        F.col("view_count").alias("viewCount"),
    )
    return report.select(
        windowed_key(F.col("msg_key"), F.col("window_start")).alias("key"),
        F.to_json(payload).alias("value"),
    )


def decode_report_messages(messages: DataFrame) -> DataFrame:
    """Report rows decoded from report messages; the key is kept as hex text."""
    j = F.from_json(F.col("value"), REPORT_PAYLOAD, JSON_OPTIONS)
    return parse_barrier(
        messages.select(F.hex("key").alias("key_hex"), j.alias("_j")).select(
            "key_hex",
            int32_or_null(F.col("_j.campaignId")).alias("campaign_id"),
            int32_or_null(F.col("_j.networkId")).alias("network_id"),
            parse_local_datetime(F.col("_j.minuteTimestamp")).alias("minute_ts"),
            F.col("_j.avgDuration").alias("avg_duration"),
            int64_or_null(F.col("_j.viewCount")).alias("view_count"),
        )
    )


def revision_messages(revisions: DataFrame) -> DataFrame:
    """Report revisions as messages of a topic, with the offset of the view that made each.

    Beside the fields of ``report_messages`` they carry ``totalDuration`` and
    ``firstOffset``, from which the stored report's sums can be continued;
    readers that don't know them pass over them.
    """
    payload = F.struct(
        F.col("campaign_id").alias("campaignId"),
        F.col("network_id").alias("networkId"),
        _timestamp_array(F.col("minute_ts"), with_seconds=False).alias("minuteTimestamp"),
        average_duration(F.col("total_duration_s"), F.col("view_count")).alias("avgDuration"),
        F.col("view_count").alias("viewCount"),
        F.col("total_duration_s").alias("totalDuration"),
        F.col("first_seq").alias("firstOffset"),
    )
    return revisions.select(windowed_key(F.col("msg_key"), F.col("window_start")).alias("msg_key"), F.to_json(payload).alias("value"),
                            F.col("window_start").alias("record_ts"), "part_id", "seq")


def decode_revision_messages(messages: DataFrame) -> DataFrame:
    """Report revisions with their sums, key and window included, as the persistence stage reads them."""
    fields = REPORT_PAYLOAD + ", totalDuration long, firstOffset long"
    window_ms = F.conv(F.hex(F.expr("substring(msg_key, -8)")), 16, -10).cast("long")
    j = F.from_json(F.col("value"), fields, JSON_OPTIONS)
    return messages.select("*", j.alias("_j")).select(
        F.decode(F.expr("substring(msg_key, 1, length(msg_key) - 8)"), "UTF-8").alias("msg_key"),
        F.timestamp_millis(window_ms).alias("window_start"),
        "part_id", "seq",
        int32_or_null(F.col("_j.campaignId")).alias("campaign_id"),
        int32_or_null(F.col("_j.networkId")).alias("network_id"),
        parse_local_datetime(F.col("_j.minuteTimestamp")).alias("minute_ts"),
        F.col("_j.avgDuration").alias("avg_duration"),
        int64_or_null(F.col("_j.viewCount")).alias("view_count"),
        F.col("_j.totalDuration").alias("total_duration_s"),
        F.col("_j.firstOffset").alias("first_seq"),
    )


# --- enriched messages --------------------------------------------------------

def enriched_messages(enriched: DataFrame) -> DataFrame:
    """Enriched views as messages under the view's key, keeping record time and offset."""
    payload = F.struct(
        F.col("view_id").alias("viewId"),
        _timestamp_array(F.col("start_ts"), with_seconds=True).alias("startTimestamp"),
        _timestamp_array(F.col("end_ts"), with_seconds=True).alias("endTimestamp"),
        F.col("banner_id").alias("bannerId"),
        F.col("campaign_id").alias("campaignId"),
        F.col("network_id").alias("networkId"),
    )
    return enriched.select(
        "msg_key", F.to_json(payload).alias("value"), "record_ts", "part_id", "seq"
    )


def decode_enriched_messages(messages: DataFrame) -> DataFrame:
    """Enriched views decoded from their messages, as the aggregation stage reads them."""
    j = F.from_json(F.col("value"), ENRICHED_PAYLOAD, JSON_OPTIONS)
    df = messages.select("*", j.alias("_j")).select(
        "part_id",
        "seq",
        "msg_key",
        "record_ts",
        F.col("_j.viewId").alias("view_id"),
        parse_local_datetime(F.col("_j.startTimestamp")).alias("start_ts"),
        parse_local_datetime(F.col("_j.endTimestamp")).alias("end_ts"),
        F.coalesce(int64_or_null(F.col("_j.bannerId")), F.lit(0).cast("long")).alias("banner_id"),
        int32_or_null(F.col("_j.campaignId")).alias("campaign_id"),
        int32_or_null(F.col("_j.networkId")).alias("network_id"),
    )
    return df.select(*ENRICHED_COLUMNS)


# --- network-minute lists -----------------------------------------------------

def collect_by_network_minute(revisions: DataFrame) -> DataFrame:
    """Every revision per network and minute label, in offset order, duplicates kept.

    This is the list the cumulative snapshot output writes; the
    list of one network-minute holds that minute's revisions of the
    network, a bounded slice of the traffic.
    """
    entry = F.struct(
        F.col("seq"),
        F.col("part_id"),
        F.struct("campaign_id", "network_id", "minute_ts", "avg_duration", "view_count").alias("r"),
    )
    lists = revisions.groupBy("network_id", "minute_ts").agg(F.array_sort(F.collect_list(entry)).alias("_l"))
    return lists.select("network_id", "minute_ts", F.transform("_l", lambda e: e["r"]).alias("reports"))
