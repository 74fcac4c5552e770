"""Record schemas of the data model (snake_case columns).

Topics are modelled as tables of envelope rows: the message key, the raw
payload text and the bus metadata that results depend on (record time,
partition and offset).
"""

from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]
)

# Report messages have a binary key: the view key's bytes, then those of the window.
REPORT_ENVELOPE = T.StructType([T.StructField("msg_key", T.BinaryType()), *ENVELOPE.fields[1:]])

VIEW_COLUMNS = [
    "part_id",
    "seq",
    "msg_key",
    "record_ts",
    "view_id",
    "start_ts",
    "end_ts",
    "banner_id",
    "campaign_id",
]

ENRICHED_COLUMNS = VIEW_COLUMNS + ["network_id"]

REPORT_COLUMNS = [
    "msg_key",
    "window_start",
    "campaign_id",
    "network_id",
    "minute_ts",
    "avg_duration",
    "view_count",
]

CAMPAIGN_COLUMNS = ["msg_key", "network_id", "campaign_id", "campaign_name"]

CAMPAIGN_FILE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Stored report: the five fields of the persisted report records, camel-case.
STORED_REPORT = T.StructType(
    [
        T.StructField("campaignId", T.IntegerType()),
        T.StructField("networkId", T.IntegerType()),
        T.StructField("minuteTimestamp", T.StringType()),
        T.StructField("avgDuration", T.DoubleType()),
        T.StructField("viewCount", T.IntegerType()),
    ]
)
