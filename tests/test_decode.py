"""View and campaign decoding agree with an independent DuckDB statement."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck_connection, run_duck
from viewtally import jobs
from viewtally.operators import decode_sql
from viewtally.operators.decode import classify_views


@pytest.mark.parametrize("tables", ["odd", "sf001"])
@pytest.mark.parametrize(
    "job,sql",
    [
        ("view_log_decode", decode_sql.VIEW_LOG_DECODE_SQL),
        ("view_message_rejects", decode_sql.VIEW_MESSAGE_REJECTS_SQL),
        ("campaign_table", decode_sql.CAMPAIGN_TABLE_SQL),
        ("campaign_message_rejects", decode_sql.CAMPAIGN_MESSAGE_REJECTS_SQL),
    ],
)
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    got = getattr(jobs, job)(spark, folder)
    assert_same_rows(got, run_duck(duck_connection(folder), sql))


def test_accepted_and_rejected_cover_distinct_messages(spark, odd):
    msgs = spark.read.parquet(f"{odd}/view_log_messages.parquet").dropDuplicates(["part_id", "seq"])
    ok = jobs.view_log_decode(spark, odd).count()
    bad = jobs.view_message_rejects(spark, odd).count()
    assert ok + bad == msgs.count()


VIEW = '{"viewId":"v","startTimestamp":[2024,3,3,21,15],"endTimestamp":"2024-03-03T21:16","campaignId":1}'


@pytest.mark.parametrize("value,reason", [
    (VIEW, None),
    (f" {VIEW}\n", None),
    (VIEW.replace('"v"', '"[v]"'), None),
    (VIEW.replace('"campaignId"', '"placement":{"viewId":{"a":1}},"campaignId"'), None),
    (VIEW.replace("[2024,3,3,21,15]", "[3000000000,1,1,0,0]"), "malformed"),
    (VIEW.replace("[2024,3,3,21,15]", "[2024,3,3,21,15,9999999999]"), "malformed"),
    (VIEW.replace("[2024,3,3,21,15]", '"[2024,3,3,21,15]"'), "malformed"),
    (VIEW.replace('"v"', '{"id":"v"}'), "malformed"),
    (f"{VIEW} x", "malformed"),
    (VIEW + VIEW, "malformed"),
    (f"{VIEW},{VIEW}", "malformed"),
    (f"{VIEW}]", "malformed"),
    (f"[{VIEW}]", "malformed"),
    (VIEW[:-1], "malformed"),
    ("", "malformed"),
    (VIEW.replace('"v"', "null"), "null_field"),
])
def test_made_up_messages_get_their_reason(spark, value, reason):
    row = spark.createDataFrame([("1", value)], "msg_key string, value string").withColumn("record_ts", F.current_timestamp())
    assert classify_views(row).first()["reason"] == reason


def test_each_message_is_parsed_once(spark):
    row = spark.createDataFrame([("1", VIEW)], "msg_key string, value string").withColumn("record_ts", F.current_timestamp())
    assert classify_views(row)._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
