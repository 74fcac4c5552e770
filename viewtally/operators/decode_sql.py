"""DuckDB statement of the view and campaign decoders.

These SQL texts state, independently of the Spark code, which messages are
accepted and how they are typed.  The test suite runs them with DuckDB over
the same tables and compares the results with the Spark operators.
"""


def _timestamp_sql(path: str) -> str:
    """DuckDB expression: the timestamp at JSON ``path`` of ``js``, or NULL."""
    s = f"(js->>'{path}')"
    a = f"TRY_CAST(js->'{path}' AS BIGINT[])"
    iso = (
        f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?') "
        f"AND CAST(substr({s},12,2) AS INT) < 24 AND CAST(substr({s},15,2) AS INT) < 60 "
        f"AND COALESCE(CAST(NULLIF(substr({s},18,2),'') AS INT),0) < 60 "
        f"THEN make_timestamp(epoch_us(try(make_timestamp(CAST(substr({s},1,4) AS BIGINT), CAST(substr({s},6,2) AS BIGINT), "
        f"CAST(substr({s},9,2) AS BIGINT), CAST(substr({s},12,2) AS BIGINT), CAST(substr({s},15,2) AS BIGINT), 0))) "
        f"+ COALESCE(CAST(NULLIF(substr({s},18,2),'') AS BIGINT),0) * 1000000 "
        f"+ COALESCE(CAST(rpad(NULLIF(substr({s},21,6),''),6,'0') AS BIGINT),0)) END"
    )
    arr = (
        f"CASE WHEN len({a}) BETWEEN 5 AND 7 AND list_count({a}) = len({a}) "
        f"AND list_min({a}) >= 0 AND {a}[4] < 24 AND {a}[5] < 60 "
        f"AND COALESCE({a}[6],0) < 60 AND COALESCE({a}[7],0) < 1000000000 "
        f"THEN make_timestamp(epoch_us(try(make_timestamp({a}[1], {a}[2], {a}[3], {a}[4], {a}[5], 0))) "
        f"+ COALESCE({a}[6],0) * 1000000 + COALESCE({a}[7],0) // 1000) END"
    )
    return (
        f"CASE json_type(js, '{path}') WHEN 'VARCHAR' THEN {iso} WHEN 'ARRAY' THEN {arr} END"
    )


def _int_sql(path: str, kind: str) -> str:
    """DuckDB expression: the integer (bare or quoted) at ``path``, or NULL."""
    return (
        f"CASE WHEN json_type(js, '{path}') IN ('UBIGINT','BIGINT') THEN TRY_CAST(js->>'{path}' AS {kind}) "
        f"WHEN json_type(js, '{path}') = 'VARCHAR' AND regexp_full_match(trim(js->>'{path}'), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim(js->>'{path}') AS {kind}) END"
    )


def _present(path: str) -> str:
    return f"(json_type(js, '{path}') IS NOT NULL AND json_type(js, '{path}') <> 'NULL')"


# Common table expressions: classified_views (every distinct view message
# with its typed fields and reject reason), decoded_views (accepted ones).
VIEW_DECODE_CTES = f"""
distinct_view_messages AS (
  SELECT DISTINCT ON (part_id, seq) msg_key, value, CAST(record_ts AS TIMESTAMP) AS record_ts, part_id, seq
  FROM view_log_messages
),
view_json AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS js
  FROM distinct_view_messages
),
view_typed AS (
  SELECT *,
    js->>'$.viewId' AS view_id,
    {_timestamp_sql('$.startTimestamp')} AS start_ts,
    {_timestamp_sql('$.endTimestamp')} AS end_ts,
    {_int_sql('$.bannerId', 'BIGINT')} AS banner_value,
    {_int_sql('$.campaignId', 'INTEGER')} AS campaign_id
  FROM view_json
),
classified_views AS (
  SELECT *, CASE
    WHEN msg_key IS NULL THEN 'null_key'
    WHEN value IS NULL THEN 'null_value'
    WHEN js IS NULL
      OR ({_present('$.startTimestamp')} AND start_ts IS NULL)
      OR ({_present('$.endTimestamp')} AND end_ts IS NULL)
      OR ({_present('$.bannerId')} AND banner_value IS NULL)
      OR ({_present('$.campaignId')} AND campaign_id IS NULL) THEN 'malformed'
    WHEN NOT {_present('$.viewId')} OR NOT {_present('$.startTimestamp')}
      OR NOT {_present('$.endTimestamp')} OR NOT {_present('$.campaignId')} THEN 'null_field'
    END AS reason,
    COALESCE(banner_value, 0) AS banner_id
  FROM view_typed
),
decoded_views AS (
  SELECT part_id, seq, msg_key, record_ts, view_id, start_ts, end_ts, banner_id, campaign_id
  FROM classified_views WHERE reason IS NULL
)"""

VIEW_LOG_DECODE_SQL = f"""WITH {VIEW_DECODE_CTES}
SELECT * FROM decoded_views"""

VIEW_MESSAGE_REJECTS_SQL = f"""WITH {VIEW_DECODE_CTES}
SELECT part_id, seq, msg_key, value, record_ts, reason FROM classified_views WHERE reason IS NOT NULL"""

# Campaign change log: applicable (valid or tombstone), keyed, distinct messages.
CAMPAIGN_CTES = f"""
distinct_campaign_messages AS (
  SELECT DISTINCT ON (part_id, seq) msg_key, value, CAST(record_ts AS TIMESTAMP) AS record_ts, part_id, seq
  FROM campaign_messages
),
campaign_json AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS js
  FROM distinct_campaign_messages
),
campaign_typed AS (
  SELECT *,
    {_int_sql('$.networkId', 'INTEGER')} AS network_id,
    {_int_sql('$.campaignId', 'INTEGER')} AS campaign_id,
    js->>'$.campaignName' AS campaign_name
  FROM campaign_json
),
campaign_classified AS (
  SELECT *, CASE
    WHEN msg_key IS NULL THEN 'unkeyed'
    WHEN value IS NULL THEN 'tombstone'
    WHEN js IS NOT NULL AND network_id IS NOT NULL
      AND (NOT {_present('$.campaignId')} OR campaign_id IS NOT NULL) THEN 'value'
    ELSE 'invalid' END AS kind
  FROM campaign_typed
),
campaign_changes AS (
  SELECT * FROM campaign_classified WHERE kind IN ('value', 'tombstone')
),
campaign_table AS (
  SELECT msg_key, network_id, campaign_id, campaign_name FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC, part_id DESC) AS rn
    FROM campaign_changes) WHERE rn = 1 AND kind = 'value'
)"""

CAMPAIGN_TABLE_SQL = f"""WITH {CAMPAIGN_CTES}
SELECT * FROM campaign_table"""

CAMPAIGN_MESSAGE_REJECTS_SQL = f"""WITH {CAMPAIGN_CTES}
SELECT part_id, seq, msg_key, value, record_ts,
       CASE kind WHEN 'unkeyed' THEN 'null_key' ELSE 'malformed' END AS reason
FROM campaign_classified WHERE kind IN ('unkeyed', 'invalid')"""
