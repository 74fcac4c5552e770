"""DuckDB statements of the analytics, data-quality and live-enrichment queries.

Like ``report_sql``, they restate the results independently of the Spark
operators, and the test suite compares the two over the same tables.
"""

from viewtally.operators.decode_sql import CAMPAIGN_CTES, VIEW_DECODE_CTES
from viewtally.operators.report_sql import ENRICHED_CTES

_AVG = "floor(CAST({t} AS DOUBLE) / {n} * 100.0e0 + 0.5e0) / 100.0e0"

CAMPAIGN_HOURLY_SUMMARY_SQL = f"""WITH {ENRICHED_CTES}
SELECT msg_key, date_trunc('hour', record_ts) AS hour_start, count(*) AS views,
       sum(duration_s) AS total_duration_s, {_AVG.format(t='sum(duration_s)', n='count(*)')} AS avg_duration,
       count(DISTINCT banner_id) AS banners
FROM measured GROUP BY msg_key, date_trunc('hour', record_ts)"""

NETWORK_MINUTE_TOTALS_SQL = f"""WITH {ENRICHED_CTES}
SELECT network_id, window_start, count(*) AS views, sum(duration_s) AS total_duration_s,
       {_AVG.format(t='sum(duration_s)', n='count(*)')} AS avg_duration,
       count(DISTINCT msg_key) AS campaigns
FROM measured GROUP BY network_id, window_start"""

NETWORK_DAILY_SUMMARY_SQL = f"""WITH {ENRICHED_CTES},
daily AS (SELECT *, CAST(record_ts AS DATE) AS view_date FROM measured),
repeats AS (
  SELECT network_id, view_date, count(*) AS repeated_view_ids FROM (
    SELECT network_id, view_date, view_id FROM daily
    GROUP BY network_id, view_date, view_id HAVING count(*) >= 2)
  GROUP BY network_id, view_date
)
SELECT d.network_id, d.view_date, count(*) AS views, count(DISTINCT msg_key) AS campaigns,
       sum(duration_s) AS total_duration_s, {_AVG.format(t='sum(duration_s)', n='count(*)')} AS avg_duration,
       count(*) FILTER (WHERE duration_s < 0) AS negative_views,
       COALESCE(any_value(r.repeated_view_ids), 0) AS repeated_view_ids
FROM daily d LEFT JOIN repeats r ON d.network_id = r.network_id AND d.view_date = r.view_date
GROUP BY d.network_id, d.view_date"""

LATE_DATA_BY_MINUTE_SQL = f"""WITH {ENRICHED_CTES}
SELECT window_start, count(*) AS views,
       count(*) FILTER (WHERE clock_ts >= window_start + INTERVAL 70 SECOND) AS late,
       CAST(count(*) FILTER (WHERE clock_ts >= window_start + INTERVAL 70 SECOND) AS DOUBLE) / count(*) AS late_share
FROM measured GROUP BY window_start"""

PARTITION_CLOCK_LAG_SQL = f"""WITH {VIEW_DECODE_CTES},
clocked AS (
  SELECT *, max(record_ts) OVER (PARTITION BY part_id ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
  FROM distinct_view_messages
)
SELECT part_id, count(*) AS messages,
       count(*) FILTER (WHERE record_ts < earlier_max) AS out_of_order,
       COALESCE(max(CASE WHEN record_ts < earlier_max
                         THEN (epoch_us(earlier_max) - epoch_us(record_ts)) // 1000 END), 0) AS max_lag_ms,
       min(record_ts) AS min_record_ts, max(record_ts) AS max_record_ts
FROM clocked GROUP BY part_id"""

DURATION_HISTOGRAM_SQL = f"""WITH {ENRICHED_CTES}
SELECT msg_key, CASE WHEN duration_s < 0 THEN 'negative' WHEN duration_s = 0 THEN 'zero'
                     WHEN duration_s < 5 THEN '1-4' WHEN duration_s < 15 THEN '5-14'
                     WHEN duration_s < 60 THEN '15-59' WHEN duration_s < 300 THEN '60-299'
                     ELSE '300+' END AS bucket,
       count(*) AS views
FROM measured GROUP BY ALL"""

NEGATIVE_DURATION_VIEWS_SQL = f"""WITH {VIEW_DECODE_CTES}
SELECT part_id, seq, msg_key, view_id, start_ts, end_ts,
       CAST(floor((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) AS BIGINT) AS duration_s
FROM decoded_views WHERE end_ts < start_ts"""

TOP_BANNERS_PER_CAMPAIGN_SQL = f"""WITH {ENRICHED_CTES},
counts AS (SELECT msg_key, banner_id, count(*) AS views FROM enriched GROUP BY msg_key, banner_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY views DESC, banner_id) AS banner_rank
           FROM counts)
SELECT msg_key, CAST(banner_rank AS INTEGER) AS banner_rank, banner_id, views FROM ranked WHERE banner_rank <= 3"""

TOP_CAMPAIGNS_PER_NETWORK_HOUR_SQL = f"""WITH {ENRICHED_CTES},
counts AS (SELECT network_id, date_trunc('hour', record_ts) AS hour_start, msg_key, count(*) AS views
           FROM enriched GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY network_id, hour_start
                                        ORDER BY views DESC, msg_key COLLATE "C") AS campaign_rank
           FROM counts)
SELECT network_id, hour_start, CAST(campaign_rank AS INTEGER) AS campaign_rank, msg_key, views
FROM ranked WHERE campaign_rank <= 5"""

UNMATCHED_VIEW_KEYS_SQL = f"""WITH {VIEW_DECODE_CTES},
{CAMPAIGN_CTES}
SELECT msg_key, count(*) AS views, min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts,
       list_sort(list(DISTINCT campaign_id)) AS payload_ids
FROM decoded_views v WHERE NOT EXISTS (SELECT 1 FROM campaign_table c WHERE c.msg_key = v.msg_key)
GROUP BY msg_key"""

KEY_PAYLOAD_MISMATCH_SQL = f"""WITH {VIEW_DECODE_CTES},
{CAMPAIGN_CTES}
SELECT part_id, seq, msg_key, campaign_id,
       EXISTS (SELECT 1 FROM campaign_table c WHERE c.msg_key = v.msg_key) AS matched
FROM decoded_views v WHERE msg_key <> CAST(campaign_id AS VARCHAR)"""

REPEATED_VIEW_IDS_SQL = f"""WITH {VIEW_DECODE_CTES}
SELECT view_id, count(*) AS messages, list_sort(list(DISTINCT msg_key)) AS keys,
       min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM decoded_views GROUP BY view_id HAVING count(*) >= 2"""

REDELIVERED_MESSAGES_SQL = """SELECT part_id, seq, count(*) AS copies, any_value(msg_key) AS msg_key,
       any_value(CAST(record_ts AS TIMESTAMP)) AS record_ts
FROM view_log_messages GROUP BY part_id, seq HAVING count(*) >= 2"""

REJECT_REASON_COUNTS_SQL = f"""WITH {VIEW_DECODE_CTES}
SELECT part_id, reason, count(*) AS rejects, min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM classified_views WHERE reason IS NOT NULL GROUP BY part_id, reason"""

_GRACED = """graced AS (
  SELECT msg_key, window_start,
         max_by(campaign_id, seq * 100 + part_id) AS campaign_id,
         max_by(network_id, seq * 100 + part_id) AS network_id,
         date_trunc('minute', min_by(start_ts, seq * 100 + part_id)) AS minute_ts,
         floor(CAST(sum(duration_s) AS DOUBLE) / count(*) * 100.0e0 + 0.5e0) / 100.0e0 AS avg_duration,
         count(*) AS view_count
  FROM kept GROUP BY msg_key, window_start
)"""

NAMED_CAMPAIGN_REPORT_SQL = f"""WITH {ENRICHED_CTES},
{_GRACED}
SELECT g.*, c.campaign_name FROM graced g LEFT JOIN campaign_table c ON g.msg_key = c.msg_key"""

REPORT_MINUTE_LABEL_MISMATCH_SQL = f"""WITH {ENRICHED_CTES},
{_GRACED}
SELECT *, (epoch_us(window_start) - epoch_us(minute_ts)) // 60000000 AS label_lag_minutes
FROM graced WHERE minute_ts <> window_start"""

REPORT_TOTALS_CHECK_SQL = f"""WITH {ENRICHED_CTES},
{_GRACED},
per_group AS (SELECT msg_key, window_start, count(*) AS n FROM kept GROUP BY ALL)
SELECT g.network_id, CAST(g.window_start AS DATE) AS report_date, count(*) AS report_rows,
       sum(g.view_count) AS report_views, sum(p.n) AS kept_views
FROM graced g JOIN per_group p USING (msg_key, window_start)
GROUP BY g.network_id, CAST(g.window_start AS DATE)"""

STORED_REPORT_PROJECTION_SQL = f"""WITH {ENRICHED_CTES},
{_GRACED}
SELECT campaign_id AS "campaignId", network_id AS "networkId",
       strftime(minute_ts, '%Y-%m-%dT%H:%M') AS "minuteTimestamp",
       avg_duration AS "avgDuration", CAST(view_count AS INTEGER) AS "viewCount"
FROM graced"""

REPORT_GROUP_KEYS_SQL = f"""WITH {ENRICHED_CTES},
{_GRACED}
SELECT msg_key, window_start,
       CAST(network_id AS VARCHAR) || '-' || strftime(minute_ts, '%Y/%m/%d/%H/%M') AS group_key,
       network_id AS key_network_id, strftime(minute_ts, '%Y/%m/%d/%H/%M') AS key_minute_path
FROM graced"""

REPORT_TABLE_UPSERT_SQL = f"""WITH {ENRICHED_CTES},
{_GRACED}
SELECT *, CAST(minute_ts AS DATE) AS report_date FROM graced"""

# Live enrichment: the key's applicable message (value or tombstone) with the
# highest offset among those recorded at or before the view.
LIVE_ENRICHED_CTES = f"""{VIEW_DECODE_CTES},
{CAMPAIGN_CTES},
live AS (
  SELECT v.*, c.kind AS live_kind, c.network_id AS live_network
  FROM decoded_views v
  LEFT JOIN LATERAL (
    SELECT kind, network_id FROM campaign_changes c
    WHERE c.msg_key = v.msg_key AND c.record_ts <= v.record_ts
    ORDER BY c.seq DESC, c.part_id DESC LIMIT 1
  ) c ON TRUE
)"""

ENRICH_LIVE_CAMPAIGNS_SQL = f"""WITH {LIVE_ENRICHED_CTES}
SELECT part_id, seq, msg_key, record_ts, view_id, start_ts, end_ts, banner_id, campaign_id,
       live_network AS network_id
FROM live WHERE live_kind = 'value'"""

ENRICHMENT_DRIFT_SQL = f"""WITH {LIVE_ENRICHED_CTES}
SELECT part_id, seq, msg_key, record_ts,
       CASE WHEN live_kind = 'value' THEN live_network END AS live_network_id,
       t.network_id AS final_network_id
FROM live l LEFT JOIN campaign_table t USING (msg_key)
WHERE (CASE WHEN live_kind = 'value' THEN live_network END) IS DISTINCT FROM t.network_id"""

# The graced report over live-enriched views: the streamed aggregation stage.
LIVE_GRACED_CTES = f"""{LIVE_ENRICHED_CTES},
live_measured AS (
  SELECT part_id, seq, msg_key, record_ts, view_id, start_ts, end_ts, banner_id, campaign_id,
    live_network AS network_id,
    date_trunc('minute', record_ts) AS window_start,
    CAST(floor((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) AS BIGINT) AS duration_s,
    max(record_ts) OVER (PARTITION BY part_id ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock_ts
  FROM live WHERE live_kind = 'value'
),
live_kept AS (SELECT * FROM live_measured WHERE clock_ts < window_start + INTERVAL 70 SECOND),
live_graced AS (
  SELECT msg_key, window_start,
         max_by(campaign_id, seq * 100 + part_id) AS campaign_id,
         max_by(network_id, seq * 100 + part_id) AS network_id,
         date_trunc('minute', min_by(start_ts, seq * 100 + part_id)) AS minute_ts,
         floor(CAST(sum(duration_s) AS DOUBLE) / count(*) * 100.0e0 + 0.5e0) / 100.0e0 AS avg_duration,
         count(*) AS view_count
  FROM live_kept GROUP BY msg_key, window_start
)"""

VIEWS_REPORT_STREAM_SQL = f"""WITH {LIVE_GRACED_CTES}
SELECT * FROM live_graced"""

STORED_LIVE_REPORT_SQL = f"""WITH {LIVE_GRACED_CTES}
SELECT *, CAST(minute_ts AS DATE) AS report_date FROM live_graced"""

LATE_VIEW_SIDE_STREAM_SQL = f"""WITH {LIVE_GRACED_CTES}
SELECT part_id, seq, msg_key, record_ts, window_start, clock_ts
FROM live_measured WHERE clock_ts >= window_start + INTERVAL 70 SECOND"""

NETWORK_MINUTE_STREAM_SQL = f"""WITH {LIVE_GRACED_CTES}
SELECT network_id, window_start, count(*) AS views, sum(duration_s) AS total_duration_s,
       {_AVG.format(t='sum(duration_s)', n='count(*)')} AS avg_duration
FROM live_kept GROUP BY network_id, window_start"""

# Five-minute windows with 30 seconds of grace over the final enrichment.
REPORT_CUSTOM_WINDOW_SQL = f"""WITH {ENRICHED_CTES},
five AS (
  SELECT *, make_timestamp(epoch_us(record_ts) - epoch_us(record_ts) % 300000000) AS w5
  FROM measured
)
SELECT msg_key, w5 AS window_start,
       max_by(campaign_id, seq * 100 + part_id) AS campaign_id,
       max_by(network_id, seq * 100 + part_id) AS network_id,
       date_trunc('minute', min_by(start_ts, seq * 100 + part_id)) AS minute_ts,
       floor(CAST(sum(duration_s) AS DOUBLE) / count(*) * 100.0e0 + 0.5e0) / 100.0e0 AS avg_duration,
       count(*) AS view_count
FROM five WHERE clock_ts < w5 + INTERVAL 330 SECOND
GROUP BY msg_key, w5"""

CAMPAIGN_MINUTE_SPIKES_SQL = f"""WITH {ENRICHED_CTES},
report AS (
  SELECT msg_key, window_start, count(*) AS view_count FROM measured GROUP BY msg_key, window_start
),
based AS (
  SELECT r.msg_key, r.window_start, r.view_count,
         CAST(COALESCE((SELECT sum(p.view_count) FROM report p
                        WHERE p.msg_key = r.msg_key
                          AND p.window_start >= r.window_start - INTERVAL 30 MINUTE
                          AND p.window_start < r.window_start), 0) AS DOUBLE) / 30.0e0 AS baseline
  FROM report r
)
SELECT * FROM based WHERE view_count >= 10 AND view_count > 3.0e0 * baseline"""

CAMPAIGN_NETWORK_HISTORY_SQL = f"""WITH {CAMPAIGN_CTES},
ordered AS (
  SELECT *, lag(kind) OVER w AS pk, lag(network_id) OVER w AS pn, lag(campaign_id) OVER w AS pc,
         lag(campaign_name) OVER w AS pname
  FROM campaign_changes WINDOW w AS (PARTITION BY msg_key ORDER BY seq, part_id)
),
marked AS (
  SELECT *,
    (pn IS DISTINCT FROM network_id OR pc IS DISTINCT FROM campaign_id
     OR pname IS DISTINCT FROM campaign_name) AS differs
  FROM ordered
),
events AS (
  SELECT *, kind = 'value' AND (pk IS NULL OR pk = 'tombstone' OR differs) AS opens,
         lead(record_ts) OVER (PARTITION BY msg_key ORDER BY seq, part_id) AS next_ts
  FROM marked
  WHERE (kind = 'value' AND (pk IS NULL OR pk = 'tombstone' OR differs))
     OR (pk = 'value' AND kind = 'tombstone')
),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY seq, part_id) AS v FROM events WHERE opens
)
SELECT msg_key, CAST(v AS INTEGER) AS version, network_id, campaign_id, campaign_name,
       record_ts AS valid_from, next_ts AS valid_to, next_ts IS NULL AS is_current
FROM versions"""

MIXED_NETWORK_WINDOWS_SQL = f"""WITH {LIVE_ENRICHED_CTES}
SELECT msg_key, date_trunc('minute', record_ts) AS window_start,
       list_sort(list(DISTINCT live_network)) AS network_ids,
       max_by(live_network, seq * 100 + part_id) AS reported_network_id,
       count(*) AS view_count
FROM live WHERE live_kind = 'value'
GROUP BY msg_key, date_trunc('minute', record_ts)
HAVING count(DISTINCT live_network) >= 2"""
