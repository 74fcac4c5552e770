"""DuckDB statements for what the stored report gives."""

from viewtally.operators.analytics_sql import LIVE_GRACED_CTES

# A report row counts wholly for its own network.
NETWORK_HOUR_BILLING_SQL = f"""WITH {LIVE_GRACED_CTES}
SELECT g.network_id, date_trunc('hour', g.window_start) AS hour_start, count(*) AS views, CAST(sum(v.duration_s) AS BIGINT) AS total_duration_s,
       floor(CAST(sum(v.duration_s) AS DOUBLE) / count(*) * 100.0e0 + 0.5e0) / 100.0e0 AS avg_duration
FROM live_graced g JOIN live_kept v ON v.msg_key = g.msg_key AND v.window_start = g.window_start
GROUP BY g.network_id, date_trunc('hour', g.window_start)"""

REPORT_LATE_TRUE_UP_SQL = f"""WITH {LIVE_GRACED_CTES}
SELECT msg_key, window_start,
       max_by(campaign_id, seq * 100 + part_id) AS campaign_id,
       max_by(network_id, seq * 100 + part_id) AS network_id,
       date_trunc('minute', min_by(start_ts, seq * 100 + part_id)) AS minute_ts,
       floor(CAST(sum(duration_s) AS DOUBLE) / count(*) * 100.0e0 + 0.5e0) / 100.0e0 AS avg_duration,
       count(*) AS view_count,
       CAST(date_trunc('minute', min_by(start_ts, seq * 100 + part_id)) AS DATE) AS report_date,
       count(*) FILTER (clock_ts >= window_start + INTERVAL 70 SECOND) AS late_views
FROM live_measured GROUP BY msg_key, window_start"""
