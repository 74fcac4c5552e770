"""DuckDB statements of the enrichment and the views report.

They restate, independently of the Spark operators, which views are
enriched, how each is measured and windowed, which ones the per-partition
grace rule drops and what the report rows hold.  The test suite runs them
with DuckDB over the same tables and compares the results.
"""

from viewtally.operators.decode_sql import CAMPAIGN_CTES, VIEW_DECODE_CTES

# Enriched views with their one-minute record-time window, whole-second
# duration and partition clock (greatest record time of enriched views of the
# same partition up to and including the view's offset).
ENRICHED_CTES = f"""{VIEW_DECODE_CTES},
{CAMPAIGN_CTES},
enriched AS (
  SELECT v.*, c.network_id
  FROM decoded_views v JOIN campaign_table c ON v.msg_key = c.msg_key
),
measured AS (
  SELECT *,
    date_trunc('minute', record_ts) AS window_start,
    CAST(floor((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) AS BIGINT) AS duration_s,
    max(record_ts) OVER (PARTITION BY part_id ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock_ts
  FROM enriched
),
kept AS (
  SELECT * FROM measured WHERE clock_ts < window_start + INTERVAL 70 SECOND
)"""


def _report_select(source: str) -> str:
    return f"""SELECT msg_key, window_start,
       max_by(campaign_id, seq * 100 + part_id) AS campaign_id,
       max_by(network_id, seq * 100 + part_id) AS network_id,
       date_trunc('minute', min_by(start_ts, seq * 100 + part_id)) AS minute_ts,
       floor(CAST(sum(duration_s) AS DOUBLE) / count(*) * 100.0e0 + 0.5e0) / 100.0e0 AS avg_duration,
       count(*) AS view_count
FROM {source} GROUP BY msg_key, window_start"""


VIEW_ENRICH_SQL = f"""WITH {ENRICHED_CTES}
SELECT part_id, seq, msg_key, record_ts, view_id, start_ts, end_ts, banner_id, campaign_id, network_id
FROM enriched"""

VIEW_DURATIONS_SQL = f"""WITH {VIEW_DECODE_CTES}
SELECT part_id, seq, view_id,
       CAST(floor((epoch_us(end_ts) - epoch_us(start_ts)) / 1e6) AS BIGINT) AS duration_s
FROM decoded_views"""

VIEW_WINDOWS_SQL = f"""WITH {ENRICHED_CTES}
SELECT part_id, seq, msg_key, record_ts, window_start, window_start + INTERVAL 1 MINUTE AS window_end
FROM measured"""

VIEWS_REPORT_SQL = f"""WITH {ENRICHED_CTES}
{_report_select('measured')}"""

GRACED_REPORT_SQL = f"""WITH {ENRICHED_CTES}
{_report_select('kept')}"""

LATE_VIEWS_SQL = f"""WITH {ENRICHED_CTES}
SELECT part_id, seq, msg_key, record_ts, window_start, clock_ts,
       CAST(floor((epoch_us(clock_ts) - epoch_us(window_start) - 60000000) / 1000) AS BIGINT) AS late_ms
FROM measured WHERE clock_ts >= window_start + INTERVAL 70 SECOND"""

REPORT_REVISIONS_SQL = f"""WITH {ENRICHED_CTES},
running AS (
  SELECT *,
    count(*) OVER w AS view_count,
    sum(duration_s) OVER w AS total_s,
    first_value(start_ts) OVER w AS first_start
  FROM kept
  WINDOW w AS (PARTITION BY msg_key, window_start ORDER BY seq, part_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT part_id, seq, msg_key, window_start, campaign_id, network_id,
       date_trunc('minute', first_start) AS minute_ts,
       floor(CAST(total_s AS DOUBLE) / view_count * 100.0e0 + 0.5e0) / 100.0e0 AS avg_duration,
       view_count
FROM running"""

REPORT_BY_START_TIME_SQL = f"""WITH {ENRICHED_CTES},
by_start AS (
  SELECT * EXCLUDE (window_start), date_trunc('minute', start_ts) AS window_start FROM measured
)
{_report_select('by_start')}"""
