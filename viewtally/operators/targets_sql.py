"""DuckDB statements for booked targets, views that run at the same time and durations by banner."""

from viewtally.operators.report_sql import ENRICHED_CTES

CAMPAIGN_DELIVERY_REPORT_SQL = f"""WITH {ENRICHED_CTES},
hourly AS (SELECT msg_key, date_trunc('hour', record_ts) AS h, count(*) AS views FROM enriched GROUP BY ALL),
booked AS (
  SELECT campaign_id, max_by(view_target / CASE period WHEN 'day' THEN 24.0e0 ELSE 1.0e0 END, target_id) AS hourly_target
  FROM campaign_targets WHERE campaign_id IS NOT NULL AND view_target >= 1 AND period IN ('hour', 'day') GROUP BY campaign_id
),
hours AS (SELECT unnest(generate_series((SELECT min(h) FROM hourly), (SELECT max(h) FROM hourly), INTERVAL 1 HOUR)) AS h),
grid AS (
  SELECT b.campaign_id, b.hourly_target, t.h, coalesce(v.views, 0) AS views
  FROM booked b CROSS JOIN hours t LEFT JOIN hourly v ON v.msg_key = CAST(b.campaign_id AS VARCHAR) AND v.h = t.h
),
summed AS (
  SELECT campaign_id, h AS hour_start, views, hourly_target * row_number() OVER w AS booked_so_far,
         CAST(sum(views) OVER w AS BIGINT) AS delivered_so_far
  FROM grid WINDOW w AS (PARTITION BY campaign_id ORDER BY h)
)
SELECT *, delivered_so_far / booked_so_far AS delivery_rate FROM summed"""

# Every instant at which the number can rise is the start of a view, or of an hour.
PEAK_CONCURRENT_VIEWS_SQL = f"""WITH {ENRICHED_CTES},
v AS (SELECT network_id, start_ts, end_ts FROM enriched WHERE end_ts > start_ts),
hours AS (SELECT DISTINCT network_id, date_trunc('hour', start_ts) AS hour_start FROM v),
instants AS (
  SELECT network_id, hour_start, hour_start AS instant FROM hours
  UNION SELECT network_id, date_trunc('hour', start_ts), start_ts FROM v
),
counted AS (
  SELECT i.network_id, i.hour_start, i.instant, count(*) FILTER (v.start_ts IS NOT NULL) AS running
  FROM instants i LEFT JOIN v ON v.network_id = i.network_id AND v.start_ts <= i.instant AND v.end_ts > i.instant
  GROUP BY ALL
)
SELECT network_id, hour_start, max(running) AS peak_views, arg_min(instant, struct_pack(a := -running, b := instant)) AS peak_ts
FROM counted GROUP BY network_id, hour_start"""

# All pairs of a banner's views with those of the key's other banners, counted by duration.
BANNER_DURATION_COMPARISON_SQL = f"""WITH {ENRICHED_CTES},
counted AS (SELECT msg_key, banner_id, duration_s, count(*) AS n FROM measured GROUP BY ALL),
banners AS (SELECT msg_key, banner_id, CAST(sum(n) AS BIGINT) AS views FROM counted GROUP BY ALL),
pairs AS (
  SELECT a.msg_key, a.banner_id, sum(a.n * b.n) AS pairs,
         sum(a.n * b.n * CASE WHEN a.duration_s > b.duration_s THEN 1.0e0 WHEN a.duration_s = b.duration_s THEN 0.5e0 ELSE 0.0e0 END) AS won,
         sum(b.n) FILTER (a.duration_s = first_s) AS others
  FROM (SELECT *, min(duration_s) OVER (PARTITION BY msg_key, banner_id) AS first_s FROM counted) a
  JOIN counted b ON a.msg_key = b.msg_key AND a.banner_id <> b.banner_id
  GROUP BY ALL
)
SELECT v.msg_key, v.banner_id, v.views, p.won / p.pairs AS longer_share, sqrt((v.views + p.others + 1) / (12.0e0 * v.views * p.others)) AS std_error
FROM banners v LEFT JOIN pairs p USING (msg_key, banner_id)"""
