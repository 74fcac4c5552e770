"""DuckDB statements for recovered and replayed views and for the account of all messages."""

from viewtally.operators.analytics_sql import LIVE_ENRICHED_CTES, LIVE_GRACED_CTES
from viewtally.operators.decode_sql import CAMPAIGN_CTES, VIEW_DECODE_CTES

EARLY_VIEW_RECOVERY_SQL = f"""WITH {LIVE_ENRICHED_CTES}
SELECT v.part_id, v.seq, v.msg_key, v.record_ts, v.view_id, v.start_ts, v.end_ts, v.banner_id, v.campaign_id,
       c.network_id, c.record_ts AS published_ts
FROM live v JOIN (SELECT DISTINCT ON (msg_key) * FROM campaign_changes WHERE kind = 'value' ORDER BY msg_key, seq, part_id) c USING (msg_key)
WHERE v.live_kind IS NULL"""

# Every message is read twice: as it stands, and with double quotes for single ones.
_READINGS = """(
  SELECT coalesce(msg_key, '') AS msg_key, value, record_ts, part_id, 2 * seq AS seq FROM view_log_messages
  UNION ALL SELECT coalesce(msg_key, ''), replace(value, '''', '"'), record_ts, part_id, 2 * seq + 1 FROM view_log_messages
)"""

LOST_VIEW_REPLAY_SQL = f"""WITH {VIEW_DECODE_CTES.replace("view_log_messages", _READINGS)},
{CAMPAIGN_CTES},
sent AS (SELECT DISTINCT part_id, seq, msg_key FROM view_log_messages),
readable AS (SELECT DISTINCT ON (part_id, seq // 2) * FROM decoded_views ORDER BY part_id, seq // 2, seq)
SELECT s.part_id, s.seq, s.msg_key, c.msg_key AS repaired_key, r.record_ts, r.view_id, r.start_ts, r.end_ts, r.banner_id, r.campaign_id, c.network_id
FROM readable r JOIN sent s ON s.part_id = r.part_id AND s.seq = r.seq // 2
JOIN campaign_table c ON c.msg_key = CAST(r.campaign_id AS VARCHAR)
WHERE NOT (r.seq % 2 = 0 AND s.msg_key IS NOT NULL AND s.msg_key IN (SELECT msg_key FROM campaign_table))"""

VIEW_DELIVERY_AUDIT_SQL = f"""WITH {LIVE_GRACED_CTES},
kinds AS (
  SELECT m.record_ts, CASE WHEN m.reason IS NOT NULL THEN 'rejected' WHEN l.live_kind IS DISTINCT FROM 'value' THEN 'no_campaign'
                           WHEN k.seq IS NULL THEN 'late' ELSE 'reported' END AS kind
  FROM classified_views m LEFT JOIN live l USING (part_id, seq) LEFT JOIN live_kept k USING (part_id, seq)
)
SELECT date_trunc('hour', record_ts) AS hour_start, count(*) AS delivered, count(*) FILTER (kind = 'rejected') AS rejected,
       count(*) FILTER (kind = 'no_campaign') AS no_campaign, count(*) FILTER (kind = 'late') AS late,
       count(*) FILTER (kind = 'reported') AS reported, 0 AS unaccounted
FROM kinds GROUP BY ALL"""
