"""Analytics, data-quality and live-enrichment queries agree with DuckDB statements."""

import pytest

from tests.oracle import assert_same_rows, duck_connection, run_duck
from viewtally import jobs
from viewtally.operators import analytics_sql as Q
from viewtally.operators import report_sql, store_sql, targets_sql

CASES = [
    ("campaign_hourly_summary", Q.CAMPAIGN_HOURLY_SUMMARY_SQL),
    ("network_minute_totals", Q.NETWORK_MINUTE_TOTALS_SQL),
    ("network_daily_summary", Q.NETWORK_DAILY_SUMMARY_SQL),
    ("late_data_by_minute", Q.LATE_DATA_BY_MINUTE_SQL),
    ("partition_clock_lag", Q.PARTITION_CLOCK_LAG_SQL),
    ("duration_histogram", Q.DURATION_HISTOGRAM_SQL),
    ("negative_duration_views", Q.NEGATIVE_DURATION_VIEWS_SQL),
    ("top_banners_per_campaign", Q.TOP_BANNERS_PER_CAMPAIGN_SQL),
    ("top_campaigns_per_network_hour", Q.TOP_CAMPAIGNS_PER_NETWORK_HOUR_SQL),
    ("unmatched_view_keys", Q.UNMATCHED_VIEW_KEYS_SQL),
    ("key_payload_mismatch", Q.KEY_PAYLOAD_MISMATCH_SQL),
    ("repeated_view_ids", Q.REPEATED_VIEW_IDS_SQL),
    ("redelivered_messages", Q.REDELIVERED_MESSAGES_SQL),
    ("reject_reason_counts", Q.REJECT_REASON_COUNTS_SQL),
    ("named_campaign_report", Q.NAMED_CAMPAIGN_REPORT_SQL),
    ("report_minute_label_mismatch", Q.REPORT_MINUTE_LABEL_MISMATCH_SQL),
    ("report_totals_check", Q.REPORT_TOTALS_CHECK_SQL),
    ("stored_report_projection", Q.STORED_REPORT_PROJECTION_SQL),
    ("report_group_keys", Q.REPORT_GROUP_KEYS_SQL),
    ("report_table_upsert", Q.REPORT_TABLE_UPSERT_SQL),
    ("enrich_live_campaigns", Q.ENRICH_LIVE_CAMPAIGNS_SQL),
    ("enrichment_drift", Q.ENRICHMENT_DRIFT_SQL),
    ("views_report_stream", Q.VIEWS_REPORT_STREAM_SQL),
    ("report_persist_latest", Q.STORED_LIVE_REPORT_SQL),
    ("app_backfill_run", Q.STORED_LIVE_REPORT_SQL),
    ("late_view_side_stream", Q.LATE_VIEW_SIDE_STREAM_SQL),
    ("network_minute_stream", Q.NETWORK_MINUTE_STREAM_SQL),
    ("campaign_delivery_report", targets_sql.CAMPAIGN_DELIVERY_REPORT_SQL),
    ("peak_concurrent_views", targets_sql.PEAK_CONCURRENT_VIEWS_SQL),
    ("view_enrich_job", report_sql.VIEW_ENRICH_SQL),
    ("network_hour_billing", store_sql.NETWORK_HOUR_BILLING_SQL),
    ("report_late_true_up", store_sql.REPORT_LATE_TRUE_UP_SQL),
    ("report_custom_window", Q.REPORT_CUSTOM_WINDOW_SQL),
    ("campaign_minute_spikes", Q.CAMPAIGN_MINUTE_SPIKES_SQL),
    ("campaign_network_history", Q.CAMPAIGN_NETWORK_HISTORY_SQL),
    ("mixed_network_windows", Q.MIXED_NETWORK_WINDOWS_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    got = getattr(jobs, job)(spark, folder)
    assert_same_rows(got, run_duck(duck_connection(folder), sql))
