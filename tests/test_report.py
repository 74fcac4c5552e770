"""Enrichment, windows, durations and the report agree with DuckDB statements."""

import pytest

from tests.oracle import assert_same_rows, duck_connection, run_duck
from viewtally import jobs
from viewtally.operators import report_sql


@pytest.mark.parametrize("tables", ["odd", "sf001"])
@pytest.mark.parametrize(
    "job,sql",
    [
        ("view_enrich_job", report_sql.VIEW_ENRICH_SQL),
        ("view_durations", report_sql.VIEW_DURATIONS_SQL),
        ("view_windows", report_sql.VIEW_WINDOWS_SQL),
        ("views_report", report_sql.VIEWS_REPORT_SQL),
        ("views_report_exact", report_sql.GRACED_REPORT_SQL),
        ("late_views", report_sql.LATE_VIEWS_SQL),
        ("report_revisions", report_sql.REPORT_REVISIONS_SQL),
        ("report_by_start_time", report_sql.REPORT_BY_START_TIME_SQL),
    ],
)
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    got = getattr(jobs, job)(spark, folder)
    assert_same_rows(got, run_duck(duck_connection(folder), sql))
