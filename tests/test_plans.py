"""Physical plans of the flagship queries: broadcast dimension, no Python, pruned scans."""

import pytest

from viewtally import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_broadcasts_campaigns_and_stays_in_the_jvm(spark, sf0001):
    plan = plan_text(jobs.views_report(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for python in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python not in plan


def test_graced_report_has_no_python(spark, sf0001):
    plan = plan_text(jobs.views_report_exact(spark, sf0001))
    for python in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python not in plan


def test_hour_range_reaches_the_topic_scan(spark, sf0001):
    from viewtally.inputs import enriched_views
    from viewtally.plans.backfill import hour_range

    df = enriched_views(spark, sf0001, where=hour_range(1709503200))
    plan = plan_text(df)
    assert "GreaterThanOrEqual(record_ts" in plan and "LessThan(record_ts" in plan


@pytest.mark.parametrize("job", [jobs.repeated_view_ids, jobs.enriched_round_trip])
def test_copies_are_found_without_a_sort(spark, sf0001, job):
    """Campaign messages, which are few, may be sorted."""
    assert not [line for line in plan_text(job(spark, sf0001)).splitlines() if "SortAggregate" in line and "view_id" in line]
