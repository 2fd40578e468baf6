"""Monitoring jobs against the SQL stating their results at two scales."""

import os

import pytest

from tidemark.operators import monitor as m
from tidemark.plans import monitor_jobs as jobs

from .sqlcheck import assert_same

CASES = [
    (jobs.events_with_companies, m.EVENTS_WITH_COMPANIES_SQL),
    (jobs.freshness_by_category, m.FRESHNESS_BY_CATEGORY_SQL),
    (jobs.events_by_category, m.EVENTS_BY_CATEGORY_SQL),
    (jobs.top_companies, m.TOP_COMPANIES_SQL),
    (jobs.quality_by_location, m.QUALITY_BY_LOCATION_SQL),
    (jobs.recent_high_confidence, m.RECENT_HIGH_CONFIDENCE_SQL),
    (jobs.high_impact_events, m.HIGH_IMPACT_EVENTS_SQL),
    (jobs.events_by_company, m.EVENTS_BY_COMPANY_SQL),
    (jobs.top_confidence_events, m.TOP_CONFIDENCE_EVENTS_SQL),
    (jobs.top_categories, m.TOP_CATEGORIES_SQL),
    (jobs.latest_quality_summary, m.LATEST_QUALITY_SUMMARY_SQL),
    (jobs.quality_trends, m.QUALITY_TRENDS_SQL),
    (jobs.threshold_breaches, m.THRESHOLD_BREACHES_SQL),
    (jobs.improvement_roadmap, m.IMPROVEMENT_ROADMAP_SQL),
    (jobs.metric_alerts, m.METRIC_ALERTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), folder, sql)
