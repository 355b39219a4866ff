"""Report jobs equal their DuckDB reference queries on real tables."""

from __future__ import annotations

import pytest

from storelens.plans import reference_sql as ref
from storelens.plans import reports as jobs
from tests.conftest import assert_same_rows

CASES = [
    ("star_join", ref.STAR_JOIN_SQL),
    ("join_product", ref.JOIN_PRODUCT_SQL),
    ("enrich_sales", ref.ENRICH_SALES_SQL),
    ("monthly_quantity", ref.MONTHLY_QUANTITY_SQL),
    ("monthly_quantity_change", ref.MONTHLY_QUANTITY_CHANGE_SQL),
    ("daily_revenue", ref.DAILY_REVENUE_SQL),
    ("daily_revenue_change", ref.DAILY_REVENUE_CHANGE_SQL),
    ("category_avg_revenue", ref.CATEGORY_AVG_REVENUE_SQL),
    ("month_location_revenue", ref.MONTH_LOCATION_REVENUE_SQL),
    ("state_avg_revenue", ref.STATE_AVG_REVENUE_SQL),
    ("state_revenue_range", ref.STATE_REVENUE_RANGE_SQL),
    ("period_max_revenue", ref.PERIOD_MAX_REVENUE_SQL),
    ("sort_categories", ref.SORT_CATEGORIES_SQL),
    ("report_top_categories", ref.REPORT_TOP_CATEGORIES_SQL),
    ("filter_domains", ref.FILTER_DOMAINS_SQL),
    ("report_quantity_change", ref.REPORT_QUANTITY_CHANGE_SQL),
    ("report_revenue_trend", ref.REPORT_REVENUE_TREND_SQL),
    ("period_row_count", ref.PERIOD_ROW_COUNT_SQL),
    ("sort_months", ref.SORT_MONTHS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference(spark, sf001, name, sql):
    n = assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)
    assert n > 0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)
