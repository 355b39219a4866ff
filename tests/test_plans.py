"""Physical plans: broadcast dimension joins, pushed filters, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from storelens.plans import models, quality, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_star_join_broadcasts_both_dimensions(spark, sf0001):
    plan = plan_text(reports.star_join(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)) == 2
    assert "SortMergeJoin" not in plan


def test_period_reports_push_their_time_range_to_the_scan(spark, sf0001):
    top = plan_text(reports.report_top_categories(spark, sf0001))
    assert "GreaterThanOrEqual(timestamp,2024-03-01 00:00:00)" in top
    assert "LessThan(timestamp,2024-04-01 00:00:00)" in top
    flagship = plan_text(reports.report_quantity_change(spark, sf0001))
    assert "LessThan(timestamp,2024-04-01 00:00:00)" in flagship
    assert "GreaterThanOrEqual(timestamp" not in flagship


def test_reports_read_only_the_columns_they_use(spark, sf0001):
    plan = plan_text(reports.state_avg_revenue(spark, sf0001))
    assert "ReadSchema: struct<store_id:string,location:string>\n" in plan
    assert "ReadSchema: struct<product_id:string>\n" in plan


def test_the_flagship_reads_sales_once(spark, sf0001):
    plan = plan_text(reports.report_top_categories(spark, sf0001))
    assert plan.count("txns.parquet]") == 1


JOBS = [
    reports.report_quantity_change, reports.report_revenue_trend, reports.report_top_categories,
    reports.state_revenue_range, reports.filter_domains, reports.daily_revenue_change,
    quality.quarantine_bad_lines, quality.decode_transactions, quality.encode_inventories,
    quality.sales_stock_reconciliation, quality.orphan_facts, models.scan_ndjson_typed,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    plan = plan_text(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_lag_windows_partition_by_location(spark, sf0001):
    plan = plan_text(reports.monthly_quantity_change(spark, sf0001))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(location" in plan
