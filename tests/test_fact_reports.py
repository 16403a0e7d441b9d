"""Fact-table reports against exact SQL over the raw facts."""

import pytest

from shoplake.plans import fact_reports as fr
from tests.conftest import data_dir, duck, same_rows

CASES = [
    (fr.run_rollup_day_category, fr.ROLLUP_DAY_CATEGORY_SQL),
    (fr.run_daily_active_users, fr.DAILY_ACTIVE_USERS_SQL),
    (fr.run_daily_funnel, fr.DAILY_FUNNEL_SQL),
    (fr.run_daily_summary, fr.DAILY_SUMMARY_SQL),
    (fr.run_category_funnel, fr.CATEGORY_FUNNEL_SQL),
    (fr.run_one_day_summary, fr.ONE_DAY_SUMMARY_SQL),
    (fr.run_category_revenue, fr.CATEGORY_REVENUE_SQL),
    (fr.run_category_period_revenue, fr.CATEGORY_PERIOD_REVENUE_SQL),
    (fr.run_overall_funnel, fr.OVERALL_FUNNEL_SQL),
    (fr.run_active_users_range, fr.ACTIVE_USERS_RANGE_SQL),
    (fr.run_category_daily_users, fr.CATEGORY_DAILY_USERS_SQL),
    (fr.run_daily_buyers, fr.DAILY_BUYERS_SQL),
    (fr.run_dau_estimate_audit, fr.DAU_ESTIMATE_AUDIT_SQL),
    (fr.run_reconcile_daily, fr.RECONCILE_DAILY_SQL),
    (fr.run_fact_events_per_day, fr.FACT_EVENTS_PER_DAY_SQL),
    (fr.run_fact_duplicate_ids, fr.FACT_DUPLICATE_IDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, run, sql):
    folder = data_dir(scale)
    got = run(spark, folder).collect()
    same_rows(got, duck(folder, sql))
