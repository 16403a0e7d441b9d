"""Behaviour reports and quarantine loads against SQL, and on events worked out by hand (made up for the tests)."""

import datetime as dt

import pytest

from shoplake.operators.behaviour import ordered_funnel, retention_cohorts, user_sessions
from shoplake.plans import behaviour_reports as br
from shoplake.plans import quarantine_loads as ql
from tests.conftest import data_dir, duck, same_rows
from tests.fixtures import lake_rows

REPORTS = {
    "user_sessions": (br.run_user_sessions, br.USER_SESSIONS_SQL),
    "retention_cohorts": (br.run_retention_cohorts, br.RETENTION_COHORTS_SQL),
    "ordered_funnel": (br.run_ordered_funnel, br.ORDERED_FUNNEL_SQL),
    "load_with_quarantine": (ql.run_load_with_quarantine, ql.LOAD_WITH_QUARANTINE_SQL),
    "lake_deduplicate": (ql.run_lake_deduplicate, ql.LAKE_DEDUPLICATE_SQL),
    "topic_to_metrics": (ql.run_topic_to_metrics, ql.TOPIC_TO_METRICS_SQL),
}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, tables):
    run, sql = REPORTS[name]
    listed = lambda rows: [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows]
    same_rows(listed(run(spark, data_dir(tables)).collect()), listed(duck(data_dir(tables), sql)))


VISITS = [
    ("a", 1, 5, "books", 1.0, "view", "2026-10-05T23:40:00"),
    ("b", 1, 5, "books", 1.0, "add_to_cart", "2026-10-06T00:10:00"),
    ("c", 1, 5, "books", 1.0, "refund", "2026-10-06T00:10:00"),
    ("d", 1, 5, "books", 1.0, "purchase", "2026-10-06T00:40:01"),
    ("e", 2, 5, "books", 1.0, "purchase", "2026-10-05T10:00:00"),
    ("f", 2, 5, "books", 1.0, "view", "2026-10-06T10:00:00"),
    ("g", 2, 6, "books", 1.0, "view", "2026-10-08T10:00:00"),
]


def moment(text):
    return dt.datetime.fromisoformat(text)


def test_a_pause_of_exactly_half_an_hour_keeps_a_visit_over_midnight(spark):
    got = sorted(map(tuple, user_sessions(lake_rows(spark, VISITS)).where("user_id = 1").collect()))
    assert got == [(1, moment("2026-10-05T23:40:00"), moment("2026-10-06T00:10:00"), 3, 1, 1, 0),
                   (1, moment("2026-10-06T00:40:01"), moment("2026-10-06T00:40:01"), 1, 0, 0, 1)]


def test_users_come_back(spark):
    day = dt.date(2026, 10, 5)
    assert list(map(tuple, retention_cohorts(lake_rows(spark, VISITS)).collect())) == [(day, 0, 2, 2, 100.0), (day, 1, 2, 2, 100.0), (day, 3, 2, 1, 50.0)]


def test_a_purchase_before_the_view_is_no_conversion(spark):
    got = list(map(tuple, ordered_funnel(lake_rows(spark, VISITS)).collect()))
    assert got == [(dt.date(2026, 10, 5), 1, 1, 1, 100.0, 100.0), (dt.date(2026, 10, 6), 1, 0, 0, 0.0, None), (dt.date(2026, 10, 8), 1, 0, 0, 0.0, None)]
