"""Reports whose rows are worked out by hand, on a few events made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.functions.schemas import MESSAGE_SCHEMA
from shoplake.operators import metrics, quality
from shoplake.operators.rollup import build_rollup
from shoplake.plans.loads import outcome_frame, reload_stale_days
from shoplake.sources.warehouse import write_facts
from tests.fixtures import day, golden_facts, lake_rows

D5, D6, D7, D8 = (day(f"2026-10-0{i}") for i in (5, 6, 7, 8))


@pytest.fixture()
def rollup(spark):
    return build_rollup(golden_facts(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def records(spark, *messages):
    """Topic records from (payload, arrival time) pairs, offsets 0, 1, 2, ..."""
    data = [(None, payload if payload is None else bytearray(payload.encode()), "shop_events", 0, i, dt.datetime.fromisoformat(at), 0)
            for i, (payload, at) in enumerate(messages)]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def event(ts):
    return f'{{"event_id":"a","event_ts":"{ts}"}}'


def test_late_arrivals_count_from_midnight_on(spark):
    topic = records(spark, (event("2026-10-05T10:00:00"), "2026-10-05T23:59:59"), (event("2026-10-05T23:00:00"), "2026-10-06T00:00:00"),
                    (event("2026-10-05T00:00:00"), "2026-10-09T00:00:00"), (event("2026-10-06T01:00:00"), "2026-10-06T01:00:05"), ("oops", "2026-10-06T02:00:00"))
    got = quality.late_arrivals(topic).orderBy("event_date")
    assert [r[:4] for r in rows(got)] == [(D5, 3, 2, 1), (D6, 1, 0, 0)]


def test_ingest_reconciliation_counts_dropped_records(spark):
    topic = records(spark, (event("2026-10-05T10:00:00"), "2026-10-05T10:00:00"), (None, "2026-10-05T10:00:00"), ("[]", "2026-10-05T10:00:00"))
    assert rows(quality.ingest_reconciliation(topic))[0][:4] == (0, 3, 1, 2)


def stale_lake_and_facts(spark):
    """Day 5 is current, day 6 lacks a late event, day 7 was never loaded and day 8 has no lake rows."""
    facts = golden_facts(spark)
    facts = facts.where(F.col("event_date") != D7).unionByName(facts.where(F.col("event_date") == D7).withColumn("event_date", F.lit(D8)))
    late = lake_rows(spark, [("late", 2, 20, "home", 10.0, "view", "2026-10-06T00:00:00")], partition=1)
    return lake_rows(spark).unionByName(late), facts


def test_stale_days_and_an_orphan_day(spark):
    assert rows(quality.stale_fact_days(*stale_lake_and_facts(spark), multiplier=1).orderBy("event_date")) == [
        (D5, 7, 7, 7, "current"), (D6, 2, 1, 2, "stale"), (D7, 1, 0, 1, "missing"), (D8, 0, 1, 0, "orphan")]


def test_only_stale_days_are_reloaded(spark, workdir):
    lake, facts = stale_lake_and_facts(spark)
    write_facts(facts, f"{workdir}/facts")
    outcome = reload_stale_days(lake, facts, f"{workdir}/facts", f"{workdir}/rollup", multiplier=1)
    assert [r[:5] for r in rows(outcome_frame(spark, outcome))] == [(D6, "loaded", 2, 2, 2), (D7, "loaded", 1, 1, 1)]


def test_copies_share_users_when_ids_span_the_step(spark):
    # On day 5 users 1, 2 and 3 stay apart; users 1000 and 2000 lie one step apart.
    lake = lake_rows(spark).where(F.col("event_date") == D5).unionByName(
        lake_rows(spark, [(x, u, 1, "home", 1.0, "view", "2026-10-06T08:00:00") for x, u in (("p", 1000), ("q", 2000))]))
    assert rows(quality.amplify_user_overlap(lake, 10, 1000).orderBy("event_date")) == [(D5, 3, 30, 30, 0, True), (D6, 2, 11, 20, 9, False)]


def test_load_readiness_names_what_is_wrong(spark):
    lake = lake_rows(spark, [("a", None, 1, "home", 1.0, "view", "2026-10-05T00:00:00"), ("b", 1, None, None, None, None, "2026-10-05T00:00:00"),
                             ("c", 1, 1, "home", 99999999.995, "View", "2026-10-05T00:00:00"), ("d", -1, -1, "home", -1.0, "refund", "2026-10-06T00:00:00"), ("e", 1, 1, "home", -1.0, "refund", "2026-10-07T00:00:00")])
    assert rows(quality.load_readiness(lake).orderBy("event_date")) == [
        (D5, 3, 1, 1, 1, 1, 1, 0, 0, 1, 1, False), (D6, 1, 0, 0, 0, 0, 0, 0, 1, 0, 1, False), (D7, 1, 0, 0, 0, 0, 0, 0, 0, 0, 1, True)]


def test_days_with_and_without_events(spark):
    assert rows(quality.day_availability(lake_rows(spark), D7, D8)) == [(D7, 1, True), (D8, 0, False)]


def test_category_funnel(rollup):
    assert rows(metrics.category_funnel(rollup)) == [
        (D5, "books", 2, 1, 2, 50.0, 200.0), (D5, "sport", 1, 0, 1, 0.0, None), (D6, "home", 0, 1, 0, None, 0.0), (D7, "home", 1, 0, 0, 0.0, None)]


def test_category_daily_users(rollup):
    assert sorted(rows(metrics.category_daily_users(rollup)), key=lambda r: r[:2]) == [
        (D5, "books", 2, 3, 66.7), (D5, "sport", 2, 3, 66.7), (D6, "home", 1, 1, 100.0), (D7, "home", 1, 1, 100.0)]


def test_categories_with_equal_revenue(spark):
    tie = build_rollup(golden_facts(spark, [(x, u, 1, c, 5.0, "purchase", "2026-10-05T00:00:00") for x, u, c in (("a", 1, "toys"), ("b", 2, "art"), ("c", 1, "zoo"))]
                                    + [("d", 1, 1, "zoo", 1.0, "purchase", "2026-10-06T00:00:00")]))
    got = {r.category: tuple(r) for r in metrics.category_period_revenue(tie).collect()}
    assert [c for c in got][0] == "zoo" and Decimal("6.00") in got["zoo"] and Decimal("5.00") in got["art"]
    assert [c for c in got][1:] == ["art", "toys"]
