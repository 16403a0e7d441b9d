"""Metrics on the hand-checkable fixture, and the rollup's merge laws."""

from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.operators import metrics, quality
from shoplake.operators.rollup import build_rollup, compact_rollup, rollup_counts
from tests.fixtures import GOLDEN, day, golden_facts, lake_rows


def test_daily_summary(spark):
    rows = metrics.daily_summary(build_rollup(golden_facts(spark))).collect()
    got = [tuple(r) for r in rows]
    assert got == [
        (day("2026-10-05"), 3, 3, 1, 3, Decimal("5200.25"), 33.3, 300.0, 1733.42),
        (day("2026-10-06"), 1, 0, 1, 0, Decimal("0.00"), None, 0.0, None),
        (day("2026-10-07"), 1, 1, 0, 0, Decimal("0.00"), 0.0, None, None),
    ]


def test_category_revenue_order_and_tie_to_even(spark):
    rows = metrics.category_revenue(build_rollup(golden_facts(spark))).collect()
    assert [tuple(r) for r in rows] == [
        (day("2026-10-05"), "sport", Decimal("5000.00"), 1, 1, 5000.0),
        (day("2026-10-05"), "books", Decimal("200.25"), 2, 1, 100.12),
        (day("2026-10-06"), "home", Decimal("0.00"), 0, 0, None),
        (day("2026-10-07"), "home", Decimal("0.00"), 0, 0, None),
    ]


def test_event_type_mix(spark):
    rows = quality.event_type_mix(lake_rows(spark)).collect()
    assert [tuple(r) for r in rows] == [("view", 4, 44.4), ("purchase", 3, 33.3), ("add_to_cart", 2, 22.2)]


def test_dau_counts_a_user_once_across_categories(spark):
    rollup = build_rollup(golden_facts(spark))
    per_category = rollup_counts(rollup).where(F.col("event_date") == day("2026-10-05"))
    assert sum(r.users for r in per_category.collect()) == 4
    dau = metrics.daily_active_users(rollup).collect()
    assert dau[0].dau == 3


def test_unknown_type_counts_in_dau_but_not_in_counters(spark):
    # A refund by a new user on the 5th.
    rows = GOLDEN + [("e10", 4, 10, "books", 50.0, "refund", "2026-10-05T15:00:00")]
    facts = golden_facts(spark, rows)
    rollup = build_rollup(facts)
    assert metrics.daily_active_users(rollup).collect()[0].dau == 4
    rec = quality.reconcile(facts, rollup).collect()[0]
    assert (rec.raw_events, rec.agg_events, rec.ok) == (8, 7, False)


def test_repeated_rollup_batch_doubles_counters_not_users(spark):
    facts = golden_facts(spark)
    fifth = build_rollup(facts.where(F.col("event_date") == day("2026-10-05")))
    rollup = build_rollup(facts).unionByName(fifth)
    rec = quality.reconcile(facts, rollup).collect()[0]
    assert (rec.agg_events, rec.ok) == (14, False)
    assert metrics.daily_active_users(rollup).collect()[0].dau == 3


def test_reconcile_inner_drops_and_full_reports_a_missing_day(spark):
    facts = golden_facts(spark)
    rollup = build_rollup(facts).where(F.col("event_date") != day("2026-10-06"))
    assert len(quality.reconcile(facts, rollup, "inner").collect()) == 2
    full = quality.reconcile(facts, rollup, "full").collect()
    assert len(full) == 3
    assert [r.ok for r in full] == [True, False, True]
    assert full[1].agg_events == 0


def test_any_split_gives_same_metrics_before_and_after_compaction(spark):
    facts = golden_facts(spark)
    whole = build_rollup(facts)
    parts = [facts.where(F.col("event_id").isin(ids)) for ids in (["e01", "e05", "e09"], ["e02", "e03", "e08"], ["e04", "e06", "e07"])]
    partial = build_rollup(parts[0]).unionByName(build_rollup(parts[1])).unionByName(build_rollup(parts[2]))
    compacted = compact_rollup(partial)
    assert compacted.count() == whole.count()
    for reader in (metrics.daily_summary, metrics.daily_active_users, metrics.daily_funnel, metrics.category_revenue):
        want = [tuple(r) for r in reader(whole).collect()]
        assert [tuple(r) for r in reader(partial).collect()] == want
        assert [tuple(r) for r in reader(compacted).collect()] == want
        assert [tuple(r) for r in reader(compact_rollup(compacted)).collect()] == want


def test_one_day_summary_of_an_empty_day(spark):
    rollup = build_rollup(golden_facts(spark))
    row = metrics.one_day_summary(rollup, day("2026-10-09")).collect()
    assert [tuple(r) for r in row] == [(day("2026-10-09"), 0, 0, 0, 0, Decimal("0.00"), None, None, None)]


def test_duplicate_ids_count_ids_not_rows(spark):
    rows = GOLDEN + [GOLDEN[0], GOLDEN[0]]
    assert quality.duplicate_event_ids(lake_rows(spark, rows)).collect()[0][0] == 1


def test_active_users_range_merges_window_states(spark):
    rows = metrics.active_users_range(build_rollup(golden_facts(spark))).collect()
    assert [(r.event_date, r.active_7d, r.days_with_data) for r in rows] == [
        (day("2026-10-05"), 3, 1), (day("2026-10-06"), 3, 2), (day("2026-10-07"), 4, 3),
    ]
