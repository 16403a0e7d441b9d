"""Reports from stored states, content comparison and enquiries, against SQL and by hand. All events are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.operators.contents import compare_contents
from shoplake.operators.rollup import build_rollup
from shoplake.operators.sales_states import merge_value_states, product_states, purchase_value_spread, top_products, value_states
from shoplake.operators.span_states import active_users, all_spans, parts_of_span, read_span_states, store_span_states, stored_days
from shoplake.plans import state_reports as sr
from shoplake.sources.enquiries import files_for, look_up, write_enquiry_facts
from shoplake.sources.tables import read_fact_table
from tests.conftest import data_dir, duck, same_rows
from tests.fixtures import day, golden_facts

REPORTS = {
    "active_users_any_span": (sr.run_active_users_any_span, sr.ACTIVE_USERS_ANY_SPAN_SQL),
    "purchase_value_spread": (sr.run_purchase_value_spread, sr.PURCHASE_VALUE_SPREAD_SQL),
    "top_products": (sr.run_top_products, sr.TOP_PRODUCTS_SQL),
    "fact_lookup": (sr.run_fact_lookup, sr.FACT_LOOKUP_SQL),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name):
    run, sql = REPORTS[name]
    same_rows(run(spark, data_dir("sf0.01")).collect(), duck(data_dir("sf0.01"), sql))


def test_a_span_is_made_up_of_few_stored_ones(spark):
    first = dt.date(2024, 1, 1)
    spans = [(first + dt.timedelta(a), first + dt.timedelta(b)) for a, b in ((0, 0), (1, 6), (3, 700), (17, 9000), (5, 4))]
    parts = parts_of_span(spark.createDataFrame(spans, "first_date date, last_date date")).collect()
    for a, b in spans:
        own = [(r.level, r.span) for r in parts if (r.first_date, r.last_date) == (a, b)]
        numbers = [n for level, span in own for n in range(span << level, (span + 1) << level)]
        epoch = dt.date(1970, 1, 1)
        assert sorted(numbers) == list(range((a - epoch).days, (b - epoch).days + 1)) and len(own) <= 26


def test_reloaded_days_renew_the_spans_that_cover_them(spark, workdir):
    facts, path = golden_facts(spark), f"{workdir}/spans"
    store_span_states(build_rollup(facts), path)

    def found():
        states = read_span_states(spark, path)
        return [tuple(r)[2:] for r in active_users(states, all_spans(stored_days(states))).orderBy("first_date", "last_date").collect()]

    assert found() == [(3, 1), (3, 2), (4, 3), (1, 1), (2, 2), (1, 1)]
    # The 5th now has one user only, the 7th no data at all.
    changed = facts.where("event_date <> '2026-10-07' AND (event_date <> '2026-10-05' OR user_id = 3)")
    store_span_states(build_rollup(changed), path, [day("2026-10-05"), day("2026-10-07")])
    assert found() == [(1, 1), (2, 2), (1, 1)]


def sales(spark, n):
    """n purchases on two days with prices 0.01, 0.02, … in mixed order, and products of which few sell most."""
    rows = spark.range(n).select(
        F.concat(F.lit("e"), "id").alias("event_id"), F.lit("books").alias("category"), F.lit("purchase").alias("event_type"),
        ((F.col("id") * 7919 % n + 1) / 100).cast("decimal(10,2)").alias("price"),
        F.when(F.col("id") % 2 == 0, F.col("id") % 20).otherwise(F.col("id") % 50_000).alias("product_id"),
        F.expr("date'2026-10-05' + cast(id % 3 = 0 AS int)").alias("event_date"))
    return rows


def test_value_spread_stays_within_its_bound_after_merging(spark):
    n = 200_000
    facts = sales(spark, n)
    parts = [value_states(facts.where(F.pmod(F.xxhash64("event_id"), F.lit(7)) == part)) for part in range(7)]
    states = parts[0]
    for part in parts[1:]:
        states = states.unionByName(part)
    merged = merge_value_states(states, ["event_date", "category"])
    for rollup in (states, merged):
        whole = [r for r in purchase_value_spread(rollup).collect() if r.event_date is None]
        assert len(whole) == 1 and whole[0].purchases == n
        assert abs(int(whole[0].median_price * 100) - n / 2) <= n / 100 and abs(int(whole[0].p90_price * 100) - 0.9 * n) <= n / 100


def test_best_sellers_stay_within_their_bound(spark):
    n = 200_000
    facts = sales(spark, n)
    states = product_states(facts.where("price * 100 % 4 < 2")).unionByName(
        product_states(facts.where("price * 100 % 4 >= 2")))
    exact = {r.product_id: r["count"] for r in facts.groupBy("product_id").count().collect()}
    found = [r for r in top_products(states).collect() if r.event_date is None]
    assert [r["rank"] for r in found] == list(range(1, 11)) and all(abs(r.purchases - exact[r.product_id]) <= n / 1000 for r in found)
    assert min(exact[r.product_id] for r in found) >= sorted(exact.values())[-10] - n / 500


def test_only_differing_hours_are_reported(spark):
    facts = golden_facts(spark)
    later = facts.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))
    assert compare_contents(facts, later).count() == 0
    copy = later.where("event_id <> 'e08'").withColumn("price", F.when(F.col("event_id") == "e02", Decimal("1.00")).otherwise(F.col("price")))
    copy = copy.unionByName(copy.where("event_id IN ('e09', 'e02')"))
    want = [(day("2026-10-05"), 9, 1, 2, 1, 2), (day("2026-10-06"), 0, 1, 0, 1, 0), (day("2026-10-07"), 8, 1, 2, 0, 1)]
    assert list(map(tuple, compare_contents(facts, copy).collect())) == want
    assert [(*r[:2], r[3], r[2], r[5], r[4]) for r in compare_contents(copy, facts).collect()] == want


def test_an_enquiry_opens_few_files(spark, workdir):
    facts = read_fact_table(spark, data_dir("sf0.1"))
    write_enquiry_facts(facts, workdir, files=64)
    by_user = facts.repartitionByRange(64, "user_id").groupBy(F.spark_partition_id()).agg(F.min("product_id").alias("a"), F.max("product_id").alias("b"))
    user, product = 4321, 777
    assert by_user.where(F.lit(product).between(F.col("a"), F.col("b"))).count() > 48  # sorted by user, nearly all files may hold a product
    for column, value in (("user_id", user), ("product_id", product)):
        assert len(files_for(spark, workdir, column, value)) <= 24
        same_rows(look_up(spark, workdir, column, value).collect(), facts.where(F.col(column) == value).collect())
    assert look_up(spark, workdir, "user_id", -5).count() == 0
