"""Laws of the rollup and of amplification on generated fact rows."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions.schemas import FACT_SCHEMA
from shoplake.operators import metrics
from shoplake.operators.amplify import amplify
from shoplake.operators.rollup import build_rollup

DAYS = [dt.date(2026, 9, 1), dt.date(2026, 9, 2), dt.date(2026, 9, 3)]
LOADED = dt.datetime(2026, 9, 4, tzinfo=dt.timezone.utc)

fact = st.tuples(
    st.integers(0, 5000),
    st.integers(1, 40),
    st.sampled_from(["books", "home", " Home ", "sport"]),
    st.integers(0, 500000),
    st.sampled_from(["view", "view", "add_to_cart", "purchase", "refund", "View"]),
    st.integers(0, 86399),
    st.sampled_from(DAYS),
    st.integers(0, 2),
)


def facts_frame(spark, rows):
    data = []
    for eid, user, cat, cents, etype, sec, day, batch in rows:
        ts = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc) + dt.timedelta(seconds=sec)
        data.append((f"id{eid}", user, 1, cat, Decimal(cents) / 100, etype, ts, day, LOADED))
    df = spark.createDataFrame(data, FACT_SCHEMA)
    return df, [b for *_, b in rows]


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(fact, min_size=1, max_size=40))
def test_any_split_gives_the_same_metrics(spark, rows):
    df, batches = facts_frame(spark, rows)
    tagged = df.withColumn("_b", F.pmod(F.xxhash64("event_id", "event_ts"), F.lit(3)))
    whole = build_rollup(df)
    split = None
    for b in range(3):
        part = build_rollup(tagged.where(F.col("_b") == b).drop("_b"))
        split = part if split is None else split.unionByName(part)
    for report in (metrics.daily_summary, metrics.category_revenue, metrics.daily_buyers, metrics.active_users_range):
        assert rows_of(report(split)) == rows_of(report(whole))


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(st.lists(fact, min_size=1, max_size=40), st.integers(2, 6))
def test_amplifying_scales_counts_and_keeps_ratios(spark, rows, m):
    df, _ = facts_frame(spark, rows)
    base = rows_of(metrics.daily_summary(build_rollup(df)))
    amp = amplify(df, m, user_step=100000)
    assert amp.count() == m * len(rows)
    got = rows_of(metrics.daily_summary(build_rollup(amp)))
    assert len(got) == len(base)
    for a, b in zip(got, base):
        assert a[0] == b[0]
        assert a[1] == m * b[1]
        assert a[2:5] == tuple(m * x for x in b[2:5])
        assert a[5] == m * b[5]
        assert a[6:] == b[6:]


def test_distinct_users_beyond_the_exact_range_stay_within_two_percent(spark):
    n = 300000
    ids = spark.range(n, numPartitions=8)
    facts = ids.select(
        F.lit("e").alias("event_id"), (F.col("id") * 7919 + 13).alias("user_id"), F.lit(1).cast("long").alias("product_id"),
        F.element_at(F.array(F.lit("books"), F.lit("home"), F.lit("sport")), (F.col("id") % 3 + 1).cast("int")).alias("category"),
        F.lit(1).cast("decimal(10,2)").alias("price"), F.lit("view").alias("event_type"),
        F.lit(dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)).alias("event_ts"),
        F.lit(dt.date(2026, 9, 1)).alias("event_date"), F.lit(LOADED).alias("loaded_at"),
    )
    dau = metrics.daily_active_users(build_rollup(facts)).first().dau
    assert abs(dau - n) / n < 0.02
