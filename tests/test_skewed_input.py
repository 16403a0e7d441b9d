"""Hot keys (one user, one day, one empty event id, one repeated record) give exact results."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.functions.schemas import FACT_SCHEMA, LAKE_SCHEMA
from shoplake.operators import metrics, quality
from shoplake.operators.rollup import build_rollup

LOADED = dt.datetime(2026, 9, 30, tzinfo=dt.timezone.utc)
HOT_DAY = dt.date(2026, 9, 15)
TYPES = ["view", "view", "view", "add_to_cart", "purchase", "refund", "View"]


def skewed_rows(n=3000):
    # Made-up events: a third by user 7 on one day, a third with an empty event id.
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        day = HOT_DAY if hot or i % 5 == 0 else dt.date(2026, 9, 1 + i % 28)
        user = 7 if hot else 100000 + i % 400
        eid = "" if i % 3 == 1 else f"id{i % 2500}"
        ts = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc) + dt.timedelta(seconds=i * 7 % 86400)
        cat = ["books", "home", " home", "sport"][i % 4]
        rows.append((eid, user, 1 + i % 50, cat, Decimal(100 + i % 900) / 4, TYPES[i % len(TYPES)], ts, day, LOADED))
    return rows


def test_daily_summary_on_skewed_facts(spark):
    rows = skewed_rows()
    facts = spark.createDataFrame(rows, FACT_SCHEMA).repartition(6)
    got = {r.event_date: r for r in metrics.daily_summary(build_rollup(facts)).collect()}
    users, counts, revenue = defaultdict(set), defaultdict(Counter), defaultdict(Decimal)
    for eid, user, _, _, price, etype, _, day, _ in rows:
        users[day].add(user)
        counts[day][etype] += 1
        if etype == "purchase":
            revenue[day] += price
    assert set(got) == set(users)
    for day, r in got.items():
        assert r.dau == len(users[day])
        assert (r.views, r.carts, r.purchases) == (counts[day]["view"], counts[day]["add_to_cart"], counts[day]["purchase"])
        assert r.revenue == revenue[day]


def test_duplicate_audits_on_skewed_ids(spark):
    rows = skewed_rows()
    facts = spark.createDataFrame(rows, FACT_SCHEMA).repartition(6)
    got = {r.event_date: (r.duplicated_events, r.extra_rows) for r in quality.fact_duplicate_ids(facts).collect()}
    per_day = defaultdict(Counter)
    for eid, *_, day, _ in [(r[0], r[7], r[8]) for r in rows]:
        per_day[day][eid] += 1
    for day, ids in per_day.items():
        assert got[day] == (sum(1 for c in ids.values() if c > 1), sum(ids.values()) - len(ids))
    overall = Counter(r[0] for r in rows)
    assert quality.duplicate_event_ids(facts).first()[0] == sum(1 for c in overall.values() if c > 1)


def test_replayed_record_audit_on_a_hot_record(spark):
    base = [("e", 7, 1, "books", 1.0, "view", dt.datetime(2026, 9, 15, tzinfo=dt.timezone.utc), 0, 5, HOT_DAY)]
    # One record replayed a thousand times, next to ordinary records.
    rows = base * 1000 + [(f"x{i}", i, 1, "books", 1.0, "view", dt.datetime(2026, 9, 15, tzinfo=dt.timezone.utc),
                           1, i, HOT_DAY) for i in range(500)]
    lake = spark.createDataFrame(rows, LAKE_SCHEMA).repartition(5)
    r = quality.replayed_offsets(lake).first()
    assert (r.rows, r.replayed_records, r.surplus_rows) == (1500, 1, 999)
    assert quality.event_count(lake.where(F.col("kafka_partition") == 0)).first()[0] == 1000
