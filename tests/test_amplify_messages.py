"""Amplification laws and the message encode/decode rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplake.operators import metrics
from shoplake.operators.amplify import amplify, shifted_within_day
from shoplake.operators.facts import to_facts
from shoplake.operators.messages import as_records, decode_messages, dropped_records, encode_events
from shoplake.operators.rollup import build_rollup
from tests.fixtures import GOLDEN, day, lake_rows

LOADED = dt.datetime(2026, 10, 8, tzinfo=dt.timezone.utc)


def test_amplify_tenfold(spark):
    lake = lake_rows(spark)
    out = amplify(lake, 10, 1000)
    rows = out.collect()
    assert len(rows) == 90
    assert len({r.event_id for r in rows}) == 90
    assert all(r.event_date == r.event_ts.date() for r in rows)
    summary = metrics.daily_summary(build_rollup(to_facts(out, LOADED))).collect()
    base = metrics.daily_summary(build_rollup(to_facts(lake, LOADED))).collect()
    fifth = summary[0]
    assert (fifth.dau, fifth.revenue) == (30, Decimal("52002.50"))
    for a, b in zip(summary, base):
        assert (a.views, a.carts, a.purchases) == (10 * b.views, 10 * b.carts, 10 * b.purchases)
        assert a.revenue == 10 * b.revenue
        assert (a.view_to_cart_pct, a.cart_to_purchase_pct, a.avg_check) == (
            b.view_to_cart_pct, b.cart_to_purchase_pct, b.avg_check)


@pytest.mark.parametrize("m", [1, 0, -3])
def test_amplify_by_one_or_less_returns_input(spark, m):
    out = amplify(lake_rows(spark), m, 1000)
    assert sorted(r.event_id for r in out.collect()) == [g[0] for g in GOLDEN]
    assert dict(out.dtypes)["user_id"] == "bigint"


def test_amplify_copies_of_repeated_rows_get_distinct_ids(spark):
    rows = GOLDEN + [GOLDEN[0], GOLDEN[0]]
    out = amplify(lake_rows(spark, rows).repartition(3), 5, 1000).where(F.col("event_id") != "e01")
    ids = [r.event_id for r in out.collect()]
    assert len(ids) == len(set(ids))


def test_shift_wraps_within_the_day(spark):
    ts = dt.datetime(2026, 10, 5, 23, 59, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, ts.date())], "event_ts timestamp, event_date date")
    got = df.select(shifted_within_day(F.col("event_ts"), F.col("event_date"), F.lit(649))).first()[0]
    assert got == dt.datetime(2026, 10, 5, 0, 10, 48)


def test_amplify_is_reproducible(spark):
    lake = lake_rows(spark)
    a = sorted(tuple(r) for r in amplify(lake, 4, 1000, seed=7).collect())
    b = sorted(tuple(r) for r in amplify(lake, 4, 1000, seed=7).collect())
    assert a == b


def test_round_trip_through_messages(spark):
    lake = lake_rows(spark).withColumn("event_ts", F.col("event_ts") + F.expr("INTERVAL 0.25 SECONDS"))
    back = decode_messages(as_records(encode_events(lake))).collect()
    want = {r.event_id: r for r in lake.collect()}
    assert sorted(r.kafka_offset for r in back) == list(range(len(GOLDEN)))
    for r in back:
        src = want[r.event_id]
        assert (r.user_id, r.product_id, r.category, r.price, r.event_type) == (
            src.user_id, src.product_id, src.category, src.price, src.event_type)
        assert r.event_ts == src.event_ts.replace(microsecond=0)
        assert r.event_date == r.event_ts.date()


def test_encoded_nulls_are_json_null(spark):
    df = spark.createDataFrame(
        [("x", None, 1, None, None, "view", dt.datetime(2026, 10, 5, 1, 2, 3))],
        "event_id string, user_id int, product_id int, category string, price double, event_type string, event_ts timestamp",
    )
    row = encode_events(df).first()
    assert row.key is None
    text = bytes(row.value).decode()
    assert '"user_id":null' in text and '"category":null' in text and '"event_ts":"2026-10-05T01:02:03"' in text


# Dirty payloads, made up for the test.
DIRTY = [
    ("not json", None),
    ('{"event_id": "a", "user_id": 5', None),
    ('[{"event_id": "b"}]', None),
    ("{}", None),
    ('{"event_id": null, "user_id": 1}', None),
    ('{"event_id": "c", "user_id": "abc"}', ("c", None, None, None)),
    ('{"event_id": "d", "user_id": "12"}', ("d", None, None, None)),
    ('{"event_id": "e", "user_id": 3000000000}', ("e", None, None, None)),
    ('{"event_id": "f", "price": "1.5"}', ("f", None, None, None)),
    ('{"event_id": 7}', ("7", None, None, None)),
    ('{"event_id": ""}', ("", None, None, None)),
    ('{"event_id": "g", "ua": "x", "ref": "y"}', ("g", None, None, None)),
    ('{"event_id": "h", "event_ts": "oops"}', ("h", None, None, None)),
    ('{"event_id": "i", "event_ts": "2026-10-05T01:30:00+03:00"}',
     ("i", None, dt.datetime(2026, 10, 4, 22, 30), day("2026-10-04"))),
    ('{"event_id": "j", "event_ts": "2026-10-05T01:30:00Z"}',
     ("j", None, dt.datetime(2026, 10, 5, 1, 30), day("2026-10-05"))),
    ('{"event_id": "k", "event_ts": "05/10/2026 01:30:00"}', ("k", None, None, None)),
    ('{"event_id": "l", "price": 1e9, "category": " Toys "}', ("l", 1e9, None, None)),
]


def test_dirty_messages(spark):
    values = [(None, v.encode(), "shop_events", 1, i, dt.datetime(2026, 10, 6), 0) for i, (v, _) in enumerate(DIRTY)]
    values.append((None, None, "shop_events", 1, len(DIRTY), dt.datetime(2026, 10, 6), 0))
    records = spark.createDataFrame(
        values, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"
    )
    kept = {r.kafka_offset: r for r in decode_messages(records).collect()}
    for i, (_, want) in enumerate(DIRTY):
        if want is None:
            assert i not in kept
        else:
            r = kept[i]
            assert (r.event_id, r.price, r.event_ts, r.event_date) == want
            assert r.user_id is None
    assert kept[16].category == " Toys "
    dropped = sorted(r.offset for r in dropped_records(records).collect())
    assert dropped == [i for i, (_, w) in enumerate(DIRTY) if w is None] + [len(DIRTY)]
