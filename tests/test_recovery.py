"""Recovery of set-aside events, new payload fields and common buyers. All events are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shoplake.functions.schemas import MESSAGE_SCHEMA
from shoplake.operators.behaviour import bought_together
from shoplake.plans import behaviour_reports as br
from shoplake.plans import recovery
from tests.conftest import data_dir, duck, same_rows
from tests.fixtures import lake_rows

EVENT = {"event_id": "x", "user_id": 5, "product_id": 9, "category": "books", "price": 2.5, "event_type": "purchase", "event_ts": "2026-10-05T10:00:00"}


def topic(spark, workdir, changes, first=0):
    """Records whose payloads are EVENT with some fields changed, as a table and as a stream."""
    sent = dt.datetime(2026, 10, 9)
    rows = [(None, json.dumps(EVENT | {"event_id": f"x{first + i}"} | change).encode(), "t", 0, first + i, sent, 0) for i, change in enumerate(changes)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/topic")
    return spark.read.parquet(f"{workdir}/topic"), spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{workdir}/topic")


def test_recovery_matches_sql(spark):
    listed = lambda rows: [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows]
    got = recovery.run_recover_quarantined(spark, data_dir("odd")).collect()
    same_rows(listed(got), listed(duck(data_dir("odd"), recovery.RECOVER_QUARANTINED_SQL)))


def test_products_with_common_buyers(spark):
    bought = [(1, 5), (1, 6), (1, 6), (2, 5), (2, 6), (2, 7), (3, 5), (4, 8)]
    events = [(f"e{i}", user, product, "books", 1.0, "purchase", "2026-10-05T10:00:00") for i, (user, product) in enumerate(bought)]
    events.append(("view", 3, 7, "books", 1.0, "view", "2026-10-05T10:00:00"))
    got = sorted(map(tuple, bought_together(lake_rows(spark, events)).collect()))
    assert got == [(5, 6, 2, 3, 2, 8 / 6), (5, 7, 1, 3, 1, 4 / 3), (6, 7, 1, 2, 1, 2.0)]
    undated = lake_rows(spark, events).withColumn("event_date", F.lit(None).cast("date"))
    assert sorted(map(tuple, bought_together(undated).collect())) == got
    same_rows(br.run_products_bought_together(spark, data_dir("odd")).collect(), duck(data_dir("odd"), br.PRODUCTS_BOUGHT_TOGETHER_SQL))
