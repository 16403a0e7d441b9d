"""Merging, repairing and erasing in a lake that streams feed. All events are made up for the tests."""

import time

import pytest
from pyspark.sql import functions as F

from shoplake.functions.schemas import LAKE_COLUMNS
from shoplake.plans import erasure, loads
from shoplake.plans.quarantine_loads import StagedLoad, load_with_quarantine
from shoplake.sources.day_versions import Warehouse
from tests.conftest import data_dir, duck, same_rows
from tests.fixtures import GOLDEN, day, lake_rows


def rows(df):
    return sorted(map(tuple, df.select(*LAKE_COLUMNS).collect()))


def test_a_second_load_leaves_no_old_facts(spark, workdir):
    warehouse = Warehouse(spark, workdir)
    lake = lake_rows(spark)
    assert all(check.ok for check in load_with_quarantine(lake, warehouse)) and warehouse.read("facts").count() == 90
    # The day's only row loses its price, another event its id, a third its user.
    lost = lambda column, event: F.when(F.col("event_id") != event, F.col(column))
    changed = lake.withColumns({"price": lost("price", "e09"), "user_id": lost("user_id", "e07"), "event_id": lost("event_id", "e01")})
    load_with_quarantine(changed, warehouse)
    facts, rollup, set_aside = warehouse.read("facts", "rollup", "set_aside")
    assert {r.event_date: r["count"] for r in facts.groupBy("event_date").count().collect()} == {day("2026-10-05"): 60, day("2026-10-06"): 10}
    assert {r.event_date for r in rollup.collect()} == {day("2026-10-05"), day("2026-10-06")}
    assert facts.where("event_id IS NULL").count() == 1
    assert sorted((r.event_id, r.reasons) for r in set_aside.collect()) == [("e07", ["user_id"]), ("e09", ["price"])]
    assert len(warehouse.retired_loads()) == 1


def test_a_load_is_split_by_its_facts(spark, workdir, monkeypatch):
    monkeypatch.setattr(loads, "FACTS_PER_RANGE", 10)
    warehouse = Warehouse(spark, workdir)
    load_with_quarantine(lake_rows(spark), warehouse)
    busy = warehouse.read("facts").where(F.col("event_date") == day("2026-10-05"))
    assert busy.count() == 70 and busy.select(F.input_file_name()).distinct().count() >= 4


def test_readers_never_see_half_a_load(spark, workdir):
    warehouse = Warehouse(spark, workdir)
    load_with_quarantine(lake_rows(spark, GOLDEN[:3]), warehouse)
    counts = lambda: [table.count() for table in warehouse.read("facts", "rollup")]
    old = counts()
    load = StagedLoad(lake_rows(spark), warehouse)
    load.write_facts()
    assert counts() == old
    load.write_rollup()
    assert counts() == old
    load.publish()
    assert counts() == [90, 4]
    load_with_quarantine(lake_rows(spark, GOLDEN[7:8]), warehouse, [day("2026-10-06")])
    assert counts() == [90, 4]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_erasure_report_matches_sql(spark, tables):
    same_rows(erasure.run_erase_user(spark, data_dir(tables)).collect(), duck(data_dir(tables), erasure.ERASE_USER_SQL))
