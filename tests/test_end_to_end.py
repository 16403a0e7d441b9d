"""Generated traffic through ingest, day loads and metrics; repair after a failed load."""

import datetime as dt

import pytest

import shoplake.plans.loads as loads
from shoplake.operators import metrics, quality
from shoplake.sources.warehouse import read_facts, read_rollup
from tests.fixtures import lake_rows

AS_OF = dt.datetime(2026, 10, 6, tzinfo=dt.timezone.utc)


def test_rerun_repairs_a_load_that_failed_between_writes(spark, workdir, monkeypatch):
    lake = lake_rows(spark)
    facts, rollup = f"{workdir}/facts", f"{workdir}/rollup"
    loads.load_day(lake, facts, rollup, "2026-10-06", 10)
    real_write = loads.write_rollup

    def failing_write(*args, **kwargs):
        raise OSError("storage unavailable")

    monkeypatch.setattr(loads, "write_rollup", failing_write)
    with pytest.raises(OSError):
        loads.load_day(lake, facts, rollup, "2026-10-05", 10)
    broken = quality.reconcile(read_facts(spark, facts), read_rollup(spark, rollup), how="full").collect()
    assert [(r.event_date.isoformat(), r.ok) for r in broken] == [("2026-10-05", False), ("2026-10-06", True)]

    monkeypatch.setattr(loads, "write_rollup", real_write)
    check = loads.load_day(lake, facts, rollup, "2026-10-05", 10)
    assert check.ok
    fixed = quality.reconcile(read_facts(spark, facts), read_rollup(spark, rollup), how="full").collect()
    assert all(r.ok for r in fixed) and len(fixed) == 2
