"""Day loads, reruns and backfills against the lake's expected counts."""

import pytest

from shoplake.plans import load_reports as ld
from tests.conftest import data_dir, duck, same_rows

CASES = [
    (ld.run_load_day_check, ld.LOAD_DAY_CHECK_SQL),
    (ld.run_load_day_rerun, ld.LOAD_DAY_RERUN_SQL),
    (ld.run_backfill, ld.BACKFILL_SQL),
    (ld.run_reload_recent_days, ld.RELOAD_RECENT_DAYS_SQL),
    (ld.run_reload_stale_days, ld.RELOAD_STALE_DAYS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_report_matches_sql(spark, run, sql):
    folder = data_dir("sf0.001")
    same_rows(run(spark, folder).collect(), duck(folder, sql))


def test_backfill_on_odd_rows(spark):
    folder = data_dir("odd")
    same_rows(ld.run_backfill(spark, folder).collect(), duck(folder, ld.BACKFILL_SQL))


def test_load_day_rows(spark):
    folder = data_dir("sf0.001")
    rows = ld.run_load_day(spark, folder).collect()
    lake = duck(folder, "SELECT count(*), count(*) FILTER (WHERE event_type='purchase') FROM lake_events WHERE event_date = DATE '2026-09-15'")[0]
    assert len(rows) == 10 * lake[0]
    copy_ids = [r.event_id for r in rows]
    assert len({r.loaded_at for r in rows}) == 1
    assert all(str(r.event_date) == "2026-09-15" for r in rows)
    assert all(r.event_ts.microsecond == 0 for r in rows)
    assert len(set(copy_ids)) >= 9 * lake[0]
