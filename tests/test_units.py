"""Small helpers: day validation, working folders, load reports."""

import datetime as dt
import os

import pytest

from shoplake.functions import session
from shoplake.plans.loads import LoadCheck, LoadOutcome, load_checks_frame, outcome_frame
from shoplake.sources.lake import parse_day


@pytest.mark.parametrize("text", ["2026-9-15", "2026-13-01", "2026-02-30", "15/09/2026", "", None, "2026-09-15 "])
def test_invalid_day_texts_are_rejected(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_valid_day_text():
    assert parse_day("2026-09-15") == dt.date(2026, 9, 15)


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, conf, context):
        self.conf = _Conf(conf)
        self.sparkContext = context


def test_shared_root_prefers_the_configured_folder():
    s = _Session({"spark.checkpoint.dir": "hdfs://nn/shared/"}, _Context("yarn"))
    assert session.shared_root(s) == "hdfs://nn/shared"


def test_shared_root_refuses_a_cluster_without_a_shared_folder():
    with pytest.raises(RuntimeError):
        session.shared_root(_Session({}, _Context("spark://cluster:7077")))


def test_shared_root_of_a_local_session_is_the_warehouse_folder():
    context = _Context("local[2]")
    assert session.shared_root(_Session({"spark.sql.warehouse.dir": "/shop/warehouse/"}, context)) == "/shop/warehouse"
    assert context.checkpoint is None


def test_run_folders_are_new_and_made_by_the_writers(spark):
    a, b = session.run_folder(spark, "job"), session.run_folder(spark, "job")
    assert a != b and not os.path.exists(a) and not os.path.exists(b)


def test_load_reports(spark):
    checks = [LoadCheck(dt.date(2026, 9, 2), 20, 20, 20), LoadCheck(dt.date(2026, 9, 3), 10, 10, 9)]
    outcome = LoadOutcome(checks, [dt.date(2026, 9, 1)], {dt.date(2026, 9, 4): "3 unloadable rows"},
                          dt.datetime(2026, 9, 5, tzinfo=dt.timezone.utc))
    rows = [tuple(r) for r in outcome_frame(spark, outcome).collect()]
    assert rows == [
        (dt.date(2026, 9, 1), "skipped", None, None, None, "no lake events"),
        (dt.date(2026, 9, 2), "loaded", 20, 20, 20, None),
        (dt.date(2026, 9, 3), "check_failed", 10, 10, 9, None),
        (dt.date(2026, 9, 4), "refused", None, None, None, "3 unloadable rows"),
    ]
    assert [r.ok for r in load_checks_frame(spark, checks).collect()] == [True, False]
