"""Day loads, day replacement, rollup maintenance and stream restarts on the fixture."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplake.functions.schemas import MESSAGE_SCHEMA
from shoplake.operators import metrics
from shoplake.operators.messages import as_records, encode_events
from shoplake.operators.rollup import build_rollup
from shoplake.plans.loads import LoadCheckFailed, LoadRefused, backfill, load_day
from shoplake.plans.lake_jobs import rebuild_lake_from_topic
from shoplake.plans.warehouse_jobs import compact_rollup_table, rebuild_rollup
from shoplake.sources.lake import read_lake, read_lake_day, write_lake
from shoplake.sources.warehouse import read_facts, read_rollup, replace_days, write_facts, write_rollup
from shoplake.streaming.rollup_stream import append_partial_rollup, read_partial_rollup
from tests.fixtures import GOLDEN, day, golden_facts, lake_rows

T1 = dt.datetime(2026, 10, 8, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 10, 9, 1, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted(tuple(r) for r in df.drop("loaded_at").collect())


def test_load_twice_keeps_one_copy_and_other_days(spark, workdir):
    lake = lake_rows(spark)
    facts, rollup = f"{workdir}/facts", f"{workdir}/rollup"
    load_day(lake, facts, rollup, "2026-10-06", 10, 1000, loaded_at=T1)
    first = load_day(lake, facts, rollup, "2026-10-05", 10, 1000, loaded_at=T1)
    before = _rows(read_facts(spark, facts))
    again = load_day(lake, facts, rollup, "2026-10-05", 10, 1000, loaded_at=T2)
    assert first == again and again.ok and again.expected == 70
    assert _rows(read_facts(spark, facts)) == before
    stamps = {r.event_date: r.loaded_at for r in read_facts(spark, facts).select("event_date", "loaded_at").distinct().collect()}
    assert stamps[day("2026-10-06")] == T1.replace(tzinfo=None) and stamps[day("2026-10-05")] == T2.replace(tzinfo=None)
    summary = metrics.daily_summary(read_rollup(spark, rollup)).collect()
    assert [(r.event_date, r.views, r.carts) for r in summary] == [(day("2026-10-05"), 30, 10), (day("2026-10-06"), 0, 10)]


def test_invalid_and_empty_days(spark, workdir):
    lake = lake_rows(spark)
    with pytest.raises(ValueError):
        load_day(lake, f"{workdir}/f", f"{workdir}/r", "2026-10-5")
    with pytest.raises(LoadRefused):
        load_day(lake, f"{workdir}/f", f"{workdir}/r", "2026-10-08")
    assert not os.path.exists(f"{workdir}/f")
    out = backfill(lake, f"{workdir}/f", f"{workdir}/r", "2026-10-05", "2026-10-09")
    assert [c.event_date for c in out.loaded] == [day("2026-10-05"), day("2026-10-06"), day("2026-10-07")]
    assert out.skipped == [day("2026-10-08")]


def test_unloadable_day_is_refused_before_writing(spark, workdir):
    rows = GOLDEN + [("e10", None, 10, "books", 1.0, "view", "2026-10-06T05:00:00")]
    lake = lake_rows(spark, rows)
    with pytest.raises(LoadRefused):
        load_day(lake, f"{workdir}/f", f"{workdir}/r", "2026-10-06")
    assert not os.path.exists(f"{workdir}/f")
    out = backfill(lake, f"{workdir}/f", f"{workdir}/r", "2026-10-05", "2026-10-08")
    assert list(out.refused) == [day("2026-10-06")]
    assert sorted(c.event_date for c in out.loaded) == [day("2026-10-05"), day("2026-10-07")]


def test_unknown_type_fails_the_load_check(spark, workdir):
    rows = GOLDEN + [("e10", 4, 10, "books", 50.0, "refund", "2026-10-05T15:00:00")]
    with pytest.raises(LoadCheckFailed) as err:
        load_day(lake_rows(spark, rows), f"{workdir}/f", f"{workdir}/r", "2026-10-05", 10)
    check = err.value.checks[0]
    assert (check.expected, check.loaded, check.in_agg) == (80, 80, 70)


def test_replace_days_touches_only_given_days(spark, workdir):
    facts = golden_facts(spark)
    path = f"{workdir}/facts"
    write_facts(facts, path)
    doubled = facts.where(F.col("event_date") == day("2026-10-05")).withColumn("price", (F.col("price") * 2).cast("decimal(10,2)"))
    replace_days(doubled, path)
    replace_days(doubled, path)
    replace_days(facts.where(F.col("event_date") == day("2026-10-06")).limit(0), path)
    back = read_facts(spark, path)
    assert back.count() == 9
    assert back.where(F.col("event_date") == day("2026-10-05")).agg(F.sum("price")).first()[0] == 2 * facts.where(
        F.col("event_date") == day("2026-10-05")).agg(F.sum("price")).first()[0]
    assert back.where(F.col("event_date") == day("2026-10-06")).count() == 1


def test_rollup_compaction_in_place_and_rebuild(spark, workdir):
    facts = golden_facts(spark)
    path = f"{workdir}/rollup"
    for ids in (["e01", "e05", "e09"], ["e02", "e03", "e08"], ["e04", "e06", "e07"]):
        write_rollup(build_rollup(facts.where(F.col("event_id").isin(ids))), path, mode="append")
    want = [tuple(r) for r in metrics.daily_summary(build_rollup(facts)).collect()]
    assert read_rollup(spark, path).count() > build_rollup(facts).count()
    for n in range(2):
        compact_rollup_table(spark, path, f"{workdir}/staging{n}")
        assert read_rollup(spark, path).count() == build_rollup(facts).count()
        assert [tuple(r) for r in metrics.daily_summary(read_rollup(spark, path)).collect()] == want
    write_rollup(build_rollup(facts), path, mode="append")
    rebuild_rollup(facts, path)
    assert [tuple(r) for r in metrics.daily_summary(read_rollup(spark, path)).collect()] == want


def test_replayed_batch_is_not_counted_twice(spark, workdir):
    facts = golden_facts(spark)
    store = f"{workdir}/partials"
    append_partial_rollup(facts.where(F.col("event_date") == day("2026-10-05")), store, 0)
    append_partial_rollup(facts.where(F.col("event_date") != day("2026-10-05")), store, 1)
    append_partial_rollup(facts.where(F.col("event_date") != day("2026-10-05")), store, 1)
    got = [tuple(r) for r in metrics.daily_summary(read_partial_rollup(spark, store)).collect()]
    assert got == [tuple(r) for r in metrics.daily_summary(build_rollup(facts)).collect()]


def _records(spark, rows, start):
    recs = as_records(encode_events(lake_rows(spark, rows)))
    return recs.withColumn("offset", F.col("offset") + F.lit(start))


def test_lake_rebuild_twice_gives_each_record_once(spark, workdir):
    source = f"{workdir}/topic"
    _records(spark, GOLDEN, 100).withColumn("topic", F.lit("shop_events")).write.parquet(source)
    records = spark.readStream.schema(MESSAGE_SCHEMA).parquet(source)
    for _ in range(2):
        result = rebuild_lake_from_topic(records, f"{workdir}/lake", f"{workdir}/ck")
        lake = read_lake(spark, result.lake_root)
        assert lake.count() == 9
        assert lake.select("kafka_partition", "kafka_offset").distinct().count() == 9


def test_lake_layout_and_day_pruning(spark, workdir):
    root = f"{workdir}/lake"
    write_lake(lake_rows(spark), root)
    df = read_lake_day(spark, root, "2026-10-06")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-10-06" in plan
    assert [r.event_id for r in df.collect()] == ["e08"]


def test_snapshot_is_replaced_not_appended(spark, workdir):
    from shoplake.operators.messages import message_view
    from shoplake.sources.snapshot import read_snapshot, write_snapshot

    records = _records(spark, GOLDEN, 0)
    path = f"{workdir}/snapshot"
    assert write_snapshot(message_view(records), path) == 9
    assert write_snapshot(message_view(records), path) == 9
    assert read_snapshot(spark, path).count() == 9


def test_compacting_a_stream_rollup_counts_no_batch_twice(spark, workdir):
    from shoplake.streaming.rollup_stream import compact_partials, retired_folders

    facts = golden_facts(spark)
    store = f"{workdir}/partials"
    parts = [facts.where(F.col("event_id").isin(ids)) for ids in (["e01", "e05", "e09"], ["e02", "e03", "e08"],
                                                                   ["e04", "e06", "e07"])]
    summary = lambda rollup: [tuple(r) for r in metrics.daily_summary(rollup).collect()]
    append_partial_rollup(parts[0], store, 0, "s1")
    append_partial_rollup(parts[0].limit(0), store, 1, "s1")
    append_partial_rollup(parts[1], store, 2, "s1")
    before = read_partial_rollup(spark, store)
    stored = before.count()
    assert compact_partials(spark, store) == 2  # the batch without rows needs no merging
    merged = read_partial_rollup(spark, store)
    assert merged.count() == merged.select("event_date", "category").distinct().count() < stored
    assert summary(before) == summary(merged)
    assert len(retired_folders(spark, store)) == 3
    append_partial_rollup(parts[1], store, 2, "s1")
    append_partial_rollup(parts[2], store, 0, "s2")
    want = summary(build_rollup(facts))
    assert summary(read_partial_rollup(spark, store)) == want
    assert compact_partials(spark, store) == 1 and compact_partials(spark, store) == 0
    assert summary(read_partial_rollup(spark, store)) == want
    assert read_partial_rollup(spark, store).count() == build_rollup(facts).count()


def test_an_interrupted_compaction_changes_nothing(spark, workdir, monkeypatch):
    from shoplake.streaming import rollup_stream

    facts, store = golden_facts(spark), f"{workdir}/partials"
    for batch in range(3):
        append_partial_rollup(facts.where(F.col("product_id") % 3 == batch), store, batch)
    stored = read_partial_rollup(spark, store).count()

    def die(*_):
        raise RuntimeError("the job dies before it publishes")

    with monkeypatch.context() as patch:
        patch.setattr(rollup_stream, "publish_version", die)
        with pytest.raises(RuntimeError):
            rollup_stream.compact_partials(spark, store)
    assert read_partial_rollup(spark, store).count() == stored
    assert rollup_stream.compact_partials(spark, store) == 3
    assert read_partial_rollup(spark, store).count() == build_rollup(facts).count()
