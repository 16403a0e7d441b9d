"""Streaming jobs and fact-table writes against SQL over the same tables."""

import pytest
from pyspark.sql import functions as F

from shoplake.operators.messages import as_records, encode_events
from shoplake.plans import fact_reports as fr
from shoplake.plans import stream_reports as sr
from shoplake.plans import topic_reports as tr
from shoplake.plans import warehouse_jobs as wj
from shoplake.sources.tables import FACTS, MESSAGES, table_path
from tests.conftest import data_dir, duck, same_rows
from tests.fixtures import golden_facts, lake_rows

CASES = [
    (sr.run_stream_ingest, tr.STREAM_INGEST_SQL),
    (sr.run_incremental_rollup, fr.ROLLUP_DAY_CATEGORY_SQL),
    (sr.run_streaming_daily_summary, sr.STREAMING_DAILY_SUMMARY_SQL),
    (wj.run_write_fact_table, wj.WRITE_FACT_TABLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_report_matches_sql(spark, scale, run, sql):
    folder = data_dir(scale)
    same_rows(run(spark, folder).collect(), duck(folder, sql))


def test_streams_read_tables_stored_as_several_files(spark, workdir):
    messages = as_records(encode_events(lake_rows(spark)))
    messages.repartition(3).write.parquet(table_path(workdir, MESSAGES))
    golden_facts(spark).repartition(3).write.parquet(table_path(workdir, FACTS))
    assert sr.run_stream_ingest(spark, workdir).count() == 9
    views = F.sum("views"), F.sum("purchases")
    assert tuple(sr.run_incremental_rollup(spark, workdir).agg(*views).first()) == (4, 3)
    assert tuple(sr.run_streaming_daily_summary(spark, workdir).agg(*views).first()) == (4, 3)
