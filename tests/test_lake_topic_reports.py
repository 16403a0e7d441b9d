"""Lake and topic reports against SQL stating the same results."""

import pytest

from shoplake.plans import lake_reports as lr
from shoplake.plans import topic_reports as tr
from tests.conftest import data_dir, duck, same_rows

CASES = [
    (lr.run_event_count, lr.EVENT_COUNT_SQL),
    (lr.run_lake_events_per_day, lr.LAKE_EVENTS_PER_DAY_SQL),
    (lr.run_event_type_mix, lr.EVENT_TYPE_MIX_SQL),
    (lr.run_duplicate_event_ids, lr.DUPLICATE_EVENT_IDS_SQL),
    (lr.run_replayed_offsets, lr.REPLAYED_OFFSETS_SQL),
    (lr.run_load_readiness, lr.LOAD_READINESS_SQL),
    (lr.run_day_availability, lr.DAY_AVAILABILITY_SQL),
    (lr.run_amplify_user_overlap, lr.AMPLIFY_USER_OVERLAP_SQL),
    (lr.run_amplified_daily_summary, lr.AMPLIFIED_DAILY_SUMMARY_SQL),
    (lr.run_stale_fact_days, lr.STALE_FACT_DAYS_SQL),
    (lr.run_lake_scan, lr.LAKE_SCAN_SQL),
    (lr.run_lake_day_scan, lr.LAKE_DAY_SCAN_SQL),
    (tr.run_message_view, tr.MESSAGE_VIEW_SQL),
    (tr.run_message_snapshot, tr.MESSAGE_SNAPSHOT_SQL),
    (tr.run_ingest_reconciliation, tr.INGEST_RECONCILIATION_SQL),
    (tr.run_dropped_messages, tr.DROPPED_MESSAGES_SQL),
    (tr.run_late_arrivals, tr.LATE_ARRIVALS_SQL),
    (tr.run_lake_rebuild_from_topic, tr.STREAM_INGEST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, run, sql):
    folder = data_dir(scale)
    got = run(spark, folder).collect()
    same_rows(got, duck(folder, sql))
