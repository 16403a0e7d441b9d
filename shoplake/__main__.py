"""Command-line jobs, for spark-submit or ``python -m shoplake``.

Subcommands:

* ``ingest``: start the topic → lake stream (and its quarantine stream).
* ``load-day``: load one lake day into facts and rollup; exit status 1 when the
  day is refused or the load check fails.
* ``backfill``: load every day from ``--start`` to the day before ``--as-of``.
* ``reload``: load again the ``--lookback`` days before ``--as-of``.
* ``summary``: print the day report from a rollup, for all days or ``--date``.
* ``daily-users``, ``funnel``, ``category-revenue``: the other reports on a rollup.
* ``reconcile``: compare facts and rollup per day; exit status 1 when a day disagrees.
* ``availability``: which days of a range the lake has events for.
* ``publish``: send a lake's events to the topic, each source record once.
* ``compact``: merge a rollup's partial rows in place.
* ``compact-stream``: merge a stream-fed rollup's committed batches into a new folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shoplake.functions.session import run_folder, use_utc
from shoplake.operators import metrics, quality
from shoplake.operators.messages import encode_events
from shoplake.plans.erasure import erase_user
from shoplake.plans.loads import LoadCheckFailed, LoadRefused, backfill, load_day, outcome_frame, reload_recent_days
from shoplake.plans.quarantine_loads import load_with_quarantine
from shoplake.plans.warehouse_jobs import compact_rollup_table
from shoplake.sources.day_versions import Warehouse
from shoplake.sources.lake import parse_day, read_lake
from shoplake.sources.live_lake import LiveLake
from shoplake.sources.topic import publish_once, read_topic_stream, source_record
from shoplake.sources.warehouse import read_facts, read_rollup
from shoplake.streaming.ingest import IngestLayout, run_ingest, wait_all
from shoplake.streaming.rollup_stream import compact_partials
from shoplake.streaming.triggers import DEFAULT_TRIGGER


ROLLUP_REPORTS = {
    "daily-users": (metrics.daily_active_users, "print distinct users per day"),
    "funnel": (metrics.daily_funnel, "print views, cart additions, purchases and conversions per day"),
    "category-revenue": (metrics.category_revenue, "print revenue, buyers and average check per day and category"),
}
SHOWN_ROWS = 10_000


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shoplake", description="Shop clickstream jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="stream topic records into the lake")
    ingest.add_argument("--bootstrap", required=True)
    ingest.add_argument("--topic", required=True)
    ingest.add_argument("--base", required=True, help="folder for lake, quarantine and checkpoints")
    ingest.add_argument("--trigger", default=DEFAULT_TRIGGER, help='interval, or "available-now"')
    ingest.add_argument("--no-quarantine", action="store_true")
    ingest.add_argument("--max-offsets-per-trigger", type=int)
    ingest.add_argument("--min-partitions", type=int, help="split hot topic partitions over more tasks")

    helps = {
        "load-day": "load one lake day into facts and rollup, then check the counts",
        "backfill": "load every day from --start to the day before --as-of in one job",
        "reload": "load the --lookback days before --as-of again (late events)",
    }
    for name in ("load-day", "backfill", "reload"):
        job = sub.add_parser(name, help=helps[name])
        job.add_argument("--lake", required=True)
        job.add_argument("--facts", required=True)
        job.add_argument("--rollup", required=True)
        job.add_argument("--multiplier", type=int, default=10)
        job.add_argument("--user-step", type=int, default=1000)
        if name == "load-day":
            job.add_argument("--date", required=True)
        elif name == "backfill":
            job.add_argument("--start", required=True)
            job.add_argument("--as-of", required=True)
        else:
            job.add_argument("--as-of", required=True)
            job.add_argument("--lookback", type=int, default=3)

    summary = sub.add_parser("summary", help="print the day report from a rollup")
    summary.add_argument("--rollup", required=True)
    summary.add_argument("--date")

    for name, (_, text) in ROLLUP_REPORTS.items():
        sub.add_parser(name, help=text).add_argument("--rollup", required=True)

    reconcile = sub.add_parser("reconcile", help="compare facts and rollup per day, days missing on one side included")
    reconcile.add_argument("--facts", required=True)
    reconcile.add_argument("--rollup", required=True)

    availability = sub.add_parser("availability", help="tell which days of a range the lake has events for")
    availability.add_argument("--lake", required=True)
    availability.add_argument("--start", required=True)
    availability.add_argument("--end", required=True, help="last day of the range")

    publish = sub.add_parser("publish", help="send a lake's events to a topic, skipping those already there")
    publish.add_argument("--lake", required=True)
    publish.add_argument("--bootstrap", required=True)
    publish.add_argument("--topic", required=True)

    compact = sub.add_parser("compact", help="merge partial rollup rows in place")
    compact.add_argument("--rollup", required=True)

    compact_stream = sub.add_parser("compact-stream", help="merge the committed batches of a rollup that a stream feeds")
    compact_stream.add_argument("--store", required=True)

    merge = sub.add_parser("merge-files", help="merge the small files of a lake while its stream goes on")
    load_all = sub.add_parser("load-all", help="load every lake day and set unloadable rows aside; readers see a day's tables change together")
    erase = sub.add_parser("erase-user", help="remove a user from the lake and from all that was loaded from it")
    for job in (merge, load_all, erase):
        job.add_argument("--base", required=True, help="folder that the ingest was given")
    for job in (load_all, erase):
        job.add_argument("--warehouse", required=True, help="folder of the loaded tables")
        job.add_argument("--multiplier", type=int, default=10)
        job.add_argument("--user-step", type=int, default=1000)
    erase.add_argument("--user", type=int, required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    """Run one subcommand; returns the process exit status."""
    args = _parser().parse_args(argv)
    if args.command in ("load-day",):
        parse_day(args.date)
    spark = SparkSession.builder.appName(f"shoplake-{args.command}").getOrCreate()
    use_utc(spark)

    if args.command == "ingest":
        records = read_topic_stream(spark, args.bootstrap, args.topic,
                                    max_offsets_per_trigger=args.max_offsets_per_trigger,
                                    min_partitions=args.min_partitions)
        queries = run_ingest(records, IngestLayout(args.base), args.trigger, quarantine=not args.no_quarantine)
        wait_all(queries)
        return 0

    if args.command in ("load-day", "backfill", "reload"):
        lake = read_lake(spark, args.lake)
        if args.command == "load-day":
            try:
                check = load_day(lake, args.facts, args.rollup, args.date, args.multiplier, args.user_step)
            except LoadRefused as err:
                print(f"refused: {err}", file=sys.stderr)
                return 1
            except LoadCheckFailed as err:
                print(str(err), file=sys.stderr)
                return 1
            print(f"{check.event_date}: sent {check.expected}, loaded {check.loaded}, in rollup {check.in_agg}")
            return 0
        if args.command == "backfill":
            outcome = backfill(lake, args.facts, args.rollup, args.start, args.as_of, args.multiplier, args.user_step)
        else:
            outcome = reload_recent_days(lake, args.facts, args.rollup, args.as_of, args.lookback,
                                         args.multiplier, args.user_step)
        outcome_frame(spark, outcome).show(truncate=False)
        return 0 if all(c.ok for c in outcome.loaded) and not outcome.refused else 1

    if args.command == "summary":
        rollup = read_rollup(spark, args.rollup)
        report = metrics.one_day_summary(rollup, parse_day(args.date)) if args.date else metrics.daily_summary(rollup)
        report.show(1000, truncate=False)
        return 0

    if args.command in ROLLUP_REPORTS:
        ROLLUP_REPORTS[args.command][0](read_rollup(spark, args.rollup)).show(SHOWN_ROWS, truncate=False)
        return 0

    if args.command == "reconcile":
        report = quality.reconcile(read_facts(spark, args.facts), read_rollup(spark, args.rollup), how="full").cache()
        report.show(SHOWN_ROWS, truncate=False)
        return int(not report.where("NOT ok").isEmpty())

    if args.command == "availability":
        quality.day_availability(read_lake(spark, args.lake), parse_day(args.start), parse_day(args.end)).show(SHOWN_ROWS, truncate=False)
        return 0

    if args.command == "publish":
        events = read_lake(spark, args.lake).where("event_ts IS NOT NULL").withColumn("source", source_record())
        publish_once(encode_events(events, keep=("source",)), args.bootstrap, args.topic)
        return 0

    if args.command == "compact":
        compact_rollup_table(spark, args.rollup, f"{run_folder(spark, 'compact')}/staging")
        return 0

    if args.command == "compact-stream":
        print(f"merged {compact_partials(spark, args.store)} batches")
        return 0

    lake = LiveLake(spark, args.base, IngestLayout(args.base).lake)
    if args.command == "merge-files":
        print(f"merged {lake.merge_small_files()} files")
        return 0

    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "load-all":
        checks = load_with_quarantine(lake.read(), warehouse, multiplier=args.multiplier, user_step=args.user_step)
        print(f"loaded {len(checks)} days, set {warehouse.read('set_aside').count()} rows aside")
        return 0

    if args.command == "erase-user":
        erased = erase_user(lake, warehouse, args.user, args.multiplier, args.user_step)
        print(f"erased {sum(erased.values())} lake rows of {len(erased)} days")
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())
