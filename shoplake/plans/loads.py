"""Day loads: lake day -> (amplified) facts -> rollup -> verification.

A load validates the day text, scans only that day of the lake, refuses an
empty day or one holding unloadable rows before writing anything, replaces the
day in the fact table, rebuilds the day's rollup rows from the facts just
written, and finally checks that rows sent = rows in facts = rollup counter
total.  Re-running a load gives the same rows (apart from ``loaded_at``); a
load of several days (backfill) is one Spark job for the whole range, not a
loop of jobs per day.

Parquet gives no transaction across the two tables.  Facts are written first,
the rollup is derived from the written facts, and the check runs last, so a
crash between steps is repaired by re-running the load.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.schemas import PRICE_TYPE
from shoplake.functions.session import now_seconds
from shoplake.operators.amplify import amplify
from shoplake.operators.facts import to_facts
from shoplake.operators.quality import PRICE_LIMIT, stale_fact_days
from shoplake.operators.rollup import build_rollup
from shoplake.sources.lake import parse_day
from shoplake.sources.warehouse import in_fact_ranges, read_facts, read_rollup, write_facts, write_rollup


FACTS_PER_RANGE = 500_000
"""Facts that one task of a large load makes and sorts."""


class LoadRefused(Exception):
    """A day cannot be loaded: it is empty or holds rows the fact table cannot take."""


class LoadCheckFailed(Exception):
    """After a load, rows sent, rows in facts and the rollup's counter total disagree."""

    def __init__(self, message: str, checks: list["LoadCheck"]):
        super().__init__(message)
        self.checks = checks


@dataclass(frozen=True)
class LoadCheck:
    event_date: date
    expected: int
    loaded: int
    in_agg: int

    @property
    def ok(self) -> bool:
        return self.expected == self.loaded == self.in_agg


def unloadable() -> F.Column:
    """A lake row the fact table cannot take: a NULL field, a negative id or a price out of range.

    Fact columns hold no NULLs, so a row without an event id or event time is
    refused as well.
    """
    price = F.col("price")
    return (
        F.col("user_id").isNull() | F.col("product_id").isNull() | F.col("category").isNull()
        | price.isNull() | F.col("event_type").isNull() | F.col("event_id").isNull() | F.col("event_ts").isNull()
        | (F.col("user_id") < 0) | (F.col("product_id") < 0)
        | price.try_cast("decimal(10,2)").isNull() | F.isnan(price) | (F.abs(price) >= F.lit(PRICE_LIMIT))
    )


def day_status(lake_days: DataFrame) -> DataFrame:
    """Per day of the given lake rows: row count and count of unloadable rows (one row per day)."""
    return lake_days.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(unloadable()).alias("bad_rows"),
    )


def loaded_counts(spark: SparkSession, facts_path: str, rollup_path: str, days: list[date]) -> dict:
    """Per day: fact rows and the rollup's counter total, read back from both tables in one job."""
    facts = read_facts(spark, facts_path).where(F.col("event_date").isin(days)).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n")
    ).withColumn("table", F.lit("facts"))
    rollup = read_rollup(spark, rollup_path).where(F.col("event_date").isin(days)).groupBy("event_date").agg(
        (F.sum("views") + F.sum("carts") + F.sum("purchases")).alias("n")
    ).withColumn("table", F.lit("rollup"))
    return {(r["table"], r["event_date"]): int(r["n"] or 0) for r in facts.unionByName(rollup).collect()}


def amplified_facts(lake_days: DataFrame, multiplier: int, user_step: int, loaded_at: datetime,
                    seed: int = 0, events: int = 0) -> DataFrame:
    """Fact rows for lake rows: amplification, then the typed fact projection.

    The lake rows are brought into the fact table's ranges before the copies are
    made, so the shuffle moves each event once whatever the multiplier. If the
    number of ``events`` is given, that of the ranges follows the facts, since a
    task also sorts the copies it makes.
    """
    ranges = events * max(multiplier, 1) // FACTS_PER_RANGE
    numbered = in_fact_ranges(lake_days.withColumn("_source_row", F.monotonically_increasing_id()), ranges)
    # A price is converted once for all copies of its event.
    numbered = numbered.withColumn("price", F.col("price").try_cast(PRICE_TYPE))
    return to_facts(amplify(numbered, multiplier, user_step, seed, row_id=F.col("_source_row")), loaded_at)


@dataclass
class LoadOutcome:
    """What a load job did: checks of the loaded days, skipped (empty) days, refused days and why."""

    loaded: list[LoadCheck]
    skipped: list[date]
    refused: dict[date, str]
    loaded_at: datetime


def load_days(lake: DataFrame, facts_path: str, rollup_path: str, days: list[date],
              multiplier: int = 10, user_step: int = 1000, loaded_at: datetime | None = None,
              seed: int = 0, skip_empty: bool = True, verify: bool = True) -> LoadOutcome:
    """Load several lake days in one job.

    Empty days are skipped; a day with unloadable rows is refused on its own and
    the others proceed.  The per-day status is one small row per day; the event
    rows never leave the executors.
    """
    spark = lake.sparkSession
    loaded_at = loaded_at or now_seconds()
    wanted = sorted(set(days))
    source = lake.where(F.col("event_date").isin(wanted))
    status = {r["event_date"]: r for r in day_status(source).collect()}
    skipped = [d for d in wanted if d not in status]
    if skipped and not skip_empty:
        raise LoadRefused(f"no lake events for {', '.join(d.isoformat() for d in skipped)}")
    refused = {d: f"{status[d]['bad_rows']} unloadable rows" for d in wanted
               if d in status and status[d]["bad_rows"] > 0}
    good = [d for d in wanted if d in status and d not in refused]
    if not good:
        return LoadOutcome([], skipped, refused, loaded_at)

    facts = amplified_facts(source.where(F.col("event_date").isin(good)), multiplier, user_step, loaded_at, seed,
                            events=sum(status[d]["rows"] for d in good))
    write_facts(facts, facts_path, mode="overwrite", in_ranges=True)

    written = read_facts(spark, facts_path).where(F.col("event_date").isin(good))
    write_rollup(build_rollup(written), rollup_path, mode="overwrite")

    m = multiplier if multiplier > 1 else 1
    counts = loaded_counts(spark, facts_path, rollup_path, good)
    checks = [LoadCheck(d, status[d]["rows"] * m, counts.get(("facts", d), 0), counts.get(("rollup", d), 0))
              for d in good]
    bad = [c for c in checks if not c.ok]
    if verify and bad:
        raise LoadCheckFailed(
            "load check failed for " + ", ".join(
                f"{c.event_date}: expected {c.expected}, loaded {c.loaded}, in rollup {c.in_agg}" for c in bad),
            checks,
        )
    return LoadOutcome(checks, skipped, refused, loaded_at)


def load_day(lake: DataFrame, facts_path: str, rollup_path: str, day: str, multiplier: int = 10,
             user_step: int = 1000, loaded_at: datetime | None = None, seed: int = 0,
             verify: bool = True) -> LoadCheck:
    """Load one lake day, replacing it in facts and rollup; refuse empty or unloadable days."""
    d = parse_day(day)
    outcome = load_days(lake, facts_path, rollup_path, [d], multiplier, user_step, loaded_at, seed,
                        skip_empty=False, verify=verify)
    if d in outcome.refused:
        raise LoadRefused(f"{d}: {outcome.refused[d]}")
    return outcome.loaded[0]


def days_between(start: date, end_exclusive: date) -> list[date]:
    """The calendar days from ``start`` up to, not including, ``end_exclusive``."""
    return [start + timedelta(days=i) for i in range((end_exclusive - start).days)]


def backfill(lake: DataFrame, facts_path: str, rollup_path: str, start: str, as_of: str,
             multiplier: int = 10, user_step: int = 1000, loaded_at: datetime | None = None,
             seed: int = 0) -> LoadOutcome:
    """Load every day from ``start`` to the day before ``as_of``; skip empty days, refuse bad ones alone.

    Days whose load check fails are reported in the outcome rather than stopping
    the others.
    """
    first, run = parse_day(start), parse_day(as_of)
    return load_days(lake, facts_path, rollup_path, days_between(first, run), multiplier, user_step,
                     loaded_at, seed, skip_empty=True, verify=False)


def reload_recent_days(lake: DataFrame, facts_path: str, rollup_path: str, as_of: str, lookback: int = 3,
                       multiplier: int = 10, user_step: int = 1000, loaded_at: datetime | None = None,
                       seed: int = 0) -> LoadOutcome:
    """Load again the ``lookback`` days before ``as_of`` so late events reach the facts."""
    run = parse_day(as_of)
    start = (run - timedelta(days=lookback)).isoformat()
    return backfill(lake, facts_path, rollup_path, start, as_of, multiplier, user_step, loaded_at, seed)


def reload_stale_days(lake: DataFrame, facts: DataFrame, facts_path: str, rollup_path: str,
                      multiplier: int = 10, user_step: int = 1000, loaded_at: datetime | None = None,
                      seed: int = 0) -> LoadOutcome:
    """Load again every day whose facts no longer match the lake (missing or stale), in one job.

    ``facts`` is the current fact table; the day list (one row per day) is the
    only thing brought to the driver.
    """
    days = [r["event_date"] for r in stale_fact_days(lake, facts, multiplier)
            .where(F.col("status").isin("missing", "stale")).select("event_date").collect()]
    return load_days(lake, facts_path, rollup_path, days, multiplier, user_step, loaded_at, seed,
                     skip_empty=True, verify=False)


def load_checks_frame(spark: SparkSession, checks: list[LoadCheck]) -> DataFrame:
    """Load checks as rows: event_date, expected, loaded, in_agg, ok."""
    rows = [(c.event_date, c.expected, c.loaded, c.in_agg, c.ok) for c in checks]
    return spark.createDataFrame(
        rows, "event_date date, expected bigint, loaded bigint, in_agg bigint, ok boolean"
    )


def outcome_frame(spark: SparkSession, outcome: LoadOutcome) -> DataFrame:
    """A load job's outcome, one row per requested day: loaded, check_failed, refused or skipped."""
    rows = [(c.event_date, "loaded" if c.ok else "check_failed", c.expected, c.loaded, c.in_agg, None)
            for c in outcome.loaded]
    rows += [(d, "refused", None, None, None, why) for d, why in outcome.refused.items()]
    rows += [(d, "skipped", None, None, None, "no lake events") for d in outcome.skipped]
    return spark.createDataFrame(
        sorted(rows, key=lambda r: r[0]),
        "event_date date, status string, expected bigint, loaded bigint, in_agg bigint, reason string",
    )
