"""Event amplification for load testing.

Each input row becomes ``multiplier`` rows: copy 0 is the row itself, and copy
k > 0 gets a new event id, the user id moved by ``k * user_step`` and the event
time moved forward by a shift of 0..3599 seconds that wraps at midnight, so the
event day never changes.  Copies are made with ``explode`` from a single scan;
ids and shifts come from hashes of (seed, day, row, copy), so a retried task
produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import SECONDS_PER_DAY, day_start_seconds, uuid_text

MAX_SHIFT_SECONDS = 3600


def shifted_within_day(event_ts: Column, event_date: Column, shift: Column) -> Column:
    """``event_ts`` moved by ``shift`` seconds, wrapping past midnight to the start of its day."""
    start = day_start_seconds(event_date)
    offset = F.pmod(F.unix_seconds(event_ts) - start + shift, F.lit(SECONDS_PER_DAY))
    return F.timestamp_seconds(start + offset)


def amplify(events: DataFrame, multiplier: int = 10, user_step: int = 1000, seed: int = 0,
            row_id: Column | None = None) -> DataFrame:
    """The original rows plus ``multiplier - 1`` shifted copies of each.

    ``user_id`` is widened to bigint before the shift.  ``row_id`` must tell
    apart the rows of one event day within this call (repeated rows included);
    by default it is Spark's per-partition row number taken right at the scan,
    which is stable when a task is retried.  The copies are made where the rows
    are, so callers that need more tasks, or an order, arrange the rows before:
    that moves a tenth of the data.  A multiplier of 1 or less returns the input
    rows.
    """
    columns = events.columns
    widened = events.withColumn("user_id", F.col("user_id").cast("long"))
    if multiplier <= 1:
        return widened.select(*columns)
    rid = row_id if row_id is not None else F.monotonically_increasing_id()
    copies = widened.withColumn("_row", rid).withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(multiplier - 1))))
    key = F.concat_ws(
        "|", F.lit(str(seed)), F.col("event_date").cast("string"),
        F.col("_row").cast("string"), F.col("_copy").cast("string"),
    )
    copies = copies.withColumn("_hash", F.when(F.col("_copy") > 0, F.md5(key)))
    is_copy = F.col("_copy") > 0
    shift = F.pmod(F.conv(F.substring(F.col("_hash"), 1, 12), 16, 10).cast("long"), F.lit(MAX_SHIFT_SECONDS))
    replaced = {
        "event_id": F.when(is_copy, uuid_text(F.col("_hash"))).otherwise(F.col("event_id")),
        "user_id": F.col("user_id") + F.col("_copy").cast("long") * F.lit(user_step),
        "event_ts": F.when(
            is_copy, shifted_within_day(F.col("event_ts"), F.col("event_date"), shift)
        ).otherwise(F.col("event_ts")),
    }
    return copies.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in columns])
