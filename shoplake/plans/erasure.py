"""Erasing a user from the lake and from all that was made of it.

Distinct-user states cannot forget a user, and an amplified copy's user id may
belong to another user as well. Facts, rollup and set-aside rows of the days the
user was active on are therefore made again from the lake rows of the others.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.session import run_folder
from shoplake.operators.metrics import daily_active_users
from shoplake.plans.quarantine_loads import FAULTS_SQL, load_with_quarantine
from shoplake.sources.day_versions import Warehouse, on_days
from shoplake.sources.live_lake import LiveLake
from shoplake.sources.tables import read_lake_table


def erase_user(lake: LiveLake, warehouse: Warehouse, user_id: int, multiplier: int = 10, user_step: int = 1000) -> dict[date | None, int]:
    """Remove a user's events from the lake and all that came from them; returns the removed lake rows per day.

    Only files that hold the user are rewritten and only their days loaded again.
    The warehouse comes first: if the job dies, the lake still has the user's
    rows, and running it again finishes the work. Rows without a user id stay.

    Readers no longer see the user. The replaced files still hold the rows until
    the storage's owner removes what ``lake.retired_files()`` and
    ``warehouse.retired_loads()`` name.
    """
    files = lake.files()
    own = F.coalesce(F.col("user_id") == user_id, F.lit(False))
    # One row for each file and day that holds the user.
    found = lake.rows_of(files, named=True).where(own).groupBy("event_date", "file").count().collect()
    if not found:
        return {}
    days = sorted({row.event_date for row in found}, key=str)
    load_with_quarantine(lake.rows_of(files).where(on_days(days) & ~own), warehouse, days, multiplier, user_step)
    held = files.named(row.file for row in found)
    lake.rewrite(held, lake.rows_of(files, held).where(~own))
    erased: Counter = Counter()
    for row in found:
        erased[row.event_date] += row["count"]
    return dict(erased)


def erasure_report(before: DataFrame, after: DataFrame, facts: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per day of the lake before an erasure: rows removed and left, facts left and their distinct users."""
    count = lambda rows, name: rows.groupBy("event_date").agg(F.count(F.lit(1)).alias(name))
    parts = [count(before, "before"), count(after, "lake_rows"), count(facts, "fact_rows"), daily_active_users(rollup)]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    days = whole.groupBy("event_date").agg(*map(total, ("before", "lake_rows", "fact_rows", "dau")))
    return days.select("event_date", (F.col("before") - F.col("lake_rows")).alias("erased"), "lake_rows", "fact_rows", "dau").orderBy("event_date")


def run_erase_user(spark: SparkSession, folder: str, user_id: int = 7) -> DataFrame:
    """Load every lake day tenfold, erase a very active user everywhere, and report what is left of each day."""
    base = run_folder(spark, "erase_user")
    lake, warehouse = LiveLake(spark, base, f"{base}/stream"), Warehouse(spark, f"{base}/warehouse")
    lake.add(read_lake_table(spark, folder))
    before = lake.read()
    load_with_quarantine(before, warehouse)
    erase_user(lake, warehouse, user_id)
    return erasure_report(before, lake.read(), *warehouse.read("facts", "rollup"))


ERASE_USER_SQL = f"""
WITH judged AS (SELECT *, len({FAULTS_SQL}) = 0 AS loadable FROM lake_events)
SELECT event_date, count(*) FILTER (WHERE user_id IS NOT DISTINCT FROM 7)::BIGINT AS erased,
       count(*) FILTER (WHERE user_id IS DISTINCT FROM 7)::BIGINT AS lake_rows,
       10 * count(*) FILTER (WHERE left_over)::BIGINT AS fact_rows, coalesce(any_value(dau), 0)::BIGINT AS dau
FROM (SELECT *, loadable AND user_id IS DISTINCT FROM 7 AS left_over FROM judged)
LEFT JOIN (SELECT event_date, count(DISTINCT user_id + 1000 * k) AS dau FROM judged, range(0, 10) t(k)
           WHERE loadable AND user_id <> 7 GROUP BY event_date) USING (event_date)
GROUP BY event_date ORDER BY event_date
"""
