"""Loads that set unloadable lake rows aside instead of refusing their days, and repair of repeated lake rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import is_known_type
from shoplake.functions.schemas import LAKE_COLUMNS
from shoplake.functions.session import now_seconds, run_folder
from shoplake.operators import metrics
from shoplake.operators.quality import PRICE_LIMIT
from shoplake.operators.rollup import build_rollup
from shoplake.plans.loads import LoadCheck, LoadCheckFailed, amplified_facts, loaded_counts
from shoplake.plans.topic_reports import DECODED_RECORDS_SQL
from shoplake.sources.day_versions import Warehouse
from shoplake.sources.lake import read_lake, write_lake
from shoplake.sources.tables import read_lake_table, stream_messages
from shoplake.sources.warehouse import read_facts, write_facts, write_rollup
from shoplake.streaming.ingest import IngestLayout, run_ingest, wait_all
from shoplake.streaming.triggers import AVAILABLE_NOW


def faulty_columns() -> Column:
    """The names of the columns that keep a lake row out of the fact table, in alphabetical order."""
    price = F.col("price")
    faults = {
        "category": F.col("category").isNull(), "event_date": F.col("event_date").isNull(), "event_ts": F.col("event_ts").isNull(),
        "event_type": F.col("event_type").isNull(), "price": price.isNull() | F.isnan(price) | (F.abs(price) >= F.lit(PRICE_LIMIT)),
        "product_id": F.col("product_id").isNull() | (F.col("product_id") < 0), "user_id": F.col("user_id").isNull() | (F.col("user_id") < 0),
    }
    return F.array_compact(F.array(*(F.when(fault, F.lit(name)) for name, fault in faults.items())))


class StagedLoad:
    """A load of lake days into a warehouse, in steps that readers see only once it is published.

    ``write_facts`` stores the facts and the rows set aside, ``write_rollup`` rolls
    up the facts just written, ``publish`` compares the counts and then switches
    the days over. Stopped after any step, a load leaves every day as it was.
    """

    def __init__(self, lake: DataFrame, warehouse: Warehouse, multiplier: int = 10, user_step: int = 1000) -> None:
        self.warehouse, self.load = warehouse, warehouse.new_load()
        self.judged = lake.withColumn("reasons", faulty_columns())
        self.multiplier, self.user_step = max(multiplier, 1), user_step
        loadable = F.size("reasons") == 0
        self.status = self.judged.groupBy("event_date").agg(F.count_if(loadable).alias("rows"), F.count_if(loadable & is_known_type()).alias("counted")).collect()

    def path(self, table: str) -> str:
        return self.warehouse.folder(table, self.load)

    def write_facts(self) -> None:
        self.judged.where(F.size("reasons") > 0).write.partitionBy("event_date").parquet(self.path("set_aside"))
        loadable = self.judged.where(F.size("reasons") == 0).drop("reasons")
        facts = amplified_facts(loadable, self.multiplier, self.user_step, now_seconds(), events=sum(row["rows"] for row in self.status))
        write_facts(facts, self.path("facts"), in_ranges=True)

    def write_rollup(self) -> None:
        write_rollup(build_rollup(read_facts(self.warehouse.spark, self.path("facts"))), self.path("rollup"))

    def publish(self, days: list[date | None] | None = None) -> list[LoadCheck]:
        """Check the stored rows against the lake's, then make them valid for ``days``, by default for all days there are.

        Days without loadable rows have no facts and no rollup rows then. Raises
        LoadCheckFailed, and publishes nothing, if rows were lost or doubled.
        """
        with_rows = {row.event_date: row for row in self.status if row["rows"]}
        counts = loaded_counts(self.warehouse.spark, self.path("facts"), self.path("rollup"), list(with_rows))
        checks = [LoadCheck(day, row["rows"] * self.multiplier, counts.get(("facts", day), 0), counts.get(("rollup", day), 0)) for day, row in sorted(with_rows.items())]
        wrong = [str(c.event_date) for c in checks if c.expected != c.loaded or c.in_agg != with_rows[c.event_date]["counted"] * self.multiplier]
        if wrong:
            raise LoadCheckFailed(f"rows were lost or doubled on {', '.join(wrong)}", checks)
        others = {} if days is None else {day: load for day, load in self.warehouse.valid_loads().items() if day not in days}
        self.warehouse.publish(others | {row.event_date: self.load for row in self.status})
        return checks


def load_with_quarantine(lake: DataFrame, warehouse: Warehouse, days: list[date | None] | None = None,
                         multiplier: int = 10, user_step: int = 1000) -> list[LoadCheck]:
    """Load all loadable rows of every lake day in one job; the others are set aside with their reasons.

    ``lake`` is the whole lake, or the rows of ``days`` if only these are to be
    replaced. Running it again replaces the days' facts, rollup and set-aside rows.
    """
    load = StagedLoad(lake, warehouse, multiplier, user_step)
    load.write_facts()
    load.write_rollup()
    return load.publish(days)


def run_load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load every lake day tenfold and return the rows set aside, each with the columns at fault."""
    warehouse = Warehouse(spark, run_folder(spark, "load_with_quarantine"))
    load_with_quarantine(read_lake_table(spark, folder), warehouse)
    return warehouse.read("set_aside")


def distinct_events(lake: DataFrame) -> DataFrame:
    """Each event once: of rows equal in all but their topic record, that of the first partition and offset."""
    record = ["kafka_partition", "kafka_offset", "event_date"]
    event = [c for c in LAKE_COLUMNS if c not in record]
    return lake.groupBy(*event).agg(F.min(F.struct(*record)).alias("record")).select(*event, "record.*").select(*LAKE_COLUMNS)


def run_lake_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """The lake without rows written twice or delivered again, stored by day and read back."""
    root = f"{run_folder(spark, 'lake_deduplicate')}/lake"
    write_lake(distinct_events(read_lake_table(spark, folder)), root)
    return read_lake(spark, root)


def stage_report(lake: DataFrame, facts: DataFrame, rollup: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per lake day, the rows at every stage, whether they agree, and the day's summary."""
    count = lambda rows, name: rows.where("event_date IS NOT NULL").groupBy("event_date").agg(F.count(F.lit(1)).alias(name))
    days = count(lake, "lake_rows").join(count(quarantine, "quarantined"), "event_date", "left").join(
        count(facts, "fact_rows"), "event_date", "left").join(metrics.daily_summary(rollup), "event_date", "left")
    whole = ["quarantined", "fact_rows", "dau", "views", "carts", "purchases", "revenue"]
    days = days.withColumns({c: F.coalesce(c, F.lit(0).cast(days.schema[c].dataType)) for c in whole})
    days = days.withColumn("agg_events", F.col("views") + F.col("carts") + F.col("purchases"))
    return days.select("event_date", "lake_rows", "quarantined", "fact_rows", "agg_events", (F.col("fact_rows") == F.col("agg_events")).alias("ok"),
                       "dau", "views", "carts", "purchases", "revenue", "view_to_cart_pct", "cart_to_purchase_pct", "avg_check").orderBy("event_date")


def run_topic_to_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic, load every day tenfold with a quarantine, and report and reconcile each day."""
    layout = IngestLayout(run_folder(spark, "topic_to_metrics"))
    wait_all(run_ingest(stream_messages(spark, folder), layout, AVAILABLE_NOW, quarantine=False))
    warehouse = Warehouse(spark, f"{layout.base}/warehouse")
    lake = read_lake(spark, layout.lake)
    load_with_quarantine(lake, warehouse)
    return stage_report(lake, *warehouse.read("facts", "rollup", "set_aside"))


FAULTS_SQL = """list_filter([
       CASE WHEN category IS NULL THEN 'category' END, CASE WHEN event_date IS NULL THEN 'event_date' END,
       CASE WHEN event_ts IS NULL THEN 'event_ts' END, CASE WHEN event_type IS NULL THEN 'event_type' END,
       CASE WHEN price IS NULL OR isnan(price) OR abs(price) >= 99999999.995 THEN 'price' END,
       CASE WHEN product_id IS NULL OR product_id < 0 THEN 'product_id' END,
       CASE WHEN user_id IS NULL OR user_id < 0 THEN 'user_id' END], lambda x: x IS NOT NULL)"""

LOAD_WITH_QUARANTINE_SQL = f"SELECT * FROM (SELECT *, {FAULTS_SQL} AS reasons FROM lake_events) WHERE len(reasons) > 0"

LAKE_DEDUPLICATE_SQL = """
SELECT * FROM lake_events
QUALIFY row_number() OVER (PARTITION BY event_id, user_id, product_id, category, price, event_type, event_ts
                           ORDER BY kafka_partition, kafka_offset) = 1
"""

TOPIC_TO_METRICS_SQL = DECODED_RECORDS_SQL + f"""
, e AS (SELECT *, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date FROM f WHERE ingested AND event_ts IS NOT NULL),
j AS (SELECT *, len({FAULTS_SQL}) = 0 AS loadable FROM e),
u AS (SELECT event_date, count(DISTINCT user_id + 1000 * k)::BIGINT AS dau FROM j, range(0, 10) t(k) WHERE loadable GROUP BY event_date),
d AS (
  SELECT event_date, count(*)::BIGINT AS lake_rows, count(*) FILTER (WHERE NOT loadable)::BIGINT AS quarantined,
         10 * count(*) FILTER (WHERE loadable)::BIGINT AS fact_rows,
         10 * count(*) FILTER (WHERE loadable AND event_type = 'view')::BIGINT AS views,
         10 * count(*) FILTER (WHERE loadable AND event_type = 'add_to_cart')::BIGINT AS carts,
         10 * count(*) FILTER (WHERE loadable AND event_type = 'purchase')::BIGINT AS purchases,
         (10 * coalesce(sum(round(price::DECIMAL(38,6), 2)) FILTER (WHERE loadable AND event_type = 'purchase'), 0))::DECIMAL(38,2) AS revenue
  FROM j GROUP BY event_date)
SELECT event_date, lake_rows, quarantined, fact_rows, views + carts + purchases AS agg_events, fact_rows = views + carts + purchases AS ok,
       coalesce(dau, 0) AS dau, views, carts, purchases, revenue,
       round_even(1000.0 * carts / nullif(views, 0), 0) / 10 AS view_to_cart_pct,
       round_even(1000.0 * purchases / nullif(carts, 0), 0) / 10 AS cart_to_purchase_pct,
       round_even(revenue::DOUBLE / nullif(purchases, 0) * 100, 0) / 100 AS avg_check
FROM d LEFT JOIN u USING (event_date) ORDER BY event_date
"""
