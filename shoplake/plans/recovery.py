"""Recovery of events that were set aside only because a field came in another notation.

The ingest takes numbers only as JSON numbers and times only as ISO-8601. What it
could not read is NULL in the lake. A recovery reads the records of such rows
again, accepts a few more notations, and puts the events that can be loaded then
into the lake in place of the old rows, so later loads keep them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.columns import utc_day_of
from shoplake.functions.schemas import LAKE_COLUMNS
from shoplake.functions.session import run_folder
from shoplake.operators.messages import parsed_payload
from shoplake.plans.quarantine_loads import FAULTS_SQL, faulty_columns, load_with_quarantine
from shoplake.plans.topic_reports import DECODED_RECORDS_SQL
from shoplake.sources.day_versions import Warehouse, on_days
from shoplake.sources.live_lake import LiveLake
from shoplake.sources.tables import read_messages, stream_messages
from shoplake.streaming.ingest import IngestLayout, run_ingest, wait_all
from shoplake.streaming.triggers import AVAILABLE_NOW

SENT_AS_TEXT = T.StructType([T.StructField(name, T.StringType()) for name in ("user_id", "product_id", "price", "event_ts")])
RECORD = ["kafka_partition", "kafka_offset"]


def other_notations(sent: str = "sent") -> dict[str, Column]:
    """The values of payload fields in notations that the ingest doesn't take; NULL for any other text."""
    text = lambda field: F.col(f"{sent}.{field}")
    whole = lambda field: F.when(text(field).rlike(r"\A[0-9]+\z"), text(field).try_cast("int"))
    day_first = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})\z"
    iso = F.when(text("event_ts").rlike(day_first), F.regexp_replace(text("event_ts"), day_first, "$3-$2-$1T$4Z"))
    return {"user_id": whole("user_id"), "product_id": whole("product_id"),
            "price": F.when(text("price").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text("price").try_cast("double")), "event_ts": F.try_to_timestamp(iso)}


def reread(set_aside: DataFrame, records: DataFrame) -> DataFrame:
    """Set-aside lake rows with their NULL fields filled from other notations, the faults left, and whether there are none."""
    sent = records.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"), "value")
    rows = set_aside.drop("reasons").join(sent, RECORD, "left").withColumn("sent", parsed_payload("value", SENT_AS_TEXT))
    rows = rows.withColumns({name: F.coalesce(name, value) for name, value in other_notations().items()})
    rows = rows.withColumn("event_date", utc_day_of(F.col("event_ts"))).withColumn("reasons", faulty_columns())
    return rows.select(*LAKE_COLUMNS, (F.size("reasons") == 0).alias("loaded"), "reasons")


def recover_set_aside(lake: LiveLake, warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Read all set-aside rows again and load those that are whole now; returns the rows as ``reread`` does.

    The recovered rows replace the old ones in the lake, then their days are
    loaded again. If the job dies in between, they are in the lake already and
    come with their days' next load. Running it again finds nothing more to
    recover.
    """
    spark = lake.spark
    path = f"{run_folder(spark, 'recovery')}/rows"
    reread(warehouse.read("set_aside"), records).write.parquet(path)
    rows = spark.read.parquet(path)
    found = rows.where("loaded").select(*LAKE_COLUMNS)
    files = lake.files()
    # One row for each file and day that holds a recovered row.
    old = lake.rows_of(files, named=True).join(found.select(*RECORD), RECORD, "left_semi").groupBy("event_date", "file").count().collect()
    if old:
        held = files.named(row.file for row in old)
        lake.rewrite(held, lake.rows_of(files, held).join(found.select(*RECORD), RECORD, "left_anti").unionByName(found))
        days = {row.event_date for row in old} | {row.event_date for row in found.select("event_date").distinct().collect()}
        load_with_quarantine(lake.read().where(on_days(list(days))), warehouse, list(days))
    return rows


def run_recover_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic, load every day tenfold, and recover what was set aside for its notation."""
    layout = IngestLayout(run_folder(spark, "recover_quarantined"))
    lake, warehouse = LiveLake(spark, layout.base, layout.lake), Warehouse(spark, f"{layout.base}/warehouse")
    wait_all(run_ingest(stream_messages(spark, folder), layout, AVAILABLE_NOW, quarantine=False))
    load_with_quarantine(lake.read(), warehouse)
    return recover_set_aside(lake, warehouse, read_messages(spark, folder))


_WHOLE = "coalesce({0}, CASE WHEN json_type(j, '$.{0}') = 'VARCHAR' AND regexp_full_match(j ->> '$.{0}', '[0-9]+') THEN try_cast(j ->> '$.{0}' AS INTEGER) END) AS {0}"
RECOVER_QUARANTINED_SQL = DECODED_RECORDS_SQL + f"""
, e AS (SELECT *, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date FROM f WHERE ingested),
a AS (SELECT e.*, decode(value)::JSON AS j FROM e JOIN event_messages m ON m.partition = e.partition AND m."offset" = e."offset" WHERE len({FAULTS_SQL}) > 0),
r AS (SELECT event_id, {_WHOLE.format('user_id')}, {_WHOLE.format('product_id')}, category,
             coalesce(price, CASE WHEN regexp_full_match(j ->> '$.price', '[0-9]+([.][0-9]+)?') THEN try_cast(j ->> '$.price' AS DOUBLE) END) AS price,
             event_type, coalesce(event_ts, CASE WHEN regexp_full_match(j ->> '$.event_ts', '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                                            THEN try_strptime(j ->> '$.event_ts', '%d/%m/%Y %H:%M:%S') AT TIME ZONE 'UTC' END) AS event_ts,
             partition AS kafka_partition, "offset" AS kafka_offset FROM a),
d AS (SELECT *, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date FROM r)
SELECT * EXCLUDE (reasons), len(reasons) = 0 AS loaded, reasons FROM (SELECT *, {FAULTS_SQL} AS reasons FROM d)
"""
