"""Day-partitioned tables whose days change together.

Each load writes its facts, rollup rows and set-aside rows to folders of its own.
A version then says, for every day, which load is valid. Readers of all three
tables look it up, so a day's facts, rollup and set-aside rows change for them at
one moment, and a load that dies before it publishes is never seen. Loads that no
day uses any more stay on storage until their owner removes them;
``retired_loads`` names them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.schemas import FACT_SCHEMA, LAKE_SCHEMA, ROLLUP_SCHEMA
from shoplake.sources.versions import current_version, files_at, publish_version

SET_ASIDE_SCHEMA = T.StructType(LAKE_SCHEMA.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])
TABLES = {"facts": FACT_SCHEMA, "rollup": ROLLUP_SCHEMA, "set_aside": SET_ASIDE_SCHEMA}
VALID = T.StructType([T.StructField("event_date", T.DateType()), T.StructField("load", T.StringType())])


def on_days(days: list[date | None]) -> Column:
    """The row is of one of these days; None stands for rows without a day."""
    dated = F.col("event_date").isin([day for day in days if day is not None])
    return F.coalesce(dated, F.lit(False)) | (F.col("event_date").isNull() if None in days else F.lit(False))


@dataclass(frozen=True)
class Warehouse:
    """Facts, rollup and set-aside rows under one folder."""

    spark: SparkSession
    base: str

    def valid_loads(self) -> dict[date | None, str]:
        """The load that holds each day now."""
        return dict(map(tuple, current_version(self.spark, f"{self.base}/versions", VALID)[1]))

    def publish(self, loads: dict[date | None, str]) -> int:
        """Let readers see, for exactly these days, the rows of these loads."""
        return publish_version(self.spark, f"{self.base}/versions", VALID, list(loads.items()))

    def new_load(self) -> str:
        return uuid.uuid4().hex

    def folder(self, table: str, load: str) -> str:
        return f"{self.base}/{table}/load={load}"

    def read(self, *tables: str) -> DataFrame | tuple[DataFrame, ...]:
        """One table, or several of the same version."""
        by_load = defaultdict(list)
        for day, load in self.valid_loads().items():
            by_load[load].append(day)
        frames = tuple(self._read(table, by_load) for table in tables)
        return frames[0] if len(tables) == 1 else frames

    def _read(self, table: str, by_load: dict[str, list]) -> DataFrame:
        schema = TABLES[table]
        if not by_load:
            return self.spark.createDataFrame([], schema)
        # Day and load are folders, so only the valid days of each load are listed for reading.
        valid = reduce(lambda a, b: a | b, ((F.col("load") == load) & on_days(days) for load, days in by_load.items()))
        reader = self.spark.read.schema(T.StructType(schema.fields + [T.StructField("load", T.StringType())])).option("basePath", f"{self.base}/{table}")
        return reader.parquet(*(self.folder(table, load) for load in by_load)).where(valid).select(*schema.names)

    def retired_loads(self) -> list[str]:
        """Loads that hold no valid day."""
        written = {path.split("/load=")[1].split("/")[0] for table in TABLES for path in files_at(self.spark, f"{self.base}/{table}")}
        return sorted(written - set(self.valid_loads().values()))
