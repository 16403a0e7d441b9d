"""Session settings and working folders for jobs.

Shop days are UTC days and event texts without a zone are UTC times.  The jobs
compute days and times from epoch values and explicit zone suffixes, so their
results do not depend on the session time zone; ``use_utc`` only makes a
session the library owns (the command line) display times in UTC as well.

Jobs that stage intermediate tables (a fresh lake, a fact table, a rollup store,
a snapshot) place them under the cluster's shared checkpoint folder, named by
the ``spark.checkpoint.dir`` setting.  A local session without that setting uses
the warehouse folder; a cluster session without it is refused, since a
machine-local folder would not be visible to every executor.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Show and cast times in UTC in this session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for staged tables and stream checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder for one run of job ``name`` under the shared root; Spark's writers create it."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/shoplake-runs/{name}-{stamp}-{uuid.uuid4().hex[:12]}"


def now_seconds() -> datetime:
    """Current UTC time cut to the whole second, as stored in ``loaded_at``."""
    return datetime.now(timezone.utc).replace(microsecond=0)
