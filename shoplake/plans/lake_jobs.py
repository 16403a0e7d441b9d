"""Lake maintenance jobs: rebuilding the lake from the topic, quarantining bad records."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shoplake.operators.messages import dropped_records
from shoplake.streaming.ingest import start_ingest, wait_all
from shoplake.streaming.triggers import AVAILABLE_NOW


def quarantine_dropped(records: DataFrame, path: str) -> None:
    """Write the records that ingestion drops to a quarantine folder (replacing it)."""
    dropped_records(records).write.mode("overwrite").parquet(path)


@dataclass(frozen=True)
class LakeRebuild:
    """Where a rebuilt lake lives and where the ingest stream that follows should start."""

    lake_root: str
    checkpoint: str
    starting_offsets: str


def rebuild_lake_from_topic(records: DataFrame, lake_root: str, checkpoint: str) -> LakeRebuild:
    """Rebuild the lake from the whole topic in one bounded run of the ingest sink.

    ``records`` is a record stream (the topic from its earliest offset);
    ``lake_root`` and ``checkpoint`` are new folders, and readers move to the new
    lake when it is done: until then the old one stays whole, with any rows that
    the topic no longer holds.  A folder that another checkpoint has fed is
    refused with CheckpointLost.  The run processes every
    record available when it starts, in one available-now pass, and stops.
    Writing through the file sink matters: the lake's ``_spark_metadata`` log
    then lists the rebuilt files, so they stay visible once the ongoing stream
    appends to the same lake -- a lake written by a plain batch job would have
    its files hidden by the log the stream starts.  The stream that follows uses
    ``checkpoint`` and starts after the last offset read (also returned, as the
    source's end offsets).  Running the rebuild again on the same folders reads
    nothing new and changes nothing.
    """
    query = start_ingest(records, lake_root, checkpoint, trigger=AVAILABLE_NOW, name=None)
    wait_all([query])
    progress = query.lastProgress or {}
    sources = progress.get("sources") or [{}]
    offsets = sources[0].get("endOffset")
    return LakeRebuild(lake_root, checkpoint, json.dumps(offsets, sort_keys=True) if offsets is not None else "")
