"""Publishing again after a failure, and feeding a lake whose checkpoint is lost."""

import pytest
from pyspark.sql import functions as F
from shoplake.operators.messages import encode_events
from shoplake.sources.topic import pending_messages, published_sources, require_single_attempts, source_record
from tests.fixtures import GOLDEN, lake_rows


def messages(spark):
    """Three messages: two records with equal payloads, and one record that the lake holds twice."""
    lake = lake_rows(spark, [GOLDEN[0], GOLDEN[0], GOLDEN[1]])
    lake = lake.unionByName(lake.where("kafka_offset = 2")).withColumn("source", source_record())
    return encode_events(lake, keep=("source",))


def test_equal_payloads_of_different_records_are_both_sent(spark):
    sent = pending_messages(messages(spark))
    assert sent.count() == 3 and sent.select("value").distinct().count() == 2


def test_a_second_run_sends_only_the_rest(spark):
    sent = pending_messages(messages(spark))
    on_topic = published_sources(sent.where(F.col("headers")[0]["value"] != F.lit(b"0-1")))
    rest = pending_messages(messages(spark), on_topic).collect()
    assert [bytes(r.headers[0].value) for r in rest] == [b"0-1"]


class _Session:
    def __init__(self, **conf):
        self.sparkContext, self.conf = self, conf

    def getConf(self):
        return {f"spark.{k}": v for k, v in self.conf.items()}


def test_publishing_is_refused_where_tasks_may_run_twice():
    for conf in ({}, {"task.maxFailures": "4"}, {"task.maxFailures": "1", "speculation": "true"}):
        with pytest.raises(RuntimeError):
            require_single_attempts(_Session(**conf))
    require_single_attempts(_Session(**{"task.maxFailures": "1"}))
