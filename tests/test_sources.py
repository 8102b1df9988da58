"""What the topic reader asks of its connector, and column selection."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from dimstream.operators.basic import project
from dimstream.streaming.sources import kafka_messages


class Reader:
    """Stands in for Spark's stream reader, as the Kafka connector may be absent."""

    def format(self, name):
        self.given = {"format": name}
        return self

    def option(self, key, value):
        self.given[key] = value
        return self

    def load(self):
        return self.given


def test_kafka_options():
    session = SimpleNamespace(readStream=Reader())
    asked = {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "user_events"}
    assert kafka_messages(session, "broker:9092", "user_events") == asked | {"startingOffsets": "earliest"}
    given = kafka_messages(session, "broker:9092", "user_events", "latest", maxOffsetsPerTrigger="1000")
    assert given == asked | {"startingOffsets": "latest", "maxOffsetsPerTrigger": "1000"}


def test_project(spark):
    df = spark.createDataFrame([(1, "a", None)], "n int, name string, gone string")
    assert project(df, "name", twice=F.col("n") * 2).columns == ["name", "twice"]
    assert project(df, drop=["gone"], n=F.col("n") + 1).collect() == [("a", 2)]
    assert project(df).columns == df.columns
