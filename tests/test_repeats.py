"""Removing repeated deliveries of messages from a table that needs more tasks than there are cores."""

from __future__ import annotations

from pyspark.sql import functions as F

from chirpflow.functions import clean_text
from chirpflow.sources import tables


def test_more_messages_take_more_tasks(spark, odd, monkeypatch):
    def read():
        return (tables.message_features(spark, odd, {"text": clean_text("tweet")}), tables.messages(spark, odd))

    want = [sorted(map(str, df.collect())) for df in read()]
    monkeypatch.setattr(tables, "MESSAGES_PER_TASK", 50)
    stored = tables.read_table(spark, odd, "tweets").count()
    for df, rows in zip(read(), want):
        assert sorted(map(str, df.collect())) == rows
        sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) > stored / 100 and max(sizes) < 100
