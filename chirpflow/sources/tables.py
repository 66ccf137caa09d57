"""Readers for the Parquet tables of a data folder.

Tables can hold exact repeats of a row (a load delivered twice, a retried task). The
readers below return one row per key. Each projects only the columns its caller names, so
the Parquet scan reads nothing else, and each removes repeats with a hash aggregate on the
key, which combines map-side and leaves the result hash-partitioned by that key; later
joins and aggregations on the same key reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chirpflow.functions.labels import label_id

TWEET_COLUMNS = ["tweet_id", "load_id", "author_id", "created_at", "loaded_at", "tweet", "label"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Messages from which one task removes repeats. Where rows hold strings it sorts them, at some 300
# bytes of memory each.
MESSAGES_PER_TASK = 200_000


def _one_per_message(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows``, computed from the stored rows ``table``, once per tweet_id.

    Strings of a large table are dealt to as many tasks as their number needs, so that more messages
    take more tasks, not larger ones. Counting the stored rows reads no column."""
    if any(isinstance(f.dataType, StringType) for f in rows.schema):
        tasks = math.ceil(table.count() / MESSAGES_PER_TASK)
        if tasks > rows.sparkSession.sparkContext.defaultParallelism:
            rows = rows.repartition(tasks, "tweet_id")
    return rows.dropDuplicates(["tweet_id"])


def messages(spark: SparkSession, folder: str, columns: Sequence[str] = TWEET_COLUMNS) -> DataFrame:
    """``tweets``, one row per tweet_id, with only ``columns`` (tweet_id always included).

    Rows sharing a tweet_id are exact copies, so keeping any one of them is exact."""
    cols = ["tweet_id"] + [c for c in columns if c != "tweet_id"]
    table = read_table(spark, folder, "tweets")
    return _one_per_message(table.select(*cols), table)


def labeled_messages(spark: SparkSession, folder: str, columns: Sequence[str] = ("tweet",)) -> DataFrame:
    """Messages with a valid label, with ``label_id`` added and the raw label dropped."""
    cols = [c for c in columns if c not in ("tweet_id", "label")]
    return (messages(spark, folder, ["tweet_id", "label", *cols])
            .withColumn("label_id", label_id("label"))
            .where(F.col("label_id").isNotNull())
            .drop("label"))


def scored_rows(spark: SparkSession, folder: str, epochs: Sequence[int] | None = None) -> DataFrame:
    """``run_scores`` with retried rows once. A (run_id, epoch, tweet_id) identifies a row."""
    df = read_table(spark, folder, "run_scores")
    if epochs is not None:
        df = df.where(F.col("epoch").isin(list(epochs)))
    return df.dropDuplicates(["run_id", "epoch", "tweet_id"])


def corrections(spark: SparkSession, folder: str) -> DataFrame:
    """``relabels`` with repeated rows once. A relabel_id identifies a row."""
    return read_table(spark, folder, "relabels").dropDuplicates(["relabel_id"])


def message_features(spark: SparkSession, folder: str, exprs: dict, where=None) -> DataFrame:
    """Per-message values computed on the stored rows, then one row per tweet_id.

    Rows sharing a tweet_id are exact copies, so every expression of a row has the same
    value on each copy. Computing the values (and applying ``where``, written over their
    names) before removing repeats means the de-duplication shuffle carries only these
    narrow results and only the rows that pass, never the raw texts."""
    raw = read_table(spark, folder, "tweets")
    df = raw.select("tweet_id", *[(F.col(e) if isinstance(e, str) else e).alias(n) for n, e in exprs.items()])
    if where is not None:
        df = df.where(where)
    return _one_per_message(df, raw)
