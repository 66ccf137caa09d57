"""Shared steps of the jobs: prepared message views and table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions import clean_text, label_id, prediction, row_loss, tokenize
from chirpflow.session import new_work_dir
from chirpflow.sources.tables import message_features, read_table


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back, which also cuts lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_job_table(spark: SparkSession, job: str, df: DataFrame, name: str = "result") -> DataFrame:
    """Write ``df`` into a fresh folder of ``job`` and return it read back."""
    return write_table(df, f"{new_work_dir(spark, job)}/{name}")


def _with_text_features(spark: SparkSession, folder: str, exprs: dict, keep, where=None) -> DataFrame:
    """``message_features`` with the ``keep`` subset of ``clean_text``, ``tokens`` and ``n_tokens``.

    An array of tokens takes several times the memory of the text it comes from, so texts are
    split into tokens only after repeats are removed."""
    clean = clean_text("tweet")
    if "tokens" in keep:
        msgs = (message_features(spark, folder, exprs | {"clean_text": clean}, where)
                .withColumn("tokens", tokenize("clean_text")).withColumn("n_tokens", F.size("tokens")))
    else:
        feats = {"clean_text": clean, "n_tokens": F.size(tokenize(clean))}
        msgs = message_features(spark, folder, exprs | {k: feats[k] for k in keep}, where)
    return msgs.select("tweet_id", *exprs, *keep)


def tokenized_messages(spark: SparkSession, folder: str, extra=("label",),
                       keep=("clean_text", "tokens", "n_tokens"), where=None) -> DataFrame:
    """Messages with the ``keep`` subset of ``clean_text``, ``tokens`` and ``n_tokens``
    (null tweets: no tokens) and the stored columns ``extra``; ``where`` is on the latter."""
    return _with_text_features(spark, folder, {c: c for c in extra}, keep, where)


def labeled_tokens(spark: SparkSession, folder: str, extra=(), keep=("clean_text", "tokens", "n_tokens")) -> DataFrame:
    """Messages with a label id, with the ``keep`` text features and columns ``extra``."""
    exprs = {c: c for c in extra} | {"label_id": label_id("label")}
    return _with_text_features(spark, folder, exprs, keep, F.col("label_id").isNotNull())


def message_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``(tweet_id, label_id)`` for every message; label_id null without a valid label.
    The id is computed before repeats are removed, so only two numbers are shuffled."""
    return message_features(spark, folder, {"label_id": label_id("label")})


def scored(spark: SparkSession, folder: str, epochs=None, labeled_only: bool = True) -> DataFrame:
    """Logged scores, retried rows once, joined to their message's label id.

    Both sides are hash-partitioned by tweet_id once: run_scores is repartitioned by
    tweet_id before its repeats are removed, so the de-duplication and the join reuse it."""
    runs = read_table(spark, folder, "run_scores")
    if epochs is not None:
        runs = runs.where(F.col("epoch").isin(list(epochs)))
    runs = runs.repartition("tweet_id").dropDuplicates(["tweet_id", "run_id", "epoch"])
    labels = message_labels(spark, folder)
    if labeled_only:
        labels = labels.where(F.col("label_id").isNotNull())
    out = runs.join(labels, "tweet_id", "inner")
    return (out.withColumn("prediction", prediction("logits"))
            .withColumn("loss", F.when(F.col("label_id").isNotNull(), row_loss("logits", "label_id"))))
