"""Preparing labeled messages for training: split, vocabulary and batches.

``prepare_messages`` is the core: it cleans and tokenizes texts, keeps rows with a valid
label id, writes that table, splits it with a seeded hash permutation of exact sizes, and
builds the vocabulary of the train rows in first-occurrence order. Every intermediate is
written below the session's shared checkpoint folder and read back, which both cuts
lineage and lets later steps (training, evaluation) rerun from the written tables alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions import clean_text, label_id, tokenize
from chirpflow.operators.batches import epoch_batches, split_order_batches
from chirpflow.operators.split import train_test_split as split_rows
from chirpflow.operators.vocab import build_vocab as vocab_of
from chirpflow.plans.cleaning import LABEL_ID_SQL_EXPR, MESSAGES_SQL, TOKENS_SQL_EXPR, CLEAN_SQL_EXPR
from chirpflow.plans.common import write_table
from chirpflow.session import checkpointed, new_work_dir
from chirpflow.sources.tables import messages

PREPARED_COLUMNS = ["tweet_id", "clean_text", "tokens", "label_id", "split", "split_rank"]


@dataclass
class Prepared:
    """Written outputs of one preparation run."""
    folder: str
    rows: DataFrame
    vocab: DataFrame

    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def labeled_rows(raw: DataFrame, id_col: str = "tweet_id", text_col: str = "tweet",
                 label_col: str = "label") -> DataFrame:
    """``(id, clean_text, tokens, label_id)`` for rows with a valid label; a null text
    cleans to ''."""
    clean = F.coalesce(clean_text(text_col), F.lit(""))
    return (raw.select(F.col(id_col), clean.alias("clean_text"), label_id(label_col).alias("label_id"))
            .where(F.col("label_id").isNotNull())
            .select(id_col, "clean_text", tokenize("clean_text").alias("tokens"), "label_id"))


def prepare_messages(labeled: DataFrame, folder: str, id_col: str = "tweet_id",
                     test_size: float | int = 0.2, seed: int = 42) -> Prepared:
    """Split ``labeled`` rows and build the train vocabulary; write both under ``folder``.

    Writes ``folder/labeled``, ``folder/prepared`` and ``folder/vocab``."""
    base = write_table(labeled, f"{folder}/labeled")
    split = split_rows(base, id_col=id_col, test_size=test_size, seed=seed)
    rows = write_table(split.select(id_col, "clean_text", "tokens", "label_id", "split", "split_rank"),
                       f"{folder}/prepared")
    train = rows.where(F.col("split") == "train")
    vocab = write_table(vocab_of(train, "tokens", "split_rank"), f"{folder}/vocab")
    return Prepared(folder, rows, vocab)


def load_prepared(spark: SparkSession, folder: str) -> Prepared:
    """The outputs that ``prepare_messages`` wrote under ``folder``, also in a later session."""
    return Prepared(folder, spark.read.parquet(f"{folder}/prepared"), spark.read.parquet(f"{folder}/vocab"))


def prepare_table(spark: SparkSession, folder: str, messages_df: DataFrame | None = None,
                  test_size: float | int = 0.2, seed: int = 42, job: str = "prepare_tweets_table") -> Prepared:
    """Prepare the loaded messages (one per tweet_id) into a fresh work folder."""
    msgs = messages_df if messages_df is not None else messages(spark, folder, ["tweet", "label"])
    return prepare_messages(labeled_rows(msgs), new_work_dir(spark, job), test_size=test_size, seed=seed)


def prepare_tweets_table(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared training rows: clean text, tokens, label id, split and split rank.

    Writes the prepared table and the train vocabulary; returns the prepared table."""
    return prepare_table(spark, folder).rows


def train_test_split(spark: SparkSession, folder: str, test_size: float | int = 0.2,
                     seed: int = 42) -> DataFrame:
    """Seeded, exact-size split of the labeled messages: tweet_id, split, split_rank."""
    ids = checkpointed(messages(spark, folder, ["label"])
                       .select("tweet_id", label_id("label").alias("label_id"))
                       .where(F.col("label_id").isNotNull()).select("tweet_id"))
    return split_rows(ids, "tweet_id", test_size, seed).select("tweet_id", "split", "split_rank")


def build_vocab(spark: SparkSession, folder: str) -> DataFrame:
    """The train vocabulary of one preparation run: <PAD>=0, <UNK>=1, then first-seen order."""
    return prepare_table(spark, folder, job="build_vocab").vocab


def assign_batches(spark: SparkSession, folder: str, epochs=(1, 2, 3, 4, 5), batch_size: int = 32,
                   seed: int = 42) -> DataFrame:
    """Train batches per epoch, reshuffled each epoch, and test batches in split order."""
    ids = checkpointed(messages(spark, folder, ["label"])
                       .select("tweet_id", label_id("label").alias("label_id"))
                       .where(F.col("label_id").isNotNull()).select("tweet_id"))
    split = checkpointed(split_rows(ids, "tweet_id", 0.2, seed))
    train = split.where(F.col("split") == "train").select("tweet_id", "split")
    test = (split_order_batches(split.where(F.col("split") == "test"), "split_rank", batch_size)
            .select("tweet_id", "split", F.lit(0).alias("epoch"), "batch_id", "slot"))
    trained = epoch_batches(train, list(epochs), batch_size, seed).select(
        "tweet_id", "split", "epoch", "batch_id", "slot")
    return trained.unionByName(test)


# DuckDB versions: the same hash permutation, ranked with plain window functions.
_LABELED_IDS_SQL = f"(SELECT tweet_id FROM {MESSAGES_SQL} WHERE {LABEL_ID_SQL_EXPR} IS NOT NULL)"
_SPLIT_SQL = (
    f"(SELECT tweet_id, CAST(row_number() OVER (ORDER BY md5(concat_ws(':', '42', tweet_id)), tweet_id) "
    f"AS BIGINT) AS split_rank, count(*) OVER () AS n FROM {_LABELED_IDS_SQL})")
TRAIN_TEST_SPLIT_SQL = (
    f"SELECT tweet_id, CASE WHEN split_rank <= ceil(CAST(0.2 AS DOUBLE) * n) THEN 'test' ELSE 'train' END "
    f"AS split, split_rank FROM {_SPLIT_SQL}")

ASSIGN_BATCHES_SQL = (
    f"WITH s AS ({TRAIN_TEST_SPLIT_SQL}), "
    f"tr AS (SELECT tweet_id, split, CAST(e AS INTEGER) AS epoch, row_number() OVER (PARTITION BY e "
    f"ORDER BY md5(concat_ws(':', '42', e, tweet_id)), tweet_id) AS p FROM s, range(1, 6) r(e) "
    f"WHERE split = 'train'), "
    f"te AS (SELECT tweet_id, split, 0 AS epoch, split_rank AS p FROM s WHERE split = 'test') "
    f"SELECT tweet_id, split, epoch, CAST((p - 1) // 32 AS BIGINT) AS batch_id, "
    f"CAST((p - 1) % 32 AS INTEGER) AS slot FROM (SELECT * FROM tr UNION ALL SELECT * FROM te)")

PREPARE_TWEETS_TABLE_SQL = (
    f"WITH s AS ({TRAIN_TEST_SPLIT_SQL}), m AS (SELECT tweet_id, coalesce({CLEAN_SQL_EXPR}, '') AS clean_text, "
    f"{TOKENS_SQL_EXPR} AS tokens, {LABEL_ID_SQL_EXPR} AS label_id FROM {MESSAGES_SQL}) "
    f"SELECT m.tweet_id, m.clean_text, m.tokens, m.label_id, s.split, s.split_rank FROM m JOIN s USING (tweet_id)")

BUILD_VOCAB_SQL = (
    f"WITH p AS ({PREPARE_TWEETS_TABLE_SQL}), "
    f"o AS (SELECT split_rank, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM p "
    f"WHERE split = 'train'), f AS (SELECT token, min(split_rank * 16777216 + pos) AS first FROM o GROUP BY token) "
    f"SELECT '<PAD>' AS token, CAST(0 AS BIGINT) AS token_id UNION ALL SELECT '<UNK>', 1 "
    f"UNION ALL SELECT token, CAST(1 + row_number() OVER (ORDER BY first) AS BIGINT) FROM f")
