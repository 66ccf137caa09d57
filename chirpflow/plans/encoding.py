"""Token ids, embeddings and padded batches against the stored model vocabulary.

Token lookups are equi-joins of exploded (message, position, token) rows with the
vocabulary. The vocabulary is broadcast only after its row count has been checked against
a limit; otherwise the join shuffles by token and adaptive execution splits the
partitions of frequent tokens. Messages come hash-partitioned by tweet_id, and a
broadcast join keeps that partitioning, so gathering ids back per message adds no
second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions import label_id
from chirpflow.operators.batches import ordered_batches, pad_batches as pad_rows
from chirpflow.operators.vocab import (BROADCAST_VOCAB_ROWS, UNK_ID, encode_tokens as encode, maybe_broadcast,
                                       n_unknown)
from chirpflow.plans.cleaning import LABEL_ID_SQL_EXPR, MESSAGES_SQL, TOKENS_SQL_EXPR
from chirpflow.plans.common import tokenized_messages
from chirpflow.sources.tables import read_table
from chirpflow.session import checkpointed

# Embedding tables up to this many rows are broadcast to the lookup join (80 MB at 100 values).
BROADCAST_EMBEDDING_ROWS = 200_000


def encoded_messages(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """Every message (one per tweet_id) with ``ids`` under the stored model vocabulary."""
    msgs = tokenized_messages(spark, folder, tuple(c for c in keep if c not in ("tokens",)), keep=("tokens",))
    vocab = read_table(spark, folder, "model_vocab")
    return encode(msgs, vocab, keep=tuple(keep))


def encode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's token ids (unknown tokens as 1) and how many are unknown."""
    return encoded_messages(spark, folder).select("tweet_id", "ids", n_unknown("ids").alias("n_unknown"))


_VOCAB_IDS_SQL = (
    f"(WITH m AS (SELECT tweet_id, {TOKENS_SQL_EXPR} AS tokens FROM {MESSAGES_SQL}), "
    f"o AS (SELECT tweet_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM m), "
    f"e AS (SELECT o.tweet_id, list(coalesce(v.token_id, 1) ORDER BY o.pos) AS ids FROM o "
    f"LEFT JOIN model_vocab v USING (token) GROUP BY o.tweet_id) "
    f"SELECT m.tweet_id, coalesce(e.ids, []::BIGINT[]) AS ids FROM m LEFT JOIN e USING (tweet_id))")

ENCODE_TOKENS_SQL = (f"SELECT tweet_id, ids, CAST(len(list_filter(ids, lambda x: x = 1)) AS INTEGER) "
                     f"AS n_unknown FROM {_VOCAB_IDS_SQL}")


def embed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message and token position with that id's stored embedding vector."""
    vocab = read_table(spark, folder, "model_vocab").select("token", "token_id")
    emb = read_table(spark, folder, "model_embeddings").select("token_id", "vector")
    emb = maybe_broadcast(emb, emb.count(), BROADCAST_EMBEDDING_ROWS)
    occ = tokenized_messages(spark, folder, (), keep=("tokens",)).select(
        "tweet_id", F.posexplode("tokens").alias("pos", "token"))
    ids = (occ.join(maybe_broadcast(vocab, vocab.count(), BROADCAST_VOCAB_ROWS), "token", "left")
           .select("tweet_id", "pos", F.coalesce("token_id", F.lit(UNK_ID)).alias("token_id")))
    return ids.join(emb, "token_id").select("tweet_id", F.col("pos").cast("int").alias("pos"),
                                            "token_id", "vector")


EMBED_TOKENS_SQL = (f"WITH o AS (SELECT tweet_id, CAST(generate_subscripts(ids, 1) - 1 AS INTEGER) AS pos, "
                    f"unnest(ids) AS token_id FROM {_VOCAB_IDS_SQL}) "
                    f"SELECT o.tweet_id, o.pos, o.token_id, e.vector FROM o JOIN model_embeddings e USING (token_id)")


def pad_batches(spark: SparkSession, folder: str, batch_size: int = 32) -> DataFrame:
    """Messages in tweet_id order in batches of ``batch_size``, ids right-padded with 0 to
    the batch's longest."""
    ids = checkpointed(encoded_messages(spark, folder))
    batched = ordered_batches(ids, "tweet_id", batch_size)
    return pad_rows(batched, "ids", "padded").select("tweet_id", "batch_id", "slot", "padded")


_BATCHED_SQL = (f"(SELECT *, CAST((p - 1) // 32 AS BIGINT) AS batch_id, CAST((p - 1) % 32 AS INTEGER) AS slot "
                f"FROM (SELECT *, row_number() OVER (ORDER BY tweet_id) AS p FROM {_VOCAB_IDS_SQL}))")

PAD_BATCHES_SQL = (f"SELECT tweet_id, batch_id, slot, list_concat(ids, list_transform(range(CAST("
                   f"max(len(ids)) OVER (PARTITION BY batch_id) - len(ids) AS BIGINT)), lambda x: CAST(0 AS BIGINT))) "
                   f"AS padded FROM {_BATCHED_SQL}")


def padding_overhead(spark: SparkSession, folder: str, batch_size: int = 32) -> DataFrame:
    """Per scoring batch: rows, padded length, real and padded token slots.

    An ids array has one entry per token, so only token counts are needed: no lookup."""
    lengths = checkpointed(tokenized_messages(spark, folder, (), keep=("n_tokens",)))
    batched = ordered_batches(lengths, "tweet_id", batch_size)
    per_batch = batched.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("n_tokens").cast("int").alias("max_len"),
        F.sum("n_tokens").cast("long").alias("real_tokens"))
    slots = (F.col("n_rows") * F.col("max_len")).cast("long")
    return per_batch.select(
        "batch_id", "n_rows", "max_len", "real_tokens", slots.alias("slots"),
        F.try_divide((slots - F.col("real_tokens")).cast("double"), slots.cast("double")).alias("pad_share"))


PADDING_OVERHEAD_SQL = (f"SELECT batch_id, count(*) AS n_rows, CAST(max(len(ids)) AS INTEGER) AS max_len, "
                        f"sum(len(ids)) AS real_tokens, count(*) * max(len(ids)) AS slots, "
                        f"(count(*) * max(len(ids)) - sum(len(ids))) / nullif(count(*) * max(len(ids)), 0) "
                        f"AS pad_share FROM {_BATCHED_SQL} GROUP BY batch_id")


def model_vocab_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per class (and one row for messages without a label id): token occurrences the
    stored vocabulary does not know."""
    enc = encoded_messages(spark, folder, keep=("label",))
    rows = enc.select(label_id("label").alias("label_id"), F.size("ids").alias("n"),
                      n_unknown("ids").alias("u"))
    n_tok = F.sum("n").cast("long")
    return rows.groupBy("label_id").agg(
        F.count(F.lit(1)).alias("n_rows"), n_tok.alias("n_tokens"),
        F.sum("u").cast("long").alias("n_unknown"),
        F.try_divide(F.sum("u").cast("double"), n_tok.cast("double")).alias("unknown_share"),
        F.sum(((F.col("n") > 0) & (F.col("u") == F.col("n"))).cast("long")).alias("n_all_unknown"))


MODEL_VOCAB_COVERAGE_SQL = (
    f"WITH e AS (SELECT i.ids, l.label_id FROM {_VOCAB_IDS_SQL} i JOIN (SELECT tweet_id, "
    f"{LABEL_ID_SQL_EXPR} AS label_id FROM {MESSAGES_SQL}) l USING (tweet_id)), "
    f"c AS (SELECT label_id, len(ids) AS n, len(list_filter(ids, lambda x: x = {UNK_ID})) AS u FROM e) "
    f"SELECT label_id, count(*) AS n_rows, sum(n) AS n_tokens, sum(u) AS n_unknown, "
    f"sum(u) / nullif(sum(n), 0) AS unknown_share, sum(CASE WHEN n > 0 AND u = n THEN 1 ELSE 0 END) "
    f"AS n_all_unknown FROM c GROUP BY label_id")
