"""Vocabulary building and token-id encoding.

A vocabulary is a DataFrame ``(token string, token_id bigint)`` with ``<PAD>``=0 and
``<UNK>``=1, then every distinct train token from 2 in order of first occurrence (by the
row's rank, then position in the row). There is no frequency cut-off and no size cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpflow.operators.ranking import range_ranked

PAD, UNK = "<PAD>", "<UNK>"
PAD_ID, UNK_ID = 0, 1

# First occurrence packs (row rank, position) into one long so the per-token minimum is a
# plain hash aggregate: rank * 2**24 + position. Exact while rows hold fewer than 2**24
# tokens and ranks stay below 2**39.
_POS_BITS = 24

# Vocabularies up to this many rows are broadcast to the encoding join; larger ones use a
# shuffle join, where adaptive execution splits the partitions of frequent tokens.
BROADCAST_VOCAB_ROWS = 1_000_000

VOCAB_SCHEMA = T.StructType([T.StructField("token", T.StringType(), False),
                             T.StructField("token_id", T.LongType(), False)])


def reserved_rows(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(PAD, PAD_ID), (UNK, UNK_ID)], VOCAB_SCHEMA)


def first_occurrences(rows: DataFrame, tokens_col: str = "tokens", rank_col: str = "split_rank") -> DataFrame:
    """``(token, first)`` for every distinct token; ``first`` orders tokens by first sight."""
    occ = rows.select(F.col(rank_col).cast("long").alias("_r"),
                      F.posexplode(tokens_col).alias("_pos", "token"))
    occ = occ.where(~F.col("token").isin(PAD, UNK))
    first = F.shiftleft(F.col("_r"), _POS_BITS) + F.col("_pos")
    return occ.groupBy("token").agg(F.min(first).alias("first"))


def build_vocab(
    rows: DataFrame,
    tokens_col: str = "tokens",
    rank_col: str = "split_rank",
) -> DataFrame:
    """Vocabulary of ``rows`` (usually the train split), ids in first-occurrence order.

    The distinct-token table is numbered in range-partitioned buckets of first
    occurrence, whose bounds Spark samples from the data, so early rows, which introduce
    most tokens, do not all land in one bucket."""
    spark = rows.sparkSession
    first = first_occurrences(rows, tokens_col, rank_col)
    ranked = range_ranked(first, ["first"], "_rank")
    vocab = ranked.select("token", (F.col("_rank") + 1).alias("token_id"))
    return reserved_rows(spark).unionByName(vocab)


def maybe_broadcast(df: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """Broadcast ``df`` when its row count is known to be at most ``limit``."""
    return F.broadcast(df) if n_rows <= limit else df


def encode_tokens(
    df: DataFrame,
    vocab: DataFrame,
    tokens_col: str = "tokens",
    id_col: str = "tweet_id",
    keep: tuple[str, ...] = (),
    out_col: str = "ids",
    vocab_rows: int | None = None,
    broadcast_limit: int = BROADCAST_VOCAB_ROWS,
) -> DataFrame:
    """Replace ``tokens_col`` by ``ids`` (array<bigint>); absent tokens get ``<UNK>``=1.

    One row per ``id_col`` value (which must be unique), keeping the columns ``keep``. The
    vocabulary is never extended. Tokens are exploded with their position, looked up with an
    equi-join, and gathered back per row in position order."""
    n_vocab = vocab.count() if vocab_rows is None else vocab_rows
    lookup = maybe_broadcast(vocab.select("token", "token_id"), n_vocab, broadcast_limit)
    occ = df.select(id_col, *keep, F.posexplode_outer(tokens_col).alias("_pos", "token"))
    joined = occ.join(lookup, "token", "left")
    item = F.when(F.col("_pos").isNotNull(),
                  F.struct(F.col("_pos"), F.coalesce(F.col("token_id"), F.lit(UNK_ID)).alias("id")))
    grouped = joined.groupBy(id_col).agg(
        *[F.first(c).alias(c) for c in keep],
        F.array_sort(F.collect_list(item)).alias("_items"))
    return grouped.select(id_col, *keep,
                          F.transform("_items", lambda x: x["id"]).cast("array<bigint>").alias(out_col))


def n_unknown(ids_col: str = "ids"):
    """Count of ``<UNK>`` ids in an ids array."""
    return F.size(F.filter(ids_col, lambda x: x == F.lit(UNK_ID))).cast("int")
