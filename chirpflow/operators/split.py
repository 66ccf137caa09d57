"""Seeded, unstratified train/test split with exact sizes.

Each row gets a pseudo-random key, the MD5 of ``"<seed>:<id>"``. Ranking by that key is a
permutation that depends only on the seed and the row id, never on partitioning, file layout
or row order, and it is reproducible across task retries. The first ``n_test`` ranks are
the test set. ``randomSplit`` is not used: its sizes vary with the partitioning.
"""

from __future__ import annotations

import math
import numbers

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.ranking import global_rank, hex_bucket


def test_count(n: int, test_size: float | int) -> int:
    """Rows in the test set: ``test_size`` itself when it is a whole number of rows, else
    ``ceil(test_size * n)`` in double precision. Either side empty is an error."""
    if isinstance(test_size, numbers.Integral) and not isinstance(test_size, bool):
        n_test = int(test_size)
    else:
        n_test = int(math.ceil(float(test_size) * n))
    if n_test <= 0 or n_test >= n:
        raise ValueError(
            f"test_size={test_size} with {n} rows gives {n_test} test and {n - n_test} train "
            "rows; both sides must be non-empty")
    return n_test


def permutation_key(seed: int, *cols: str):
    """Hex MD5 of ``seed:col1:col2...``: the sort key of a seeded permutation."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in cols]
    return F.md5(F.concat_ws(":", *parts))


def train_test_split(
    df: DataFrame,
    id_col: str = "tweet_id",
    test_size: float | int = 0.2,
    seed: int = 42,
    bucket_bits: int = 14,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``split_rank`` (1..n, test first).

    ``df`` is read twice; pass a materialized DataFrame. ``bucket_bits`` sets how many
    ordered hash buckets the numbering uses (2**bits small rows reach the driver)."""
    keyed = df.withColumn("_perm", permutation_key(seed, id_col))
    ranked, totals = global_rank(keyed, ["_perm", id_col], hex_bucket("_perm", bucket_bits),
                                 "split_rank")
    n = totals.get((), 0)
    n_test = test_count(n, test_size)
    return (ranked.withColumn("split", F.when(F.col("split_rank") <= n_test, F.lit("test"))
                              .otherwise(F.lit("train")))
            .drop("_perm"))
