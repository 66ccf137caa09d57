"""Ordered numbering and running sums against plain Python, across many buckets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from chirpflow.operators import ranking
from chirpflow.operators.ranking import range_ranked, running_offsets


def test_range_ranked_matches_sorted_positions(spark):
    rng = random.Random(7)
    keys = rng.sample(range(10_000_000), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(5)
    got = {r["k"]: r["pos"] for r in range_ranked(df, ["k"], "pos", rows_per_bucket=97).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_running_offsets_match_prefix_sums(spark):
    rng = random.Random(3)
    rows = [(f"k{rng.randrange(10**9):09d}", rng.randrange(0, 50)) for _ in range(800)]
    rows = list({k: (k, n) for k, n in rows}.values())
    df = spark.createDataFrame(rows, "key string, n long")
    got = {r["key"]: r["_offset"] for r in running_offsets(df, "key", "n", n_parts=13).collect()}
    total, want = 0, {}
    for k, n in sorted(rows):
        want[k] = total
        total += n
    assert got == want


def test_running_offsets_of_many_aggregated_rows(spark):
    """Range bounds are sampled anew on every evaluation; offsets must not mix two of them."""
    rows = (spark.range(400_000).groupBy((F.col("id") % 200_000).alias("k"))
            .agg(F.count("*").alias("n"), F.max(F.sha2(F.col("id").cast("string"), 256)).alias("wide")))
    wrong = running_offsets(rows, "k", "n").where(F.col("_offset") != 2 * F.col("k")).count()
    assert wrong == 0


def test_more_rows_are_numbered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 100)
    df = spark.range(4000).select("id", (F.col("id") % 2).alias("side"))
    ranked, _ = ranking.global_rank(df, ["id"], F.floor(F.col("id") / 10), "pos", group_cols=["side"])
    assert ranked.where(F.col("pos") != F.floor(F.col("id") / 2) + 1).count() == 0
    sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000 and len(sizes) > 20 and max(sizes) < 400
