"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.session import new_work_dir


def _stored(edges: DataFrame, job: str) -> DataFrame:
    """``edges`` written once below the shared folder and read back, which cuts the lineage."""
    path = new_work_dir(edges.sparkSession, job)
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of each component;
    ``component`` is the smallest node id reachable. Ids are integers.

    Alternates large-star and small-star steps: each node's larger neighbours, then its
    smaller ones, are linked to its smallest neighbour until only stars remain, which takes
    a number of rounds logarithmic in the longest chain. Every step is a grouped minimum
    and a join, so a node with many links is spread over tasks."""
    edges = _stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct(),
        "links")
    state = _checksum(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.join(lowest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = _stored(large, "links")
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v <> m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.withColumnRenamed("m", "v")).distinct())
        edges = _stored(small, "links")
        before, state = state, _checksum(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _checksum(edges: DataFrame) -> tuple:
    """Changes whenever the set of edges changes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40)),
                           F.bit_xor(F.xxhash64("v", "u"))).first())
