"""Near-duplicate embedding vectors, found by counting collisions of projections.

The vectors are sorted along many random one-dimensional projections. Two vectors collide in
a projection when one lies in the window centred on the other; close vectors collide often,
others rarely. Each projection has its own random hyperplanes that cut it into cells, so a
window holds a few hundred vectors however many there are. Pairs with enough collisions
are verified by cosine in double precision. The number of projections follows from the
collision probability at the cosine limit, so that a pair at the limit is found with the
stated probability and closer pairs almost surely.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.components import block_pairs
from chirpflow.llm.tables import materialize, read_table
from chirpflow.operators.components import connected_components
from chirpflow.session import ship_package

# Vectors per cell, on average, and rows of a large cell compared in one task, per side.
CELL_ROWS = 256
BLOCK_ROWS = 512
# Collisions that make a pair a candidate, and the share of pairs at the limit that get them.
MIN_COLLISIONS = 2
RECALL = 0.99


@dataclass(frozen=True)
class Projections:
    """How many projections and cells to use for ``rows`` vectors and a cosine limit."""

    count: int
    planes: int
    window: float

    @classmethod
    def calibrate(cls, rows: int, cosine: float) -> Projections:
        planes = min(30, max(0, math.ceil(math.log2(max(1, rows) / CELL_ROWS))))
        distance = math.sqrt(2 - 2 * cosine)
        window = 2 * distance  # two standard deviations of the projected difference
        collide = math.erf(math.sqrt(2)) * (1 - math.acos(cosine) / math.pi) ** planes
        count = MIN_COLLISIONS
        while sum(math.comb(count, k) * collide ** k * (1 - collide) ** (count - k)
                  for k in range(MIN_COLLISIONS)) > 1 - RECALL:
            count += 1
        return cls(count, planes, window)

    def apply(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell and position of each unit vector (columns) in each projection (rows)."""
        directions = np.random.default_rng(units.shape[1]).standard_normal(
            (self.count * (self.planes + 1), units.shape[1]))
        values = (directions @ units.T).reshape(self.count, self.planes + 1, len(units))
        bits = (values[:, 1:] > 0).astype(np.int64)
        return np.einsum("cpn,p->cn", bits, 1 << np.arange(self.planes)), values[:, 0]


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(projections: Projections):
    """One row per vector and projection, with its cell."""
    def work(batches):
        for rows in batches:
            for size, same in rows.groupby(rows.vector.map(len)):
                cells, _ = projections.apply(_units(same.vector))
                for p in range(projections.count):
                    yield pd.DataFrame({"id": same.id, "size": size, "projection": p, "cell": cells[p]})
    return work


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n items, the smallest item it is linked to through pairs (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _count_block(projections: Projections, cosine: float):
    """Links found in one block: per vector the number of linked vectors and, to join the
    components, the smallest one it is linked to."""
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        here, units = int(rows.projection.iat[0]), _units(rows.vector)
        cells, places = projections.apply(units)
        order = np.argsort(places[here], kind="stable")
        at = places[here][order]
        stop = np.searchsorted(at, at + projections.window, side="right")
        n_after = stop - np.arange(len(at)) - 1
        a = np.repeat(np.arange(len(at)), n_after)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n_after) - n_after, n_after)
        a, b = order[a], order[b]
        if rows.block_i.iat[0] != rows.block_j.iat[0]:
            part = rows.block_part.to_numpy()
            a, b = a[part[a] != part[b]], b[part[a] != part[b]]
        collisions = np.zeros(len(a), np.int16)
        for p in range(projections.count):
            hit = (cells[p][a] == cells[p][b]) & (np.abs(places[p][a] - places[p][b]) <= projections.window)
            if p < here:  # the pair belongs to its first projection
                a, b, collisions = a[~hit], b[~hit], collisions[~hit]
            else:
                collisions += hit
        a, b = a[collisions >= MIN_COLLISIONS], b[collisions >= MIN_COLLISIONS]
        linked = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
        a, b = a[linked], b[linked]
        copies = rows.copies.to_numpy()
        links = (np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))).astype(np.int64)
        ids = rows.id.to_numpy()
        return pd.DataFrame({"id": ids, "links": links, "smallest": ids[_smallest_linked(len(rows), a, b)]}
                            )[links > 0]
    return work


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite part, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.95) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows of equal length link when the cosine of their vectors is ``cosine`` or more.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id
    reachable by links, and the row with that id is kept. Vectors without a direction
    link with nothing and are kept. Equal vectors are worked on once. Rows without an id take
    no part: no links, no component, not kept."""
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable_row = F.col("id").isNotNull() & usable(F.col("vector"))
    keyed = materialize(
        rows.withColumn("vector", F.when(usable_row, F.col("vector")))
        .withColumn("k1", F.when(usable_row, F.xxhash64("vector", F.lit(1))))
        .withColumn("k2", F.when(usable_row, F.xxhash64(F.lit(2), "vector"))), "vectors")
    distinct = materialize(
        keyed.where("k1 is not null").groupBy("k1", "k2")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "distinct_vectors")
    projections = Projections.calibrate(distinct.count(), cosine)

    cells = materialize(distinct.select("id", "vector").mapInPandas(
        _cells(projections), "id long, size int, projection int, cell long"), "cells")
    key = ["size", "projection", "cell"]
    full = cells.groupBy(*key).agg(F.count("*").alias("rows")).where("rows > 1")
    placed = cells.join(full, key).join(distinct.select("id", "copies", "vector"), "id")
    counted = materialize(
        block_pairs(placed, "id", F.col("rows"), BLOCK_ROWS).groupBy(*key, "block_i", "block_j")
        .applyInPandas(_count_block(projections, cosine), "id long, links long, smallest long"), "vector_links")

    components = connected_components(counted, "id", "smallest").withColumnRenamed("node", "id")
    described = (distinct.select("k1", "k2", "id", "copies")
                 .join(counted.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                 .join(components, "id", "left")
                 .select("k1", "k2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "id").alias("component_id")))
    return (keyed.select("id", "k1", "k2").join(described, ["k1", "k2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embedding vectors with a cosine of 0.95 or more."""
    return link_vectors(read_table(spark, folder, "embeddings"))
