"""Near copies and near vectors against brute force, components, and the pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chirpflow.llm import jaccard_join, vector_links
from chirpflow.operators.components import connected_components


def components(ids, linked):
    """Smallest id reachable, by brute force over all pairs."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in range(len(ids)):
        for b in range(a):
            if linked(a, b):
                x, y = find(ids[a]), find(ids[b])
                root[max(x, y)] = min(x, y)
    return [find(i) for i in ids]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 300), (300, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {i: 1 for i in range(2, 61)} | {i: 100 for i in range(101, 160)} | {300: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


@pytest.fixture(scope="module")
def copies():
    """Texts of many lengths with groups of near copies, and one large group around a text."""
    rng = np.random.default_rng(5)
    texts = []
    for size in (3, 7, 12, 30, 60, 130, 400):
        for _ in range(4):
            base = [f"w{x}" for x in rng.integers(0, 4000, size)]
            for edits in (0, 0, 1, 2, max(1, size // 45), max(1, size // 30)):
                near = list(base)
                for at in rng.integers(0, size, edits):
                    near[at] = f"e{rng.integers(10**6)}"
                texts.append(" ".join(near))
    base = [f"b{x}" for x in range(120)]
    for _ in range(60):
        near = list(base)
        for at in rng.integers(0, 120, int(rng.integers(1, 5))):
            near[at] = f"e{rng.integers(10**6)}"
        texts.append(" ".join(near).upper())
    return [*texts, None, "", "  \n", "one", "One", "one two", "one  two"]


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_jaccard_groups(spark, copies, width, percent, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 16)  # so that the large group is split

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [shingles(t) for t in copies]

    def linked(a, b):
        common = len(sets[a] & sets[b])
        return common and 100 * common >= percent * len(sets[a] | sets[b])

    ids = [int(i) for i in np.random.default_rng(6).permutation(len(copies))]
    docs = spark.createDataFrame(list(zip(ids, copies, ids)), "doc_id long, text string, set_id long").repartition(7)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           jaccard_join.jaccard_groups(docs, width=width, percent=percent).collect()}
    assert got == {i: (len(s), c) for i, s, c in zip(ids, sets, components(ids, linked))}


def test_jaccard_groups_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "only here"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in jaccard_join.jaccard_groups(docs).collect())
    assert got == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 2)]
    assert jaccard_join.jaccard_groups(docs.limit(0)).count() == 0


def test_linked_vectors(spark):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((900, 24))
    x[100:400] = x[0] + 0.12 * rng.standard_normal((300, 24))  # one large group
    x[400:600] = x[600:800] * 3 + 0.2 * rng.standard_normal((200, 24))
    x[850:] = x[849]
    vectors = [v.tolist() for v in x] + [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0]]
    ids = [int(i) for i in rng.permutation(len(vectors))]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = np.zeros((len(vectors),) * 2, bool)
    near[:900, :900] = unit @ unit.T >= 0.95
    near[-2:, -2:] = True
    np.fill_diagonal(near, False)
    df = spark.createDataFrame(list(zip(ids, vectors)), "vec_id long, embedding array<double>").withColumn("copies", F.lit("x"))
    got = {r.vec_id: r for r in vector_links.link_vectors(df).collect()}
    links = np.array([got[i].n_links for i in ids])
    want = near.sum(axis=1)
    assert (links <= want).all() and links.sum() >= 0.99 * want.sum()
    right = [got[i].component_id == c for i, c in zip(ids, components(ids, lambda a, b: near[a, b]))]
    assert np.mean(right) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert vector_links.link_vectors(df.limit(0)).count() == 0


def test_projections_reach_the_stated_recall():
    """Pairs exactly at the cosine limit get enough collisions as often as promised."""
    rng, cosine = np.random.default_rng(8), 0.95
    plan = vector_links.Projections.calibrate(1_000_000, cosine)
    a = rng.standard_normal((2_000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.standard_normal(a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = cosine * a + np.sqrt(1 - cosine ** 2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    (cells_a, at_a), (cells_b, at_b) = plan.apply(a), plan.apply(b)
    collisions = ((cells_a == cells_b) & (np.abs(at_a - at_b) <= plan.window)).sum(axis=0)
    assert (collisions >= vector_links.MIN_COLLISIONS).mean() > vector_links.RECALL - 0.02


def test_pipeline_stages(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, folder)
            assert kept.columns == docs.columns, name
            assert 0 < kept.count() <= docs.count()
            docs = spark.createDataFrame(kept.toPandas(), docs.schema)
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
