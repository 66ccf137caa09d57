"""The language model: exact counts, probabilities that sum to one, and what it learns."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chirpflow.llm import language_score
from chirpflow.llm.language_score import WIDTH, Trainer, _softmax, score_texts


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up sentences in which each word settles the next, and odd rows."""
    rng = np.random.default_rng(13)
    follow = {"red": "house", "house": "near", "near": "water", "green": "boat", "boat": "on", "on": "land"}
    rows = []
    for i in range(400):
        words = []
        while len(words) < 60:
            word = rng.choice(["red", "green"])
            while word:
                words.append(str(word))
                word = follow.get(word)
        rows.append((i, " ".join(words), i % 5 > 0))
    rows += [(500, None, True), (501, "", False), (502, "Red  HOUSE\nunheard", False), (503, "word " * 30_000, False),
             (None, "red house", None), rows[1]]
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, learn boolean, score string")


def test_counts_and_gain(docs, monkeypatch):
    monkeypatch.setattr(language_score, "BLOCK_WORDS", 5)  # several blocks a task
    rows = docs.select("doc_id", "text", "learn").collect()
    tokens = [[*(r.text or "").lower().split(), None] for r in rows]
    counts = Counter(t for r, words in zip(rows, tokens) if r.learn for t in words)
    total = sum(counts.values())
    found = sorted(score_texts(docs).collect(), key=str)
    want = sorted(((r.doc_id, len(words), sum(w in counts for w in words), total, sum(
        math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words))
        for r, words in zip(rows, tokens)), key=str)
    assert [tuple(r)[:4] for r in found] == [w[:4] for w in want]
    assert np.allclose([r.base_score for r in found], [w[4] for w in want])
    unseen = [r for r in found if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 5 == 0]
    assert sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)


def test_word_probabilities_sum_to_one(spark, docs):
    """One-word texts: the probabilities of all words after the start, of the end there, and of
    one unheard word per class of rarer words."""
    learn = docs.where("learn").select("doc_id", "text", "learn")
    words = sorted({w for r in learn.collect() for w in (r.text or "").split()})
    probes = spark.createDataFrame([(1000 + i, w, False) for i, w in enumerate(words)] + [(1999, "", False)], learn.schema)
    scores = {r.doc_id: r.score for r in score_texts(learn.unionByName(probes)).where("doc_id >= 1000").collect()}
    # A one-word text also holds its end, whose probability after the word is below one.
    assert sum(10 ** s for s in scores.values()) < 1.0 + 1e-6
    assert 10 ** scores[1999] < 0.2


def test_training_step_follows_the_gradient():
    rng = np.random.default_rng(3)
    rows = [rng.integers(0, 20, 50).astype(np.uint16) for _ in range(2)]
    prior, outcomes = rng.normal(-4, 1, (50, WIDTH)).astype(np.float32), rng.integers(0, WIDTH, 50)
    trainer = Trainer(np.zeros((20, WIDTH), np.float32))

    def loss():
        scores, total = _softmax(trainer.table, prior, rows)
        return -np.log(scores[np.arange(50), outcomes] / total).mean()

    before = loss()
    for _ in range(30):
        trainer.step(prior, rows, outcomes)
    assert loss() < 0.8 * before
    assert trainer.uses.sum() == 30 * 100


def test_nothing_to_learn_from(docs):
    found = score_texts(docs.limit(5).withColumn("learn", F.lit(False))).collect()
    assert len(found) == 5 and all(r.train_tokens == r.n_known == 0 and math.isfinite(r.score) for r in found)
    assert score_texts(docs.where(F.lit(False))).count() == 0
