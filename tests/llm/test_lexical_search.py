"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from chirpflow.llm import lexical_search
from chirpflow.llm.lexical_search import search, terms_of

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def direct_search(docs, queries, k):
    """Scores every document for every query."""
    held = [(i, Counter(direct_terms(text))) for i, text in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, n_terms = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    wanted = {}
    for i, text in queries:
        wanted.setdefault(i, set()).update(direct_terms(text))
    out = []
    for query, terms in wanted.items():
        scores = []
        for i, c, n in held:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(query, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_terms():
    text = "Don't SHOUT: naïve Ünder_score 3.14 — ok\x00end x"
    assert [t.decode() for t in terms_of(text.encode())] == direct_terms(text)
    assert terms_of(None) == []


def test_search_equals_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_CHARS_AT_ONCE", 400)  # several groups of queries
    rng = random.Random(12)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3_000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]  # more copies than results: the smallest ids win
    docs += [docs[3], (None, docs[7][1]), (2000, None), (2001, ""), (2002, "?!"), (2003, "W1 " * 30_000)]
    queries = [(i, docs[i * 7][1]) for i in range(12)] + [(12, None), (13, "unheard of"), (1, "w1 w2"), (1, "w1 w2")]
    rng.shuffle(docs)
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(5)
    found = search(frame, spark.createDataFrame(queries, "item_id long, text string"), 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == direct_search(docs, queries, 10)


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    assert search(docs.where(F.lit(False)), queries).count() == 0
    assert search(docs, queries.where(F.lit(False))).count() == 0
