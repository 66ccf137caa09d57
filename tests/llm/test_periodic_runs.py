"""Runs of repeating words against a search through every period."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from chirpflow.llm.periodic_runs import collapse, find_runs, periodic_runs, run_report


def direct_runs(words, min_length=6, min_repeats=4):
    """Runs by comparing the words with themselves at every distance."""
    found = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            run = words[i:i + length]
            if j > i and length >= max(min_length, min_repeats * q) and not any(
                    run[d:] == run[:-d] for d in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts():
    rng = random.Random(11)
    for kinds in (1, 2, 3, 9):
        for _ in range(120):
            words = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(50))]
            if words and rng.random() < 0.5:
                a, p = rng.randrange(len(words)), rng.randrange(1, 7)
                words = [w if i < a else words[min(len(words) - 1, a + (i - a) % p)] for i, w in enumerate(words)]
            yield words


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (2, 3)])
def test_runs_equal_direct_search(limits):
    texts = list(looping_texts())
    for words, runs in zip(texts, find_runs(texts, *limits)):
        assert [tuple(r) for r in runs.tolist()] == direct_runs(words, *limits)


def test_collapse_keeps_one_period():
    words = b"say it again and again and again and again and stop".split()
    assert collapse(words, find_runs([words])[0]) == b"say it again and stop"


def test_report_of_odd_rows(spark):
    texts = [None, "", " \n ", "a", "la " * 7, "la " * 7, "x y z " * 5_000 + "end", "né e " * 8]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, texts[4], "clash"), (None, "b " * 6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in run_report(docs).collect()}
    assert run_report(docs).count() == len(rows)
    empty = hashlib.sha256(b"").hexdigest()
    for i in range(4):
        assert found[i][1:6] == (0, None, None, None, None) and found[i].runs_sha256 == empty
    assert found[0].collapsed_sha256 == empty
    assert found[4][1:6] == found[5][1:6] == (1, 0, 7, 1, 7000)
    assert found[6][1:6] == (1, 0, 15_000, 3, 5_000_000)
    assert found[6].collapsed_sha256 == hashlib.sha256(b"x y z end").hexdigest()
    assert found[7].runs_sha256 == hashlib.sha256(b"0,8,1\n").hexdigest()  # a no-break space joins words
    assert found[None].n_runs == 1
    assert periodic_runs(docs.where(F.lit(False))).count() == 0
