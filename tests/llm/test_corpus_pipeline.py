"""Stages of the corpus pipeline. All documents are made up for the tests."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

WORDS = {
    "en": "the quick brown fox jumps over lazy dogs and runs into woods where other animals have been sleeping "
          "since early morning while their children play with leaves that fell from trees",
    "de": "der schnelle braune fuchs springt über faule hunde und läuft in den wald wo andere tiere seit dem frühen "
          "morgen schlafen während ihre kinder mit blättern spielen die von bäumen gefallen sind"}


def test_language_stage_drops_unlearned_languages_and_gibberish(spark):
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(rng.choice(WORDS[lang].split(), 40)), lang) for i, lang in enumerate(["en", "de"] * 30)]
    rows.append((60, "other animals play with the children and the dogs have been sleeping", None))
    rows += [(100, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. " * 3, None),
             (101, "Все люди рождаются свободными и равными в своем достоинстве и правах. " * 3, None),
             (102, " ".join("".join(rng.choice(list("bcdfghjklmnpqrstvwxyz"), 6)) for _ in range(60)), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_language(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(61))


def test_near_copy_stage_keeps_one_row_per_text(spark, scratch):
    a, b, c = (" ".join(f"{k}{i}" for i in range(60)) for k in "abc")
    rows = [(1, a), (1, b), (2, a + " more"), (None, c), (None, c), (None, b), (3, ""), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{scratch}/near_copy_rows")
    for source in (docs, spark.read.parquet(f"{scratch}/near_copy_rows")):
        kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, source, "").collect()]
        assert sorted(kept, key=str) == sorted([(1, a), (1, b), (None, c), (3, ""), (4, None)], key=str)


def test_quality_stage_judges_rows_that_share_an_id_by_themselves(spark):
    rng = np.random.default_rng(5)
    good = [" ".join(rng.choice(WORDS["en"].split(), 80)) for _ in range(20)]
    rows = [(i, t) for i, t in enumerate(good)] + [(None, good[0] + " too"), (None, "too short"), (0, "also short"),
                                                   (None, None)]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_good_quality(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text for r in kept.collect())) == sorted([*good, good[0] + " too"])
