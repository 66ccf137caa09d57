"""Properties: cleaning on generated texts, and a split independent of partitioning."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chirpflow.functions import clean_text, strip_label, tokenize
from chirpflow.functions.text import NOT_ASCII_WORD_OR_SPACE, remove_non_ascii, remove_punctuation
from chirpflow.operators.split import train_test_split

# Python's str whitespace, which the cleaning rules use.
WS_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(
    chr(c) for c in range(0x2000, 0x200B)) + "    　"


def clean_direct(text: str) -> str:
    """The six rules read directly: links, mentions, non-ASCII, punctuation, case, spaces."""
    text = re.sub(r"http\S+", "", text)
    text = re.sub(r"@\S+", "", text)
    text = "".join(ch for ch in text if ord(ch) < 128)
    text = "".join(ch for ch in text if ch.isalnum() or ch == "_" or ch.isspace())
    return " ".join(text.lower().split())


pieces = st.sampled_from(["http", "HTTP://x.y", "@", "@user", "a@b.c", "www.", "covid-19", "don't",
                          "Café", "ＦＵＬＬ", "😷", " ", "\r\n", "\t", "  ", "&amp;", "#tag", "_x_",
                          "NA", "x", "http://t.co/abc", "…"])
texts = st.lists(st.one_of(pieces, st.text(alphabet=st.characters(), max_size=6)), max_size=12).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=1, max_size=120))
def test_cleaning_matches_rules(spark, batch):
    # made-up message texts for the test
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "id long, t string")
    got = {r["id"]: (r["c"], r["k"]) for r in
           df.select("id", clean_text("t").alias("c"), tokenize(clean_text("t")).alias("k")).collect()}
    for i, t in enumerate(batch):
        want = clean_direct(t)
        assert got[i][0] == want, (t, got[i][0], want)
        assert re.fullmatch(r"([a-z0-9_]+( [a-z0-9_]+)*)?", got[i][0])
        assert got[i][1] == (want.split(" ") if want else [])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet=WS_CHARS, max_size=3), st.sampled_from(["neg", "POS", "neu\r"])).map(
    lambda parts: "".join(parts)), min_size=1, max_size=40))
def test_strip_labels_matches_python_strip(spark, labels):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(labels)], "id long, l string")
    got = {r["id"]: r["s"] for r in df.select("id", strip_label("l").alias("s")).collect()}
    assert all(got[i] == x.strip() for i, x in enumerate(labels))


def test_split_independent_of_partitioning(spark):
    base = spark.range(0, 5000).select(F.col("id").alias("tweet_id"))
    results = []
    for n in (1, 4, 7):
        df = base.repartition(n).checkpoint()
        results.append(sorted(tuple(r) for r in train_test_split(df).select("tweet_id", "split", "split_rank").collect()))
    assert results[0] == results[1] == results[2]
    ranks = sorted(r[2] for r in results[0])
    assert ranks == list(range(1, 5001))
    assert sum(1 for r in results[0] if r[1] == "test") == 1000


def test_fused_step_removes_what_the_two_steps_remove(spark):
    codes = [*range(1, 0x180), 0x2028, 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x1F4AA, 0x10FFFF]
    df = spark.createDataFrame([(f"a{chr(c)}b",) for c in codes], "t string")
    fused = F.regexp_replace("t", NOT_ASCII_WORD_OR_SPACE, "")
    assert df.where(fused != remove_punctuation(remove_non_ascii("t"))).count() == 0
    assert df.where(fused == "ab").count() == len(codes) - 63 - 10  # letters, digits, underscore; white space
