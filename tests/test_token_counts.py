"""Token counts of messages whose tokens repeat."""

from __future__ import annotations

import pytest

from chirpflow.plans.common import labeled_tokens, tokenized_messages
from chirpflow.plans.corpus import token_counts


def test_counts_need_no_grouping_by_message(spark):
    df = spark.createDataFrame([(["b", "a", "b"],), (["b"],), ([],), (None,)], "tokens array<string>")
    assert {tuple(r) for r in token_counts(df).collect()} == {("a", 1, 1), ("b", 3, 2)}


def test_counts_per_class(spark):
    df = spark.createDataFrame([(0, ["b", "a", "b"]), (1, ["b"]), (0, ["b"])], "label_id int, tokens array<string>")
    assert {tuple(r) for r in token_counts(df, ["label_id"]).collect()} == {(0, "a", 1, 1), (0, "b", 3, 2), (1, "b", 1, 1)}


@pytest.mark.parametrize("read", [labeled_tokens, tokenized_messages])
def test_repeats_are_removed_before_texts_are_split(spark, sf001, read, capsys):
    read(spark, sf001, (), keep=("tokens",)).explain()
    repeats_removed = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(key" in line]
    assert repeats_removed and all("first(clean_text" in line for line in repeats_removed)
