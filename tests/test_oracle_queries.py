"""Each query with an exact SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from chirpflow.plans import cleaning, corpus, encoding, prepare, relabels, runs
from support import assert_same

QUERIES = {
    cleaning: ["remove_urls", "remove_mentions", "remove_non_ascii", "remove_punctuation",
               "normalize_text", "clean_tweets", "tokenize_tweets", "strip_labels",
               "filter_valid_labels", "encode_labels", "label_disposition_audit",
               "empty_after_cleaning"],
    corpus: ["class_token_counts", "token_length_stats_per_class", "top_tokens_per_class",
             "token_document_frequency", "vocab_size_by_min_count", "longest_tweets",
             "duplicate_clean_texts", "daily_label_counts", "label_mix_by_author",
             "late_loaded_rows", "dedup_replayed_rows", "vocab_growth_by_load"],
    runs: ["cross_entropy_loss", "epoch_metrics", "accuracy_per_run", "confusion_matrix",
           "per_class_loss", "misclassified_examples", "evaluate_logged_runs",
           "best_run_by_macro_f1", "run_agreement", "predicted_class_share_by_day",
           "calibration_by_confidence", "accuracy_after_relabels"],
    relabels: ["apply_relabels", "relabel_conflicts", "orphan_relabels", "label_history"],
    prepare: ["train_test_split", "assign_batches", "prepare_tweets_table", "build_vocab"],
    encoding: ["encode_tokens", "embed_tokens", "pad_batches", "padding_overhead",
               "model_vocab_coverage"],
}

CASES = [(m, n) for m, names in QUERIES.items() for n in names]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql_on_odd_rows(spark, odd, module, name):
    """The small tables with nulls, repeated rows and repeated keys."""
    assert_same(getattr(module, name)(spark, odd), odd, getattr(module, f"{name.upper()}_SQL"))
