"""Column expressions. Everything here is a built-in Spark expression, so it stays in
whole-stage code generation and never leaves the JVM."""

from chirpflow.functions.text import (
    WS,
    clean_text,
    normalize_text,
    remove_mentions,
    remove_non_ascii,
    remove_punctuation,
    remove_urls,
    tokenize,
)
from chirpflow.functions.labels import CLASS_NAMES, LABEL_IDS, label_id, strip_label
from chirpflow.functions.timecols import hours_between, utc_day, utc_hour_start

__all__ = [
    "WS", "clean_text", "normalize_text", "remove_mentions", "remove_non_ascii",
    "remove_punctuation", "remove_urls", "tokenize", "CLASS_NAMES", "LABEL_IDS", "label_id",
    "strip_label", "hours_between", "utc_day",
    "utc_hour_start",
]
