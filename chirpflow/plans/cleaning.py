"""Per-message text and label jobs: each cleaning rule on its own, the full cleaning,
tokenization, label stripping, filtering and encoding, and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow import functions as cf
from chirpflow.functions.text import WS
from chirpflow.sources.tables import message_features, messages

# DuckDB versions of the rules, used as independent checks of the Spark jobs.
URLS_SQL_EXPR = f"regexp_replace(tweet, 'http[^{WS}]+', '', 'g')"
MENTIONS_SQL_EXPR = f"regexp_replace({URLS_SQL_EXPR}, '@[^{WS}]+', '', 'g')"
NON_ASCII_SQL_EXPR = f"regexp_replace({MENTIONS_SQL_EXPR}, '[^\\x00-\\x7F]+', '', 'g')"
PUNCT_SQL_EXPR = f"regexp_replace({NON_ASCII_SQL_EXPR}, '[^A-Za-z0-9_{WS}]', '', 'g')"
CLEAN_SQL_EXPR = f"trim(regexp_replace(lower({PUNCT_SQL_EXPR}), '[{WS}]+', ' ', 'g'))"
TOKENS_SQL_EXPR = (f"CASE WHEN ({CLEAN_SQL_EXPR}) IS NULL OR ({CLEAN_SQL_EXPR}) = '' "
                   f"THEN []::VARCHAR[] ELSE string_split({CLEAN_SQL_EXPR}, ' ') END")
STRIP_SQL_EXPR = f"regexp_replace(label, '^[{WS}]+|[{WS}]+$', '', 'g')"
LABEL_ID_SQL_EXPR = (f"CAST(CASE {STRIP_SQL_EXPR} WHEN 'neg' THEN 0 WHEN 'neu' THEN 1 "
                     f"WHEN 'pos' THEN 2 END AS INTEGER)")
MESSAGES_SQL = "(SELECT DISTINCT * FROM tweets)"


def _per_message(spark: SparkSession, folder: str, expr, name: str = "text") -> DataFrame:
    return messages(spark, folder, ["tweet"]).select("tweet_id", expr.alias(name))


def remove_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with every lower-case ``http`` link-like run deleted."""
    return _per_message(spark, folder, cf.remove_urls("tweet"))


REMOVE_URLS_SQL = f"SELECT tweet_id, {URLS_SQL_EXPR} AS text FROM {MESSAGES_SQL}"


def remove_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with every @-mention (and e-mail domain) deleted."""
    return _per_message(spark, folder, cf.remove_mentions("tweet"))


REMOVE_MENTIONS_SQL = (f"SELECT tweet_id, regexp_replace(tweet, '@[^{WS}]+', '', 'g') AS text "
                       f"FROM {MESSAGES_SQL}")


def remove_non_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Each message without characters above U+007F."""
    return _per_message(spark, folder, cf.remove_non_ascii("tweet"))


REMOVE_NON_ASCII_SQL = (f"SELECT tweet_id, regexp_replace(tweet, '[^\\x00-\\x7F]+', '', 'g') AS text "
                        f"FROM {MESSAGES_SQL}")


def remove_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Each message after the link, mention and non-ASCII rules, keeping only ASCII letters,
    digits, underscore and whitespace."""
    expr = cf.remove_punctuation(cf.remove_non_ascii(cf.remove_mentions(cf.remove_urls("tweet"))))
    return _per_message(spark, folder, expr)


REMOVE_PUNCTUATION_SQL = f"SELECT tweet_id, {PUNCT_SQL_EXPR} AS text FROM {MESSAGES_SQL}"


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw message lower-cased with whitespace runs collapsed and trimmed."""
    return _per_message(spark, folder, cf.normalize_text("tweet"))


NORMALIZE_TEXT_SQL = (f"SELECT tweet_id, trim(regexp_replace(lower(tweet), '[{WS}]+', ' ', 'g')) AS text "
                      f"FROM {MESSAGES_SQL}")


def clean_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Each message cleaned by the six rules, in order, once."""
    return _per_message(spark, folder, cf.clean_text("tweet"), "clean_text")


CLEAN_TWEETS_SQL = f"SELECT tweet_id, {CLEAN_SQL_EXPR} AS clean_text FROM {MESSAGES_SQL}"


def tokenize_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's word tokens and their count."""
    toks = cf.tokenize(cf.clean_text("tweet"))
    return (messages(spark, folder, ["tweet"])
            .select("tweet_id", toks.alias("tokens"))
            .withColumn("n_tokens", F.size("tokens")))


TOKENIZE_TWEETS_SQL = (f"SELECT tweet_id, {TOKENS_SQL_EXPR} AS tokens, "
                       f"CAST(len({TOKENS_SQL_EXPR}) AS INTEGER) AS n_tokens FROM {MESSAGES_SQL}")


def strip_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's raw label without whitespace at either end."""
    return messages(spark, folder, ["label"]).select("tweet_id", cf.strip_label("label").alias("label"))


STRIP_LABELS_SQL = f"SELECT tweet_id, {STRIP_SQL_EXPR} AS label FROM {MESSAGES_SQL}"


def filter_valid_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose stripped label is exactly neg, neu or pos."""
    stripped = cf.strip_label("label")
    return message_features(spark, folder, {"label": stripped}, F.col("label").isin(*cf.LABEL_IDS))


FILTER_VALID_LABELS_SQL = (f"SELECT tweet_id, {STRIP_SQL_EXPR} AS label FROM {MESSAGES_SQL} "
                           f"WHERE {STRIP_SQL_EXPR} IN ('neg', 'neu', 'pos')")


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with a valid label and its fixed class id."""
    return message_features(spark, folder, {"label_id": cf.label_id("label")}, F.col("label_id").isNotNull())


ENCODE_LABELS_SQL = (f"SELECT tweet_id, {LABEL_ID_SQL_EXPR} AS label_id FROM {MESSAGES_SQL} "
                     f"WHERE {LABEL_ID_SQL_EXPR} IS NOT NULL")


def label_disposition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw label value with its message count, stripped form, class id and fate."""
    counts = messages(spark, folder, ["label"]).groupBy(F.col("label").alias("raw_label")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return (counts.withColumn("stripped", cf.strip_label("raw_label"))
            .withColumn("label_id", cf.label_id("raw_label"))
            .withColumn("kept", F.col("label_id").isNotNull()))


LABEL_DISPOSITION_AUDIT_SQL = (
    f"SELECT label AS raw_label, count(*) AS n_rows, {STRIP_SQL_EXPR} AS stripped, "
    f"{LABEL_ID_SQL_EXPR} AS label_id, {LABEL_ID_SQL_EXPR} IS NOT NULL AS kept "
    f"FROM {MESSAGES_SQL} GROUP BY label")


def empty_after_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose text is null or cleans to nothing, with raw text and label."""
    reason = (F.when(F.col("tweet").isNull(), F.lit("null"))
              .when(cf.clean_text("tweet") == "", F.lit("empty")))
    return message_features(spark, folder, {"reason": reason, "tweet": "tweet", "label": "label"},
                            F.col("reason").isNotNull())


EMPTY_AFTER_CLEANING_SQL = (
    f"SELECT tweet_id, CASE WHEN tweet IS NULL THEN 'null' ELSE 'empty' END AS reason, tweet, label "
    f"FROM {MESSAGES_SQL} WHERE tweet IS NULL OR {CLEAN_SQL_EXPR} = ''")
