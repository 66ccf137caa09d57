"""Corpus statistics over cleaned tokens and message metadata.

Token counts explode each message's tokens and aggregate with map-side partial
aggregation, so frequent tokens are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.functions import clean_text, hours_between, label_id, tokenize, utc_day
from chirpflow.plans.cleaning import CLEAN_SQL_EXPR, LABEL_ID_SQL_EXPR, MESSAGES_SQL, TOKENS_SQL_EXPR
from chirpflow.operators.ranking import running_offsets
from chirpflow.plans.common import labeled_tokens, tokenized_messages, write_job_table
from chirpflow.sources.tables import TWEET_COLUMNS, message_features, messages, read_table

LABELED_TOKENS_SQL = (f"(SELECT tweet_id, tweet, label, {LABEL_ID_SQL_EXPR} AS label_id, "
                      f"{TOKENS_SQL_EXPR} AS tokens FROM {MESSAGES_SQL} "
                      f"WHERE {LABEL_ID_SQL_EXPR} IS NOT NULL)")
ALL_TOKENS_SQL = (f"(SELECT tweet_id, tweet, label, load_id, {TOKENS_SQL_EXPR} AS tokens "
                  f"FROM {MESSAGES_SQL})")


def class_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: messages, tokens, and messages without tokens."""
    return labeled_tokens(spark, folder, keep=("n_tokens",)).groupBy("label_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("n_tokens").cast("long").alias("n_tokens"),
        F.sum((F.col("n_tokens") == 0).cast("long")).alias("n_empty"))


CLASS_TOKEN_COUNTS_SQL = (
    f"SELECT label_id, count(*) AS n_rows, sum(len(tokens)) AS n_tokens, "
    f"sum(CASE WHEN len(tokens) = 0 THEN 1 ELSE 0 END) AS n_empty FROM {LABELED_TOKENS_SQL} "
    f"GROUP BY label_id")


def token_length_stats_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: the distribution summary of message lengths in tokens."""
    return labeled_tokens(spark, folder, keep=("n_tokens",)).groupBy("label_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("n_tokens").alias("min_tokens"),
        F.max("n_tokens").alias("max_tokens"),
        F.avg("n_tokens").alias("mean_tokens"),
        F.sum("n_tokens").cast("long").alias("total_tokens"),
        F.sum((F.col("n_tokens") > 32).cast("long")).alias("n_over_32"))


TOKEN_LENGTH_STATS_PER_CLASS_SQL = (
    f"SELECT label_id, count(*) AS n_rows, CAST(min(len(tokens)) AS INTEGER) AS min_tokens, "
    f"CAST(max(len(tokens)) AS INTEGER) AS max_tokens, avg(len(tokens)) AS mean_tokens, "
    f"sum(len(tokens)) AS total_tokens, sum(CASE WHEN len(tokens) > 32 THEN 1 ELSE 0 END) AS n_over_32 "
    f"FROM {LABELED_TOKENS_SQL} GROUP BY label_id")


def token_counts(df: DataFrame, group_cols=()) -> DataFrame:
    """Per (group, token): all occurrences and the messages holding it at least once.

    A message's tokens are sorted, so that its first occurrence of each shows without grouping
    by message; a task holds one counter per token, not one per message and token. The outer form of
    the generator spares a filter on empty messages, for which Spark would sort every message again."""
    before = F.get("tokens", F.col("pos") - 1)
    occ = (df.select(*group_cols, F.sort_array("tokens").alias("tokens"))
           .select(*group_cols, "tokens", F.posexplode_outer("tokens").alias("pos", "token")).where("pos IS NOT NULL")
           .select(*group_cols, "token", ((F.col("pos") == 0) | (before != F.col("token"))).cast("long").alias("first")))
    return occ.groupBy(*group_cols, "token").agg(
        F.count(F.lit(1)).alias("n_occurrences"), F.sum("first").alias("n_messages"))


def top_tokens_per_class(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens of each class, ties by token.

    The rank filter is planned as a window group limit, which keeps only the top ``k`` of
    each class inside every partition before the shuffle, so a class of any size sends at
    most ``k`` rows per partition."""
    counts = token_counts(labeled_tokens(spark, folder, keep=("tokens",)), ["label_id"])
    w = Window.partitionBy("label_id").orderBy(F.col("n_occurrences").desc(), F.col("token"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("label_id", "rank", "token", "n_occurrences", "n_messages"))


TOP_TOKENS_PER_CLASS_SQL = (
    f"WITH occ AS (SELECT label_id, tweet_id, unnest(tokens) AS token FROM {LABELED_TOKENS_SQL}), "
    f"c AS (SELECT label_id, token, count(*) AS n_occurrences, count(DISTINCT tweet_id) AS n_messages "
    f"FROM occ GROUP BY ALL), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY label_id "
    f"ORDER BY n_occurrences DESC, token) AS INTEGER) AS rank FROM c) "
    f"SELECT label_id, rank, token, n_occurrences, n_messages FROM r WHERE rank <= 20")


def token_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """For every token: its occurrences and the messages holding it."""
    return token_counts(tokenized_messages(spark, folder, (), keep=("tokens",)))


TOKEN_DOCUMENT_FREQUENCY_SQL = (
    f"WITH occ AS (SELECT tweet_id, unnest(tokens) AS token FROM {ALL_TOKENS_SQL}) "
    f"SELECT token, count(*) AS n_occurrences, count(DISTINCT tweet_id) AS n_messages "
    f"FROM occ GROUP BY token")

MIN_COUNTS = (1, 2, 5, 10, 100, 1000)


def vocab_size_by_min_count(spark: SparkSession, folder: str, min_counts=MIN_COUNTS) -> DataFrame:
    """Vocabulary size and token coverage at several minimum counts, from one aggregate."""
    counts = token_counts(tokenized_messages(spark, folder, (), keep=("tokens",)))
    aggs = [F.sum("n_occurrences").alias("total")]
    for m in min_counts:
        keep = F.col("n_occurrences") >= m
        aggs += [F.sum(keep.cast("long")).alias(f"n{m}"),
                 F.sum(F.when(keep, F.col("n_occurrences")).otherwise(0)).alias(f"o{m}")]
    wide = counts.agg(*aggs)
    rows = [F.struct(F.lit(m).alias("min_count"),
                     F.coalesce(F.col(f"n{m}"), F.lit(0)).cast("long").alias("n_tokens"),
                     F.try_divide(F.col(f"o{m}").cast("double"), F.col("total").cast("double")).alias("coverage"))
            for m in min_counts]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


VOCAB_SIZE_BY_MIN_COUNT_SQL = (
    f"WITH occ AS (SELECT unnest(tokens) AS token FROM {ALL_TOKENS_SQL}), "
    f"c AS (SELECT token, count(*) AS n FROM occ GROUP BY token), "
    f"m AS (SELECT unnest([1, 2, 5, 10, 100, 1000]) AS min_count) "
    f"SELECT CAST(min_count AS INTEGER) AS min_count, count(c.token) AS n_tokens, "
    f"sum(c.n) / (SELECT sum(n) FROM c) AS coverage FROM m LEFT JOIN c ON c.n >= m.min_count "
    f"GROUP BY min_count")


def longest_tweets(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` messages with the most tokens, ties by smaller tweet_id.

    ``orderBy().limit()`` plans as a take-ordered step: each partition keeps its own top
    ``k`` and only those reach the final merge."""
    df = message_features(spark, folder, {
        "n_tokens": F.size(tokenize(clean_text("tweet"))).cast("int"),
        "n_chars": F.char_length("tweet").cast("int"), "label": "label"})
    top = df.orderBy(F.col("n_tokens").desc(), F.col("tweet_id")).limit(k)
    w = Window.orderBy(F.col("n_tokens").desc(), F.col("tweet_id"))
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "tweet_id", "n_tokens", "n_chars", "label")


LONGEST_TWEETS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY len(tokens) DESC, tweet_id) AS INTEGER) AS rank, "
    f"tweet_id, CAST(len(tokens) AS INTEGER) AS n_tokens, CAST(length(tweet) AS INTEGER) AS n_chars, label "
    f"FROM {ALL_TOKENS_SQL} ORDER BY rank LIMIT 100")


def duplicate_clean_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty cleaned texts held by two or more messages, and whether labels conflict.

    The distinct label ids of a text are a set of at most three values, so the aggregate
    stays small even for a templated text shared by a large share of all messages."""
    df = message_features(spark, folder, {"clean_text": clean_text("tweet"), "label_id": label_id("label")},
                          F.col("clean_text") != "")
    return (df.groupBy("clean_text").agg(
                F.count(F.lit(1)).alias("n_messages"),
                F.count("label_id").alias("n_labeled"),
                F.size(F.collect_set("label_id")).cast("long").alias("n_label_ids"))
            .where(F.col("n_messages") >= 2)
            .withColumn("conflict", F.col("n_label_ids") >= 2))


DUPLICATE_CLEAN_TEXTS_SQL = (
    f"WITH m AS (SELECT {CLEAN_SQL_EXPR} AS clean_text, {LABEL_ID_SQL_EXPR} AS label_id FROM {MESSAGES_SQL}) "
    f"SELECT clean_text, count(*) AS n_messages, count(label_id) AS n_labeled, "
    f"count(DISTINCT label_id) AS n_label_ids, count(DISTINCT label_id) >= 2 AS conflict "
    f"FROM m WHERE clean_text <> '' GROUP BY clean_text HAVING count(*) >= 2")


def daily_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled messages per UTC posting day and class."""
    df = message_features(spark, folder, {"day": utc_day("created_at"), "label_id": label_id("label")},
                          F.col("day").isNotNull() & F.col("label_id").isNotNull())
    return df.groupBy("day", "label_id").agg(F.count(F.lit(1)).alias("n_messages"))


DAILY_LABEL_COUNTS_SQL = (
    f"SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, {LABEL_ID_SQL_EXPR} AS label_id, "
    f"count(*) AS n_messages FROM {MESSAGES_SQL} WHERE created_at IS NOT NULL "
    f"AND {LABEL_ID_SQL_EXPR} IS NOT NULL GROUP BY ALL")


def label_mix_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: labeled messages and their split over the three classes.

    One account can hold a large share of all rows; the counts combine map-side, so its
    group arrives pre-aggregated."""
    df = message_features(spark, folder, {"author_id": "author_id", "label_id": label_id("label")},
                          F.col("author_id").isNotNull() & F.col("label_id").isNotNull())
    return df.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        *[F.sum((F.col("label_id") == k).cast("long")).alias(n)
          for k, n in enumerate(["n_neg", "n_neu", "n_pos"])])


LABEL_MIX_BY_AUTHOR_SQL = (
    f"WITH m AS (SELECT author_id, {LABEL_ID_SQL_EXPR} AS label_id FROM {MESSAGES_SQL} "
    f"WHERE author_id IS NOT NULL) SELECT author_id, count(*) AS n_messages, "
    f"sum(CASE WHEN label_id = 0 THEN 1 ELSE 0 END) AS n_neg, "
    f"sum(CASE WHEN label_id = 1 THEN 1 ELSE 0 END) AS n_neu, "
    f"sum(CASE WHEN label_id = 2 THEN 1 ELSE 0 END) AS n_pos FROM m WHERE label_id IS NOT NULL "
    f"GROUP BY author_id")

LATE_HOURS = 48.0


def late_rows(df: DataFrame, late_hours: float = LATE_HOURS) -> DataFrame:
    """Rows loaded more than ``late_hours`` after posting, with their delay in hours."""
    return (df.where(F.col("created_at").isNotNull())
            .withColumn("delay_hours", hours_between("created_at", "loaded_at"))
            .where(F.col("delay_hours") > late_hours))


def late_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of messages loaded more than two days after posting.

    Writes the late messages to a quarantine table and those on time to a main table, and
    returns the quarantine. Messages without a posting time are in neither."""
    df = messages(spark, folder, TWEET_COLUMNS)
    late = late_rows(df).select("tweet_id", "load_id", "created_at", "loaded_at", "delay_hours")
    on_time = df.where(hours_between("created_at", "loaded_at") <= LATE_HOURS)
    write_job_table(spark, "late_loaded_rows", on_time, "main")
    return write_job_table(spark, "late_loaded_rows", late, "quarantine")


LATE_LOADED_ROWS_SQL = (
    f"SELECT tweet_id, load_id, created_at, loaded_at, "
    f"(epoch_us(loaded_at) - epoch_us(created_at)) / 3600000000.0 AS delay_hours "
    f"FROM {MESSAGES_SQL} WHERE created_at IS NOT NULL "
    f"AND (epoch_us(loaded_at) - epoch_us(created_at)) / 3600000000.0 > 48")


def dedup_replayed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tweet_id with its stored columns and the number of copies delivered.

    Writes the de-duplicated table and returns it."""
    rows = read_table(spark, folder, "tweets")
    others = [c for c in TWEET_COLUMNS if c != "tweet_id"]
    dedup = rows.groupBy("tweet_id").agg(*[F.first(c).alias(c) for c in others],
                                         F.count(F.lit(1)).alias("n_copies"))
    return write_job_table(spark, "dedup_replayed_rows", dedup)


DEDUP_REPLAYED_ROWS_SQL = (
    "SELECT tweet_id, any_value(load_id) AS load_id, any_value(author_id) AS author_id, "
    "any_value(created_at) AS created_at, any_value(loaded_at) AS loaded_at, any_value(tweet) AS tweet, "
    "any_value(label) AS label, count(*) AS n_copies FROM tweets GROUP BY tweet_id")


def vocab_growth_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly load in load_id order: messages, first-seen tokens and vocabulary size.

    A token's first load is the minimum load_id over its messages (a partial aggregate);
    the running sum runs over the per-load table, one row per load."""
    df = tokenized_messages(spark, folder, ("load_id",), keep=("tokens",))
    per_load = df.groupBy("load_id").agg(F.count(F.lit(1)).alias("n_messages"))
    first = (df.select("load_id", F.explode("tokens").alias("token"))
             .groupBy("token").agg(F.min("load_id").alias("load_id"))
             .groupBy("load_id").agg(F.count(F.lit(1)).alias("n_new_tokens")))
    joined = per_load.join(first, "load_id", "left").withColumn(
        "n_new_tokens", F.coalesce(F.col("n_new_tokens"), F.lit(0)).cast("long"))
    return running_offsets(joined, "load_id", "n_new_tokens").select(
        "load_id", "n_messages", "n_new_tokens", (F.col("_offset") + F.col("n_new_tokens")).alias("vocab_size"))


VOCAB_GROWTH_BY_LOAD_SQL = (
    f"WITH m AS {ALL_TOKENS_SQL}, f AS (SELECT token, min(load_id) AS load_id FROM "
    f"(SELECT load_id, unnest(tokens) AS token FROM m) GROUP BY token), "
    f"n AS (SELECT load_id, count(*) AS n_new FROM f GROUP BY load_id), "
    f"l AS (SELECT load_id, count(*) AS n_messages FROM m GROUP BY load_id) "
    f"SELECT l.load_id, l.n_messages, coalesce(n.n_new, 0) AS n_new_tokens, "
    f"sum(coalesce(n.n_new, 0)) OVER (ORDER BY l.load_id) AS vocab_size FROM l LEFT JOIN n USING (load_id)")
