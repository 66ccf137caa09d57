"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.tables import map_batches, read_table
from chirpflow.session import ship_package

BUCKETS = 1 << 15
GRAM_SIZES = (1, 2, 3)
# Documents learned from per language, about; chosen by a hash of their ids.
SAMPLE_PER_LANGUAGE = 2_000
SMOOTHING = 0.5
# Counts scored in one step.
PORTION = 200_000
# A text fits a language unless its mean log-probability per n-gram is below the language's by
# more than this many standard deviations between texts, and this many of a mean of its n-grams.
FIT_DEVIATIONS, GRAM_DEVIATIONS = 10.0, 6.0
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket's character n-grams occur; None without any letter. Letters are
    lower-cased and every other character counts as a space."""
    if not text:
        return None
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, np.uint32(32))
    counts = np.zeros(BUCKETS, np.int64)
    gram = np.zeros(len(codes), np.uint32)
    for size in range(1, max(GRAM_SIZES) + 1):
        n = len(codes) - size + 1
        if n < 1:
            break
        gram = gram[:n] * np.uint32(0x01000193) + codes[size - 1:]
        if size in GRAM_SIZES:
            bucket = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)
            counts += np.bincount(bucket, minlength=BUCKETS)
    return counts


def sparse_counts(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Sparse matrices of the n-gram counts of ``texts``, each of about ``PORTION`` counts.

    A matrix is ``(number of texts, rows with a letter, where each starts, buckets, counts)``."""
    size, held, rows, buckets, counts = 0, 0, [], [], []

    def matrix():
        starts = np.cumsum([0, *map(len, buckets)])[:-1]
        return (size, np.array(rows, np.int64), starts, np.concatenate(buckets or [np.zeros(0, np.int64)]),
                np.concatenate(counts or [np.zeros(0, np.int64)]))

    for text in texts:
        dense = gram_counts(text)
        if dense is not None:
            seen = np.flatnonzero(dense)
            rows.append(size)
            buckets.append(seen)
            counts.append(dense[seen])
            held += len(seen)
        size += 1
        if held >= PORTION:
            yield matrix()
            size, held, rows, buckets, counts = 0, 0, [], [], []
    if size:
        yield matrix()


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each bucket (rows) in each language (columns)."""

    languages: list[str]
    log_probability: np.ndarray
    # Per language: mean and standard deviation of its n-grams' log-probabilities, and standard
    # deviation of its texts' means. None: every text fits.
    fit: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def mean_log_probability(self, counts: np.ndarray, language: int) -> float:
        seen = np.flatnonzero(counts)
        return float(counts[seen] @ self.log_probability[seen, language] / counts.sum())

    def score(self, texts: Iterable[str | None]) -> tuple[list[str], np.ndarray]:
        """Likeliest language of each text and its probability; ties go to the first in the
        alphabet. A text that does not fit even that language, or has no letter, has none."""
        languages: list[str] = []
        scores: list[np.ndarray] = []
        for size, rows, starts, buckets, counts in sparse_counts(texts):
            found, score = [UNKNOWN] * size, np.zeros(size)
            if len(rows) and self.languages:
                total = np.add.reduceat(counts[:, None] * self.log_probability[buckets], starts)
                best = total.argmax(axis=1)
                top = total[np.arange(len(rows)), best]
                fits = self._fits(top, np.add.reduceat(counts, starts), best)
                score[rows] = np.where(fits, 1 / np.exp(total - top[:, None]).sum(axis=1), 0.0)
                for row, language in zip(rows[fits].tolist(), best[fits].tolist()):
                    found[row] = self.languages[language]
            languages += found
            scores.append(score)
        return languages, np.concatenate(scores) if scores else np.zeros(0)

    def _fits(self, log_probability: np.ndarray, grams: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Whether texts are about as likely in a language as those that it was learned from."""
        if self.fit is None:
            return np.ones(len(grams), bool)
        mean, of_grams, of_texts = (x[language] for x in self.fit)
        allowed = FIT_DEVIATIONS * of_texts + GRAM_DEVIATIONS * of_grams / np.sqrt(grams)
        return log_probability / grams >= mean - allowed


def _sum_counts():
    def work(batch: pa.RecordBatch):
        sums: dict[str, np.ndarray] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = gram_counts(text.as_py())
            if counts is not None:
                sums[lang] = sums.get(lang, 0) + counts
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array(list(sums), pa.string()),
             "counts": pa.array([c.tobytes() for c in sums.values()], pa.binary())})
    return work


def _sum_means(model: Broadcast, means: dict[str, float]):
    """Number of texts per language, and sum of squares of their distance from its mean."""
    def work(batch: pa.RecordBatch):
        rows = []
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = gram_counts(text.as_py())
            if counts is not None:
                mean = model.value.mean_log_probability(counts, model.value.languages.index(lang))
                rows.append({"lang": lang, "n": 1.0, "squares": (mean - means[lang]) ** 2})
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("lang", pa.string()), ("n", pa.float64()), ("squares", pa.float64())]))
    return lambda: work


def train_language_model(labeled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", judge_fit: bool = False) -> LanguageModel:
    """Learn from whole texts of about ``SAMPLE_PER_LANGUAGE`` rows of each language, picked
    by a hash of their ids (all rows of a language with fewer). Rows without a language, id
    or letter teach nothing. Language priors are equal. With ``judge_fit`` the model also learns
    how well texts fit their language, and gives none to texts that fit far worse."""
    rows = labeled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                          F.col(text_col).alias("text")).where("id is not null and lang is not null")
    sizes = rows.groupBy("lang").count()
    share = F.least(F.lit(1.0), SAMPLE_PER_LANGUAGE / F.col("count"))
    picked = (rows.join(F.broadcast(sizes), "lang")
              .where(F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1_000_000)) < share * 1_000_000))
    # The sample is bounded, so a few tasks count it and the driver adds a few rows.
    sums: dict[str, np.ndarray] = {}
    for row in map_batches(picked.repartition(8), ["lang", "text"], "lang string, counts binary",
                           _sum_counts).toLocalIterator():
        sums[row.lang] = sums.get(row.lang, 0) + np.frombuffer(row.counts, np.int64)
    languages = sorted(sums)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    seen = np.stack([sums[lang] for lang in languages], axis=1)
    counts = seen + SMOOTHING
    model = LanguageModel(languages, np.log(counts / counts.sum(axis=0)))
    if not judge_fit:
        return model
    share = seen / seen.sum(axis=0)
    means = (share * model.log_probability).sum(axis=0)
    grams = np.sqrt((share * (model.log_probability - means) ** 2).sum(axis=0))
    shared = labeled.sparkSession.sparkContext.broadcast(model)
    rows = map_batches(picked.repartition(8), ["lang", "text"], "lang string, n double, squares double",
                       _sum_means(shared, dict(zip(languages, means.tolist()))))
    texts = {r.lang: np.sqrt(r.squares / r.n) for r in
             rows.groupBy("lang").agg(F.sum("n").alias("n"), F.sum("squares").alias("squares")).collect()}
    return replace(model, fit=(means, grams, np.array([texts[lang] for lang in languages])))


def predict_language(spark: SparkSession, model: LanguageModel, text: Column | str) -> Column:
    """Struct ``(lang_pred, score)`` of a text column, over the whole text; ``und`` with score
    0 for null texts and texts without a letter."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            languages, scores = shared.value.score(texts)
            yield pd.DataFrame({"lang_pred": pd.Series(languages, dtype=object), "score": scores})

    return predict(text)


def identify_languages(docs: DataFrame, held_out: Column, text_col: str = "text",
                       judge_fit: bool = False) -> DataFrame:
    """``docs`` with a struct column ``language``; learns from rows where ``held_out`` is false.
    With ``judge_fit``, texts unlike all learned languages are ``und``."""
    model = train_language_model(docs.where(~held_out), text_col=text_col, judge_fit=judge_fit)
    return docs.withColumn("language", predict_language(docs.sparkSession, model, F.col(text_col)))


def id_fold(id_col: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id as text; -1 without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(-1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_fold("doc_id", 4) == 2
    return identify_languages(docs, held_out).select("doc_id", held_out.alias("held_out"), "language.*")
