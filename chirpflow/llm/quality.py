"""Quality rules for documents: repetition and length limits, then distribution divergence.

A document's histogram of character classes and its histogram of common words are compared,
by Jensen-Shannon distance, with the same histograms summed over all acceptable documents of
each reference language. A document far from every reference is rejected. Short texts give
noisy histograms, so the limits fall with a text's length.

Everything is built-in column expressions; the text is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.tables import materialize, read_table

# White space between words, as a regular expression class.
SPACES = r"[\x20\x09-\x0D]"
WINDOW = 8

# Frequent function words of the reference languages.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "be"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "dans", "qui"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con"],
}
WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})

# Character classes counted by deleting everything else. White space is counted along with the
# words, and the rest of the text is the last class.
CHARACTER_CLASSES = {
    "lower": r"[\P{L}\p{Lu}]+",
    "upper": r"\P{Lu}+",
    "digit": r"\P{Nd}+",
    "punctuation": r"""[^.,;:!?'"()-]+""",
}

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Chance puts a text of n characters at a squared distance of about 1 / n from its own language,
# so the squared limit is that of a long text plus a multiple of 1 / n.
MAX_CHARACTER_DISTANCE, CHARACTER_NOISE = 0.17, 5.0
# The same for words. Acceptable texts of 500 words and more stay below 0.16. A text without any
# common word is at 0.36 where those are a quarter of all words, over the limit from 66 words on.
MAX_WORD_DISTANCE, WORD_NOISE = 0.2, 6.0
# References are summed again this often, without the rows far from the earlier ones.
REFITS, MAX_REFERENCE_DISTANCE = 2, 0.15


def _left_after(text: Column, pattern: str) -> Column:
    """Number of characters left when every match of ``pattern`` is deleted."""
    return F.length(F.regexp_replace(text, F.lit(pattern), F.lit("")))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words covered by a window of ``WINDOW`` words that occurs
    more than once in ``_words``."""
    starts = F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))
    df = df.withColumn("_windows", F.when(F.size("_words") >= WINDOW, hashes))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    # Only texts with a repeated window pay for sorting the windows with their places.
    df = df.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    places = F.array_sort(F.transform(
        F.filter("_sorted", lambda s, k: (
            F.coalesce(F.get("_sorted", k - 1)["h"] == s["h"], F.lit(False))
            | F.coalesce(F.get("_sorted", k + 1)["h"] == s["h"], F.lit(False)))),
        lambda s: s["i"]))
    covered = F.aggregate(
        places, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def _features(rows: DataFrame) -> DataFrame:
    """Counts of ``_text``: the base rules' inputs and both histograms."""
    text = F.coalesce("_text", F.lit(""))
    df = rows.withColumn("_text", text).withColumn(
        "_words", F.array_remove(F.split("_text", SPACES + "+"), ""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # The first lookahead passes over longer words without trying each common one.
    short = r"(?=\p{L}{1,%d}(?!\p{L}))" % max(map(len, WORDS))
    found = F.regexp_extract_all(F.lower("_text"), F.lit(
        r"(?<!\p{L})" + short + "(?:" + "|".join(WORDS) + r")(?!\p{L})"), F.lit(0))
    df = _repeated_words(df.withColumn("_lines", lines).withColumn(
        "_word_chars", _left_after(F.col("_text"), SPACES + "+")))
    df = df.withColumn("_common", F.concat(F.lit(" "), F.array_join(found, "  "), F.lit(" ")))
    n_words = F.size("_words").cast("long")
    classes = [_left_after(F.col("_text"), p).cast("double") for p in CHARACTER_CLASSES.values()]
    length = F.length("_text").cast("double")
    classes.append(length - F.col("_word_chars"))
    counts = [((F.length("_common") - F.length(F.replace("_common", F.lit(f" {w} "), F.lit(""))))
               / (len(w) + 2)).cast("double") for w in WORDS]
    df = df.select(
        *rows.drop("_text").columns,
        n_words.alias("n_words"),
        F.col("_word_chars").cast("long").alias("word_chars"),
        _left_after(F.col("_text"), r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.array(*classes).alias("_classes"), length.alias("_length"),
        F.array(*counts).alias("_counts"))
    total = F.aggregate("_classes", F.lit(0.0), lambda a, x: a + x)
    found_words = F.aggregate("_counts", F.lit(0.0), lambda a, x: a + x)
    return df.select(
        *rows.drop("_text").columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.concat("_classes", F.array(F.greatest(F.col("_length") - total, F.lit(0.0)))).alias("characters"),
        F.concat("_counts", F.array(F.greatest(F.col("n_words") - found_words, F.lit(0.0)))).alias("words"))


def _shares(histogram: Column) -> Column:
    total = F.greatest(F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x), F.lit(1.0))
    return F.transform(histogram, lambda x: x / total)


def _entropy(shares: Column) -> Column:
    """Sum of x * log2(x), which is 0 for x = 0."""
    return F.aggregate(shares, F.lit(0.0), lambda a, x: a + x * F.log2(F.greatest(x, F.lit(1e-300))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    mean = F.zip_with(p, q, lambda x, y: (x + y) / 2)
    return F.sqrt(F.greatest((_entropy(p) + _entropy(q)) / 2 - _entropy(mean), F.lit(0.0)))


def _nearest(shares: str, references: list[list[float]]) -> Column:
    """Distance of a column of shares to the nearest reference; 0 without references."""
    distances = [jensen_shannon(F.col(shares), F.array(*(F.lit(x / (sum(r) or 1.0)) for x in r)))
                 for r in references]
    return F.array_min(F.array(*distances)) if distances else F.lit(0.0)


def _far(distance: str, n: str, limit: float, noise: float) -> Column:
    """Whether a histogram of ``n`` items is further from its reference than chance explains."""
    return F.col(distance) * F.col(distance) > limit * limit + noise / F.greatest(F.col(n), F.lit(1))


def judge_quality(docs: DataFrame, keep: Sequence[str], text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """``(row, quality)`` for every row of ``docs``.

    ``row`` is a struct of the ``keep`` columns, whatever their names; ``quality`` holds the
    counts, ``base_failed`` (too few words, or too many of them in repeated windows), the
    distances to the nearest reference, and ``kept``. References are the summed histograms
    of the rows that pass the base rules, per reference language in ``lang_col``, summed again
    without the rows that prove unusual; rows of a named other language are not compared.
    Null and empty texts have no words and fail the base rules. Where there are no reference
    rows at all, only the base rules decide."""
    rows = docs.select(F.struct(*keep).alias("row"), F.col(lang_col).alias("_lang"),
                       F.col(text_col).alias("_text"))
    counted = materialize(
        _features(rows).withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
        .withColumn("character_shares", _shares(F.col("characters")))
        .withColumn("word_shares", _shares(F.col("words"))), "quality")

    def summed(column: str, size: int) -> Column:
        return F.array(*(F.sum(F.get(column, F.lit(i))) for i in range(size))).alias(column)

    characters, words = F.lit(0.0), F.lit(0.0)
    for _ in range(1 + REFITS):
        references = (counted.where(~F.col("base_failed") & F.col("_lang").isin(*COMMON_WORDS)
                                    & (characters <= MAX_REFERENCE_DISTANCE))
                      .groupBy("_lang").agg(summed("characters", len(CHARACTER_CLASSES) + 2),
                                            summed("words", len(WORDS) + 1)).collect())
        characters, words = (_nearest(shares, [r[counts] for r in references]) for shares, counts in
                             (("character_shares", "characters"), ("word_shares", "words")))
    judged = counted.withColumn("character_distance", characters).withColumn("word_distance", words)
    compared = F.col("_lang").isNull() | F.col("_lang").isin(*COMMON_WORDS)
    far = compared & (_far("character_distance", "word_chars", MAX_CHARACTER_DISTANCE, CHARACTER_NOISE)
                      | _far("word_distance", "n_words", MAX_WORD_DISTANCE, WORD_NOISE))
    return judged.select("row", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "character_distance", "word_distance", (~F.col("base_failed") & ~far).alias("kept")).alias("quality"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents"), ["doc_id"]).select("row.*", "quality.*")
