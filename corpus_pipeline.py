"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data folder). Every stage but the last returns the
columns of ``docs``; its result is written as Parquet and read back as the next one's input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.jaccard_join import jaccard_groups
from chirpflow.llm.language_id import UNKNOWN, identify_languages
from chirpflow.llm.packing import pack_documents
from chirpflow.llm.quality import judge_quality
from chirpflow.llm.secret_scan import redacted
from chirpflow.llm.tables import materialize, read_table

# Documents whose language is less certain than this are dropped.
MIN_LANGUAGE_SCORE = 0.5


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_row`` that differs for every row and stays the same when read
    again: the row's place in its Parquet file. Rows from elsewhere are written out first."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row")
    try:
        return docs.select("*", place)
    except AnalysisException:
        return materialize(docs, "rows").select("*", place)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, each row judged by itself."""
    rows = _with_row_key(docs)
    good = judge_quality(rows, ["_row"]).where("quality.kept").select("row._row")
    return rows.join(good, "_row", "left_semi").select(*docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognizable language, those unlike all labeled languages included;
    learns from the documents' own labels."""
    judged = identify_languages(docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang"), F.lit(False),
                                judge_fit=True)
    known = (F.col("language.lang_pred") != UNKNOWN) & (F.col("language.score") >= MIN_LANGUAGE_SCORE)
    return judged.where(known).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies (five-word
    shingles, similarity 0.8 or more). Different texts stay even if they share an id or have none."""
    rows = _with_row_key(docs)
    groups = jaccard_groups(rows, id_col="_row").select("_row", "component_id")
    first = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows the text."""
    return docs.withColumn("text", redacted(spark, "text")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokenized documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_language),
    ("near copies", keep_one_of_each_group),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
