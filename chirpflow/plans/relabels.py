"""Label corrections from a second review: current labels, conflicts and orphans.

A message's current label is that of its correction with the latest ``relabeled_at``,
ties broken by the larger ``relabel_id``. The winner is an order-free ``max_by``
aggregate, so the result does not depend on the order or grouping in which corrections
are applied, and applying them twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions import label_id
from chirpflow.operators.relabels import apply_corrections, existing_corrections, label_periods
from chirpflow.plans.cleaning import LABEL_ID_SQL_EXPR
from chirpflow.session import new_work_dir
from chirpflow.sources.keyed_table import read_keyed, upsert
from chirpflow.sources.tables import corrections, messages, read_table

_EXISTING_SQL = ("(SELECT DISTINCT * FROM relabels WHERE tweet_id IN (SELECT tweet_id FROM tweets))")
_RANKED_SQL = (f"(SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY relabeled_at DESC, "
               f"relabel_id DESC) AS rn, count(*) OVER (PARTITION BY tweet_id) AS n FROM {_EXISTING_SQL})")


def current_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its current raw label, correction count and winning time."""
    return apply_corrections(messages(spark, folder, ["label"]), corrections(spark, folder))


def apply_relabels(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Every message with its current raw label, upserted into the table of messages at ``table``.

    Without ``table`` a fresh one is made. A rerun over the same corrections leaves the table as
    it is; new ones rewrite only the buckets of the messages that they change."""
    table = table or f"{new_work_dir(spark, 'apply_relabels')}/messages"
    upsert(current_labels(spark, folder), table, "tweet_id")
    return read_keyed(spark, table)


APPLY_RELABELS_SQL = (
    f"SELECT t.tweet_id, CASE WHEN w.tweet_id IS NULL THEN t.label ELSE w.label END AS label, "
    f"coalesce(w.n, 0) AS n_relabels, w.relabeled_at FROM (SELECT DISTINCT tweet_id, label FROM tweets) t "
    f"LEFT JOIN (SELECT * FROM {_RANKED_SQL} WHERE rn = 1) w USING (tweet_id)")


def relabel_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose corrections disagree about the class, with the winning correction.

    A correction without a valid label counts as its own class, ``-1``."""
    fixes = existing_corrections(corrections(spark, folder), messages(spark, folder, []))
    cls = F.coalesce(label_id("label"), F.lit(-1))
    win = F.max_by(F.struct("label", "relabel_id"), F.struct("relabeled_at", "relabel_id"))
    return (fixes.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("n_relabels"),
        F.count_distinct(cls).alias("n_classes"),
        win.alias("w"))
        .where(F.col("n_classes") >= 2)
        .select("tweet_id", "n_relabels", "n_classes", F.col("w.label").alias("label"),
                F.col("w.relabel_id").alias("relabel_id")))


RELABEL_CONFLICTS_SQL = (
    f"WITH r AS (SELECT *, coalesce({LABEL_ID_SQL_EXPR}, -1) AS cls FROM {_RANKED_SQL}) "
    f"SELECT tweet_id, count(*) AS n_relabels, count(DISTINCT cls) AS n_classes, "
    f"max(CASE WHEN rn = 1 THEN label END) AS label, max(CASE WHEN rn = 1 THEN relabel_id END) AS relabel_id "
    f"FROM r GROUP BY tweet_id HAVING count(DISTINCT cls) >= 2")


def orphan_relabels(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections whose tweet_id matches no loaded message, once per relabel_id."""
    ids = read_table(spark, folder, "tweets").select("tweet_id")
    return (corrections(spark, folder).join(ids, "tweet_id", "left_anti")
            .select("relabel_id", "tweet_id", "label", "relabeled_at"))


ORPHAN_RELABELS_SQL = ("SELECT DISTINCT relabel_id, tweet_id, label, relabeled_at FROM relabels "
                       "WHERE tweet_id NOT IN (SELECT tweet_id FROM tweets)")


def label_history(spark: SparkSession, folder: str) -> DataFrame:
    """The label that every message carried at any past moment, as periods of validity, so that
    an earlier training set can be rebuilt after corrections."""
    return label_periods(messages(spark, folder, ["loaded_at", "label"]), corrections(spark, folder))


LABEL_HISTORY_SQL = (
    f"WITH m AS (SELECT DISTINCT tweet_id, loaded_at, label FROM tweets), "
    f"e AS (SELECT tweet_id, loaded_at AS valid_from, label, NULL AS relabeled_at, NULL AS relabel_id FROM m "
    f"UNION ALL SELECT r.tweet_id, greatest(r.relabeled_at, m.loaded_at), r.label, r.relabeled_at, r.relabel_id "
    f"FROM {_EXISTING_SQL} r JOIN m USING (tweet_id)), "
    f"l AS (SELECT *, row_number() OVER (PARTITION BY tweet_id, valid_from ORDER BY relabeled_at DESC NULLS LAST, "
    f"relabel_id DESC NULLS LAST) AS rn FROM e), "
    f"c AS (SELECT *, lag(label) OVER w AS before, row_number() OVER w AS k FROM l WHERE rn = 1 "
    f"WINDOW w AS (PARTITION BY tweet_id ORDER BY valid_from)) "
    f"SELECT tweet_id, valid_from, lead(valid_from) OVER (PARTITION BY tweet_id ORDER BY valid_from) AS valid_to, "
    f"label FROM c WHERE k = 1 OR before IS DISTINCT FROM label")
