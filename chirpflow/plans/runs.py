"""Evaluation of logged training runs from their per-message scores.

``run_scores`` holds one logits array per (run, epoch, message); epoch 0 is the held-out
evaluation after training. Every job here de-duplicates retried rows, joins the message's
label id by tweet_id, and reduces with partial aggregates whose size is bounded by runs x
epochs x batches or runs x classes, never by messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.functions import confidence, label_id, prediction, utc_day
from chirpflow.functions.labels import CLASS_NAMES
from chirpflow.operators import metrics
from chirpflow.operators.relabels import apply_corrections
from chirpflow.plans.cleaning import LABEL_ID_SQL_EXPR, MESSAGES_SQL
from chirpflow.plans.common import message_labels, scored, write_job_table
from chirpflow.sources.tables import corrections, message_features, messages, read_table
from chirpflow.session import checkpointed

# DuckDB view of the scored rows: retried rows once, joined to labeled messages, with the
# prediction (first index of the largest logit) and the row's cross-entropy.
_MSG_LABELS_SQL = f"(SELECT tweet_id, {LABEL_ID_SQL_EXPR} AS label_id FROM {MESSAGES_SQL})"
_PRED_SQL = "CAST(list_position(s.logits, list_max(s.logits)) - 1 AS INTEGER)"
_LOSS_SQL = ("(list_max(s.logits) + ln(list_sum(list_transform(s.logits, lambda x: exp(x - list_max(s.logits)))))"
             " - s.logits[m.label_id + 1])")
SCORED_SQL = (
    f"(SELECT s.run_id, s.epoch, s.batch_no, s.tweet_id, m.label_id, {_PRED_SQL} AS prediction, "
    f"{_LOSS_SQL} AS loss, s.logits FROM (SELECT DISTINCT * FROM run_scores) s "
    f"JOIN {_MSG_LABELS_SQL} m USING (tweet_id) WHERE m.label_id IS NOT NULL)")
HELD_OUT_SQL = f"(SELECT * FROM {SCORED_SQL} WHERE epoch = 0)"

# Row tables up to this size are broadcast to the joins that filter by them.
SMALL_ROWS = 1_000_000


def cross_entropy_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean softmax cross-entropy per logged batch, over labeled messages only."""
    rows = scored(spark, folder)
    return rows.groupBy("run_id", "epoch", "batch_no").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("loss").alias("mean_loss"))


CROSS_ENTROPY_LOSS_SQL = (f"SELECT run_id, epoch, batch_no, count(*) AS n_rows, avg(loss) AS mean_loss "
                          f"FROM {SCORED_SQL} GROUP BY ALL")


def epoch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and epoch: the mean of batch-mean losses and the accuracy in percent."""
    batches = metrics.batch_losses(scored(spark, folder), "loss", "prediction", "label_id",
                                   ["run_id", "epoch", "batch_no"])
    return metrics.epoch_metrics(batches, ["run_id", "epoch"])


EPOCH_METRICS_SQL = (
    f"WITH b AS (SELECT run_id, epoch, batch_no, count(*) AS n, avg(loss) AS l, "
    f"sum(CASE WHEN prediction = label_id THEN 1 ELSE 0 END) AS c FROM {SCORED_SQL} GROUP BY ALL) "
    f"SELECT run_id, epoch, count(*) AS n_batches, sum(n) AS n_rows, avg(l) AS loss, "
    f"100.0 * sum(c) / sum(n) AS accuracy_pct FROM b GROUP BY ALL")


def accuracy_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Share of held-out labeled messages each run predicts correctly."""
    return metrics.accuracy(scored(spark, folder, epochs=[0]), group_cols=["run_id"])


ACCURACY_PER_RUN_SQL = (f"SELECT run_id, count(*) AS n_rows, sum(CASE WHEN prediction = label_id "
                        f"THEN 1 ELSE 0 END) AS n_correct, avg(CASE WHEN prediction = label_id "
                        f"THEN 1.0 ELSE 0.0 END) AS accuracy FROM {HELD_OUT_SQL} GROUP BY run_id")


def confusion_matrix(spark: SparkSession, folder: str, num_classes: int = 3) -> DataFrame:
    """Per run, all label x prediction cells, zero-filled.

    Each run's counts are pivoted into one wide row (a partial aggregate of fixed width),
    then exploded back into cells, so empty cells appear without joining a grid."""
    rows = scored(spark, folder, epochs=[0])
    cells = [(k, p) for k in range(num_classes) for p in range(num_classes)]
    wide = rows.groupBy("run_id").agg(*[
        F.sum(((F.col("label_id") == k) & (F.col("prediction") == p)).cast("long")).alias(f"c{k}{p}")
        for k, p in cells])
    arr = F.array(*[F.struct(F.lit(k).alias("label_id"), F.lit(p).alias("prediction"),
                             F.col(f"c{k}{p}").alias("n_rows")) for k, p in cells])
    return wide.select("run_id", F.explode(arr).alias("c")).select(
        "run_id", F.col("c.label_id").cast("int").alias("label_id"),
        F.col("c.prediction").cast("int").alias("prediction"), F.col("c.n_rows").alias("n_rows"))


CONFUSION_MATRIX_SQL = (
    f"WITH r AS (SELECT DISTINCT run_id FROM {HELD_OUT_SQL}), "
    f"g AS (SELECT CAST(a AS INTEGER) AS label_id, CAST(b AS INTEGER) AS prediction "
    f"FROM range(3) t1(a), range(3) t2(b)), "
    f"c AS (SELECT run_id, label_id, prediction, count(*) AS n FROM {HELD_OUT_SQL} GROUP BY ALL) "
    f"SELECT r.run_id, g.label_id, g.prediction, coalesce(c.n, 0) AS n_rows FROM r, g "
    f"LEFT JOIN c ON c.run_id = r.run_id AND c.label_id = g.label_id AND c.prediction = g.prediction")


def per_class_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, epoch and true class: rows, mean row loss and accuracy."""
    rows = scored(spark, folder)
    return rows.groupBy("run_id", "epoch", "label_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("loss").alias("mean_loss"),
        F.avg((F.col("prediction") == F.col("label_id")).cast("double")).alias("accuracy"))


PER_CLASS_LOSS_SQL = (f"SELECT run_id, epoch, label_id, count(*) AS n_rows, avg(loss) AS mean_loss, "
                      f"avg(CASE WHEN prediction = label_id THEN 1.0 ELSE 0.0 END) AS accuracy "
                      f"FROM {SCORED_SQL} GROUP BY ALL")


def misclassified_examples(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Per run and true class, the ``k`` wrong held-out predictions with the highest loss.

    The rank filter is planned as a window group limit, so each partition forwards at
    most ``k`` rows per (run, class) before the shuffle; the raw texts are joined only
    to those survivors."""
    rows = scored(spark, folder, epochs=[0]).where(F.col("prediction") != F.col("label_id"))
    w = Window.partitionBy("run_id", "label_id").orderBy(F.col("loss").desc(), F.col("tweet_id"))
    top = (rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
           .select("run_id", "label_id", "rank", "tweet_id", "prediction", "loss"))
    top = checkpointed(top)
    n_top = top.count()
    ids = top.select("tweet_id").distinct()
    ids = F.broadcast(ids) if n_top <= SMALL_ROWS else ids
    texts = (read_table(spark, folder, "tweets").select("tweet_id", "tweet")
             .join(ids, "tweet_id", "left_semi").dropDuplicates(["tweet_id"]))
    return top.join(texts, "tweet_id", "left").select(
        "run_id", "label_id", "rank", "tweet_id", "prediction", "loss", "tweet")


MISCLASSIFIED_EXAMPLES_SQL = (
    f"WITH r AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id, label_id ORDER BY loss DESC, "
    f"tweet_id) AS INTEGER) AS rank FROM {HELD_OUT_SQL} WHERE prediction <> label_id) "
    f"SELECT r.run_id, r.label_id, r.rank, r.tweet_id, r.prediction, r.loss, t.tweet FROM r "
    f"JOIN {MESSAGES_SQL} t USING (tweet_id) WHERE r.rank <= 20")


def logged_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report of each run's held-out scores (six rows per run)."""
    return metrics.classification_report(scored(spark, folder, epochs=[0]), group_cols=["run_id"])


def evaluate_logged_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the held-out classification report; written as a table and returned."""
    return write_job_table(spark, "evaluate_logged_runs", logged_run_reports(spark, folder), "report")


def _report_sql(source: str, group: str) -> str:
    """Six report rows per ``group`` over ``source`` (label_id, prediction)."""
    g = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    cls = []
    for k, name in enumerate(CLASS_NAMES):
        cls.append(
            f"SELECT {g}'{name}' AS name, {k} AS k, "
            f"coalesce(sum(CASE WHEN label_id = {k} AND prediction = {k} THEN 1 ELSE 0 END) / "
            f"nullif(sum(CASE WHEN prediction = {k} THEN 1 ELSE 0 END), 0), 0.0) AS precision, "
            f"coalesce(sum(CASE WHEN label_id = {k} AND prediction = {k} THEN 1 ELSE 0 END) / "
            f"nullif(sum(CASE WHEN label_id = {k} THEN 1 ELSE 0 END), 0), 0.0) AS recall, "
            f"coalesce(2.0 * sum(CASE WHEN label_id = {k} AND prediction = {k} THEN 1 ELSE 0 END) / "
            f"nullif(sum(CASE WHEN prediction = {k} THEN 1 ELSE 0 END) + "
            f"sum(CASE WHEN label_id = {k} THEN 1 ELSE 0 END), 0), 0.0) AS f1, "
            f"sum(CASE WHEN label_id = {k} THEN 1 ELSE 0 END) AS support FROM {source} {by}")
    per_class = " UNION ALL ".join(cls)
    tot = (f"SELECT {g}count(*) AS total, avg(CASE WHEN label_id = prediction THEN 1.0 ELSE 0.0 END) AS acc "
           f"FROM {source} {by}")
    join = f"USING ({group})" if group else "ON true"
    return (
        f"WITH pc AS ({per_class}), t AS ({tot}) "
        f"SELECT {g}name, precision, recall, f1, support FROM pc "
        f"UNION ALL SELECT {g}'accuracy', NULL, NULL, acc, total FROM t "
        f"UNION ALL SELECT {g}'macro avg', avg(precision), avg(recall), avg(f1), any_value(total) "
        f"FROM pc JOIN t {join} {by} "
        f"UNION ALL SELECT {g}'weighted avg', sum(precision * support) / any_value(total), "
        f"sum(recall * support) / any_value(total), sum(f1 * support) / any_value(total), "
        f"any_value(total) FROM pc JOIN t {join} {by}")


EVALUATE_LOGGED_RUNS_SQL = _report_sql(HELD_OUT_SQL, "run_id")


def best_run_by_macro_f1(spark: SparkSession, folder: str) -> DataFrame:
    """The run with the largest held-out macro F1, ties by accuracy, then smaller run_id."""
    rep = logged_run_reports(spark, folder)
    per_run = rep.groupBy("run_id").agg(
        F.max(F.when(F.col("name") == "macro avg", F.col("f1"))).alias("macro_f1"),
        F.max(F.when(F.col("name") == "accuracy", F.col("f1"))).alias("accuracy"),
        F.max(F.when(F.col("name") == "accuracy", F.col("support"))).alias("n_rows"))
    return per_run.orderBy(F.col("macro_f1").desc(), F.col("accuracy").desc(), F.col("run_id")).limit(1)


BEST_RUN_BY_MACRO_F1_SQL = (
    f"WITH rep AS ({EVALUATE_LOGGED_RUNS_SQL}) SELECT run_id, "
    f"max(CASE WHEN name = 'macro avg' THEN f1 END) AS macro_f1, "
    f"max(CASE WHEN name = 'accuracy' THEN f1 END) AS accuracy, "
    f"max(CASE WHEN name = 'accuracy' THEN support END) AS n_rows FROM rep GROUP BY run_id "
    f"ORDER BY macro_f1 DESC, accuracy DESC, run_id LIMIT 1")


def run_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of runs sharing held-out messages: overlap, agreement, both right.

    The self-join pairs the runs that scored the same message, so its fan-out per message
    is bounded by the number of runs, not by data; the pair rows are reduced right away by
    a partial aggregate over (run_a, run_b)."""
    runs = read_table(spark, folder, "run_scores").where(F.col("epoch") == 0)
    runs = (runs.select("run_id", "tweet_id", "logits").repartition("tweet_id")
            .dropDuplicates(["tweet_id", "run_id"])
            .select("tweet_id", "run_id", prediction("logits").alias("prediction")))
    labels = message_labels(spark, folder)
    a = runs.select("tweet_id", F.col("run_id").alias("run_a"), F.col("prediction").alias("pred_a"))
    b = runs.select("tweet_id", F.col("run_id").alias("run_b"), F.col("prediction").alias("pred_b"))
    pairs = a.join(b, "tweet_id").where(F.col("run_a") < F.col("run_b")).join(labels, "tweet_id", "left")
    labeled = F.col("label_id").isNotNull()
    both = labeled & (F.col("pred_a") == F.col("label_id")) & (F.col("pred_b") == F.col("label_id"))
    out = pairs.groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.avg((F.col("pred_a") == F.col("pred_b")).cast("double")).alias("agree"),
        F.sum(labeled.cast("long")).alias("n_labeled"),
        F.sum(both.cast("long")).alias("_both"))
    return out.select("run_a", "run_b", "n_common", "agree", "n_labeled",
                      F.try_divide(F.col("_both").cast("double"), F.col("n_labeled").cast("double"))
                      .alias("both_right"))


RUN_AGREEMENT_SQL = (
    f"WITH h AS (SELECT DISTINCT run_id, tweet_id, {_PRED_SQL} AS prediction FROM "
    f"(SELECT DISTINCT * FROM run_scores) s WHERE epoch = 0), "
    f"p AS (SELECT a.run_id AS run_a, b.run_id AS run_b, a.prediction AS pa, b.prediction AS pb, "
    f"m.label_id FROM h a JOIN h b ON a.tweet_id = b.tweet_id AND a.run_id < b.run_id "
    f"LEFT JOIN {_MSG_LABELS_SQL} m ON m.tweet_id = a.tweet_id) "
    f"SELECT run_a, run_b, count(*) AS n_common, avg(CASE WHEN pa = pb THEN 1.0 ELSE 0.0 END) AS agree, "
    f"count(label_id) AS n_labeled, sum(CASE WHEN pa = label_id AND pb = label_id THEN 1.0 ELSE 0.0 END) "
    f"/ nullif(count(label_id), 0) AS both_right FROM p GROUP BY ALL")


def predicted_class_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per posting day: shares of held-out rows predicted, and labeled, in each class."""
    runs = read_table(spark, folder, "run_scores").where(F.col("epoch") == 0)
    runs = (runs.select("run_id", "tweet_id", "logits").repartition("tweet_id")
            .dropDuplicates(["tweet_id", "run_id"]))
    msgs = message_features(spark, folder, {"day": utc_day("created_at"), "label_id": label_id("label")},
                            F.col("day").isNotNull())
    rows = runs.join(msgs, "tweet_id").withColumn("prediction", prediction("logits"))
    n_lab = F.count("label_id")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.avg((F.col("prediction") == k).cast("double")).alias(f"pred_{n}")
             for k, n in enumerate(["neg", "neu", "pos"])]
    aggs += [n_lab.alias("n_labeled")]
    aggs += [F.try_divide(F.sum((F.col("label_id") == k).cast("double")), n_lab.cast("double"))
             .alias(f"label_{n}") for k, n in enumerate(["neg", "neu", "pos"])]
    return rows.groupBy("day").agg(*aggs)


PREDICTED_CLASS_SHARE_BY_DAY_SQL = (
    f"WITH h AS (SELECT DISTINCT run_id, tweet_id, {_PRED_SQL} AS prediction FROM "
    f"(SELECT DISTINCT * FROM run_scores) s WHERE epoch = 0), "
    f"m AS (SELECT tweet_id, CAST(created_at AS DATE) AS day, {LABEL_ID_SQL_EXPR} AS label_id "
    f"FROM {MESSAGES_SQL} WHERE created_at IS NOT NULL) "
    f"SELECT day, count(*) AS n_rows, avg(CASE WHEN prediction = 0 THEN 1.0 ELSE 0.0 END) AS pred_neg, "
    f"avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END) AS pred_neu, "
    f"avg(CASE WHEN prediction = 2 THEN 1.0 ELSE 0.0 END) AS pred_pos, count(label_id) AS n_labeled, "
    f"sum(CASE WHEN label_id = 0 THEN 1.0 ELSE 0.0 END) / nullif(count(label_id), 0) AS label_neg, "
    f"sum(CASE WHEN label_id = 1 THEN 1.0 ELSE 0.0 END) / nullif(count(label_id), 0) AS label_neu, "
    f"sum(CASE WHEN label_id = 2 THEN 1.0 ELSE 0.0 END) / nullif(count(label_id), 0) AS label_pos "
    f"FROM h JOIN m USING (tweet_id) GROUP BY day")


def calibration_by_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and confidence bin of width 0.1: rows, mean confidence and accuracy."""
    rows = scored(spark, folder, epochs=[0]).withColumn("confidence", confidence("logits"))
    bin_low = F.least(F.floor(F.col("confidence") * 10), F.lit(9)) / F.lit(10.0)
    return rows.groupBy("run_id", bin_low.alias("bin_low")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("prediction") == F.col("label_id")).cast("double")).alias("accuracy"))


CALIBRATION_BY_CONFIDENCE_SQL = (
    f"WITH c AS (SELECT run_id, prediction, label_id, 1.0 / list_sum(list_transform(logits, "
    f"lambda x: exp(x - list_max(logits)))) AS confidence FROM {HELD_OUT_SQL}) "
    f"SELECT run_id, least(floor(confidence * 10), 9) / 10.0 AS bin_low, count(*) AS n_rows, "
    f"avg(confidence) AS mean_confidence, avg(CASE WHEN prediction = label_id THEN 1.0 ELSE 0.0 END) "
    f"AS accuracy FROM c GROUP BY ALL")


def accuracy_after_relabels(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, held-out accuracy against the original and against the corrected labels."""
    runs = read_table(spark, folder, "run_scores").where(F.col("epoch") == 0)
    runs = (runs.select("run_id", "tweet_id", "logits").repartition("tweet_id")
            .dropDuplicates(["tweet_id", "run_id"]))
    msgs = messages(spark, folder, ["label"])
    current = apply_corrections(msgs, corrections(spark, folder))
    ids = msgs.select("tweet_id", label_id("label").alias("orig")).join(
        current.select("tweet_id", label_id("label").alias("corr")), "tweet_id")
    rows = runs.join(ids, "tweet_id").withColumn("prediction", prediction("logits"))
    o, c, p = F.col("orig"), F.col("corr"), F.col("prediction")
    return rows.groupBy("run_id").agg(
        F.count(o).alias("n_original"),
        F.try_divide(F.sum((o == p).cast("double")), F.count(o).cast("double")).alias("acc_original"),
        F.count(c).alias("n_corrected"),
        F.try_divide(F.sum((c == p).cast("double")), F.count(c).cast("double")).alias("acc_corrected"),
        F.sum((~o.eqNullSafe(c)).cast("long")).alias("n_changed"))


_CURRENT_LABELS_SQL = (
    "(SELECT t.tweet_id, CASE WHEN w.tweet_id IS NULL THEN t.label ELSE w.label END AS label "
    f"FROM {MESSAGES_SQL} t LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "
    "tweet_id ORDER BY relabeled_at DESC, relabel_id DESC) AS rn FROM (SELECT DISTINCT * FROM relabels) "
    "WHERE tweet_id IN (SELECT tweet_id FROM tweets)) WHERE rn = 1) w USING (tweet_id))")

ACCURACY_AFTER_RELABELS_SQL = (
    f"WITH h AS (SELECT DISTINCT run_id, tweet_id, {_PRED_SQL} AS prediction FROM "
    f"(SELECT DISTINCT * FROM run_scores) s WHERE epoch = 0), "
    f"o AS {_MSG_LABELS_SQL}, "
    f"c AS (SELECT tweet_id, {LABEL_ID_SQL_EXPR} AS label_id FROM {_CURRENT_LABELS_SQL}), "
    f"j AS (SELECT h.run_id, h.prediction, o.label_id AS orig, c.label_id AS corr FROM h "
    f"JOIN o USING (tweet_id) JOIN c USING (tweet_id)) "
    f"SELECT run_id, count(orig) AS n_original, sum(CASE WHEN orig = prediction THEN 1.0 ELSE 0.0 END) "
    f"/ nullif(count(orig), 0) AS acc_original, count(corr) AS n_corrected, "
    f"sum(CASE WHEN corr = prediction THEN 1.0 ELSE 0.0 END) / nullif(count(corr), 0) AS acc_corrected, "
    f"sum(CASE WHEN orig IS DISTINCT FROM corr THEN 1 ELSE 0 END) AS n_changed FROM j GROUP BY run_id")
