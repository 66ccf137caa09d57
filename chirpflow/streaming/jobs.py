"""Structured Streaming versions of the incremental jobs.

Every job takes a streaming DataFrame, an output folder and a checkpoint folder, and
returns the started ``StreamingQuery``; a stopped job restarted with the same checkpoint
neither loses nor repeats rows.

State lives where Spark keeps it: ``dropDuplicates`` remembers seen keys and streaming
aggregations keep running values, both in the checkpointed state store. Tables that are
updated in place ("upserts") are written as a log: micro-batch ``n`` writes its updated
rows to ``<out>/batch=<n>``, overwriting that folder if the batch is replayed after a
failure, and ``current_rows`` reads the newest row of each key. A log that grows long can
be compacted by writing ``current_rows`` to a new table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chirpflow.functions import (clean_text, hours_between, label_id, prediction, row_loss, tokenize,
                                 utc_hour_start)
from chirpflow.operators.model import score_rows
from chirpflow.operators.vocab import encode_tokens
from chirpflow.plans.corpus import LATE_HOURS
from chirpflow.sources.csv_files import read_tweet_csv
from chirpflow.sources.tables import TWEET_COLUMNS
from chirpflow.session import write_once


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _upsert_log(out: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch writer of an upsert log: batch n replaces ``out/batch=n``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        write_once(rows, f"{out}/batch={batch_id}")

    return write


def current_rows(spark: SparkSession, out: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key in an upsert log."""
    log = spark.read.parquet(out)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


def read_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, optionally a few files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def prepared_columns(df: DataFrame) -> DataFrame:
    """Messages with a label id: clean_text (null as ''), tokens, label_id."""
    clean = F.coalesce(clean_text("tweet"), F.lit(""))
    return (df.select("tweet_id", clean.alias("clean_text"), label_id("label").alias("label_id"))
            .where(F.col("label_id").isNotNull())
            .select("tweet_id", "clean_text", tokenize("clean_text").alias("tokens"), "label_id"))


def stream_prepare(tweets: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean and label-encode arriving messages once per tweet_id; append to ``out``."""
    rows = prepared_columns(tweets.dropDuplicates(["tweet_id"]))
    return _start(rows.writeStream.format("parquet").option("path", out).outputMode("append"),
                  checkpoint, available_now)


def stream_dedup(tweets: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each tweet_id on once, whatever later micro-batch repeats it."""
    rows = tweets.dropDuplicates(["tweet_id"]).select(*TWEET_COLUMNS)
    return _start(rows.writeStream.format("parquet").option("path", out).outputMode("append"),
                  checkpoint, available_now)


def stream_score(tweets: DataFrame, vocab: DataFrame, params, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Score each arriving message alone (unpadded) with a fixed model; append logits and
    prediction. Each micro-batch is encoded and scored as a batch DataFrame."""
    fresh = tweets.dropDuplicates(["tweet_id"]).select("tweet_id", "tweet")

    def score(batch: DataFrame) -> DataFrame:
        toks = batch.select("tweet_id", tokenize(clean_text("tweet")).alias("tokens"))
        return score_rows(encode_tokens(toks, vocab), params)

    return _start(fresh.writeStream.foreachBatch(_upsert_log(out, score)), checkpoint, available_now)


def stream_hourly_label_counts(tweets: DataFrame, out: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Running counts per posting hour and class; late rows still update their hour.

    Without a watermark every hour stays open; the state holds one row per (hour, class)."""
    rows = (tweets.dropDuplicates(["tweet_id"])
            .where(F.col("created_at").isNotNull())
            .select(utc_hour_start("created_at").alias("hour_start"), label_id("label").alias("label_id"))
            .where(F.col("label_id").isNotNull()))
    counts = rows.groupBy("hour_start", "label_id").agg(F.count(F.lit(1)).alias("n_messages"))
    return _start(counts.writeStream.outputMode("update").foreachBatch(_upsert_log(out)), checkpoint,
                  available_now)


def stream_windowed_counts(tweets: DataFrame, out: str, checkpoint: str, delay: str = "2 days",
                           available_now: bool = True) -> StreamingQuery:
    """Hourly class counts by posting time, each hour closed and appended once the
    watermark (latest posting time seen minus ``delay``) passes its end; rows arriving
    after that are dropped. Repeats are removed within the watermark."""
    rows = (tweets.where(F.col("created_at").isNotNull())
            .withWatermark("created_at", delay)
            .dropDuplicates(["tweet_id", "created_at"])
            .withColumn("label_id", label_id("label"))
            .where(F.col("label_id").isNotNull()))
    counts = (rows.groupBy(F.window("created_at", "1 hour"), "label_id")
              .agg(F.count(F.lit(1)).alias("n_messages"))
              .select(F.col("window.start").alias("hour_start"), "label_id", "n_messages"))
    return _start(counts.writeStream.format("parquet").option("path", out).outputMode("append"),
                  checkpoint, available_now)


def stream_apply_relabels(relabels: DataFrame, tweets: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Current label of each corrected message, whatever order corrections arrive in.

    Corrections are de-duplicated by relabel_id, kept only for loaded messages (a
    stream-static semi join), and reduced per message by an order-free maximum of
    (relabeled_at, relabel_id), so an older correction arriving late never wins."""
    fixes = relabels.dropDuplicates(["relabel_id"]).join(tweets.select("tweet_id").distinct(), "tweet_id",
                                                         "left_semi")
    win = F.max(F.struct("relabeled_at", "relabel_id", "label")).alias("w")
    current = fixes.groupBy("tweet_id").agg(win, F.count(F.lit(1)).alias("n_relabels")).select(
        "tweet_id", F.col("w.label").alias("label"), F.col("w.relabel_id").alias("relabel_id"),
        F.col("w.relabeled_at").alias("relabeled_at"), "n_relabels")
    return _start(current.writeStream.outputMode("update").foreachBatch(_upsert_log(out)), checkpoint,
                  available_now)


def stream_late_row_quarantine(tweets: DataFrame, out: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Route each message once: loaded more than two days after posting to
    ``out/quarantine``, the rest to ``out/main``. The decision reads only the row."""
    fresh = tweets.dropDuplicates(["tweet_id"]).select(*TWEET_COLUMNS)

    def route(batch: DataFrame, batch_id: int) -> None:
        delay = hours_between("created_at", "loaded_at")
        late = F.col("created_at").isNotNull() & (delay > LATE_HOURS)
        tagged = batch.withColumn("_late", F.coalesce(late, F.lit(False))).withColumn("delay_hours", delay)
        tagged.persist()
        write_once(tagged.where(F.col("_late"))
                   .select("tweet_id", "load_id", "created_at", "loaded_at", "delay_hours"),
                   f"{out}/quarantine/batch={batch_id}")
        write_once(tagged.where(~F.col("_late")).select(*TWEET_COLUMNS), f"{out}/main/batch={batch_id}")
        tagged.unpersist()

    return _start(fresh.writeStream.foreachBatch(route), checkpoint, available_now)


def stream_batch_losses(scores: DataFrame, labels: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running per-batch loss sums of logged scores; retried rows count once.

    ``labels`` is the static (tweet_id, label_id) table of labeled messages."""
    rows = (scores.dropDuplicates(["run_id", "epoch", "tweet_id"]).join(labels, "tweet_id")
            .select("run_id", "epoch", "batch_no", row_loss("logits", "label_id").alias("loss"),
                    (prediction("logits") == F.col("label_id")).cast("long").alias("ok")))
    per_batch = rows.groupBy("run_id", "epoch", "batch_no").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("loss").alias("loss_sum"), F.sum("ok").alias("n_correct"))
    return _start(per_batch.writeStream.outputMode("update").foreachBatch(_upsert_log(out)), checkpoint,
                  available_now)


def epoch_metrics_from_batches(batches: DataFrame) -> DataFrame:
    """Per run and epoch: mean of batch-mean losses and accuracy in percent."""
    return batches.groupBy("run_id", "epoch").agg(
        F.count(F.lit(1)).alias("n_batches"), F.sum("n_rows").alias("n_rows"),
        F.avg(F.col("loss_sum") / F.col("n_rows")).alias("loss"),
        (F.lit(100.0) * F.sum("n_correct") / F.sum("n_rows")).alias("accuracy_pct"))


def stream_vocab_growth(tweets: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Each token's first load and each load's message count, kept as streaming state.

    Two queries share the source: one keeps min(load_id) per token, so a late load takes
    back tokens first credited to a later one; the other counts messages per load."""
    fresh = tweets.dropDuplicates(["tweet_id"])
    toks = fresh.select("load_id", F.explode(tokenize(clean_text("tweet"))).alias("token"))
    first = toks.groupBy("token").agg(F.min("load_id").alias("load_id"))
    per_load = fresh.groupBy("load_id").agg(F.count(F.lit(1)).alias("n_messages"))
    return [
        _start(first.writeStream.outputMode("update").foreachBatch(_upsert_log(f"{out}/first_load")),
               f"{checkpoint}/first_load", available_now),
        _start(per_load.writeStream.outputMode("update").foreachBatch(_upsert_log(f"{out}/loads")),
               f"{checkpoint}/loads", available_now),
    ]


def vocab_growth_from_state(spark: SparkSession, out: str) -> DataFrame:
    """Per load: messages, new tokens and running vocabulary size, from the state logs."""
    from chirpflow.operators.ranking import running_offsets

    first = current_rows(spark, f"{out}/first_load", ["token"])
    loads = current_rows(spark, f"{out}/loads", ["load_id"])
    new = first.groupBy("load_id").agg(F.count(F.lit(1)).alias("n_new_tokens"))
    per_load = loads.join(new, "load_id", "left").withColumn(
        "n_new_tokens", F.coalesce(F.col("n_new_tokens"), F.lit(0)).cast("long"))
    with_off = running_offsets(per_load, "load_id", "n_new_tokens")
    return with_off.select("load_id", "n_messages", "n_new_tokens",
                           (F.col("_offset") + F.col("n_new_tokens")).alias("vocab_size"))


def stream_ingest_files(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Parse and prepare each CSV export landing in ``landing/file_id=<id>/`` once.

    The file source names the new files to each micro-batch. Those whose id was processed
    before (a re-sent copy) are skipped, of copies in one batch only the first is read. Errors
    go to ``out/quarantine`` and prepared rows to ``out/rows``; the batch's file ids are recorded
    last in ``out/files``."""
    schema = "path string, modificationTime timestamp, length long, content binary, file_id long"
    stream = (spark.readStream.format("binaryFile").schema(schema).option("basePath", landing).load(landing)
              .select("file_id", "path"))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        from chirpflow.session import list_dir
        seen_batches = [d for d in list_dir(spark, f"{out}/files") if d.startswith("batch=")
                        and d != f"batch={batch_id}"]
        new = batch.groupBy("file_id").agg(F.min("path").alias("path"))
        if seen_batches:
            seen = spark.read.parquet(*[f"{out}/files/{d}" for d in seen_batches]).select("file_id")
            new = new.join(seen, "file_id", "left_anti")
        paths = [r["path"] for r in new.collect()]
        if not paths:
            return
        records = read_tweet_csv(spark, *paths).persist()
        write_once(records.where(F.col("error")), f"{out}/quarantine/batch={batch_id}")
        clean = F.coalesce(clean_text("text"), F.lit(""))
        write_once(records.where(~F.col("error")).withColumn("label_id", label_id("label"))
                   .where(F.col("label_id").isNotNull())
                   .select("file_id", "record_no", clean.alias("clean_text"), "label_id")
                   .withColumn("tokens", tokenize("clean_text"))
                   .select("file_id", "record_no", "clean_text", "tokens", "label_id"),
                   f"{out}/rows/batch={batch_id}")
        write_once(records.select("file_id").distinct(), f"{out}/files/batch={batch_id}")
        records.unpersist()

    return _start(stream.writeStream.foreachBatch(ingest), checkpoint, available_now)

