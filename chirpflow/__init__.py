"""chirpflow: sentiment-classifier data jobs for short messages, written as Spark DataFrame plans.

The package prepares labeled messages (cleaning, label encoding, seeded splits, vocabularies,
token ids and padded batches), scores and trains a small bidirectional LSTM classifier across
executors, evaluates predictions, and runs the same preparation as Structured Streaming jobs.

Layout:
    functions/  Column -> Column expressions (text cleaning, labels, logits, time buckets)
    sources/    table and CSV readers
    operators/  DataFrame -> DataFrame building blocks (ranking, split, vocabulary, batches,
                metrics, the LSTM kernel, scoring and training)
    plans/      named jobs over a folder of tables, each a function of (spark, folder)
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
