"""Named jobs. Each public job is a function ``(spark, folder) -> DataFrame`` over the
tables of a data folder; the helpers they share live in ``common``."""
