"""Global row numbers without a single-partition window.

``row_number()`` over an unpartitioned window sends every row to one task. Instead rows are
put into ordered buckets (a bucket's rows all sort before the next bucket's), each bucket is
numbered by a window partitioned by bucket, and a per-bucket offset (the running count of
the earlier buckets) is added. Only the per-bucket counts, whose number is fixed by the
bucket count and not by the data, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpflow.session import checkpointed


def hex_bucket(hex_col: Column | str, bits: int) -> Column:
    """Bucket in [0, 2**bits) from the leading bits of a hex digest (order-preserving)."""
    c = F.col(hex_col) if isinstance(hex_col, str) else hex_col
    n_hex = max(1, math.ceil(bits / 4))
    value = F.conv(F.substring(c, 1, n_hex), 16, 10).cast("long")
    return F.shiftright(value, 4 * n_hex - bits)


def boundary_bucket(value: Column, boundaries: Sequence[float]) -> Column:
    """Number of boundaries <= value, as a balanced tree of comparisons (depth log2 of the
    boundary count), so it compiles to plain branches."""
    bounds = sorted(set(boundaries))

    def build(lo: int, hi: int) -> Column:
        # Boundaries bounds[lo:hi] remain undecided; the answer lies in [lo, hi].
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds)).cast("long")


def quantile_bucket(df: DataFrame, col: str, n_buckets: int, rel_error: float = 0.001) -> Column:
    """Ordered buckets of roughly equal row counts from approximate quantiles of ``col``."""
    if n_buckets <= 1:
        return F.lit(0).cast("long")
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = [b for b in df.approxQuantile(col, probs, rel_error) if b is not None]
    return boundary_bucket(F.col(col).cast("double"), bounds)


# Rows that one task numbers, whole buckets at a time.
ROWS_PER_TASK = 200_000


def global_rank(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    bucket: Column,
    name: str,
    group_cols: Sequence[str] = (),
) -> tuple[DataFrame, dict]:
    """Add ``name``, the 1-based position of each row in ``order_cols`` order, restarting per
    ``group_cols``. ``bucket`` must not decrease along that order within a group, and
    ``order_cols`` must be unique within a group for the numbering to be reproducible.

    The input is read twice (counts, then numbering); pass a materialized DataFrame.
    Returns the ranked DataFrame and the row count of each group (key: tuple of values)."""
    spark = df.sparkSession
    group_cols = list(group_cols)
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*group_cols, "_bucket").count().collect()

    by_group: dict[tuple, list[tuple[int, int]]] = {}
    for row in counts:
        key = tuple(row[c] for c in group_cols)
        by_group.setdefault(key, []).append((row["_bucket"], row["count"]))
    offsets = []
    totals = {}
    for key, buckets in by_group.items():
        running = 0
        for b, n in sorted(buckets):
            offsets.append((*key, b, running))
            running += n
        totals[key] = running

    fields = [with_bucket.schema[c] for c in group_cols]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in fields]
        + [T.StructField("_bucket", T.LongType(), True), T.StructField("_offset", T.LongType(), True)])
    offset_df = spark.createDataFrame(offsets, schema)
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    placed = with_bucket.join(F.broadcast(offset_df), [*group_cols, "_bucket"])
    tasks = math.ceil(sum(totals.values()) / ROWS_PER_TASK)
    if tasks > spark.sparkContext.defaultParallelism:
        placed = placed.repartition(tasks, *group_cols, "_bucket")   # more rows take more tasks, not larger ones
    ranked = (placed.withColumn(name, (F.row_number().over(w) + F.col("_offset")).cast("long"))
              .drop("_bucket", "_offset"))
    return ranked, totals


def running_offsets(df: DataFrame, order_col: str, size_col: str, n_parts: int = 64) -> DataFrame:
    """Add ``_offset``: the sum of ``size_col`` over all rows before this one in
    ``order_col`` order (unique values).

    Rows are range-partitioned by ``order_col``, so partition i holds only keys below those
    of partition i + 1, and stored, since Spark samples the ranges anew whenever it computes
    them; a window inside each partition gives the local running sum, and
    the totals of the earlier partitions (one small row per partition) are added."""
    parts = checkpointed(df.repartitionByRange(n_parts, order_col)
                         .withColumn("_part", F.spark_partition_id()))
    w = Window.partitionBy("_part").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = parts.withColumn("_local", F.coalesce(F.sum(size_col).over(w), F.lit(0)).cast("long"))
    totals = parts.groupBy("_part").agg(F.sum(size_col).cast("long").alias("_total")).collect()
    offsets, running = [], 0
    for row in sorted(totals, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["_total"] or 0
    spark = df.sparkSession
    off_df = spark.createDataFrame(offsets, "_part int, _base long")
    return (local.join(F.broadcast(off_df), "_part")
            .withColumn("_offset", F.col("_base") + F.col("_local"))
            .drop("_part", "_base", "_local"))


# Target rows per bucket when numbering rows in order: each bucket is one window task.
ROWS_PER_BUCKET = 2_000_000


def range_ranked(df: DataFrame, order_cols: Sequence[str], name: str,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order_cols`` order (unique).

    Rows are range-partitioned into ordered buckets of at most about ``rows_per_bucket`` rows
    (one per core at least, more as the data grows), the bucketed table is checkpointed so buckets stay
    fixed, and ``global_rank`` numbers them."""
    n_rows = df.count()
    n_buckets = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_bucket))
    bucketed = checkpointed(df.repartitionByRange(n_buckets, *order_cols)
                            .withColumn("_range_bucket", F.spark_partition_id().cast("long")))
    ranked, _ = global_rank(bucketed, list(order_cols), F.col("_range_bucket"), name)
    return ranked.drop("_range_bucket")
