"""Parquet tables that are updated by key.

Rows are spread over buckets by a hash of their key. An upsert writes new files for the
buckets whose rows change and then a new version: the list of every bucket's folder. The
version is written last and in one step, so a stopped upsert leaves the table as it was, and
earlier versions stay readable. One job at a time may write to a table.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.session import checkpointed, list_dir, path_exists, write_once

# Rows per bucket of a new table.
BUCKET_ROWS = 2_000_000
MIN_BUCKETS = 16


def versions(spark: SparkSession, path: str) -> list[int]:
    """The complete versions of the table at ``path``, oldest first."""
    return [int(name) for name in list_dir(spark, f"{path}/versions")
            if name.isdigit() and path_exists(spark, f"{path}/versions/{name}/_SUCCESS")]


def _buckets(spark: SparkSession, path: str, version: int) -> dict[int, str | None]:
    """Folder of each bucket, below ``path``; None for an empty one."""
    return {r.bucket: r.folder for r in spark.read.parquet(f"{path}/versions/{version:09d}").collect()}


def _read(spark: SparkSession, path: str, folders: list[str | None]) -> DataFrame:
    empty = spark.read.parquet(f"{path}/columns")
    full = [f"{path}/{f}" for f in folders if f]
    return spark.read.schema(empty.schema).parquet(*full) if full else empty


def read_keyed(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The rows of a version of the table, by default the newest."""
    known = versions(spark, path)
    if not known or (version is not None and version not in known):
        raise ValueError(f"no version {version or ''} of a table at {path}")
    return _read(spark, path, list(_buckets(spark, path, version or known[-1]).values()))


def _bucket(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def upsert(rows: DataFrame, path: str, key: str) -> int:
    """Insert ``rows`` into the table at ``path``, or replace those with the same ``key``, which
    must be unique in ``rows`` and not null. Creates the table if there is none.

    Returns the table's version, which stays the same if every row is there already."""
    spark = rows.sparkSession
    known = versions(spark, path)
    if known:
        version, buckets = known[-1], _buckets(spark, path, known[-1])
        current = _read(spark, path, list(buckets.values()))
        rows = rows.select(*current.columns)
        old, new = current.alias("old"), rows.alias("new")
        same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in current.columns if c != key]
        match = F.col(f"old.{key}") == F.col(f"new.{key}")
        for condition in same:
            match = match & condition
        changes = checkpointed(new.join(old, match, "left_anti"))
    else:
        changes = checkpointed(rows)
        count = max(MIN_BUCKETS, math.ceil(changes.count() / BUCKET_ROWS))
        version, buckets = 0, dict.fromkeys(range(count))
        write_once(changes.limit(0), f"{path}/columns")
    touched = [r.bucket for r in changes.select(_bucket(key, len(buckets)).alias("bucket")).distinct().collect()]
    if known and not touched:
        return version
    kept = _read(spark, path, [buckets[b] for b in touched]).join(changes, key, "left_anti")
    attempt = f"data/{uuid.uuid4().hex}"
    (kept.unionByName(changes).withColumn("_bucket", _bucket(key, len(buckets)))
     .repartition(max(1, len(touched)), "_bucket").write.partitionBy("_bucket").parquet(f"{path}/{attempt}"))
    buckets.update({b: f"{attempt}/_bucket={b}" for b in touched})
    write_once(spark.createDataFrame(list(buckets.items()), "bucket int, folder string").coalesce(1),
               f"{path}/versions/{version + 1:09d}")
    return version + 1
