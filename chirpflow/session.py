"""Where jobs keep their intermediate and output tables.

Jobs that must write (prepared tables, models, quarantines, stream checkpoints) write below
the shared folder the cluster names in ``spark.checkpoint.dir``. Each run takes a fresh
sub-folder, so a job never overwrites or deletes anything it did not create itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can read and write."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh private folder
        # serves the same purpose there. Cluster sessions must configure one.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chirpflow-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "chirpflow writes its tables below spark.checkpoint.dir; set it to a folder that "
        "every executor shares")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job``."""
    return f"{shared_dir(spark)}/chirpflow/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored below the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run Python code in tasks (``mapInArrow``, ``applyInPandas``) call this once
    per session; it zips the package and adds it with ``addPyFile``, which is a no-op
    cost where the package is already installed on the executors."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil

    import chirpflow

    pkg_dir = os.path.dirname(os.path.abspath(chirpflow.__file__))
    target = tempfile.mkdtemp(prefix="chirpflow-pkg-")
    archive = shutil.make_archive(os.path.join(target, "chirpflow"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="chirpflow")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def write_once(df: DataFrame, path: str, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` unless a completed write is already there, and
    return the table read back.

    Jobs use this for outputs that a resumed or replayed run computes again from the same
    inputs. Each attempt writes a folder of its own beside ``path``, which readers skip, and
    gives it the name ``path`` once complete, so a stopped attempt never adds rows. An
    incomplete folder that already has the name is set aside, not deleted."""
    spark = df.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        folder = path.rstrip("/").rpartition("/")[0]
        attempt = f"{folder}/_attempt-{uuid.uuid4().hex}"
        writer = df.write
        if row_group_bytes:
            writer = writer.option("parquet.block.size", str(row_group_bytes))
        writer.parquet(attempt)
        if path_exists(spark, path) and not path_exists(spark, f"{path}/_SUCCESS"):
            _rename(spark, path, f"{folder}/_incomplete-{uuid.uuid4().hex}")
        if not path_exists(spark, path):
            _rename(spark, attempt, path)
    return spark.read.parquet(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run and needs no more."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, jpath = _fs(spark, source)
    if not fs.rename(jpath, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise RuntimeError(f"cannot rename {source} to {target}")
