"""Writes that survive stopped attempts."""

from __future__ import annotations

from chirpflow.session import new_work_dir, write_once


def test_write_once_ignores_a_half_committed_folder(spark):
    path = new_work_dir(spark, "test") + "/table"
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert write_once(spark.range(7), path).count() == 7
    assert write_once(spark.range(9), path).count() == 7
