"""Pairwise work on groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(df: DataFrame, id_col: str, group_rows: Column, block_rows: int) -> DataFrame:
    """Split large groups so that all pairs of a group can be compared in bounded tasks.

    ``group_rows`` is the size of the row's group. A group of more than ``block_rows`` rows
    is dealt into parts of about that size; each row is sent to one block for every part,
    so block (block_i, block_j) holds the rows of both parts (``block_part`` says which) and
    each pair of rows meets in exactly one block, or in block (i, i) for rows of one part.
    Group by the group's key and the two block columns, then use ``blocks_meet``."""
    parts = F.ceil(group_rows / F.lit(block_rows)).cast("int")
    return (df.withColumn("block_part", F.pmod(F.xxhash64(id_col, F.lit(7)), parts).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("block_i", F.least("block_part", "_other"))
            .withColumn("block_j", F.greatest("block_part", "_other"))
            .drop("_other"))
