"""Reading inputs, cutting lineage, and batching for the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from chirpflow.session import new_work_dir, ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of the data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, job: str, codec: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a re-read instead of a recomputation, and
    several consumers share one computation."""
    path = new_work_dir(df.sparkSession, job)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, columns: list[str], schema: str,
                make: Callable[[], Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]]
                ) -> DataFrame:
    """Run a batch function over ``columns`` of ``df`` in Python tasks.

    ``make`` is called once per task and returns the function, so models and caches are
    set up once. Only the named columns are sent to Python."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            yield from work(batch)

    return df.select(*columns).mapInArrow(run, schema)


def text_slices(texts: pa.Array, max_bytes: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``max_bytes`` together, at least one row each, so
    that a batch of long texts is worked on in bounded pieces."""
    start, size = 0, 0
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    for i, n in enumerate(lengths):
        if size and size + n > max_bytes:
            yield start, i
            start, size = i, 0
        size += int(n)
    if start < len(texts):
        yield start, len(texts)
