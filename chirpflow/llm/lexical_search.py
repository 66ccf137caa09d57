"""Exact ranked search for texts that share rare terms with a query.

A document's score for a query is an inner product of integer vectors: each shared term adds
its weight, which falls with the number of documents that hold it, times a value that grows
with its occurrences in the document and falls with the document's length. Documents are
searched in ball trees: every node knows the centre and the radius of its documents'
vectors, which bound the score that any of them can reach. A query visits the nodes by
falling bound, scores the documents of a leaf exactly, and stops once no bound reaches its
worst result. Bounds are rounded up, so the result is the same as scoring every document.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpflow.llm.tables import map_batches, materialize, read_table, text_slices
from chirpflow.session import ship_package

# Documents of a leaf, which are scored together.
LEAF_SIZE = 64
# Queries are answered in groups whose texts hold about this many characters together, which
# bounds what every task holds of them.
QUERY_CHARS_AT_ONCE = 4_000_000
# Relative slack of the bounds, far above the rounding errors of the double-precision sums.
SLACK = 1e-12

_NO_ID = np.iinfo(np.int64).max

# Terms are runs of ASCII letters, digits and bytes of other characters; A-Z is lower-cased.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a text in UTF-8, in order, with repeats."""
    return (text or b"").translate(_TERM_BYTES).split()


class QueryGroup:
    """Queries with their distinct terms numbered; ``terms[bounds[i]:bounds[i + 1]]`` are those
    of query ``i``. Rows of one id are one query."""

    def __init__(self, rows: list[tuple[int | None, str | None]]):
        by_id: dict[int | None, set[bytes]] = {}
        for query_id, text in rows:
            by_id.setdefault(query_id, set()).update(terms_of((text or "").encode("utf-8", "replace")))
        self.ids = list(by_id)
        self.number: dict[bytes, int] = {}
        flat = [[self.number.setdefault(t, len(self.number)) for t in sorted(by_id[i])] for i in self.ids]
        self.bounds = np.cumsum([0] + [len(t) for t in flat])
        self.terms = np.array([t for part in flat for t in part], np.int64)


class BallTree:
    """Ball tree over sparse non-negative integer vectors, none of them empty.

    ``values[offsets[i]:offsets[i + 1]]`` are the components of vector ``i`` in the dimensions
    ``terms``. ``reach[node, query]`` bounds the inner product of the query with any vector
    below the node from above."""

    def __init__(self, offsets: np.ndarray, terms: np.ndarray, values: np.ndarray, group: QueryGroup):
        self.group = group
        self.order = np.arange(len(offsets) - 1)
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        self.reach = np.empty((0, len(group.ids)))
        reach: list[np.ndarray] = []
        self._dims = len(group.number)
        sizes = np.diff(offsets)
        lengths = np.diff(group.bounds)
        squares = np.add.reduceat(values.astype(np.float64) ** 2, offsets[:-1])

        def gather(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Row starts, dimensions and components of some vectors."""
            starts = np.cumsum(sizes[rows]) - sizes[rows]
            at = np.repeat(offsets[rows] - starts, sizes[rows]) + np.arange(sizes[rows].sum())
            return starts, terms[at], values[at]

        def add(lo: int, hi: int) -> int:
            """Add the node of ``order[lo:hi]`` and all below it."""
            node = len(self.spans)
            self.spans.append((lo, hi))
            self.children.append(None)
            rows = self.order[lo:hi]
            starts, dims, parts = gather(rows)
            centre = np.bincount(dims, parts, self._dims) / len(rows)
            length = centre @ centre
            distance = squares[rows] - 2 * np.add.reduceat(parts * centre[dims], starts) + length
            radius = math.sqrt(max(0.0, distance.max()) + SLACK * (squares[rows].max() + length))
            inner = np.add.reduceat(np.append(centre[group.terms], 0.0), group.bounds[:-1])
            inner[lengths == 0] = 0.0
            reach.append((inner + radius * np.sqrt(lengths)) * (1 + SLACK) + 1)
            if hi - lo > LEAF_SIZE:
                # Halves along the line between the vector farthest out and the one farthest from it.
                far = self._dense(gather(rows[[int(distance.argmax())]]))
                away = squares[rows] - 2 * np.add.reduceat(parts * far[dims], starts)
                line = far - self._dense(gather(rows[[int(away.argmax())]]))
                along = np.add.reduceat(parts * line[dims], starts)
                self.order[lo:hi] = rows[np.argsort(along, kind="stable")]
                middle = (lo + hi) // 2
                self.children[node] = (add(lo, middle), add(middle, hi))
            return node

        add(0, len(self.order))
        self.reach = np.array(reach)
        starts, self.terms, self.values = gather(self.order)
        self.offsets = np.append(starts, len(self.terms))

    def _dense(self, vector: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        _, dims, parts = vector
        return np.bincount(dims, parts, self._dims)

    def search(self, query: int, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best of ``best`` and this tree's vectors for a query, as ``(-score, id)``
        in order; equal scores by rising id, scores of 0 left out."""
        wanted = np.zeros(self._dims, np.int64)
        wanted[self.group.terms[self.group.bounds[query]:self.group.bounds[query + 1]]] = 1
        reach = self.reach[:, query]
        nodes = [(-reach[0], 0)]
        while nodes:
            bound, node = heapq.heappop(nodes)
            if len(best) == k and bound > best[-1][0]:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(nodes, (-reach[child], child))
                continue
            lo, hi = self.spans[node]
            at = slice(self.offsets[lo], self.offsets[hi])
            scores = np.add.reduceat(self.values[at] * wanted[self.terms[at]], self.offsets[lo:hi] - self.offsets[lo])
            floor = -best[-1][0] if len(best) == k else 1
            good = np.flatnonzero(scores >= floor)
            if len(good):
                found = zip((-scores[good]).tolist(), ids[self.order[lo:hi][good]].tolist())
                best = heapq.nsmallest(k, [*best, *found])
        return best


def _term_rows(docs: DataFrame, group) -> DataFrame:
    """``(doc_id, n, terms, counts)`` of every document with a term: its number of terms, and
    its occurrences of the queries' terms."""
    def make():
        number = group.value.number

        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            texts = batch.column(1).cast(pa.binary())
            for begin, end in text_slices(texts):
                rows, lengths, terms, counts = [], [], [], []
                for i, text in enumerate(texts[begin:end].to_pylist(), begin):
                    words = terms_of(text)
                    if words:
                        held = Counter(filter(number.__contains__, words))
                        rows.append(i)
                        lengths.append(len(words))
                        terms.append([number[t] for t in held])
                        counts.append(list(held.values()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64()),
                     pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                    ["doc_id", "n", "terms", "counts"])
        return work

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(rows, ["doc_id", "text"], "doc_id long, n long, terms array<int>, counts array<long>", make)


def _search_group(docs: DataFrame, rows: list, k: int) -> DataFrame | None:
    """``(query, doc_id, score)`` of each task's best documents for one group of queries."""
    spark = docs.sparkSession
    group = QueryGroup(rows)
    shared = spark.sparkContext.broadcast(group)
    held = materialize(_term_rows(docs, shared), "search-terms")
    n_docs, n_terms = held.agg(F.count("n"), F.sum("n")).first()
    if not n_docs or not len(group.terms):
        return None
    weights = np.zeros(len(group.number), np.int64)
    for term, df in held.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries.ids]
        for batch in batches:
            batch = batch.filter(pa.compute.greater(pa.compute.list_value_length(batch.column(2)), 0))
            if not batch.num_rows:
                continue
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            sizes = pa.compute.list_value_length(batch.column(2)).to_numpy().astype(np.int64)
            terms = batch.column(2).flatten().to_numpy().astype(np.int64)
            counts = batch.column(3).flatten().to_numpy()
            norm = 10 + 90 * batch.column(1).to_numpy() * n_docs // n_terms
            values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(norm, sizes)))
            tree = BallTree(np.concatenate([[0], np.cumsum(sizes)]), terms, values, queries)
            best = [tree.search(q, ids, found, k) for q, found in enumerate(best)]
        found = [(q, doc_id, -score) for q, rows in enumerate(best) for score, doc_id in rows]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in found], pa.int64()) for i in range(3)], ["query", "doc_id", "score"])

    top = held.mapInArrow(run, "query long, doc_id long, score long")
    names = spark.createDataFrame(list(enumerate(group.ids)), "query long, item_id long")
    return top.join(F.broadcast(names), "query").select("item_id", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents of highest score above 0 for each
    query, from rank 1; equal scores by rising doc_id.

    ``docs`` has doc_id and text, ``queries`` item_id and text, both ids integers; other columns
    are ignored. Null and empty texts have no terms and are never found, nor find anything.
    Rows of ``queries`` with one id are one query; repeated documents are ranked one by one, and
    those without an id after the others of equal score."""
    spark = docs.sparkSession
    ship_package(spark)
    queries = queries.select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    n_groups = 1 + chars // QUERY_CHARS_AT_ONCE
    parts = []
    for g in range(n_groups):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(n_groups)) == g)
        part = _search_group(docs, [tuple(r) for r in rows.collect()], k)
        if part is not None:
            parts.append(part)
    if not parts:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
