"""Groups of documents whose word shingle sets overlap strongly, by parity sketches.

Each set is hashed into a bit sketch: every shingle flips one bit. Two sketches then differ
in at most as many bits as the sets' symmetric difference has shingles, and a Jaccard limit
bounds that difference. A second sketch has a few more 64-bit blocks than the bound of the
set's size band; a shingle flips random bits of one block. Linked sets then agree on a known
number of blocks (pigeonhole), and it is enough to index each set under its ``bound + MIN_SHARED`` fullest
blocks for linked sets to share ``MIN_SHARED`` of them. Sets that do are candidates; the
Hamming distance of their whole sketches discards most, and the rest are verified on their
texts.

Equal sets count as one throughout, and groups of near copies are first linked to their
best-connected member; only members that remain apart are compared with each other, in
blocks of bounded size. So a group costs about as much as its size, and no link is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.components import block_pairs
from chirpflow.llm.hashing import mix, shingle_set
from chirpflow.llm.tables import map_batches, materialize, read_table
from chirpflow.operators.components import connected_components

# Indexed blocks that linked sets share at least. One would do, but is often shared by chance.
MIN_SHARED = 3
# Members of an index entry up to this many are compared directly, larger ones by pivot.
DIRECT_MEMBERS = 8
# Rows of a large index entry compared with each other at a time, per side, and rows of
# such comparisons handed to Python together.
BLOCK_ROWS = 512
ROWS_TOGETHER = 20_000
# Sketch words compared at a time, and sets that a task remembers.
COMPARED_WORDS = 1 << 21
REMEMBERED_SETS = 1_000_000


def _sketch(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Parity sketch of ``bits`` (a power of two, 64 at least) as 64-bit words."""
    counts = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def _fold(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch of ``words`` words that the same set would have got."""
    while sketch.shape[-1] > words:
        half = sketch.shape[-1] // 2
        sketch = sketch[..., :half] ^ sketch[..., half:]
    return sketch


def max_difference(n: int | np.ndarray, m: int | np.ndarray, percent: int):
    """Largest symmetric difference that linked sets of sizes n and m can have."""
    return (100 - percent) * (n + m) // (100 + percent)


def block_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of a set: it shares ``MIN_SHARED`` with every different set it links with."""
    n = len(hashes)
    largest = 100 * n // percent  # the largest set it can link with
    keys = []
    for band in range(n.bit_length(), largest.bit_length() + 1):
        top = (1 << band) - 1  # largest set of this band
        differ = max_difference(n, min(largest, top), percent)
        if not differ:
            continue  # only an equal set is close enough
        allowed = max_difference(top, top, percent)
        blocks = allowed + MIN_SHARED + 3 * allowed // 10
        block = (hashes >> np.uint64(20)) % np.uint64(blocks)
        order = np.argsort(block)
        filled, starts, counts = np.unique(block[order], return_index=True, return_counts=True)
        content = np.full(blocks, band, np.uint64)
        content[filled] = np.bitwise_xor.reduceat(mix(hashes[order]), starts)
        key = mix(content ^ mix(np.arange(blocks, dtype=np.uint64) + np.uint64(band << 32)))
        # Fullest blocks first: nearly empty ones agree by chance. The order depends on
        # the block's content alone, so equal blocks rank alike in every set.
        size = np.zeros(blocks, np.uint64)
        size[filled] = np.minimum(counts, 255)
        rank = ((np.uint64(255) - size) << np.uint64(56)) | (key >> np.uint64(8))
        keys.append(key[np.argpartition(rank, differ + MIN_SHARED - 1)[:differ + MIN_SHARED]])
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _describe(width: int, percent: int):
    """Per document: id, set size, set hash, sketch and index keys. A copy of a set that the
    same task has described already gets no keys."""
    def work(batch: pa.RecordBatch, seen: set[int]):
        sizes, set_ids, sketches, keys = [], [], [], []
        if len(seen) > REMEMBERED_SETS:
            seen.clear()
        for text in batch.column(1):
            s = shingle_set(text.as_py(), width)
            sizes.append(len(s))
            # Zero-sized sets keep no identity: they link with nothing.
            set_id = int(mix(np.bitwise_xor.reduce(mix(s))[None] + s.sum())[0].view(np.int64)) if len(s) else None
            set_ids.append(set_id)
            sketches.append(_sketch(s, max(64, 2 << len(s).bit_length())).tobytes() if len(s) else None)
            keys.append(block_keys(s if set_id not in seen else s[:0], percent).view(np.int64))
            seen.add(set_id)
        offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.int64()),
             pa.array(sketches, pa.binary()),
             pa.ListArray.from_arrays(offsets, np.concatenate(keys) if keys else np.empty(0, np.int64))],
            ["id", "n", "set_id", "sketch", "keys"])

    def make():
        seen: set[int] = set()
        return lambda batch: work(batch, seen)
    return make


def _near_sketches(percent: int):
    """Keep pairs whose sketches differ in no more bits than linked sets can."""
    def work(batch: pa.RecordBatch):
        n_a, n_b = (batch.column(i).to_numpy() for i in (2, 3))
        most = max_difference(n_a, n_b, percent)
        keep = np.zeros(len(n_a), bool)
        for i, (a, b) in enumerate(zip(batch.column(4), batch.column(5))):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
            words = min(len(x), len(y))
            keep[i] = np.bitwise_count(_fold(x, words) ^ _fold(y, words)).sum() <= most[i]
        yield batch.select([0, 1]).filter(pa.array(keep))
    return lambda: work


def _verify(width: int, percent: int):
    """Keep pairs whose texts link; both texts must still have the set that was indexed."""
    def work(batch: pa.RecordBatch):
        keep = []
        for text_a, text_b, n_a, n_b in zip(*(batch.column(i) for i in (2, 3, 4, 5))):
            a, b = shingle_set(text_a.as_py(), width), shingle_set(text_b.as_py(), width)
            common = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(len(a) == n_a.as_py() and len(b) == n_b.as_py()
                        and 100 * common >= percent * (len(a) + len(b) - common))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return lambda: work


def _apart_in_blocks(percent: int):
    """Pairs of different components that meet in a block and have sketches close enough."""
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "block_i", "block_j"], ignore_index=True)
        block = rows[["key", "block_i", "block_j"]].to_numpy()
        starts = np.flatnonzero(np.any(block[1:] != block[:-1], axis=1)) + 1
        set_id, n, component, part = (rows[c].to_numpy() for c in ("set_id", "n", "component", "block_part"))
        sketches = [np.frombuffer(s, np.uint64) for s in rows.sketch]
        found = [np.empty((0, 2), np.int64)]
        for start, stop in zip([0, *starts], [*starts, len(rows)]):
            here = np.arange(start, stop)
            words = min(len(sketches[i]) for i in here)
            folded = np.stack([_fold(sketches[i], words) for i in here])
            low, high = block[start, 1:]
            a, b = here[part[here] == low], here[part[here] == high]
            step = max(1, COMPARED_WORDS // (words * max(1, len(b))))
            for some in (a[i:i + step] for i in range(0, len(a), step)):
                bits = np.bitwise_count(folded[some - start][:, None] ^ folded[b - start]).sum(axis=2, dtype=np.int64)
                near = (bits <= max_difference(n[some][:, None], n[b], percent)) \
                    & (component[some][:, None] != component[b])
                if low == high:
                    near &= some[:, None] < b
                i, j = np.nonzero(near)
                found.append(np.stack([set_id[some[i]], set_id[b[j]]], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])
    return work


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = 5, percent: int = 80) -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for every row of ``docs``.

    Texts link when the Jaccard similarity of their sets of ``width``-word shingles is at
    least ``percent`` / 100. ``component_id`` is the smallest id reachable by links, the
    row's own included. Words are runs between ASCII white space with A-Z lower-cased; a text
    of fewer words is one shingle. Null, empty and blank texts have no shingles and link with
    nothing. Repeated rows are returned as often as they occur. A row without an id gets the
    smallest id of its equal texts, or null. Other columns are ignored."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = materialize(
        map_batches(source, ["id", "text"],
                    "id long, n long, set_id long, sketch binary, keys array<long>",
                    _describe(width, percent)), "shingle_sets")
    index = sets.select("set_id", F.explode("keys").alias("key"))
    shared = (index.groupBy("key")
              .agg(F.count("*").alias("members")).where("members > 1"))
    members = materialize(index.join(shared, "key"), "shared_blocks")
    known = materialize(
        sets.where("id is not null").join(members.select("set_id").distinct(), "set_id", "left_semi")
        .groupBy("set_id").agg(F.min(F.struct("id", "n", "sketch")).alias("s"))
        .select("set_id", "s.*"), "candidate_sets")

    few = members.where(F.col("members") <= DIRECT_MEMBERS)
    direct = (few.select("key", F.col("set_id").alias("a"))
              .join(few.select("key", F.col("set_id").alias("b")), "key").where("a < b")
              .groupBy("a", "b").agg(F.count_distinct("key").alias("shared"))
              .where(F.col("shared") >= MIN_SHARED).select("a", "b"))
    many = members.where(F.col("members") > DIRECT_MEMBERS)
    weight = many.groupBy("set_id").agg(F.sum("members").alias("weight"))
    pivots = (many.join(weight, "set_id").groupBy("key")
              .agg(F.max(F.struct("weight", "set_id")).alias("p")).select("key", F.col("p.set_id").alias("pivot")))
    to_pivot = (many.join(pivots, "key").where("set_id <> pivot")
                .select(F.least("set_id", "pivot").alias("a"), F.greatest("set_id", "pivot").alias("b")))
    links = _linked(source, known, direct.unionByName(to_pivot).distinct(), width, percent, True)

    # Members of large entries that are still in different components.
    found = connected_components(links, "a", "b")
    placed = many.join(found.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", "set_id", F.coalesce("component", "set_id").alias("component"))
    open_keys = (placed.groupBy("key")
                 .agg(F.min("component").alias("_low"), F.max("component").alias("_high"),
                      F.count("*").alias("rows")).where("_low < _high").drop("_low", "_high"))
    apart = (placed.join(open_keys, "key")
             .join(known.select("set_id", "n", "sketch"), "set_id"))
    blocks = materialize(block_pairs(apart.distinct(), "set_id", F.col("rows"), BLOCK_ROWS), "apart")
    together = max(1, blocks.count() // ROWS_TOGETHER)
    pairs = (blocks.groupBy(F.pmod(F.xxhash64("key", "block_i", "block_j"), F.lit(together)).alias("slot"))
             .applyInPandas(_apart_in_blocks(percent), "a long, b long"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = _linked(source, known, pairs, width, percent, False)
    groups = connected_components(
        more.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))), "a", "b")

    labeled = (sets.select("id", "n", "set_id")
               .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("id", "n", F.coalesce("component", "set_id").alias("group")))
    labeled = materialize(labeled, "set_groups")
    smallest = (labeled.where("group is not null").groupBy("group")
                .agg(F.min("id").alias("smallest"), F.count("*").alias("rows")).where("rows > 1"))
    return (labeled.join(smallest, "group", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("smallest", "id").alias("component_id")))


def _linked(source: DataFrame, known: DataFrame, pairs: DataFrame, width: int, percent: int,
            by_sketch: bool) -> DataFrame:
    """The pairs ``(a, b)`` of set ids whose texts link, written out."""
    def side(name: str, *columns: str) -> DataFrame:
        return known.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    if by_sketch:
        pairs = map_batches(
            pairs.join(side("a", "n", "sketch"), "a").join(side("b", "n", "sketch"), "b"),
            ["a", "b", "n_a", "n_b", "sketch_a", "sketch_b"], "a long, b long", _near_sketches(percent))
    pairs = materialize(pairs.join(side("a", "id", "n"), "a").join(side("b", "id", "n"), "b"), "near_sketches")
    wanted = pairs.select(F.col("id_a").alias("id")).union(pairs.select("id_b")).distinct()
    texts = materialize(source.join(wanted, "id", "left_semi"), "candidate_texts")
    both = (pairs.join(texts.toDF("id_a", "text_a"), "id_a").join(texts.toDF("id_b", "text_b"), "id_b"))
    return materialize(
        map_batches(both, ["a", "b", "text_a", "text_b", "n_a", "n_b"], "a long, b long",
                    _verify(width, percent)), "links")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all documents: four-word shingles, similarity 0.85 or more."""
    return jaccard_groups(read_table(spark, folder, "documents"), width=4, percent=85)
