"""Packing tokenized documents into as few fixed-length training sequences as possible.

Documents are tokenized, ended by a separator id and cut where they exceed a sequence. The
pieces are dealt into groups of some thousands, and each group is packed on its own: best
fit, largest piece first, gives a solution, and bin completion looks for a better one while
the sum of lengths allows it. Sequences left with much room are taken apart and packed again
together with those of other groups.
"""

from __future__ import annotations

import math
import os
import zlib
from bisect import bisect_left, insort
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.tables import map_batches, materialize, read_table, text_slices

SEQUENCE = 4096
SEPARATOR = 1
# Pieces packed together in one task.
GROUP_PIECES = 4_000
# Distinct white-space-separated chunks whose ids a task remembers.
CACHED_CHUNKS = 600_000


@dataclass(frozen=True)
class SearchLimits:
    """How far bin completion looks for a packing better than best fit. None switches a limit off;
    without any, small groups are packed into the least number of sequences possible."""

    # Free pieces looked at, summed over branches, before the best solution so far stands. Two
    # dives through a full group take about this much.
    work: int | None = 3_000_000
    # Fillings tried per sequence, the largest free pieces they are chosen from, and how many of
    # their pieces are chosen freely.
    fillings: int | None = 6
    choices: int | None = 24
    free_pieces: int | None = 2


class ChunkIds(dict):
    """Ids (little-endian unsigned 32-bit) of chunks between ASCII white space.

    The tokenizer drops white space and never joins across it, so a text's ids are those of
    its chunks in a row; most chunks of a text have been seen before. ASCII letters may be
    lower-cased first, as the tokenizer does."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True

    def learn(self, chunks: set[bytes]) -> None:
        """Encode those of ``chunks`` that are not known yet, many at a time."""
        new = [c for c in chunks if c not in self]
        if len(self) + len(new) > CACHED_CHUNKS:
            self.clear()
            new = list(chunks)
        rows = [new[i:i + 256] for i in range(0, len(new), 256)]
        texts = [[c.decode("utf-8") for c in row] for row in rows]
        for row, parts, found in zip(rows, texts, self.tokenizer.encode_batch(
                [" ".join(parts) for parts in texts], add_special_tokens=False)):
            ends = np.cumsum([len(p) + 1 for p in parts])
            ids = np.array(found.ids, "<u4")
            starts = np.array([a for a, _ in found.offsets], np.int64)
            cuts = [0, *np.searchsorted(starts, ends).tolist()]
            raw = ids.tobytes()
            for chunk, a, b in zip(row, cuts, cuts[1:]):
                self[chunk] = raw[4 * a:4 * b]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null counts as empty."""
        chunks = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
        self.learn(set().union(*chunks))
        return [b"".join(map(self.__getitem__, c)) for c in chunks]


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence: int = SEQUENCE) -> DataFrame:
    """``(id, piece, start, length, ids_crc32, dealt)``: every document's ids and the
    separator, cut into pieces of at most ``sequence`` ids. ``dealt`` counts a task's
    pieces, to deal them into groups evenly."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([SEPARATOR], "<u4").tobytes()

    def make():
        cache, dealt = ChunkIds(tokenizer.value), 0

        def work(batch: pa.RecordBatch):
            nonlocal dealt
            texts = batch.column(1)
            for a, b in text_slices(texts):
                ids, rows = batch.column(0)[a:b].to_pylist(), []
                for doc, tokens in zip(ids, cache.encode(texts[a:b].to_pylist())):
                    tokens += end
                    for i, at in enumerate(range(0, len(tokens), 4 * sequence)):
                        piece = tokens[at:at + 4 * sequence]
                        rows.append((doc, i, at // 4, len(piece) // 4, zlib.crc32(piece), dealt))
                        dealt += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()))],
                    ["id", "piece", "start", "length", "ids_crc32", "dealt"])
        return work

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_batches(source, ["id", "text"],
                       "id long, piece int, start long, length long, ids_crc32 long, dealt long", make)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, largest first, goes where it leaves least room."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free, bin), sorted
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[item], -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free, b = capacity, len(bins)
            bins.append([])
        bins[b].append(item)
        if free > lengths[item]:
            insort(room, (free - lengths[item], b))
    return bins


def _fillings(free: list[int], lengths: list[int], room: int, limits: SearchLimits) -> list[tuple[int, ...]]:
    """Ways to fill ``room`` with any number of the ``free`` items (largest first), fullest first.
    Up to ``limits.free_pieces`` items are chosen freely; after them the largest no longer item that still fits is
    added as long as there is one, since a smaller one would only leave more room."""
    fitting = [i for i in free if lengths[i] <= room]
    keys = [-lengths[i] for i in fitting]
    # As many items of each length as are chosen freely are enough to choose from.
    most = len(keys) if limits.free_pieces is None else limits.free_pieces
    choices = [p for p in range(len(keys)) if p < most or keys[p] != keys[p - most]][:limits.choices]
    found = {}
    for size in range(most + 1):
        if -sum(keys[p] for p in choices[len(choices) - size:]) > room:
            break
        for first in combinations(choices, size):
            left = room + sum(keys[p] for p in first)
            if left < 0:
                continue
            places, at = list(first), first[-1] + 1 if first else 0
            while (at := max(at, bisect_left(keys, -left))) < len(keys):
                places.append(at)
                left += keys[at]
                at += 1
            found.setdefault(tuple(keys[p] for p in places), (room - left, tuple(fitting[p] for p in places)))
    ranked = sorted(found.values(), key=lambda f: (-f[0], len(f[1])))
    return [chosen for _, chosen in ranked[:limits.fillings]]


def pack_group(lengths: list[int], capacity: int = SEQUENCE,
               limits: SearchLimits = SearchLimits()) -> list[list[int]]:
    """Bins of item numbers, as few as found within ``limits``.

    The best-fit solution stands if it meets the bound given by the sum of lengths. Otherwise
    bin completion fills the bin of the largest free item in each undominated way, depth
    first, and gives up a branch once its wasted room rules out a better solution."""
    best = best_fit(lengths, capacity)
    total, work = sum(lengths), 0
    least = math.ceil(total / capacity)
    if len(best) <= least:
        return best
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    # A stack of (free items, bins so far, wasted room).
    stack = [(order, (), 0)]
    while stack and (limits.work is None or work < limits.work) and len(best) > least:
        free, bins, waste = stack.pop()
        work += len(free) + 1
        if waste > (len(best) - 1) * capacity - total:
            continue
        if not free:
            best, chain = [], bins
            while chain:
                chain, filled = chain
                best.append(list(filled))
            continue
        largest, rest = free[0], free[1:]
        room = capacity - lengths[largest]
        for chosen in reversed(_fillings(rest, lengths, room, limits)):
            taken = set(chosen)
            left = [i for i in rest if i not in taken] if taken else rest
            unused = room - sum(lengths[i] for i in chosen)
            stack.append((left, (bins, (largest, *chosen)), waste + unused))
    return best


def _pack_rows(sequence: int, shift: int, limits: SearchLimits):
    """Adds sequence_id, offset and the room left to the pieces of one group."""
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = rows.length.tolist()
        number, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        room = np.zeros(len(rows), np.int64)
        for b, items in enumerate(pack_group(lengths, sequence, limits)):
            at = 0
            for i in items:
                number[i], offset[i] = b, at
                at += lengths[i]
            room[items] = sequence - at
        rows["sequence_id"] = (int(rows.group_no.iat[0]) << 32) + 2 * number + shift
        return rows.assign(offset=offset, room=room)
    return work


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE, group_pieces: int = GROUP_PIECES,
                limits: SearchLimits = SearchLimits()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``length``, ``id``, ``piece``,
    ``dealt``). Pieces in one sequence follow each other without gaps from offset 0."""
    columns = [c for c in pieces.columns if c != "dealt"]
    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes) \
        + ", group_no long, sequence_id long, offset long, room long"

    def packed(rows: DataFrame, n_rows: int, shift: int) -> DataFrame:
        groups = max(1, math.ceil(n_rows / group_pieces))
        grouped = rows.withColumn("group_no", F.pmod(F.col("dealt"), F.lit(groups)).cast("long"))
        return materialize(grouped.groupBy("group_no").applyInPandas(_pack_rows(sequence, shift, limits), schema),
                           "packed")

    first = packed(pieces, pieces.count(), 0)
    loose = first.where(F.col("room") * 50 > sequence)
    n_loose = loose.count()
    again = packed(loose.select(*pieces.columns), n_loose, 1) if n_loose else loose
    return (first.where(F.col("room") * 50 <= sequence).unionByName(again)
            .select(*columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", limits: SearchLimits = SearchLimits()) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Null texts count as empty: they consist of the separator alone. Rows that repeat are
    packed as often as they occur. ``tokenizer_file`` defaults to the word-level tokenizer in
    the folder that the environment variable TOKENIZER_DIR names."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(token_pieces(docs, tokenizer_file, id_col, text_col), "pieces")
    return pack_pieces(pieces, limits=limits).withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 ids."""
    return pack_documents(read_table(spark, folder, "documents"))
