"""Stretches of words that repeat with a fixed period, such as looping boilerplate.

A run is a stretch of words in which words ``period`` places apart are equal, which holds at
least ``MIN_REPEATS`` periods and cannot be extended on either side. All runs of a text are
found exactly: every run contains a Lyndon word (smaller than all its proper suffixes, in
the order of the words or in the reverse order) that is one period long and is the longest
such word at its start. These candidates are extended in both directions by the longest
common extensions of two places, each answered in constant time from a suffix tree: one of
the words for extensions to the right, one of the reversed words for those to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.hashing import mix, word_hashes
from chirpflow.llm.tables import map_batches, text_slices

# A run has at least this many words and periods.
MIN_LENGTH, MIN_REPEATS = 6, 4
# How often rare pairs of words are looked for again between the ones found before. More passes
# only save time; the runs stay the same.
RARE_PAIR_PASSES = 6

_SPREAD = 0x9E3779B97F4A7C15

RUNS_SCHEMA = "doc_id {id}, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def suffix_tree(letters: list[int], n_letters: int) -> tuple[list[int], list[int], dict[int, int]]:
    """Ukkonen's construction for ``letters`` (below ``n_letters``; the last occurs once).

    Returns the first and the end position of the edge into each node, the root being node
    0, and the children by ``node * n_letters + letter``. Edges into leaves end at the end."""
    n = len(letters)
    start, stop, link = [0], [0], [0]
    child: dict[int, int] = {}
    node = edge = length = pending = 0
    for i, letter in enumerate(letters):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = i
            key = node * n_letters + letters[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i)
                stop.append(n)
                link.append(0)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                first = start[below]
                span = stop[below] - first
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                if letters[first + length] == letter:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = len(start)
                start += (first, i)
                stop += (first + length, n)
                link += (0, 0)
                child[key] = inner
                child[inner * n_letters + letter] = inner + 1
                start[below] = first + length
                child[inner * n_letters + letters[first + length]] = below
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return start, stop, child


class CommonExtensions:
    """Length of the longest common prefix of any two suffixes of ``letters``.

    It is the string depth of the two leaves' lowest common ancestor, the least depth that
    the Euler tour of the suffix tree meets between them. Of the tour, the least depth
    between each leaf and the next is kept, with minima over spans of powers of two."""

    def __init__(self, letters: list[int], n_letters: int):
        n = len(letters)
        start, stop, child = suffix_tree(letters, n_letters)
        keys = np.fromiter(child.keys(), np.int64, len(child))
        order = np.argsort(-keys)
        parents = keys[order] // n_letters
        below = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        nodes = np.arange(len(start))
        begin = np.searchsorted(-parents, -nodes, "left").tolist()
        end = np.searchsorted(-parents, -nodes, "right").tolist()
        rank, lows = [0] * n, []
        stack, low = [(0, 0)], 0
        while stack:
            node, above = stack.pop()
            if low is None:  # the first step after a leaf starts at the common ancestor
                low = above
            here = above + stop[node] - start[node]
            if begin[node] == end[node]:
                rank[n - here] = len(lows)
                lows.append(low)
                low = None
            else:
                stack += [(b, here) for b in below[begin[node]:end[node]]]
        self.rank = np.array(rank)
        self.minima = [np.array(lows)]
        width = 1
        while 2 * width <= n:
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common extension of each pair of different places ``a[i]``, ``b[i]``."""
        low = np.minimum(self.rank[a], self.rank[b]) + 1
        high = np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            row = self.minima[k]
            out[at] = np.minimum(row[low[at]], row[high[at] - (1 << int(k))])
        return out


def _next_smaller(rank: list[int]) -> list[int]:
    """For each place the next one of smaller rank; the length where there is none."""
    n = len(rank)
    after = [n] * n
    for i in range(n - 2, -1, -1):
        j, mine = i + 1, rank[i]
        while j < n and rank[j] > mine:
            j = after[j]
        after[i] = j
    return after


def _all_runs(letters: np.ndarray, n_letters: int, min_length: int, min_repeats: int) -> np.ndarray:
    """Runs of ``letters``, whose first and last letter each occur once."""
    n = len(letters)
    right = CommonExtensions(letters.tolist(), n_letters)
    left = CommonExtensions(letters[::-1].tolist(), n_letters)
    found = []
    for rank in (right.rank, n - 1 - right.rank):
        after = np.array(_next_smaller(rank.tolist()))
        at = np.flatnonzero(after < n)
        at = at[at > 0]
        nxt = after[at]
        period = nxt - at
        back = left.lengths(n - at, n - nxt)  # places before ``at`` and ``nxt``, read backwards
        length = back + period + right.lengths(at, nxt)
        keep = length >= np.maximum(min_length, min_repeats * period)
        found.append(np.stack([at - back, length, period], 1)[keep])
    return np.unique(np.concatenate(found), axis=0)


def _busy_stretches(marks: np.ndarray, text: np.ndarray, min_length: int,
                    min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of stretches outside which no run can lie, from hashes of the words and
    the number of each word's text.

    A run holds each pair of neighbours that occurs in it at least ``min_repeats - 1`` times,
    so a pair that is rarer between two ruled-out places is ruled out too. Words of equal hash
    count as one, which only leaves more to look at."""
    bits = (4 * len(marks)).bit_length()
    pairs = marks[:-1] * np.uint64(3) + marks[1:] + text[1:].astype(np.uint64) * np.uint64(_SPREAD)
    slots = (mix(pairs) >> np.uint64(64 - bits)).astype(np.int64)
    open_ = (np.bincount(slots, minlength=1)[slots] >= min_repeats - 1) & (text[:-1] == text[1:])
    for _ in range(RARE_PAIR_PASSES):
        at = np.flatnonzero(open_)
        if not len(at):
            break
        piece = np.cumsum(np.diff(at, prepend=at[0]) > 1)
        keep = np.bincount(piece)[piece] >= min_length - 1
        _, inverse, counts = np.unique((piece << bits) + slots[at], return_inverse=True, return_counts=True)
        keep &= counts[inverse] >= min_repeats - 1
        if keep.all():
            break
        open_[at[~keep]] = False
    edges = np.flatnonzero(np.diff(open_, prepend=False, append=False))
    return edges[::2], edges[1::2] + 1


def _runs_within(words: list[bytes], begins: np.ndarray, ends: np.ndarray, min_length: int,
                 min_repeats: int) -> np.ndarray:
    """Runs of ``words`` that lie in the given stretches."""
    known: dict[bytes, int] = {}
    letters, origin = [-1], [-1]  # words as numbers; one of its own before and after each stretch
    for n, (begin, end) in enumerate(zip(begins.tolist(), ends.tolist())):
        letters += [known.setdefault(w, len(known)) for w in words[begin:end]]
        letters.append(-2 - n)
        origin += range(begin, end)
        origin.append(-1)
    numbers = np.array(letters)
    numbers[numbers < 0] = len(known) - 1 - numbers[numbers < 0]
    runs = _all_runs(numbers, len(known) + len(begins) + 1, min_length, min_repeats)
    runs[:, 0] = np.array(origin)[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(texts: list[list[bytes]], min_length: int = MIN_LENGTH,
              min_repeats: int = MIN_REPEATS) -> list[np.ndarray]:
    """For each text, given as its words, the rows ``(start, length, period)`` of all its runs,
    by start, then period.

    ``period`` is a run's smallest period. A run has at least ``min_length`` words and
    ``min_repeats`` periods (both 2 or more). Runs may overlap."""
    found = [np.empty((0, 3), np.int64)] * len(texts)
    sizes = np.array([len(words) for words in texts], np.int64)
    marks = word_hashes(b" ".join([b" ".join(words) for words in texts]))
    text = np.repeat(np.arange(len(texts)), sizes)
    begins, ends = _busy_stretches(marks, text, min_length, min_repeats)
    first = np.cumsum(sizes) - sizes
    owners, starts = np.unique(text[begins], return_index=True)
    for k, lo, hi in zip(owners.tolist(), starts.tolist(), [*starts[1:].tolist(), len(begins)]):
        found[k] = _runs_within(texts[k], begins[lo:hi] - first[k], ends[lo:hi] - first[k], min_length, min_repeats)
    return found


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """``words``, joined by one space, without those that repeat an earlier period of a run."""
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs`` (doc_id, text).

    Words are what white space separates. ``collapsed`` is the text with one period left of
    each run, words joined by one space. Null and empty texts have no words, no runs and an
    empty ``collapsed``; repeated rows and rows without an id are kept; other columns are
    ignored. Each text is worked on as a whole."""
    def make():
        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            values = batch.column(1).cast(pa.binary())
            for begin, end in text_slices(values):
                texts = [(v or b"").split() for v in values[begin:end].to_pylist()]
                found = find_runs(texts, min_length, min_repeats)
                ends = np.cumsum([0] + [len(r) for r in found]).astype(np.int32)
                flat = np.concatenate(found)
                runs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)],
                                                  ["start", "length", "period"])
                collapsed = pa.array([collapse(words, r) for words, r in zip(texts, found)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[begin:end], pa.ListArray.from_arrays(pa.array(ends), runs),
                     collapsed.cast(pa.string())], ["doc_id", "runs", "collapsed"])
        return work

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs, ["doc_id", "text"], RUNS_SCHEMA.format(id=id_type), make)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its longest run (the earliest, then the one
    of smallest period, among equals; nulls without a run), and SHA-256 digests of all runs,
    one ``start,length,period`` a line, and of the collapsed text."""
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *(r[k].cast("string") for k in ("start", "length", "period"))), F.lit("\n"))))

    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start"),
        (-F.col("best.less")).alias("length"), F.col("best.period"),
        F.expr("-1000 * best.less div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
