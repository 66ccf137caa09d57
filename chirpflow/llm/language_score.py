"""Probability of texts under a maximum-entropy language model with hashed features.

A word is predicted in two steps: its class given the words before it, then the word itself
within the class. Classes of frequent words hold 64 words each, neighbours when sorted by
their endings; all other words are dealt to classes by their ending. Both steps are
softmaxes: the log of the relative frequency plus the weights of the features of the
context, which are the word before (n-gram), the one before that (skip) and, for classes,
the two together. Each feature is hashed to a row of a fixed weight table. Within the classes
of rarer words only the frequency counts, which is the exact solution without features.

Texts are first turned into numbers, block by block: every block lists its distinct words
once, so looking up their counts shuffles far less than the words of all texts. Training is
one pass over all texts to learn from: in each round the tasks start from shared weights and
take gradient steps on their rows, and the weights are averaged by how often each was used.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.hashing import mix
from chirpflow.llm.language_id import id_fold
from chirpflow.llm.tables import map_batches, materialize, read_table, text_slices
from chirpflow.session import ship_package

# Width of both softmaxes, and how many of the classes are of frequent words.
WIDTH, FREQUENT_CLASSES = 64, 32
N_FREQUENT = WIDTH * FREQUENT_CLASSES
START = N_FREQUENT + WIDTH - FREQUENT_CLASSES  # stands before the first word
# Rows of the weight table.
TABLE_ROWS = 1 << 15
# Training: rounds, words of a gradient step, and step size.
ROUNDS, STEP_WORDS, RATE = 2, 2048, 0.5
# Bytes of numbered texts (two a word) that are worked on together.
PORTION_BYTES = 1_000_000
# A block ends after the texts that bring its distinct words to this number.
BLOCK_WORDS = 500_000
# Added to every count, for the words never seen as for the others.
EXTRA = 0.1
_NEVER = -1e30
_ONES = np.ones(STEP_WORDS, np.float32)

_END = b""  # the token after the last word
_TOKENS = "block long, doc_id {id}, learn boolean, codes binary, pos int, word binary, n long"
_NUMBERED = ("doc_id {id}, learn boolean, n_tokens long, n_known long, base_score double, "
             "rare_score double, symbols binary")
_ENDING_CLASS = f"CAST(crc32(substring(word, -3)) % {WIDTH - FREQUENT_CLASSES} AS INT)"


def _tokenized(docs: DataFrame) -> DataFrame:
    """Rows of two kinds: a document with its tokens as positions in its block's word list, and
    an entry of such a list with its count in the documents to learn from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        number: defaultdict[bytes, int] = defaultdict()
        counts = np.zeros(0, np.int64)

        def rows(size: int, **known: pa.Array) -> pa.RecordBatch:
            known["block"] = pa.array(np.full(size, task))
            return pa.RecordBatch.from_arrays([known.get(f.name, pa.nulls(size, f.type)) for f in schema], schema=schema)

        def entries() -> pa.RecordBatch:
            return rows(len(number), pos=pa.array(np.arange(len(number), dtype=np.int32)),
                        word=pa.array(list(number), pa.binary()), n=pa.array(counts))

        for batch in batches:
            schema = pa.schema([
                ("block", pa.int64()), ("doc_id", batch.schema.types[0]), ("learn", pa.bool_()), ("codes", pa.binary()),
                ("pos", pa.int32()), ("word", pa.binary()), ("n", pa.int64())])
            texts = batch.column(1).cast(pa.binary())
            for begin, end in text_slices(texts):
                number.default_factory = number.__len__  # a new word gets the next position
                codes = []
                for text in texts[begin:end].to_pylist():
                    words = (text or b"").lower().split()
                    words.append(_END)
                    codes.append(np.fromiter(map(number.__getitem__, words), "<u4", len(words)))
                learn = batch.column(2)[begin:end]
                used = [c for c, wanted in zip(codes, learn.to_pylist()) if wanted]
                counts = np.pad(counts, (0, len(number) - len(counts)))
                if used:
                    counts += np.bincount(np.concatenate(used), minlength=len(number))
                yield rows(end - begin, doc_id=batch.column(0)[begin:end], learn=learn,
                           codes=pa.array([c.tobytes() for c in codes], pa.binary()))
                if len(number) >= BLOCK_WORDS:
                    yield entries()
                    task, number, counts = task + 1, defaultdict(), np.zeros(0, np.int64)
        if number:
            yield entries()

    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "learn").mapInArrow(run, _TOKENS.format(id=id_type))


def _numbered(tokens: DataFrame) -> tuple[DataFrame, int, np.ndarray, np.ndarray]:
    """Per document its sums of what depends on single words only, and its tokens as symbols:
    a frequent word, or the class of another. Also the number of tokens learned from, and the
    log frequencies of the classes and of the words in the frequent classes."""
    spark = tokens.sparkSession
    words = tokens.where("word IS NOT NULL").select("block", "pos", "word", "n")
    counts = materialize(words.where("n > 0").groupBy("word").agg(F.sum("n").alias("c")), "word-counts")
    classed = counts.withColumn("class", F.expr(_ENDING_CLASS))
    mass, kinds = np.zeros(WIDTH), np.zeros(WIDTH)
    for k, n, types in classed.groupBy("class").agg(F.sum("c"), F.count("c")).collect():
        mass[FREQUENT_CLASSES + k], kinds[FREQUENT_CLASSES + k] = n, types
    n_tokens, n_types = int(mass.sum()), int(kinds.sum())
    top = classed.orderBy(F.desc("c"), "word").limit(N_FREQUENT).collect()
    top.sort(key=lambda r: bytes(r["word"])[::-1])
    within = np.zeros((FREQUENT_CLASSES, WIDTH))
    for i, row in enumerate(top):
        within[divmod(i, WIDTH)] = row["c"]
        mass[FREQUENT_CLASSES + row["class"]] -= row["c"]
        kinds[FREQUENT_CLASSES + row["class"]] -= 1
    mass[FREQUENT_CLASSES:] += EXTRA * (kinds[FREQUENT_CLASSES:] + 1)
    mass[:FREQUENT_CLASSES] = within.sum(axis=1)

    frequent = spark.createDataFrame([(row["word"], i) for i, row in enumerate(top)], "word binary, frequent int")
    looked_up = (words.join(counts, "word", "left").join(F.broadcast(frequent), "word", "left")
                 .select("block", "pos", F.coalesce("c", F.lit(0)).alias("c"),
                         F.coalesce("frequent", F.expr(f"{N_FREQUENT} + {_ENDING_CLASS}")).alias("symbol")))
    texts = tokens.where("codes IS NOT NULL").select(F.col("block").alias("home"), "doc_id", "learn", "codes")
    rare_mass = mass[FREQUENT_CLASSES:]

    def combine(docs: pa.Table, entries: pa.Table) -> pa.Table:
        place = np.argsort(entries["pos"].to_numpy())
        c = entries["c"].to_numpy()[place]
        symbols = entries["symbol"].to_numpy()[place].astype("<u2")
        base = np.log10((c + EXTRA) / (n_tokens + EXTRA * (n_types + 1)))
        rare = np.where(symbols < N_FREQUENT, 0.0,
                        np.log10((c + EXTRA) / rare_mass[np.maximum(symbols.astype(int) - N_FREQUENT, 0)]))
        known = (c > 0).astype(np.int64)
        docs, done = docs.combine_chunks(), []
        for begin, end in text_slices(docs["codes"].combine_chunks()):
            part = docs[begin:end]
            texts = [np.frombuffer(b, "<u4") for b in part["codes"].to_pylist()]
            sizes = np.array([len(t) for t in texts])
            codes, starts = np.concatenate(texts), np.cumsum(sizes) - sizes
            done.append(pa.table({
                "doc_id": part["doc_id"], "learn": part["learn"], "n_tokens": sizes,
                "n_known": np.add.reduceat(known[codes], starts),
                "base_score": np.add.reduceat(base[codes], starts),
                "rare_score": np.add.reduceat(rare[codes], starts),
                "symbols": pa.array([symbols[t].tobytes() for t in texts], pa.binary())}))
        return pa.concat_tables(done)

    n_blocks = tokens.select("block").distinct().count()
    # One block a partition, and up to four once there are enough for all cores.
    n = max(1, min(n_blocks, max(4 * spark.sparkContext.defaultParallelism, n_blocks // 4)))
    schema = _NUMBERED.format(id=tokens.schema["doc_id"].dataType.simpleString())
    numbered = (texts.repartition(n, "home").groupBy("home")
                .cogroup(looked_up.repartition(n, "block").groupBy("block")).applyInArrow(combine, schema))
    with np.errstate(divide="ignore"):
        classes = np.log(mass / mass.sum())
        inside = np.log(within / np.maximum(within.sum(axis=1, keepdims=True), 1))
    return (materialize(numbered, "numbered-texts", "zstd"), n_tokens,
            np.maximum(classes, _NEVER).astype(np.float32), np.maximum(inside, _NEVER).astype(np.float32))


def _rows_of(*parts: np.ndarray | int) -> np.ndarray:
    """Table row of each combination of context parts."""
    key = np.uint64(0)
    for part in parts:
        key = key * np.uint64(1_000_003) + np.asarray(part, np.uint64) + np.uint64(1)
    return (mix(key) % np.uint64(TABLE_ROWS)).astype(np.uint16)


def _predictions(symbols: list[bytes], classes: np.ndarray, inside: np.ndarray, first: int = 0, every: int = 1
                 ) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]]:
    """The predictions that texts consist of, first of classes, then of frequent words, in
    portions of which only every ``every``-th from ``first`` on may be wanted: their places in
    the joined texts, prior scores, feature rows and outcomes."""
    parts = [np.frombuffer(s, "<u2") for s in symbols]
    words = np.concatenate(parts).astype(np.int64)
    sizes = np.array([len(p) for p in parts])
    starts = np.cumsum(sizes) - sizes
    one, two = np.roll(words, 1), np.roll(words, 2)
    one[starts] = two[starts] = two[starts[sizes > 1] + 1] = START
    group = np.where(words < N_FREQUENT, words // WIDTH, words - N_FREQUENT + FREQUENT_CLASSES)
    frequent = np.flatnonzero(words < N_FREQUENT)
    for begin in range(first * STEP_WORDS, len(words), every * STEP_WORDS):
        at = np.arange(begin, min(begin + STEP_WORDS, len(words)))
        a, b = one[at], two[at]
        yield at, np.broadcast_to(classes, (len(at), WIDTH)), [_rows_of(1, a), _rows_of(2, b), _rows_of(3, a, b)], group[at]
    for begin in range(first * STEP_WORDS, len(frequent), every * STEP_WORDS):
        at = frequent[begin:begin + STEP_WORDS]
        g = group[at]
        yield at, inside[g], [_rows_of(4, g, one[at]), _rows_of(5, g, two[at])], words[at] % WIDTH


def _softmax(table: np.ndarray, prior: np.ndarray, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of the scores of all outcomes, and their sums. Scores stay far below the
    largest exponent, since the prior ones are not positive and weights are small."""
    scores = prior + np.take(table, rows[0], axis=0)
    for r in rows[1:]:
        scores += np.take(table, r, axis=0)
    np.exp(scores, out=scores)
    return scores, scores @ _ONES[:WIDTH]


def _sum_by_row(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``rows``, the sum of ``values`` of each, and how often it occurs."""
    order = np.argsort(rows, kind="stable")
    values, rows = np.take(values, order, axis=0), rows[order]
    first = np.flatnonzero(np.diff(rows.astype(np.int32), prepend=-1))
    times = np.diff(np.append(first, len(rows)))
    total = values[first]
    for i in np.flatnonzero(times > 6).tolist():
        total[i] = _ONES[:times[i]] @ values[first[i]:first[i] + times[i]]
    for k in range(1, 6):
        at = np.flatnonzero((times > k) & (times <= 6))
        total[at] += values[first[at] + k]
    return rows[first], total, times


class Trainer:
    """Gradient ascent on one task's texts, with steps that shrink as a weight's gradients add
    up (AdaGrad)."""

    def __init__(self, table: np.ndarray):
        self.table = table.copy()
        self.squares = np.full_like(table, 1.0)
        self.uses = np.zeros(len(table), np.int64)

    def step(self, prior: np.ndarray, rows: list[np.ndarray], outcomes: np.ndarray) -> None:
        slope, total = _softmax(self.table, prior, rows)
        slope *= (-1 / total)[:, None]
        slope[np.arange(len(outcomes)), outcomes] += 1
        for r in rows:
            at, change, times = _sum_by_row(slope, r)
            squares = self.squares[at] + change * change
            self.squares[at] = squares
            self.table[at] += RATE * change / np.sqrt(squares)
            self.uses[at] += times


def _fit(numbered: DataFrame, classes: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Weight table learned from the documents marked for it."""
    spark = numbered.sparkSession
    table = np.zeros((TABLE_ROWS, WIDTH), np.float32)
    learn = numbered.where("learn").select("symbols")
    for round_ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(table)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer, portion = Trainer(shared.value), round_
            for batch in batches:
                for begin, end in text_slices(batch.column(0), PORTION_BYTES):
                    texts = batch.column(0)[begin:end].to_pylist()
                    portion = (portion + 1) % ROUNDS
                    for _, prior, rows, outcomes in _predictions(texts, classes, inside, portion, ROUNDS):
                        trainer.step(prior, rows, outcomes)
            used = np.flatnonzero(trainer.uses)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array(trainer.uses[used]),
                 pa.array([w.tobytes() for w in trainer.table[used].astype("<f2")], pa.binary())],
                ["row", "uses", "weights"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, uses = np.zeros((TABLE_ROWS, WIDTH)), np.zeros(TABLE_ROWS)
            for batch in batches:
                rows, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                weights = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<f2").reshape(-1, WIDTH)
                np.add.at(total, rows, weights * n[:, None].astype(np.float64))
                np.add.at(uses, rows, n)
            used = np.flatnonzero(uses)
            means = (total[used] / uses[used, None]).astype("<f4")
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array([w.tobytes() for w in means], pa.binary())], ["row", "weights"])

        trained = learn.mapInArrow(train, "row int, uses long, weights binary")
        found = trained.repartition(spark.sparkContext.defaultParallelism, "row").mapInArrow(
            average, "row int, weights binary").toArrow()
        if found.num_rows:
            table[found["row"].to_numpy()] = np.frombuffer(
                b"".join(found["weights"].to_pylist()), "<f4").reshape(-1, WIDTH)
        shared.unpersist()
    return table


def score_texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` of every row of ``docs``
    (doc_id, text, learn), with a model learned from the rows whose ``learn`` is true.

    Tokens are words between white space, A-Z lower-cased, and one end. ``n_known`` of them occur
    in the texts learned from, which hold ``train_tokens``. ``base_score`` is the log10 probability
    by word frequency alone, ``score`` that by the model. Null and empty texts consist of the end;
    repeated rows and rows without an id are scored like others; an empty table gives an empty
    result; other columns are ignored."""
    rows = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    numbered, n_tokens, classes, inside = _numbered(materialize(_tokenized(rows), "block-tokens", "zstd"))
    shared = docs.sparkSession.sparkContext.broadcast(_fit(numbered, classes, inside))

    def make():
        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for begin, end in text_slices(batch.column(5), PORTION_BYTES):
                part = batch[begin:end]
                sizes = part.column(1).to_numpy()
                logs = np.zeros(sizes.sum())
                for at, prior, rows, outcomes in _predictions(part.column(5).to_pylist(), classes, inside):
                    scores, total = _softmax(shared.value, prior, rows)
                    logs[at] += np.log10(scores[np.arange(len(at)), outcomes] / total)
                score = part.column(4).to_numpy() + np.add.reduceat(logs, np.cumsum(sizes) - sizes)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(np.full(len(sizes), n_tokens)), part.column(3), pa.array(score)],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
        return work

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        numbered, ["doc_id", "n_tokens", "n_known", "base_score", "rare_score", "symbols"],
        f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double", make)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_fold("doc_id", 10) == 0
    return score_texts(docs.withColumn("learn", ~held_out)).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
