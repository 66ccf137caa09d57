"""Toxicity scores from a small bidirectional gated recurrent network, in NumPy.

Texts are read in overlapping windows of words. A word enters as a learned vector of its own
(for words seen often enough) and the mean of learned vectors of its character trigrams. A
gated recurrent layer reads the window in both directions, attention pools its states, and
the highest window decides the document. Training picks, again and again, the window of
each labeled document that the network finds worst and learns from those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.hashing import word_hashes
from chirpflow.llm.language_id import id_fold
from chirpflow.llm.tables import read_table
from chirpflow.session import ship_package

WINDOW, STRIDE = 32, 24
WORD_SIZE, CHARACTER_SIZE, STATE_SIZE = 8, 8, 8
TRIGRAM_BUCKETS = 1 << 12
# Labeled documents learned from, about, per label value; chosen by a hash of their ids.
SAMPLE_PER_LABEL = 1_500
MIN_DOCUMENTS = 4  # a word needs this many sampled documents to get its own vector
ROUNDS, BATCH, RATE = 14, 128, 0.01
CACHED_WORDS = 200_000
# Texts scored together, in bytes.
SLICE_BYTES = 1_000_000

_SPLIT = bytes(ord(" ") if i < 128 and not chr(i).isalnum() else i for i in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Lower-case words; ASCII punctuation separates them like white space."""
    return (text or "").encode("utf-8", "replace").lower().translate(_SPLIT).split()


def windows(n: int) -> np.ndarray:
    """First words of the overlapping windows that cover ``n`` words."""
    last = max(0, n - WINDOW)
    return np.append(np.arange(0, last, STRIDE), last)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Weights: ``words`` [known + 1, .] (row 0: any other word), ``trigrams``, and per direction
    ``w`` [inputs, 3 states], ``u`` [states, 3 states], ``b``; then attention and output."""

    known: np.ndarray  # sorted hashes of the words with a vector of their own
    weights: dict[str, np.ndarray]
    scale: tuple[float, float] = field(default=(1.0, 0.0))

    @classmethod
    def start(cls, known: np.ndarray, odds: np.ndarray) -> Network:
        """Random weights; a known word's first coordinate is its log-odds of toxicity."""
        rng = np.random.default_rng(6)
        size, inputs = STATE_SIZE, WORD_SIZE + CHARACTER_SIZE

        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        words = 0.1 * rng.standard_normal((len(known) + 1, WORD_SIZE)).astype(np.float32)
        words[0] = 0
        words[1:, 0] = odds
        weights = {"words": words, "attend": normal(2 * size), "out": normal(2 * size),
                   "trigrams": 0.1 * rng.standard_normal((TRIGRAM_BUCKETS, CHARACTER_SIZE)).astype(np.float32),
                   "bias": np.zeros(1, np.float32)}
        for d in "fb":
            weights |= {f"w{d}": normal(inputs, 3 * size), f"u{d}": normal(size, 3 * size),
                        f"b{d}": np.zeros(3 * size, np.float32)}
        return cls(known, weights)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of ``words`` in the word table; trigram buckets and each word's first one."""
        joined = b" " + b" ".join(words) + b" "
        hashes = word_hashes(joined)
        at = np.searchsorted(self.known, hashes)
        found = np.isin(hashes, self.known)
        codes = np.frombuffer(joined, np.uint8).astype(np.uint32)
        grams = (codes[:-2] * np.uint32(40503) + codes[1:-1] * np.uint32(1291) + codes[2:] * np.uint32(31)) \
            * np.uint32(0x9E3779B1) >> np.uint32(20)
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths + 1) - lengths - 1
        return np.where(found, at + 1, 0), np.delete(grams, (starts + lengths)[:-1]), \
            np.cumsum(lengths) - lengths

    def inputs(self, words: list[bytes]) -> np.ndarray:
        """Input vector of each word."""
        rows, grams, starts = self.look_up(words)
        sizes = np.diff(np.append(starts, len(grams)))[:, None]
        return np.hstack([self.weights["words"][rows],
                          np.add.reduceat(self.weights["trigrams"][grams], starts) / sizes]).astype(np.float32)

    def run(self, projected: dict[str, np.ndarray], index: np.ndarray, used: np.ndarray,
            keep: dict | None = None) -> np.ndarray:
        """Logit of each window. ``projected`` holds each word's gate inputs per direction,
        ``index`` [windows, words] its rows, ``used`` which places hold a word. ``keep`` collects
        what the gradients need."""
        n, length, size = *index.shape, STATE_SIZE
        states = np.zeros((length, n, 2 * size), np.float32)
        for d, order, part in (("f", range(length), slice(0, size)),
                               ("b", range(length - 1, -1, -1), slice(size, None))):
            h, u = np.zeros((n, size), np.float32), self.weights[f"u{d}"]
            for t in order:
                x, r = projected[d][index[:, t]], h @ u
                gates = _sigmoid(x[:, :2 * size] + r[:, :2 * size])
                z, g = gates[:, :size], gates[:, size:]
                new = np.tanh(x[:, 2 * size:] + g * r[:, 2 * size:])
                if keep is not None:
                    keep[d, t] = h, z, g, new, r[:, 2 * size:]
                h = new + z * (h - new)
                states[t, :, part] = h
        weight = np.where(used.T, np.clip(states @ self.weights["attend"], -30, 30), -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tns->ns", weight, states)
        if keep is not None:
            keep["pool"] = states, weight, pooled
        return pooled @ self.weights["out"] + self.weights["bias"]

    def project(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        return {d: inputs @ self.weights[f"w{d}"] + self.weights[f"b{d}"] for d in "fb"}

    def gradients(self, words: list[bytes], index: np.ndarray, used: np.ndarray, target: np.ndarray
                  ) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy of the windows. Row 0 of the projected inputs is
        the empty place; ``words`` follow from row 1."""
        w, size = self.weights, STATE_SIZE
        x = np.vstack([np.zeros((1, WORD_SIZE + CHARACTER_SIZE), np.float32), self.inputs(words)])
        keep: dict = {}
        logit = self.run(self.project(x), index, used, keep)
        error = ((_sigmoid(logit) - target) / len(target)).astype(np.float32)
        states, weight, pooled = keep["pool"]
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["out"]
        d_weight = np.einsum("ns,tns->tn", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        grads["attend"] = np.einsum("tn,tns->s", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * w["attend"]
        d_x = np.zeros_like(x)
        for d, order, part in (("f", range(index.shape[1] - 1, -1, -1), slice(0, size)),
                               ("b", range(index.shape[1]), slice(size, None))):
            u, d_h = w[f"u{d}"], np.zeros((len(index), size), np.float32)
            d_u, d_in = np.zeros_like(u), np.zeros((len(x), 3 * size), np.float32)
            for t in order:
                h, z, g, new, r = keep[d, t]
                d_h = d_h + d_states[t, :, part]
                d_new = d_h * (1 - z) * (1 - new ** 2)
                d_z = d_h * (h - new) * z * (1 - z)
                d_g = d_new * r * g * (1 - g)
                np.add.at(d_in, index[:, t], np.hstack([d_z, d_g, d_new]))
                back = np.hstack([d_z, d_g, d_new * g])
                d_u += h.T @ back
                d_h = d_h * z + back @ u.T
            grads |= {f"u{d}": d_u, f"w{d}": x.T @ d_in, f"b{d}": d_in.sum(axis=0)}
            d_x += d_in @ w[f"w{d}"].T
        rows, grams, starts = self.look_up(words)
        sizes = np.diff(np.append(starts, len(grams)))
        grads["words"], grads["trigrams"] = np.zeros_like(w["words"]), np.zeros_like(w["trigrams"])
        np.add.at(grads["words"], rows, d_x[1:, :WORD_SIZE])
        np.add.at(grads["trigrams"], grams, np.repeat(d_x[1:, WORD_SIZE:] / sizes[:, None], sizes, axis=0))
        grads["words"][0] = 0
        return grads


class Scorer:
    """Scores texts with one network; remembers the gate inputs of the words it has seen."""

    def __init__(self, network: Network):
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.projected = self.network.project(np.zeros((1, WORD_SIZE + CHARACTER_SIZE), np.float32))

    def window_logits(self, docs: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Logits of all windows of all documents (each with a word), and each one's first."""
        distinct = set().union(*docs)
        new = [w for w in distinct if w not in self.rows]
        if new:
            if len(self.rows) + len(new) > CACHED_WORDS:
                self.forget()
                new = list(distinct)
            self.rows.update(zip(new, range(len(self.rows) + 1, len(self.rows) + 1 + len(new))))
            added = self.network.project(self.network.inputs(new))
            self.projected = {d: np.vstack([self.projected[d], added[d]]) for d in "fb"}
        indexes = []
        for words in docs:
            rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
            rows = np.pad(rows, (0, max(0, WINDOW - len(rows))))
            indexes.append(np.lib.stride_tricks.sliding_window_view(rows, WINDOW)[windows(len(words))])
        index = np.concatenate(indexes)
        logits = np.concatenate([self.network.run(self.projected, part, part > 0) for part in
                                 np.array_split(index, 1 + len(index) // 8192)])
        return logits, np.cumsum([0] + [len(i) for i in indexes[:-1]])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic, from its worst window; 0 without a word."""
        docs = [split_words(t) for t in texts]
        result, full = np.zeros(len(docs)), [i for i, d in enumerate(docs) if d]
        done = 0
        while done < len(full):
            stop, size = done, 0
            while stop < len(full) and (size == 0 or size + len(docs[full[stop]]) < SLICE_BYTES // 6):
                size += len(docs[full[stop]])
                stop += 1
            logits, starts = self.window_logits([docs[i] for i in full[done:stop]])
            a, b = self.network.scale
            result[full[done:stop]] = _sigmoid(a * np.maximum.reduceat(logits, starts) + b)
            done = stop
        return result


def _known_words(docs: list[list[bytes]], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in enough documents, sorted, and their log-odds of toxicity."""
    seen = [np.unique(word_hashes(b" ".join(d))) for d in docs]
    hashes, places = np.unique(np.concatenate(seen), return_inverse=True)
    label = np.repeat(toxic, [len(s) for s in seen])
    bad, good = np.bincount(places, label, len(hashes)), np.bincount(places, 1 - label, len(hashes))
    often = bad + good >= MIN_DOCUMENTS
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((1 - toxic).sum() + 1))
    return hashes[often], np.clip(odds[often], -3, 3).astype(np.float32)


def train_network(texts: list[str], toxic: list[int]) -> Network:
    """Train on whole labeled texts. A fifth of them only calibrates the final probability."""
    docs = [(split_words(t), y) for t, y in zip(texts, toxic)]
    docs = [(d, y) for d, y in docs if d]
    rng = np.random.default_rng(66)
    rng.shuffle(docs)
    label = np.array([y for _, y in docs], float)
    if len(np.unique(label)) < 2:  # nothing to tell apart: one score for all, below one half
        network = Network.start(np.empty(0, np.uint64), np.empty(0, np.float32))
        network.scale = (0.0, -1.0)
        return network
    words = [d for d, _ in docs]
    n_train = max(2, 4 * len(docs) // 5)
    network = Network.start(*_known_words(words[:n_train], label[:n_train]))
    w = network.weights
    # Start as a detector of single telling words, which picks useful first windows.
    for d in "fb":
        w[f"w{d}"][0, 2 * STATE_SIZE:] = 0.7
    w["out"][:], w["attend"][:] = 0.5, 0.7
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    step = 0
    for _ in range(ROUNDS):
        scorer, chosen = Scorer(network), []
        for i in range(0, n_train, 200):
            group = words[i:min(i + 200, n_train)]
            logits, starts = scorer.window_logits(group)
            for d, a, b in zip(range(i, n_train), starts, [*starts[1:], len(logits)]):
                places = windows(len(words[d]))
                chosen.append((d, places[logits[a:b].argmax()]))
                if not label[d]:  # a clean text is clean throughout
                    chosen.append((d, rng.choice(places)))
        rng.shuffle(chosen)
        for i in range(0, len(chosen), BATCH):
            batch = [(words[d][a:a + WINDOW], label[d]) for d, a in chosen[i:i + BATCH]]
            distinct = sorted(set().union(*(b for b, _ in batch)))
            row = dict(zip(distinct, range(1, len(distinct) + 1)))
            index = np.zeros((len(batch), WINDOW), np.int64)
            for k, (b, _) in enumerate(batch):
                index[k, :len(b)] = [row[x] for x in b]
            step += 1
            grads = network.gradients(distinct, index, index > 0, np.array([y for _, y in batch]))
            for k, g in grads.items():  # Adam
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w[k] -= (RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    network.scale = _calibrate(Scorer(network), words[n_train:], label[n_train:])
    return network


def _calibrate(scorer: Scorer, docs: list[list[bytes]], label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make the worst window's logit the probability of the label."""
    if not docs or label.min() == label.max():
        return 1.0, 0.0
    logits, starts = scorer.window_logits(docs)
    x = np.clip(np.maximum.reduceat(logits, starts).astype(float), -12, 12)
    a, b = 1.0, 0.0
    for _ in range(100):  # Newton's method with a small ridge towards the raw logit
        p = _sigmoid(a * x + b)
        s = p * (1 - p)
        gradient = np.array([((p - label) * x).sum() + (a - 1), (p - label).sum() + 0.1 * b])
        curve = np.array([[(s * x * x).sum() + 1, (s * x).sum()], [(s * x).sum(), s.sum() + 0.1]])
        change = np.clip(np.linalg.solve(curve, gradient), -1, 1)
        a, b = a - change[0], b - change[1]
    return max(float(a), 0.05), float(b)


def toxicity_score(spark: SparkSession, network: Network, text: Column | str) -> Column:
    """Probability (0 to 1) that a text is toxic, over the whole text; 0 for null texts and
    texts without a word."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.Series(scorer.scores(texts.tolist()))

    return score(text)


def train_on_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> Network:
    """Train on about ``SAMPLE_PER_LABEL`` labeled rows of each label value (all of a rarer one).

    Ids are picked from ``labels``, so of ``docs`` only the texts picked leave their partitions.
    Rows without an id or with a label other than 0 and 1 teach nothing; an id that occurs
    twice counts twice. Without texts of both labels, every text gets the same score."""
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    steps = 1 << 40
    share = {label: min(steps, steps * SAMPLE_PER_LABEL // n) for label, n in sizes.items()}
    picked = rows.where(F.pmod(F.xxhash64("id", F.lit(13)), F.lit(steps))
                        < F.when(F.col("label") == 1, share.get(1, 0)).otherwise(share.get(0, 0)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = sorted((r["id"], r["text"] or "", r["label"])
                    for r in texts.join(F.broadcast(picked), "id").toLocalIterator())
    return train_network([t for _, t, _ in sample], [y for _, _, y in sample])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labeled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_fold("doc_id", 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    network = train_on_sample(docs, labels, "doc_id", "text", "toxic")
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(spark, network, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
