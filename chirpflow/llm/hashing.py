"""Vectorized 64-bit hashes of the words and word shingles of a text.

Words are runs of bytes other than the six ASCII white-space characters. All words of a
text are hashed at once: a word's hash is the difference of two running sums of
``value[byte] * BASE**position``, divided by ``BASE**start`` (``BASE`` is odd, so it has an
inverse modulo 2**64), followed by a bit mixer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SPACES = b" \t\n\v\f\r"
_SPACE = np.zeros(256, bool)
_SPACE[list(_SPACES)] = True
_SPACE_AT = re.compile(rb"[ \t\n\v\f\r]")
_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Texts are hashed in pieces of about this many bytes, cut at white space.
PIECE_BYTES = 1 << 20

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below ``n`` or more; kept between calls."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        steps = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(data: bytes) -> Iterator[bytes]:
    start = 0
    while len(data) - start > PIECE_BYTES:
        cut = _SPACE_AT.search(data, start + PIECE_BYTES)
        if cut is None:
            break
        yield data[start:cut.start()]
        start = cut.start()
    yield data[start:]


def word_hashes(data: bytes) -> np.ndarray:
    """Hash of each word of ``data``, in order."""
    found = []
    for piece in _pieces(data):
        codes = np.frombuffer(piece, np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        powers, inverses = _power_tables(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_VALUE[codes] * powers[:len(codes)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * inverses[starts]))
    return found[0] if len(found) == 1 else np.concatenate(found)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in order; a shorter text is one shingle, an
    empty one has none."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = words[:n].copy()
    for k in range(1, width):
        total *= np.uint64(_BASE)
        total += words[k:k + n]
    return mix(total + np.uint64(width))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of ``text``, with A-Z lower-cased; empty for null."""
    if not text:
        return np.empty(0, np.uint64)
    return np.unique(shingle_hashes(word_hashes(text.encode("utf-8", "replace").lower()), width))
