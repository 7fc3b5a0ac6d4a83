"""Vectorised word hashing over batches of texts.

A batch of texts is one byte string.  Every byte belongs to a class (word or
separator), words are runs of word bytes, and each word's 64-bit hash comes
from prefix sums of a polynomial over the bytes, so no Python code runs per
word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are handled in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 2_000_000
#: Words are hashed in runs of about this many bytes, since each byte takes over 40 meanwhile.
HASHED_BYTES = 250_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[str, np.ndarray] = {}

#: Words split at the six ASCII white-space characters.
SPACE_SPLIT = np.ones(256, dtype=bool)
SPACE_SPLIT[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALNUM_SPLIT = np.zeros(256, dtype=bool)
ALNUM_SPLIT[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for ``i < n``."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, HASHED_BYTES + 2)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def slices(texts: list[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of whole texts of about ``limit`` bytes: (first index, encoded texts)."""
    start, size, out = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if out and size + len(raw) > limit:
            yield start, out
            start, size, out = i, 0, []
        out.append(raw)
        size += len(raw)
    if out:
        yield start, out


def split_words(raw: list[bytes], word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a slice of texts.

    Returns the joined bytes, the start and end of every word in them, and
    for each text the number of words before it (one entry more than texts).
    """
    joined = np.frombuffer(b"\n".join([*raw, b""]), dtype=np.uint8)
    inside = np.zeros(len(joined) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[joined]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    limits = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
    return joined, starts, ends, np.searchsorted(starts, limits)


def hash_words(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word; words are in the order of their bytes."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        # A word that is longer makes a run of its own.
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + HASHED_BYTES, side="right")))
        run = joined[starts[at] : ends[to - 1]]
        first, last = starts[at:to] - starts[at], ends[at:to] - starts[at]
        up, down = _power_tables(len(run) + 1)
        sums = np.zeros(len(run) + 1, dtype=np.uint64)
        np.cumsum((run.astype(np.uint64) + np.uint64(1)) * up[: len(run)], out=sums[1:])
        hashes[at:to] = mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))
        at = to
    return hashes
