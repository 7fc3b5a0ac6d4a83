"""Byte-level BPE encoding and decoding in padded numpy matrices.

Texts fall into pieces by the tokenizer's split pattern, and each distinct
piece is encoded once.  Pieces of similar length form a matrix with one row of
token ids each.  Every round looks up the rank of the pairs that changed in a
hash table, merges each row's leftmost pair of minimum rank, closes the gap, and
drops the rows that have no pair left.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.storage import use_small_batches
from gamelake.llm.tokenizer_files import once_per_worker

#: Splits text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs that the split pattern never crosses, found faster than its pieces.
_RUN = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

NO_PAIR = np.int32(2**31 - 1)
#: Pieces above this many bytes are merged one by one with a heap, in the same order.
LONGEST_ROW = 512
REMEMBERED_RUNS = 400_000
ROWS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of base64 tokens and numbers."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id that they merge to."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        keys, self_ids = (np.array(x, dtype=np.int64) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.ids = np.full(1 << self.bits, NO_PAIR, dtype=np.int32)
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            # Of keys that want one free slot the first takes it; the others step on.
            free = self.keys[slot[left]] == -1
            _, first = np.unique(slot[left][free], return_index=True)
            won = left[free][first]
            self.keys[slot[won]], self.ids[slot[won]] = keys[won], self_ids[won]
            left = np.setdiff1d(left, won, assume_unique=True)
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, which is also its rank; ``NO_PAIR`` if there is none."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        slot = self._slot(keys)
        out = np.full(keys.shape, NO_PAIR, dtype=np.int32)
        open_ = np.flatnonzero(keys != -2)
        while len(open_):
            at = slot[open_]
            found = self.keys[at]
            hit = found == keys[open_]
            out[open_[hit]] = self.ids[at[hit]]
            open_ = open_[~hit & (found != -1)]
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
        return out


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.split = regex.compile(SPLIT_PATTERN.replace(r"[^\s", rf"[^{_SPACE}").replace(r"\s", rf"[{_SPACE}]").replace(r"\S", rf"[^{_SPACE}]")).findall
        self.tokens = {i: t for t, i in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.table = PairTable(ranks)
        self.runs: dict[str, tuple[int, bytes, bytes]] = {}

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each non-empty piece."""
        out: list[np.ndarray | None] = [None] * len(pieces)
        sizes = np.array([len(p) for p in pieces])
        # Widths double, so a row is padded to less than twice its length.
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            if width > LONGEST_ROW:
                for i in rows:
                    out[i] = self._merge_long(self.single[np.frombuffer(pieces[i], dtype=np.uint8)])
                continue
            step = max(1, 2_000_000 // int(width))
            for at in range(0, len(rows), step):
                self._merge_rows(pieces, rows[at : at + step], int(width), out)
        return out

    def _merge_rows(self, pieces: list[bytes], rows: np.ndarray, width: int, out: list) -> None:
        sizes = np.array([len(pieces[i]) for i in rows])
        flat = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in rows), dtype=np.uint8)
        ids = self.single[flat].reshape(len(rows), width)
        ids[np.arange(width)[None, :] >= sizes[:, None]] = -1
        ids = np.concatenate([ids, np.full((len(rows), 1), -1, np.int32)], axis=1)
        ranks = np.full(ids.shape, NO_PAIR, dtype=np.int32)
        ranks[:, :-1] = self.table.merged(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), width)
        columns = np.arange(width + 1)[None, :]
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            done = best == NO_PAIR
            if done.any():
                for k in np.flatnonzero(done):
                    out[rows[k]] = ids[k, : sizes[k]].copy()
                rows, sizes, ids, ranks, at, best = (x[~done] for x in (rows, sizes, ids, ranks, at, best))
                if not len(rows):
                    return
                used = int(sizes.max()) + 1
                ids, ranks, columns = ids[:, :used], ranks[:, :used], columns[:, :used]
                every = np.arange(len(rows))
            source = np.minimum(columns + (columns > at[:, None]), ids.shape[1] - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[:, -1], ranks[:, -1] = -1, NO_PAIR
            ids[every, at] = best
            sizes = sizes - 1
            ranks[every, at] = self.table.merged(best, ids[every, np.minimum(at + 1, ids.shape[1] - 1)])
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.table.merged(ids[before, at[before] - 1], best[before])

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        n = len(ids)
        now, after, prior = ids.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i, r in enumerate(self.table.merged(ids[:-1], ids[1:]).tolist()) if r != NO_PAIR]
        heapq.heapify(heap)
        rank_at = dict((i, r) for r, i in heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if rank_at.get(i) != rank:
                continue
            gone = after[i]
            now[i], now[gone], after[i] = rank, -1, after[gone]
            rank_at.pop(gone, None)
            if after[gone] < n:
                prior[after[gone]] = i
            for j in (prior[i], i):
                if j < 0:
                    continue
                rank_at.pop(j, None)
                if after[j] < n:
                    r = int(self.table.merged(np.array([now[j]]), np.array([now[after[j]]]))[0])
                    if r != NO_PAIR:
                        rank_at[j] = r
                        heapq.heappush(heap, (r, j))
        return np.array([x for x in now if x >= 0], dtype=np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def _learn(self, runs: list[str]) -> None:
        cut = [self.split(r) for r in runs]
        pieces = list(set().union(*cut))
        ids = dict(zip(pieces, self.encode_pieces([p.encode("utf-8", "replace") for p in pieces])))
        for run, parts in zip(runs, cut):
            own = [i for p in parts for i in ids[p].tolist()]
            self.runs[run] = (len(own), " ".join(map(str, own)).encode(), self.decode(own))

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[int, bytes, bytes]]:
        """For each text: the number of ids, the ids in decimal joined by a space, and the decoded bytes."""
        runs = [_RUN.findall(t) for t in texts]
        if len(self.runs) > REMEMBERED_RUNS:
            self.runs.clear()
        if new := set().union(*runs).difference(self.runs):
            self._learn(list(new))
        get = self.runs.__getitem__
        for own in runs:
            found = list(map(get, own))
            yield sum(f[0] for f in found), b" ".join([f[1] for f in found]), b"".join([f[2] for f in found])


def _coder(ranks_file: str, ranks, digest: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = once_per_worker(("ranks", ranks_file), lambda: ByteBpe(ranks.value))
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at : at + ROWS]
                coded = list(coder.encode_texts([t or "" for t in part["text"]]))
                out = {"doc_id": part["doc_id"].to_numpy(), "n_tokens": [c[0] for c in coded]}
                if digest:
                    out["ids_sha256"] = [hashlib.sha256(c[1]).hexdigest() for c in coded]
                    out["decoded_sha256"] = [hashlib.sha256(c[2]).hexdigest() for c in coded]
                else:
                    out["ids"] = [np.array(c[1].split(), dtype=np.int32) for c in coded]
                    out["decoded"] = [c[2].decode("utf-8", "replace") for c in coded]
                yield pd.DataFrame(out)

    return run


def encode_documents(
    docs: DataFrame, ranks_file: str, digest: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    Returns ``doc_id, n_tokens, ids, decoded``, or with ``digest`` the SHA-256
    of the decimal ids and of the decoded bytes in their place, which is enough
    to compare two encodings of a corpus.  Null and empty texts have no tokens.
    Strings that spell special tokens are ordinary text.  Repeated rows are
    encoded one by one; other columns are ignored.  An empty table gives no rows.
    """
    use_small_batches(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    last = "ids_sha256 string, decoded_sha256 string" if digest else "ids array<int>, decoded string"
    return rows.mapInPandas(_coder(ranks_file, ranks, digest), f"doc_id long, n_tokens long, {last}")
