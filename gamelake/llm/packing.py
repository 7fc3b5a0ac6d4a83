"""Packing by power-of-two decomposition.

A document of ``n`` tokens is cut by the binary digits of ``n``: first pieces
of the full sequence length, then one piece for each set bit, longest first.
Every piece is a sequence of its own, so no sequence crosses documents and none
needs padding.  Pieces of equal length form a bucket; training batches are drawn
from one bucket at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from string import punctuation
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.storage import use_small_batches
from gamelake.llm.tokenizer_files import once_per_worker

#: Words whose ids a worker remembers; it starts anew beyond that.
REMEMBERED_WORDS = 1_200_000
#: Documents tokenized between two outputs of a task.
ROWS = 256

_WORD = re.compile(r"[^ \t\n\x0b\x0c\r]+")


def decompose(n: int, longest: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of ``n`` tokens; ``longest`` is a power of two."""
    cuts = [(at, longest) for at in range(0, n - longest + 1, longest)]
    at = len(cuts) * longest
    bit = longest >> 1
    while bit:
        if n & bit:
            cuts.append((at, bit))
            at += bit
        bit >>= 1
    return cuts


class WordIds:
    """Token ids of whole texts, from the remembered ids of their words.

    The tokenizer never joins text across white space, nor letters with
    punctuation, so a text's ids are those of its words, and most new words are
    letters and a tail of punctuation that are known apart.  What is new is
    encoded together.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.specials = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.mark, self.mark_id = next(iter(self.specials.items()))
        suffix = json.loads(tokenizer_json)["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.ids: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _learn(self, words: list[str]) -> None:
        joint, other = [], []
        for word in words:
            letters = word.rstrip(punctuation)
            # The tokenizer normalises first, which splits some letters into a letter and a mark.
            if not letters or normalize("NFC", letters).lower().isalpha():
                joint.append((word, letters.lower() if letters.isascii() else letters, word[len(letters) :]))
            else:
                other.append(word)
        new = list({part for _, *parts in joint for part in parts}.difference(self.parts))
        if new:
            # Letters alone and punctuation alone end in exactly one end-of-word token.
            self._keep(self.parts, new, " ", self.ends_word, 0)
        for word, letters, tail in joint:
            self.ids[word] = self.parts[letters] + self.parts[tail]
        # Words that spell a special token are encoded alone, so the divider stays unambiguous.
        spelled = [w for w in other if any(s in w for s in self.specials)]
        for word in spelled:
            self.ids[word] = np.array(self._encode(word), dtype="<u4").tobytes()
        if other := list(set(other).difference(spelled)):
            is_mark = np.arange(len(self.ends_word)) == self.mark_id
            self._keep(self.ids, other, f" {self.mark} ", is_mark, 1, f" {self.mark}")

    def _keep(self, known: dict, words: list[str], divider: str, last: np.ndarray, drop: int, end: str = "") -> None:
        """Encode ``words`` joined by ``divider``; each one's ids end at a token in ``last``."""
        for at in range(0, len(words), 2000):
            part = words[at : at + 2000]
            ids = np.array(self._encode(divider.join(part) + end), dtype="<u4")
            ends = np.flatnonzero(last[ids]) + 1
            raw = ids.tobytes()
            for word, lo, hi in zip(part, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                known[word] = raw[4 * lo : 4 * (hi - drop)]

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        words = [_WORD.findall(t) for t in texts]
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids.clear()
            self.parts = {"": b""}
        new = set().union(*words).difference(self.ids)
        if new:
            self._learn(list(new))
        get = self.ids.__getitem__
        return [b"".join(map(get, w)) for w in words]


def _packer(tokenizer_file: str, tokenizer, longest: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = once_per_worker(("words", tokenizer_file), lambda: WordIds(tokenizer.value))
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at : at + ROWS]
                out = []
                for doc_id, ids in zip(part["doc_id"].tolist(), words.encode([t or "" for t in part["text"]])):
                    ids += end
                    n = len(ids) // 4
                    out += [(doc_id, s, k, n, ids[4 * s : 4 * (s + k)]) for s, k in decompose(n, longest)]
                yield pd.DataFrame(out, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    return run


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    longest: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sequences of power-of-two length: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.

    ``ids`` holds little-endian unsigned 32-bit token ids.  Each document ends
    with ``end_id``; null and empty texts are that token alone.  A piece fills
    its sequence, so ``offset`` is 0.  Rows that repeat an id are packed one by
    one.  Other columns are ignored.  An empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    use_small_batches(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = rows.mapInPandas(
        _packer(tokenizer_file, tokenizer, longest, end_id), "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write one folder of sequences for each length."""
    pieces.write.partitionBy("length").parquet(path)
