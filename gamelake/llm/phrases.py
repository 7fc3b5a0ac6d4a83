"""Phrase mining over a weighted de Bruijn graph of words.

An edge is a run of ``longest`` words; its nodes are the first and the last
``longest - 1`` of them.  Texts are read for edges only: each word starts one
edge, or a shorter tail where its piece of text ends.  The count of every shorter
phrase then follows from the graph: what flows out of a node, plus the tails that
end there.  Paths are compacted where all (or a given share) of a node's flow
passes through one edge: the shorter phrase is absorbed by the longer one.

Most edges of a corpus occur once and can't belong to a frequent phrase.  Two first
readings count words and word pairs, and then longer phrases of frequent pairs, in
tables of fixed size that are addressed by hash.  A slot counts too much where
entries share it and never too little, so an edge may end early where its slot stays
below the least count, and all counts of frequent phrases stay exact.  The larger the
corpus, the fewer phrases the tables rule out; ``slot_bits`` trades memory for that.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamelake.llm.storage import stored, use_small_batches
from gamelake.llm.words import hash_words, mix, slices, split_words

#: Bytes that end a piece of text, and those that separate words within one.
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_ENDS
_WORD[[0x20, 0x09]] = False

#: The table of counts travels in parts of this many slots.
_PART = 1 << 14
#: A slot of one task counts up to this.
_FULL = 255


class _Words:
    """The words of some texts: hashes that differ between languages, and where pieces end."""

    def __init__(self, raw: list[bytes], langs: list[str]):
        joined, self.starts, self.ends, self.first = split_words([r.lower() for r in raw], _WORD)
        self.text_of = np.repeat(np.arange(len(raw)), np.diff(self.first))
        seeds = np.array([zlib.crc32(lang.encode()) for lang in langs], dtype=np.uint64)
        self.hashes = mix(hash_words(joined, self.starts, self.ends) + mix(seeds)[self.text_of])
        self.joined = joined
        marks = np.cumsum(_ENDS[joined], dtype=np.int32)
        #: Whether a word and the next one belong to one piece.
        self.linked = np.zeros(len(self.starts), dtype=bool)
        self.linked[:-1] = marks[self.ends[:-1] - 1] == marks[self.starts[1:]]

    def longest_from(self, longest: int, passes: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The size and hash of the longest phrase from each word on, grown while ``passes(size, hashes)`` holds."""
        size, code, at = np.ones(len(self.hashes), dtype=np.int64), self.hashes.copy(), np.arange(len(self.hashes))
        for k in range(2, longest + 1):
            at = at[self.linked[at + k - 2]]
            grown = mix(code[at] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[at + k - 1])
            kept = passes(k, grown)
            at = at[kept]
            size[at], code[at] = k, grown[kept]
        return size, code

    def phrases(self, at: np.ndarray, size: np.ndarray) -> list[bytes]:
        """The ``size`` words from each of ``at`` on, joined by single spaces."""
        inside = _WORD[self.joined]
        kept = inside.copy()
        kept[self.ends] = True
        spaced = np.where(inside, self.joined, 0x20)[kept].astype(np.uint8).tobytes()
        begin = np.concatenate([[0], np.cumsum(self.ends - self.starts + 1)])
        return [spaced[s:e] for s, e in zip(begin[at].tolist(), (begin[at + size] - 1).tolist())]


def _read(batch: pa.RecordBatch) -> Iterator[tuple[list[str], _Words]]:
    langs = batch.column(0).to_pylist()
    for at, raw in slices(batch.column(1).to_pylist()):
        own = langs[at : at + len(raw)]
        yield own, _Words(raw, own)


def _frequent(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the slots of some hashes reach the least count; ``table`` has one bit a slot."""
    bits = (8 * len(table)).bit_length() - 1
    slot = hashes >> np.uint64(64 - bits)
    return (table[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8)) & 1 == 1


def _link_frequent(words: _Words, table: np.ndarray) -> None:
    """Cut pieces between two words that can't be a frequent pair."""
    size, _ = words.longest_from(2, lambda _, pairs: _frequent(table, pairs))
    words.linked = size == 2


def _slot_counter(bits: int, longest: int, pairs=None):
    """Count words and pairs or, where frequent ``pairs`` are known, the longer phrases made of them."""
    shift = np.uint64(64 - bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, dtype=np.uint32)

        def count(size: int, hashes: np.ndarray) -> np.ndarray:
            if size > 2 or not pairs:
                np.add.at(counts, hashes >> shift, 1)
            return np.ones(len(hashes), dtype=bool)

        for batch in batches:
            for _, words in _read(batch):
                if pairs:
                    _link_frequent(words, np.frombuffer(pairs.value, dtype=np.uint8))
                    words.longest_from(longest, count)
                else:
                    count(1, words.hashes)
                    words.longest_from(2, count)
        parts = np.minimum(counts, _FULL).astype(np.uint8).reshape(-1, _PART)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_pydict({"part": pa.array(used, pa.int32()), "counts": pa.array([zlib.compress(parts[i].tobytes(), 1) for i in used], pa.binary())})

    return run


def _slot_adder(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = sums.setdefault(part, np.zeros(_PART, dtype=np.int64))
                own += np.frombuffer(zlib.decompress(counts), dtype=np.uint8)
        bits = [np.packbits(total >= min(least, _FULL)).tobytes() for total in sums.values()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(list(sums), pa.int32()), "frequent": pa.array(bits, pa.binary())})

    return run


def _frequent_slots(texts: DataFrame, counter, least: int, bits: int):
    """What one reading finds frequent: a bit for each slot, on every executor (two megabytes for 24 bits, whatever the corpus)."""
    slots = texts.mapInArrow(counter, "part int, counts binary").repartition("part")
    table, width = np.zeros(1 << (bits - 3), dtype=np.uint8), _PART // 8
    for part, frequent in slots.mapInArrow(_slot_adder(least), "part int, frequent binary").collect():
        table[part * width : (part + 1) * width] = np.frombuffer(frequent, dtype=np.uint8)
    return texts.sparkSession.sparkContext.broadcast(table.tobytes())


def _edge_reader(longest: int, pairs, longer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, long_ = (np.frombuffer(t.value, dtype=np.uint8) for t in (pairs, longer))
        for batch in batches:
            for langs, words in _read(batch):
                _link_frequent(words, short)
                size, code = words.longest_from(longest, lambda k, hashes: _frequent(short if k == 2 else long_, hashes))
                some = np.flatnonzero(_frequent(short, words.hashes))
                _, first, n = np.unique(code[some], return_index=True, return_counts=True)
                at = some[first]
                own = pa.array(langs, pa.string())
                # A phrase of no words stands for all words of its text.
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([own, own.take(pa.array(words.text_of[at]))]),
                        pa.array([b""] * len(langs) + words.phrases(at, size[at]), pa.binary()).cast(pa.string()),
                        pa.array(np.concatenate([np.zeros(len(langs), dtype=np.int64), size[at]]), pa.int32()),
                        pa.array(np.concatenate([np.diff(words.first), n]), pa.int64()),
                    ],
                    names=["lang", "phrase", "size", "n"],
                )

    return run


def phrase_counts(texts: DataFrame, longest: int = 5, least: int = 100, slot_bits: int = 24) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times: ``lang, phrase, size, n``.

    ``texts`` has ``lang`` and ``text``.  The row of size 0 counts all words of a language.
    """
    use_small_batches(texts.sparkSession)
    pairs = _frequent_slots(texts, _slot_counter(slot_bits, longest), least, slot_bits)
    longer = _frequent_slots(texts, _slot_counter(slot_bits, longest, pairs), least, slot_bits)
    edges = (
        texts.mapInArrow(_edge_reader(longest, pairs, longer), "lang string, phrase string, size int, n long")
        .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    )
    # A node's count is the flow of the edges that begin with it, tails included.
    begins = F.expr("if(size = 0, array(0), sequence(1, size))")
    flow = edges.select("lang", "phrase", "n", F.explode(begins).alias("size"))
    return (
        flow.groupBy("lang", F.expr("substring_index(phrase, ' ', size)").alias("phrase"), "size").agg(F.sum("n").alias("n"))
        .where((F.col("n") >= least) | (F.col("size") == 0))
    )


def _compacted(counts: DataFrame, percent: int) -> DataFrame:
    """Phrases of two words or more, without those whose flow passes through one longer phrase."""
    parts = F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))")
    longer = counts.where("size > 2").select("lang", F.explode(parts).alias("phrase"), F.col("n").alias("through"))
    heaviest = longer.groupBy("lang", "phrase").agg(F.max("through").alias("through"))
    joined = counts.where("size > 1").join(heaviest, ["lang", "phrase"], "left")
    return joined.where(F.col("through").isNull() | (100 * F.col("through") < percent * F.col("n"))).drop("through")


def mine_phrases(
    docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, percent: int = 100, slot_bits: int = 24,
    lang_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; words lie
    between spaces and tabs.  A phrase of 2 to ``longest`` words that occurs ``a``
    times, at least ``least``, is cut in two where ``1000 * a * n / (l * r)``,
    rounded down, is smallest (ties: after fewer words): ``l`` and ``r`` count the
    two parts and ``n`` all words of the language.  A phrase is left out where a
    longer one that contains it has ``percent`` per cent of its count.  Phrases are
    ranked by score, count and text.

    Null languages count as ``und``; null and empty texts have no words.  Rows
    that repeat count each time.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = stored(phrase_counts(texts, longest, least, slot_bits), "phrase-counts")
    cuts = _compacted(counts, percent).select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns({"head": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    known = counts.where("size > 0")
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(counts.where("size = 0").select("lang", "n"), "lang")
        .withColumn("score", F.expr("(1000 * cast(a AS decimal(18)) * cast(n AS decimal(18))) div (cast(l AS decimal(18)) * cast(r AS decimal(18)))"))
    )
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
