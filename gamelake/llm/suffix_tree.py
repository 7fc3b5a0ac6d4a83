"""Language-model scores from a probabilistic suffix tree.

A word is predicted from the longest known context, which is up to ``WORDS_BEFORE``
words before it.  Every word seen twice is a context; a longer one is kept only if its
followers diverge from those of the next shorter context.  Each context holds all of its
followers, and its distribution is smoothed with the next shorter one's.  Below the word
level a second tree predicts the next byte of a word from up to ``DEPTH`` bytes before
it, which also spells words that were never seen.

Every word of the corpus counts, and each distinct word is spelled once.  A bounded
lexicon of the most frequent words goes to every task.  The tree of words is dealt by the
last word of its contexts, that of bytes by the last two bytes; neither is ever gathered
in one place.  A text's words go to their contexts once and only sums come back, with the
steps to rare words, whose own probability is looked up apart.  Scores do not depend on how
the texts are dealt into chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.llm.storage import stored, use_small_batches
from gamelake.llm.words import SPACE_SPLIT, hash_words, mix, split_words

#: Longest context in bytes; a context and its next byte are packed into one integer.
DEPTH = 5
#: Longest context in words.
WORDS_BEFORE = 2
#: Least log-likelihood gain (in nats) over the shorter context.
LEAST_GAIN = 8.0
CHUNK_BYTES = 4_000_000
#: Words are summed in parts, one for each so many bytes of text.
PART_BYTES = 4_000_000
#: The tree of words has at least so many parts, and one for each so many bytes of text.
LEAST_CONTEXT_PARTS, CONTEXT_PART_BYTES = 96, 10_000_000
#: Tokens that a task counts at once.
COUNTED_TOKENS = 300_000
#: Distinct words that are spelled together, and that each part of the tree stands for.
PIECE_WORDS, TREE_PART_WORDS = 100_000, 50_000
#: Pairs of a word and its count that a part gathers before it merges them.
MERGED_PAIRS = 2_000_000

#: At most this many words, the most frequent ones, are sent to every task (32 bytes each).
LEXICON_WORDS = 400_000

#: Stand-ins that UTF-8 text never holds: before a word, after it, and for the zero byte.
BEFORE, AFTER, ZERO = 0xFE, 0xFF, 0xFD

LOG2 = np.log10(2)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _pick(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> pa.Array:
    """The chosen words of a run of bytes."""
    # Words and what stands between them take turns.
    offsets = np.full(2 * len(starts) + 1, len(joined), dtype=np.int32)
    offsets[:-1:2], offsets[1::2] = starts, ends
    turns = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined)])
    return turns.take(pa.array(2 * chosen))


def _text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], np.ndarray, list[bytes]]]:
    """Runs of whole texts of about ``CHUNK_BYTES`` each: ids, whether they are learnt from, and the texts."""
    ids, learnt, texts, size = [], [], [], 0
    for batch in batches:
        for one, own, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "learnt", "text"))):
            raw = (text or "").encode("utf-8", "surrogatepass")
            if ids and size + len(raw) > CHUNK_BYTES:
                yield ids, np.array(learnt), texts
                ids, learnt, texts, size = [], [], [], 0
            ids.append(one)
            learnt.append(own)
            texts.append(raw)
            size += len(raw)
    if ids:
        yield ids, np.array(learnt), texts


def _distinct_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Hashes of the distinct words, each token as a number of them, the tokens before each text, and the words."""
    joined, starts, ends, first = split_words(texts, SPACE_SPLIT)
    joined = _LOWER[joined]
    hashes, example, tokens = np.unique(hash_words(joined, starts, ends), return_index=True, return_inverse=True)
    return hashes, tokens, first, _pick(joined, starts, ends, example)


@dataclass
class Tally:
    """Distinct words by hash, and their counts."""

    hashes: np.ndarray
    words: pa.Array
    n: np.ndarray

    @classmethod
    def merged(cls, parts: list[Tally]) -> Tally:
        hashes, n = (np.concatenate([getattr(p, name) for p in parts]) for name in ("hashes", "n"))
        names, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        words = pa.concat_arrays([p.words for p in parts]).take(pa.array(example))
        return cls(names, words, np.bincount(word, n, len(names)).astype(np.int64))


def _cut(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between neighbouring ``cuts``."""
    offsets = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _tally(parts: int):
    """The distinct words of each chunk with their counts in the learnt texts, dealt by hash into ``parts``."""
    def tally(learnt: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        hashes, tokens, first, words = _distinct_words(texts)
        n = np.bincount(tokens[np.repeat(learnt, np.diff(first))], minlength=len(hashes))
        # Hashes are in order, so each part is one run of them.
        part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        spelled = words.to_pylist()
        letters = np.concatenate([[0], np.cumsum([len(w) + 1 for w in spelled], dtype=np.int64)])[cuts]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(parts, dtype=np.int32)),
                _cut(np.frombuffer(b" ".join([*spelled, b""]), dtype=np.uint8), letters), _cut(n.astype(np.int32), cuts),
            ],
            names=["part", "words", "n"],
        ).filter(pa.array(np.diff(cuts) > 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, learnt, texts in _text_chunks(batches):
            yield tally(learnt, texts)

    return run


def _read_tally(batch: pa.RecordBatch) -> Tally:
    joined, starts, ends, _ = split_words(batch.column("words").to_pylist(), SPACE_SPLIT)
    words = _pick(joined, starts, ends, np.arange(len(starts)))
    return Tally(hash_words(joined, starts, ends), words, np.frombuffer(b"".join(batch.column("n").to_pylist()), dtype=np.int32))


def _merge_tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of a part's words with their counts over all chunks."""
    held, fresh = [], 0
    for batch in batches:
        held.append(_read_tally(batch))
        fresh += len(held[-1].n)
        # Merging whenever the sum has doubled keeps memory to the distinct words.
        if fresh > max(MERGED_PAIRS, len(held[0].n)):
            held, fresh = [Tally.merged(held)], 0
    if held:
        tally = Tally.merged(held)
        for at in range(0, len(tally.n), PIECE_WORDS):
            n = tally.n[at : at + PIECE_WORDS]
            sums = [n.sum(), (n > 0).sum(), (n == 1).sum(), (n == 2).sum()]
            yield pa.RecordBatch.from_arrays(
                [_as_row(tally.words[at : at + PIECE_WORDS]), _as_row(pa.array(n))] + [pa.array([int(v)]) for v in sums],
                names=["word", "n", "total", "distinct", "once", "twice"],
            )


def _as_row(values: pa.Array) -> pa.Array:
    """One row that holds all values as a list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _spelling(words: list[bytes]) -> np.ndarray:
    """Every byte of the words, their ends included, packed with up to ``DEPTH`` bytes before it.

    The byte itself is the lowest; the first context byte of a word is ``BEFORE``, the
    byte after its last one is ``AFTER``.
    """
    flat, place = _marked(words)
    packed = flat.astype(np.uint64)
    for length in range(1, DEPTH + 1):
        packed[length:] |= np.where(place[length:] >= length, flat[:-length], 0).astype(np.uint64) << np.uint64(8 * length)
    return packed[place > 0]


def _marked(words: list[bytes] | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words with their stand-ins in one array, and each byte's place in its word."""
    flat = np.frombuffer(b"".join([b"\xfe" + w + b"\xff" for w in words]), dtype=np.uint8)
    flat = np.where(flat == 0, np.uint8(ZERO), flat)
    starts = np.flatnonzero(flat == BEFORE)
    return flat, np.arange(len(flat)) - np.repeat(starts, np.diff(np.append(starts, len(flat))))


def _keys(words: list[bytes], parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct packed bytes of the words by part of the tree, where parts begin, and the place of each byte among them."""
    keys, at = np.unique(_spelling(words), return_inverse=True)
    part = mix((keys >> np.uint64(8)) & np.uint64(0xFFFF)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return keys[order], np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64)), place[at]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of (last byte, next byte) over the distinct learnt words."""
    total = np.zeros(1 << 16, dtype=np.int64)
    for batch in batches:
        for words, n in zip(batch.column("word"), batch.column("n")):
            own = words.values.filter(pa.array(n.values.to_numpy() > 0)).to_pylist()
            if own:
                total += np.bincount((_spelling(own) & np.uint64(0xFFFF)).astype(np.int64), minlength=1 << 16)
    pairs = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(total[pairs])], names=["pair", "n"])


def _deal(parts: int):
    """Send the packed bytes of each piece, and how many learnt words hold them, to their parts of the tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, words, n in zip(*(batch.column(c) for c in ("piece", "word", "n"))):
                own = words.values.to_pylist()
                keys, cuts, place = _keys(own, parts)
                learnt = np.repeat(n.values.to_numpy() > 0, [len(w) + 1 for w in own])
                counts = np.bincount(place[learnt], minlength=len(keys)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(parts, dtype=np.int32)), pa.array([piece.as_py()] * parts, pa.int64()), _cut(keys, cuts), _cut(counts, cuts)],
                    names=["part", "piece", "keys", "n"],
                ).filter(pa.array(np.diff(cuts) > 0))

    return run


def refine(keys: np.ndarray, n: np.ndarray, p: np.ndarray, lengths: range) -> np.ndarray:
    """The probability of each packed byte after its contexts of the given ``lengths``.

    ``p`` is that after shorter contexts.  A context counts if its next bytes, seen
    ``n`` times, diverge from what the shorter ones predict.  ``keys`` are all that
    share these contexts; those with ``n`` of zero are predicted only.
    """
    p = p.copy()
    for length in lengths:
        at = np.flatnonzero(keys >> np.uint64(8 * length))
        if not len(at):
            break
        pairs, example, pair = np.unique(keys[at] & np.uint64((1 << 8 * (length + 1)) - 1), return_index=True, return_inverse=True)
        count, shorter = np.bincount(pair, n[at], len(pairs)), p[at][example]
        _, first, sizes = np.unique(pairs >> np.uint64(8), return_index=True, return_counts=True)
        seen, kinds = (np.repeat(np.add.reduceat(v, first), sizes) for v in (count, (count > 0).astype(float)))
        gain = np.add.reduceat(count * np.log(np.maximum(count, 1) / np.maximum(seen, 1) / shorter), first)
        keep = (seen > 0) & (np.repeat(gain >= LEAST_GAIN, sizes) | (length == 0))
        p[at] = np.where(keep, (count + kinds * shorter) / np.maximum(seen + kinds, 1), shorter)[pair]
    return p


def _predict(shallow):
    """Answer each piece with the log10 probabilities of the packed bytes it sent to a part of the tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        asked = rows["keys"].to_pylist()
        keys, at = np.unique(np.frombuffer(b"".join(asked), dtype=np.uint64), return_inverse=True)
        n = np.bincount(at, np.frombuffer(b"".join(rows["n"].to_pylist()), dtype=np.int32), len(keys))
        p = refine(keys, n, shallow.value[(keys & np.uint64(0xFFFF)).astype(np.int64)], range(2, DEPTH + 1))
        cuts = np.concatenate([[0], np.cumsum([len(k) // 8 for k in asked])])
        answers = _cut(np.log10(p)[at].astype(np.float32), cuts)
        yield pa.RecordBatch.from_arrays(
            [rows["piece"].combine_chunks(), rows["part"].combine_chunks(), answers], names=["piece", "part", "log_p"]
        )

    return run


def _rater(parts: int, words: int, distinct: int, discount: float):
    """Add to each distinct word its log10 probability without context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                spelled_words, n = (batch.column(c)[row].values for c in ("word", "n"))
                own, n = spelled_words.to_pylist(), n.to_numpy()
                answers = sorted((a["part"], a["log_p"]) for a in batch.column("answers")[row].as_py())
                logs = np.frombuffer(b"".join(a for _, a in answers), dtype=np.float32).astype(float)[_keys(own, parts)[2]]
                ends = np.cumsum([len(w) for w in own])
                starts = np.concatenate([[0], ends[:-1]])
                spelled = np.add.reduceat(logs, starts + np.arange(len(own))) + np.log10(max(discount * distinct, 1) / max(words, 1))
                counted = np.log10(np.maximum(n - discount, 1e-300) / max(words, 1))
                log_p = np.logaddexp2(spelled / LOG2, counted / LOG2) * LOG2
                hashes = hash_words(np.frombuffer(b"".join([*own, b" "]), dtype=np.uint8), starts, ends)
                yield pa.RecordBatch.from_arrays(
                    [spelled_words, pa.array(hashes.view(np.int64)), pa.array(n), pa.array(np.where(n > 0, log_p, spelled).astype(np.float32))],
                    names=["word", "hash", "n", "log_p"],
                )

    return run


#: What scoring needs to know of a word: whether it was learnt, its base score, and its log10
#: probability without context.
FACTS = np.dtype([("known", "f8"), ("base", "f8"), ("p", "f8")])


@dataclass
class Lexicon:
    """Facts of the most frequent words, and of the end of a text behind them.

    Frequent words come first, so that places are small numbers.
    """

    hashes: np.ndarray
    places: np.ndarray
    facts: np.ndarray
    size: float
    word_follows: float

    @classmethod
    def build(cls, frequent: pd.DataFrame, words: int, texts: int, distinct: int) -> Lexicon:
        total = words + texts
        end_p = (texts + 1) / (total + 2)
        frequent = frequent.assign(hash=frequent["hash"].to_numpy().view(np.uint64)).sort_values(["n", "hash"], ascending=False)
        order = np.argsort(frequent["hash"].to_numpy())
        own = cls(frequent["hash"].to_numpy()[order], order, None, total + 0.1 * (distinct + (texts > 0) + 1), np.log10(1 - end_p))
        end = np.array([(texts > 0, np.log10((texts + 0.1) / own.size), np.log10(end_p))], dtype=FACTS)
        own.facts = np.concatenate([own.describe(*(frequent[c].to_numpy() for c in ("n", "log_p"))), end])
        return own

    def describe(self, n, log_p) -> np.ndarray:
        facts = np.empty(len(n), dtype=FACTS)
        facts["known"], facts["base"], facts["p"] = n > 0, np.log10((n + 0.1) / self.size), log_p + self.word_follows
        return facts

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Where each word's facts are, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.places[at], -1)


def _pack(columns: np.ndarray) -> bytes:
    """Rows of 32-bit numbers, compressed byte by byte of all numbers, since their upper bytes vary little."""
    planes = np.ascontiguousarray(columns.astype("<i4", order="C").view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1))
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, rows: int, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=rows * n * 4, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(rows, 4, n).transpose(0, 2, 1)).view("<i4")[:, :, 0]


#: A chunk's head lists its texts and rare words; its steps are dealt to the parts of the tree.
HEAD = "doc_id array<long>, n_tokens array<long>, known array<double>, base array<double>, rare array<binary>"


def _deal_steps(lexicon, parts: int):
    """Send every token of each chunk, with the words before it, to the part of the tree that has its contexts.

    A word is told by its place in the lexicon or, if rare, by 31 bits of its hash as a
    negative number.  Before a text stand ends of texts.
    """
    def deal(chunk: int, ids: list[int], learnt: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        facts = lexicon.value.facts
        hashes, tokens, first, words = _distinct_words(texts)
        place = lexicon.value.find(hashes)
        rare = np.flatnonzero(place < 0)
        number = np.full(len(hashes) + 1, -1, dtype=np.int32)
        number[rare] = np.arange(len(rare))
        code = np.append(place, len(facts) - 1).astype(np.int32)
        code[rare] = ~(hashes[rare] >> np.uint64(33)).astype(np.int32)
        sizes = np.diff(first) + 1
        ends = np.cumsum(sizes) - 1
        inner = np.ones(ends[-1] + 1, dtype=bool)
        inner[ends] = False
        word = np.full(len(inner), len(hashes), dtype=np.int32)
        word[inner] = tokens
        text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        since = np.arange(len(word), dtype=np.int32) - np.repeat((ends - sizes + 1).astype(np.int32), sizes)
        steps = np.empty((WORDS_BEFORE + 3, len(word)), dtype=np.int32)
        steps[0], steps[1], steps[2] = number[word], 2 * text + learnt[text], code[word]
        for back in range(1, WORDS_BEFORE + 1):
            steps[2 + back] = len(facts) - 1
            steps[2 + back, back:] = np.where(since[back:] >= back, steps[2, :-back], len(facts) - 1)
        ready = steps[2] >= 0
        sums = [np.bincount(text[ready], facts[c][steps[2, ready]], len(texts)) for c in ("known", "base")]
        part = (mix(steps[3].astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort((part << 32) | steps[3].view(np.uint32), kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        steps = steps[:, order]
        head = [pa.array(ids, pa.int64()), pa.array(sizes.astype(np.int64)), *map(pa.array, sums), words.take(pa.array(rare))]
        lists = [pa.concat_arrays([_as_row(v), pa.nulls(parts - 1, pa.list_(v.type))]) for v in head]
        return pa.RecordBatch.from_arrays(
            [
                # The head goes to any part.
                pa.array(np.roll(np.arange(parts, dtype=np.int32), chunk % parts)), pa.array([chunk] * parts, pa.int64()),
                pa.array([len(texts)] * parts, pa.int32()), pa.array(np.roll(np.diff(cuts), chunk % parts)),
                pa.array([_pack(steps[:, cuts[i] : cuts[i + 1]]) for i in np.roll(np.arange(parts), chunk % parts)], pa.binary()), *lists,
            ],
            names=["part", "chunk", "texts", "size", "steps", "doc_id", "n_tokens", "known", "base", "rare"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, own in enumerate(_text_chunks(batches), TaskContext.get().partitionId() << 33):
            yield deal(chunk, *own)

    return run


def _slices(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Where equal keys stand, about ``COUNTED_TOKENS`` at a time.  The keys are overwritten."""
    n = len(keys) // COUNTED_TOKENS + 1
    keys *= np.uint32(0x9E3779B1)
    keys >>= np.uint32(16)
    keys %= np.uint32(n)
    yield from (np.flatnonzero(keys == i) for i in range(n))


def _follow_word(after: np.ndarray, word: np.ndarray, learnt: np.ndarray) -> np.ndarray:
    """The first step of :func:`follow`, and how often each token follows the word before it.

    The followers of a frequent word are counted in slices, which bounds memory.
    """
    words = np.unique(word)
    seen, kinds = np.zeros((2, len(words)))
    found = np.empty((3, len(after)), dtype=np.float32)
    for own in _slices(after.view(np.uint32) ^ word.view(np.uint32)):
        place = np.searchsorted(words, word[own])
        pairs, pair = np.unique((place << 32) | after[own].view(np.uint32), return_inverse=True)
        count = np.bincount(pair, learnt[own], len(pairs))
        seen += np.bincount(place, learnt[own], len(words))
        kinds += np.bincount(pairs >> 32, count > 0, len(words))
        found[2, own] = count[pair]
    for start in range(0, len(after), COUNTED_TOKENS):
        a, b, share = found[:, start : start + COUNTED_TOKENS]
        place = np.searchsorted(words, word[start : start + COUNTED_TOKENS])
        # What was seen once tells nothing of what usually follows.
        often, total = seen[place] > 1, np.maximum(seen + kinds, 1)[place]
        a[:], b[:] = np.where(often, share / total, 0), np.where(often, kinds[place] / total, 1)
        share /= np.maximum(seen, 1)[place]
    return found


def follow(after: np.ndarray, before: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each token after the words before it, as ``a + b * p`` with its probability ``p`` without context.

    ``before`` has a row for each word back, the last word first.  Only ``learnt`` tokens count.
    """
    a, b, share = _follow_word(after, before[0], learnt)
    for at in _slices(before[0].view(np.uint32) * np.uint32(31) ^ before[1].view(np.uint32)):
        at = at[b[at] < 1]
        context = before[0, at].astype(np.int64)
        for word in before[1:]:
            context = np.unique((context << 32) | word[at].view(np.uint32), return_inverse=True)[1]
            seen = np.bincount(context, learnt[at])
            # Longer contexts were seen no more often.
            often = seen[context] > 1
            at, context = at[often], context[often]
            if not len(at):
                break
            pairs, pair = np.unique((context << 32) | after[at].view(np.uint32), return_inverse=True)
            own = pairs >> 32
            count = np.bincount(pair, learnt[at], len(pairs))
            kinds = np.bincount(own, count > 0, len(seen))
            longer, shorter = count / np.maximum(seen, 1)[own], np.empty(len(pairs))
            # The same for all tokens of a pair.
            shorter[pair] = share[at]
            gain = np.bincount(own, count * np.log(np.where(count > 0, longer / np.maximum(shorter, 1e-300), 1)), len(seen))
            keep = (gain >= LEAST_GAIN)[context]
            kept, pair, total = at[keep], pair[keep], (seen + kinds)[context[keep]]
            rest = kinds[context[keep]] / total
            a[kept], b[kept], share[kept] = count[pair] / total + rest * a[kept], rest * b[kept], longer[pair]
    return a, b


#: A step to a rare word: its number in the chunk, the text, and its probability as :func:`follow` gives it.
STEP = np.dtype([("number", "i4"), ("text", "i4"), ("a", "f4"), ("b", "f4")])


def _log_p(a: np.ndarray, b: np.ndarray, log_p: np.ndarray) -> np.ndarray:
    """The log10 of ``a + b * p``; without ``a`` also where ``p`` is too small for a number."""
    return np.where(a > 0, np.log10(np.maximum(a + b * 10**log_p, 1e-300)), np.log10(b) + log_p)


def _follow_steps(lexicon):
    """Sum up the scores of each chunk's texts in one part of the tree; list the steps to rare words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        ends = np.cumsum(np.concatenate([batch.column("size") for batch in held]))
        words, learnt = np.empty((WORDS_BEFORE + 1, ends[-1]), dtype=np.int32), np.empty(ends[-1], dtype=bool)
        end = 0
        for batch in held:
            for steps in _each_steps(batch):
                start, end = end, end + steps.shape[1]
                words[:, start:end], learnt[start:end] = steps[2:], steps[1] & 1
        a, b = follow(words[0], words[1:], learnt)
        end = 0
        # Steps stay packed until their turn, and results leave as they are ready: both are large.
        for batch in held:
            for row, (number, text, after, *_) in enumerate(_each_steps(batch)):
                start, end = end, end + len(number)
                ready = number < 0
                score = _log_p(a[start:end][ready], b[start:end][ready], lexicon.value.facts["p"][after[ready]])
                sums = np.bincount(text[ready] >> 1, score, batch.column("texts")[row].as_py()).astype(np.float32)
                rest = np.empty(len(number) - ready.sum(), dtype=STEP)
                for name, values in (("number", number), ("text", text >> 1), ("a", a[start:end]), ("b", b[start:end])):
                    rest[name] = values[~ready]
                own = batch.slice(row, 1).select(["chunk", "doc_id", "n_tokens", "known", "base", "rare"])
                yield own.append_column("sums", pa.array([sums.tobytes()])).append_column("rest", pa.array([rest.tobytes()]))

    return run


def _each_steps(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The steps of each chunk of a batch, unpacked one chunk at a time."""
    for packed, size in zip(batch.column("steps"), batch.column("size").to_pylist()):
        yield _unpack(packed.as_py(), WORDS_BEFORE + 3, size)


def _finisher(lexicon, train_tokens: int):
    """Add up what the parts of the tree found, and the steps to rare words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, known, base = (batch.column(c)[row].values for c in ("doc_id", "n_tokens", "known", "base"))
                found = [(p["sums"], p["rest"]) for p in batch.column("found")[row].as_py()]
                # In one order, whichever part came first.
                score = np.sort(np.stack([np.frombuffer(s, dtype=np.float32) for s, _ in found]).astype(float), axis=0).sum(axis=0)
                sums = [known.to_numpy(), base.to_numpy(), score]
                rated = batch.column("rated")[row].values
                if rated is not None:
                    number, n, log_p = (rated.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                    own = np.empty(len(number), dtype=FACTS)
                    own[number] = lexicon.value.describe(n, log_p)
                    steps = np.frombuffer(b"".join(r for _, r in found), dtype=STEP)
                    facts = own[steps["number"]]
                    score = _log_p(steps["a"], steps["b"], facts["p"])
                    sums = [s + np.bincount(steps["text"], v, len(ids)) for s, v in zip(sums, (facts["known"], facts["base"], score))]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids, sizes, pa.array(sums[0].round().astype(np.int64)),
                        pa.array(np.full(len(ids), train_tokens, dtype=np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                    ],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return run


def _frequent_from(words: DataFrame) -> int:
    """The least count that at most ``LEXICON_WORDS`` words reach."""
    level = F.floor(8 * F.log2("n")).alias("level")
    held = 0
    least = None
    for row in words.where("n > 0").groupBy(level).agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("level")).collect():
        held += row["words"]
        if held > LEXICON_WORDS:
            return least or row["n"] * 2
        least = row["n"]
    return 1


def score_texts(docs: DataFrame, learnt: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the rows where ``learnt`` holds (null: not).  Texts are
    words between white space, with A-Z in lower case, and one end.  ``score`` is the
    log10 probability of the text, ``base_score`` the one by word counts alone.
    Null and empty texts are an end alone.  Repeated rows count and are scored one
    by one; other columns are ignored.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(learnt, F.lit(False)).alias("learnt"), F.col(text_col).alias("text"))
    size = rows.agg(F.count_if("learnt").alias("texts"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    texts, parts = size["texts"], size["bytes"] // PART_BYTES + 1
    words = stored(
        rows.mapInArrow(_tally(parts), "part int, words binary, n binary")
        .repartition(parts, "part").mapInArrow(_merge_tallies,
            "word array<binary>, n array<long>, total long, distinct long, once long, twice long")
        .withColumn("piece", F.monotonically_increasing_id()),
        "corpus-words",
    )
    totals = words.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total", "distinct", "once", "twice"))).first()

    # Contexts of up to one byte are few: every part of the tree starts from them.
    pairs = words.select("word", "n").mapInArrow(_count_pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(1 << 16)
    seen[pairs["pair"]] = pairs["n"]
    shallow = spark.sparkContext.broadcast(refine(np.arange(1 << 16, dtype=np.uint64), seen, np.full(1 << 16, 1 / 256), range(2)))
    tree_parts = totals["distinct"] // TREE_PART_WORDS + 1
    spelled = (
        words.select("piece", "word", "n").mapInArrow(_deal(tree_parts), "part int, piece long, keys binary, n binary")
        .repartition(tree_parts, "part").mapInArrow(_predict(shallow), "piece long, part int, log_p binary")
        .groupBy("piece").agg(F.collect_list(F.struct("part", "log_p")).alias("answers"))
    )

    # The share of a seen word's count that is left to new words.
    discount = (totals["once"] + 0.5) / (totals["once"] + 2 * totals["twice"] + 1)
    rate = _rater(tree_parts, totals["total"], totals["distinct"], discount)
    rated = stored(
        # Grows with the corpus: one plan at every size, never a broadcast.
        words.select("piece", "word", "n").join(spelled.hint("merge"), "piece")
        .mapInArrow(rate, "word binary, hash long, n long, log_p float"),
        "rated-words",
    )

    least = _frequent_from(rated)
    lexicon = spark.sparkContext.broadcast(
        Lexicon.build(rated.where(F.col("n") >= least).drop("word").toPandas(), totals["total"], texts, totals["distinct"])
    )
    context_parts = max(LEAST_CONTEXT_PARTS, size["bytes"] // CONTEXT_PART_BYTES + 1)
    found = stored(
        rows.mapInArrow(_deal_steps(lexicon, context_parts), f"part int, chunk long, texts int, size long, steps binary, {HEAD}")
        .repartitionById(context_parts, F.col("part"))
        .mapInArrow(_follow_steps(lexicon), f"chunk long, {HEAD}, sums binary, rest binary"),
        "text-steps",
    )
    heads = found.where("doc_id IS NOT NULL").drop("sums", "rest")
    answers = (
        # Grows with the corpus: one plan at every size, never a broadcast.
        heads.select("chunk", F.posexplode("rare").alias("number", "word"))
        .join(rated.where(F.col("n") < least).hint("merge"), "word")
        .groupBy("chunk").agg(F.collect_list(F.struct("number", "n", "log_p")).alias("rated"))
    )
    sums = found.groupBy("chunk").agg(F.collect_list(F.struct("sums", "rest")).alias("found"))
    return heads.drop("rare").join(sums.hint("merge"), "chunk").join(answers.hint("merge"), "chunk", "left").mapInArrow(
        _finisher(lexicon, totals["total"] + texts),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
