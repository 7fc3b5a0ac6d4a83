"""Toxicity classifier: a small convolutional network over hashed words.

Words are hashed into buckets.  Buckets that occur in enough labelled texts have
an embedding; all others share one of zeros.  Filters of several widths slide over
a text, the strongest response of each is kept, and a logistic layer turns those
into a score.  The network learns from every labelled text: each part of them trains
a copy, and after every pass the copies are averaged, each word's embedding over the
parts that hold the word.  A fifth of the texts is held back to choose the pass and,
for each language, the threshold that separates its texts best; scores are shifted so
that one half means that threshold.  The language comes from a text's own function words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.storage import stored, use_small_batches
from gamelake.llm.words import ALNUM_SPLIT, hash_words, slices, split_words

WIDTHS = (1, 2, 3)
_PAD = max(WIDTHS) - 1
#: Words are hashed into ``2 ** BUCKET_BITS`` buckets.
BUCKET_BITS = 24
#: Labelled texts that train one copy of the network.
PART_TEXTS = 8000
#: Words with an embedding, the most common ones first; their rows are numbered in 16 bits.
MOST_WORDS = (1 << 16) - 2
#: Texts that a word must occur in to have an embedding.
LEAST_TEXTS = 5
#: Logits are counted in steps of 1 / ``STEPS`` up to ``FARTHEST`` on both sides to choose thresholds.
STEPS, FARTHEST = 200, 30
#: Numbers that are summed over all parts in one row.
BLOCK = 1 << 16

#: Frequent function words that few other languages share.
FUNCTION_WORDS = {
    "en": "the and of to is that with for was it this are from have not",
    "de": "der die und das den mit sich ist nicht ein eine auf auch dem",
    "fr": "les des est une dans que qui pour pas sur avec ce sont et du",
    "es": "los las una que del por con para como pero sus el y es más",
}
LANGUAGES = [*FUNCTION_WORDS, "other"]


def word_buckets(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of some texts, and the number of words before each text."""
    joined, starts, ends, first = split_words([r.lower() for r in raw], ALNUM_SPLIT)
    return (hash_words(joined, starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32), first


def _function_word_table() -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all function words in ascending order, and the languages that have them, one column each."""
    own = [word_buckets([words.encode()])[0] for words in FUNCTION_WORDS.values()]
    buckets = np.unique(np.concatenate(own))
    return buckets, np.stack([np.isin(buckets, b) for b in own], axis=1).astype(float)


def guess_languages(buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text the index in ``LANGUAGES`` whose function words it has most of."""
    table, members = _function_word_table()
    slot = np.minimum(np.searchsorted(table, buckets), len(table) - 1)
    hits = np.flatnonzero(table[slot] == buckets)
    text_of = np.searchsorted(first, hits, side="right") - 1
    counts = np.zeros((len(first) - 1, len(FUNCTION_WORDS)))
    np.add.at(counts, text_of, members[slot[hits]])
    return np.where(counts.any(axis=1), counts.argmax(axis=1), len(FUNCTION_WORDS))


def _padded(rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``rows`` with zeros behind each text, so no filter spans two texts, and where texts begin."""
    sizes = np.diff(first)
    out = np.zeros(len(rows) + _PAD * (len(sizes) + 1), dtype=np.int64)
    out[np.arange(len(rows)) + _PAD * np.repeat(np.arange(len(sizes)), sizes)] = rows
    return out, first[:-1] + _PAD * np.arange(len(sizes))


@dataclass
class TextNetwork:
    """Embeddings, filters (one per width: place x embedding x filter), and the logistic layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, *self.filters, self.bias, self.weights]

    def prepare(self) -> None:
        """Apply the filters to every embedding once, so scoring a text only adds up rows."""
        self.row_of = np.zeros(1 << BUCKET_BITS, dtype=np.uint16)
        self.row_of[self.buckets] = np.arange(1, len(self.buckets) + 1)
        self.responses = [[(self.embeddings @ place).astype(np.float32) for place in own] for own in self.filters]

    def logits(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        rows, begins = _padded(self.row_of[buckets], first)
        n = len(rows) - _PAD
        pooled = [
            np.maximum.reduceat(sum(response[rows[j : j + n]] for j, response in enumerate(own)), begins, axis=0) for own in self.responses
        ]
        return np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0) @ self.weights[1:] + self.weights[0]


@dataclass
class Labelled:
    """A part of the labelled texts, as word buckets; those held back are not trained on."""

    number: int
    texts: list[np.ndarray]
    labels: np.ndarray
    languages: np.ndarray
    held_back: np.ndarray

    def count_words(self) -> pd.DataFrame:
        """In how many texts, and in how many toxic ones, each bucket occurs."""
        own = [np.unique(t) for t in self.texts]
        buckets, at = np.unique(np.concatenate([*own, np.zeros(0, np.uint32)]), return_inverse=True)
        toxic = np.bincount(at, np.repeat(self.labels, [len(t) for t in own]), len(buckets))
        return pd.DataFrame({"bucket": buckets.astype(np.int64), "texts": np.bincount(at, minlength=len(buckets)), "toxic": toxic.astype(np.int64)})

    def held_back_logits(self, network: TextNetwork) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.held_back)
        logits = network.logits(*_joined([self.texts[i] for i in at])) if len(at) else np.zeros(0)
        return logits, self.labels[at], self.languages[at]


def first_network(words: pd.DataFrame, texts: int, toxic: int, size: int = 8, filters: int = 8, seed: int = 3) -> TextNetwork:
    """An untrained network for ``words`` (``bucket, texts, toxic``) of so many labelled texts."""
    rng = np.random.default_rng(seed)
    words = words.sort_values("bucket")
    share = (toxic + 1) / (texts + 2)
    embeddings = rng.normal(0, 0.1, (len(words) + 1, size))
    own = [rng.normal(0, 0.5 / np.sqrt(w), (w, size, filters)) for w in WIDTHS]
    weights = np.concatenate([[np.log(share / (1 - share))], rng.normal(0, 0.3, filters * len(WIDTHS))])
    # The first component starts as how much more often toxic texts hold a word.
    odds = (words["toxic"] + 0.5) / (toxic + 1), (words["texts"] - words["toxic"] + 0.5) / (texts - toxic + 1)
    embeddings[1:, 0] = 0.1 * np.log(odds[0] / odds[1])
    embeddings[0] = 0
    if not 0 < toxic < texts:
        weights[1:] = 0
    return TextNetwork(
        words["bucket"].to_numpy(dtype=np.int64), embeddings.astype(np.float32), [f.astype(np.float32) for f in own],
        np.zeros(filters * len(WIDTHS), np.float32), weights.astype(np.float32), np.zeros(len(LANGUAGES)),
    )


def _train(network: TextNetwork, part: Labelled, turn: int, batch: int = 32, rate: float = 0.01, decay: float = 1e-4) -> np.ndarray:
    """One pass over a part: how often each row of the parameters was changed, and by how much times that."""
    start = network.parameters()
    params = [p.copy() for p in start]
    used = [np.zeros(len(p), np.float32) for p in params]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    train = np.random.default_rng([part.number, turn]).permutation(np.flatnonzero(~part.held_back))
    for step, at in enumerate(range(0, len(train), batch), 1):
        own = train[at : at + batch]
        slopes = _slopes(params, [network.row_of[part.texts[i]].astype(np.int64) for i in own], part.labels[own])
        for p, (rows_hit, g), (m, v), n in zip(params, slopes, moments, used):
            g = g + decay * p[rows_hit]
            m[rows_hit] += 0.1 * (g - m[rows_hit])
            v[rows_hit] += 0.001 * (g * g - v[rows_hit])
            p[rows_hit] -= rate * (m[rows_hit] / (1 - 0.9**step)) / (np.sqrt(v[rows_hit] / (1 - 0.999**step)) + 1e-8)
            n[rows_hit] += 1
        params[0][0] = 0
    moved = [(p - s) * n.reshape(-1, *[1] * (p.ndim - 1)) for p, s, n in zip(params, start, used)]
    return np.concatenate([a.ravel() for a in (*used, *moved)])


def _averaged(network: TextNetwork, sums: np.ndarray) -> TextNetwork:
    """The network after a pass, from the sums of what :func:`_train` gives for each part."""
    start = network.parameters()
    cuts = np.cumsum([len(p) for p in start] + [p.size for p in start])
    own = np.split(sums, cuts[:-1])
    moved = [
        (p + m.reshape(p.shape) / np.maximum(n, 1).reshape(-1, *[1] * (p.ndim - 1))).astype(np.float32)
        for p, n, m in zip(start, own, own[len(start) :])
    ]
    return replace(network, embeddings=moved[0], filters=moved[1:-2], bias=moved[-2], weights=moved[-1])


def _pass(network: TextNetwork, turn: int, last: bool) -> Callable[[Labelled], np.ndarray]:
    """Sum the log loss over texts held back, then train on the others unless it is the ``last`` turn."""
    def run(part: Labelled) -> np.ndarray:
        network.prepare()
        z, labels, _ = part.held_back_logits(network)
        loss = np.array([len(z), np.sum(np.logaddexp(0, z) - labels * z)])
        return loss if last else np.concatenate([loss, _train(network, part, turn)])

    return run


def _spread(network: TextNetwork) -> Callable[[Labelled], np.ndarray]:
    """Count the texts held back by language, label and logit."""
    def run(part: Labelled) -> np.ndarray:
        network.prepare()
        z, labels, languages = part.held_back_logits(network)
        level = np.rint((np.clip(z, -FARTHEST, FARTHEST) + FARTHEST) * STEPS).astype(np.int64)
        levels = 2 * FARTHEST * STEPS + 1
        return np.bincount((languages * 2 + labels.astype(np.int64)) * levels + level, minlength=len(LANGUAGES) * 2 * levels)

    return run


def fit_network(network: TextNetwork, add_up: Callable[[Callable[[Labelled], np.ndarray]], np.ndarray], epochs: int = 5) -> TextNetwork:
    """Train an untrained network; ``add_up`` runs a function on every part of the labelled texts and sums the results."""
    best, best_loss = network, np.inf
    for turn in range(epochs + 1):
        checked, loss, *_ = sums = add_up(_pass(network, turn, turn == epochs))
        if turn and loss / max(checked, 1) <= best_loss:
            best, best_loss = network, loss / max(checked, 1)
        if turn < epochs:
            network = _averaged(network, sums[2:])
    counts = add_up(_spread(best)).reshape(len(LANGUAGES), 2, -1)
    common_cut = _threshold(*counts.sum(axis=0), 0.0)
    return replace(best, thresholds=np.array([_threshold(*own, common_cut) for own in counts]))


def train_network(texts: list[np.ndarray], labels: np.ndarray, languages: np.ndarray) -> TextNetwork:
    """Fit a network to texts in memory, given as word buckets."""
    part = Labelled(0, texts, labels, languages, np.arange(len(texts)) % 5 == 0)
    words = part.count_words().query("texts >= @LEAST_TEXTS").sort_values(["texts", "bucket"], ascending=[False, True])
    network = first_network(words.head(MOST_WORDS), len(texts), int(labels.sum()))
    if 0 < labels.sum() < len(labels):
        network = fit_network(network, lambda run: run(part))
    network.prepare()
    return network


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)


def _slopes(params: list[np.ndarray], texts: list[np.ndarray], labels: np.ndarray) -> list[tuple]:
    """The gradient of the mean log loss of some texts, given as embedding rows.

    For each parameter: which of its rows have a gradient, and their values.
    """
    embeddings, *filters, bias, weights = params
    rows, begins = _padded(*_joined(texts))
    n = len(rows) - _PAD
    vectors = embeddings[rows]
    text_of = np.repeat(np.arange(len(texts)), np.diff(np.append(begins, n)))
    tops, places = [], []
    for own in filters:
        response = sum(vectors[j : j + n] @ place for j, place in enumerate(own))
        top = np.maximum.reduceat(response, begins, axis=0)
        # The first place where each text reaches its strongest response.
        place = np.where(response == top[text_of], np.arange(n)[:, None], n)
        tops.append(top)
        places.append(np.minimum.reduceat(place, begins, axis=0))
    raw = np.concatenate(tops, axis=1) + bias
    pooled = np.maximum(raw, 0)
    error = (1 / (1 + np.exp(-(pooled @ weights[1:] + weights[0]))) - labels) / len(labels)
    back = error[:, None] * weights[1:] * (raw > 0)
    out, hit, moved = [], [], []
    for i, (own, at) in enumerate(zip(filters, places)):
        count = own.shape[2]
        g = back[:, i * count : (i + 1) * count]
        own_slope = np.zeros_like(own)
        for j, place in enumerate(own):
            own_slope[j] = np.einsum("tf,tfd->df", g, vectors[at + j])
            hit.append(rows[at + j].ravel())
            moved.append((g[:, :, None] * place.T).reshape(-1, place.shape[0]))
        out.append((slice(None), own_slope))
    touched, slot = np.unique(np.concatenate(hit), return_inverse=True)
    slope = np.zeros((len(touched), embeddings.shape[1]))
    np.add.at(slope, slot, np.concatenate(moved))
    last = np.concatenate([[error.sum()], pooled.T @ error])
    return [(touched, slope), *out, (slice(None), back.sum(axis=0)), (slice(None), last)]


def _threshold(clean: np.ndarray, toxic: np.ndarray, otherwise: float, least: int = 10) -> float:
    """The middle of the widest gap between logits among the cuts with the best F1; ``otherwise`` with too few labels.

    Takes the numbers of clean and toxic texts at each level of the logit.
    """
    if min(clean.sum(), toxic.sum()) < least:
        return otherwise
    level = np.flatnonzero(clean + toxic)[::-1]
    if len(level) < 2:
        return otherwise
    z, hits, found = level / STEPS - FARTHEST, np.cumsum(toxic[level]), np.cumsum((clean + toxic)[level])
    f1 = 2 * hits[:-1] / (found[:-1] + toxic.sum())
    near = np.flatnonzero(f1 >= f1.max() - 0.01)
    cut = near[(z[:-1] - z[1:])[near].argmax()]
    return float((z[cut] + z[cut + 1]) / 2)


def _hash_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for at, raw in slices(batch["text"].tolist()):
            buckets, first = word_buckets(raw)
            languages = guess_languages(buckets, first)
            # Numbers of 24 bits: the highest byte of four is left out.
            low = np.ascontiguousarray(buckets.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : BUCKET_BITS // 8])
            out += [(low[s:e].tobytes(), int(k)) for s, e, k in zip(first, first[1:], languages)]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "buckets": [b for b, _ in out], "language": [k for _, k in out]})


PACKED = "part int, held_back binary, label binary, language binary, sizes binary, buckets binary"


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each part of the labelled texts, in an order that does not depend on how they arrive."""
    held = list(batches)
    for part, own in pd.concat(held).groupby("part") if held else ():
        own = own.sort_values(["place", "label", "buckets"])
        place = own["place"].to_numpy(dtype=np.int64)
        sizes = own["buckets"].str.len().to_numpy(dtype=np.int64) // (BUCKET_BITS // 8)
        numbers = ((place >> 32) % 5 == 0, own["label"].to_numpy(dtype=float), own["language"].to_numpy(dtype=np.int64), sizes)
        yield pd.DataFrame([(part, *(n.tobytes() for n in numbers), b"".join(own["buckets"]))], columns=[c.split()[0] for c in PACKED.split(", ")])


def _read_parts(batches: Iterator[pd.DataFrame]) -> Iterator[Labelled]:
    for batch in batches:
        for row in batch.itertuples():
            cuts = np.cumsum(np.frombuffer(row.sizes, dtype=np.int64))[:-1]
            low = np.frombuffer(row.buckets, dtype=np.uint8).reshape(-1, BUCKET_BITS // 8)
            buckets = np.pad(low, ((0, 0), (0, 4 - low.shape[1]))).view("<u4").ravel()
            yield Labelled(
                row.part, np.split(buckets, cuts), np.frombuffer(row.label, dtype=float),
                np.frombuffer(row.language, dtype=np.int64), np.frombuffer(row.held_back, dtype=bool),
            )


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in _read_parts(batches):
        yield part.count_words()


def _add_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums = {}
    for batch in batches:
        for block, values in zip(batch["block"], batch["sums"]):
            sums[block] = sums.get(block, 0) + np.frombuffer(values, dtype=np.float32).astype(float)
    yield pd.DataFrame({"block": list(sums), "sums": [v.tobytes() for v in sums.values()]})


def _adder(parts: DataFrame) -> Callable[[Callable[[Labelled], np.ndarray]], np.ndarray]:
    """Run a function on every part and sum the results, block by block."""
    def add_up(run: Callable[[Labelled], np.ndarray]) -> np.ndarray:
        def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in _read_parts(batches):
                values = run(part).astype(np.float32)
                cut = [values[at : at + BLOCK].tobytes() for at in range(0, len(values), BLOCK)]
                yield pd.DataFrame({"block": range(len(cut)), "sums": cut})

        schema = "block int, sums binary"
        found = parts.mapInPandas(blocks, schema).repartition("block").mapInPandas(_add_blocks, schema).toPandas().sort_values("block")
        return np.frombuffer(b"".join(found["sums"]), dtype=float)

    return add_up


def _scorer(shared, threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = shared.value
        network.prepare()
        for batch in batches:
            scores, named = [], []
            for _, raw in slices(batch["text"].tolist()):
                buckets, first = word_buckets(raw)
                languages = guess_languages(buckets, first)
                scores.append(1 / (1 + np.exp(network.thresholds[languages] - network.logits(buckets, first))))
                named += [LANGUAGES[k] for k in languages]
            score = np.concatenate([*scores, np.zeros(0)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "language": named, "score": score, "predicted": (score >= threshold).astype(int)})

    return run


def score_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> DataFrame:
    """One row per input row: ``doc_id, language, score, predicted``.

    ``labels`` holds ids with labels 0 or 1.  The network learns from all labelled
    texts, and all texts are scored; both are read whole.  ``language`` is guessed from
    the text.  Null labels and labels without a document are ignored.  Null and
    empty texts are scored as texts without known words.  With one class of
    labels, or none, all texts have the same score.  Rows that repeat an id are
    scored one by one; other columns are ignored.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("label")).where("label IN (0, 1)")
    size = rows.select("doc_id").join(known.hint("merge"), "doc_id").agg(F.count("*").alias("texts"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    texts, toxic = size["texts"], int(size["toxic"])
    if 0 < toxic < texts:
        count = texts // PART_TEXTS + 1
        place = F.xxhash64("doc_id", "buckets")
        parts = stored(
            # Words are hashed before the join, which then moves half as many bytes.  One plan at every size, never a broadcast.
            rows.mapInPandas(_hash_texts, "doc_id long, buckets binary, language int").join(known.hint("merge"), "doc_id")
            .select(F.pmod(place, F.lit(count)).cast("int").alias("part"), place.alias("place"), "label", "buckets", "language")
            .repartitionById(count, F.col("part")).mapInPandas(_pack, PACKED),
            "labelled-texts",
        )
        counts = parts.mapInPandas(_count_words, "bucket long, texts long, toxic long")
        words = counts.groupBy("bucket").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        common = words.where(F.col("texts") >= LEAST_TEXTS).orderBy(F.desc("texts"), "bucket").limit(MOST_WORDS).toPandas()
        network = fit_network(first_network(common, texts, toxic), _adder(parts))
    else:
        network = first_network(pd.DataFrame({"bucket": [], "texts": [], "toxic": []}), texts, toxic)
    shared = spark.sparkContext.broadcast(network)
    return rows.mapInPandas(_scorer(shared, threshold), "doc_id long, language string, score double, predicted int")
