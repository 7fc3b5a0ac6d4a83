"""Quality classifier: a sparse ensemble of rules over text statistics.

Every text is reduced to a few statistics.  Small boosted trees over a labelled
sample give conjunctive rules (the paths to their nodes), a logistic regression
with an L1 penalty keeps the few rules that matter, and those become one Spark
column expression, so scoring is a projection over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.llm.storage import stored, use_small_batches
from gamelake.llm.words import SPACE_SPLIT, hash_words, slices, split_words

#: Statistics of a text; shares are of its bytes, or of its words or lines where named so.
STATISTICS = [
    "log_bytes", "upper", "digit", "space", "stop", "comma", "bang", "symbol", "bar", "other_mark", "non_ascii",
    "word_length", "distinct_words", "capital_words", "log_lines", "distinct_lines",
]

#: Groups of ASCII characters whose share of a text is a statistic.
_GROUPS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "space": " \t\n\x0b\x0c\r", "stop": ".", "comma": ",",
    "bang": "!?", "symbol": "#$%&*@^~+=<>\\", "bar": "|/_", "other_mark": "\"'()-:;[]`{}",
}
_COUNTED = np.array([[chr(b) in chars for b in range(256)] for chars in _GROUPS.values()], dtype=float).T
_LINES = np.ones(256, dtype=bool)
_LINES[[10, 13]] = False


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; an empty text has zeros."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for at, raw in slices(texts):
        joined, starts, ends, first = split_words(raw, SPACE_SPLIT)
        hashes = hash_words(joined, starts, ends)
        capital = (joined[starts] >= 65) & (joined[starts] <= 90)
        _, line_starts, line_ends, first_line = split_words(raw, _LINES)
        lines = hash_words(joined, line_starts, line_ends)
        for i, text in enumerate(raw):
            if not text:
                continue
            seen = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
            words, own_lines = hashes[first[i] : first[i + 1]], lines[first_line[i] : first_line[i + 1]]
            n, k, m = len(text), max(len(words), 1), max(len(own_lines), 1)
            length = float((ends[first[i] : first[i + 1]] - starts[first[i] : first[i + 1]]).sum()) / k
            out[at + i] = [
                np.log1p(n), *(seen @ _COUNTED / n), seen[128:].sum() / n, length, len(np.unique(words)) / k,
                capital[first[i] : first[i + 1]].sum() / k, np.log1p(m), len(np.unique(own_lines)) / m,
            ]
    return out


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        frame = pd.DataFrame(text_statistics(batch["text"].tolist()), columns=STATISTICS)
        frame.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield frame


#: A rule is a set of conditions: (statistic, whether it is above the threshold, threshold).
Rule = frozenset[tuple[int, bool, float]]


def tree_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.2, seed: int = 7) -> list[Rule]:
    """The paths of boosted regression trees, each grown on half of the rows."""
    rng = np.random.default_rng(seed)
    cuts = [np.unique(np.quantile(c, np.linspace(0.02, 0.98, 33))) for c in x.T]
    bins = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
    logit, rules = np.zeros(len(y)), []
    for _ in range(trees):
        residual = y - 1 / (1 + np.exp(-logit))
        nodes = [(frozenset(), rng.random(len(y)) < 0.5, np.ones(len(y), bool))]
        for level in range(depth + 1):
            grown = []
            for path, grow, member in nodes:
                best = _split(bins, residual, grow, cuts) if level < depth else None
                if best is None:
                    if member.any():
                        share = 1 / (1 + np.exp(-logit[member]))
                        logit[member] += rate * np.clip(residual[member].sum() / (share * (1 - share)).sum().clip(1e-6), -4, 4)
                    continue
                column, cut = best
                above = bins[:, column] > cut
                for side in (True, False):
                    rule = path | {(column, side, float(cuts[column][cut]))}
                    rules.append(rule)
                    grown.append((rule, grow & (above == side), member & (above == side)))
            nodes = grown
    return list(dict.fromkeys(rules))


def _split(bins: np.ndarray, residual: np.ndarray, rows: np.ndarray, cuts: list[np.ndarray], least: int = 10) -> tuple[int, int] | None:
    """The (column, cut) that lowers the squared error most, with ``least`` rows on both sides."""
    best, found = 1e-9, None
    b, r = bins[rows], residual[rows]
    for column, own in enumerate(cuts):
        n = np.cumsum(np.bincount(b[:, column], minlength=len(own) + 1))[:-1]
        s = np.cumsum(np.bincount(b[:, column], weights=r, minlength=len(own) + 1))[:-1]
        ok = (n >= least) & (len(r) - n >= least)
        if ok.any():
            gain = np.where(ok, s**2 / np.maximum(n, 1) + (r.sum() - s) ** 2 / np.maximum(len(r) - n, 1), -1) - r.sum() ** 2 / len(r)
            if gain.max() > best:
                best, found = gain.max(), (column, int(gain.argmax()))
    return found


@dataclass
class RuleEnsemble:
    """Weighted rules and the log-odds where none holds."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def column(self, within: str = "") -> Column:
        """The probability of label 1 as an expression over the statistics (fields of ``within``)."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for at, above, cut in sorted(rule):
                value = F.col(within + STATISTICS[at])
                holds = holds & ((value > cut) if above else (value <= cut))
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(x: np.ndarray, y: np.ndarray, penalty: float = 0.002, steps: int = 600) -> RuleEnsemble:
    """Fit the rule weights by accelerated proximal gradient steps.

    One class alone, or no rows, gives an ensemble without rules.
    """
    prior = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(prior / (1 - prior)))
    rules = tree_rules(x, y) if 0 < y.sum() < len(y) else []
    if not rules:
        return RuleEnsemble(base, [])
    held = np.stack([np.all([(x[:, c] > t) == above for c, above, t in r], axis=0) for r in rules], axis=1).astype(float)
    scale = np.maximum(held.std(axis=0), 0.02)
    z = np.column_stack([np.ones(len(y)), (held - held.mean(axis=0)) / scale])
    w = np.zeros(z.shape[1])
    w[0] = base
    step = 4 * len(y) / np.linalg.norm(z, 2) ** 2
    ahead, pace = w.copy(), 1.0
    for _ in range(steps):
        new = ahead - step * (z.T @ (1 / (1 + np.exp(-z @ ahead)) - y)) / len(y)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * penalty, 0)
        after = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, w, pace = new + (pace - 1) / after * (new - w), new, after
    weights = w[1:] / scale
    return RuleEnsemble(
        float(w[0] - weights @ held.mean(axis=0)), [(r, float(v)) for r, v in zip(rules, weights) if abs(v) > 1e-6]
    )


def _measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    use_small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return stored(rows.mapInPandas(_measure, ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)])), "text-statistics")


def _fit(measured: DataFrame, labels: DataFrame, sample_rows: int, id_col: str, label_col: str) -> RuleEnsemble:
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("label")).where("label IN (0, 1)")
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = known.orderBy(*order).limit(sample_rows)
    sample = measured.join(chosen, "doc_id").orderBy(*order, *STATISTICS).limit(sample_rows).toPandas()
    return fit_rules(sample[STATISTICS].to_numpy(), sample["label"].to_numpy())


def score_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, threshold: float = 0.3,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> DataFrame:
    """One row per input row: ``doc_id, score, predicted``.

    ``labels`` holds ids with labels 0 or 1; the model learns from
    ``sample_rows`` of them, chosen by a hash of the id.  Null labels and
    labels without a document are ignored.  Null and empty texts are scored by
    their (zero) statistics.  Without labels every score is one half.
    """
    measured = _measured(docs, id_col, text_col)
    model = _fit(measured, labels, sample_rows, id_col, label_col)
    scored = measured.select("doc_id", model.column().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, threshold: float = 0.3,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` predicts to be good, with all their columns.

    Each row is judged by its own text, so rows may repeat an id.
    """
    model = _fit(_measured(docs, id_col, text_col), labels, sample_rows, id_col, label_col)

    @F.pandas_udf(", ".join(f"{s} double" for s in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(text_statistics(texts.tolist()), columns=STATISTICS)

    judged = docs.withColumn("_measured", F.explode(F.array(measure(text_col))))
    return judged.where(model.column("_measured.") >= threshold).drop("_measured")
