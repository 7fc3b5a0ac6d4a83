"""Periodic runs: stretches in which a text repeats the same words over and over.

Each word is compared with its earlier occurrences.  The distance back to one is
a lag, and the words that match at one lag in a row lie on one diagonal of the
text against itself; each match lengthens the diagonal by one.  A diagonal that
ends long enough is a run whose period is the lag.

A frequent word has many earlier occurrences, nearly all on diagonals that end at
once.  So the word is looked up together with the words behind it: in contexts of
1, 2, 4, 8... words only the nearest earlier occurrence counts, and a context of
``w`` words finds the periods above ``w / 2`` and up to ``w``.  That misses no run
of three periods or more, since a block as long as the smallest period recurs after
exactly that period and never sooner.  Only contexts that recur are lengthened,
which leaves few words after the first steps, and the work stays near linear in
texts of one repeated word as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.storage import use_small_batches
from gamelake.llm.words import slices

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(codes: np.ndarray, least: int = 6, times: int = 4) -> np.ndarray:
    """Runs among ``codes`` as rows of ``start, length, period``, by start and period.

    ``codes`` are small integers, equal for equal words.  A run has at least
    ``least`` words and ``times`` periods.
    """
    if times < 3:
        raise ValueError("times must be at least 3")
    found = [np.zeros((0, 3), dtype=np.int64)]
    at, code, width = np.arange(len(codes)), np.asarray(codes, dtype=np.int64), 1
    while len(at):
        recurs = np.bincount(code)[code] > 1
        at, code = at[recurs], code[recurs]
        order = np.argsort(code, kind="stable")
        again = np.flatnonzero(code[order[1:]] == code[order[:-1]])
        lag = np.zeros(len(at), dtype=np.int64)
        lag[order[again + 1]] = at[order[again + 1]] - at[order[again]]
        found.append(_ended(at, lag, width, least, times))
        # The context twice as long is this one and the one that follows it.
        after = np.searchsorted(at, at + width)
        both = np.flatnonzero(np.append(at, -1)[after] == at + width)
        pairs = code[both] * (code.max(initial=0) + 1) + code[after[both]]
        at, code, width = at[both], np.unique(pairs, return_inverse=True)[1], 2 * width
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _ended(at: np.ndarray, lag: np.ndarray, width: int, least: int, times: int) -> np.ndarray:
    """The runs whose diagonals are stretches of one lag between ``width / 2`` and ``width``."""
    own = (2 * lag > width) & (lag <= width)
    at, lag = at[own], lag[own]
    if not len(at):
        return np.zeros((0, 3), dtype=np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(lag) != 0)]))
    last = np.append(new[1:], len(at)) - 1
    period, start = lag[new], at[new] - lag[new]
    length = at[last] + width - start
    return np.column_stack([start, length, period])[length >= np.maximum(least, times * period)]


def _finder(least: int, times: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, raw in slices(batch.column(1).to_pylist()):
                texts = [text.split() for text in raw]
                codes, limits = [], [0]
                known = 0
                for words in texts:
                    # Texts share no code, so no run crosses from one to the next.
                    own = {word: i for i, word in enumerate(dict.fromkeys(words), known)}
                    codes += map(own.__getitem__, words)
                    known += len(own)
                    limits.append(len(codes))
                runs = periodic_runs(np.array(codes, dtype=np.int64), least, times)
                bounds = np.searchsorted(runs[:, 0], limits)
                # Words behind the first period of a run: +1 where they begin, -1 where they end.
                edges = np.zeros(len(codes) + 1, dtype=np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(edges)[:-1] == 0
                collapsed = []
                for i, words in enumerate(texts):
                    if bounds[i] < bounds[i + 1]:
                        words = compress(words, kept[limits[i] : limits[i + 1]].tolist())
                    collapsed.append(b" ".join(words))
                starts = runs[:, 0] - np.repeat(limits[:-1], np.diff(bounds))
                fields = pa.StructArray.from_arrays([pa.array(c) for c in (starts, runs[:, 1], runs[:, 2])], fields=list(RUNS.value_type))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(raw)),
                        pa.array(np.diff(limits), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    return run


def find_periodic_runs(
    docs: DataFrame, least: int = 6, times: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id, n_words, runs, collapsed``.

    Words lie between ASCII white space.  ``runs`` lists ``start`` (word number
    from 0), ``length`` and smallest ``period`` of every stretch of at least
    ``least`` words and ``times`` periods that cannot be extended, by start and
    period.  ``collapsed`` is the text with only the first period of each run,
    its words joined by single spaces.  Null and empty texts have no words and no
    runs.  Rows that repeat an id are handled one by one; other columns are
    ignored.
    """
    use_small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(_finder(least, times), schema)
