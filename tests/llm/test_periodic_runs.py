import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gamelake.llm.periodic_runs import find_periodic_runs, periodic_runs


def every_lag(words: list, least: int = 6, times: int = 4) -> list[list[int]]:
    """All runs, by comparing the words at every lag."""
    found = []
    for lag in range(1, len(words) // times + 1):
        i = lag
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - lag]:
                i += 1
            start, length = first - lag, i - first + lag
            stretch = words[start:i]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, lag))
            if i > first and length >= max(least, times * lag) and not smaller:
                found.append([start, length, lag])
            i += i == first
    return sorted(found, key=lambda r: (r[0], r[2]))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=25), st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(0, 9), st.lists(st.integers(0, 2), max_size=25))
def test_runs_equal_those_of_every_lag(before, block, times, after):
    words = before + block * times + after
    assert periodic_runs(np.array(words, dtype=np.int64)).tolist() == every_lag(words)


def test_one_repeated_word_stays_cheap():
    assert periodic_runs(np.zeros(300_000, dtype=np.int64)).tolist() == [[0, 300_000, 1]]


def test_fewer_than_three_periods_are_refused():
    with pytest.raises(ValueError):
        periodic_runs(np.zeros(9, dtype=np.int64), times=2)


def test_documents(spark):
    rows = [
        (1, "a b a b a b a b c", "x"), (1, "a b a b a b a b c", "y"), (2, None, "x"), (3, " \t\n", "x"), (4, "one two three", None),
        (None, "Ä z " * 7, "x"), (5, "no no no no no", "x"), (6, "no\x0bno\fno\rno no  no yes", "x"),
    ]
    # The extra columns carry the names of result columns.
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").selectExpr("*", "runs AS collapsed", "1 AS n_words")
    got = {(r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in find_periodic_runs(docs).collect()}
    assert got == {
        (1, 9, ((0, 8, 2),), "a b c"), (2, 0, (), ""), (3, 0, (), ""), (4, 3, (), "one two three"),
        (None, 7, ((0, 7, 1),), "Ä z"), (5, 5, (), "no no no no no"), (6, 7, ((0, 6, 1),), "no yes"),
    }
    assert find_periodic_runs(docs).count() == len(rows)
    assert find_periodic_runs(docs.limit(0)).count() == 0
