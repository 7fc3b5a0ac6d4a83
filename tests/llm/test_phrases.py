import random
import re
from collections import Counter, defaultdict

import pytest

from gamelake.llm.phrases import mine_phrases, phrase_counts

RNG = random.Random(3)
WORDS = ["a", "b", "É", "Of", "the", "x-y"]
MARKS = [" ", " ", " ", "  ", "\t", ". ", ";", "\n", "\r\n"]


def made_up(n: int) -> str:
    return "".join(RNG.choice(WORDS) + RNG.choice(MARKS) for _ in range(n)) + "one more time again and then some " * (n % 4)


ROWS = [(RNG.choice(["en", "de", None]), made_up(RNG.randint(0, 60))) for _ in range(150)]
ROWS += [("en", None), ("en", ""), (None, " .\n"), ("fr", "q " * 3000)] + [ROWS[0]] * 3


def every_phrase(rows, least, percent=100):
    """Ranked phrases from counts of all word sequences."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            counts[lang or "und"].update(tuple(own[i : i + k]) for k in range(1, 6) for i in range(len(own) - k + 1))
    found = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= percent * c[p[i : i + k]]
        }
        ranked = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * c[p] * words[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked), 1)]
    return sorted(found)


@pytest.mark.parametrize("least, percent, slot_bits", [(20, 100, 24), (5, 60, 24), (20, 100, 14)])
def test_phrases_equal_those_of_all_sequences(spark, least, percent, slot_bits):
    # ``phrase`` and ``size`` clash with names that the operator uses itself.
    docs = spark.createDataFrame(ROWS, "lang string, text string").selectExpr("*", "'x' AS phrase", "1 AS size").repartition(5)
    found = mine_phrases(docs, least=least, percent=percent, slot_bits=slot_bits)
    assert sorted(map(tuple, found.collect())) == every_phrase(ROWS, least, percent)


def test_top_and_empty(spark):
    docs = spark.createDataFrame(ROWS, "lang string, text string")
    assert {r["lang"]: r["n"] for r in mine_phrases(docs, least=20, top=2).groupBy("lang").agg({"*": "count"}).toDF("lang", "n").collect()} == {"en": 2, "de": 2, "und": 2, "fr": 2}
    assert mine_phrases(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    """Counts of a huge corpus, made up: products pass 64 bits, and the score is still exact."""
    from gamelake.llm import phrases

    a, n, left, right = 10**11 + 7, 10**15 + 3, 3 * 10**11 + 1, 5 * 10**11 + 9
    rows = [("en", "", 0, n), ("en", "x", 1, left), ("en", "y", 1, right), ("en", "x y", 2, a)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, size int, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: counts)
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).first()["score"] == 1000 * a * n // (left * right)


def test_counts_are_exact_for_any_table_size(spark):
    docs = spark.createDataFrame([(x or "und", t) for x, t in ROWS], "lang string, text string")
    small, large = (phrase_counts(docs, least=10, slot_bits=b).collect() for b in (14, 22))
    assert sorted(map(tuple, small)) == sorted(map(tuple, large))
