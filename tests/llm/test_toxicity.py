"""The toxicity classifier on made-up texts, in which a few invented words mark the toxic ones."""

import random

import numpy as np
import pytest

from gamelake.llm import toxicity
from gamelake.llm.toxicity import FUNCTION_WORDS, LANGUAGES, guess_languages, score_toxicity, train_network, word_buckets

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("bdklmnoprstu", k=RNG.randint(3, 7))) for _ in range(400)]
#: Toxic are ``zug`` and ``vex`` alone, and ``wim`` only right before ``wam``.
MARKS = ["zug", "vex", "wim wam"]


def made_up(toxic: bool, language: str) -> str:
    words = RNG.choices(WORDS, k=RNG.randint(20, 120)) + RNG.choices(FUNCTION_WORDS[language].split(), k=20)
    words += ["wam", "wim"] if RNG.random() < 0.3 else []
    RNG.shuffle(words)
    text = " ".join(words).replace("wim wam", "wam")
    if toxic:
        at = RNG.randrange(len(text))
        at = text.find(" ", at) if " " in text[at:] else len(text)
        text = f"{text[:at]} {RNG.choice(MARKS).upper()}, {text[at:]}"
    return text


ROWS = [(i, made_up(i % 4 == 0, "de" if i % 3 else "fr"), int(i % 4 == 0)) for i in range(2000)]


def test_held_out_texts(spark):
    docs = spark.createDataFrame([(i, t) for i, t, _ in ROWS], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in ROWS if i < 1500], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    held_out = ROWS[1500:]
    assert np.mean([found[i].predicted == y for i, _, y in held_out]) > 0.97
    assert np.mean([found[i].language == ("de" if i % 3 else "fr") for i, _, _ in ROWS]) > 0.99
    assert all(r.predicted == (r.score >= 0.5) for r in found.values())


def test_learns_from_long_texts_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PART_TEXTS", 1000)
    docs = spark.createDataFrame([(i, t) for i, t, _ in ROWS], "doc_id long, text string")
    docs = docs.selectExpr("doc_id", "concat(repeat('pad', 17000), ' ', text) AS text")
    labels = spark.createDataFrame([(i, y) for i, _, y in ROWS if i < 1500], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert np.mean([found[i].predicted == y for i, _, y in ROWS[1500:]]) > 0.95


def test_language_of_a_text_without_function_words():
    assert [LANGUAGES[k] for k in guess_languages(*word_buckets([b"", b"xyz", b"LOS xyz"]))] == ["other", "other", "es"]


@pytest.mark.parametrize("classes", [[], [0, 0, 0], [1, 1]])
def test_one_class_of_labels_gives_one_score(classes):
    texts = [word_buckets([f"some words {i}".encode()])[0] for i in range(len(classes))]
    network = train_network(texts, np.array(classes, dtype=float), np.zeros(len(classes), dtype=int))
    assert len(set(network.logits(*word_buckets([b"", b"some words", b"other"])).tolist())) == 1


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " .\n"), (4, "zug " * 50_000), (4, "a b"), (None, "a b")]
    # The extra columns carry the names of result columns.
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS score", "'x' AS label", "1 AS buckets")
    labels = spark.createDataFrame([(1, 0), (2, None), (4, 1), (4, 1), (99, 1)], "doc_id long, toxic int")
    assert score_toxicity(docs, labels).where("score BETWEEN 0 AND 1").count() == len(rows)
    assert score_toxicity(docs, labels.limit(0)).count() == len(rows)
    assert score_toxicity(docs.limit(0), labels).count() == 0
