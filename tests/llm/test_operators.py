"""Corpus operators against brute force, libraries and exact round trips, on made-up rows."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamelake.llm import byte_bpe, packing, personal_data, suffix_tree, words
from gamelake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from gamelake.llm.near_duplicates import drop_near_duplicates, near_duplicates
from gamelake.llm.neighbours import nearest_neighbours, search_block
from gamelake.llm.page_text import extract_text
from gamelake.llm.quality import fit_rules, score_quality, text_statistics
from gamelake.llm.suffix_tree import score_texts
from gamelake.llm.tokenizer_files import BYTE_BPE, WORD_BPE, tokenizer_path
from gamelake.llm.url_templates import judge_urls

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdeé", k=RNG.randint(2, 7))) for _ in range(300)]


def text(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


LONG = text(9000)
BASE = text(80)
ODD = [(1, None), (2, ""), (3, " \n"), (4, LONG), (5, LONG + " "), (6, BASE), (6, BASE), (7, BASE + " zz"), (8, "Ab c"), (9, "A bc"), (6, "other text")]


@pytest.fixture(scope="module")
def docs(spark):
    # ``kept`` and ``node`` clash with names that the operators use themselves.
    return spark.createDataFrame([(i, t, True, "x") for i, t in ODD], "doc_id long, text string, kept boolean, node string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_word_ids_equal_the_tokenizer():
    """Also for letters that the tokenizer's normaliser splits in two."""
    path = tokenizer_path(WORD_BPE)
    with open(path, encoding="utf-8") as f:
        words = packing.WordIds(f.read())
    odd = ["İstanbul", "\u095c\u0915", "\ufb2a.", "a\u0301b", "x\u0130, y"]
    odd += ["".join(chr(RNG.choice([RNG.randrange(32, 600), RNG.randrange(600, 0xD800)])) for _ in range(30)) for _ in range(500)]
    for text, ids in zip(odd, words.encode(odd)):
        assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_exact_duplicates(docs, empty):
    found = exact_duplicates(docs).collect()
    groups: dict = {}
    for i, t in ODD:
        groups.setdefault(re.sub("[ \t-\r]+", "", t or ""), []).append((-len(t or ""), i))
    want = sorted((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    assert drop_exact_duplicates(docs).count() == len(groups)
    assert exact_duplicates(empty).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    rows = [(100 + i, " ".join(w if RNG.random() > 0.02 else "new" for w in BASE.split())) for i in range(40)]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(76)} for i, t in rows}
    links = {i: 0 for i in sets}
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            assert found[a].class_id == found[b].class_id
    assert {i: r.n_links for i, r in found.items()} == links
    odd = near_duplicates(docs).collect()
    assert len(odd) == len(ODD) and {r.class_id for r in odd if r.doc_id in (4, 5)} == {4}
    assert near_duplicates(empty).count() == 0


def test_one_row_of_each_near_copy_stays(spark):
    """Whatever the ids: repeated, missing, or in a column beside one called like the row numbers."""
    other = text(80)
    rows = [(3, BASE), (3, BASE + " zz"), (1, BASE + " yy"), (None, BASE + " xx"), (None, other), (None, other + " zz"), (7, None), (7, None), (7, "")]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, row_number int, gone int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, (r.text or "")[:9]) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(1, BASE[:9]), (None, other[:9]), (7, ""), (7, ""), (7, "")], key=str)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_neighbours(spark):
    x = np.random.default_rng(2).normal(size=(300, 8))
    x[7] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, df.where("vec_id % 20 = 0 OR vec_id IN (3, 900)"), k=5).collect()
    for q in [*range(0, 300, 20), 3]:
        want = [i for i in np.lexsort((np.arange(300), -(x @ x[q]))) if i != q][:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == want
    y = np.random.default_rng(3).normal(size=(4000, 16))
    for spread in (0, 0.5, 1):
        z = y * np.exp(spread * np.random.default_rng(4).normal(size=(4000, 1)))
        near = search_block(z[:50], z, z[:256], listed=64, share=0.25, least=10)
        hits = [len(set(np.argsort(-(z @ q))[:20]) & set(n)) for q, n in zip(z, near)]
        assert np.mean(hits) / 20 >= 0.9


def test_personal_data(docs):
    made_up = "x a.b@mail.example.org, 10.0.0.256 10.0.0.25 paid 4111 1111 1111 1111 +1 (212) 555-0175 ring (617) 555-0188 now"
    field = personal_data.train_field(*personal_data.read_labelled(personal_data.LABELLED_LINES))
    ((base, added),) = personal_data.find_spans(field, [made_up])
    assert [(made_up[a:b], k) for a, b, k in base] == [
        ("a.b@mail.example.org", "email"), ("10.0.0.25", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (212) 555-0175", "phone"),
    ]
    assert [(made_up[a:b], k) for a, b, k in added] == [("(617) 555-0188", "phone")]
    masked = personal_data.find_personal_data(docs, masked=True)
    assert masked.count() == len(ODD) and masked.columns[:4] == docs.columns


def test_encoding_and_packing_match_the_libraries(docs):
    import tiktoken
    from tokenizers import Tokenizer

    ranks = byte_bpe.read_ranks(tokenizer_path(BYTE_BPE))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = byte_bpe.ByteBpe(ranks)
    for t in ["", "  it's\n\n 12!!  ", "ab" * 900, LONG, "漢字　かな \x1c", "<|endoftext|>"]:
        ((n, ids, decoded),) = coder.encode_texts([t])
        assert list(map(int, ids.split())) == library.encode_ordinary(t) and decoded.decode() == t
    own = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    pieces = packing.pack(docs.where("doc_id <> 6"), tokenizer_path(WORD_BPE), longest=1024).collect()
    for i, t in ODD:
        if i != 6:
            mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
            assert np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist() == [*own.encode(t or "", add_special_tokens=False).ids, 2]
            assert all(p.length & (p.length - 1) == 0 and p.length <= 1024 for p in mine)


def test_quality_rules(docs, empty):
    texts = [text(60) if i % 3 else " ".join(w.upper() + "!!" for w in text(60).split()) for i in range(600)]
    x, y = text_statistics(texts), np.array([float(i % 3 > 0) for i in range(600)])
    model = fit_rules(x[:400], y[:400])
    odds = model.intercept + sum(w * np.all([(x[400:, c] > t) == above for c, above, t in r], axis=0) for r, w in model.rules)
    assert ((odds > 0) == y[400:]).mean() > 0.95
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert score_quality(docs, labels).count() == len(ODD)
    assert score_quality(docs, labels.limit(0)).where("score <> 0.5").count() == 0
    assert score_quality(empty, labels).count() == 0


def test_likelihood(docs, empty):
    found = score_texts(docs, F.col("doc_id") < 8).collect()
    assert len(found) == len(ODD)
    assert all(r.score < 0 and r.base_score < 0 for r in found)
    assert {r.doc_id: r.n_tokens for r in found if r.doc_id != 6} == {i: len((t or "").split()) + 1 for i, t in ODD if i != 6}
    assert score_texts(empty, F.lit(True)).count() == 0


def test_likelihood_of_rare_words(docs, monkeypatch):
    """Words outside the lexicon are scored like those in it, and base scores equal a direct count."""
    learnt = F.col("doc_id") < 8
    full = sorted(map(tuple, score_texts(docs, learnt).collect()))
    monkeypatch.setattr(suffix_tree, "LEXICON_WORDS", 40)
    split = sorted(map(tuple, score_texts(docs, learnt).collect()))
    assert [r[:4] for r in full] == [r[:4] for r in split]
    assert [r[4:] for r in split] == [pytest.approx(r[4:], rel=1e-5) for r in full]
    tokens = [(i, [*(t or "").lower().split(), None]) for i, t in ODD]
    counts = Counter(w for i, ws in tokens if i < 8 for w in ws)
    size = sum(counts.values()) + 0.1 * (len(counts) + 1)
    wanted = sorted((i, len(ws), sum(w in counts for w in ws), sum(math.log10((counts[w] + 0.1) / size) for w in ws)) for i, ws in tokens)
    assert sorted((*r[:3], r[4]) for r in split) == [pytest.approx(w) for w in wanted]


def test_likelihood_does_not_depend_on_chunks(spark, monkeypatch):
    """A favourite follower counts over the whole corpus, also where single chunks favour others."""
    rows = [(i, " ".join(f"key {'lock' if j % 5 < 2 else f'odd{i}'}" for j in range(20))) for i in range(30)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    whole = sorted(map(tuple, score_texts(texts, F.lit(True)).collect()))
    monkeypatch.setattr(suffix_tree, "CHUNK_BYTES", 100)
    monkeypatch.setattr(suffix_tree, "PART_BYTES", 1000)
    monkeypatch.setattr(suffix_tree, "MERGED_PAIRS", 10)
    cut = sorted(map(tuple, score_texts(texts, F.lit(True)).collect()))
    assert [r[:4] for r in cut] == [r[:4] for r in whole]
    assert [r[4:] for r in cut] == [pytest.approx(r[4:], rel=1e-5) for r in whole]


def test_likelihood_after_several_words(spark):
    """What follows depends on the second word back, and no follower is more frequent than the others."""
    ends = ["north", "south", "east", "west"]
    rows = [(i, f"{'abcd'[i % 4]} goes {ends[i % 4]}") for i in range(80)] + [(100 + i, f"a goes {w}") for i, w in enumerate(ends)]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert all(found[100] > found[100 + i] + 1 for i in (1, 2, 3))


@pytest.mark.parametrize("at_once", [300_000, 500])
def test_word_contexts_equal_a_direct_count(monkeypatch, at_once):
    """Each token's chance equals that of a plain walk from the shortest context to the longest."""
    monkeypatch.setattr(suffix_tree, "COUNTED_TOKENS", at_once)
    rng = np.random.default_rng(5)
    words = np.where(rng.random(3000) < 0.6, np.arange(3000) % 7, rng.integers(0, 12, 3000)).astype(np.int32)
    after, before, learnt = words[3:], np.stack([words[2:-1], words[1:-2], words[:-3]]), rng.random(2997) < 0.8
    a, b = suffix_tree.follow(after, before, learnt)
    followers = [defaultdict(Counter) for _ in range(4)]
    for i in np.flatnonzero(learnt):
        for length in (1, 2, 3):
            followers[length][tuple(before[:length, i])][after[i]] += 1
    for i in range(0, 2997, 7):
        p, shorter = 0.01, None
        for length in (1, 2, 3):
            own = followers[length][tuple(before[:length, i])]
            seen = sum(own.values())
            if seen < 2:
                break
            gain = sum(n * math.log(n / seen / (shorter[w] / sum(shorter.values()))) for w, n in own.items()) if shorter else math.inf
            if gain >= suffix_tree.LEAST_GAIN:
                p, shorter = (own[after[i]] + len(own) * p) / (seen + len(own)), own
        assert a[i] + b[i] * 0.01 == pytest.approx(p)


def test_hashing_words_takes_little_memory(monkeypatch):
    """Hashing a long run of text takes a few bytes for each of its own, and cutting the run changes no hash."""
    joined, starts, ends, _ = words.split_words([LONG.encode()] * 80, words.SPACE_SPLIT)
    tracemalloc.start()
    try:
        hashes = words.hash_words(joined, starts, ends)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 8 * len(joined)
    monkeypatch.setattr(words, "HASHED_BYTES", 10)
    assert (words.hash_words(joined[: ends[999] + 1], starts[:1000], ends[:1000]) == hashes[:1000]).all()


def test_spelling_keeps_rare_contexts():
    """A context counts by how clearly it predicts, however many other bytes the corpus holds."""
    own = suffix_tree._spelling([b"qzx%d" % i for i in range(10)])
    for others in (0, 3_000_000):
        keys, n = np.unique(own, return_counts=True)
        # Ten words among millions that share none of their contexts.
        keys, n = np.append(keys, np.uint64(0x6162636465)), np.append(n, others)
        p = suffix_tree.refine(keys, n, np.full(len(keys), 1 / 256), range(2, suffix_tree.DEPTH + 1))
        assert p[keys & np.uint64(0xFFFFFF) == np.uint64(0x717A78)] > 0.9


def test_page_text(spark):
    page = (
        "<html><head><title>t</title></head><body><nav>menu</nav><article><h1>A &amp; B</h1><p>one\n two<p>three<br>four"
        "<div class='ad'>buy</div><script>var a='</p>';</script></article><footer>f</footer>"
    )
    plain = "<body><div class='sidebar'>s</div><div><p>{}</p></div><div id='comments'><p>c</p></div></body>"
    rows = [(1, "http://a.example/1", page), (2, "http://b.example/1", plain.format("x")), (3, "http://b.example/2", plain.format("y")), (4, None, None), (5, "bad", "")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "A & B\none two\nthree four", 2: "x", 3: "y", 4: "", 5: ""}


def test_page_text_of_mixed_templates(spark):
    """Pages of one host keep their text whichever element holds it."""
    bodies = ["<article><p>a</p></article>", "<main><p>b</p></main>", "<div class='post'><p>c</p></div>", "<div><p>d</p></div>", "<div><p>e</p></div>"]
    rows = [(i, None, f"<body><nav>menu</nav>{b}<footer>f</footer>") for i, b in enumerate(bodies)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(found, key=lambda r: r.page_id)] == list("abcde")


ARTICLE = "<article><h1>Title {0}</h1><p>{0} first</p></article>"


@pytest.mark.parametrize(
    "page, text",
    [
        *(("<body class='%s'><nav>menu</nav>%s<footer>f</footer></body>" % (c, ARTICLE), "Title {0}\n{0} first") for c in ("no-sidebar", "right-sidebar", "header-fixed", "search-enabled")),
        ("<body><form id='aspnetForm'><div class='menu'>menu</div>" + ARTICLE + "</form></body>", "Title {0}\n{0} first"),
        ("<body><form><div class='menu'>menu</div><div><p>{0} one</p></div></form></body>", "{0} one"),
        ("<body><article><p>{0}</p><section id='search'><h2>Search</h2><p>about {0}</p></section><div class='share'>share</div></article></body>", "{0}\nSearch\nabout {0}"),
        ("<body><div class='menu'>menu</div><div><p>" + "same " * 60 + "{0}</p></div><div><div class='views'>{1}</div></div></body>", "same " * 60 + "{0}\n{1}"),
        ("<body>" + ARTICLE + "<article><h2>Teaser</h2></article></body>", "Title {0}\n{0} first"),
    ],
)
def test_class_names_are_only_hints(spark, page, text):
    rows = [(i, "http://a.example/x", page.format(f"text{i}", i)) for i in range(3)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: text.format(f"text{i}", i) for i in range(3)}


def test_url_verdicts(spark):
    urls = ["http://M.x.Example.com/en/1?q", "http://example.com/de/1", "http://a.net/es/2#t", "http://notexample.com", None, "nonsense", "https://q.org/a/b/c"]
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("net/es/", "block")]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in sorted(found, key=lambda r: r.page_id)] == [
        ("m.x.example.com", "/en/1", "example.com/en/", "block"), ("example.com", "/de/1", "com/", "allow"), ("a.net", "/es/2", "net/es/", "block"),
        ("notexample.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("q.org", "/a/b/c", None, "allow"),
    ]


def test_labelled_urls_reject_a_template(spark):
    """Blocked adverts and good articles of one host; no rule covers them."""
    pages = [f"http://site.org/{kind}/{i}/view" for kind in ("advert", "article") for i in range(40)] + ["http://other.org/advert/1/view"]
    labels = [(u.replace("/view", "/view?seen"), "advert" in u) for u in pages[:80:2]] + [("nonsense", True), (None, True), (pages[0], None)]
    found = judge_urls(
        spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), [("com/", "allow")],
        labelled=spark.createDataFrame(labels, "url string, blocked boolean"),
    ).collect()
    assert len(found) == len(pages)
    assert {r.page_id for r in found if r.verdict == "block"} == set(range(40))
