"""Main text of web pages by wrappers: union-free regular expressions learnt per host.

A page is a stream of structural tags and text slots.  Neighbouring repeats in it
become one repeated group.  Streams of the same host are aligned one after the
other: what matches stays, what only some pages have becomes optional.  The
result describes the host's pages, and each of its text slots has a place
among the open elements, and either one text on all pages or text that varies.
Slots within menus, adverts, forms and the like are left out; of the others, those
in the article make up the main text, or, on pages without an article element,
those whose text varies between pages.

Class names are hints about the element that bears them, not about the page: they
don't count on the body, on elements around an article, or on ones that hold the
whole page.  Within an article, names of page furniture count only for text that
recurs on other pages.

Streams are merged within each task first, so a host costs a merge one wrapper
for each task, however many pages it has.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import md5

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelake.llm.storage import stored, use_small_batches
from gamelake.llm.url_templates import split_url

SLOT = "#"
#: Elements that enclose others; slots are placed by them.
CONTAINERS = frozenset(
    "html head body title div section article main nav header footer aside form ul ol dl table figure blockquote"
    " details dialog fieldset select button noscript template menu search".split()
)
#: Elements that begin a new block of text but need no end tag.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr address figcaption caption legend option summary".split())
#: Elements whose content is not markup.
_RAW = "script|style|textarea|iframe|svg|object|xmp|noembed|noframes"
#: Elements and words in class, id or role that mark what is not main text.
OUTSIDE = frozenset("head title nav footer aside form select button noscript template menu search dialog".split())
#: Text beside the article that differs from page to page, and furniture that most pages of a host share.
BESIDE = "ads?|adverts?|advertisement|sponsor(?:ed)?|promo|comments?|replies|respond|disqus|related|recommended|share|sharing|social"
FURNITURE = (
    "banner|sidebar|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|cookies?|consent|notice|popup|modal|newsletter|"
    "subscribe|widget|login|signup|search|pagination|toolbar"
)
BESIDE_NAMES = re.compile(rf"(?:^|[\W_])(?<!no-)(?:{BESIDE})(?:$|[\W_])")
OUTSIDE_NAMES = re.compile(rf"(?:^|[\W_])(?<!no-)(?:{BESIDE}|{FURNITURE})(?:$|[\W_])")
ARTICLE_NAMES = re.compile(r"(?:^|[\W_])(?:article|articlebody|main|post|entry|story)(?:$|[\W_])")

_MARKUP = re.compile(
    rf"<!--.*?(?:--!?>|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _tokens(page: str) -> Iterator[tuple[str, str, list]]:
    """``(tag, text, open elements)``: structural tags without text, and text blocks without tag, in page order."""
    open_elements: list[list[str]] = []
    text: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[str, str, list]]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            yield "", joined, list(open_elements)

    for m in _MARKUP.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "br":
            text.append(" ")
        elif name in BLOCKS:
            yield from flush()
            yield f"<{m['end']}{name}>", "", open_elements
        elif name in CONTAINERS:
            yield from flush()
            yield f"<{m['end']}{name}>", "", open_elements
            if not m["end"]:
                named = " ".join(filter(None, (v for g in _NAMED.findall(m["rest"]) for v in g))).lower()
                open_elements.append([name, named.replace(">", " ")])
            else:
                for i in range(len(open_elements) - 1, -1, -1):
                    if open_elements[i][0] == name:
                        del open_elements[i:]
                        break
    text.append(page[at:])
    yield from flush()


def blocks(page: str) -> Iterator[tuple[str, str, int]]:
    """``(place, text, article)`` of each text block, and ``(tag, "", 0)`` for each structural tag, in page order.

    A place lists the open containers with their class, id and role; those around
    an article or around all text of the page are plain ``div``.  ``article``
    numbers the outermost article elements from 1.
    """
    found = list(_tokens(page))
    paths = [path for _, text, path in found if text and not any(name == "head" for name, _ in path)]
    # Elements are told apart by identity: one list object for each.
    held = Counter(id(element) for path in paths for element in path)
    around = {key for key, n in held.items() if n == len(paths)}
    for path in paths:
        inner = next((i for i, (name, _) in enumerate(path) if name == "article"), None)
        inner = next((i for i, (name, _) in enumerate(path) if name == "main"), 0) if inner is None else inner
        around.update(map(id, path[:inner]))
    articles: dict[int, int] = {}
    for tag, text, path in found:
        if not text:
            yield tag, "", 0
            continue
        article = next((id(e) for e in path if e[0] == "article"), None)
        place = ("div" if id(e) in around and e[0] not in ("article", "main") else " ".join(e).strip() for e in path)
        yield ">".join(place), text, articles.setdefault(article, len(articles) + 1) if article else 0


def stream(found: list[tuple[str, str, int]]) -> list:
    """The page's tokens: tags, and slots with their places; neighbouring repeats are folded."""
    return fold([f"{SLOT}{place}" if text else place for place, text, _ in found if text or not place.startswith("</")])


def fold(tokens: list, longest: int = 6) -> list:
    """Replace neighbouring repeats of up to ``longest`` tokens by ``["+", tokens]``."""
    for size in range(1, longest + 1):
        out, i = [], 0
        while i < len(tokens):
            unit, end = tokens[i : i + size], i + size
            while len(unit) == size and tokens[end : end + size] == unit:
                end += size
            if end > i + size:
                out.append(unit[0] if size == 1 and unit[0][0] == "+" else ["+", unit])
                i = end
            else:
                out.append(tokens[i])
                i += 1
        tokens = out
    return tokens


def align(wrapper: list, other: list) -> list:
    """One wrapper for both: elements are ``[token, optional]``.

    What only one side has becomes optional; a token and its repetition match as the repetition.
    """
    def core(token) -> str:
        while token[0] == "+" and len(token[1]) == 1:
            token = token[1][0]
        return json.dumps(token)

    a, b = [core(t) for t, _ in wrapper], [core(t) for t, _ in other]
    out = []
    for kind, i, j, k, n in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [[max(x, y, key=lambda t: t[0] == "+"), p or q] for (x, p), (y, q) in zip(wrapper[i:j], other[k:n])]
        else:
            # Slots and tags known as optional on one side are not repeated from the other.
            seen = set(a[i:j])
            out += [[t, True] for t, _ in wrapper[i:j]] + [[t, True] for (t, _), c in zip(other[k:n], b[k:n]) if c not in seen]
    return out


def slots(wrapper: list) -> set[str]:
    """Places of all text slots of a wrapper."""
    found, todo = set(), [t for t, _ in wrapper]
    while todo:
        token = todo.pop()
        if token[0] == "+":
            todo += token[1]
        elif token[0] == SLOT:
            found.add(token[1:])
    return found


def main_slots(wrapper: list, varying: set[str], fixed: set[str]) -> list[list[str]]:
    """The slots that hold main text, best first: a page's text is in the first group that it fills.

    ``varying`` are the slots with different texts on different pages, ``fixed``
    those with one text on several pages.
    """
    inside = []
    for place in slots(wrapper):
        elements = place.split(">") if place else []
        names = [e.split(" ", 1)[0] for e in elements]
        article = "article" in names
        # A header within the article holds its title.
        head = "header" in names and not (article and names.index("article") < names.index("header"))
        outside = BESIDE_NAMES if article and place not in fixed else OUTSIDE_NAMES
        if not (head or OUTSIDE.intersection(names) or any(outside.search(e.partition(" ")[2]) for e in elements)):
            inside.append((place, article, article or "main" in names, any(ARTICLE_NAMES.search(e.partition(" ")[2]) for e in elements)))
    groups = [sorted(i[0] for i in inside if i[rank]) for rank in (1, 2, 3)]
    groups.append(sorted(i[0] for i in inside if i[0] in varying) or sorted(i[0] for i in inside))
    return [g for g in groups if g]


def _note(texts: dict[str, str | None], place: str, text: str | None) -> None:
    """Remember a slot's text: its digest, ``=`` and the digest once several pages have it, ``None`` once it varies."""
    known = texts.setdefault(place, "")
    if known == "":
        texts[place] = text
    elif known is None or text is None or known.strip("=") != text.strip("="):
        texts[place] = None
    else:
        texts[place] = "=" + known.strip("=")


def _learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for each host of a task, with a text of each slot to see which vary."""
    wrappers: dict[str, list] = {}
    known: dict[str, set[str]] = defaultdict(set)
    texts: dict[str, dict[str, str | None]] = defaultdict(dict)

    def out() -> pd.DataFrame:
        rows = [(h, json.dumps(w), json.dumps(texts[h])) for h, w in wrappers.items()]
        return pd.DataFrame(rows, columns=["host", "wrapper", "texts"])

    for batch in batches:
        for host, page in zip(batch["host"], batch["page"]):
            found = list(blocks(page or ""))
            own_texts = defaultdict(md5)
            for place, text, _ in found:
                if text:
                    own_texts[place].update(text.encode("utf-8", "replace") + b"\n")
            for place, digest in own_texts.items():
                _note(texts[host], place, digest.hexdigest())
            tokens = stream(found)
            if (name := json.dumps(tokens)) not in known[host]:
                known[host].add(name)
                own = [[t, False] for t in tokens]
                wrappers[host] = align(wrappers[host], own) if host in wrappers else own
        if len(wrappers) > 5000:
            yield out()
            wrappers.clear(), known.clear(), texts.clear()
    yield out()


def _merge(parts: pd.DataFrame) -> tuple[list, dict]:
    wrapper, texts = None, {}
    for own, seen in sorted(zip(parts["wrapper"], parts["texts"])):
        wrapper = json.loads(own) if wrapper is None else align(wrapper, json.loads(own))
        for place, text in json.loads(seen).items():
            _note(texts, place, text)
    return wrapper or [], texts


def _merge_some(parts: pd.DataFrame) -> pd.DataFrame:
    wrapper, texts = _merge(parts)
    return pd.DataFrame({"host": parts["host"].iloc[:1], "wrapper": json.dumps(wrapper), "texts": json.dumps(texts)})


def _finish(parts: pd.DataFrame) -> pd.DataFrame:
    wrapper, texts = _merge(parts)
    varying = {place for place, text in texts.items() if text is None}
    chosen = main_slots(wrapper, varying, {place for place, text in texts.items() if text and text[0] == "="})
    return pd.DataFrame({"wrapper_host": parts["host"].iloc[:1], "places": json.dumps(chosen)})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``wrapper_host, places`` for ``pages (host, page)``: the main text slots of each host."""
    parts = stored(pages.select("host", "page").mapInPandas(_learn, "host string, wrapper string, texts string"), "wrapper-parts")
    some = parts.withColumn("deal", F.pmod(F.xxhash64("wrapper", "texts"), F.lit(64))).groupBy("host", "deal")
    merged = some.applyInPandas(_merge_some, "host string, wrapper string, texts string")
    return stored(merged.groupBy("host").applyInPandas(_finish, "wrapper_host string, places string"), "wrappers")


@F.pandas_udf(T.StringType())
def _extract(pages: pd.Series, places: pd.Series) -> pd.Series:
    chosen = {p: [frozenset(g) for g in json.loads(p)] for p in places.dropna().unique()}

    def main_text(page: str, groups: list[frozenset[str]]) -> str:
        found = [block for block in blocks(page) if block[1]]
        own = next(filter(None, ([b for b in found if b[0] in g] for g in groups)), [])
        # Further articles are teasers; the longest one is the page's own.
        sizes = Counter()
        for _, text, article in own:
            sizes[article] += len(text)
        longest = max(sizes, key=sizes.get, default=0)
        return "\n".join(text for _, text, article in own if article == longest)

    return pd.Series([main_text(page or "", chosen.get(own, [])) for page, own in zip(pages, places)], dtype=object)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, with one block on each line.

    Character references are decoded and white space within a block becomes one
    space.  Null and empty pages, and ones without main text, have an empty
    text.  Pages with a null or malformed URL form one host.  All other columns
    pass through, except one named ``text``, which is replaced.  Repeated rows
    are handled one by one; an empty table gives no rows.
    """
    host, _ = split_url(F.col(url_col))
    use_small_batches(pages.sparkSession)
    wrappers = host_wrappers(pages.select(host.alias("host"), F.col(html_col).alias("page")))
    own = [c for c in pages.columns if c != "text"]
    joined = pages.select(*own, host.alias("_host")).join(wrappers, F.col("_host") == F.col("wrapper_host"), "left")
    return joined.select(*own, _extract(html_col, "places").alias("text"))
