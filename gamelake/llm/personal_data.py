"""Personal data: fixed patterns, and a linear-chain conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and telephone
numbers in their usual forms.  The random field reads the words around digits
and at signs by their shapes, and adds further spans, such as telephone numbers
without a country code.  It learns from a small table of labelled lines and
decodes many word sequences at once by Viterbi's algorithm in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamelake.llm.storage import use_small_batches

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, str]

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only, so long runs cost linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Made-up lines that teach the random field; ``{kind:text}`` marks a span.
LABELLED_LINES = """
call me at {phone:(415) 555-0142} after six
my number is {phone:415-555-0199} and hers {phone:415-555-0121}.
phone {phone:020 7946 0958} or write
tel. {phone:(030) 5550 1234}, office hours only
mobile {phone:555-010-4477} please
fax: {phone:212.555.0147} attention billing
reach us on {phone:+1 (212) 555-0175} today
the desk answers {phone:+44 20 7946 0321} daily
write to {email:jane.roe@mail.example.org} for details
contact {email:j_smith42@example.com}, thanks
mail {email:müller@post.example.de} or visit
ask {email:josé.p@correo.example.es}. Then wait
her address {email:anaïs@exemple.example.fr} changed
the host {ip:203.0.113.77} was down
from {ip:198.51.100.4} to {ip:192.0.2.18} again
paid with {card:4111 1111 1111 1111} yesterday
card {card:5500005555555559} was charged
use {card:4012-8888-8888-1881} instead
the account 4929348385146307 is not a card
order 8823190047261534 shipped on Monday
reference 7536784127813051 and 1219538112535717.
version 2.0 of the licence
released under version 3.0.1 in 2019
on 2021-04-17 at 12:30 they met
between 1990 and 1995, about 250 people
section 4.2.1 lists 12 items
a total of 1,250.75 was paid
token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" in the file
key = "2c26b46b68ffc68ff99b453c1d304134" was removed
chapter 7 page 113 line 20
the score was 21-17 in 2004
id 20240117 row 55 of 9000
see @everyone and @home for news
ratio 3:1 or 0.75 at most
call 911 or 112 now
isbn 978-3-16-148410-0 second edition
room 555 floor 12 block 0142
from 10-20 to 30-40 percent
value 1.2.3 then 4.5.6 then 7
""".strip().splitlines()

#: Characters of context read on each side of a digit or at sign.
CONTEXT = 32
_TRIGGER = re.compile(r"[0-9@]+")
_WORD = re.compile(r"\S+")
_EDGE = "\"'.,;:!?<>[]{}|*#$%&="
_SHAPE = [(re.compile(p), r) for p, r in ((r"[^\W\d_]+", "a"), (r"\d{9,}", "N"), (r"\d{5,8}", "M"))]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of every pattern match, by start and then by kind."""
    found: list[Span] = []
    last = 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < m.start():
                found.append((start, m.end(), "email"))
                last = m.end()
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def sequences(text: str) -> Iterator[list[tuple[int, int]]]:
    """Word spans of each stretch of text around digits and at signs."""
    regions: list[list[int]] = []
    for m in _TRIGGER.finditer(text):
        lo, hi = max(0, m.start() - CONTEXT), min(len(text), m.end() + CONTEXT)
        if regions and lo <= regions[-1][1]:
            regions[-1][1] = hi
        else:
            regions.append([lo, hi])
    done = 0
    for lo, hi in regions:
        while lo > done and not text[lo - 1].isspace():
            lo -= 1
        while hi < len(text) and not text[hi].isspace():
            hi += 1
        done = hi
        if words := [m.span() for m in _WORD.finditer(text, max(lo, 0), hi)]:
            yield words


def _shape(word: str) -> str:
    """The word's form: letters as ``a``, short digit runs by length, the rest as it is."""
    core = word.strip(_EDGE)[:64]
    for pattern, name in _SHAPE:
        core = pattern.sub(name, core)
    return re.sub(r"\d", "9", core)[:24]


def features(words: list[str]) -> list[list[str]]:
    """Names of the features of each word of a sequence."""
    shapes = ["<", *map(_shape, words), ">"]
    out = []
    for i, word in enumerate(words, 1):
        digits = re.sub(r"\D", "", word)
        own = [f"shape {shapes[i]}", f"before {shapes[i - 1]}", f"after {shapes[i + 1]}", f"digits {min(len(digits), 20)}", "any"]
        if "@" in word.strip(_EDGE)[1:]:
            own.append("at, dot" if "." in word.split("@")[-1][1:-1] else "at")
        if len(digits) >= 14:
            own.append("luhn" if passes_luhn(digits[:40]) else "no luhn")
        if not digits and "@" not in word:
            own.append("plain")
        out.append(own)
    return out


class ChainField:
    """A linear-chain conditional random field with begin and inside tags for each kind."""

    tags = ["O", *(f"{p}-{k}" for k in KINDS for p in "BI")]

    def __init__(self, tokens: list[list[list[str]]], tags: list[list[str]], steps: int = 300, penalty: float = 0.003):
        names = sorted({f for s in tokens for t in s for f in t})
        self.index = {f: i for i, f in enumerate(names)}
        k = len(self.tags)
        self.weights, self.moves = np.zeros((len(names) + 1, k)), np.zeros((k + 1, k))
        ids, mask = self._pad(tokens)
        want = np.zeros((*mask.shape, k))
        for b, own in enumerate(tags):
            want[b, np.arange(len(own)), [self.tags.index(t) for t in own]] = 1
        pairs = np.concatenate([want[:, :1].sum(axis=(0, 1))[None], np.einsum("bti,btj->ij", want[:, :-1], want[:, 1:])])
        memory = [[np.zeros_like(p), np.zeros_like(p)] for p in (self.weights, self.moves)]
        for step in range(1, steps + 1):
            single, double = self._expected(ids, mask)
            slopes = [np.zeros_like(self.weights), double - pairs + penalty * len(tokens) * self.moves]
            np.add.at(slopes[0], ids, (single - want)[:, :, None, :])
            slopes[0] += penalty * len(tokens) * self.weights
            slopes[0][-1] = 0
            for value, slope, (mean, square) in zip((self.weights, self.moves), slopes, memory):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def _pad(self, tokens: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        longest, most = max(map(len, tokens)), max(len(t) for s in tokens for t in s)
        ids = np.full((len(tokens), longest, most), len(self.index))
        for b, sequence in enumerate(tokens):
            for t, own in enumerate(sequence):
                known = [self.index[f] for f in own if f in self.index]
                ids[b, t, : len(known)] = known
        return ids, np.arange(longest)[None, :] < np.array([len(s) for s in tokens])[:, None]

    def _expected(self, ids: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected tags of each word, and expected moves between tags."""
        scores = self.weights[ids].sum(axis=2)
        fore, back = np.zeros_like(scores), np.zeros_like(scores)
        fore[:, 0] = scores[:, 0] + self.moves[0]
        for t in range(1, scores.shape[1]):
            new = np.logaddexp.reduce(fore[:, t - 1, :, None] + self.moves[1:], axis=1) + scores[:, t]
            fore[:, t] = np.where(mask[:, t, None], new, fore[:, t - 1])
        for t in range(scores.shape[1] - 2, -1, -1):
            new = np.logaddexp.reduce(self.moves[1:] + (scores[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(mask[:, t + 1, None], new, 0)
        total = np.logaddexp.reduce(fore[:, -1], axis=1)
        single = np.exp(fore + back - total[:, None, None]) * mask[:, :, None]
        ahead = (scores + back)[:, 1:, None, :] + self.moves[1:] + fore[:, :-1, :, None] - total[:, None, None, None]
        double = (np.exp(np.minimum(ahead, 0)) * mask[:, 1:, None, None]).sum(axis=(0, 1))
        return single, np.concatenate([single[:, 0].sum(axis=0)[None], double])

    def decode(self, tokens: list[list[list[str]]]) -> list[list[str]]:
        """The likeliest tags of each sequence."""
        out: list[list[str]] = [[] for _ in tokens]
        order = sorted(range(len(tokens)), key=lambda i: len(tokens[i]))
        at = 0
        while at < len(order):
            # Sequences of similar length share a matrix of bounded size.
            end = at + 1
            while end < len(order) and len(tokens[order[end]]) * (end + 1 - at) <= 20_000:
                end += 1
            part = order[at:end]
            ids, mask = self._pad([tokens[i] for i in part])
            scores = self.weights[ids].sum(axis=2)
            best, came = scores[:, 0] + self.moves[0], np.zeros(scores.shape, dtype=np.int8)
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.moves[1:]
                came[:, t] = np.where(mask[:, t, None], ways.argmax(axis=1), np.arange(len(self.tags)))
                best = np.where(mask[:, t, None], ways.max(axis=1) + scores[:, t], best)
            now = best.argmax(axis=1)
            path = np.zeros(mask.shape, dtype=int)
            for t in range(scores.shape[1] - 1, -1, -1):
                path[:, t] = now
                now = came[np.arange(len(part)), t, now]
            for row, i in zip(path, part):
                out[i] = [self.tags[k] for k in row[: len(tokens[i])]]
            at = end
        return out


def read_labelled(lines: list[str]) -> tuple[list[str], list[list[Span]]]:
    """Texts and spans of lines that mark each span as ``{kind:text}``."""
    texts, spans = [], []
    for line in lines:
        text, own = "", []
        for part in re.split(r"(\{\w+:[^}]*\})", line):
            if part.startswith("{"):
                kind, inner = part[1:-1].split(":", 1)
                own.append((len(text), len(text) + len(inner), kind))
                text += inner
            else:
                text += part
        texts.append(text)
        spans.append(own)
    return texts, spans


def train_field(texts: list[str], spans: list[list[Span]]) -> ChainField:
    """Learn from labelled texts; words that overlap a span carry its tags."""
    tokens, tags = [], []
    for text, own in zip(texts, spans):
        for words in sequences(text):
            row = []
            for lo, hi in words:
                hit = next((s for s in own if lo < s[1] and hi > s[0]), None)
                row.append("O" if hit is None else f"{'B' if lo <= hit[0] else 'I'}-{hit[2]}")
            tokens.append(features([text[lo:hi] for lo, hi in words]))
            tags.append(row)
    return ChainField(tokens, tags)


def find_spans(field: ChainField, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and the spans that the random field adds apart from them."""
    base = [pattern_spans(t) for t in texts]
    where = [(i, words) for i, t in enumerate(texts) for words in sequences(t)]
    added: list[list[Span]] = [[] for _ in texts]
    tagged = field.decode([features([texts[i][lo:hi] for lo, hi in words]) for i, words in where]) if where else []
    for (i, words), tags in zip(where, tagged):
        runs: list[list] = []
        for (lo, hi), tag in zip(words, tags):
            if tag[0] == "B" or tag[0] == "I" and not (runs and runs[-1][3]):
                runs.append([lo, hi, tag[2:], True])
            elif tag[0] == "I":
                runs[-1][1] = hi
            elif runs:
                runs[-1][3] = False
        for lo, hi, kind, _ in runs:
            inner = texts[i][lo:hi]
            lo, hi = lo + len(inner) - len(inner.lstrip(_EDGE)), hi - len(inner) + len(inner.rstrip(_EDGE))
            if lo < hi and not any(lo < e and hi > s for s, e, _ in base[i]):
                added[i].append((lo, hi, kind))
    return list(zip(base, added))


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for lo, hi, kind in sorted(spans):
        if lo >= done:
            out += [text[done:lo], f"[{kind.upper()}]"]
        done = max(done, hi)
    return "".join([*out, text[done:]])


def find_personal_data(
    docs: DataFrame, labelled: list[str] = LABELLED_LINES, masked: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``base_spans`` and ``added_spans`` to every row: arrays of ``(start, end, kind)``.

    Positions count characters from 0, ends are exclusive.  With ``masked`` the
    text column has each span replaced by its kind.  Null texts stay null and have no
    spans.  All other columns pass through, except ones of the two new names,
    which are replaced.  Rows are independent, so repeated ones get equal results.
    """
    use_small_batches(docs.sparkSession)
    field = docs.sparkSession.sparkContext.broadcast(train_field(*read_labelled(labelled)))
    docs = docs.drop("base_spans", "added_spans")
    span = "array<struct<start:int,end:int,kind:string>>"

    @F.pandas_udf(f"base {span}, added {span}, text string")
    def read(texts: pd.Series) -> pd.DataFrame:
        out = []
        values = texts.tolist()
        for at in range(0, len(values), 256):
            part = values[at : at + 256]
            for text, (base, added) in zip(part, find_spans(field.value, [t or "" for t in part])):
                shown = mask(text, base + added) if masked and text else None
                out.append(([dict(zip(("start", "end", "kind"), s)) for s in base], [dict(zip(("start", "end", "kind"), s)) for s in added], shown))
        return pd.DataFrame(out, columns=["base", "added", "text"])

    # One result column, so that the text is read once for all that is taken from it.
    read_once = docs.withColumn("_read", F.explode(F.array(read(text_col))))
    keep = [F.coalesce("_read.text", text_col).alias(c) if masked and c == text_col else F.col(c) for c in docs.columns]
    return read_once.select(*keep, F.col("_read.base").alias("base_spans"), F.col("_read.added").alias("added_spans"))
