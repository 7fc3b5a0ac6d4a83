"""N-gram Jaccard join by MinHash prefixes.

Every text becomes the set of its five-word shingles and a MinHash signature.
The signature is cut into trees; a tree sorts texts by a prefix of its
MinHash values, so texts under one prefix are candidates.  All prefixes have one
length, the longest at which texts at the similarity threshold meet in at least one
tree with the target recall.  Candidates are then compared exactly by their shingle
sets.

Equal sets are collapsed to one class before the trees, so a third of the
corpus may be copies of one text.  Texts that are connected by candidates are
compared in blocks of bounded size, and comparisons leave a task as sums and
spanning links, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamelake.llm.storage import stored, use_small_batches
from gamelake.llm.words import ALNUM_SPLIT, hash_words, mix, slices, split_words
from gamelake.operators.components import connected_components

TREES = 20
DEEPEST = 8
#: Texts of a connected group that one task compares with as many others.
BLOCK = 512


def prefix_length(threshold: float, recall: float, trees: int = TREES, deepest: int = DEEPEST) -> int:
    """The longest prefix at which a pair at ``threshold`` meets in some tree with probability ``recall``."""
    for length in range(deepest, 0, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    raise ValueError("no prefix reaches the recall; use more trees")


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs of letters and digits in lower case.  A text of fewer words
    than a shingle is one shingle; a text without words has none.
    """
    for _, raw in slices([t.lower() if t else t for t in texts]):
        joined, starts, ends, first = split_words(raw, ALNUM_SPLIT)
        hashes = hash_words(joined, starts, ends)
        n = max(len(hashes) - words + 1, 0)
        grams = np.zeros(n, dtype=np.uint64)
        for k in range(words):
            grams = mix(grams * np.uint64(31) + hashes[k : k + n] + np.uint64(k))
        for lo, hi in zip(first[:-1], first[1:]):
            if hi - lo >= words:
                yield np.unique(grams[lo : hi - words + 1])
            elif hi > lo:
                yield mix(np.bitwise_xor.reduce(mix(hashes[lo:hi] + np.arange(1, hi - lo + 1, dtype=np.uint64)), keepdims=True))
            else:
                yield np.zeros(0, dtype=np.uint64)


def _set_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that name a shingle set, as two signed 64-bit columns."""
    low = [int(np.sum(mix(s), dtype=np.uint64)) if len(s) else 0 for s in sets]
    high = [int(np.bitwise_xor.reduce(mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)))) if len(s) else 0 for s in sets]
    return np.array(low, dtype=np.uint64).view(np.int64), np.array(high, dtype=np.uint64).view(np.int64)


def _signer(words: int, trees: int, length: int):
    seeds = mix(np.arange(1, trees * length + 1, dtype=np.uint64))
    factors, shifts = seeds | np.uint64(1), mix(seeds)

    def sign(sets: list[np.ndarray]) -> np.ndarray:
        """One key per text and tree: the hash of the tree's MinHash prefix."""
        filled = [i for i, s in enumerate(sets) if len(s)]
        keys = np.zeros((len(sets), trees), dtype=np.uint64)
        if not filled:
            return keys
        flat = np.concatenate([sets[i] for i in filled])
        cuts = np.concatenate([[0], np.cumsum([len(sets[i]) for i in filled])[:-1]])
        for tree in range(trees):
            key = np.full(len(filled), tree + 1, dtype=np.uint64)
            for k in range(tree * length, (tree + 1) * length):
                # The high half of a product is a well-mixed order of the shingles.
                low = np.minimum.reduceat(((flat * factors[k] + shifts[k]) >> np.uint64(32)).astype(np.uint32), cuts)
                key = mix(key * np.uint64(31) + low)
            keys[filled, tree] = key
        return keys

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for at in range(0, len(texts), 512):
                sets = list(shingle_sets(texts[at : at + 512], words))
                low, high = _set_keys(sets)
                yield batch[["place", "named"]].iloc[at : at + 512].assign(
                    low=low, high=high, size=[len(s) for s in sets], keys=list(sign(sets).view(np.int64))
                )

    return run


def _set_reader(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.iloc[at : at + 512]
                sets = list(shingle_sets(part["text"].tolist(), words))
                low, high = _set_keys(sets)
                same = (low == part["low"].to_numpy()) & (high == part["high"].to_numpy())
                part = part.assign(shingles=[s.tobytes() for s in sets])[same]
                yield part[["node", "component", "copies", "shingles"]]

    return run


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of shared elements of every set of ``left`` with every set of ``right``."""
    flat_l, flat_r = np.concatenate(left), np.concatenate(right)
    own_l = np.repeat(np.arange(len(left)), [len(s) for s in left])
    own_r = np.repeat(np.arange(len(right)), [len(s) for s in right])
    shared = np.intersect1d(flat_l, flat_r)
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    if not len(shared):
        return counts
    at_l, at_r = np.searchsorted(shared, flat_l), np.searchsorted(shared, flat_r)
    ok_l = shared[np.minimum(at_l, len(shared) - 1)] == flat_l
    ok_r = shared[np.minimum(at_r, len(shared) - 1)] == flat_r
    at_l, own_l, at_r, own_r = at_l[ok_l], own_l[ok_l], at_r[ok_r], own_r[ok_r]
    by_l, by_r = np.argsort(at_l, kind="stable"), np.argsort(at_r, kind="stable")
    at_l, own_l, at_r, own_r = at_l[by_l], own_l[by_l], at_r[by_r], own_r[by_r]
    width = 4096
    for lo in range(0, len(shared), width):
        a, b = np.searchsorted(at_l, [lo, lo + width]), np.searchsorted(at_r, [lo, lo + width])
        n = min(width, len(shared) - lo)
        x, y = np.zeros((len(left), n), np.float32), np.zeros((len(right), n), np.float32)
        x[own_l[a[0] : a[1]], at_l[a[0] : a[1]] - lo] = 1
        y[own_r[b[0] : b[1]], at_r[b[0] : b[1]] - lo] = 1
        counts += x @ y.T
    return counts


def _comparer(threshold: float):
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        """Links of one pair of blocks: per text the copies it links to, and one link that connects it."""
        pair = pair.drop_duplicates("node").sort_values("node")
        first = pair[pair["block"] == pair["block_a"]]
        second = pair[pair["block"] == pair["block_b"]]
        if not len(first) or not len(second) or len(pair) < 2:
            return pd.DataFrame({"node": [], "links": [], "other": []}).astype("int64")
        left = [np.frombuffer(s, dtype=np.uint64) for s in first["shingles"]]
        same = first["block"].iloc[0] == second["block"].iloc[0]
        right = left if same else [np.frombuffer(s, dtype=np.uint64) for s in second["shingles"]]
        both = overlaps(left, right)
        total = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :] - both
        near = both >= threshold * total - 1e-6 * total
        if same:
            np.fill_diagonal(near, False)
        out = []
        for a, b, m in ((first, second, near), *([] if same else [(second, first, near.T)])):
            hit = m.any(axis=1)
            nodes, others = a["node"].to_numpy()[hit], b["node"].to_numpy()
            # Within a block every link is a candidate for the spanning links: follow them locally.
            out.append(pd.DataFrame({
                "node": nodes, "links": (m[hit] @ b["copies"].to_numpy()).astype("int64"), "other": others[m[hit].argmax(axis=1)],
            }))
        out.append(_spanning(first["node"].to_numpy(), second["node"].to_numpy(), near))
        return pd.concat(out, ignore_index=True).astype("int64")

    return compare


def _spanning(left: np.ndarray, right: np.ndarray, near: np.ndarray) -> pd.DataFrame:
    """Links (with no count of their own) that connect what ``near`` connects: at most one per text."""
    names = np.unique(np.concatenate([left, right]))
    group = np.arange(len(names))
    a, b = np.searchsorted(names, left), np.searchsorted(names, right)
    while True:
        before = group.copy()
        # Each text takes the lowest group among those it is near to, until none changes.
        low_a = np.where(near, group[b][None, :], len(names)).min(axis=1, initial=len(names))
        np.minimum.at(group, a, low_a)
        low_b = np.where(near, group[a][:, None], len(names)).min(axis=0, initial=len(names))
        np.minimum.at(group, b, low_b)
        group = group[group]
        if (group == before).all():
            break
    moved = group != np.arange(len(names))
    return pd.DataFrame({"node": names[moved], "links": 0, "other": names[group[moved]]})


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.995,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id, class_id, n_links``.

    Two texts are linked if the Jaccard similarity of their shingle sets is at
    least ``threshold``.  ``class_id`` is the smallest id that links lead to,
    ``n_links`` the number of other rows a row is linked to.  Null and empty
    texts, and texts without a letter or digit, have no shingles and link to
    nothing.  Repeated rows are copies of each other.  Rows with a null id are
    compared like others, and name a class only if none of its rows has an id:
    its ``class_id`` is then null.  Other columns are ignored.  An empty table
    gives no rows.
    """
    use_small_batches(docs.sparkSession)
    length = prefix_length(threshold, recall)
    number = F.col(id_col).cast("long")
    # Where a text is found again: by its id, or by its own hash if it has none.
    rows = docs.select(
        F.coalesce(number, F.xxhash64(text_col)).alias("place"), number.isNotNull().alias("named"), F.col(text_col).alias("text")
    )
    signed = stored(
        rows.mapInPandas(
            _signer(words, TREES, length), "place long, named boolean, low long, high long, size int, keys array<long>"
        ),
        "shingle-signatures",
    ).withColumn("doc_id", F.when(F.col("named"), F.col("place")))
    filled = signed.where("size > 0")
    classes = stored(
        filled.groupBy("low", "high")
        .agg(F.min("doc_id").alias("first_id"), F.min("place").alias("first_place"), F.count(F.lit(1)).alias("copies"))
        # Nodes are numbered by id, so the smallest node of a component has its smallest id.
        .orderBy(F.col("first_id").asc_nulls_last(), "first_place")
        .withColumn("node", F.monotonically_increasing_id()),
        "shingle-classes",
    )
    # One signed row for each class: copies have equal keys.
    heads = filled.join(classes, ["low", "high"]).where("place = first_place").select("node", "keys").dropDuplicates(["node"])
    leaves = stored(heads.select("node", F.explode("keys").alias("key")), "forest-leaves")
    shared = stored(
        leaves.groupBy("key").agg(F.min("node").alias("low_node"), F.max("node").alias("high_node"))
        .where("low_node < high_node").select("key", "low_node"),
        "forest-prefixes",
    )
    candidates = connected_components(leaves.join(shared, "key").select(F.col("node").alias("a"), F.col("low_node").alias("b")))

    links = _links(rows, classes, candidates, threshold, words)
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    placed = classes.join(groups, "node", "left").join(counted, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = classes.select(F.col("node").alias("component"), F.col("first_id").alias("class_id"))
    named = stored(
        placed.join(names, "component")
        .select("low", "high", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")),
        "near-named",
    )
    grouped = filled.select("doc_id", "low", "high").join(named, ["low", "high"]).select("doc_id", "class_id", "n_links")
    empty = signed.where("size = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return grouped.unionByName(empty)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` without those that nearly repeat another: of each class, the row with the smallest id stays.

    Rows are told apart by a number of their own, so repeated and null ids do no
    harm; a row without an id stays only if no row of its class has one.
    """
    row = "row_number"
    while row in docs.columns:
        row += "_"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    linked = near_duplicates(numbered, id_col=row, **settings).where("n_links > 0")
    ids = numbered.select(F.col(row).alias("doc_id"), F.col(id_col).alias("own_id"))
    linked = stored(linked.join(ids, "doc_id"), "near-rows")
    first = linked.groupBy("class_id").agg(F.min(F.struct(F.col("own_id").isNull(), "own_id", "doc_id"))["doc_id"].alias("stays"))
    # Joined by row, never by class: a class may hold any share of the rows.
    gone = linked.join(first, F.col("doc_id") == F.col("stays"), "left_anti").select(F.col("doc_id").alias("gone"))
    gone = stored(gone, "near-copies").hint("merge")
    return numbered.join(gone, numbered[row] == gone["gone"], "left_anti").select(*docs.columns)


def _links(rows: DataFrame, classes: DataFrame, candidates: DataFrame, threshold: float, words: int) -> DataFrame:
    """Compare the texts of each candidate group exactly: ``node, links, other``."""
    wanted = stored(candidates.join(classes, "node").select("node", "component", "copies", "low", "high", "first_place"), "compared")
    sets = stored(
        # Grows with the corpus: one plan at every size, never a broadcast.
        rows.join(wanted.hint("merge"), rows["place"] == wanted["first_place"])
        .select("node", "component", "copies", "low", "high", "text")
        .mapInPandas(_set_reader(words), "node long, component long, copies long, shingles binary"),
        "shingle-sets",
    )
    blocks = wanted.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = sets.join(stored(blocks, "blocks"), "component").withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    pairs = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", "node", "copies", "shingles", "block",
        F.least("block", "with").alias("block_a"), F.greatest("block", "with").alias("block_b"),
    )
    found = pairs.groupBy("component", "block_a", "block_b").applyInPandas(_comparer(threshold), "node long, links long, other long")
    return stored(found, "near-links")
