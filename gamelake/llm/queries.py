"""Each operator over a whole input folder, with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.llm.byte_bpe import encode_documents
from gamelake.llm.exact_dedup import exact_duplicates
from gamelake.llm.near_duplicates import near_duplicates
from gamelake.llm.neighbours import nearest_neighbours
from gamelake.llm.packing import pack
from gamelake.llm.page_text import extract_text
from gamelake.llm.personal_data import KINDS, find_personal_data
from gamelake.llm.phrases import mine_phrases
from gamelake.llm.quality import score_quality
from gamelake.llm.suffix_tree import score_texts
from gamelake.llm.tokenizer_files import BYTE_BPE, WORD_BPE, tokenizer_path
from gamelake.llm.toxicity import score_toxicity
from gamelake.llm.url_templates import judge_urls


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    return exact_duplicates(_table(spark, source_dir, "documents"))


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their five-word shingles."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces that documents are cut into, with a checksum of each one's token ids."""
    pieces = pack(_table(spark, source_dir, "documents"), tokenizer_path(WORD_BPE))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    return encode_documents(_table(spark, source_dir, "documents"), tokenizer_path(BYTE_BPE), digest=True)


def _fold(column: str, folds: int) -> Column:
    """The fold that an id belongs to, from a checksum of its decimal text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out."""
    labels = _table(spark, source_dir, "labels").where(_fold("doc_id", 5) != 0)
    scored = score_quality(_table(spark, source_dir, "documents"), labels)
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then by kind, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where documents hold personal data: counts by pattern, and all spans."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "base_spans", "added_spans")
    counts = [F.expr(f"cast(size(filter(base_spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        _joined(F.concat("base_spans", "added_spans")).alias("spans"), F.size("added_spans").cast("long").alias("n_added"),
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


#: Hosts (with all subdomains) and path prefixes whose pages are allowed or blocked.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to allow or block by their URL."""
    return judge_urls(_table(spark, source_dir, "pages"), URL_RULES)


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every page."""
    text = F.col("text")
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length(text).cast("long").alias("n_chars"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is by a model that learnt from nine tenths of them."""
    held_out = _fold("doc_id", 10) == 0
    scored = score_texts(_table(spark, source_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the labels is held out."""
    labels = _table(spark, source_dir, "labels").where(_fold("doc_id", 5) != 0)
    scored = score_toxicity(_table(spark, source_dir, "documents"), labels)
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "language")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return mine_phrases(_table(spark, source_dir, "documents"))
