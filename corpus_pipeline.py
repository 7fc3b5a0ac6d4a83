"""From raw documents to training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, source_dir)``,
works on all documents that the step before it kept, and returns a DataFrame;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamelake.llm.exact_dedup import drop_exact_duplicates
from gamelake.llm.near_duplicates import drop_near_duplicates
from gamelake.llm.packing import pack
from gamelake.llm.personal_data import find_personal_data
from gamelake.llm.quality import keep_good
from gamelake.llm.storage import stored
from gamelake.llm.tokenizer_files import WORD_BPE, tokenizer_path


def reject_bad_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of texts that nearly repeat each other."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew."""
    masked = find_personal_data(docs, masked=True).drop("base_spans", "added_spans")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents into training sequences of power-of-two length."""
    return pack(docs, tokenizer_path(WORD_BPE))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", reject_bad_documents),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"stage-{name}")
    return docs
