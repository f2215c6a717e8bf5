"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of the tables. All but the last return
documents with the same columns; the last returns the batches for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.llm.buckets import packed
from costlake.llm.mixture import mixture_rows
from costlake.llm.pieces import counted, default_vocabulary
from costlake.llm.quality import fitted, scored
from costlake.llm.secrets import masked
from costlake.llm.similar import without_copies
from costlake.llm.tables import read, stored
from costlake.session import small_batches

#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, accepts."""
    small_batches(spark)
    model = fitted(docs, read(spark, sf_dir, "labels"))
    return scored(docs, model).filter(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (5-word shingles, 80% similar)."""
    small_batches(spark)
    return without_copies(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    small_batches(spark)
    return masked(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixture_rows(docs)


def training_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in batches of similar length."""
    small_batches(spark)
    return packed(stored(counted(docs.select("doc_id", "source", "text"), default_vocabulary()), "lengths"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", different_documents),
    ("secrets", documents_without_secrets),
    ("mixture", mixed_documents),
    ("packing", training_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each stored before the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
