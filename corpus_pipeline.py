"""Training-data pipeline: from raw documents to packed token sequences.

Each stage takes (spark, documents, folder of the tables) and works on all that the
stage before it kept. All but the last return documents with their columns
unchanged. `run` writes each stage's result to the shared checkpoint folder and
reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.exact_copies import drop_exact_copies
from tillscope.llm.packing import packed_sequences, packed_windows
from tillscope.llm.quality import drop_low_quality
from tillscope.llm.queries import packing_tokenizer
from tillscope.llm.secret_scan import mask_secrets
from tillscope.llm.simhash import drop_near_duplicates
from tillscope.llm.tables import limit_batches, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that the quality rules reject."""
    limit_batches(spark)
    return drop_low_quality(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    limit_batches(spark)
    return drop_exact_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    limit_batches(spark)
    return drop_near_duplicates(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret masked and n_chars brought up to date."""
    limit_batches(spark)
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4,096 tokens, with the pieces of documents that they hold."""
    limit_batches(spark)
    return packed_sequences(packed_windows(docs, packing_tokenizer()))


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("secrets", documents_without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
