"""The corpus operators applied to whole tables: functions of (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm import (
    byte_pairs,
    centroid_clusters,
    exact_copies,
    language_id,
    lattice_score,
    packing,
    quality,
    repeated_text,
    secret_scan,
    simhash,
    subwords,
    surrogates,
)


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def packing_tokenizer() -> str:
    """The tokenizer file that packing uses, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def subword_vocabulary() -> str:
    """The SentencePiece vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _id_share(id_col: str, shares: int) -> Column:
    """A number below `shares` that depends on the id alone; for dividing documents at random."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % shares, F.lit(0))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.packed_pieces(packing.packed_windows(_documents(spark, sf_dir), packing_tokenizer()))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, its distance from its language, and whether the rules keep it."""
    return quality.quality(_documents(spark, sf_dir))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    count = lambda kind: F.size(F.filter("found", lambda f: f["order"] == kind)).cast("long")
    rules = F.filter("found", lambda f: f["order"] < 3)
    return secret_scan.secrets(_documents(spark, sf_dir)).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.spans_text(rules), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("found")).alias("spans"),
    )


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is left without strings that occur more than once in the corpus."""
    return repeated_text.without_repeats(_documents(spark, sf_dir)).drop("kept")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_documents(spark, sf_dir))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stands for each document's text, and whether it stays."""
    return exact_copies.exact_copies(_documents(spark, sf_dir))


def subword_language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document, learned from those of four fifths of the ids."""
    scored = lattice_score.scores(_documents(spark, sf_dir), _id_share("doc_id", 5) != 1, subword_vocabulary())
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents of two thirds of the ids."""
    docs = _documents(spark, sf_dir)
    held_out = _id_share("doc_id", 3) == 1
    found = language_id.predict(docs.select("doc_id", "text"), language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "language.*")


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced. The key comes from SURROGATE_KEY; set it to a secret."""
    key = os.environ.get("SURROGATE_KEY", "surrogates")
    return surrogates.replace_personal_data(_documents(spark, sf_dir).select("doc_id", "text"), key)


def subword_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subword ids of every document, and whether decoding them gives the text again."""
    path = subword_vocabulary()
    coded = subwords.decoded(subwords.encoded(_documents(spark, sf_dir).select("doc_id", "text"), path), path)
    return coded.select("doc_id", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster, distance to its centroid, and cluster statistics of every embedding."""
    return centroid_clusters.clusters(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def byte_pair_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and hash of every document's byte-pair ids, and the hash of the text they decode to."""
    path = packing_tokenizer()
    coded = byte_pairs.decoded(byte_pairs.encoded(_documents(spark, sf_dir).select("doc_id", "text"), path), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
