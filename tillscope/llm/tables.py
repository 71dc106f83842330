"""Helpers that the corpus operators share: inputs by position, stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.session import checkpoint_root, prepare_local


_BATCH_BYTES, _SPARKS_OWN = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b"


def limit_batches(spark: SparkSession, most: int = 4 << 20) -> None:
    """From now on, end the batches of rows that Python workers get at `most` bytes, unless the session has its own limit.

    Spark's limit of 64 MB lets batches of long texts take much memory in the workers and beside the heap.
    """
    if spark.conf.get(_BATCH_BYTES) == _SPARKS_OWN:
        spark.conf.set(_BATCH_BYTES, most)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write `df` once to a new folder all executors share, and read it back.

    Cuts the lineage: a lost executor rereads the table instead of repeating the
    work before it, and rows keep the values they were written with.
    """
    spark = df.sparkSession
    prepare_local(spark)
    path = f"{checkpoint_root(spark)}/tillscope-llm/{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: str) -> DataFrame:
    """Only the id and the text (null: empty) as `doc_id` and `text`, so other columns cannot clash."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *[F.col(c) for c in more]
    )


def spare_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores in front until no column of `df` has it (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def utf8(text: str | Column) -> Column:
    """A text as its UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")
