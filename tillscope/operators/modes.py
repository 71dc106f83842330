"""Most frequent value per key, with a deterministic tie-break.

Counting (key, value) pairs first shrinks the data to one row per pair, so the
per-key window that picks the winner never sees raw lines, and a hot key (one
customer with a third of all lines) is still a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def resolve_mode(df: DataFrame, key: Column, value: str, key_name: str, value_name: str, varies: str | None = None, rows: Column | None = None) -> DataFrame:
    """One row per non-null key: the value on most rows, ties to the smallest value.

    Null values are not candidates. The column `varies`, if named, tells whether any row of the
    key has another value or none: only those rows need the lookup. `rows` is how many rows a row
    stands for, one by default.
    """
    counts = (
        df.where(key.isNotNull())
        .groupBy(key.alias(key_name), F.col(value).alias(value_name))
        .agg(F.sum(F.lit(1) if rows is None else rows).alias("_n"))
    )
    best = Window.partitionBy(key_name).orderBy(F.col(value_name).isNull(), F.col("_n").desc(), F.col(value_name).asc())
    several = [] if varies is None else [(F.count(F.lit(1)).over(Window.partitionBy(key_name)) > 1).alias(varies)]
    return (
        counts.select("*", F.row_number().over(best).alias("_rn"), *several)
        .where((F.col("_rn") == 1) & F.col(value_name).isNotNull())
        .select(key_name, value_name, *([varies] if varies else []))
    )
