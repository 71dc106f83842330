"""Readers for the raw invoice-line extracts and the two small rule tables.

Each extract is read with the declared schema. A file whose columns or types do
not match is rejected before any job runs, so a broken export never flows into
the cleaned tables silently.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.functions.dates import ntz_literal

# Columns of one raw invoice line, as exported.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)
LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]
TEXT_COLUMNS = ["invoice", "stock_code", "description", "country"]

NON_PRODUCT_SCHEMA = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("kind", T.StringType())]
)
RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("rule_kind", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class SourcePaths:
    """Locations of the four source tables."""

    archive: str
    current: str
    non_product_codes: str
    description_rules: str

    @classmethod
    def in_folder(cls, folder: str) -> "SourcePaths":
        """The conventional file names inside one folder."""
        def join(name: str) -> str:
            return os.path.join(folder, f"{name}.parquet")

        return cls(
            archive=join("invoice_lines_archive"),
            current=join("invoice_lines"),
            non_product_codes=join("non_product_codes"),
            description_rules=join("description_rules"),
        )


def _check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table, check it against `schema`, and keep only the declared columns."""
    df = spark.read.parquet(path)
    _check_schema(df.schema, schema, path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One raw extract with the eight declared line columns."""
    return read_declared(spark, path, LINE_SCHEMA)


def read_non_product_codes(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, NON_PRODUCT_SCHEMA)


def read_description_rules(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, RULE_SCHEMA)


def combine_extracts(archive: DataFrame, current: DataFrame) -> DataFrame:
    """Union of two extracts whose date ranges overlap, with multiset semantics.

    A row value seen `a` times in the archive and `c` times in the current
    extract appears max(a, c) times: repeats inside one extract survive for the
    later dedup, rows of the overlapping days are kept once per copy.

    Only rows inside the overlap of the two date ranges can match across
    extracts, so only those rows take part in the multiset difference; the
    rest of the archive passes straight through without a shuffle.
    """
    def span(df: DataFrame, side: str) -> DataFrame:
        return df.agg(
            F.lit(side).alias("side"),
            F.min("invoice_date").alias("lo"),
            F.max("invoice_date").alias("hi"),
        )

    spans = {r.side: r for r in span(archive, "a").unionByName(span(current, "c")).collect()}
    a, c = spans["a"], spans["c"]
    if None in (a.lo, c.lo) or max(a.lo, c.lo) > min(a.hi, c.hi):
        return archive.unionByName(current)
    lo, hi = max(a.lo, c.lo), min(a.hi, c.hi)
    in_window = F.col("invoice_date").between(ntz_literal(lo), ntz_literal(hi))
    archive_only = archive.where(~in_window | F.col("invoice_date").isNull())
    shared_days = archive.where(in_window).exceptAll(current.where(in_window))
    return archive_only.unionByName(shared_days).unionByName(current)


# The combined raw lines in plain SQL (DuckDB / ANSI set operations): rows of
# the archive not matched one-for-one by the current extract, plus the whole
# current extract, which gives max(a, c) copies of each row value.
COMBINED_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM invoice_lines_archive
EXCEPT ALL
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM invoice_lines
UNION ALL
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
FROM invoice_lines
"""
