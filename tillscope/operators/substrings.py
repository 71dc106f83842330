"""Which texts contain which values, without comparing every text with every value.

A text that contains a value contains each of its pairs of neighbouring characters. Texts and
values meet on one such pair: for each value the one that the fewest texts hold. Only those
texts are searched for the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring characters, and single characters."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
    grams = lambda n: F.transform(places, lambda i: F.substring(text, i, F.lit(n)))
    return F.array_distinct(F.concat(grams(1), grams(2)))


def containing(texts: DataFrame, text: str, values: DataFrame, value: str) -> DataFrame:
    """Rows of `texts` and `values` side by side wherever `text` contains `value`, in the same case.

    Nulls and empty values match nothing. The two may share no column name.
    """
    met = texts.select("*", F.explode(_pairs(F.col(text))).alias("_pair"))
    spread = met.groupBy("_pair").agg(F.count(F.lit(1)).alias("_texts"))
    length = F.least(F.length(value), F.lit(2))
    own = values.select("*", F.explode(F.filter(_pairs(F.col(value)), lambda p: F.length(p) == length)).alias("_pair"))
    known = own.join(spread, "_pair", "left").withColumn("_texts", F.coalesce("_texts", F.lit(0)))
    rarest = known.groupBy(*values.columns).agg(F.min(F.struct("_texts", "_pair")).getField("_pair").alias("_pair"))
    return met.join(rarest, "_pair").where(F.contains(F.col(text), F.col(value))).drop("_pair")
