"""Checks of the jobs against their input: new extracts, repeated values, invoice totals, and
products that the junk rules must not catch."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.dates import date_literal
from tillscope.functions.text import ci_key
from tillscope.operators.repeats import repeated_values
from tillscope.operators.substrings import containing
from tillscope.plans.cleaning import clean_lines, combined_lines, fact_subset
from tillscope.plans.reporting import MONEY, order_summary_table
from tillscope.plans.workspace import Workspace
from tillscope.sources.extracts import SourcePaths, read_description_rules, read_lines

# First and last day that each extract is meant to cover.
EXPECTED_DAYS = {
    "invoice_lines_archive": (dt.date(2021, 2, 1), dt.date(2022, 2, 10)),
    "invoice_lines": (dt.date(2022, 2, 1), dt.date(2023, 2, 10)),
}
REPEATABLE = ["invoice", "stock_code", "description", "quantity", "invoice_date"]


def intake_profile(lines: DataFrame, name: str, first: dt.date, last: dt.date) -> DataFrame:
    """Lines of one extract by the first character of the invoice, with the days they cover and lines outside `first` to `last`."""
    day = F.to_date("invoice_date")
    return lines.groupBy(F.lit(name).alias("table_name"), F.upper(F.substring("invoice", 1, 1)).alias("invoice_prefix")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.count_if(day < date_literal(first)).alias("rows_before"),
        F.count_if(day > date_literal(last)).alias("rows_after"),
    )


def extract_intake_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each delivered extract holds, to be looked at before any job runs on it."""
    paths = SourcePaths.in_folder(source_dir)
    files = {"invoice_lines_archive": paths.archive, "invoice_lines": paths.current}
    return reduce(DataFrame.unionByName, (intake_profile(read_lines(spark, files[t]), t, *days) for t, days in EXPECTED_DAYS.items()))


def _shown(column: str) -> Column:
    """A value as text: texts without case and trailing spaces, times to the second."""
    if column == "invoice_date":
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss")
    return F.col(column).cast("string") if column == "quantity" else ci_key(F.col(column))


def repeats_by_column(lines: DataFrame, columns: list[str] = REPEATABLE) -> DataFrame:
    """column_name, value and rows of every value that is on more than one line."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _shown(c).alias("value")) for c in columns]))
    return repeated_values(lines.select(values.alias("v")).select("v.*").where("value IS NOT NULL"), ["column_name", "value"])


def repeated_column_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values on more than one raw line, per column: codes, texts, quantities and times that recur."""
    return repeats_by_column(combined_lines(Workspace(spark, source_dir)))


def trace_totals(raw: DataFrame, clean: DataFrame, valid: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines and total of every raw invoice at each step, beside its reported revenue.

    All four tables go through one aggregation, so each line is shuffled once at most.
    """
    price = F.coalesce(F.col("price").cast("decimal(18,4)"), F.lit(0).cast("decimal(18,4)"))
    amount = (F.col("quantity").cast("decimal(20,0)") * price).cast(MONEY)
    invoice = ci_key(F.col("invoice")).alias("invoice")
    steps = {"raw": raw, "clean": clean, "valid": valid}
    tagged = [lines.select(invoice, F.lit(step).alias("step"), amount.alias("amount")) for step, lines in steps.items()]
    tagged.append(orders.select(invoice, F.lit("order").alias("step"), F.col("order_revenue").cast(MONEY).alias("amount")))
    of = lambda step: F.col("step") == step
    sums = []
    for step in steps:
        sums += [
            F.count_if(of(step)).alias(f"{step}_lines"),
            F.coalesce(F.sum(F.when(of(step), F.col("amount"))), F.lit(0)).cast(MONEY).alias(f"{step}_total"),
        ]
    revenue = F.sum(F.when(of("order"), F.col("amount"))).cast(MONEY).alias("order_revenue")
    return reduce(DataFrame.unionByName, tagged).groupBy("invoice").agg(*sums, revenue).where("raw_lines > 0")


def invoice_total_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every invoice's total recomputed from its raw, cleaned and valid lines, to check figures by hand."""
    ws = Workspace(spark, source_dir)
    return trace_totals(combined_lines(ws), clean_lines(ws), fact_subset(ws), order_summary_table(ws))


def survivors(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Products whose description contains the value of a `lower_pattern` rule, in any case, with their lines."""
    products = lines.groupBy(ci_key(F.col("stock_code")).alias("stock_code")).agg(
        F.min("description").alias("description"), F.count(F.lit(1)).alias("rows")
    )
    patterns = rules.where("rule_kind = 'lower_pattern'").select("rule_id", "value", F.lower("value").alias("_value"))
    found = containing(products.withColumn("_text", F.lower("description")), "_text", patterns, "_value")
    return found.select("stock_code", "rule_id", "value", "description", "rows")


def junk_rule_survivors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real products named like junk that cleaning has kept: what a change of the junk rules must not lose."""
    ws = Workspace(spark, source_dir)
    return survivors(fact_subset(ws), read_description_rules(spark, ws.paths.description_rules))
