"""Invariants the cleaned layers and reports must keep, on the small tables and the odd copy."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillscope.plans import business, cleaning, reporting
from tillscope.plans.workspace import Workspace
from tillscope.sources.extracts import read_lines

FOLDERS = ["small_dir", "odd_dir"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_combined_row_count_law(spark, folder):
    paths = Workspace(spark, folder).paths
    a = read_lines(spark, paths.archive).toPandas()
    c = read_lines(spark, paths.current).toPandas()
    key = list(a.columns)
    ca = a.fillna("<null>").astype(str).value_counts(subset=key)
    cc = c.fillna("<null>").astype(str).value_counts(subset=key)
    overlap = pd.concat([ca, cc], axis=1).fillna(0).min(axis=1).sum()
    got = cleaning.combine_extracts_query(spark, folder).count()
    assert got == len(a) + len(c) - int(overlap)


def test_fact_lines_are_positive_product_sales(spark, folder):
    fact = cleaning.fact_lines(spark, folder)
    codes = [r.code.upper() for r in spark.read.parquet(f"{folder}/non_product_codes.parquet").collect()]
    assert fact.where(F.col("quantity") <= 0).count() == 0
    assert fact.where(F.upper(F.col("stock_code")).isin(codes)).count() == 0


def test_clean_lines_have_no_repeats(spark, folder):
    clean = cleaning.clean_invoice_lines(spark, folder)
    assert clean.count() == clean.distinct().count()


def test_valid_sales_reconcile_with_fact_lines(spark, folder):
    valid = reporting.valid_sales(spark, folder).agg(F.count(F.lit(1)).alias("n"), F.sum("sales_amount").alias("s")).first()
    fact = cleaning.fact_lines(spark, folder)
    amount = (F.col("quantity").cast("decimal(20,0)") * F.col("price").cast("decimal(18,4)")).cast("decimal(18,4)")
    f = fact.agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("s")).first()
    assert valid.n == f.n
    assert valid.s == f.s


def test_top_products_match_brute_force(spark, folder):
    sales = reporting.valid_sales(spark, folder).where(F.col("customer_id").isNotNull()).toPandas()
    got = [(r.rank_no, r.description, r.revenue) for r in business.top_products_by_revenue(spark, folder).collect()]
    per = sales.groupby("description")["sales_amount"].sum().reset_index()
    per = per.sort_values(["sales_amount", "description"], ascending=[False, True]).head(10)
    want = [(i + 1, d, v) for i, (d, v) in enumerate(zip(per["description"], per["sales_amount"]))]
    assert sorted(got) == want


def test_repeat_revenue_share_sums_to_hundred(spark, folder):
    rows = business.repeat_revenue_share(spark, folder).collect()
    if rows:
        assert sum(float(r.pct_of_total) for r in rows) == pytest.approx(100.0, abs=1e-6)
