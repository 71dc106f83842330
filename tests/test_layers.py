"""Stored layers follow their source files; numbers of the column profile are plain decimals."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.operators.joins import join_lookup
from tillscope.operators.ranking import exact_quantiles
from tillscope.plans import cleaning, dashboard, reporting
from tillscope.plans.workspace import Workspace


def test_replaced_extract_is_seen(spark, small_dir, tmp_path):
    names = ("invoice_lines_archive", "invoice_lines", "non_product_codes", "description_rules")
    for name in names:
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = cleaning.combine_extracts_query(spark, str(tmp_path))
    rows = before.count()
    pq.write_table(pq.read_table(f"{small_dir}/invoice_lines.parquet").slice(0, 100), tmp_path / "invoice_lines.parquet")
    assert cleaning.combine_extracts_query(spark, str(tmp_path)).count() < rows
    assert before.count() == rows


def test_orders_are_summed_where_their_lines_lie(spark, small_dir):
    """Neither the lines nor the orders move between tasks once the cleaned lines are stored."""
    ws = Workspace(spark, small_dir)
    orders = reporting.build_order_summary(reporting.valid_sales_table(ws))
    setting = "spark.sql.adaptive.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        plan = orders._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    lines = plan.split("BroadcastExchange")[0]
    assert "HashAggregate" in lines and "Exchange hashpartitioning" not in lines


def test_many_ranges_do_not_nest_deeply(spark):
    rows = spark.range(3000).select(F.col("id").cast("double").alias("x"))
    assert exact_quantiles(rows, "x", [0.25], buckets=800).first()[0] == 749.75


def test_small_lookups_leave_lines_where_they_are(spark):
    """Whatever size in bytes the session broadcasts by itself."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        joined = join_lookup(spark.range(100), spark.range(10).withColumn("name", F.lit("x")), on="id")
        assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)


def test_repeated_lines_are_sorted_once(spark):
    """Zeros of either sign and missing prices are repeats, too."""
    row = "'{}' invoice, 'a' stock_code, 'b' description, 1L quantity, TIMESTAMP_NTZ'2022-02-01 08:00:00' invoice_date, {} price, 7L customer_id, 'c' country"
    prices = ["0.0D", "-0.0D", "CAST(NULL AS DOUBLE)", "CAST(NULL AS DOUBLE)", "0.1D"]
    lines = spark.sql(" UNION ALL ".join("SELECT " + row.format("i " if p == "0.0D" else "i", p) for p in prices))
    found = cleaning.dedup_lines(lines)
    assert sorted((r.invoice, r.copies, str(r.price)) for r in found.collect()) == [("i", 1, "0.1"), ("i", 2, "0.0"), ("i", 2, "None")]
    plan = found._jdf.queryExecution().sparkPlan()  # before Spark adds what the operators ask for
    keys = plan.toString().split("SortAggregate(key=[")[1].split("], functions")[0]
    assert "normalizenanandzero" not in keys and "_k_price" not in found.columns


def test_repeats_are_found_without_sorting_lines(spark):
    """Lines with numbers in place of their texts are hashed; the smallest spelling stays."""
    texts = spark.createDataFrame([("a", "B "), ("a", "B"), ("A", "b"), ("c", None)], "stock_code string, description string")
    numbers = {(r.stock_code, r.description): (r.product, r.product_group) for r in cleaning.number_spellings(texts, ["stock_code", "description"], "product").collect()}
    assert numbers == {("A", "b"): (1, 1), ("a", "B"): (2, 1), ("a", "B "): (3, 1), ("c", None): (4, 4)}
    rows = [("I", 3, 1, 2, 1, 5, 0.0), ("I", 2, 1, 7, 1, 5, -0.0), ("I", 4, 4, 1, 1, 5, None), ("I", 4, 4, 1, 1, 5, None)]
    lines = spark.createDataFrame(rows, f"{cleaning.INVOICE_KEY} string, product int, product_group int, place int, place_group int, quantity long, price double")
    lines = lines.selectExpr("*", "TIMESTAMP_NTZ'2022-02-01 08:00:00' invoice_date", "7L customer_id")
    found = cleaning.dedup_numbered_lines(lines)
    assert sorted((r.invoice, r.product, r.place, r.copies, str(r.price)) for r in found.collect()) == [("I", 2, 7, 2, "0.0"), ("I", 4, 1, 2, "None")]
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()


def test_numbers_and_texts_give_the_same_lines(spark, small_dir, tmp_path, monkeypatch):
    """Also where invoices and countries are spelled in several ways, which the test makes up."""
    for name in ("non_product_codes", "description_rules"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    for name in ("invoice_lines_archive", "invoice_lines"):
        lines = spark.read.parquet(f"{small_dir}/{name}.parquet")
        again = lines.where("quantity % 3 = 0").withColumns({"invoice": F.concat(F.lower("invoice"), F.lit(" ")), "country": F.upper("country")})
        lines.unionByName(again).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = []
    for rows in (cleaning.LOOKUP_ROWS, 0):
        monkeypatch.setattr(cleaning, "LOOKUP_ROWS", rows)
        ws = Workspace(spark, str(tmp_path), str(tmp_path / f"layers_{rows}"))
        columns = [*cleaning.LINE_COLUMNS, "copies"]
        found.append([sorted(map(str, layer(ws).select(*columns).collect())) for layer in (cleaning.screened_lines, cleaning.resolved_lines)])
    assert found[0] == found[1] and any("copies=2" in line for line in found[0][0])


def test_yearly_figures_copy_invoices_not_lines(spark, small_dir):
    """Distinct counts copy each row several times; by then the lines of an invoice are summed."""
    plan = dashboard.kpi_summary(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan.split("Expand")[-1]


def test_validation_counts_lines_without_copying_them(spark, small_dir):
    """Each line given twice counts twice, in the clean table and in the fact subset."""
    ws = Workspace(spark, small_dir)
    clean = cleaning.clean_lines(ws).withColumn(cleaning.INVOICE_KEY, F.upper(F.rtrim("invoice")))
    report = cleaning.table_metrics(clean.unionByName(clean))
    assert "Expand" not in report._jdf.queryExecution().sparkPlan().toString()
    found = {(r.metric, r.table_name): r.value for r in report.collect()}
    assert len(found) == 30
    for name, lines in (("clean", clean), ("fact", clean.where(cleaning.valid_line_filter()))):
        rows, units, lowest, codes, customers, countries = lines.agg(
            F.count("*"), F.sum("quantity"), F.min("price"), *[F.count_distinct(c) for c in ("stock_code", "customer_id", "country")]
        ).first()
        assert (found["rows", name], found["repeated_rows", name], found["total_quantity", name]) == (2 * rows, rows, 2 * units)
        assert found["min_price", name] == lowest and found["null_flags", name] == 0
        assert (found["distinct_stock_codes", name], found["distinct_customers", name], found["distinct_countries", name]) == (codes, customers, countries)
    nothing = {(r.metric, r.table_name): r.value for r in cleaning.table_metrics(clean.limit(0)).collect()}
    assert nothing["rows", "fact"] == nothing["distinct_countries", "fact"] == 0 and nothing["revenue", "clean"] is None
