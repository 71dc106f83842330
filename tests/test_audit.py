"""Checks of extracts, totals and junk rules against plain versions, on small rows and the odd tables."""

from __future__ import annotations

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillscope.operators.repeats import repeated_values
from tillscope.operators.substrings import containing
from tillscope.plans import audit, cleaning
from tillscope.plans.reporting import order_summary_table
from tillscope.plans.workspace import Workspace


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("bits", [1 << 27, 1 << 15])
def test_repeats_equal_a_counter(spark, bits):
    r = random.Random(1)
    rows = [(r.choice(["a", "b", None]), str(r.randint(0, 40_000))) for _ in range(30_000)]
    found = repeated_values(spark.createDataFrame(rows, "a string, b string").repartition(3), ["a", "b"], bits=bits).collect()
    assert {(f.a, f.b): f.rows for f in found} == {k: n for k, n in collections.Counter(rows).items() if n > 1}


def test_texts_contain_values(spark):
    r = random.Random(2)
    make = lambda longest: "".join(r.choices("abcß.%", k=r.randint(0, longest)))
    texts, values = [None, *(make(12) for _ in range(300))], [None, *(make(3) for _ in range(60))]
    found = containing(
        spark.createDataFrame(list(enumerate(texts)), "i int, t string"), "t", spark.createDataFrame(list(enumerate(values)), "j int, v string"), "v"
    )
    expected = [(i, j) for i, t in enumerate(texts) for j, v in enumerate(values) if t and v and v in t]
    assert sorted(found.select("i", "j").collect()) == expected


def test_repeated_column_values(spark, folder):
    lines = cleaning.combine_extracts_query(spark, folder).collect()
    counts = collections.Counter()
    for line in lines:
        for c in ("invoice", "stock_code", "description"):
            if line[c] is not None:
                counts[c, line[c].rstrip(" ").upper()] += 1
        counts["quantity", str(line.quantity)] += line.quantity is not None
        counts["invoice_date", str(line.invoice_date)[:19]] += line.invoice_date is not None
    found = {(r.column_name, r.value): r.rows for r in audit.repeated_column_values(spark, folder).collect()}
    assert found == {k: n for k, n in counts.items() if n > 1}


def test_intake_finds_lines_outside_the_period(spark):
    days = ["2021-01-31 23:59:00", "2021-02-01 00:00:00", "2021-02-03 23:59:00", "2021-02-04 00:00:00", None]
    lines = spark.createDataFrame([(i, d) for d in days for i in ("c1", "C2", "", " 5")], "invoice string, d string")
    found = audit.intake_profile(lines.withColumn("invoice_date", F.col("d").cast("timestamp_ntz")), "t", dt.date(2021, 2, 1), dt.date(2021, 2, 3))
    first, last = dt.date(2021, 1, 31), dt.date(2021, 2, 4)
    assert sorted(map(tuple, found.collect())) == [("t", p, n, first, last, n // 5, n // 5) for p, n in (("", 5), (" ", 5), ("C", 10))]


def test_intake_counts_every_line(spark, folder):
    rows = audit.extract_intake_check(spark, folder).groupBy("table_name").agg(F.sum("rows")).collect()
    assert dict(rows) == {t: spark.read.parquet(f"{folder}/{t}.parquet").count() for t in audit.EXPECTED_DAYS}


def test_invoice_totals(spark, folder):
    ws = Workspace(spark, folder)
    found = {r.invoice: r for r in audit.invoice_total_trace(spark, folder).collect()}
    totals = collections.defaultdict(Decimal)
    for line in cleaning.combined_lines(ws).select("invoice", "quantity", F.col("price").cast("decimal(18,4)").alias("price")).collect():
        totals[line.invoice.rstrip(" ").upper()] += line.quantity * (line.price or 0)
    assert {i: r.raw_total for i, r in found.items()} == totals
    assert all(r.valid_total == (r.order_revenue or 0) and r.raw_lines >= r.clean_lines >= r.valid_lines for r in found.values())
    assert sum(r.order_revenue or 0 for r in found.values()) == order_summary_table(ws).agg(F.sum("order_revenue")).first()[0]


def test_products_named_like_junk_are_listed(spark, folder):
    rules = spark.read.parquet(f"{folder}/description_rules.parquet").where("rule_kind = 'lower_pattern'").collect()
    lines = cleaning.fact_lines(spark, folder).groupBy(F.upper(F.rtrim("stock_code")).alias("code")).agg(F.min("description").alias("d"), F.count("*").alias("n"))
    expected = {(p.code, r.rule_id, r.value, p.d, p.n) for p in lines.collect() for r in rules if r.value.lower() in p.d.lower()}
    assert set(map(tuple, audit.junk_rule_survivors(spark, folder).collect())) == expected


def test_a_product_with_a_junk_word_survives(spark):
    lines = spark.createDataFrame([("a1", "BROWN CHECK CAT DOORSTOP"), ("A1 ", "BROWN CHECK CAT DOORSTOP"), ("b", "MUG")], "stock_code string, description string")
    rules = spark.createDataFrame([(7, "lower_pattern", "check"), (8, "short", "MUG")], "rule_id long, rule_kind string, value string")
    assert list(map(tuple, audit.survivors(lines, rules).collect())) == [("A1", 7, "check", "BROWN CHECK CAT DOORSTOP", 2)]


def test_step_log_agrees_with_the_layers(spark, folder):
    ws = Workspace(spark, folder)
    log = {r.step_number: r for r in cleaning.cleaning_step_log(spark, folder).collect()}
    assert log[1].rows_after + log[1].rows_removed == cleaning.combined_lines(ws).count()
    assert log[4].rows_after == cleaning.text_clean_lines(ws).count()
    assert log[12].rows_after == cleaning.resolve_conflicts(ws).count()
    steps = [log[n] for n in (1, 2, 3, 4, 12)]
    assert all(a.rows_after - b.rows_removed == b.rows_after for a, b in zip(steps, steps[1:]))
