"""Cancelled lines and their sales, and the flat table of order lines."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tillscope.operators.asof import latest_large_enough
from tillscope.plans import reporting


def test_cancellations_match_a_double_loop(spark):
    """One customer holds a third of all lines."""
    r = random.Random(4)
    start = dt.datetime(2022, 1, 1)

    def line(i: int, sign: int) -> tuple:
        customer = r.choice([1, 1, *range(2, 5), None])
        return (i, f"{r.randint(100, 400)}", start + dt.timedelta(hours=6 * r.randint(0, 200)), customer, r.choice(["a1", "A1 ", "b"]), sign * r.choice([1, 2, 3, 7, 8, 90, 5000]))

    cancelled, sales = ([line(i, sign) for i in range(n)] for n, sign in ((150, -1), (600, 1)))
    schema = "line long, invoice string, invoice_date timestamp_ntz, customer_id long, stock_code string, quantity long"
    key = lambda row: (row[3], row[4].strip().upper())
    expected = []
    for row in cancelled:
        fit = [s for s in sales if row[3] and key(s) == key(row) and s[2] <= row[2] and s[5] >= -row[5]]
        s = max(fit, key=lambda s: (s[2], s[1], -s[5]), default=None)
        found = (s[1], s[2].date(), s[5], (row[2].date() - s[2].date()).days) if s else (None,) * 4
        expected.append((row[1], row[2].date(), row[3], key(row)[1], -row[5], *found))
    result = reporting.match_cancellations(spark.createDataFrame(cancelled, schema), spark.createDataFrame(sales, schema))
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)
    nothing = reporting.match_cancellations(spark.createDataFrame(cancelled, schema), spark.createDataFrame([], schema))
    assert nothing.where("sale_invoice IS NULL").count() == len(cancelled)


def test_order_lines_are_the_valid_sales(spark, small_dir):
    totals = [df.agg(F.count("*"), F.sum("sales_amount")).first() for df in (reporting.order_lines_detail(spark, small_dir), reporting.valid_sales(spark, small_dir))]
    assert totals[0] == totals[1]
    assert reporting.cancelled_sale_matches(spark, small_dir).where("days_to_cancel < 0").count() == 0


def test_sizes_beyond_all_that_are_asked_for_match(spark):
    events = spark.createDataFrame([(1, "a", 5, 3), (2, "a", 5, 4), (3, "a", 0, 1)], "id long, k string, t int, n long")
    candidates = spark.createDataFrame([("a", 1, 3), ("a", 2, 2**40), ("b", 3, 9)], "k string, t int, n long")
    found = latest_large_enough(events, candidates, ["k"], "t", "n", "id").collect()
    assert {(r.id, r.match.n) for r in found} == {(1, 2**40), (2, 2**40)}
