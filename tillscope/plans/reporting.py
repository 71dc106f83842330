"""Reporting tables over the star schema: valid sales, orders, customers, RFM.

Every revenue report reads these. Orders and customers are written once per build so
that the forty-odd reports on top of them start from compact tables. Valid lines are
as many as clean ones, so they are read off those instead of being stored again.

Skew: one wholesale account holds a large share of all orders and guests hold
another. Per-customer results therefore use aggregations (partial aggregation
splits a hot key across tasks) rather than per-customer windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.dates import date_literal, year_month
from tillscope.functions.text import ci_key
from tillscope.operators.asof import latest_large_enough
from tillscope.operators.joins import join_lookup
from tillscope.plans.cleaning import INVOICE_KEY, clean_lines, fact_subset
from tillscope.plans.star import (
    UNKNOWN_KEY,
    dim_country_table,
    dim_customer_table,
    dim_date_table,
    dim_product_table,
    fact_sales_table,
    keyed_lines,
)
from tillscope.plans.workspace import Workspace

VALID_SALES_COLUMNS = [
    "customer_key",
    "customer_id",
    "product_key",
    "description",
    "country_name",
    "full_date",
    "invoice",
    "quantity",
    "sales_amount",
]
MONEY = "decimal(38,4)"
DETAIL_COLUMNS = [
    "invoice",
    "full_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "year_month",
    "day_of_week",
    "is_weekend",
    "is_partial_month",
    "customer_id",
    "customer_type",
    "customer_segment",
    "first_purchase_date",
    "is_censored",
    "stock_code",
    "description",
    "country_name",
    "quantity",
    "price",
    "sales_amount",
]


def build_valid_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sale lines of real products with a positive price, with their dimension attributes.

    Customer, country and day are on the keyed line already.
    """
    prod = products.where(F.col("is_non_product_code") == 0).select(
        F.col("product_surrogate_key").alias("product_key"), "description"
    )
    sales = lines.where((F.col("transaction_type") == "Sale") & (F.col("price") > 0)).drop("description")
    return join_lookup(sales, prod, on="product_key", how="inner").select(
        "customer_key",
        "customer_id",
        "product_key",
        "description",
        F.coalesce("country", F.lit("Unknown")).alias("country_name"),
        F.to_date("invoice_date").alias("full_date"),
        "invoice",
        "quantity",
        "sales_amount",
        "outliers_in_qnt",
        "date_key",
        INVOICE_KEY,
    )


def build_order_summary(valid: DataFrame) -> DataFrame:
    """One row per invoice of valid sales, which lie together by `INVOICE_KEY`."""
    orders = valid.groupBy(INVOICE_KEY, "invoice").agg(
        F.max("customer_key").cast("int").alias("customer_key"),
        F.max("customer_id").alias("customer_id"),
        F.min("full_date").alias("order_date"),
        year_month(F.min("full_date")).alias("order_year_month"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("product_key").alias("distinct_products"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("sales_amount").cast(MONEY).alias("order_revenue"),
        F.max((F.col("outliers_in_qnt") == "Wholesale/Bulk").cast("int")).alias("has_bulk_line"),
    )
    return orders.drop(INVOICE_KEY)


def build_customer_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer key with orders (guests share key -1).

    The second order is found without a per-customer window: the first order
    (smallest (order_date, invoice)) comes from one aggregation, the second from
    a second aggregation over the remaining orders. Both aggregate partially on
    the map side, so a customer holding a third of all orders is still split
    across tasks.
    """
    o = orders.select("customer_key", "invoice", "order_date", "order_revenue", F.struct("order_date", "invoice").alias("_ord"))
    totals = o.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_revenue").cast(MONEY).alias("total_revenue"),
        F.min("_ord").alias("_first"),
    )
    firsts = totals.select("customer_key", "_first")
    seconds = (
        o.join(firsts, on="customer_key", how="inner")
        .where(F.col("_ord") != F.col("_first"))
        .groupBy("customer_key")
        .agg(F.min("_ord").alias("_second"))
    )
    dim = customers.select(
        F.col("customer_surrogate_key").alias("customer_key"), "customer_id", "customer_segment", "is_censored"
    )
    s = totals.join(seconds, on="customer_key", how="left").join(dim, on="customer_key", how="left")
    first_date, second_date = F.col("_first.order_date"), F.col("_second.order_date")
    return s.select(
        F.col("customer_key").cast("int"),
        "customer_id",
        "order_count",
        "total_revenue",
        (F.col("total_revenue").cast("double") / F.col("order_count")).alias("avg_order_value"),
        first_date.alias("first_order_date"),
        second_date.alias("second_order_date"),
        F.datediff(second_date, first_date).cast("int").alias("days_to_second_order"),
        (F.col("order_count") >= 2).cast("int").alias("is_repeat_customer"),
        "customer_segment",
        F.col("is_censored").cast("int"),
    )


def match_cancellations(cancelled: DataFrame, sales: DataFrame) -> DataFrame:
    """Each cancelled product line beside the sale it reverses, null where there is none.

    That sale is of the same customer and product, not later, and of at least the cancelled
    quantity; of several the latest counts, then the highest invoice, then the smallest quantity.
    Each line is matched by itself, so one sale may serve several. `cancelled` has a distinct `line`.
    """
    code = ci_key(F.col("stock_code")).alias("stock_code")
    columns = ["invoice", "invoice_date", "customer_id", code, "quantity"]
    lines = cancelled.select("line", *columns).withColumn("quantity", -F.col("quantity"))
    known = F.col("customer_id").isNotNull()
    found = latest_large_enough(
        lines.where(known), sales.where(known).select(*columns), ["customer_id", "stock_code"], "invoice_date", "quantity", "line", ["invoice", -F.col("quantity")]
    )
    day, sale_day = F.to_date("invoice_date"), F.to_date("match.invoice_date")
    return lines.join(found, "line", "left").select(
        F.col("invoice").alias("cancel_invoice"),
        day.alias("cancel_date"),
        "customer_id",
        "stock_code",
        F.col("quantity").alias("cancelled_quantity"),
        F.col("match.invoice").alias("sale_invoice"),
        sale_day.alias("sale_date"),
        F.col("match.quantity").alias("sale_quantity"),
        F.datediff(day, sale_day).alias("days_to_cancel"),
    )


# ---------------------------------------------------------------- layers


def valid_sales_table(ws: Workspace) -> DataFrame:
    """Read off the clean lines: joining the small product dimension again costs less than storing them."""
    return build_valid_sales(keyed_lines(ws), dim_product_table(ws))


def order_summary_table(ws: Workspace) -> DataFrame:
    return ws.table("order_summary", lambda: build_order_summary(valid_sales_table(ws)))


def customer_summary_table(ws: Workspace) -> DataFrame:
    return ws.table("customer_summary", lambda: build_customer_summary(order_summary_table(ws), dim_customer_table(ws)))


def identified_customers(ws: Workspace) -> DataFrame:
    return customer_summary_table(ws).where(F.col("customer_key") != UNKNOWN_KEY)


def latest_order_date(ws: Workspace) -> dt.date:
    """Latest order date over all orders, guests included."""
    return ws.value("latest_order_date", lambda: order_summary_table(ws).agg(F.max("order_date")).first()[0])


def build_rfm(orders: DataFrame, latest: dt.date) -> DataFrame:
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.datediff(date_literal(latest), F.max("order_date")).cast("int").alias("recency"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("order_revenue").cast(MONEY).alias("monetary"),
        )
    )


def rfm_layer(ws: Workspace) -> DataFrame:
    return ws.table("rfm", lambda: build_rfm(order_summary_table(ws), latest_order_date(ws)))


# ---------------------------------------------------------------- queries


def valid_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_sales_table(Workspace(spark, source_dir)).select(*VALID_SALES_COLUMNS)


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_summary_table(Workspace(spark, source_dir))


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_summary_table(Workspace(spark, source_dir))


def cancelled_sale_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cancelled product line with the sale it reverses."""
    ws = Workspace(spark, source_dir)
    cancelled = (F.col("transaction_type") == "Cancellation") & (F.col("is_non_product_code") == 0) & (F.col("quantity") < 0)
    # Written, so that lines keep their numbers.
    lines = ws.table("cancelled_lines", lambda: clean_lines(ws).where(cancelled).withColumn("line", F.monotonically_increasing_id()), refresh=True)
    return match_cancellations(lines, fact_subset(ws))


def order_lines_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid order lines with the attributes of their product, customer, country and day, for dashboards to filter and slice."""
    ws = Workspace(spark, source_dir)
    products = dim_product_table(ws).where("is_non_product_code = 0").withColumnRenamed("product_surrogate_key", "product_key")
    lines = fact_sales_table(ws).where((F.col("transaction_type") == "Sale") & (F.col("price") > 0))
    lines = join_lookup(lines, products, on="product_key", how="inner")
    lines = join_lookup(lines, dim_customer_table(ws).withColumnRenamed("customer_surrogate_key", "customer_key"), on="customer_key", how="inner")
    lines = join_lookup(lines, dim_country_table(ws).withColumnRenamed("country_surrogate_key", "country_key"), on="country_key", how="inner")
    lines = join_lookup(lines, dim_date_table(ws).withColumnRenamed("date_surrogate_key", "date_key"), on="date_key", how="inner")
    return lines.select(*DETAIL_COLUMNS)


def rfm_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_layer(Workspace(spark, source_dir))
