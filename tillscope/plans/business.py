"""Business questions answered from the reporting tables.

Top products, repeat customers per country, time to the second order, repeat
revenue share, order value per segment, gross versus net revenue and revenue
per year and product. Each is one or two aggregations over the compact
reporting tables; top-k lists use an ordered limit (a bounded heap per task),
never a global sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.operators.ranking import exact_quantile_values
from tillscope.plans.reporting import (
    MONEY,
    identified_customers,
    order_summary_table,
    valid_sales_table,
)
from tillscope.plans.star import fact_sales_table
from tillscope.plans.workspace import Workspace
from tillscope.plans.cleaning import CLEAN_INVOICE_LINES_SQL, FACT_LINES_SQL


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank_no") -> DataFrame:
    """The first `k` rows in `order` (which must be total) numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), *df.columns)


def identified_sales(ws: Workspace) -> DataFrame:
    return valid_sales_table(ws).where(F.col("customer_id").isNotNull())


def customer_countries(ws: Workspace) -> DataFrame:
    """Distinct (customer_id, country_name) pairs of identified valid sales."""
    return identified_sales(ws).select("customer_id", "country_name").distinct()


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest revenue from identified customers."""
    ws = Workspace(spark, source_dir)
    per = identified_sales(ws).groupBy("description").agg(F.sum("sales_amount").cast(MONEY).alias("revenue"))
    return top_k(per, [F.col("revenue").desc(), F.col("description").asc()], 10)


def top_products_by_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the most units sold to identified customers."""
    ws = Workspace(spark, source_dir)
    per = identified_sales(ws).groupBy("description").agg(F.sum("quantity").alias("units"))
    return top_k(per, [F.col("units").desc(), F.col("description").asc()], 10)


def repeat_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat customers per country they bought in (a customer counts in each of its countries)."""
    ws = Workspace(spark, source_dir)
    repeaters = identified_customers(ws).where(F.col("is_repeat_customer") == 1).select("customer_id")
    return (
        customer_countries(ws)
        .join(repeaters, on="customer_id", how="left_semi")
        .groupBy("country_name")
        .agg(F.count(F.lit(1)).alias("repeat_customers"))
    )


def _repeaters(ws: Workspace) -> DataFrame:
    return identified_customers(ws).where(F.col("is_repeat_customer") == 1)


def avg_days_to_second_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from first to second order over repeat customers, also truncated to whole days."""
    ws = Workspace(spark, source_dir)
    return _repeaters(ws).agg(
        F.avg("days_to_second_order").alias("avg_days"),
        (F.sum("days_to_second_order") / F.count("days_to_second_order")).cast("bigint").alias("avg_days_whole"),
        F.count(F.lit(1)).alias("repeat_customers"),
    )


def second_order_speed_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat customers by how fast they came back: Fast (<= 30 days), Medium (31-90), Slow."""
    ws = Workspace(spark, source_dir)
    days = F.col("days_to_second_order")
    speed = F.when(days <= 30, "Fast").when(days <= 90, "Medium").otherwise("Slow")
    return (
        _repeaters(ws)
        .groupBy(speed.alias("speed"))
        .agg(F.count_distinct("customer_id").alias("repeat_customers"))
    )


def repeat_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of repeat and one-time customers and their percentage of the total."""
    ws = Workspace(spark, source_dir)
    category = F.when(F.col("is_repeat_customer") == 1, "Repeat Customer").otherwise("One-Time Customer")
    per = identified_customers(ws).groupBy(category.alias("customer_category")).agg(
        F.sum("total_revenue").cast(MONEY).alias("revenue")
    )
    everything = Window.partitionBy()
    return per.select(
        "customer_category",
        "revenue",
        (F.col("revenue").cast("double") * 100 / F.sum(F.col("revenue").cast("double")).over(everything)).alias(
            "pct_of_total"
        ),
    )


def aov_clv_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average order value and revenue per customer by customer segment."""
    ws = Workspace(spark, source_dir)
    return identified_customers(ws).groupBy("customer_segment").agg(
        (F.sum(F.col("total_revenue").cast("double")) / F.sum("order_count")).alias("aov"),
        (F.sum(F.col("total_revenue").cast("double")) / F.count(F.lit(1))).alias("clv"),
        F.count(F.lit(1)).alias("customers"),
    )


def gross_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross sale revenue, net valid revenue and the value of all non-sale lines."""
    ws = Workspace(spark, source_dir)
    is_sale = F.col("transaction_type") == "Sale"
    fact = fact_sales_table(ws).agg(
        F.sum(F.when(is_sale, F.col("sales_amount"))).alias("gross"),
        F.sum(F.when(~is_sale, F.col("sales_amount"))).alias("other"),
    ).first()
    net = valid_sales_table(ws).agg(F.sum("sales_amount")).first()[0]
    return spark.createDataFrame(
        [(fact.gross, net, fact.other)],
        "gross_sale_revenue decimal(38,4), net_revenue decimal(38,4), non_sale_value decimal(38,4)",
    )


def year_product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per calendar year and product description (guests included)."""
    ws = Workspace(spark, source_dir)
    return (
        valid_sales_table(ws)
        .groupBy(F.year("full_date").cast("int").alias("year"), "description")
        .agg(F.sum("sales_amount").cast(MONEY).alias("revenue"), F.sum("quantity").alias("units"))
    )



def order_gap_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary of the days between consecutive orders of identified customers.

    Orders are first reduced to (customer, order date, orders that day): k
    orders on one day give k - 1 gaps of zero, and the gap to the next order
    date is taken with a window over distinct dates only. A customer's window
    is therefore bounded by the calendar span, even for an account that holds
    a large share of all orders. Quantiles are exact (linear interpolation)
    over (gap, count) pairs.
    """
    ws = Workspace(spark, source_dir)
    days = (
        order_summary_table(ws)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    with_next = days.select("orders", F.datediff(following, F.col("order_date")).alias("to_next"))
    same_day = with_next.where(F.col("orders") > 1).select(F.lit(0).alias("gap"), (F.col("orders") - 1).alias("n"))
    next_day = with_next.where(F.col("to_next").isNotNull()).select(F.col("to_next").alias("gap"), F.lit(1).cast("bigint").alias("n"))
    gaps = same_day.unionByName(next_day).groupBy("gap").agg(F.sum("n").alias("n"))
    g, n = F.col("gap").cast("double"), F.col("n").cast("double")
    s = gaps.agg(
        F.sum("n").alias("gaps"),
        F.sum(n * g).alias("sum1"),
        F.sum(n * g * g).alias("sum2"),
        F.min(g).alias("min_value"),
        F.max(g).alias("max_value"),
    ).first()
    p25, p50, p75 = exact_quantile_values(gaps, "gap", [0.25, 0.5, 0.75], weight="n")
    count = int(s.gaps or 0)
    mean = s.sum1 / count if count else None
    std = math.sqrt(max(s.sum2 - count * mean * mean, 0.0) / (count - 1)) if count > 1 else None
    return spark.createDataFrame(
        [(count, mean, std, s.min_value, p25, p50, p75, s.max_value)],
        "gaps bigint, mean double, std double, min_value double, p25 double, p50 double, p75 double, max_value double",
    )


# ------------------------------------------------------------ the same in SQL
# Product sales of the fact subset with their amounts, over the raw tables.

_AMOUNT = "CAST(CAST(quantity AS DECIMAL(20, 0)) * CAST(price AS DECIMAL(18, 4)) AS DECIMAL(18, 4))"
VALID_LINES_SQL = f"SELECT *, {_AMOUNT} AS sales_amount FROM ({FACT_LINES_SQL})"

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, description) AS INT) AS rank_no, description, revenue
FROM (SELECT description, sum(sales_amount) AS revenue
      FROM ({VALID_LINES_SQL}) WHERE customer_id IS NOT NULL GROUP BY description)
ORDER BY revenue DESC, description
LIMIT 10
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY units DESC, description) AS INT) AS rank_no, description, units
FROM (SELECT description, sum(quantity) AS units
      FROM ({VALID_LINES_SQL}) WHERE customer_id IS NOT NULL GROUP BY description)
ORDER BY units DESC, description
LIMIT 10
"""

YEAR_PRODUCT_REVENUE_SQL = f"""
SELECT CAST(year(invoice_date) AS INT) AS year, description, sum(sales_amount) AS revenue, sum(quantity) AS units
FROM ({VALID_LINES_SQL})
GROUP BY 1, 2
"""

GROSS_NET_REVENUE_SQL = f"""
WITH clean AS (SELECT *, {_AMOUNT} AS sales_amount FROM ({CLEAN_INVOICE_LINES_SQL}))
SELECT (SELECT sum(sales_amount) FROM clean WHERE transaction_type = 'Sale') AS gross_sale_revenue,
       (SELECT sum(sales_amount) FROM ({VALID_LINES_SQL})) AS net_revenue,
       (SELECT sum(sales_amount) FROM clean WHERE transaction_type <> 'Sale') AS non_sale_value
"""

# Orders (one per invoice, owned by its largest customer id) and identified
# customers with their first and second order, over the raw tables.
ORDERS_SQL = f"""
SELECT invoice, max(customer_id) AS customer_id, min(CAST(invoice_date AS DATE)) AS order_date,
       sum(sales_amount) AS order_revenue
FROM ({VALID_LINES_SQL})
GROUP BY invoice
"""

IDENTIFIED_CUSTOMERS_SQL = f"""
SELECT customer_id, count(*) AS order_count, sum(order_revenue) AS total_revenue,
       min(order_date) AS first_order_date,
       max(CASE WHEN rn = 2 THEN order_date END) AS second_order_date,
       CAST(count(*) >= 2 AS INT) AS is_repeat_customer
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, invoice) AS rn
      FROM ({ORDERS_SQL}) WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

REPEAT_REVENUE_SHARE_SQL = f"""
WITH per AS (
  SELECT CASE WHEN is_repeat_customer = 1 THEN 'Repeat Customer' ELSE 'One-Time Customer' END AS customer_category,
         sum(total_revenue) AS revenue
  FROM ({IDENTIFIED_CUSTOMERS_SQL}) GROUP BY 1
)
SELECT customer_category, revenue,
       CAST(revenue AS DOUBLE) * 100 / sum(CAST(revenue AS DOUBLE)) OVER () AS pct_of_total
FROM per
"""

AVG_DAYS_TO_SECOND_ORDER_SQL = f"""
WITH r AS (
  SELECT date_diff('day', first_order_date, second_order_date) AS days
  FROM ({IDENTIFIED_CUSTOMERS_SQL}) WHERE is_repeat_customer = 1
)
SELECT avg(days) AS avg_days, CAST(trunc(sum(days) / count(days)) AS BIGINT) AS avg_days_whole,
       count(*) AS repeat_customers
FROM r
"""

SECOND_ORDER_SPEED_BUCKETS_SQL = f"""
SELECT CASE WHEN days <= 30 THEN 'Fast' WHEN days <= 90 THEN 'Medium' ELSE 'Slow' END AS speed,
       count(DISTINCT customer_id) AS repeat_customers
FROM (SELECT customer_id, date_diff('day', first_order_date, second_order_date) AS days
      FROM ({IDENTIFIED_CUSTOMERS_SQL}) WHERE is_repeat_customer = 1)
GROUP BY 1
"""
