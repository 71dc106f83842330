"""Result sets behind the dashboard: KPIs, monthly revenue, countries, Pareto,
repeat rates, customer types, gap buckets and concentration figures.

The dashboard's measures are ratios of filtered aggregates; each becomes one
grouped aggregation here, and "share of all" denominators are a window over
the already-aggregated rows (months, countries, products), never over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.dates import is_partial_last_month, year_month
from tillscope.operators.ranking import exact_quantiles, running_totals
from tillscope.plans.business import IDENTIFIED_CUSTOMERS_SQL, VALID_LINES_SQL, customer_countries, top_k
from tillscope.plans.cleaning import INVOICE_KEY
from tillscope.plans.reporting import MONEY, identified_customers, valid_sales_table
from tillscope.plans.star import UNKNOWN_KEY, dim_product_table
from tillscope.plans.workspace import Workspace

MIN_COUNTRY_CUSTOMERS = 20


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders, customers, units and order value per year and overall (year null)."""
    ws = Workspace(spark, source_dir)
    # Lines of an invoice lie together, so they are summed there before the rollup copies rows for each measure.
    sales = (
        valid_sales_table(ws)
        .groupBy(INVOICE_KEY, "invoice", "customer_key", F.year("full_date").cast("int").alias("year"))
        .agg(F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))
    )
    out = sales.rollup("year").agg(
        F.sum("sales_amount").cast(MONEY).alias("revenue"),
        F.count_distinct("invoice").alias("orders"),
        F.count_distinct(F.when(F.col("customer_key") != UNKNOWN_KEY, F.col("customer_key"))).alias("customers"),
        F.sum("quantity").alias("units"),
    )
    return out.withColumn(
        "aov", F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders"))
    )


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per month with the mean month as a reference line and the partial month marked."""
    ws = Workspace(spark, source_dir)
    sales = valid_sales_table(ws)
    latest = sales.agg(F.max("full_date")).first()[0]
    per = sales.groupBy(year_month(F.col("full_date")).alias("year_month")).agg(
        F.sum("sales_amount").cast(MONEY).alias("revenue"), F.min("full_date").alias("_day")
    )
    partial = is_partial_last_month(F.col("_day"), latest) if latest else F.lit(False)
    return per.select(
        "year_month",
        "revenue",
        F.avg(F.col("revenue").cast("double")).over(Window.partitionBy()).alias("avg_month_revenue"),
        partial.cast("int").alias("is_partial_month"),
    )


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten countries with most revenue, their share, and how many countries are below 1%."""
    ws = Workspace(spark, source_dir)
    per = valid_sales_table(ws).groupBy("country_name").agg(F.sum("sales_amount").cast(MONEY).alias("revenue"))
    per = per.withColumn("share", F.col("revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(Window.partitionBy()))
    per = per.withColumn(
        "countries_below_1pct", F.sum((F.col("share") < 0.01).cast("long")).over(Window.partitionBy())
    )
    return top_k(per, [F.col("revenue").desc(), F.col("country_name").asc()], 10)


def pareto_table(ws: Workspace) -> DataFrame:
    """Every product description with revenue, rank (ties share), cumulative revenue and share."""
    names = dim_product_table(ws).where(F.col("product_surrogate_key") != UNKNOWN_KEY).select("description").distinct()
    sold = valid_sales_table(ws).groupBy("description").agg(F.sum("sales_amount").alias("_rev"))
    per = names.join(sold, on="description", how="left").select(
        "description", F.coalesce("_rev", F.lit(0)).cast(MONEY).alias("revenue")
    )
    # The catalogue is bounded, so one ordered window over products is cheap.
    by_revenue = Window.orderBy(F.col("revenue").desc())
    upto = by_revenue.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(
        "description",
        "revenue",
        F.rank().over(by_revenue).cast("int").alias("revenue_rank"),
        F.sum("revenue").over(upto).cast(MONEY).alias("cumulative_revenue"),
    ).withColumn(
        "cumulative_pct",
        F.col("cumulative_revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(Window.partitionBy()),
    )


def product_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    return pareto_table(Workspace(spark, source_dir))


def pareto_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products needed for 50% and 80% of revenue, top-ten and leader shares, bottom-half share."""
    ws = Workspace(spark, source_dir)
    sold = pareto_table(ws).where(F.col("revenue") > 0).select("description", F.col("revenue").cast("double").alias("r"))
    order = Window.orderBy(F.col("r").desc(), F.col("description").asc())
    ranked = sold.select(
        "r",
        F.row_number().over(order).alias("k"),
        F.sum("r").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("r").over(Window.partitionBy()).alias("total"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"),
    )
    return ranked.agg(
        F.max("n").cast("bigint").alias("products"),
        F.min(F.when(F.col("cum") >= 0.5 * F.col("total"), F.col("k"))).cast("bigint").alias("products_to_50pct"),
        F.min(F.when(F.col("cum") >= 0.8 * F.col("total"), F.col("k"))).cast("bigint").alias("products_to_80pct"),
        (F.sum(F.when(F.col("k") <= 10, F.col("r"))) / F.max("total")).alias("top10_share"),
        (F.sum(F.when(F.col("k") == 1, F.col("r"))) / F.max("total")).alias("leader_share"),
        (
            F.coalesce(F.sum(F.when(F.col("k") > F.col("n") - F.floor(F.col("n") / 2), F.col("r"))), F.lit(0.0))
            / F.max("total")
        ).alias("bottom_half_share"),
    )


def repeat_rate_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat rate per country among countries with at least 20 identified customers."""
    ws = Workspace(spark, source_dir)
    flags = identified_customers(ws).select("customer_id", "is_repeat_customer")
    per = (
        customer_countries(ws)
        .join(flags, on="customer_id", how="inner")
        .groupBy("country_name")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("is_repeat_customer").cast("bigint").alias("repeat_customers"))
    )
    return per.where(F.col("customers") >= MIN_COUNTRY_CUSTOMERS).withColumn(
        "repeat_rate", F.col("repeat_customers") / F.col("customers")
    )


def customer_type_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and revenue of repeat and one-time customers, and the repeat median gap."""
    ws = Workspace(spark, source_dir)
    typed = identified_customers(ws).withColumn(
        "customer_type", F.when(F.col("is_repeat_customer") == 1, "Repeat").otherwise("One-Time")
    )
    per = typed.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_revenue").cast(MONEY).alias("revenue")
    )
    medians = exact_quantiles(typed, "days_to_second_order", [0.5], ["customer_type"], names=["median_gap_days"])
    per = per.join(medians, on="customer_type", how="left")
    return per.select(
        "customer_type",
        "customers",
        (F.col("customers") / F.sum("customers").over(Window.partitionBy())).alias("pct_customers"),
        "revenue",
        (F.col("revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(Window.partitionBy())).alias("pct_revenue"),
        F.when(F.col("customer_type") == "Repeat", F.col("median_gap_days")).alias("median_gap_days"),
    )


def gap_bucket(days) -> tuple:
    label = (
        F.when(days.isNull(), "No Second Order")
        .when(days <= 30, "0-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .otherwise("90+")
    )
    sort_key = (
        F.when(days.isNull(), 5).when(days <= 30, 1).when(days <= 60, 2).when(days <= 90, 3).otherwise(4)
    )
    return label, sort_key.cast("int")


def gap_bucket_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identified customers per days-to-second-order bucket, with a sort key for charts."""
    ws = Workspace(spark, source_dir)
    label, sort_key = gap_bucket(F.col("days_to_second_order"))
    return identified_customers(ws).groupBy(label.alias("gap_bucket"), sort_key.alias("sort_key")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def guest_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of valid revenue and lines from guest checkouts, and the number of guest orders."""
    ws = Workspace(spark, source_dir)
    guest = F.col("customer_key") == UNKNOWN_KEY
    amount = F.col("sales_amount").cast("double")
    return valid_sales_table(ws).agg(
        (F.sum(F.when(guest, amount).otherwise(0.0)) / F.sum(amount)).alias("guest_revenue_share"),
        (F.sum(guest.cast("long")) / F.count(F.lit(1))).alias("guest_line_share"),
        F.count_distinct(F.when(guest, F.col("invoice"))).alias("guest_orders"),
    )


def seasonal_share_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: January-November revenue, its October-November share, and growth on the year before."""
    ws = Workspace(spark, source_dir)
    m = F.month("full_date")
    per = valid_sales_table(ws).groupBy(F.year("full_date").cast("int").alias("year")).agg(
        F.coalesce(F.sum(F.when(m <= 11, F.col("sales_amount"))), F.lit(0)).cast(MONEY).alias("jan_nov_revenue"),
        F.sum(F.when(m.isin(10, 11), F.col("sales_amount"))).alias("_oct_nov"),
    )
    prev = per.select((F.col("year") + 1).alias("year"), F.col("jan_nov_revenue").alias("_prev"))
    jn = F.col("jan_nov_revenue").cast("double")
    return per.join(prev, on="year", how="left").select(
        "year",
        "jan_nov_revenue",
        F.when(jn != 0, F.coalesce(F.col("_oct_nov").cast("double"), F.lit(0.0)) / jn).alias("oct_nov_share"),
        F.when(F.col("_prev").cast("double") != 0, jn / F.col("_prev").cast("double") - 1).alias("yoy_growth"),
    )


def top_share(df: DataFrame, value: str, key: str, denominator: int = 10) -> DataFrame:
    """One row: n, k = floor(n / denominator), total, and the share held by the k largest values.

    Ranks come from the distributed running-total operator, so no task sorts all rows.
    """
    n = df.count()
    k = n // denominator
    v = F.col(value).cast("double")
    ranked = running_totals(df.select(key, v.alias("_v")), [-F.col("_v"), F.col(key)])
    stats = ranked.agg(
        F.sum(F.when(F.col("cum_through") <= k, F.col("_v")).otherwise(0.0)).alias("_top"),
        F.sum("_v").alias("total"),
    )
    return stats.select(
        F.lit(n).cast("bigint").alias("customers"),
        F.lit(k).cast("bigint").alias("top_customers"),
        "total",
        (F.col("_top") / F.col("total")).alias("top_share"),
    )


def top_decile_customer_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of identified-customer revenue held by the top tenth of customers."""
    ws = Workspace(spark, source_dir)
    return top_share(identified_customers(ws), "total_revenue", "customer_key").select(
        "customers", "top_customers", "top_share"
    )


# ------------------------------------------------------------ the same in SQL

KPI_SUMMARY_SQL = f"""
WITH v AS ({VALID_LINES_SQL})
SELECT CAST(year(invoice_date) AS INT) AS year, sum(sales_amount) AS revenue,
       count(DISTINCT invoice) AS orders, count(DISTINCT customer_id) AS customers,
       sum(quantity) AS units,
       CASE WHEN count(DISTINCT invoice) > 0
            THEN CAST(sum(sales_amount) AS DOUBLE) / count(DISTINCT invoice) END AS aov
FROM v
GROUP BY ROLLUP (CAST(year(invoice_date) AS INT))
"""

GUEST_SHARE_SQL = f"""
WITH v AS ({VALID_LINES_SQL})
SELECT sum(CASE WHEN customer_id IS NULL THEN CAST(sales_amount AS DOUBLE) ELSE 0.0 END)
         / sum(CAST(sales_amount AS DOUBLE)) AS guest_revenue_share,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS DOUBLE) / count(*) AS guest_line_share,
       count(DISTINCT CASE WHEN customer_id IS NULL THEN invoice END) AS guest_orders
FROM v
"""

MONTHLY_REVENUE_SQL = f"""
WITH v AS ({VALID_LINES_SQL}),
latest AS (SELECT max(CAST(invoice_date AS DATE)) AS d FROM v),
per AS (SELECT strftime(invoice_date, '%Y-%m') AS year_month, sum(sales_amount) AS revenue FROM v GROUP BY 1)
SELECT year_month, revenue, avg(CAST(revenue AS DOUBLE)) OVER () AS avg_month_revenue,
       CAST(year_month = strftime(latest.d, '%Y-%m') AND latest.d < last_day(latest.d) AS INT)
         AS is_partial_month
FROM per, latest
"""

SEASONAL_SHARE_YOY_SQL = f"""
WITH per AS (
  SELECT CAST(year(invoice_date) AS INT) AS year,
         coalesce(sum(sales_amount) FILTER (WHERE month(invoice_date) <= 11), 0) AS jan_nov_revenue,
         sum(sales_amount) FILTER (WHERE month(invoice_date) IN (10, 11)) AS oct_nov
  FROM ({VALID_LINES_SQL}) GROUP BY 1
)
SELECT p.year, p.jan_nov_revenue,
       CASE WHEN p.jan_nov_revenue <> 0
            THEN coalesce(CAST(p.oct_nov AS DOUBLE), 0.0) / CAST(p.jan_nov_revenue AS DOUBLE) END AS oct_nov_share,
       CASE WHEN q.jan_nov_revenue <> 0
            THEN CAST(p.jan_nov_revenue AS DOUBLE) / CAST(q.jan_nov_revenue AS DOUBLE) - 1 END AS yoy_growth
FROM per p LEFT JOIN per q ON q.year = p.year - 1
"""

TOP_COUNTRIES_SQL = f"""
WITH per AS (
  SELECT coalesce(country, 'Unknown') AS country_name, sum(sales_amount) AS revenue
  FROM ({VALID_LINES_SQL}) GROUP BY 1
),
shares AS (
  SELECT *, CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER () AS share FROM per
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country_name) AS INT) AS rank_no,
       country_name, revenue, share,
       (SELECT count(*) FROM shares WHERE share < 0.01) AS countries_below_1pct
FROM shares
ORDER BY revenue DESC, country_name
LIMIT 10
"""

CUSTOMER_TYPE_SHARES_SQL = f"""
WITH c AS (
  SELECT CASE WHEN is_repeat_customer = 1 THEN 'Repeat' ELSE 'One-Time' END AS customer_type,
         total_revenue, date_diff('day', first_order_date, second_order_date) AS gap
  FROM ({IDENTIFIED_CUSTOMERS_SQL})
),
per AS (
  SELECT customer_type, count(*) AS customers, sum(total_revenue) AS revenue,
         quantile_cont(gap, 0.5) AS median_gap_days
  FROM c GROUP BY 1
)
SELECT customer_type, customers,
       CAST(customers AS DOUBLE) / sum(customers) OVER () AS pct_customers,
       revenue,
       CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER () AS pct_revenue,
       CAST(median_gap_days AS DOUBLE) AS median_gap_days
FROM per
"""
