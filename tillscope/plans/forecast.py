"""Seasonal-naive revenue forecast with an empirical year-on-year ratio pool.

A target month is forecast as the same month one year earlier times a ratio
drawn from the observed year-on-year ratios, each equally likely. The forecast
quantiles are the exact quantiles of that discrete distribution (smallest
outcome whose cumulative share reaches q), so no random sampling is needed.
Ratios are matched to the month exactly twelve months earlier by a join on the
month, never by position, so gaps in the series cannot shift them.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscope.functions.dates import date_literal
from tillscope.plans.reporting import latest_order_date, order_summary_table
from tillscope.plans.workspace import Workspace

QUANTILES = {"median": 0.5, "p10": 0.1, "p90": 0.9, "p2_5": 0.025, "p97_5": 0.975}
HORIZON_MONTHS = 6
BACKTEST_MONTHS = 5
POOL_MONTHS = 6


def _month_end(d: dt.date) -> dt.date:
    return (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)


def monthly_series(ws: Workspace) -> DataFrame:
    """Full months of order revenue (guests included) with the ratio to the same month a year before."""

    def build() -> DataFrame:
        latest = latest_order_date(ws)
        per = order_summary_table(ws).groupBy(F.trunc("order_date", "month").alias("month_start")).agg(
            F.sum(F.col("order_revenue").cast("double")).alias("revenue")
        )
        if latest is not None and latest < _month_end(latest):
            per = per.where(F.col("month_start") != date_literal(latest.replace(day=1)))
        prior = per.select(F.add_months("month_start", 12).alias("month_start"), F.col("revenue").alias("_prior"))
        return per.join(prior, on="month_start", how="left").select(
            "month_start", "revenue", (F.col("revenue") / F.col("_prior")).alias("yoy_ratio")
        )

    return ws.table("monthly_revenue_yoy", build)


def monthly_revenue_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_series(Workspace(spark, source_dir))


def pool_quantiles(targets: DataFrame, pool: DataFrame) -> DataFrame:
    """Quantile columns of base * ratio over the ratio pool, for each (month_start, base_revenue) target.

    The pool is a handful of monthly ratios; ranks are assigned with a window
    over it and picked by an equi-join on the rank.
    """
    size = pool.count()
    ranked = pool.select(F.row_number().over(Window.orderBy("ratio")).alias("j"), "ratio")
    picks = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(q).alias("q")) for n, q in QUANTILES.items()])
    t = targets.withColumn("pick", F.explode(picks))
    # Index of the smallest outcome whose cumulative share reaches q (1-based).
    idx = {n: max(1, math.ceil(q * size - 1e-9)) for n, q in QUANTILES.items()}
    position = F.lit(None).cast("int")
    for n, i in idx.items():
        position = F.when(F.col("pick.name") == n, F.lit(i)).otherwise(position)
    # A negative base reverses the order of the outcomes.
    t = t.withColumn("j", F.when(F.col("base_revenue") >= 0, position).otherwise(F.lit(size + 1) - position))
    joined = t.join(ranked, on="j", how="left")
    wide = joined.groupBy("month_start", "base_revenue").pivot("pick.name", list(QUANTILES)).agg(
        F.first(F.col("base_revenue") * F.col("ratio"))
    )
    return wide.select("month_start", "base_revenue", *[F.col(n).cast("double").alias(n) for n in QUANTILES])


def seasonal_naive_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six months after the last full month: base month a year before times the ratio pool quantiles."""
    ws = Workspace(spark, source_dir)
    series = monthly_series(ws)
    last = series.agg(F.max("month_start")).first()[0]
    if last is None:
        return spark.createDataFrame([], "month_start date, base_revenue double, median double, p10 double, p90 double, p2_5 double, p97_5 double")
    steps = spark.range(1, HORIZON_MONTHS + 1).select(F.col("id").cast("int").alias("step"))
    targets = steps.select(F.add_months(date_literal(last), F.col("step")).alias("month_start"))
    base = series.select(F.add_months("month_start", 12).alias("month_start"), F.col("revenue").alias("base_revenue"))
    targets = targets.join(base, on="month_start", how="left")
    pool = series.where(F.col("yoy_ratio").isNotNull()).select(F.col("yoy_ratio").alias("ratio"))
    return pool_quantiles(targets, pool).select("month_start", "base_revenue", *QUANTILES)


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast the last five full months from ratios of the six months before them, and score it."""
    ws = Workspace(spark, source_dir)
    series = monthly_series(ws)
    last = series.agg(F.max("month_start")).first()[0]
    if last is None:
        return spark.createDataFrame(
            [], "month_start date, median double, p10 double, p90 double, p2_5 double, p97_5 double, actual double, "
            "abs_pct_error double, inside_80pct int, mape double"
        )
    first_target = F.add_months(date_literal(last), -(BACKTEST_MONTHS - 1))
    targets = series.where(F.col("month_start") >= first_target).select(
        "month_start", F.col("revenue").alias("actual")
    )
    base = series.select(F.add_months("month_start", 12).alias("month_start"), F.col("revenue").alias("base_revenue"))
    with_base = targets.join(base, on="month_start", how="left")
    pool = series.where(
        (F.col("month_start") >= F.add_months(first_target, -POOL_MONTHS))
        & (F.col("month_start") < first_target)
        & F.col("yoy_ratio").isNotNull()
    ).select(F.col("yoy_ratio").alias("ratio"))
    q = pool_quantiles(with_base.select("month_start", "base_revenue"), pool)
    scored = q.join(with_base.select("month_start", "actual"), on="month_start").select(
        "month_start",
        *QUANTILES,
        "actual",
        (F.abs(F.col("median") - F.col("actual")) / F.col("actual")).alias("abs_pct_error"),
        ((F.col("p10") <= F.col("actual")) & (F.col("actual") <= F.col("p90"))).cast("int").alias("inside_80pct"),
    )
    mape = scored.agg(F.avg("abs_pct_error")).first()[0]
    return scored.withColumn("mape", F.lit(mape).cast("double"))
