"""Statistical tests behind the repeat-purchase and seasonality findings.

* repeat versus one-time spend: medians, means, Mann-Whitney U (tie- and
  continuity-corrected normal approximation) and Cliff's delta;
* bootstrap intervals for median differences, the median days to a second
  order and the share returning within 30 days;
* a customer-month panel (did the customer order in that month?) and a
  Yates-corrected chi-square test of autumn against winter ordering, with a
  bootstrap over whole customers.

U comes from ranks computed on (value, count) pairs, the panel is generated
with `sequence`/`explode` per customer, and resamples are drawn over counts of
equal values.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.dates import month_index
from tillscope.operators.bootstrap import resampled_medians, resamples
from tillscope.operators.classification import auc_from_counts, score_counts
from tillscope.operators.ranking import exact_quantiles
from tillscope.plans.reporting import identified_customers, order_summary_table
from tillscope.plans.workspace import Workspace

SEED = 42
RESAMPLES = 5000
AUTUMN = (10, 11)
WINTER = (1, 2)


def _normal_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def spend_groups(ws: Workspace) -> DataFrame:
    """(group_name, is_repeat, value) rows: total revenue of identified customers, all and not censored."""
    c = identified_customers(ws).select(
        F.col("is_repeat_customer").alias("is_repeat"),
        F.col("total_revenue").cast("double").alias("value"),
        "is_censored",
    )
    both = c.select(F.lit("all").alias("group_name"), "is_repeat", "value").unionByName(
        c.where(F.col("is_censored") == 0).select(F.lit("not_censored").alias("group_name"), "is_repeat", "value")
    )
    return both


def mann_whitney(values: DataFrame, group_col: str, label_col: str, value_col: str) -> DataFrame:
    """Per group: n1 (label 1), n2 (label 0), U of label-1 values, tie term sum(t^3 - t)."""
    counts = score_counts(values, value_col, label_col, [group_col])
    auc = auc_from_counts(counts, [group_col])
    ties = counts.groupBy(group_col).agg(
        F.sum(F.pow(F.col("pos") + F.col("neg"), 3) - (F.col("pos") + F.col("neg"))).alias("tie_term")
    )
    return auc.join(ties, on=group_col).select(
        group_col,
        F.col("positives").alias("n1"),
        F.col("negatives").alias("n2"),
        (F.col("auc") * F.col("positives") * F.col("negatives")).alias("u"),
        "tie_term",
    )


def repeat_spend_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend of repeat versus one-time customers: medians, means, U, Cliff's delta, p-value."""
    ws = Workspace(spark, source_dir)
    vals = spend_groups(ws)
    med = exact_quantiles(vals, "value", [0.5], ["group_name", "is_repeat"], names=["median"]).collect()
    means = vals.groupBy("group_name", "is_repeat").agg(F.avg("value").alias("mean")).collect()
    mw = {r.group_name: r for r in mann_whitney(vals, "group_name", "is_repeat", "value").collect()}
    get = {(r.group_name, r.is_repeat): r["median"] for r in med}
    avg = {(r.group_name, r.is_repeat): r["mean"] for r in means}
    rows = []
    for name in ("all", "not_censored"):
        r = mw.get(name)
        n1 = int(r.n1) if r else 0
        n2 = int(r.n2) if r else 0
        u = float(r.u) if r and r.u is not None else None
        p = None
        if u is not None and n1 and n2:
            n = n1 + n2
            var = n1 * n2 / 12.0 * ((n + 1) - float(r.tie_term) / (n * (n - 1)))
            if var > 0:
                z = (abs(u - n1 * n2 / 2.0) - 0.5) / math.sqrt(var)
                p = min(1.0, 2.0 * _normal_sf(max(z, 0.0)) if z > 0 else 1.0)
        m1, m2 = get.get((name, 1)), get.get((name, 0))
        rows.append(
            (
                name, n1, n2, m1, m2,
                m1 - m2 if m1 is not None and m2 is not None else None,
                avg.get((name, 1)), avg.get((name, 0)), u,
                2.0 * u / (n1 * n2) - 1.0 if u is not None and n1 and n2 else None,
                p,
            )
        )
    return spark.createDataFrame(
        rows,
        "group_name string, n_repeat bigint, n_one_time bigint, median_repeat double, median_one_time double, "
        "median_difference double, mean_repeat double, mean_one_time double, u double, cliffs_delta double, p_value double",
    )


def bootstrap_median_intervals(spark: SparkSession, source_dir: str, replicates: int = RESAMPLES) -> DataFrame:
    """Bootstrap 95% intervals of spend median differences, median days to second order, 30-day return share."""
    ws = Workspace(spark, source_dir)
    spend = spend_groups(ws).select(
        F.concat(F.lit("median_difference_"), F.col("group_name")).alias("statistic"),
        F.col("is_repeat").alias("part"),
        "value",
    )
    days = identified_customers(ws).where(F.col("is_repeat_customer") == 1).select(
        F.lit("median_days_to_second").alias("statistic"),
        F.lit(1).alias("part"),
        F.col("days_to_second_order").cast("double").alias("value"),
    )
    medians_in = spend.unionByName(days)
    point = exact_quantiles(medians_in, "value", [0.5], ["statistic", "part"], names=["m"]).collect()
    sizes = medians_in.where(F.col("value").isNotNull()).groupBy("statistic").agg(F.count(F.lit(1)).alias("n")).collect()
    boot = resampled_medians(medians_in, ["statistic", "part"], "value", replicates, SEED)
    per_rep = boot.groupBy("statistic", "replicate").agg(
        F.max(F.when(F.col("part") == 1, F.col("median"))).alias("m1"),
        F.max(F.when(F.col("part") == 0, F.col("median"))).alias("m0"),
    )
    stat = F.when(F.col("statistic").startswith("median_difference"), F.col("m1") - F.col("m0")).otherwise(F.col("m1"))
    ci = exact_quantiles(per_rep.withColumn("s", stat), "s", [0.025, 0.975], ["statistic"], names=["low", "high"], buckets=1)

    share_counts = (
        identified_customers(ws)
        .where((F.col("is_repeat_customer") == 1) & F.col("days_to_second_order").isNotNull())
        .groupBy((F.col("days_to_second_order") <= 30).cast("int").alias("within"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    reps = resamples(share_counts, ["within"], "c", replicates, SEED)
    shares = reps.groupBy("replicate").agg(
        (F.sum(F.col("weight") * F.col("within")) / F.sum("weight")).alias("s")
    ).where(F.col("s").isNotNull())
    share_ci = exact_quantiles(shares, "s", [0.025, 0.975], names=["low", "high"], buckets=1).first()
    sc = {r.within: r.c for r in share_counts.collect()}
    n_days = sum(sc.values())

    pts = {(r.statistic, r.part): r.m for r in point}
    n_by = {r.statistic: r.n for r in sizes}
    cis = {r.statistic: (r.low, r.high) for r in ci.collect()}
    rows = []
    for name in ("median_difference_all", "median_difference_not_censored", "median_days_to_second"):
        if name.startswith("median_difference"):
            a, b = pts.get((name, 1)), pts.get((name, 0))
            value = a - b if a is not None and b is not None else None
        else:
            value = pts.get((name, 1))
        low, high = cis.get(name, (None, None))
        rows.append((name, value, low, high, int(n_by.get(name, 0))))
    rows.append(
        ("share_within_30d", sc.get(1, 0) / n_days if n_days else None, share_ci["low"], share_ci["high"], n_days)
    )
    return spark.createDataFrame(rows, "statistic string, value double, low double, high double, n bigint")


def customer_months(ws: Workspace) -> DataFrame:
    """(customer_id, month_index, calendar_month, ordered) from the month after the first order to the last full month."""

    def build() -> DataFrame:
        orders = order_summary_table(ws).where(F.col("customer_id").isNotNull())
        latest: dt.date = orders.agg(F.max("order_date")).first()[0]
        last_full = latest.year * 12 + latest.month - 1
        active = orders.select("customer_id", month_index(F.col("order_date")).alias("m")).distinct()
        firsts = active.groupBy("customer_id").agg(F.min("m").alias("first_m"))
        panel = firsts.where(F.col("first_m") + 1 <= last_full).select(
            "customer_id", F.explode(F.sequence(F.col("first_m") + 1, F.lit(last_full))).alias("m")
        )
        flagged = panel.join(active.withColumn("ordered", F.lit(1)), on=["customer_id", "m"], how="left")
        return flagged.select(
            "customer_id",
            F.col("m").alias("month_index"),
            (F.pmod(F.col("m") - 1, F.lit(12)) + 1).cast("int").alias("calendar_month"),
            F.coalesce("ordered", F.lit(0)).cast("int").alias("ordered"),
        )

    return ws.table("customer_month_panel", build)


def customer_month_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customer-months with an order, per calendar month."""
    ws = Workspace(spark, source_dir)
    return customer_months(ws).groupBy("calendar_month").agg(
        F.count(F.lit(1)).alias("customer_months"), F.avg("ordered").alias("share_ordering")
    )


def yates_chi_square(a: float, b: float, c: float, d: float) -> tuple[float | None, float | None]:
    """Pearson chi-square of the 2x2 table [[a, b], [c, d]] with Yates' continuity correction, and its p-value."""
    n = a + b + c + d
    rows, cols = (a + b, c + d), (a + c, b + d)
    if n == 0 or 0 in rows or 0 in cols:
        return None, None
    chi2 = 0.0
    for obs, r, k in ((a, 0, 0), (b, 0, 1), (c, 1, 0), (d, 1, 1)):
        expected = rows[r] * cols[k] / n
        chi2 += max(abs(obs - expected) - 0.5, 0.0) ** 2 / expected
    return chi2, math.erfc(math.sqrt(chi2 / 2.0))


def _season_counts(panel: DataFrame) -> DataFrame:
    season = F.when(F.col("calendar_month").isin(*AUTUMN), "autumn").when(F.col("calendar_month").isin(*WINTER), "winter")
    return panel.where(season.isNotNull()).groupBy("customer_id").agg(
        F.sum((season == "autumn").cast("long")).alias("n_aut"),
        F.sum(F.when(season == "autumn", F.col("ordered")).otherwise(0)).alias("y_aut"),
        F.sum((season == "winter").cast("long")).alias("n_win"),
        F.sum(F.when(season == "winter", F.col("ordered")).otherwise(0)).alias("y_win"),
    )


def season_return_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Autumn versus winter share of customer-months with an order, Yates chi-square test."""
    ws = Workspace(spark, source_dir)
    t = _season_counts(customer_months(ws)).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_aut", "y_aut", "n_win", "y_win")]
    ).first()
    a_share = t.y_aut / t.n_aut if t.n_aut else None
    w_share = t.y_win / t.n_win if t.n_win else None
    chi2, p = yates_chi_square(t.y_aut, t.n_aut - t.y_aut, t.y_win, t.n_win - t.y_win)
    diff = a_share - w_share if a_share is not None and w_share is not None else None
    return spark.createDataFrame(
        [(a_share, w_share, diff, chi2, p)],
        "autumn_share double, winter_share double, difference double, chi2 double, chi2_p double",
    )


def season_difference_interval(spark: SparkSession, source_dir: str, replicates: int = RESAMPLES) -> DataFrame:
    """Bootstrap 95% interval of the autumn minus winter ordering share, resampling whole customers.

    Customers with the same (autumn months, autumn orders, winter months, winter
    orders) are interchangeable, so they are counted once and weighted together.
    """
    ws = Workspace(spark, source_dir)
    kinds = (
        _season_counts(customer_months(ws))
        .groupBy("n_aut", "y_aut", "n_win", "y_win")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    point = kinds.agg(
        (F.sum(F.col("y_aut") * F.col("c")) / F.sum(F.col("n_aut") * F.col("c"))
         - F.sum(F.col("y_win") * F.col("c")) / F.sum(F.col("n_win") * F.col("c"))).alias("d")
    ).first().d
    reps = resamples(kinds, ["n_aut", "y_aut", "n_win", "y_win"], "c", replicates, SEED)
    diffs = reps.groupBy("replicate").agg(
        (F.sum(F.col("y_aut") * F.col("weight")) / F.sum(F.col("n_aut") * F.col("weight"))
         - F.sum(F.col("y_win") * F.col("weight")) / F.sum(F.col("n_win") * F.col("weight"))).alias("d")
    ).where(F.col("d").isNotNull())
    q = exact_quantiles(diffs, "d", [0.025, 0.975], names=["lo", "hi"], buckets=1).first()
    return spark.createDataFrame(
        [(point, q.lo if q else None, q.hi if q else None)], "difference double, diff_low double, diff_high double"
    )
