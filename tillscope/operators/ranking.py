"""Exact order statistics without funnelling a whole table into one task.

A global `Window.orderBy` sorts every row in a single task. These operators get
exact running totals in a distributed way instead:

1. an approximate quantile sketch of the leading order key splits the key range
   into buckets of similar size (sketches merge, so this is one cheap pass);
2. per-bucket totals (one small row per bucket) give each bucket's offset;
3. a window partitioned by bucket sorts only that bucket's rows.

Running totals are exact; only the bucket sizes rely on the sketch. Exact
quantiles, rank-based AUC, cumulative shares and dense keys are built on top.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_on_groups(left: DataFrame, right: DataFrame, group_cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on group columns treating nulls as equal (a null segment is a group of its own)."""
    g = list(group_cols)
    if not g:
        raise ValueError("join_on_groups needs at least one key column")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in g else F.col(c) for c in right.columns])
    cond = None
    for c in g:
        part = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = part if cond is None else cond & part
    return left.join(renamed, on=cond, how=how).drop(*[f"_r_{c}" for c in g])


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    return max(8, min(4 * parts, 1024))


def _edges_below(value: Column, edges: Sequence[Column], first: int = 0) -> Column:
    """`first` plus the number of ascending `edges` below the value, by halving: a thousand edges nest ten deep."""
    if not edges:
        return F.lit(first)
    middle = len(edges) // 2
    above = _edges_below(value, edges[middle + 1 :], first + middle + 1)
    return F.when(edges[middle] < value, above).otherwise(_edges_below(value, edges[:middle], first))


def running_totals(
    df: DataFrame,
    order: Sequence[str | Column],
    weight: str | Column | None = None,
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
    before: str = "cum_before",
    through: str = "cum_through",
) -> DataFrame:
    """Add exact running sums of `weight` (1 per row by default) in `order` within each group.

    `before` is the sum over rows strictly earlier in the order, `through` adds the
    row itself. The order must be total (add tie-breakers) for ranks to be
    deterministic. The first order expression must be numeric, date or timestamp:
    it defines the buckets. With `buckets=1` (many small groups, such as
    bootstrap replicates) each group is sorted as one window partition.
    """
    order_cols = [_as_col(c) for c in order]
    g = list(group_cols)
    n_buckets = _bucket_count(df, buckets)
    x = df.withColumn("_o0", order_cols[0]).withColumn(
        "_w", F.lit(1).cast("long") if weight is None else _as_col(weight)
    )
    if n_buckets == 1:
        # Many small groups: each group is one window partition already.
        inside = (
            Window.partitionBy(*g).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        x = x.withColumn(through, F.sum("_w").over(inside))
        x = x.withColumn(before, F.col(through) - F.col("_w"))
        return x.drop("_o0", "_w")
    probs = [i / n_buckets for i in range(1, n_buckets)]
    sketch = F.percentile_approx(F.col("_o0").cast("double"), probs, 10000).alias("_bounds")
    value = F.col("_o0").cast("double")
    if g:
        bounds = x.groupBy(*g).agg(sketch)
        x = join_on_groups(x, bounds, g)
        edges = [F.element_at("_bounds", i + 1) for i in range(len(probs))]
    else:
        row = x.agg(sketch).first()
        edges = [F.lit(float(e)) for e in sorted(set(row["_bounds"] or []))] if row else []
    x = x.withColumn("_bucket", _edges_below(value, edges))
    if g:
        x = x.drop("_bounds")

    totals = x.groupBy(*g, "_bucket").agg(F.sum("_w").alias("_bucket_total"))
    earlier = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *g, "_bucket", F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)).alias("_offset")
    )
    if not g:
        # At most one row per bucket, a size fixed by `buckets`.
        offsets = F.broadcast(offsets)
    x = join_on_groups(x, offsets, [*g, "_bucket"])
    inside = (
        Window.partitionBy(*g, "_bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    x = x.withColumn(through, F.col("_offset") + F.sum("_w").over(inside))
    x = x.withColumn(before, F.col(through) - F.col("_w"))
    return x.drop("_o0", "_w", "_bucket", "_offset")


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    weight: str | Column | None = None,
    names: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Same definition as `percentile`/`PERCENTILE_CONT`: for n values the p-quantile
    sits at 0-based position p * (n - 1). Values are first compressed to
    (value, count) pairs, so heavy repeats cost nothing. Nulls are ignored.
    Returns one row per group with one column per probability (null for an
    empty group).
    """
    g = list(group_cols)
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    v = _as_col(value).cast("double")
    w = F.lit(1).cast("long") if weight is None else _as_col(weight).cast("long")
    counts = (
        df.select(*g, v.alias("_v"), w.alias("_c"))
        .where(F.col("_v").isNotNull() & (F.col("_c") > 0))
        .groupBy(*g, "_v")
        .agg(F.sum("_c").alias("_c"))
    )
    ranked = running_totals(counts, ["_v"], "_c", g, buckets=buckets)

    if g:
        sizes = counts.groupBy(*g).agg(F.sum("_c").alias("_n"))
        ranked = join_on_groups(ranked, sizes, g)
        n = F.col("_n")
    else:
        total = counts.agg(F.sum("_c")).first()[0]
        n = F.lit(int(total or 0))

    def at(rank: Column) -> Column:
        return (F.col("cum_before") <= rank) & (rank < F.col("cum_through"))

    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (n - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.max(F.when(at(lo), F.col("_v"))).alias(f"_lo{i}"),
            F.max(F.when(at(hi), F.col("_v"))).alias(f"_hi{i}"),
            F.max(pos - lo).alias(f"_fr{i}"),
        ]
    out = ranked.groupBy(*g).agg(*aggs)
    cols = [
        (F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(names[i])
        for i in range(len(probs))
    ]
    return out.select(*g, *cols)


def exact_quantile_values(
    df: DataFrame, value: str | Column, probs: Sequence[float], weight: str | Column | None = None
) -> list[float | None]:
    """Driver-side list of exact global quantiles (a handful of numbers)."""
    row = exact_quantiles(df, value, probs, weight=weight).first()
    return [None if row is None else row[i] for i in range(len(probs))]


def dense_keys(df: DataFrame, order: Sequence[str | Column], name: str, start: int = 1) -> DataFrame:
    """Consecutive keys start, start+1, ... following a total `order` of distinct rows.

    As for `running_totals`, the first order expression must be numeric or a date.
    """
    keyed = running_totals(df, order, before="_rank0", through="_rank1")
    return keyed.withColumn(name, (F.col("_rank0") + F.lit(start))).drop("_rank0", "_rank1")

