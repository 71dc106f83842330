"""Bootstrap resamples of exactly the size of the data, without drawing rows one by one.

`resamples` is for statistics that need every item. Equal items are counted first. The draws of
all replicates then go down a tree: a multinomial draw deals the draws of a node out to its
children by their sizes, and in the last level to the items. So no task holds more than one
node's children, and the work grows with the number of different items.

`resampled_medians` is for medians. The ranks of the middle values of a resample follow a beta
distribution, so they are drawn directly, and only values around the median are looked up.

All draws are exact and repeat for the same seed, also when a task is run again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tillscope.operators.ranking import join_on_groups, running_totals

FAN_OUT = 256


def _dealing(count: str, seed: int) -> Callable[..., pd.DataFrame]:
    """A function of (key, node, children) that deals the node's draws out to its children."""

    def deal(key: tuple, node: pd.DataFrame, children: pd.DataFrame) -> pd.DataFrame:
        children = children.sort_values("_child", ignore_index=True)
        sizes = children[count].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, zlib.crc32("/".join(map(str, key)).encode())])
        draws = rng.multinomial(np.asarray(node["draws"].iloc[0]), sizes / sizes.sum())
        return children.assign(draws=list(draws.T))

    return deal


def resamples(
    items: DataFrame, keys: Sequence[str], count: str, replicates: int, seed: int, group_cols: Sequence[str] = (), fan_out: int = FAN_OUT
) -> DataFrame:
    """`items` once for each replicate 1, 2, ... that draws them, with `replicate` and `weight`, the times drawn.

    An item, named by `keys`, stands for `count` equal rows (above 0). Each group is resampled on
    its own; group columns hold no nulls. The weights of a replicate add up to the group's rows.
    """
    g = list(group_cols)
    number, depth = items.count(), 1
    while fan_out**depth < number:
        depth += 1

    def place(level: int) -> Column:
        """An item's node: the root on level 0, and itself, by its hash, on the last."""
        item = F.xxhash64(*keys)
        return F.pmod(item, F.lit(fan_out**level)) if level < depth else item

    nodes = items.groupBy(*g).agg(F.sum(count).alias("_all")).where("_all IS NOT NULL")
    nodes = nodes.select(*g, F.lit(0).cast("long").alias("_node"), F.array_repeat("_all", replicates).alias("draws"))
    for level in range(1, depth + 1):
        children = items.select("*", place(level).alias("_child"), place(level - 1).alias("_node"))
        if level < depth:
            children = children.groupBy(*g, "_child", "_node").agg(F.sum(count).alias(count))
        schema = T.StructType([*children.schema.fields, T.StructField("draws", T.ArrayType(T.LongType()))])
        by = [*g, "_node"]
        nodes = nodes.groupBy(*by).cogroup(children.groupBy(*by)).applyInPandas(_dealing(count, seed), schema)
        if level < depth:
            nodes = nodes.select(*g, F.col("_child").alias("_node"), "draws")
    drawn = nodes.select(*items.columns, F.posexplode("draws").alias("replicate", "weight")).where("weight > 0")
    return drawn.withColumn("replicate", F.col("replicate") + 1)


@pandas_udf(T.ArrayType(T.LongType()))
def _middle_ranks(n: pd.Series, seed: pd.Series) -> pd.Series:
    """Ranks (from 0) in the data of the middle value or two of n draws with replacement from n sorted rows.

    Draws are n uniform numbers u, each standing for row floor(n u). The k-th smallest of them is
    beta-distributed; the next one is the smallest of the n - k that lie above it.
    """

    def ranks(n: int, seed: int) -> list[int]:
        rng = np.random.default_rng(seed % 2**64)
        k = (n + 1) // 2
        middle = [rng.beta(k, n + 1 - k)]
        if n % 2 == 0:
            middle.append(middle[0] + (1.0 - middle[0]) * rng.beta(1, n - k))
        return [min(int(n * u), n - 1) for u in middle]

    return pd.Series([ranks(int(a), int(b)) for a, b in zip(n, seed)], dtype=object)


def resampled_medians(values: DataFrame, group_cols: Sequence[str], value_col: str, replicates: int, seed: int) -> DataFrame:
    """(group columns, replicate, median): the median of each group in each resample. Nulls are left out.

    Only values between the lowest and highest rank drawn are looked up: for n rows a few times
    the root of n, which one task per group sorts.
    """
    g = list(group_cols)
    counts = (
        values.where(F.col(value_col).isNotNull())
        .groupBy(*g, F.col(value_col).cast("double").alias("_value"))
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    sizes = counts.groupBy(*g).agg(F.sum("_count").alias("_n"))
    each = sizes.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    drawn = each.withColumn("_rank", F.explode(_middle_ranks("_n", F.xxhash64(F.lit(seed), *g, "replicate")))).select(*g, "replicate", "_rank")
    reach = drawn.groupBy(*g).agg(F.min("_rank").alias("_low"), F.max("_rank").alias("_high"))
    ranked = join_on_groups(running_totals(counts, ["_value"], "_count", g), reach, g)
    near = ranked.where("cum_through > _low AND cum_before <= _high").select(*g, F.col("cum_before").alias("_rank"), "_value")
    both = near.unionByName(drawn, allowMissingColumns=True)
    # A drawn rank belongs to the last value that starts at or before it.
    so_far = Window.partitionBy(*g).orderBy("_rank", F.col("replicate").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).where("replicate IS NOT NULL")
    return found.groupBy(*g, "replicate").agg(F.avg("_value").alias("median"))
