"""For each event the latest earlier one of the same key that is large enough, in linear space.

Joining every event with all earlier ones of its key grows with the square of a busy key. Here
sizes are put into ranges instead: 1, 2, 3 and so on, then pairs of these, then pairs of pairs.
A candidate stands in one range of each level, and "at least n" is the union of at most one
range a level. Within a range any candidate will do, so a running maximum over time answers for
all events at once; the best of an event's ranges is its match. Candidates only go to the
ranges that some event of their key asks for, mostly one or none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _levels(largest: int) -> Column:
    return F.sequence(F.lit(0), F.lit(max(int(largest), 1).bit_length()))


def latest_large_enough(
    events: DataFrame, candidates: DataFrame, keys: Sequence[str], time: str, size: str, event_id: str, tie_breakers: Sequence[str | Column] = ()
) -> DataFrame:
    """One row per matched event: `event_id` and `match`, the candidate's struct of `time`, the tie breakers and all its columns.

    A match has the event's keys, is not later and has at least its size. Of several the greatest
    by `time` and then by `tie_breakers` counts. `event_id` must be distinct and sizes positive;
    null keys match nothing.
    """
    largest = events.agg(F.max(size)).first()[0] or 0
    level = F.explode(_levels(largest)).alias("_level")
    sized = events.select(*keys, F.col(time).alias("_time"), F.col(event_id).alias("_event"), F.col(size).alias("_size"), level)
    # The first range of the level that lies wholly at or above the size; even ones are covered by the next level.
    # The last level has one such range, for all sizes above the largest that is asked for.
    asked = sized.withColumn("_range", F.expr("shiftright(_size - 1, _level) + 1")).where(F.col("_range") % 2 == 1).drop("_size")
    ranges = asked.groupBy(*keys).agg(F.collect_set(F.struct("_level", "_range")).alias("_asked"))
    ties = [F.col(t) if isinstance(t, str) else t for t in tie_breakers]
    rank = F.struct(F.col(time).alias("time"), *[t.alias(f"tie{i}") for i, t in enumerate(ties)], F.struct(*candidates.columns).alias("row"))
    # A size above all that are asked for counts as the least such power of two.
    top = F.lit(1 << max(int(largest), 1).bit_length())
    held = candidates.join(ranges, list(keys)).select(*keys, F.col(time).alias("_time"), rank.alias("_rank"), F.least(F.col(size), top).alias("_size"), "_asked")
    stands = F.filter("_asked", lambda r: F.call_function("shiftright", F.col("_size"), r["_level"]) == r["_range"])
    held = held.select(*keys, "_time", "_rank", F.lit(None).cast(events.schema[event_id].dataType).alias("_event"), F.inline(stands))
    asked = asked.withColumn("_rank", F.lit(None).cast(held.schema["_rank"].dataType))
    so_far = Window.partitionBy(*keys, "_level", "_range").orderBy("_time")  # rows of the same time included
    best = held.unionByName(asked).withColumn("_rank", F.max("_rank").over(so_far)).where("_event IS NOT NULL AND _rank IS NOT NULL")
    return best.groupBy(F.col("_event").alias(event_id)).agg(F.max("_rank").getField("row").alias("match"))
