"""Values that occur on more than one row, without shuffling those that occur once.

A first pass counts hashes only, 8 bytes each and summed before the shuffle, and marks those
met twice in bitmaps of a fixed total size. The second pass shuffles just the values whose hash
is marked. A value met once whose hash is marked by chance is dropped by the exact count, so
the result does not depend on the number of bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK_BITS = 1 << 27  # 16 MB


def repeated_values(rows: DataFrame, columns: Sequence[str], count: str = "rows", bits: int = MARK_BITS) -> DataFrame:
    """The combinations of `columns` on two or more rows, with their number of rows. Nulls count as equal."""
    slot = F.pmod(F.xxhash64(*columns), F.lit(bits))
    again = rows.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marks = again.groupBy(F.bitmap_bucket_number("slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_marks")
    )
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_marks", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (
        rows.select(*columns)
        .withColumn("_bucket", F.bitmap_bucket_number(slot))
        .join(F.broadcast(marks), "_bucket")
        .where(F.getbit(byte, (position % 8).cast("int")) == 1)
    )
    return marked.groupBy(*columns).agg(F.count(F.lit(1)).alias(count)).where(F.col(count) > 1)
