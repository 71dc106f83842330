"""Joins against lookup tables, and small tables read whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 4_000_000  # narrow rows, about 200 MB in memory
LOOKUP_ROWS = 500_000  # rows with texts, about 100 MB in memory


def join_lookup(lines: DataFrame, lookup: DataFrame, on: str | Sequence[str] | Column, how: str = "left") -> DataFrame:
    """Join `lines` to a keyed `lookup`, a written table.

    Up to `LOOKUP_ROWS` rows are sent to the lines, which then stay where they are, whatever
    size in bytes the session broadcasts by itself. Adaptive execution picks the join for more.
    """
    few = lookup.count() <= LOOKUP_ROWS
    return lines.join(F.broadcast(lookup) if few else lookup, on=on, how=how)


def join_exceptions(lines: DataFrame, exceptions: DataFrame, on: str) -> DataFrame:
    """Left join to a written table that holds only the keys that differ from the rule.

    Up to `BROADCAST_ROWS` of them are sent to the lines, which then stay where they are.
    """
    few = exceptions.count() <= BROADCAST_ROWS
    return lines.join(F.broadcast(exceptions) if few else exceptions, on=on, how="left")


def collect_small(df: DataFrame, row_limit: int = 100_000) -> list:
    """Rows of a table that is small by design (rule lists, code lists)."""
    rows = df.limit(row_limit + 1).collect()
    if len(rows) > row_limit:
        raise ValueError(f"expected at most {row_limit} rows, the table holds more")
    return rows
