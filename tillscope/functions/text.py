"""Text expressions: case- and trailing-space-insensitive keys and the junk rules.

The source system compares text ignoring case and trailing spaces, so keys used
for grouping and matching are `upper(rtrim(x))`. Junk rules arrive as a table of
(rule_kind, value) pairs; they are turned into one column expression, shared by
the preview report and the deletion step so the two can never disagree.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names reported for the two junk rule families.
UPPER_RULE = "uppercase - exact match"
LOWER_RULE = "non-uppercase - pattern"


def ci_key(c: Column) -> Column:
    """Grouping key that ignores case and trailing spaces (nulls stay null)."""
    return F.upper(F.rtrim(c))


def is_all_upper(c: Column) -> Column:
    return c == F.upper(c)


def is_short_value(description: Column, short_values: Iterable[str]) -> Column:
    """Description equal to one of `short_values`, ignoring case and trailing spaces."""
    values = [v.rstrip(" ").upper() for v in short_values]
    if not values:
        return F.lit(False)
    return ci_key(description).isin(values)


def junk_rule(description: Column, rules: dict[str, list[str]]) -> Column:
    """Name of the junk rule that removes `description`, or null when it is kept.

    Judged on the text as it stands (before trimming or uppercasing):
    an all-uppercase text is junk only when its trimmed form equals an
    `upper_exact` value; any other text is junk when it contains a
    `lower_pattern` value or equals a `lower_exact` value, ignoring case.
    """
    upper_exact = [v.upper() for v in rules.get("upper_exact", [])]
    patterns = [v.lower() for v in rules.get("lower_pattern", [])]
    lower_exact = [v.upper() for v in rules.get("lower_exact", [])]

    upper_hit = F.upper(F.trim(description)).isin(upper_exact) if upper_exact else F.lit(False)
    lowered = F.lower(description)
    lower_hit = F.lit(False)
    for p in patterns:
        lower_hit = lower_hit | lowered.contains(p)
    if lower_exact:
        lower_hit = lower_hit | F.upper(description).isin(lower_exact)

    upper = is_all_upper(description)
    return (
        F.when(description.isNull(), F.lit(None))
        .when(upper & upper_hit, F.lit(UPPER_RULE))
        .when(~upper & lower_hit, F.lit(LOWER_RULE))
    )
