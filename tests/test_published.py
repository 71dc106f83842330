"""Published tables are replaced together or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tillscope.plans.cleaning import ValidationError
from tillscope.plans.published import Published


def _sizes(folder, spark) -> dict:
    return {name: table.count() for name, table in Published(spark, str(folder)).tables().items()}


def test_a_later_run_replaces_all_tables(spark, tmp_path):
    assert _sizes(tmp_path, spark) == {}
    assert Published(spark, str(tmp_path)).publish({"a": spark.range(3), "b": spark.range(4)}) == {"a": 3, "b": 4}
    opened = Published(spark, str(tmp_path)).tables()["a"]
    assert Published(spark, str(tmp_path)).publish({"a": spark.range(5)}) == {"a": 5}
    assert _sizes(tmp_path, spark) == {"a": 5, "b": 4}
    assert opened.count() == 3


def test_a_run_that_stops_midway_replaces_nothing(spark, tmp_path):
    published = Published(spark, str(tmp_path))
    published.publish({"a": spark.range(3), "b": spark.range(4)})
    broken = spark.range(2).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        published.publish({"a": spark.range(9), "b": broken})

    def refuse(tables):
        assert tables["a"].count() == 9
        raise ValidationError("refused")

    with pytest.raises(ValidationError):
        published.publish({"a": spark.range(9)}, refuse)
    assert _sizes(tmp_path, spark) == {"a": 3, "b": 4}
