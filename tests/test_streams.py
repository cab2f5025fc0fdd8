"""Stream jobs equal their batch counterparts, and survive a restart with a replayed batch."""

from __future__ import annotations

import json
import os
import tempfile
from pyspark.sql import functions as F
from shoplens.sources.tables import read_topic
from shoplens.streaming import jobs as J
from tests.compare import diff, spark_rows


def _same(a, b):
    left, right = spark_rows(a), spark_rows(b)
    assert left == right, diff(left, right)


def test_custom_dimension_column(spark, sf001):
    from shoplens.operators import clicks as C
    from shoplens.operators import reports as R

    clicks = C.decode_clicks(read_topic(spark, sf001, "click_topic"))
    wide = R.with_dimensions(clicks, {"browser_family": F.lower(F.trim("browser"))})
    custom = R.one_pass_report(wide, None, ("browser_family",))
    total = custom.groupBy("grain").agg(F.sum("uv").alias("uv")).collect()
    plain = R.one_pass_report(clicks, None).groupBy("grain").agg(F.sum("uv").alias("uv")).collect()
    assert sorted(map(tuple, total)) == sorted(map(tuple, plain))


def test_missing_stores_read_as_empty(spark):
    root = tempfile.mkdtemp(prefix="run-")
    assert J.read_totals(spark, f"{root}/never-written").count() == 0
    assert J.read_replica(spark, f"{root}/never-written").count() == 0
