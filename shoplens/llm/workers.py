"""What every Python-side operator of this package needs of the session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoplens.session import ship_package

#: Texts may have megabytes, so fewer rows travel to a Python worker at once than Spark's default of 10,000.
BATCH_ROWS = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on executors and keep their batches small; a lower setting stays."""
    ship_package(spark)
    if not 0 < int(spark.conf.get(_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_SETTING, str(BATCH_ROWS))
