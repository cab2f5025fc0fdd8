"""Writing job outputs.

Outputs are Parquet folders under the job's work folder (inside the
cluster's shared checkpoint root).  Reading a written table back cuts the
lineage, so later steps and retries after a lost executor start from durable
files rather than recomputing the whole job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` and return the written table, which may be empty."""
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or an empty one with ``schema`` if it was never written; any other failure to read it is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _finished(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Numbers N of the subfolders ``<column>=N`` that are written in full."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{column}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(m.getPath().getParent().getName().partition("=")[2]) for m in found or [])


def read_batches(spark: SparkSession, folder: str, schema: str, last: int | None = None) -> DataFrame:
    """Rows that a stream wrote as ``folder/batch_id=N``: its newest compacted table and the batches after it.

    Empty before the first batch; ``last`` leaves out later batches.
    """
    batches = read_or_empty(spark, folder, f"{schema}, batch_id bigint")
    if last is not None:
        batches = batches.where(F.col("batch_id") <= last)
    compacted = _finished(spark, f"{folder}-compacted", "last")
    if not compacted:
        return batches.drop("batch_id")
    later = batches.where(F.col("batch_id") > compacted[-1]).drop("batch_id")
    return spark.read.schema(schema).parquet(f"{folder}-compacted/last={compacted[-1]}").unionByName(later)


def compact_batches(spark: SparkSession, folder: str, schema: str, reduce: Callable[[DataFrame], DataFrame],
                    stopped: bool = False) -> None:
    """Reduce the batches of ``folder`` to one table for readers.

    May run while the stream does, and then leaves out the newest batch, which
    a restart may be writing again; ``stopped`` says that none runs.  A batch
    that is replayed after it was folded changes nothing, as readers take only
    later ones.  ``reduce`` must give the same end result in steps as at once.
    """
    done, compacted = _finished(spark, folder, "batch_id"), _finished(spark, f"{folder}-compacted", "last")
    done = done if stopped else done[:-1]
    if done and done[-1] > max(compacted, default=-1):
        write_table(reduce(read_batches(spark, folder, schema, done[-1])), f"{folder}-compacted/last={done[-1]}")
