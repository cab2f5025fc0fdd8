"""Runs that follow each other over a growing topic.

Each attempt at a run writes to a folder of its own.  Once all its outputs are
written it adds a line to the job's log of finished runs: its folder, and the
last offset it read of each topic partition.  A run that goes on from another
takes stores and offsets from that line, so an attempt that stopped midway is
never seen, and nothing that a later run reads is ever overwritten.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root, work_dir
from shoplens.sources.stores import read_or_empty

#: Stands for the job's newest finished run, or for the beginning if there is none.
LATEST = "latest"
LOG_SCHEMA = "run string, number long, folder string, offsets map<int,long>, parts map<string,string>, finished double"


@dataclass(frozen=True)
class Run:
    """A run of a job; ``number`` counts the runs that it builds on, itself included."""

    run: str
    number: int
    folder: str
    #: Last offset read of each topic partition.
    offsets: dict[int, int] = field(default_factory=dict)
    #: Parts of stores that are kept by part, each with the folder of the run that wrote it last.
    parts: dict[str, str] = field(default_factory=dict)
    finished: float = 0.0


def _log(spark: SparkSession, job: str) -> str:
    return f"{checkpoint_root(spark)}/{job}/finished"


def finished_run(spark: SparkSession, job: str, run_id: str | int = LATEST) -> Run | None:
    """The newest finished attempt at a run; None if there is none."""
    log = read_or_empty(spark, _log(spark, job), LOG_SCHEMA)
    if run_id != LATEST:
        log = log.where(F.col("run") == str(run_id))
    order = [F.desc("finished")] if run_id != LATEST else [F.desc("number"), F.desc("finished")]
    found = log.orderBy(*order).first()
    return Run(**found.asDict()) if found else None


def start_run(spark: SparkSession, job: str, run_id: str | int | None, after: str | int | None) -> tuple[Run, Run | None]:
    """A new attempt at a run, and the finished run ``after`` which it starts (None: from the beginning)."""
    if after is not None and str(after) == str(run_id):
        raise ValueError(f"run {run_id} can't start from its own outputs")
    previous = None if after is None else finished_run(spark, job, after)
    if previous is None and after not in (None, LATEST):
        raise ValueError(f"run {after} of {job} has not finished; run it again, or go on from {LATEST!r}")
    name = uuid.uuid4().hex[:12] if run_id is None else str(run_id)
    folder = f"{work_dir(spark, job, name)}/{uuid.uuid4().hex[:12]}"
    return Run(name, previous.number + 1 if previous else 1, folder), previous


def unread(topic: DataFrame, previous: Run | None) -> DataFrame:
    """The topic's rows that ``previous`` and the runs before it have not read.

    The offsets are literals of a plain filter, so files and row groups with
    older messages only are skipped.
    """
    if previous is None or not previous.offsets:
        return topic
    part, offset = F.col("topic_partition"), F.col("topic_offset")
    later = [(part == p) & (offset > last) for p, last in sorted(previous.offsets.items())]
    return topic.where(reduce(or_, later, ~part.isin(*previous.offsets)))


def finish_run(spark: SparkSession, job: str, run: Run, previous: Run | None, rows: DataFrame, parts: dict[str, str] | None = None) -> Run:
    """Adds a run, which has written everything and read the topic's ``rows``, to the log of finished runs."""
    read = {r[0]: r[1] for r in rows.groupBy("topic_partition").agg(F.max("topic_offset")).collect()}
    done = replace(run, offsets={**(previous.offsets if previous else {}), **read}, parts=parts or {}, finished=time.time())
    line = spark.createDataFrame([(done.run, done.number, done.folder, done.offsets, done.parts, done.finished)], LOG_SCHEMA)
    line.coalesce(1).write.mode("append").parquet(_log(spark, job))
    return done
