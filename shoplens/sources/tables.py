"""Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table: topic captures
(``click_topic``, ``ad_topic``, ``change_topic``), keyed stores
(``visit_history``, ``order_replica``, ``stored_counters``) and the decoded
database log (``binlog_entries``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.stores import read_or_empty

TOPIC_COLUMNS = ("topic_partition", "topic_offset", "broker_time", "value")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, tables_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """A captured topic: position, broker time and the raw message text.

    A file with a single row group is read by one task; ``partitions``, or the
    session's setting ``shoplens.topic.partitions``, deals such a topic out to
    more before it is parsed.
    """
    topic = read_table(spark, tables_dir, name).select(*TOPIC_COLUMNS)
    partitions = partitions or int(spark.conf.get("shoplens.topic.partitions", "0"))
    return topic.repartition(partitions) if partitions else topic


def read_keyed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A keyed-store table: ``row_key string, cells map<string,string>``."""
    return read_table(spark, tables_dir, name).select("row_key", "cells")


def read_store(spark: SparkSession, tables_dir: str, name: str, written: bool = False) -> DataFrame:
    """A store that the jobs themselves keep.

    One that no run has written yet reads as empty, unless it is known to be ``written``.
    """
    schema = "table_name string, row_key string, cells map<string,string>" if name == "stored_counters" else "row_key string, cells map<string,string>"
    path = table_path(tables_dir, name)
    return spark.read.schema(schema).parquet(path) if written else read_or_empty(spark, path, schema)
