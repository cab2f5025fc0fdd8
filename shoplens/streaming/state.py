"""Visit flags on a stream, with what visitors were seen before kept in Spark's state store.

A visitor's labels are the hours, days and months of their clicks, and the
empty label, which stands for the first click ever.  Streaming deduplication
passes each label of a visitor once; that does not depend on the order in
which clicks arrive, and state never expires, so late clicks are flagged like
all others.  Within a micro-batch the first click that carries a new label,
by event time and position, gets its flag.

Stored last visits enter the state once, as a stream of their own: a table that
the first micro-batch reads and no later one does.  A label that a visitor had
at their stored last visit then counts once with +1, like all labels, and once with -1.

The first deduplication has the hour in its key, so a visitor who sends most
clicks is spread over tasks by channel and hour, and only one row for each of
these hours goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import periods as P
from shoplens.operators import visits as V

HOUR_KEYS = ["user_id", "channel_id", "hour"]


def _labels(hour: Column, lengths: tuple[int, ...] = tuple(V.LABEL_LENGTHS.values())) -> Column:
    return F.array(*[P.prefix(hour, n) for n in lengths])


def stored_hours(last_visits: DataFrame) -> DataFrame:
    """``user_id, channel_id, hours`` of stored last visits, one row per visitor; only repeated keys in the store give several hours."""
    return V.stored_visit_hours(last_visits).groupBy("user_id", "channel_id").agg(F.collect_set("hour").alias("hours"))


def stored_labels(stored: DataFrame) -> DataFrame:
    """``user_id, channel_id, label`` of :func:`stored_hours`, each once."""
    labels = F.array_distinct(F.flatten(F.transform("hours", lambda hour: _labels(hour))))
    return stored.select("user_id", "channel_id", F.explode(labels).alias("label"))


def with_hours(clicks: DataFrame) -> DataFrame:
    """Clicks with their ``hour``, dealt out by visitor and hour.

    Branches of a stream that ask for the same columns of these rows share the shuffle, so that clicks are decoded once.
    """
    return clicks.withColumn("hour", P.label(F.col("event_time"), P.HOUR)).repartition(*HOUR_KEYS)


def new_labels(hours: DataFrame, stored: DataFrame, lengths: tuple[int, ...] = tuple(V.LABEL_LENGTHS.values())) -> DataFrame:
    """``label`` and ``found`` of a stream of clicks with hours, where a visitor's label is new if its ``found`` sum to 1 within a micro-batch.

    ``stored`` is :func:`stored_labels` of a table that is read as a stream.
    Labels keep the columns of a click that brought them.  ``lengths`` are those of the labels that are asked for; no others enter the state.
    """
    labels = hours.dropDuplicates(HOUR_KEYS).withColumn("label", F.explode(_labels(F.col("hour"), lengths)))
    once = labels.unionByName(stored, allowMissingColumns=True).dropDuplicates(["user_id", "channel_id", "label"])
    return once.withColumn("found", F.lit(1)).unionByName(stored.withColumn("found", F.lit(-1)), allowMissingColumns=True)


def with_new_labels(rows: DataFrame, hours: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` of a click stream, and in between rows with a ``label`` (see :func:`new_labels`)."""
    unlabelled = rows.withColumns({"label": F.lit(None).cast("string"), "found": F.lit(None).cast("int")})
    return unlabelled.unionByName(new_labels(hours, stored), allowMissingColumns=True)


def first_clicks(batch: DataFrame, clicks: DataFrame, carry: tuple = ()) -> DataFrame:
    """Flagged first clicks of one micro-batch of :func:`with_new_labels`, whose clicks are ``clicks``."""
    # A visitor has at most one label for each hour, day and month that the micro-batch spans.
    found, stored = (F.collect_set(F.when(F.col("found") == n, F.col("label"))) for n in (1, -1))
    new = batch.where(F.col("label").isNotNull()).groupBy("user_id", "channel_id").agg(F.array_except(found, stored).alias("_new"))
    firsts = V.first_visits(clicks, None, carry).join(new, ["user_id", "channel_id"])
    flags = {flag: (F.col(flag) * F.array_contains("_new", P.prefix(F.col("hour"), n)).cast("int")) for flag, n in V.LABEL_LENGTHS.items()}
    return firsts.withColumns(flags).where(F.col("is_hour_new") == 1).drop("_new")


def read_labels(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``user_id, channel_id, label`` of every label that the state of a stopped click stream holds."""
    for operator in spark.read.format("state-metadata").load(checkpoint).select("operatorId").distinct().collect():
        state = spark.read.format("statestore").option("operatorId", operator[0]).load(checkpoint)
        if "label" in state.select("key.*").columns:
            return state.select("key.*")
    raise ValueError(f"{checkpoint} has no state of a click stream")


def counted_visitors(labels: DataFrame) -> DataFrame:
    """Per visitor, in how many hours, days and months the labels of :func:`read_labels` say that they came."""
    counts = {"hours": 10, "days": 8, "months": 6}
    return labels.groupBy("user_id", "channel_id").agg(*[F.count_if(F.length("label") == n).alias(c) for c, n in counts.items()])
