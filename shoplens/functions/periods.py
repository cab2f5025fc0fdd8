"""Period labels used as report keys.

Labels are UTC text: hour ``yyyyMMddHH``, day ``yyyyMMdd``, month ``yyyyMM``
(clicks) and day, month, year ``yyyy`` (orders).  Labels of one timeline
compare in time order as text, and each coarser label is a prefix of the
finer ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = "yyyyMMddHH"
DAY = "yyyyMMdd"
MONTH = "yyyyMM"
YEAR = "yyyy"


def label(ts: Column, pattern: str) -> Column:
    """Label of a timestamp in the session zone, which jobs pin to UTC."""
    return F.date_format(ts, pattern)


def prefix(hour_label: Column, length: int) -> Column:
    """Coarser label from a finer one: day and month labels are prefixes of the hour label."""
    return F.substring(hour_label, 1, length)


def from_epoch_ms(ms: Column) -> Column:
    """Timestamp of epoch milliseconds; null outside the years 1 to 9999, which labels can't name."""
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(ms))


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)
