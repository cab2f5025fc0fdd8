"""Small hand-built inputs in the shape of the topic and store tables.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc
TOPIC_SCHEMA = "topic_partition int, topic_offset bigint, broker_time timestamp, value string"
KEYED_SCHEMA = "row_key string, cells map<string,string>"


def ms(text: str) -> int:
    """Epoch milliseconds of a UTC ``yyyy-MM-dd HH:mm:ss`` text."""
    return int(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC).timestamp() * 1000)


def click_message(user, channel, **extra) -> str:
    body = {"channelID": channel, "userID": user, "categoryID": 1, "produceID": 2, "country": "cn",
            "province": "p", "city": "c", "network": "A", "source": "s", "browserType": "b",
            "entryTime": 1, "leaveTime": 2}
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not ...}, ensure_ascii=False)


def envelope(message: str, timestamp: int, count: int = 1) -> str:
    return json.dumps({"count": count, "message": message, "timestamp": timestamp}, ensure_ascii=False)


def topic(spark, values: list[str | None], partition: int = 0):
    """Topic rows at offsets 0, 1, ... of one partition, broker time = offset seconds."""
    rows = [(partition, i, dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=i), v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def keyed(spark, rows: list[tuple[str, dict]]):
    return spark.createDataFrame(rows, KEYED_SCHEMA)
