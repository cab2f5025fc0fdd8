"""Web archives: pages as WARC records, a two-level index of captures, and reads by URL.

``write_archives`` writes gzipped WARC files, one member a record, from all
tasks at once; equal payloads are stored once and revisited by the others.
``build_index`` sorts the captures by reversed host and path into compressed
blocks.  A sparse directory has each block's first key; ``read_captures``
searches it, then the blocks, and reads only the wanted ranges of the archives.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.workers import prepare_workers
from shoplens.session import work_dir

#: Shorter payloads are always stored.
LEAST_SHARED = 100
#: Captures in an index block; more if the directory would have over ``MAX_BLOCKS`` entries (about 50 MB at most).
BLOCK_LINES, MAX_BLOCKS = 1000, 100_000
MAX_KEY = 500
#: Compressed bytes that a task reads from archives.
TASK_BYTES = 1 << 24
CAPTURED = "2000-01-01T00:00:00Z"


def url_key(url: str | None) -> str:
    """Reversed host labels and the rest of the URL without its scheme: ``org,example)/a``.

    Very long keys end in a digest, so that the directory stays small.
    """
    rest = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "").partition("://")[2] or (url or "")
    host = re.match(r"[^/?#]*", rest)[0]
    key = ",".join(reversed(host.lower().split("."))) + ")" + rest[len(host) :] if url else ""
    key = re.sub(r"\s", "+", key)
    return key if len(key.encode()) <= MAX_KEY else key[: MAX_KEY // 8] + "#" + hashlib.sha256(key.encode()).hexdigest()


def record(page: int | None, url: str | None, payload: bytes, original: int | None) -> bytes:
    """A WARC record: a response with its payload, or a revisit of page ``original`` without it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http + payload if original is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {CAPTURED}",
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if original is not None:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{original}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Page, URL, type, digest, length and payload (null for a revisit) of a record."""
    head, _, body = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": int(page) if (page := fields["WARC-Record-ID"][10:-1]) else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["WARC-Refers-To"][10:-1]) if revisit else None,
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "length": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": None if revisit else payload,
    }


def _shared_digest() -> Column:
    """Digest of a page's payload; null if that is too short to be shared."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    return F.when(F.octet_length(payload) >= LEAST_SHARED, F.sha2(payload, 256))


def shared_payloads(pages: DataFrame, folder: str) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the pages whose payload an earlier page has."""
    spark = pages.sparkSession
    pages.select("page_id", _shared_digest().alias("digest")).where("digest IS NOT NULL").write.mode("overwrite").parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last").select("digest", "refers_to").write.mode("overwrite").parquet(f"{folder}/shared")
    return digests.join(spark.read.parquet(f"{folder}/shared"), "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``page_id``, ``url`` and ``html`` as WARC files in ``folder`` and returns their captures.

    ``page_id`` holds whole numbers.  Null pages have an empty payload.  Rows
    without a ``page_id`` are stored in full, and rows that share one are
    captures of their own.  A task
    that is run again writes a file of its own; captures name only the files of
    the attempts that counted.  Other columns are not read.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for page, url, html, original in zip(*(c for c in batch.columns), strict=True):
                out = out or files.open_output_stream(f"{path}/{name}", compression=None)
                member = gzip.compress(record(page.as_py(), url.as_py(), (html.as_py() or "").encode(), original.as_py()), 3, mtime=0)
                out.write(member)
                rows.append((url_key(url.as_py()), page.as_py(), name, offset, len(member)))
                offset += len(member)
            if rows:
                kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["key", "page_id", "archive", "offset", "length"])
        if out:
            out.close()

    dealt = pages.withColumn("digest", _shared_digest()).join(shared_payloads(pages, folder), ["page_id", "digest"], "left").select(*pages.columns, "refers_to")
    dealt.mapInArrow(written, "key string, page_id long, archive string, offset long, length long").write.mode("overwrite").parquet(f"{folder}/captures")
    return spark.read.parquet(f"{folder}/captures")


def build_index(captures: DataFrame, folder: str) -> None:
    """Sorts the captures into compressed blocks of lines; the column of first keys is the directory."""
    lines = max(BLOCK_LINES, -(-captures.count() // MAX_BLOCKS))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, block = [], TaskContext.get().partitionId() << 33

        def row(part: list[tuple]) -> pa.RecordBatch:
            data = zlib.compress("\n".join(" ".join(map(str, line)) for line in part).encode())
            return pa.RecordBatch.from_pydict({"block": [block], "first": [part[0][0]], "lines": [data]})

        for batch in batches:
            waiting += zip(*(c.to_pylist() for c in batch.columns), strict=True)
            while len(waiting) >= lines:
                yield row(waiting[:lines])
                waiting, block = waiting[lines:], block + 1
        if waiting:
            yield row(waiting)

    ordered = captures.select("key", "page_id", "archive", "offset", "length").repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(packed, "block long, first string, lines binary").write.mode("overwrite").parquet(f"{folder}/index")


def find_captures(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """``archive``, ``offset`` and ``length`` of every capture of the URLs in the only column of ``urls``."""
    prepare_workers(spark)
    index = spark.read.parquet(f"{folder}/index")
    directory = sorted((r["first"], r["block"]) for r in index.select("first", "block").collect())
    shared = spark.sparkContext.broadcast(([first for first, _ in directory], [block for _, block in directory]))

    @F.arrow_udf("string")
    def keys(values: pa.Array) -> pa.Array:
        return pa.array([url_key(v.as_py()) for v in values], pa.string())

    @F.arrow_udf("array<long>")
    def blocks(wanted: pa.Array) -> pa.Array:
        """A key's captures begin in the last block that starts before it, or where a block starts with it."""
        firsts, numbers = shared.value
        return pa.array([numbers[max(0, bisect_left(firsts, k) - 1) : bisect_right(firsts, k)] for k in wanted.to_pylist()], pa.list_(pa.int64()))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for wanted, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines = [line.split(" ") for line in zlib.decompress(data).decode().split("\n")]
                names = [line[0] for line in lines]
                rows = [lines[i] for key in wanted for i in range(bisect_left(names, key), bisect_right(names, key))]
                yield pa.RecordBatch.from_pydict({"archive": pa.array([r[2] for r in rows], pa.string()), "offset": pa.array([int(r[3]) for r in rows], pa.int64()), "length": pa.array([int(r[4]) for r in rows], pa.int64())})

    wanted = urls.select(keys(F.col(urls.columns[0])).alias("key")).distinct()
    by_block = wanted.select("key", F.explode(blocks("key")).alias("block")).groupBy("block").agg(F.collect_list("key").alias("wanted"))
    return by_block.join(index, "block").select("wanted", "lines").mapInArrow(found, "archive string, offset long, length long")


def read_captures(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """The records of all captures of the URLs, with their payloads, by range reads."""
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "digest": pa.string(), "length": pa.int64(), "payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = FileSystem.from_uri(folder)
        name, archive = None, None
        for batch in batches:
            rows, size = [], 0
            for wanted, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if wanted != name:
                    name, archive = wanted, files.open_input_file(f"{path}/{wanted}")
                rows.append(parse_record(gzip.decompress(archive.read_at(length, offset))))
                size += rows[-1]["length"]
                if size > 1 << 23:
                    yield pa.RecordBatch.from_pydict({c: pa.array([r[c] for r in rows], kind) for c, kind in kinds.items()})
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pydict({c: pa.array([r[c] for r in rows], kind) for c, kind in kinds.items()})

    found = f"{work_dir(spark, 'captures')}/ranges"
    find_captures(spark, folder, urls).write.mode("overwrite").parquet(found)
    ranges = spark.read.parquet(found)
    # A range is a short row however long its record is, so tasks are dealt by the bytes they will read.
    tasks = 1 + (ranges.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    ranges = ranges.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return ranges.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, digest string, length long, payload binary")
