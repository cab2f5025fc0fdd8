"""Jobs over a folder of tables: each applies one operator of this package to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import chat, decontaminate, html, licenses, near_dedup, packing, quality, search, shards, token_files, urls, warc, whitening
from shoplens.session import work_dir

SHARDS = 40
COMPONENTS = 8


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark passages, and a digest of the items they come from."""
    marked = decontaminate.mark_passages(_table(spark, tables, "documents").select("doc_id", "text"), _table(spark, tables, "benchmark"))
    found = F.col("passages")
    n_hit = F.aggregate(F.zip_with(found["starts"], found["ends"], lambda s, e: e - s), F.lit(0).cast("long"), lambda a, b: a + b)
    return marked.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (F.size(found["starts"]) > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    return quality.judge_quality(_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archives every page, then reads all of them back by URL: length, digest and kind of each record."""
    pages, folder = _table(spark, tables, "pages"), work_dir(spark, "web-archive")
    warc.build_index(warc.write_archives(pages, folder), folder)
    records = warc.read_captures(spark, folder, pages.select("url"))
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_text(_table(spark, tables, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repaired_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Every turn of every conversation in legal order of roles, rendered for training."""
    return chat.repair_chats(_table(spark, tables, "conversations"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one that stays."""
    return near_dedup.near_duplicates(_table(spark, tables, "documents"))


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return licenses.scan_licenses(_table(spark, tables, "documents").select("doc_id", "text")).drop("text")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, tables, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which URL rule decides on each page, and its verdict."""
    return urls.judge_urls(_table(spark, tables, "pages").select("page_id", "url")).drop("url")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents to shards of near equal bytes, then reads each one's place, size and checksum back from them."""
    placed = shards.write_shards(_table(spark, tables, "documents"), work_dir(spark, "shards"), SHARDS)
    content = F.coalesce("text", F.lit(""))
    size, crc = (F.octet_length(content) + 16).cast("long"), F.crc32(content.cast("binary"))
    return placed.select("doc_id", size.alias("size"), crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's first white components, a row for each, with what they explain and how white they are.

    The entries are first made whole numbers, ``floor(1024 * entry) + 100000``,
    so that ``deviation``, the summed squares of ``n * x - sums``, is exact; it
    is null if it exceeds a long.  Entries that aren't finite become null, as
    rounding would give them a whole number too; the largest long stands for larger ones.
    """
    def whole(entry: Column) -> Column:
        moved = F.coalesce(F.try_add(F.floor(entry.cast("double") * 1024), F.lit(100_000)), F.lit(2**63 - 1))
        return F.when(F.abs(entry) < float("inf"), moved)

    x = F.transform("embedding", whole)
    vectors = _table(spark, tables, "embeddings").select("vec_id", x.alias("x"))
    folder = work_dir(spark, "whitening")
    vectors.write.mode("overwrite").parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    model = whitening.fit_whitening(vectors, "x")
    model.apply(vectors, "x", COMPONENTS).write.mode("overwrite").parquet(f"{folder}/whitened")
    white = spark.read.parquet(f"{folder}/whitened")

    known = range(min(COMPONENTS, len(model.variances)))
    pairs = [(i, j) for i in known for j in range(i + 1)]
    shared = [F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j) for i, j in pairs]
    errors = white.agg(*[error.alias(f"c{k}") for k, error in enumerate(shared)]).first() if pairs else ()
    error = max((abs(e) for e in errors if e is not None), default=None)

    totals = white.select(F.posexplode("x")).groupBy("pos").agg(F.try_sum("col")).collect()
    sums = F.array(*[F.lit(s).cast("long") for _, s in sorted(totals)]).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    total = model.variances.sum()
    explained = F.array(*[F.lit(float(v / total) if total else None).cast("double") for v in model.variances[:COMPONENTS]]).cast("array<double>")
    rows = white.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def ranked_search(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that fit each benchmark item best, by the words they share."""
    return search.rank_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as token files, then reads each document's ids back from them."""
    folder = work_dir(spark, "token-files")
    docs = _table(spark, tables, "documents")
    token_files.write_token_files(docs, folder)
    read = token_files.read_token_files(spark, folder, docs.schema["doc_id"].dataType.simpleString())
    return read.select(F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
