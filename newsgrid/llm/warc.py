"""Deduplicated WARC archives: repeated payloads become revisit records.

Page headers are shuffled by payload digest; the smallest page id of a digest
keeps the payload as a ``response`` record and every other page refers to it
from a ``revisit`` record.  Payloads are not shuffled: the task that reads a
page learns from a small broadcast bitmap whether to write it.  Spark's text
writer stores the records, so any file system that Spark can write to will do,
and the records' own terminator serves as its line separator.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgrid.llm.text import stored

#: Bits of a bitmap of pages: at most 8 MiB.
BITS = 1 << 26
#: Bytes of payload, or records, that a reading task hands on at a time.
BATCH_BYTES = 16 << 20
BATCH_RECORDS = 10_000
END = "\r\n\r\n"
RECORD = ("record_id string, record_type string, page_id long, url string, payload_digest string, "
          "refers_to_record string, payload_bytes long, payload binary")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base 32 (RFC 4648), 32 characters."""
    digest = F.sha1(data)
    quarters = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*quarters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws("|", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def _with_digest(pages: DataFrame) -> DataFrame:
    page = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    return page.withColumns({"payload_digest": base32_sha1(F.col("html").cast("binary")),
                             "payload_bytes": F.octet_length("html").cast("long")})


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Headers of all pages: their payload digest and, for a repeated payload, the page that keeps it.

    Takes ``page_id, url, html``.  A null html is an empty payload.  Payloads
    under ``min_bytes`` are never shared.  Rows that repeat the smallest page id
    of a digest all stay responses.  Spark splits the join of a digest that
    holds a large share of all pages.
    """
    header = stored(_with_digest(pages).drop("html"), "page-headers")
    firsts = (header.where(F.col("payload_bytes") >= min_bytes)
                    .groupBy("payload_digest").agg(F.min("page_id").alias("first_id")))
    shared = (F.col("payload_bytes") >= min_bytes) & F.col("first_id").isNotNull()
    return (header.join(firsts, "payload_digest", "left")
                  .withColumn("refers_to", F.when(shared & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))
                  .drop("first_id"))


def _maybe_among(pages: DataFrame, some: DataFrame, seed: int, bits: int) -> DataFrame:
    """``pages`` with a column ``maybe``: true for all pages that are in ``some``, and by chance for a few others."""
    spot = F.pmod(F.xxhash64(F.lit(seed), "payload_digest", "page_id"), F.lit(bits)) + 1
    bitmap = (some.groupBy(F.bitmap_bucket_number(spot).alias("bucket"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bitmap")))
    at = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (pages.withColumn("bucket", F.bitmap_bucket_number(spot)).join(F.broadcast(bitmap), "bucket", "left")
                 .withColumn("maybe", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("bucket", "bitmap"))


def pages_to_write(pages: DataFrame, headers: DataFrame, bits: int = BITS) -> DataFrame:
    """One row per page for its record; ``html`` is null for revisits.

    A page outside the bitmap of revisits is a response, and its task keeps it.
    Responses that fall into that bitmap by chance are found on the headers and
    get a bitmap of their own; only pages in both are shuffled to tell them
    apart.  Fuller bitmaps mean more such pages, never other records.
    """
    revisits, responses = headers.where("refers_to is not null"), headers.where("refers_to is null")
    page = _maybe_among(_with_digest(pages), revisits, 1, bits)
    mistaken = _maybe_among(responses, revisits, 1, bits).where("maybe").select("payload_digest", "page_id").distinct()
    unclear = _maybe_among(page.where("maybe").drop("maybe"), mistaken, 2, bits).where("maybe").alias("p")
    same = (F.col("p.payload_digest") == F.col("m.payload_digest")) & F.col("p.page_id").eqNullSafe(F.col("m.page_id"))
    kept = page.where("not maybe").unionByName(unclear.join(mistaken.alias("m"), same, "left_semi"))
    return kept.drop("maybe").unionByName(revisits, allowMissingColumns=True)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, records_per_file: int = 20_000) -> None:
    """Writes one WARC 1.1 record per page as gzip files under ``path``, which must not exist.

    A file holds what one task reads at most, so ``spark.sql.files.maxPartitionBytes``
    bounds its size.
    """
    page = pages_to_write(pages, stored(resolve_revisits(pages, min_bytes), "page-verdicts"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))

    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"), F.col("payload_digest"))),
        line("WARC-Date", now),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x1f\x7f]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to"), F.col("payload_digest")))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Page-ID", F.col("page_id").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(END), block)
    (page.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
         .option("maxRecordsPerFile", records_per_file).text(path))


def _records(content: bytes, payloads: bool) -> Iterator[tuple]:
    with gzip.open(io.BytesIO(content)) as f:
        while version := f.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
            head = {}
            while (raw := f.readline().rstrip(b"\r\n")):
                name, _, value = raw.decode().partition(":")
                head[name.lower()] = value.strip()
            http, _, payload = f.read(int(head["content-length"])).partition(END.encode())
            f.read(len(END))
            page = head.get("page-id")
            yield (head["warc-record-id"], head["warc-type"], int(page) if page else None, head.get("warc-target-uri"),
                   head["warc-payload-digest"].removeprefix("sha1:"), head.get("warc-refers-to"),
                   len(payload) if head["warc-type"] == "response" else None, payload if payloads else None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records under ``path``; a revisit record has neither payload nor length. ``payloads=False`` leaves payloads out."""
    names = [x.split()[0] for x in RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for content in pdf["content"]:
                rows, size = [], 0
                for record in _records(content, payloads):
                    rows.append(record)
                    size += len(record[-1] or b"")
                    if size >= BATCH_BYTES or len(rows) >= BATCH_RECORDS:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names, dtype=object)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def restore_revisits(records: DataFrame) -> DataFrame:
    """Joins revisit records to the responses they refer to, whose page id and payload length they take."""
    originals = (records.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_record"))
                        .agg(F.min("page_id").alias("refers_to"), F.max("payload_bytes").alias("original_bytes")))
    return (records.join(originals, "refers_to_record", "left")
                   .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes"))
