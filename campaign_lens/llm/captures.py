"""Web archives: pages written as WARC records, and archives read back as one row per capture."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.llm.common import staged

END = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Pages an archive file holds at most, three records each.
PAGES_A_FILE = 20_000


def sha1_base32(data: Column) -> Column:
    """Upper-case base32 SHA-1: each five hexadecimal digits are four base32 digits."""
    digits = F.sha1(data.cast("binary"))
    groups = F.transform(
        F.sequence(F.lit(0), F.lit(7)), lambda i: F.conv(F.substring(digits, i * 5 + 1, F.lit(5)), 16, 10).cast("int")
    )
    letters = F.transform(
        groups,
        lambda v: F.concat(*[F.substring(F.lit(BASE32), F.shiftright(v, n).bitwiseAND(31) + 1, F.lit(1)) for n in (15, 10, 5, 0)]),
    )
    return F.array_join(letters, "")


def _record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record without the two line ends that close it; headers whose value is null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", F.lit("1970-01-01T00:00:00Z")), *headers]
    lines.append(("Content-Length", F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{k}: "), v) for k, v in lines]), F.lit(END * 2), block)


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0) -> None:
    """Write request, response and metadata records of every page as gzipped WARC files under ``path``.

    Of pages with equal payloads (the html in UTF-8; null is empty) of at least ``revisit_bytes``
    bytes, the smallest page_id is stored as a response and the others as revisits that name its
    digest.  Rows that repeat this smallest page_id are all responses, and so are pages without a
    page_id.  The three records of a page share an identifier made while writing, so repeated rows
    stay apart.  Line ends in a url become spaces.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), html.alias("html"))
    pages = pages.withColumn("digest", sha1_base32(F.col("html")))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisit = F.coalesce((F.col("page_id") > F.col("first")) & (F.octet_length("html") >= revisit_bytes), F.lit(False))
    capture = F.md5(F.concat_ws("/", F.monotonically_increasing_id(), "page_id", "digest"))
    rows = pages.join(first, "digest").select("*", revisit.alias("revisit"), capture.alias("capture"))

    def identity(part: str) -> Column:
        return F.concat(F.lit(f"<urn:capture:{part}:"), F.col("capture"), F.lit(">"))

    target = ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " "))
    together = ("WARC-Concurrent-To", identity("response"))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    profile = ("WARC-Profile", F.when(F.col("revisit"), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
    kind = F.when(F.col("revisit"), "revisit").otherwise("response")
    records = F.array(
        _record("request", identity("request"), [target, together], F.lit("GET / HTTP/1.1" + END * 2)),
        _record(kind, identity("response"), [target, digest, profile], F.when(F.col("revisit"), "").otherwise(F.col("html"))),
        _record("metadata", identity("metadata"), [together], F.coalesce(F.concat(F.lit("page-id: "), "page_id", F.lit(END)), F.lit(""))),
    )
    (
        rows.select(F.explode(records))
        .write.option("lineSep", END * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", 3 * PAGES_A_FILE)
        .text(path)
    )


RECORD = (
    "record_type string, record_id string, concurrent_to string, target_uri string, refers_to_digest string, "
    "block_bytes bigint, block_digest string, block binary"
)


def _records(content: bytes) -> Iterator[tuple]:
    stream = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at = 0
    while at < len(stream):
        body = stream.index(b"\r\n\r\n", at) + 4
        head = {}
        for line in stream[at:body].split(b"\r\n")[1:]:
            name, _, value = line.partition(b":")
            head[name.strip().lower()] = value.strip().decode("utf-8", "replace")
        at = body + int(head[b"content-length"])
        block = stream[body:at]
        at += 4
        yield (
            head.get(b"warc-type"),
            head.get(b"warc-record-id"),
            head.get(b"warc-concurrent-to"),
            head.get(b"warc-target-uri"),
            head.get(b"warc-payload-digest", "").removeprefix("sha1:") or None,
            len(block),
            base64.b32encode(hashlib.sha1(block).digest()).decode(),
            block,
        )


def read_records(spark: SparkSession, path: str, contents: bool = True) -> DataFrame:
    """Every record of the archives under ``path``; without ``contents`` only request, response and revisit blocks are left out."""
    names = [x.split()[0] for x in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for row in _records(content.as_py()):
                    rows.append(row if contents or row[0] == "metadata" else (*row[:-1], None))
                    held += len(row[-1]) if contents else 200
                    if held > 4_000_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    schema = pa.schema([(n, pa.binary() if n == "block" else pa.int64() if n == "block_bytes" else pa.string()) for n in names])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(run, RECORD)


def assembled_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: response (or revisit) with the request and metadata concurrent to it.

    A capture without a request or metadata record has null there.
    """
    def part(kind: str) -> DataFrame:
        inner = F.struct("record_id", "target_uri", "block_bytes", "block").alias(kind)
        return records.where(F.col("record_type") == kind).select(F.col("concurrent_to").alias("capture"), inner)

    fields = ["record_type", "target_uri", "refers_to_digest", "block_bytes", "block_digest", "block"]
    main = records.where("record_type in ('response', 'revisit')")
    main = main.select(F.col("record_id").alias("capture"), F.struct(*fields).alias("response"))
    return main.join(part("request"), "capture", "left").join(part("metadata"), "capture", "left")


def archived_pages(captures: DataFrame) -> DataFrame:
    """Per capture of a page: page_id, payload_bytes, payload_digest, record_type and refers_to.

    A revisit takes the size of its payload from the response with the same digest, and
    refers_to is the smallest page_id among such responses.
    """
    page_id = F.regexp_extract(F.col("metadata.block").cast("string"), r"page-id: (-?\d+)", 1).try_cast("bigint")
    rows = captures.select(page_id.alias("page_id"), "response.record_type", "response.block_bytes", "response.block_digest", "response.refers_to_digest")
    own = rows.where("record_type = 'response'").select(
        "page_id", F.col("block_bytes").alias("payload_bytes"), F.col("block_digest").alias("payload_digest"), "record_type", F.lit(None).cast("bigint").alias("refers_to")
    )
    stored = own.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias("payload_bytes"))
    again = rows.where("record_type = 'revisit'").withColumnRenamed("refers_to_digest", "payload_digest")
    again = again.join(stored, "payload_digest").select(*own.columns)
    return own.unionByName(again)


def archive_round_trip(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives under ``path`` and report every page as read back from them."""
    write_archives(pages, path)
    records = staged(read_records(pages.sparkSession, path, contents=False), "archive-records")
    return archived_pages(assembled_captures(records))
