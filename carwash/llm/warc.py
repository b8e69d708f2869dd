"""WARC archives: write web pages as gzip-compressed WARC records, and read archives in parallel.

Writing: each task writes its pages to archives of its own in a shared folder and reports their
names; archives of failed attempts are never reported, so they are never read. Of pages with equal
payloads one is stored whole and the others as revisits that refer to it.

Reading: archives are cut into byte ranges. A task looks for the gzip magic number in its range,
takes a candidate for a record only if it unpacks to a WARC header, and then reads from record to
record. It owns the records that start inside its range and reads the last of them to its end, so
every record is read once, wherever the cuts fall.

Folders can be on any file system that pyarrow opens by URI and all executors share.

Odd input: a null payload counts as empty; a null id is written as an empty one and read back as
null; rows that repeat an id are separate records. Damaged members are skipped.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carwash import session
from carwash.llm.common import checkpoint
from carwash.sources import tables

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
RANGE_BYTES = 32 << 20
ARCHIVE_BYTES = 1 << 30
PARTS = 256  # of the rows with one payload
READING_TASKS = 50_000  # from here on, a task reads several ranges
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member holding a response, or a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri or ""),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": IDENTICAL}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """The fields named in ``RECORD`` of one unpacked record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"^([\w-]+):[ \t]*(.*?)\r?$", head.decode("utf-8", "replace"), re.M))
    block = rest[: int(fields.get("Content-Length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("Content-Type", "") else (b"", b"", block)
    kind = fields.get("WARC-Type")
    length, digest = len(payload), fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    if kind == "revisit":
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        length, payload = int(stated[1]) if stated else None, None
    else:
        digest = sha1_base32(payload)
    return {
        "record_id": fields.get("WARC-Record-ID", "").strip("<>"), "record_type": kind, "target_uri": fields.get("WARC-Target-URI"),
        "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
        "payload_bytes": length, "payload_digest": digest, "payload": payload,
    }


def records_in(file, start: int, end: int) -> Iterator[dict]:
    """Records of an open archive whose gzip members start in ``[start, end)``."""
    held, base = b"", 0

    def block_at(at: int) -> bytes:
        nonlocal held, base
        if not base <= at < base + len(held):
            file.seek(at)
            held, base = file.read(BLOCK), at
        return held[at - base :] if at > base else held

    def unpack(at: int) -> tuple[bytes, int] | None:
        """The member at this byte and where it ends; nothing if it is no whole WARC record."""
        unpacker, parts, size = zlib.decompressobj(31), [], 0
        while not unpacker.eof:
            block = block_at(at)
            try:
                part = unpacker.decompress(block)
            except zlib.error:
                return None
            parts.append(part)
            if size < 5 <= size + len(part) and not b"".join(parts).startswith(b"WARC/"):
                return None
            size += len(part)
            at += len(block) - len(unpacker.unused_data)
            if not block:
                return None
        return (b"".join(parts), at) if size >= 5 else None

    at = start
    while at < end:
        block = block_at(at)
        if len(block) < len(MAGIC):
            file.seek(at)
            held, base = file.read(BLOCK), at
            block = held
            if len(block) < len(MAGIC):
                return
        found = block.find(MAGIC)
        if found < 0:
            at += len(block) - len(MAGIC) + 1
            continue
        at += found
        if at >= end:
            return
        member = unpack(at)
        if member is None:
            at += 1
            continue
        yield parse_record(member[0])
        at = member[1]


def write_archives(pages: DataFrame, folder: str, date: str, most_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``(record_id, uri, payload, refers_to)`` rows; returns ``(path, bytes)`` of the archives."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        made, out, size = [], None, 0
        for batch in batches:
            for r in batch.itertuples(index=False):
                if out is None:
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = pack_record(r.record_id, r.uri, r.payload or b"", r.refers_to, date)
                out.write(record)
                size += len(record)
                if size >= most_bytes:
                    out.close()
                    made.append((f"{folder}/{name}", size))
                    out = None
        if out is not None:
            out.close()
            made.append((f"{folder}/{name}", size))
        yield pd.DataFrame(made, columns=["path", "bytes"])

    rows = pages.select("record_id", "uri", F.col("payload").cast("binary").alias("payload"), "refers_to")
    return checkpoint(rows.mapInPandas(write, "path string, bytes bigint"))


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records (see ``RECORD``) of the archives listed as ``(path, bytes)``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_file(name) as file:
                    for record in records_in(file, start, start + range_bytes):
                        rows.append(record)
                        size += len(record["payload"] or b"") + 500
                        if size > 8 * BLOCK:
                            yield pd.DataFrame(rows)
                            rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("bigint")))
    ranges = archives.select("path", starts.alias("start"))
    # The list of ranges is tiny, so without a stated number Spark would merge it into one task.
    tasks = max(1, min(ranges.count(), READING_TASKS))
    return ranges.repartition(tasks, "path", "start").mapInPandas(read, RECORD)


def with_first_copy(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """Add ``first_copy``: for a row whose payload another row with a larger key also has, the largest such key.

    Copies are found on keys and digests alone. The rows of a digest are dealt into parts, which learn the largest key
    from one another, so no task holds all copies of a common payload.
    """
    digest = F.sha1(F.coalesce(F.col(payload), F.lit("")).cast("binary")).alias("_digest")
    rows = pages.where(F.col(key).isNotNull()).select(digest, F.col(key).alias("_key")).distinct()
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("_key"), F.lit(PARTS)))
    parts = rows.groupBy("_digest", "_part").agg(F.min("_key").alias("low"), F.max("_key").alias("high"))
    whole = parts.groupBy("_digest").agg(F.min("low").alias("low"), F.max("high").alias("first_copy"), F.collect_list("_part").alias("parts"))
    common = whole.where("low < first_copy").select("_digest", F.explode("parts").alias("_part"), "first_copy")
    copies = rows.join(common, ["_digest", "_part"]).where("_key < first_copy").select("_digest", F.col("_key").alias(key), "first_copy")
    return pages.select("*", digest).join(copies, [key, "_digest"], "left").select(*pages.columns, "first_copy")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and report each record."""
    pages = with_first_copy(tables.read_input(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id", "html")
    urn = F.lit("urn:page:")
    records = pages.select(
        F.concat(urn, F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"), F.col("url").alias("uri"),
        F.col("html").alias("payload"), F.concat(urn, F.col("first_copy").cast("string")).alias("refers_to"),
    )
    date = spark.sql("SELECT date_format(current_timestamp(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    found = read_archives(write_archives(records, session.scratch_path(spark, "warc"), date))

    def page(column: str):
        return F.substring_index(column, ":", -1).try_cast("bigint")

    return found.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
