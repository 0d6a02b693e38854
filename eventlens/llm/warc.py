"""WARC archives written from and read as tables of chunks.

A payload is a run of rows ``record, chunk number, bytes`` of bounded size. So
a task holds one chunk at a time, however large a page is. Readers also get the
size and SHA-1 of the payload so far with each chunk; on the last one they cover
all of it.

Of pages with equal payloads, the one with the smallest id is stored as a
``response``. The others become ``revisit`` records, which keep their headers
and name the stored one. Records are compressed one by one, as archives of this
kind are, so that any record can be read on its own.

Every task attempt writes a file under a name of its own, and the table that
``write_archive`` returns lists the files that count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shared_files import shared_file
from eventlens.llm.tables import join_values, keep, read
from eventlens.session import new_run_dir

CHUNK_BYTES = 1 << 20
#: Chunks go to Python in batches of about this many bytes.
BATCH_BYTES = 16 << 20
#: The archives' capture time, where pages have none.
CAPTURED = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = (
    "page_id long, chunk_no long, is_last boolean, chunk binary, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long"
)


def payload_chunks(pages: DataFrame, least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per chunk of each page's payload; revisits have one empty chunk.

    Chunks of a page follow each other in order within a partition.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    facts = keep(
        pages.select("page_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).cast("long").alias("payload_bytes")),
        "payload-digests",
    )
    first = facts.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"))
    # Rows that repeat an id can have other payloads, so the digest has to fit too.
    repeats = join_values(facts, first, "sha1").where("page_id <> first").select("page_id", "sha1", F.col("first").alias("refers_to")).distinct()
    whole = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")).join(repeats, ["page_id", "sha1"], "left")
    last = F.when(F.col("refers_to").isNotNull(), 0).otherwise(
        F.greatest(F.lit(0), F.ceil(F.octet_length("payload") / chunk_bytes) - 1)
    )
    return whole.select(
        "page_id", "url", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "sha1",
        last.alias("last_chunk"),
        "payload",
        F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("chunk_no"),
    ).select(
        "page_id", "url", "refers_to", "payload_bytes", "sha1", "chunk_no",
        (F.col("chunk_no") == F.col("last_chunk")).alias("is_last"),
        F.when(F.col("refers_to").isNull(), F.substring("payload", (F.col("chunk_no") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)))
        .otherwise(F.lit(b"")).alias("chunk"),
    )


def _record_head(row: dict) -> bytes:
    """The headers of a record and of the HTTP response in it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = not pd.isna(row["refers_to"])
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": CAPTURED,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["payload_bytes"]),
    }
    if row["url"]:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"])
    if revisit:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{int(row['refers_to'])}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "surrogatepass") + http


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write a record per page below ``folder``; returns ``file, n_records``, kept as a table.

    ``pages`` has ``page_id`` (long), ``url`` and ``html``. Null html is an empty
    payload; payloads under ``least_bytes`` are always stored. Rows without an id
    are left out. Rows that repeat an id each give a record.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with shared_file(folder, ".warc.gz") as (path, create):
            out, packer, n_records = None, None, 0
            for batch in batches:
                for row in batch.to_dict("records"):
                    out = out or create()
                    if row["chunk_no"] == 0:
                        packer = zlib.compressobj(1, wbits=31)
                        out.write(packer.compress(_record_head(row)))
                    out.write(packer.compress(row["chunk"]))
                    if row["is_last"]:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                        n_records += 1
        if n_records:
            yield pd.DataFrame({"file": [path], "n_records": [n_records]})

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").where("page_id IS NOT NULL")
    return keep(payload_chunks(pages, least_bytes, chunk_bytes).mapInPandas(write, "file string, n_records long"), "archive-files")


def _headers(file: BinaryIO) -> dict[str, str]:
    """Header fields up to the empty line; the first line is under an empty name."""
    fields = {"": file.readline().decode().strip()}
    while line := file.readline().strip():
        name, _, value = line.decode("utf-8", "surrogatepass").partition(": ")
        fields[name] = value
    return fields


def _page_of(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn else None


def read_chunks(file: BinaryIO, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` of an unpacked archive; raises ``ValueError`` where a stored payload is damaged."""
    while True:
        head = _headers(file)
        if not head[""]:
            return
        http = _headers(file)
        kind, page = head["WARC-Type"], _page_of(head["WARC-Record-ID"])
        size, digest = int(http["Content-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "revisit":
            yield page, 0, True, b"", size, digest, kind, _page_of(head["WARC-Refers-To"])
        else:
            so_far, left, number = hashlib.sha1(), size, 0
            while True:
                chunk = file.read(min(chunk_bytes, left))
                so_far.update(chunk)
                left -= len(chunk)
                found = base64.b32encode(so_far.digest()).decode()
                if left and not chunk or not left and found != digest:
                    raise ValueError(f"damaged payload of page {page}")
                yield page, number, not left, chunk if with_data else b"", size - left, found, kind, None
                number += 1
                if not left:
                    break
        file.read(4)


def read_archive(files: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """Every record's payload as rows of chunks (see ``CHUNKS``).

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with
    the row's chunk; those of a revisit are of the payload that it refers to.
    """
    columns = [c.split()[0] for c in CHUNKS.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["file"]:
                rows, held = [], 0
                with shared_file(path) as (_, opened), gzip.open(opened()) as unpacked:
                    for row in read_chunks(unpacked, chunk_bytes, with_data):
                        rows.append(row)
                        held += len(row[3]) + 200
                        if held > BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    spread = files.select("file").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInPandas(scan, CHUNKS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ``pages`` table as WARC archives, read them back, and return one row per record."""
    files = write_archive(read(spark, base_dir, "pages"), new_run_dir(spark, "archives"))
    return read_archive(files, with_data=False).where("is_last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
