"""Token ids in binary files of framed records, with an offset index.

A file is a run of records. All numbers are little-endian::

    u64 length of the data | u32 check of those 8 bytes | data | u32 check of the data
    data: i64 doc_id | u8 bytes per id, 2 or 4 | ids ...

Ids take two bytes each in a record whose largest id allows it, else four.

A check is the CRC-32 of the bytes, rotated right by 15 bits plus 0xA282EAD8, so
that checks stay useful over data that holds checks itself.

Files follow the order of ``doc_id``. The index is a table with the file, offset
and size of every record, from which records can be read in any order. A task
writes a file under a name that no other attempt uses, and only files in the
index count, so lost executors and repeated tasks leave no trace in it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.shared_files import shared_file
from eventlens.llm.tables import keep, read
from eventlens.llm.tokenizing import shared_encoder
from eventlens.session import new_run_dir

#: Ends every document; its own id in the sequence.
END_ID = 0
#: Bytes of ids in one file, about; a large table becomes many files.
FILE_BYTES = 128 << 20

#: Bytes of records that a shuffled read holds at once.
HELD_BYTES = 16 << 20

INDEX = "file string, offset long, size long, doc_id long, start_in_file long, n_tokens long"


def masked(data: bytes) -> int:
    """The check of some bytes."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record as it is written."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked(length)), data, struct.pack("<I", masked(data))))


def records(file: BinaryIO) -> Iterator[bytes]:
    """The data of every record up to the end of a file; a damaged record raises ``ValueError``."""
    while head := file.read(12):
        length, check = struct.unpack("<QI", head) if len(head) == 12 else (0, -1)
        if check != masked(head[:8]):
            raise ValueError("damaged record length")
        data, check = file.read(length), file.read(4)
        if len(data) < length or check != struct.pack("<I", masked(data)):
            raise ValueError("damaged record data")
        yield data


def pack(doc_id: int, ids: np.ndarray) -> bytes:
    """The data of one document's record."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return struct.pack("<qB", doc_id, width) + ids.astype(f"<u{width}").tobytes()


def unpack(data: bytes) -> tuple[int, np.ndarray]:
    """``doc_id`` and ids, as unsigned 32-bit integers, of one record's data."""
    doc_id, width = struct.unpack_from("<qB", data)
    return doc_id, np.frombuffer(data, f"<u{width}", offset=9).astype("<u4")


def write_records(docs: DataFrame, tokenizer_file: str, folder: str, n_files: int | None = None) -> DataFrame:
    """Encode and write every document; returns the index, kept as a table.

    ``folder`` lies in storage that all executors share. Null texts are empty
    and still end with the end id. Repeated rows are written next to each other;
    rows without an id are left out.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = shared_encoder(spark, file.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, out, at, start = encoder().ids, None, 0, 0
        with shared_file(folder, ".records") as (path, create):
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                    out = out or create()
                    tokens = np.append(np.frombuffer(ids(text), "<u4"), np.uint32(END_ID))
                    record = frame(pack(doc_id, tokens))
                    out.write(record)
                    rows.append((path, at, len(record), doc_id, start, len(tokens)))
                    at, start = at + len(record), start + len(tokens)
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] if n_files is None else 0
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = n_files or max(shuffles, (size or 0) // FILE_BYTES + 1)
    ordered = docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    return keep(ordered.mapInPandas(write, INDEX), "record-index")


def read_records(index: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every record, read from the files.

    ``start`` counts the ids of all documents before it, in the order of
    ``doc_id``. The checksum covers all ids of the record.
    """
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["file"], batch["start"], strict=True):
                rows = []
                with shared_file(path) as (_, opened):
                    for data in records(opened()):
                        doc_id, tokens = unpack(data)
                        rows.append((doc_id, start, len(tokens), zlib.crc32(tokens)))
                        start += len(tokens)
                        if len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                            rows = []
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = keep(files, "record-files").repartition(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInPandas(scan, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_shuffled(index: DataFrame, seed: int) -> DataFrame:
    """``doc_id, ids`` of every record in ``index``, in an order that ``seed`` decides.

    Each task takes records from anywhere in the files by their offsets, so an epoch of training can see all documents
    in a new order without rewriting them. The same index and seed give the same order. With only some
    rows of the index, only those records are read; without any, there are none.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["size"].cumsum() // HELD_BYTES):
                found = {}
                for path, of_file in part.groupby("file"):
                    with shared_file(path, seekable=True) as (_, opened):
                        file = opened()
                        for row, offset, size in of_file.sort_values("offset")[["offset", "size"]].itertuples():
                            file.seek(offset)
                            doc_id, tokens = unpack(next(records(BytesIO(file.read(size)))))
                            found[row] = doc_id, tokens.astype("<i4")
                yield pd.DataFrame([found[row] for row in part.index], columns=["doc_id", "ids"])

    place = F.xxhash64(F.lit(seed), "doc_id", "file", "offset")
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = index.select("file", "offset", "size", place.alias("place")).repartition(tasks, "place").sortWithinPartitions("place")
    return placed.drop("place").mapInPandas(fetch, "doc_id long, ids array<int>")


def document_records(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token records and read the files back.

    ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_records(write_records(read(spark, base_dir, "documents"), file, new_run_dir(spark, "token-records")))
