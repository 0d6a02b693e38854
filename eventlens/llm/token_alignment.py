"""Which tokens of two tokenizers cover the same bytes, and which go together across a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the
text falls apart into groups of tokens that cover the same bytes. To find these
places, the two rising lists of token ends are merged. A diagonal of the merge
says how far each list has been read after a given number of steps, and a binary
search finds it without merging anything before it. So many texts are merged as one
pair of lists, in pieces of equal work however long each text is. A group that
spans two pieces is put together afterwards.

The last tokens of a group end together; they are linked. Links are counted over all
texts. They are first counted for blocks of texts, and only those counts are
shuffled. The totals go back to the blocks, and each text looks its links up there.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventlens.llm.tables import keep, read
from eventlens.llm.tokenizing import PieceEncoder
from eventlens.llm.word_bpe import byte_symbols
from eventlens.llm.workers import kept

#: Token ends that a piece of the merge reads.
PIECE = 1 << 14
#: Bytes of text in a block, about; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

GROUPS = "array<struct<a: array<int>, b: array<int>>>"


def cut_merge(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> np.ndarray:
    """How many values of ``a`` the merge of two sorted arrays has read after every ``piece`` steps.

    Equal values are read from ``a`` first. Includes the start and the end.
    """
    steps = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(steps - len(b), 0), np.minimum(steps, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        more = np.zeros(len(steps), bool)
        more[open_] = a[middle[open_]] <= b[steps[open_] - middle[open_] - 1]
        low, high = np.where(open_ & more, middle + 1, low), np.where(open_ & ~more, middle, high)
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that two strictly rising arrays share, in each of them."""
    reads = cut_merge(a, b, piece)
    steps = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    found_a, found_b = [], []
    for i, i_end, j, j_end in zip(reads, reads[1:], steps - reads, (steps - reads)[1:], strict=False):
        # Equal values are cut apart if the piece ends between them; the second one is then next in b.
        j_end += bool(i < i_end and j_end < len(b) and a[i_end - 1] == b[j_end])
        places = np.searchsorted(b[j:j_end], a[i:i_end])
        inside = places < j_end - j
        same = np.flatnonzero(inside)[b[j:j_end][places[inside]] == a[i:i_end][inside]]
        found_a.append(same + i)
        found_b.append(places[same] + j)
    return np.concatenate(found_a or [reads[:0]]), np.concatenate(found_b or [reads[:0]])


class Tokens(NamedTuple):
    """A tokenizer's ids of texts, and the bytes of every token of its vocabulary with their number."""

    ids: Callable[[list[str]], list[np.ndarray]]
    spelled: list[bytes]
    sizes: np.ndarray


def _tokens(ids: Callable[[list[str]], list[np.ndarray]], spelled: list[bytes]) -> Tokens:
    return Tokens(ids, spelled, np.array([*map(len, spelled)], np.int64))


def byte_level(tokenizer_json: str) -> Tokens:
    """A byte-level tokenizer file; it gets a blank before each text, and special strings are plain text."""
    encoder = PieceEncoder(tokenizer_json, specials_are_text=True)
    value = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    spec = json.loads(tokenizer_json)
    vocabulary = spec["model"]["vocab"]
    spelled = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])]))
    for token, number in vocabulary.items():
        spelled[number] = bytes(value[c] for c in token) if all(c in value for c in token) else b""
    return _tokens(lambda texts: [np.frombuffer(encoder.ids(f" {text}"), "<u4").astype(np.int32) for text in texts], spelled)


def word_pieces(model_file: bytes) -> Tokens:
    """The content of a sentence-piece model that puts a blank before each text and falls back to bytes."""
    model = SentencePieceProcessor(model_proto=model_file)
    spelled = [
        bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return _tokens(lambda texts: [np.array(ids, np.int32) for ids in model.encode(texts, num_threads=1)], spelled)


def align_texts(texts: list[str], a: Tokens, b: Tokens) -> pa.Array:
    """The groups of each text; none if the tokens of either side don't spell a blank and the text."""
    ids, stops = ([np.zeros(0, np.int32)], [np.zeros(0, np.int32)]), [0]
    for text, *both in zip(texts, a.ids(texts), b.ids(texts), strict=True):
        spelled = f" {text}".encode("utf-8", "surrogatepass") if text else b""
        tokens = (map(side.spelled.__getitem__, found.tolist()) for side, found in zip((a, b), both, strict=True))
        whole = bool(text) and all(b"".join(side) == spelled for side in tokens)
        for side, found in zip(ids, both if whole else (), strict=False):
            side.append(found)
        stops.append(stops[-1] + len(spelled) * whole)
    ids = [np.concatenate(side) for side in ids]
    ends = [np.cumsum(side.sizes[found]) for side, found in zip((a, b), ids, strict=True)]
    last = common_ends(*ends)
    sides = [pa.ListArray.from_arrays(np.append(0, places + 1).astype(np.int32), found) for places, found in zip(last, ids, strict=True)]
    # A text's end is an end of both sides, so every text has whole groups.
    groups = np.searchsorted(ends[0][last[0]], stops, "right")
    return pa.ListArray.from_arrays(groups.astype(np.int32), pa.StructArray.from_arrays(sides, ["a", "b"]))


def _blocks(texts: list[str | None]) -> Iterator[slice]:
    """Slices of texts with about ``BLOCK_BYTES`` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > BLOCK_BYTES:
            yield slice(start, i)
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))


def _aligned(
    docs: DataFrame, byte_file: str, piece_file: str, derive: Callable[[pa.Array], dict[str, pa.Array]], columns: str
) -> DataFrame:
    """``doc_id``, ``block`` and what ``derive`` makes of the groups of a block's documents."""
    spark = docs.sparkSession
    with open(byte_file, encoding="utf-8") as file:
        byte_json = spark.sparkContext.broadcast(file.read())
    with open(piece_file, "rb") as file:
        pieces = spark.sparkContext.broadcast(file.read())
    name = uuid4().hex

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = kept(name, lambda: (byte_level(byte_json.value), word_pieces(pieces.value)))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in _blocks(texts):
                found = derive(align_texts([text or "" for text in texts[part]], a, b))
                ids = batch.column("doc_id")[part]
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "block": pa.array(np.full(len(ids), number)), **found})
                number += 1

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(align, f"doc_id long, block long, {columns}")


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``doc_id, block, groups`` of every document.

    A group has the tokens ``a`` of the byte-level tokenizer file and the tokens ``b``
    of the sentence-piece model that cover the same bytes, in order. Documents whose
    text is null or empty, or is not spelled by the tokens of both sides, have no
    groups. Documents of one ``block`` were aligned together. Repeated rows
    are aligned like any other, and an empty table gives an empty one.
    """
    return _aligned(docs, byte_file, piece_file, lambda groups: {"groups": groups}, f"groups {GROUPS}")


LINKS = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"


def summarise(groups: pa.ListArray) -> dict[str, pa.Array]:
    """Token and group counts of each document, the digest of its groups, and its links.

    The digest is of ``a,a|b;a|b,b``, and empty without tokens. A link is the last ``a`` of a
    group times 2^32 plus its last ``b``.
    """
    n_groups, both = groups.value_lengths().to_numpy(), groups.flatten()
    sides = [both.field(name) for name in "ab"]
    sizes = [side.value_lengths().to_numpy().astype(np.int64) for side in sides]
    ids = [side.flatten().to_numpy().astype(np.int64) for side in sides]
    stops = [np.cumsum(size) for size in sizes]
    # Every token with the sign after it, in the order of the groups.
    order, signs = np.zeros(len(ids[0]) + len(ids[1]), np.int64), (",|", ",;")
    for side, read in ((0, stops[1] - sizes[1]), (1, stops[0])):
        tokens = ids[side] * 4 + side * 2
        tokens[stops[side] - 1] += 1
        order[np.arange(len(tokens)) + np.repeat(read, sizes[side])] = tokens
    distinct = np.flatnonzero(np.bincount(order))
    words = np.empty(distinct.max(initial=0) + 1, object)
    words[distinct] = [f"{t >> 2}{signs[t >> 1 & 1][t & 1]}" for t in distinct.tolist()]
    written = words[order].tolist()
    last_group = np.cumsum(n_groups)
    counts = [np.diff(np.append(0, stop)[np.append(0, last_group)]) for stop in stops]
    ends = np.append(0, np.cumsum(counts[0] + counts[1])).tolist()
    texts = ("".join(written[start:end])[:-1] for start, end in zip(ends, ends[1:], strict=False))
    links = ids[0][stops[0] - 1] << 32 | ids[1][stops[1] - 1]
    return {
        "n_a": pa.array(counts[0]),
        "n_b": pa.array(counts[1]),
        "n_groups": pa.array(n_groups.astype(np.int64)),
        "groups_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() if text else "" for text in texts], pa.string()),
        "links": pa.ListArray.from_arrays(np.append(0, last_group).astype(np.int32), links),
    }


def link_counts(linked: DataFrame) -> DataFrame:
    """``block, link, n, is_best``: the distinct links of a block with their number in all documents.

    ``is_best`` marks the links that are the most frequent of their ``b``, ties included.
    """
    links = linked.select("block", F.explode("links").alias("link"))
    by_block = keep(links.groupBy("block", "link").agg(F.count("*").alias("n")), "links-by-block")
    totals = keep(by_block.groupBy("link").agg(F.sum("n").alias("n")), "links")
    b = F.col("link").bitwiseAND((1 << 32) - 1).alias("b")
    most = totals.groupBy(b).agg(F.max("n").alias("most"))
    judged = totals.withColumn("b", b).join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("is_best"))
    return by_block.select("block", "link").join(judged, "link")


def _look_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block with sums over their links."""
    links, known = docs["links"].combine_chunks(), counts["link"].to_numpy()
    order = np.argsort(known)
    places = order[np.searchsorted(known, links.flatten().to_numpy(), sorter=order)] if len(known) else order
    stops = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
    docs = docs.drop_columns(["block", "links"])
    for name, column in (("n_best", "is_best"), ("count_sum", "n")):
        sums = np.append(0, np.cumsum(counts[column].to_numpy().astype(np.int64)[places]))
        docs = docs.append_column(name, pa.array(np.diff(sums[stops])))
    return docs


def alignment_digests(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Token, group and link counts of every document, with a digest of its groups.

    ``n_best`` counts the links that are the most frequent of their ``b`` in all
    documents, and ``count_sum`` sums how often the document's links occur there.
    """
    linked = keep(_aligned(docs, byte_file, piece_file, summarise, LINKS), "linked-tokens")
    columns = LINKS.replace("links array<long>", "n_best long, count_sum long")
    found = linked.groupBy("block").cogroup(link_counts(linked).groupBy("block")).applyInArrow(_look_up, f"doc_id long, {columns}")
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def document_alignments(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of the byte-level and the piece vocabulary over the ``documents`` table.

    ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment_digests(read(spark, base_dir, "documents"), *files)
