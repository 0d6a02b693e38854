"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct word shingles. The work goes from cheap
to exact:

1. Each set becomes 128 registers. A shingle's hash picks the register; the
   register keeps the smallest remaining hash value as its count of leading
   zeros and ten mantissa bits, two bytes in all.
2. Documents with equal sets are folded into one representative.
3. Groups of five registers are hashed to band keys. Documents that share a key
   are candidates. At a similarity of 0.85 a pair shares no key with
   probability 4e-7 (at 0.8: 5e-5).
4. The registers estimate the similarity of each candidate pair, corrected for
   chance collisions. Pairs clearly below the threshold go no further.
5. The rest are confirmed on their full shingle sets.

Crowded keys, where many documents share text, never produce all their pairs.
A shingle that no other crowded document has cannot be shared, so a document
with too many of those is provably unlinked and leaves. The others are compared
with the least edited document of their key. What is still in several
components after that is compared block by block on full sets. Nothing is capped
or sampled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import by_id, keep, read
from eventlens.operators.graph import connected_components

SHINGLE_WORDS = 5
REGISTERS = 128
MANTISSA_BITS = 10
ROWS_PER_BAND = 5
BANDS = REGISTERS // ROWS_PER_BAND
#: Keys with more documents than this are crowded.
CROWDED = 16
#: Documents compared at once with as many others.
BLOCK_DOCS = 256
#: Standard errors below the threshold at which an estimate rules a pair out.
MARGIN = 5.0

_WORDS_AT_ONCE = 50_000
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_BYTE_CODES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse, raised to 0 .. n-1."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _hashes_of_run(words: list[bytes], width: int) -> np.ndarray:
    buf = np.frombuffer(b" ".join(words), np.uint8)
    up, down = _powers_of_base(len(buf))
    prefix = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[buf] * up[: len(buf)], out=prefix[1:])
    gaps = np.flatnonzero(buf == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(buf)]))
    width = min(width, len(words))
    starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
    return _mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer
    words than ``width`` is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = [
        _hashes_of_run(words[i : i + _WORDS_AT_ONCE + width - 1], width)
        for i in range(0, max(1, len(words) - width + 1), _WORDS_AT_ONCE)
    ]
    return np.unique(runs[0] if len(runs) == 1 else np.concatenate(runs))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of sorted distinct hashes; 0 marks an empty register."""
    shift = np.uint64(64 - REGISTERS.bit_length() + 1)
    first = np.searchsorted(hashes, np.arange(REGISTERS, dtype=np.uint64) << shift)
    bounds = np.append(first, len(hashes))
    filled = bounds[:-1] < bounds[1:]
    registers = np.zeros(REGISTERS, np.uint16)
    low = hashes[first[filled]] << np.uint64(64 - int(shift))
    mantissa, exponent = np.frexp(np.maximum(low, 1).astype(np.float64))
    bits = np.minimum((mantissa * 2 - 1) * (1 << MANTISSA_BITS), (1 << MANTISSA_BITS) - 1)
    zeros = np.minimum(64 - exponent, 61)
    registers[filled] = ((zeros + 1) << MANTISSA_BITS) + bits.astype(np.int64)
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band that has a filled register."""
    rows = registers[: BANDS * ROWS_PER_BAND].reshape(BANDS, ROWS_PER_BAND).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS_PER_BAND):
        keys = _mix(keys * np.uint64(_BASE) + rows[:, i] + np.uint64(1))
    return keys[rows.any(axis=1)].view(np.int64)


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of register rows, one pair per row.

    Registers agree by chance with the probability that two unrelated minima
    share leading zeros and mantissa: for each exponent, its squared share
    spread over the mantissa values. That share is taken out of the agreement.
    """
    used = (left > 0) | (right > 0)
    same = ((left == right) & used).sum(axis=1)
    total = np.maximum(used.sum(axis=1), 1)
    chance = 1.0 / (3 << MANTISSA_BITS)
    return np.clip((same / total - chance) / (1 - chance), 0.0, 1.0)


def _sketches(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                hashes = shingle_hashes(text, width)
                registers = sketch(hashes)
                digest = hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(hashes), digest, registers.tobytes(), band_keys(registers)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "registers", "keys"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(text, width).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets})

    return run


def _likely(threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
                used = np.maximum(((a > 0) | (b > 0)).sum(axis=1), 1)
                floor = threshold - MARGIN * np.sqrt(threshold * (1 - threshold) / used)
                yield batch.loc[estimate(a, b) >= floor, ["a", "b"]]

    return run


def _confirmed(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, threshold: float, width: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold, as a kept table ``a, b``."""
    registers = sketches.select("doc_id", "registers")
    likely = keep(
        pairs.join(registers.toDF("a", "ra"), "a")
        .join(registers.toDF("b", "rb"), "b")
        .select("a", "b", "ra", "rb")
        .mapInPandas(_likely(threshold), "a long, b long"),
        "likely-pairs",
    )
    wanted = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = keep(
        by_id(docs, wanted).mapInPandas(_sets(width), "doc_id long, shingles array<long>"),
        "shingle-sets",
    ).dropDuplicates(["doc_id"])
    both = F.size(F.array_intersect("sa", "sb"))
    return keep(
        likely.join(sets.toDF("a", "sa"), "a")
        .join(sets.toDF("b", "sb"), "b")
        .withColumn("shared", both)
        .where(F.col("shared") >= threshold * (F.size("sa") + F.size("sb") - F.col("shared")) - 1e-9)
        .select("a", "b"),
        "links",
    )


def _pairs_within(members: DataFrame) -> DataFrame:
    """Distinct pairs of documents that share a key; keys must not be crowded."""
    left, right = members.alias("a"), members.alias("b")
    return (
        left.join(right, F.expr("a.key = b.key AND a.doc_id < b.doc_id"))
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, threshold: float = 0.85, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Two documents are linked when their shingle sets reach ``threshold`` in
    Jaccard similarity; ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks that document. Null and blank texts have no
    shingles and are linked with nothing. Rows that repeat an id with one text
    are one document. Rows without an id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    schema = "doc_id long, n_shingles long, digest binary, registers binary, keys array<long>"
    sketches = keep(docs.mapInPandas(_sketches(width), schema), "sketches")

    first = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    folded = keep(
        sketches.select("doc_id", "n_shingles", "digest").distinct()
        .join(first, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")),
        "folded-copies",
    )
    distinct = sketches.where("n_shingles > 0").join(
        folded.where("doc_id = first AND n_shingles > 0").select("doc_id").distinct(), "doc_id", "left_semi"
    )

    rows = distinct.select("doc_id", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = keep(rows.join(shared, "key"), "shared-keys")
    links = _confirmed(
        _pairs_within(members.where(F.col("n") <= CROWDED)), docs, sketches, threshold, width
    )
    links = _crowded_links(members.where(F.col("n") > CROWDED), links, docs, sketches, threshold, width)

    components = connected_components(links, "a", "b")
    return (
        folded.join(components.withColumnRenamed("node", "first"), "first", "left")
        .withColumn("component_id", F.coalesce("component", "first"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def _crowded_links(
    crowded: DataFrame, links: DataFrame, docs: DataFrame, sketches: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Links that give the components of ``links`` and of the documents of crowded keys."""
    ids = crowded.select("doc_id").distinct()
    if ids.isEmpty():
        return links
    shingles = (
        by_id(docs, ids).mapInPandas(_sets(width), "doc_id long, shingles array<long>")
        .select("doc_id", F.explode("shingles").alias("shingle"))
    )
    alone = (
        shingles.groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .where("doc_id = last")
        .groupBy("doc_id")
        .agg(F.count("*").alias("alone"))
    )
    sizes = (
        sketches.join(ids, "doc_id", "left_semi")
        .select("doc_id", "n_shingles").distinct()
        .join(alone, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("alone", F.lit(0)).alias("alone"))
        .where(F.col("n_shingles") - F.col("alone") >= threshold * F.col("n_shingles") - 1e-9)
    )
    members = keep(crowded.select("key", "doc_id").join(sizes, "doc_id"), "crowded-keys")
    centre = members.groupBy("key").agg(
        F.min(F.struct(F.col("alone") / F.col("n_shingles"), F.col("doc_id"))).alias("centre")
    )
    to_centre = (
        members.join(centre.select("key", F.col("centre.doc_id").alias("centre")), "key")
        .where("doc_id <> centre")
        .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
        .distinct()
    )
    links = links.unionByName(_confirmed(to_centre, docs, sketches, threshold, width))

    stars = connected_components(links, "a", "b")
    components = stars.withColumnRenamed("node", "doc_id")
    placed = members.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = keep(placed.join(split.select("key"), "key", "left_semi"), "split-keys")
    groups = connected_components(
        placed.join(placed.groupBy("key").agg(F.min("doc_id").alias("low_doc")), "key"), "doc_id", "low_doc"
    )
    apart = placed.select("doc_id", "component").distinct().join(groups.toDF("doc_id", "group"), "doc_id")
    sets = by_id(docs, apart).mapInPandas(_sets(width), "doc_id long, shingles array<long>").dropDuplicates(["doc_id"])
    return stars.toDF("a", "b").unionByName(_links_by_block(apart.join(sets, "doc_id"), threshold))


def _links_by_block(docs: DataFrame, threshold: float) -> DataFrame:
    """Links between documents of one ``group`` but different ``component``, from full shingle sets.

    A group is dealt into blocks of about 256 documents, and each pair of
    blocks is compared at once: rows grow with documents times blocks, and a
    task holds two blocks. One link is returned per pair of components.
    """
    blocks = docs.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    dealt = (
        docs.join(blocks, "group")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("group", "low", "high", "doc_id", "component", "shingles")
        .repartition("group", "low", "high")  # else all pairs of blocks of a group stay in the task of the last join
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["shingles"].map(len).to_numpy()
        values, places = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True)
        owners = np.repeat(np.arange(len(rows)), sizes)
        shared = np.zeros((len(rows), len(rows)), np.float32)
        for start in range(0, len(values), 8192):
            here = (places >= start) & (places < start + 8192)
            holds = np.zeros((len(rows), 8192), np.float32)
            holds[owners[here], places[here] - start] = 1
            shared += holds @ holds.T
        component = rows["component"].to_numpy()
        linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
        a, b = np.nonzero(linked & (component[:, None] < component[None, :]))
        ids = rows["doc_id"].to_numpy()
        found = pd.DataFrame({"a": ids[a], "b": ids[b], "ca": component[a], "cb": component[b]})
        return found.drop_duplicates(["ca", "cb"])[["a", "b"]]

    return keep(dealt.groupBy("group", "low", "high").applyInPandas(compare, "a long, b long"), "links")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table at a similarity of 0.85."""
    return near_duplicates(read(spark, base_dir, "documents"))
