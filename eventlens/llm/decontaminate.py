"""Benchmark passages in documents, found with a budget of word edits.

Each benchmark item is cut into one piece more than the edits it may have. An
occurrence within the budget then holds at least one piece unchanged, so an
exact search for all pieces at once misses none. Around each piece found, the
whole item is compared by Myers' bit-parallel edit distance over words.

Benchmark items are taken to the tasks in blocks of bounded size; documents are
read once per block and never shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate
from uuid import uuid4

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import read
from eventlens.llm.workers import kept

#: Edited words allowed per item word.
EDIT_SHARE = 0.15
#: Items with fewer words have to occur without edits, as they are soon like other phrases.
LEAST_WORDS = 8
#: Characters of benchmark text in one block.
BLOCK_CHARS = 16_000_000

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese have no blanks between words.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_WORD = re.compile(r"\w+")
_UNSPACED_CHAR = re.compile(f"[{_UNSPACED}]")
_WORD_OR_CHAR = re.compile(rf"[^\W{_UNSPACED}]+|(?!\W)[{_UNSPACED}]")
MATCH = "item_id long, edits int, n_item_words int, first_word int, last_word int"


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and underscores; none for null.

    In scripts without blanks between words, each character counts as a word.
    """
    text = (text or "").lower()
    unspaced = not text.isascii() and _UNSPACED_CHAR.search(text)
    return (_WORD_OR_CHAR if unspaced else _WORD).findall(text)


def pieces(words: list[str], edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length that cover ``words``, with their offsets."""
    cuts = [len(words) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, " ".join(words[a:b])) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_match(item: list[str], text: list[str]) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into a part of ``text``, and the end of that part.

    Bit i of the two masks says whether the edit distance rises or falls by one
    from item prefix i to i + 1. One text word updates all prefixes at once.
    """
    where: dict[str, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    rises, falls, edits = full, 0, len(item)
    best = (edits, 0)
    for end, word in enumerate(text, 1):
        match = where.get(word, 0)
        straight = match | falls
        diagonal = (((match & rises) + rises) ^ rises) | match
        up = falls | ~(diagonal | rises) & full
        down = rises & diagonal
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rises = down | ~(straight | up) & full
        falls = up & straight
        best = min(best, (edits, end))
    return best


class ItemSearch:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float, least_words: int):
        self.items = []
        self.found = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            edits = int(edit_share * len(words)) if len(words) >= least_words else 0
            for offset, piece in pieces(words, edits):
                places.setdefault(f" {piece} ", []).append((len(self.items), offset))
            self.items.append((item_id, words, edits))
        for piece, at in places.items():
            self.found.add_word(piece, (len(piece), at))
        if places:
            self.found.make_automaton()

    def matches(self, text: str | None) -> list[tuple[int, int, int, int, int]]:
        """``item_id, edits, item words, first and last word`` of the best match of each item found."""
        if not self.items:
            return []
        words = words_of(text)
        flat = f" {' '.join(words)} "
        starts: list[int] = []
        windows: dict[int, set[int]] = {}
        for end, (length, places) in self.found.iter(flat):
            starts = starts or [0, *accumulate(len(w) + 1 for w in words)]
            word = bisect_right(starts, end - length + 1) - 1
            for number, offset in places:
                windows.setdefault(number, set()).add(word - offset)
        out = []
        for number, begins in windows.items():
            item_id, item, allowed = self.items[number]
            best, reach = None, -1
            for begin in sorted(begins):
                if begin <= reach:
                    continue
                low, high = max(0, begin - allowed), begin + len(item) + 2 * allowed
                edits, end = best_match(item, words[low:high])
                if edits <= allowed and (best is None or edits < best[0]):
                    best = (edits, low + end)
                if edits == 0:
                    break
                reach = begin + allowed if edits <= allowed else begin
            if best:
                edits, end = best
                out.append((item_id, edits, len(item), max(0, end - len(item)), end))
        return out


def _blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search(block: Broadcast) -> Callable[[pd.Series], pd.Series]:
    """A function that finds the items of a block, given with the search's settings, in texts."""
    name, columns = uuid4().hex, [column.split()[0] for column in MATCH.split(", ")]

    def search(texts: pd.Series) -> pd.Series:
        items = kept(name, lambda: ItemSearch(*block.value))
        return pd.Series([[dict(zip(columns, match, strict=True)) for match in items.matches(text)] for text in texts])

    return search


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = EDIT_SHARE,
    least_words: int = LEAST_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row per document and benchmark item that it contains.

    An item matches where at most ``edit_share`` of its words have to be
    inserted, deleted or replaced. Case and punctuation do not count. Columns:
    ``doc_id, item_id, edits, n_item_words, first_word, last_word``; the last
    two are about the position in the document's words. Null texts match
    nothing; items under ``least_words`` words match without edits only. Where a
    script has no blanks between words, characters count as words. Equal items
    give one match each; a repeated document row gives its matches once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    found = []
    for block in _blocks(items, block_chars):
        shared = spark.sparkContext.broadcast((block, edit_share, least_words))

        matches = F.explode(F.pandas_udf(_search(shared), f"array<struct<{MATCH}>>")("text"))
        found.append(docs.select("doc_id", matches.alias("match")).select("doc_id", "match.*"))
    if not found:
        return spark.createDataFrame([], f"doc_id long, {MATCH}")
    return reduce(DataFrame.unionByName, found).distinct()


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain passages of the ``benchmark`` table."""
    return benchmark_matches(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
