"""Token ids of whole texts under a byte-level tokenizer file, quickly and in bounded memory.

Latin texts are encoded from the file's vocabulary as byte ranks, which gives
the same ids in a fraction of the time. Everything else goes to the tokenizer
library itself. A byte-level vocabulary that splits like GPT-2's never joins text
across the point where white space begins, so such a text is cut before single
blanks, and each piece gives the same ids wherever it stands. Pieces repeat a
lot: each is encoded once, and a worker remembers the result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from uuid import uuid4

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from eventlens.llm.word_bpe import byte_symbols, is_plain
from eventlens.llm.workers import kept

#: Pieces remembered by a Python worker.
MEMO = 500_000
_UNEVEN_BLANKS = re.compile(r"^ |\s\s")
#: White space in a row from which byte ranks aren't used: their split pattern gives up at a million.
LONG_BLANKS = 200_000
_LONG_BLANKS = re.compile(rf"\s{{{LONG_BLANKS}}}")


#: How a byte-level tokenizer file without a pattern of its own splits text.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _as_ranks(tokenizer_json: str) -> tiktoken.Encoding | None:
    """The vocabulary as byte ranks, if its ids rise with its merges and nothing rewrites the text."""
    spec = json.loads(tokenizer_json)
    vocab, split = spec["model"]["vocab"], spec["pre_tokenizer"] or {}
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    plain = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
    plain = plain and all(t["content"].startswith("<|") for t in spec["added_tokens"])
    if not plain or spec["normalizer"] or spec["post_processor"] or merged != sorted(merged):
        return None
    special = {t["content"] for t in spec["added_tokens"]}
    value = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    ranks = {bytes(value[c] for c in token): number for token, number in vocab.items() if token not in special}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


class PieceEncoder:
    """Encodes texts with one tokenizer file.

    Special strings in a text count as special tokens, unless ``specials_are_text``.
    """

    def __init__(self, tokenizer_json: str, specials_are_text: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = self._specials_are_text = specials_are_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ranks = _as_ranks(tokenizer_json)
        self._memo: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _by_ranks(self, text: str) -> bool:
        if self._ranks is None or not (self._specials_are_text or "<|" not in text) or not is_plain(text):
            return False
        return len(text) < LONG_BLANKS or not _LONG_BLANKS.search(text)

    def _ranked(self, text: str) -> bytes:
        return np.asarray(self._ranks.encode_ordinary(text), "<u4").tobytes()

    def ids(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; null is an empty text."""
        if text and self._by_ranks(text):
            return self._ranked(text)
        if not text or _UNEVEN_BLANKS.search(text):
            return self._encode([text or ""])[0]
        if len(self._memo) > MEMO:
            self._memo.clear()
        first, *pieces = text.split(" ")
        found = list(map(self._memo.get, pieces))
        if None in found:
            new = list({piece for piece, ids in zip(pieces, found, strict=True) if ids is None})
            self._memo.update((piece, self._ranked(f" {piece}")) for piece in new if self._by_ranks(piece))
            other = [piece for piece in new if piece not in self._memo]
            self._memo.update(zip(other, self._encode([f" {piece}" for piece in other]), strict=True))
            found = map(self._memo.__getitem__, pieces)
        return self._encode([first])[0] + b"".join(found)


def shared_encoder(spark: SparkSession, tokenizer_json: str) -> Callable[[], PieceEncoder]:
    """A function for tasks that returns the worker's encoder; the file's text is broadcast."""
    shared, name = spark.sparkContext.broadcast(tokenizer_json), uuid4().hex
    return lambda: kept(name, lambda: PieceEncoder(shared.value))
