"""BPE encoding by one token per prefix.

For every prefix of a word there is exactly one token that BPE ends it with.
So one pass over the word is enough: at each position, take the longest
vocabulary token ending there that may follow the token stored for the prefix
before it. Following the stored tokens back from the end gives the ids.

Two tokens may follow each other if BPE leaves the border between them open.
The pieces at the border grow merge by merge on both sides; a merge across the
border happens only if its rank comes before the next merge inside either token.

The text is split as a lower-casing tokenizer file with word ends (``</w>``)
says. Decoding joins the tokens' own spellings with blanks, as a tokenizer
without a decoder does.
"""

from __future__ import annotations

import hashlib
import json
import os
from math import inf
from uuid import uuid4

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from eventlens.llm.tables import read
from eventlens.llm.workers import kept

WORD_END = "</w>"
#: Stands for the word end while a word is searched; not a byte symbol.
_END = ""
#: Bytes of the words that a Python worker remembers with their ids and tokens, about.
MEMO_CHARS = 80_000_000
#: What a remembered word takes besides its characters.
ENTRY_CHARS = 300
#: Python splits words at these, Unicode doesn't.
_NOT_BLANK = "\x1c\x1d\x1e\x1f"


def is_plain(text: str) -> bool:
    """Whether a text is Latin-1: NFC leaves it as it is, and it lower-cases letter by letter."""
    try:
        return (text.isascii() or bool(text.encode("latin-1"))) and not any(c in text for c in _NOT_BLANK)
    except UnicodeEncodeError:
        return False


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """Encodes texts with a byte-level BPE vocabulary that marks word ends."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model.get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"the vocabulary doesn't mark word ends with {WORD_END}")
        self.ids: dict[str, int] = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")")
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._special_pairs = {text: (f" {number}", f" {text}") for text, number in self.specials.items()}
        self._split = regex.compile(split)
        self._normalise = Tokenizer.from_str(tokenizer_json).normalizer.normalize_str
        self._bytes = {i: ord(c) for i, c in enumerate(byte_symbols())}
        self._cut = pre_tokenizers.Split(Regex(split), "removed", invert=True).pre_tokenize_str
        self._learn(model["merges"])
        self._forget()

    def _learn(self, merges: list) -> None:
        """Ranks of merges, each token's pieces at its two ends, and the search for tokens."""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.rank = {pair: rank for rank, pair in enumerate(pairs)}
        # A token's pieces at one end, each with the rank of the merge that takes it up.
        self.left: dict[str, tuple] = {}
        self.right: dict[str, tuple] = {}
        for symbol in byte_symbols():
            for token in (symbol, symbol + WORD_END):
                self.left[token] = self.right[token] = ((token, inf),)
        for rank, (a, b) in enumerate(pairs):
            if a in self.left and b in self.left and a + b not in self.left and self._open(a, b, rank):
                self.left[a + b] = (*self.left[a][:-1], (a, rank), (a + b, inf))
                self.right[a + b] = (*self.right[b][:-1], (b, rank), (a + b, inf))
        self.names = [token for token in self.left if token in self.ids]
        self._ids = [f" {self.ids[token]}" for token in self.names]
        self._names = [f" {token}" for token in self.names]
        self.tokens = ahocorasick.Automaton()
        for number, token in enumerate(self.names):
            marked = token[: -len(WORD_END)] + _END if token.endswith(WORD_END) else token
            self.tokens.add_word(marked, (len(marked), number))
        self.tokens.make_automaton()

    def _open(self, first: str, second: str, before: float = inf) -> bool:
        """Whether BPE merges nothing across the border of two tokens, up to rank ``before``."""
        lefts, rights = self.right[first], self.left[second]
        i = j = 0
        while True:
            (a, a_goes), (b, b_goes) = lefts[i], rights[j]
            rank = self.rank.get((a, b), inf)
            # Equal ranks merge from left to right: inside the first token, then the border, then the second.
            if rank < before and rank < a_goes and rank <= b_goes:
                return False
            if a_goes == b_goes == inf:
                return True
            i, j = i + (a_goes <= b_goes), j + (b_goes <= a_goes)

    def word(self, word: str) -> list[int]:
        """Numbers of the tokens of one word, given as normalised text."""
        if not (word.isascii() and word.isprintable()):
            word = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self._bytes)
        size = len(word) + 1
        follows, last, starts = self._follows, [-1] * (size + 1), [0] * (size + 1)
        for end, (length, token) in self.tokens.iter(word + _END):
            end += 1
            if last[end] < 0:
                start = end - length
                if start:
                    before = last[start]
                    if before < 0:
                        continue
                    pair = before << 20 | token
                    if pair not in follows:
                        follows[pair] = self._open(self.names[before], self.names[token])
                    if not follows[pair]:
                        continue
                last[end], starts[end] = token, start
        out = []
        while size:
            out.append(last[size])
            size = starts[size]
        return out[::-1]

    def _remember(self, part: str) -> tuple[str, str]:
        """Ids and tokens of text without white space, each after a blank."""
        words = self._split.findall(part) if is_plain(part) else [w for w, _ in self._cut(part)]
        tokens = [t for word in words for t in self.word(word)]
        found = "".join([self._ids[t] for t in tokens]), "".join([self._names[t] for t in tokens])
        self._room -= len(part) + len(found[0]) + len(found[1]) + ENTRY_CHARS
        if self._room < 0:
            self._forget()
        self.memo[part] = found
        return found

    def _plain(self, text: str) -> list[str]:
        if is_plain(text):
            return text.lower().split()
        return [p for p in self._normalise(text).split(" ") if p]

    def encode(self, text: str | None) -> tuple[str, str]:
        """Ids and tokens of a text, each joined by one blank.

        Special tokens written out in the text become their ids, as tokenizer
        libraries do by default. Null is an empty text and has no tokens.
        """
        text = text or ""
        if "<|" in text and self.specials:
            found = []
            for part in self._special.split(text):
                found += [self._special_pairs[part]] if part in self.specials else self._encoded(part)
        else:
            found = self._encoded(text)
        return "".join([ids for ids, _ in found])[1:], "".join([tokens for _, tokens in found])[1:]

    def _encoded(self, text: str) -> list[tuple[str, str]]:
        """Ids and tokens of the parts between white space, of text without special tokens."""
        parts = self._plain(text)
        found = list(map(self.memo.get, parts))
        if None in found:
            found = [pair or self.memo.get(part) or self._remember(part) for part, pair in zip(parts, found, strict=True)]
        return found

    def _forget(self) -> None:
        """Drop what was remembered."""
        self._follows: dict[int, bool] = {}
        self.memo: dict[str, tuple[str, str]] = {}
        self._room = MEMO_CHARS


def encode_documents(docs: DataFrame, tokenizer_file: str, with_ids: bool = True) -> DataFrame:
    """Every document with its tokens.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one blank)
    and ``decoded_sha256`` (of the decoded text) to ``doc_id``, and the ids
    themselves as ``token_ids`` unless ``with_ids`` is false. Null texts are
    empty. Repeated rows and rows without an id are encoded like any other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    name = uuid4().hex

    def encode(texts: pd.Series) -> pd.DataFrame:
        encoder, rows = kept(name, lambda: WordBpe(shared.value)), []
        for text in texts:
            ids, decoded = encoder.encode(text)
            digests = (hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (ids, decoded))
            token_ids = [np.fromstring(ids, np.int32, sep=" ")] if with_ids else []
            rows.append((ids.count(" ") + 1 if ids else 0, *digests, *token_ids))
        return pd.DataFrame(rows, columns=columns)

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (", token_ids array<int>" if with_ids else "")
    columns = [column.split()[0] for column in schema.split(", ")]
    encoded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.pandas_udf(encode, schema)("text").alias("encoded"))
    return encoded.select("doc_id", "encoded.*")


def word_bpe_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document under the lower-casing vocabulary.

    ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read(spark, base_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"), with_ids=False)
