"""Token alignment against a plain walk over bytes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventlens.llm.token_alignment import align_documents, alignment_digests, common_ends, cut_merge
from eventlens.llm.word_bpe import byte_symbols

TEXTS = {
    1: "Hello world, hello words!",
    2: "Grüße aus Köln – 日本語のテキスト 😀\n\n\tdone  ",
    3: "<|endoftext|> </s> <0x41>",
    4: "a▁b",  # the piece model spells this sign as a blank
    5: None,
    6: "",
    7: " " * 300 + "x",
    8: "Hello world, hello words!",
    9: "long " * 40_000,
    2**60 + 1: "An id beyond what a float can hold.",
}
COLUMNS = "doc_id long, text string, block string, links int"


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra", 1) for i, text in TEXTS.items()]
    return spark.createDataFrame([*rows, (None, "No id here.", "extra", 1)], COLUMNS).repartition(3)


def plain_groups(text: str | None, files: list[str]) -> list[tuple[list[int], list[int]]]:
    """Tokens of both sides, cut wherever both have ended, byte by byte."""
    if not text:
        return []
    tokenizer, model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    tokenizer.encode_special_tokens = True
    byte = {c: bytes([b]) for b, c in enumerate(byte_symbols())}
    found = tokenizer.encode(f" {text}", add_special_tokens=False)
    a = [(i, b"".join(byte[c] for c in token)) for i, token in zip(found.ids, found.tokens, strict=True)]
    b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
         for i in model.encode(text) for p in [model.id_to_piece(i)]]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(a):
        here, there = [a[i]], [b[j]]
        while (gap := sum(len(t) for _, t in here) - sum(len(t) for _, t in there)) != 0:
            if gap < 0:
                here.append(a[i + len(here)])
            else:
                there.append(b[j + len(there)])
        i, j = i + len(here), j + len(there)
        groups.append(([n for n, _ in here], [n for n, _ in there]))
    return groups


def test_pieces_of_the_merge_find_every_common_end():
    rnd = random.Random(5)
    for _ in range(300):
        a, b = (np.array(sorted(rnd.sample(range(60), rnd.randint(0, 40))), np.int64) for _ in "ab")
        for piece in (1, 2, 7, 100):
            reads = cut_merge(a, b, piece)
            merged = sorted([(x, 0) for x in a] + [(x, 1) for x in b])
            steps = [*range(0, len(merged), piece), len(merged)]
            assert reads.tolist() == [sum(side == 0 for _, side in merged[:step]) for step in steps]
            places = common_ends(a, b, piece)
            assert a[places[0]].tolist() == b[places[1]].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def test_groups_cover_the_same_bytes(docs, files):
    found = {r.doc_id: [(g.a, g.b) for g in r.groups] for r in align_documents(docs, *files).collect()}
    assert found == {i: plain_groups(text, files) for i, text in [*TEXTS.items(), (None, "No id here.")]}
    assert found[1] and found[2] and found[3] and not found[4]


def test_digests(docs, files):
    groups = {i: plain_groups(text, files) for i, text in [*TEXTS.items(), (None, "No id here.")]}
    links = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    most = {b: max(n for (_, other), n in links.items() if other == b) for _, b in links}
    for row in alignment_digests(docs, *files).collect():
        own = groups.pop(row.doc_id)
        counts = [links[a[-1], b[-1]] for a, b in own]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own))
        assert row.n_groups == row.n_links == len(own)
        assert row.n_best == sum(n == most[b[-1]] for n, (_, b) in zip(counts, own, strict=True))
        assert row.count_sum == sum(counts)
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if own else "")
    assert not groups


def test_no_documents(spark, files):
    assert alignment_digests(spark.createDataFrame([], COLUMNS), *files).count() == 0
