"""Inputs that are easy to get wrong: large ids beside missing ones, long blanks, special strings, link farms."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from eventlens.llm import chat, decontaminate, surrogates, tokenizing, url_filter, word_bpe

LARGE = 2**60 + 1


@pytest.fixture(scope="module")
def rows(spark):
    """A large id and a missing one in one batch; the address is made up."""
    return spark.createDataFrame([(LARGE, "one two three, ann@mail.test"), (None, "one two three")], "doc_id long, text string").coalesce(1)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_large_ids_beside_missing_ones(spark, rows):
    items = spark.createDataFrame([(LARGE + 2, "One two three")], "item_id long, text string")
    found = decontaminate.benchmark_matches(rows, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(LARGE, LARGE + 2), (None, LARGE + 2)}
    encoded = word_bpe.encode_documents(rows, vocabulary("word_bpe_49k.json")).collect()
    assert {r.doc_id for r in encoded} == {LARGE, None}
    replaced = {r.doc_id: r for r in surrogates.replace_personal_data(rows.selectExpr("*", "'x' AS new"), b"test key").collect()}
    assert replaced[LARGE].n_entities == 1 and "ann@" not in replaced[LARGE].text and replaced[LARGE].new == "x"
    assert replaced[None].text == "one two three"


def test_two_million_blanks_are_encoded():
    file = vocabulary("byte_bpe_50k.json")
    with open(file, encoding="utf-8") as opened:
        encoder = tokenizing.PieceEncoder(opened.read())
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 2_000_000):
        assert len(encoder.ids(text)) // 4 == len(Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids)


def test_special_strings_in_any_case_equal_the_library():
    file = vocabulary("word_bpe_49k.json")
    with open(file, encoding="utf-8") as opened:
        encoder, library = word_bpe.WordBpe(opened.read()), Tokenizer.from_file(file)
    rnd = random.Random(6)
    parts = ["<|ENDOFTEXT|>", "<|endoftext|>", "<|StartOfText|>", "<|startoftext|>", " ", "a", "É", "\n", "<|", "|>", "Word"]
    for _ in range(3000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(1, 8)))
        assert encoder.encode(text)[0] == " ".join(map(str, library.encode(text, add_special_tokens=False).ids)), text


def test_a_forgetful_encoder_gives_the_same_ids(monkeypatch):
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as opened:
        text = opened.read()
    words = " ".join(f"word{i % 50} thing{i}" for i in range(2000))
    expected = word_bpe.WordBpe(text).encode(words)
    monkeypatch.setattr(word_bpe, "MEMO_CHARS", 5_000)
    assert word_bpe.WordBpe(text).encode(words) == expected


def test_every_host_of_a_link_farm_is_blocked(spark):
    """Made-up hosts: 200 link only to a blocked one, another links to it once among 300 links."""
    farm = [(i, f"http://farm{i}.test/", '<a href="http://bad.test/">x</a>') for i in range(200)]
    links = "".join(f'<a href="http://shop{i}.test/">x</a>' for i in range(299)) + farm[0][2]
    table = spark.createDataFrame([*farm, (200, "http://bad.test/", ""), (201, "http://list.test/", links)], "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(table, {"bad.test/": "block"}).collect()}
    assert {found.pop(201)} == {"allow"}
    assert {*found.values()} == {"block"}


def test_loops_and_repeated_messages(spark):
    """Made-up threads: 1 and 2 answer each other, 3 answers 2; tree 8 is sound, with each message there twice."""
    loop = [(7, 1, 2, "user", "a", 0.0), (7, 2, 1, "assistant", "b", 0.0), (7, 3, 2, "user", "c", 0.0), (7, 4, None, "user", "d", 0.0)]
    sound = [(8, 1, None, "user", "question", 0.0), (8, 2, 1, "assistant", "answer", 0.0), (8, 3, 2, "user", "thanks", 0.0)]
    lost = [(None, 1, None, "user", "no tree", 0.0)]
    table = spark.createDataFrame([*loop, *sound, *sound, *lost], "tree long, message long, parent long, role string, text string, score double")
    found = chat.format_conversations(table, best=None).select("tree", "leaf", chat.parsed_turns(chat.F.col("formatted")).alias("turns")).collect()
    assert {(r.tree, r.leaf): [t.text for t in r.turns] for r in found} == {(7, 4): ["d"], (8, 3): ["question", "answer", "thanks"]}
    assert len(found) == 2
    assert chat.format_conversations(table.limit(0)).count() == 0


def plain_digests(turns: list[tuple[str, str]]) -> tuple[int, str, int, str]:
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    trained = "".join(text for role, text in turns if role == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest()


def test_conversation_digests_equal_plain_ones(spark):
    """Made-up conversations with control strings of several chat templates in their texts."""
    rnd, parts = random.Random(9), ["<|end|>", "</s>", "[INST]", "\\", "<", "|", "é", "\n", "word ", "<|turn|>user\n"]
    rows = [
        (conv, turn, rnd.choice(["user", "assistant"]), "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 9))))
        for conv in range(40) for turn in range(rnd.randint(1, 6))
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(table).collect()}
    assert found == {conv: plain_digests([(role, text) for c, _, role, text in rows if c == conv]) for conv in range(40)}
