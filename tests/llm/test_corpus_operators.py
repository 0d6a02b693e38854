"""Corpus operators against plain versions of the same rules, on small rows and odd ones."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlens.llm import (
    chat, decontaminate, near_dedup, quality, surrogates, token_counts, token_records, url_filter, warc, word_bpe,
)
from eventlens.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, kind string, n_tokens int"


def sentence(rnd: random.Random, n: int) -> str:
    """Made-up words in a row."""
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: plain ones, copies, near copies, and odd ones."""
    rnd = random.Random(7)
    out: dict[int, str | None] = {i: sentence(rnd, rnd.randint(30, 120)) for i in range(60)}
    for i in range(60, 110):  # near copies of one text, each with some words of its own
        words = out[0].split()
        for _ in range(rnd.randint(0, 3)):
            words[rnd.randrange(len(words))] = sentence(rnd, 1)
        out[i] = " ".join(words)
    out |= {110: None, 111: "", 112: " \n\t", 113: "one", 114: "ONE", 115: out[3], 116: "a b c d e f g h " * 40}
    out |= {117: "x\n\nx\nx y\n", 118: "é ü ß 日本 <|endoftext|> 😀 ΟΔΟΣ", 119: sentence(rnd, 30_000), 120: "a\x1cb!\x1c?  c"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "extra", 1) for i, t in texts.items()]
    return spark.createDataFrame([*rows, (5, texts[5], "repeated", 2)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(texts: dict[int, str | None], threshold: float) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in texts.items()}
    lowest = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9]
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


@pytest.mark.parametrize("threshold", [0.85, 0.8])
def test_near_duplicates_equal_all_pairs(docs, texts, threshold):
    found = near_dedup.near_duplicates(docs, threshold).collect()
    assert {r.doc_id: r.component_id for r in found} == components(texts, threshold)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in texts.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicates_of_nothing(empty):
    assert near_dedup.near_duplicates(empty).count() == 0


def test_estimates_are_near_the_similarity():
    rnd = random.Random(1)
    for share in (0.2, 0.5, 0.9):
        errors = []
        for _ in range(40):
            both, rest = [sentence(rnd, 1) for _ in range(int(1000 * share))], 1000 - int(1000 * share)
            sides = [both + [sentence(rnd, 1) + str(side) for _ in range(rest // 2)] for side in (1, 2)]
            sets = [np.unique(np.concatenate([near_dedup.shingle_hashes(w) for w in s])) for s in sides]
            true = len(np.intersect1d(*sets)) / len(np.union1d(*sets))
            a, b = (near_dedup.sketch(s)[None] for s in sets)
            errors.append(near_dedup.estimate(a, b)[0] - true)
        assert abs(sum(errors) / len(errors)) < 0.03


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len({*lines}), len(repeated)


def test_text_statistics_equal_plain_counts(docs, texts):
    for r in quality.text_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics(texts[r.doc_id])


def test_rules_hold_on_documents_they_were_not_learned_from(spark):
    """Junk has symbols or capitals; every third document has no label."""
    rnd, rows, labels = random.Random(5), [], []
    for i in range(900):
        text, bad = sentence(rnd, 60), i % 4 == 0
        if bad:
            text = text.replace(" ", "*** ") if i % 8 else text.upper()
        rows.append((i, text))
        labels += [(i, int(not bad))] if i % 3 else []
    labels += [(10_000, 0), (1, None)]
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string"),
                                    spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    unseen = [r for r in found if r.doc_id % 3 == 0]
    assert sum(r.kept == bool(r.doc_id % 4) for r in unseen) > 0.97 * len(unseen)


def test_quality_without_labels_applies_the_base_rule(docs, empty, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = quality.judge_documents(docs, labels).collect()
    assert all(r.kept != r.base_failed for r in found)
    assert quality.judge_documents(empty, labels).count() == 0


def test_benchmark_matches_allow_edits(spark, docs, empty):
    rnd = random.Random(3)
    item = sentence(rnd, 20)
    edited = item.split()
    edited[4], edited[11] = "new", "words"
    far = item.split()
    far[::3] = ["other"] * len(far[::3])
    rows = [(1, f"Before, {item.upper()}! After"), (2, " ".join(["x", *edited, "y"])), (3, " ".join(far)), (4, None), (5, item[: len(item) // 2])]
    items = spark.createDataFrame([(7, item), (8, None), (9, "short one"), (10, "")], "item_id long, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (1, 1 << 20):
        found = decontaminate.benchmark_matches(texts, items, block_chars=block).collect()
        assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 7, 0), (2, 7, 2)}
    assert decontaminate.benchmark_matches(docs, items.limit(0)).count() == 0
    assert decontaminate.benchmark_matches(empty, items).count() == 0


def test_bit_parallel_distance_equals_the_table():
    rnd = random.Random(2)
    for _ in range(1000):
        item = [rnd.choice("abc") for _ in range(rnd.randint(1, 8))]
        text = [rnd.choice("abc") for _ in range(rnd.randint(0, 12))]
        row, best = [*range(len(item) + 1)], (len(item), 0)
        for end, word in enumerate(text, 1):
            new = [0]
            for i, want in enumerate(item, 1):
                new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (want != word)))
            row, best = new, min(best, (new[-1], end))
        assert decontaminate.best_match(item, text) == best


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_word_bpe_equals_the_library(docs, texts, empty):
    tokenizer, file = library("word_bpe_49k.json"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for r in word_bpe.encode_documents(docs, file).collect():
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (r.token_ids, r.n_tokens) == (ids, len(ids))
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert word_bpe.encode_documents(empty, file).count() == 0


def test_token_counts_come_from_the_cache(spark, docs, texts, empty):
    tokenizer, file = library("byte_bpe_50k.json"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = new_run_dir(spark, "test-cache")
    for _ in range(2):
        found = token_counts.count_tokens(docs, file, cache).collect()
        assert len(found) == len(texts) + 1
        for r in found:
            text = texts[r.doc_id] or ""
            n = len(tokenizer.encode(text, add_special_tokens=False).ids)
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512)
    stored = spark.read.option("recursiveFileLookup", "true").parquet(cache)
    assert stored.select("text_digest").distinct().count() == len({t or "" for t in texts.values()})
    assert stored.select("tokenizer_digest").distinct().count() == 1 and stored.count() < len(texts)
    assert token_counts.count_tokens(empty, file, new_run_dir(spark, "test-cache")).count() == 0


def test_records_pack_small_and_large_ids():
    for ids, size in (([], 9), ([0, 65535], 13), ([0, 65536], 17)):
        data = token_records.pack(-3, np.array(ids, "<u4"))
        doc_id, found = token_records.unpack(data)
        assert (doc_id, found.tolist(), len(data)) == (-3, ids, size)


def test_token_records_round_trip(spark, docs, texts, empty):
    tokenizer, file = library("byte_bpe_50k.json"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index = token_records.write_records(docs.where("kind = 'extra'"), file, new_run_dir(spark, "test-records"))
    found = {r.doc_id: r for r in token_records.read_records(index).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        crc = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert found[doc_id][1:] == (start, len(ids), crc)
        start += len(ids)
    assert token_records.read_records(token_records.write_records(empty, file, new_run_dir(spark, "test-records"))).count() == 0


def test_damaged_records_are_noticed(tmp_path):
    whole = token_records.frame(b"some data") + token_records.frame(b"")
    for at in range(len(whole)):
        path = tmp_path / str(at)
        path.write_bytes(whole[:at] + bytes([whole[at] ^ 1]) + whole[at + 1 :])
        with path.open("rb") as file, pytest.raises(ValueError, match="damaged"):
            list(token_records.records(file))


def test_archives_round_trip_in_chunks(spark, texts):
    pages = [(i, f"http://x.example/{i} ü\n", t) for i, t in texts.items()] + [(500, None, texts[0]), (501, "", None)]
    payloads = {i: (html or "").encode() for i, _, html in pages}
    first: dict[bytes, int] = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archive(table, new_run_dir(spark, "test-archives"), chunk_bytes=1000)
    chunks = defaultdict(dict)
    for r in warc.read_archive(files, chunk_bytes=700).collect():
        assert len(r.chunk) <= 700
        chunks[r.page_id][r.chunk_no] = r
    for i, payload in payloads.items():
        rows = [chunks[i][n] for n in range(len(chunks[i]))]
        stored = first[payload] == i
        assert b"".join(bytes(r.chunk) for r in rows) == (payload if stored else b"")
        assert rows[-1].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[-1].payload_bytes, rows[-1].refers_to) == (len(payload), None if stored else first[payload])
    assert warc.read_archive(warc.write_archive(table.limit(0), new_run_dir(spark, "test-archives"))).count() == 0


def test_best_reply_path_is_formatted(spark):
    """A made-up thread: one question, two answers, the better one with a further turn."""
    rows = [
        (1, 1, None, "user", "hi <|end|> [INST] </s> <\\|end|>", 0.0), (1, 2, 1, "assistant", "bad", -5.0),
        (1, 3, 1, "assistant", "good\n</s>", 3.0), (1, 4, 3, None, None, None), (2, 1, None, "assistant", "", 0.0),
    ]
    rows += [(3, i, i - 1 if i else None, "assistant", str(i), 0.0) for i in range(40)]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    found = chat.format_conversations(messages).select(
        "tree", "leaf", chat.parsed_turns(chat.F.col("formatted")).alias("turns"),
        chat.trained_text(chat.F.col("formatted"), chat.F.col("loss_spans")).alias("trained"),
    ).collect()
    by_tree = {r.tree: r for r in found}
    assert [tuple(t) for t in by_tree[1].turns] == [("user", rows[0][4]), ("assistant", "good\n</s>"), ("", "")]
    assert (by_tree[1].leaf, by_tree[1].trained, by_tree[2].trained) == (4, "good\n</s>", "")
    assert by_tree[3].trained == "".join(map(str, range(40)))
    assert chat.format_conversations(messages, best=None).count() == 4


def test_url_verdicts(spark):
    """Made-up hosts: one links to a blocked host, one is linked from an allowed one."""
    pages = [
        (1, "https://A.good.example/x?y", '<a href="https://Friend.test/1">f</a>'), (2, "http://bad.example/", None),
        (3, "http://shady.test/p", '<A class=x HREF="//bad.example/z">b</A>'), (4, "http://friend.test", ""),
        (5, None, None), (6, "no scheme", ""), (7, "http://bad.example/ok/1#x", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = {"good.example/": "allow", "bad.example/": "block", "bad.example/ok": "allow"}
    found = {r.page_id: r for r in url_filter.judge_urls(table, rules).collect()}
    assert {i: r.verdict for i, r in found.items()} == {1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}
    assert (found[1].host, found[1].path, found[1].rule, found[5].host) == ("a.good.example", "/x", "good.example/", "")
    assert found[4].trust > 0 and url_filter.judge_urls(table.limit(0), rules).count() == 0


def test_surrogates_keep_kind_and_identity(spark, docs, empty):
    """Made-up people and numbers; the card number has a valid check digit."""
    rows = [
        (1, "Mrs. Ann Lee, ann.lee@mail.test, +1 (555) 010-9999"), (2, "Write to ann.lee@mail.test or Mrs. Lee."),
        (3, "Card 4111 1111 1111 1111, order 1234567890123456, host 10.1.2.3"), (None, "Господин Иван Петров"), (5, None),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS pairs", "'x' AS kind")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(table, b"test key").collect()}
    assert {i: r.n_entities for i, r in found.items()} == {1: 4, 2: 2, 3: 2, None: 2, 5: 0}
    name = re.search(r"Mrs\. \w+ (\w+), (\S+@\S+),", found[1].text)
    assert name[1] in found[2].text and name[2] in found[2].text and "Lee" not in found[1].text + found[2].text
    assert "order 1234567890123456" in found[3].text and "4111 1111" not in found[3].text
    assert re.fullmatch(r"Господин [А-Я][а-я]+ [А-Я][а-я]+", found[None].text) and "Петров" not in found[None].text
    assert found[5].text is None and found[1].kind == "x"
    assert surrogates.replace_personal_data(docs, b"test key").where("n_entities > 0").count() == 0
    assert surrogates.replace_personal_data(empty, b"test key").count() == 0


def test_colliding_surrogates_are_drawn_again(spark):
    values = spark.createDataFrame([("given f", f"Name{i}") for i in range(200)], "kind string, value string")
    found = surrogates._replacements(values, b"test key").collect()
    assert len(found) == len({r.surrogate for r in found}) == 200


def test_blank_secrets_stay(spark):
    """Made-up form fields: one blank, one filled in."""
    rows = [(1, "Password: ____________________ (8 characters)"), (2, "Password: ____abcdefgh1234____")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(table, b"test key").collect()}
    assert (found[1].text, found[1].n_entities) == (rows[0][1], 0)
    assert found[2].n_entities == 1 and "abcdefgh1234" not in found[2].text


def test_every_value_gets_a_surrogate(spark):
    """Made-up addresses without letters to change, and a secret of signs that count as numbers."""
    rows = [("email", f"_@-.x{i}") for i in range(20)] + [("secret", "½" * 16)]
    found = surrogates._replacements(spark.createDataFrame(rows, "kind string, value string"), b"test key").collect()
    assert len({r.surrogate for r in found}) == len(found) == len(rows)
    for kind, value in (("ip", "1.2.3.4"), ("phone", "555-010-9999"), ("card", "4111111111111111"), ("secret", "ab12" * 4)):
        assert len(surrogates.surrogate(kind, value, b"test key", 9)) > len(value)


def test_secrets_of_letters_are_found():
    """A made-up password in a text without digits."""
    for word in ("password", "API-Key", "SECRET"):
        found = surrogates.entities(f"The {word}: correct-horse-battery-staple")
        assert [(kind, value) for _, _, kind, value in found] == [("secret", "correct-horse-battery-staple")]


@pytest.mark.parametrize(("text", "expected"), [
    ("4111 1111 1111 1111 12/27", ["4111 1111 1111 1111"]),
    ("4111 1111 1111 1111 123", ["4111 1111 1111 1111"]),
    ("2024-05-17 4111-1111-1111-1111 5500 0000 0000 0004 123", ["4111-1111-1111-1111", "5500 0000 0000 0004"]),
    ("3782 822463 10005 1234 me", ["3782 822463 10005"]),
    ("2024 555-010-4567", ["555-010-4567"]),
    ("555-010-4567 4111111111111111 10.1.2.3", ["555-010-4567", "4111111111111111", "10.1.2.3"]),
    ("4111 1111 1111 1111 123@mail.test", ["4111 1111 1111 1111", "123@mail.test"]),
    ("order 1234567890123456 of 2024", []),
])
def test_numbers_beside_numbers_are_found(text, expected):
    """Made-up phone numbers, and card numbers for trials with a valid check digit."""
    assert [value for *_, value in surrogates.entities(text)] == expected


def test_names_are_replaced_all_over_a_document():
    """Made-up people."""
    text = "Smith? Mr. John Smith came. Smith's aunt, Mrs. Smith, wrote smith@mail.test to JOHN SMITH, a smith in Smithville."
    found = surrogates.entities(text)
    pairs = [{"kind": k, "value": v, "surrogate": {"John": "Paul", "Smith": "Balor"}.get(v, "x@example.org")} for *_, k, v in found]
    new = surrogates._replaced([text], [pairs])
    expected = "Balor? Mr. Paul Balor came. Balor's aunt, Mrs. Balor, wrote x@example.org to PAUL BALOR, a smith in Smithville."
    assert (new["text"][0], new["n_entities"][0]) == (expected, len(found))
    assert surrogates.entities("Smith came. So did John.") == []


def test_strangers_under_a_shared_domain_are_judged_apart(spark):
    """Made-up hosts: two blogs of one service, and a site with its ``www`` host."""
    pages = [(1, "http://a.blogs.test/spam", ""), (2, "http://b.blogs.test/", ""), (3, "http://www.bad.test/spam", ""), (4, "http://bad.test/", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = url_filter.judge_urls(table, {"a.blogs.test/spam": "block", "www.bad.test/spam": "block"}).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow", 3: "block", 4: "block"}


def test_distrust_reaches_the_end_of_a_chain(spark):
    """Made-up hosts, each linking to the one before; the first is blocked."""
    pages = [(i, f"http://h{i}.test/", f'<a href="http://h{i - 1}.test/">x</a>' if i else "") for i in range(12)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.judge_urls(table, {"h0.test/": "block"}).collect()}
    assert {r.verdict for r in found.values()} == {"block"}
    assert found[11].distrust == pytest.approx(0.15 * 0.85**11)


def test_short_items_and_scripts_without_blanks_are_searched():
    """Made-up items; the Chinese one has one character changed in the text."""
    items = [(1, "Who wrote Faust?"), (2, "中国最长的河流是哪一条河"), (3, "?!"), (4, "ab cd ef gh ij kl mn")]
    search = decontaminate.ItemSearch(items, decontaminate.EDIT_SHARE, decontaminate.LEAST_WORDS)
    found = search.matches("Q: who wrote Faust? 请问中国最长的江流是哪一条河？ ab cd ef xx ij kl mn")
    assert sorted(found) == [(1, 0, 3, 1, 4), (2, 1, 12, 6, 18)]
    assert search.matches("who wrote Fausto") == []


def test_repeated_page_ids_keep_every_payload(spark):
    """Page 5 is there three times, twice with a payload of its own."""
    rows = [(1, "", "A"), (5, "", "A"), (5, "", "B"), (5, "", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_archive(warc.write_archive(table, new_run_dir(spark, "test-archives"))).collect()
    assert sorted((r.page_id, bytes(r.chunk), r.refers_to or 0) for r in found) == [(1, b"A", 0), (5, b"", 0), (5, b"", 1), (5, b"B", 0)]
