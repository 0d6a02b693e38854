"""Token records read in a shuffled order, and joins on keys that many rows share."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import token_records
from eventlens.llm.tables import join_values, keep
from eventlens.session import new_run_dir


def test_every_record_once_in_an_order_of_its_own(spark, monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("word "), "id"), (F.col("id") % 7).cast("int")).alias("text"))
    texts = texts.unionByName(spark.createDataFrame([(500, None), (7, "again")], "doc_id long, text string"))
    index = token_records.write_records(texts, file, new_run_dir(spark, "test-records"), n_files=3)
    monkeypatch.setattr(token_records, "HELD_BYTES", 200)
    first, again, other = ([(r.doc_id, tuple(r.ids)) for r in token_records.read_shuffled(index, seed).collect()] for seed in (1, 1, 2))
    library = Tokenizer.from_file(file)
    expected = sorted((r.doc_id, (*library.encode(r.text or "", add_special_tokens=False).ids, 0)) for r in texts.collect())
    assert sorted(first) == expected == sorted(other)
    assert first == again != other
    assert [doc for doc, _ in first] != sorted(doc for doc, _ in first)
    assert token_records.read_shuffled(index.where("doc_id = 7"), 1).count() == 2
    assert token_records.read_shuffled(index.where("doc_id < 0"), 1).count() == 0


def test_common_keys_are_joined_like_others(spark):
    """A third of the rows share one key; some keys have no value, and some values no rows."""
    rows = spark.range(6000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 500 = 1 THEN NULL ELSE string(id DIV 2) END AS k")
    values = spark.range(100, 9000).selectExpr("string(id) AS k", "id AS v").unionByName(spark.createDataFrame([("hot", -1)], "k string, v long"))
    rows = keep(rows, "test-rows")
    found, plain = join_values(rows, values, "k"), rows.join(values, "k")
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty() and found.where("v = -1").count() == 2000
    assert join_values(keep(rows.limit(0), "test-rows"), values, "k").isEmpty()
