"""From raw documents to token ids, in five stages.

``run`` applies the stages in order. Each writes its result as Parquet, and the
next one reads that. All but the last return the columns of ``documents``. Rows
without a ``doc_id`` can't be judged by id; they pass the filters.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.decontaminate import benchmark_matches
from eventlens.llm.near_dedup import near_duplicates
from eventlens.llm.quality import judge_documents
from eventlens.llm.surrogates import replace_personal_data
from eventlens.llm.tables import by_id, keep, read
from eventlens.llm.word_bpe import encode_documents

#: Similarity from which two documents count as copies.
COPY_SIMILARITY = 0.8


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return by_id(docs, judge_documents(docs, read(spark, sf_dir, "labels")).where("NOT kept"), "left_anti")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of copies and near copies."""
    return by_id(docs, near_duplicates(docs, COPY_SIMILARITY).where("NOT kept"), "left_anti")


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return by_id(docs, benchmark_matches(docs, read(spark, sf_dir, "benchmark")), "left_anti")


def anonymous_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced; ``n_chars`` follows the new text.

    The key comes from ``SURROGATE_KEY``. Without it, each run draws a new one, and
    surrogates differ between runs.
    """
    key = os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)
    replaced = replace_personal_data(docs, key).withColumn("n_chars", F.length("text").cast("long"))
    return replaced.select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; the vocabulary is in the folder that ``TOKENIZER_DIR`` names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("personal data", anonymous_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are worth training on."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
