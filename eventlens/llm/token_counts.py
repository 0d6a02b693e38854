"""Token counts kept in a cache of digests.

The cache is a table of counts by the digest of a text and the digest of the
tokenizer file. A run looks every document up, encodes each text that is missing
once, appends the new counts, and joins them back. Only digests and ids are
shuffled for the lookup; texts move only where they have to be encoded.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import join_values, keep, read
from eventlens.llm.tokenizing import shared_encoder
from eventlens.session import new_run_dir

CACHE = "tokenizer_digest string, text_digest string, n_tokens long"


def _cached(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """Counts of one tokenizer version from all runs; a text counted twice appears once."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache_dir)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    cache = spark.read.schema(CACHE).option("recursiveFileLookup", "true").parquet(cache_dir) if exists else spark.createDataFrame([], CACHE)
    counts = cache.where(F.col("tokenizer_digest") == version)
    return counts.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row.

    Counts are those of the tokenizer library for the whole text, without added
    special tokens. A null text counts as empty, the only normalisation that
    leaves every count as it is. Repeated rows are all returned. ``cache_dir`` lies in storage that all executors share; each run adds
    a folder of its own, so a repeated or parallel run does no harm.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    encoder = shared_encoder(spark, tokenizer_json)

    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    digests = keep(docs.select("doc_id", F.sha2("text", 256).alias("text_digest"), F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")
    known = _cached(spark, cache_dir, version)
    missing = (
        digests.groupBy("text_digest").agg(F.min("doc_id").alias("doc_id"))
        .join(known, "text_digest", "left_anti")
        .withColumnRenamed("doc_id", "one_doc")
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = encoder().ids
        for batch in batches:
            yield pd.DataFrame({"text_digest": batch["text_digest"], "n_tokens": [len(ids(t)) // 4 for t in batch["text"]]})

    to_encode = docs.join(
        missing, docs["doc_id"].eqNullSafe(missing["one_doc"]) & (F.sha2("text", 256) == missing["text_digest"])
    ).select("text_digest", "text")
    new = to_encode.mapInPandas(encode, "text_digest string, n_tokens long")
    new.select(F.lit(version).alias("tokenizer_digest"), "text_digest", "n_tokens").write.parquet(
        os.path.join(cache_dir, os.path.basename(new_run_dir(spark, "counts")))
    )
    return join_values(digests, _cached(spark, cache_dir, version), "text_digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(
    spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None, cache_dir: str | None = None
) -> DataFrame:
    """Token counts of the ``documents`` table under the byte-level vocabulary.

    ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names,
    ``cache_dir`` to a new cache in the shared work folder.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read(spark, base_dir, "documents"), file, cache_dir or new_run_dir(spark, "token-counts"))
