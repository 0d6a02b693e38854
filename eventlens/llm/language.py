"""Language identification by naive Bayes over hashed letter sequences.

A text is lower-cased, everything between its letters becomes one blank, and all
sequences of one to four characters are hashed into a fixed number of features.
A language is a row of logarithms of feature shares, and a text's score is the
sum over its features plus the logarithm of the language's share of documents.

The languages' shares of documents are counted over all rows. The features are
learned from a bounded number of documents per language, drawn at random. The resulting matrix, 256 KB a language, is sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import read

#: Features as a power of two.
FEATURE_BITS = 16
LONGEST = 4
#: Documents per language from which features are learned, about.
SAMPLE = 20_000
#: Languages at most, the most frequent ones: 51 MB of shares.
LANGUAGES = 200
#: Added to the count of every feature.
SMOOTHING = 0.5
#: Characters that are scored at once.
AT_ONCE = 2_000_000
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """Whether each code point is a letter; made once in a Python worker."""
    if not _letters:
        _letters.append(np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000))
    return _letters[0]


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of some texts, the text that each belongs to, and whether each text has letters."""
    lowered = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    owners = np.repeat(np.arange(len(texts)), list(map(len, lowered)))
    letter = _is_letter()[codes]
    has_letters = np.bincount(owners[letter], minlength=len(texts)) > 0
    # One blank between two words; a text starts and ends with one.
    kept = letter.copy()
    kept[1:] |= letter[:-1] | (owners[1:] != owners[:-1])
    kept[:1] = True
    codes, owners = np.where(letter, codes, 32)[kept].astype(np.uint32), owners[kept]
    hashes, found, whose = np.zeros(len(codes), np.uint32), [], []
    for n in range(min(LONGEST, len(codes))):
        hashes = hashes[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
        inside = owners[: len(codes) - n] == owners[n:]
        found.append(((hashes * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS))[inside])
        whose.append(owners[n:][inside])
    return np.concatenate(found), np.concatenate(whose), has_letters


def _portions(texts: pd.Series) -> Iterator[slice]:
    """Slices of texts with about ``AT_ONCE`` characters, one text at least."""
    ends = texts.str.len().fillna(0).cumsum().to_numpy()
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + AT_ONCE, "right")))
        yield slice(start, stop)
        start = stop


def _counts(names: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function that counts the features of each language in a task's rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = {name: i for i, name in enumerate(names)}
        total = np.zeros(len(names) << FEATURE_BITS, np.int64)
        for batch in batches:
            languages = batch["lang"].map(number).to_numpy()
            for part in _portions(batch["text"]):
                found, owners, _ = features(batch["text"][part].to_list())
                total += np.bincount(languages[part][owners] << FEATURE_BITS | found, minlength=len(total))
        places = np.flatnonzero(total)
        yield pd.DataFrame({"place": places, "n": total[places]})

    return count


def learn_languages(examples: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Names of the languages and a matrix of log shares: a row per language, its own share last.

    ``examples`` has ``text`` and ``lang``; rows without either are ignored. All rows
    count for the shares of languages. Features come from about ``sample`` documents
    of each language; a language with fewer gives all. Beyond the 200 most
    frequent languages, further ones are not learned. Without examples, both results are empty.
    """
    known = examples.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    shares = known.groupBy("lang").agg(F.count("*").alias("docs")).orderBy(F.desc("docs"), "lang").limit(LANGUAGES).collect()
    names = [row["lang"] for row in shares]
    if not names:
        return [], np.zeros((0, (1 << FEATURE_BITS) + 1), np.float32)
    spark = examples.sparkSession
    rates = spark.createDataFrame([(r["lang"], sample / r["docs"]) for r in shares], "lang string, rate double")
    picked = known.join(F.broadcast(rates), "lang").where(F.rand(seed=1) < F.col("rate")).select("lang", "text")
    rows = picked.mapInPandas(_counts(names), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(len(names) << FEATURE_BITS, SMOOTHING)
    counts[rows["place"].to_numpy()] += rows["n"].to_numpy()
    counts = counts.reshape(len(names), -1)
    docs = np.array([row["docs"] for row in shares], float)
    matrix = np.hstack([np.log(counts / counts.sum(axis=1, keepdims=True)), np.log(docs / docs.sum())[:, None]])
    return names, matrix.astype(np.float32)


def score_languages(texts: pd.Series, names: list[str], shares: np.ndarray) -> pd.DataFrame:
    """The likeliest language of each text and its probability."""
    found = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=range(len(texts)))
    texts = texts.fillna("").reset_index(drop=True)
    for part in _portions(texts) if names else ():
        seen, owners, has_letters = features(texts[part].to_list())
        size = len(has_letters)
        scores = np.stack([np.bincount(owners, row[seen], size) + row[-1] for row in shares], axis=1)
        best = scores.argmax(axis=1)
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        rows = np.arange(part.start, part.start + size)[has_letters]
        found.loc[rows, "lang"] = np.array(names, object)[best[has_letters]]
        found.loc[rows, "score"] = (1 / odds.sum(axis=1))[has_letters]
    return found


def language_of(spark: SparkSession, text: str | Column, names: list[str], shares: np.ndarray) -> Column:
    """A column of ``lang`` and ``score`` for whole texts, with what ``learn_languages`` returns.

    Texts that are null or have no letter get ``und`` and 0, and so does every
    text if no language was learned.
    """
    shared = spark.sparkContext.broadcast(shares)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return score_languages(texts, names, shared.value)

    return F.pandas_udf(predict, "lang string, score double")(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of the ``documents`` table.

    A quarter of the documents, by a hash of their id, is held out: nothing is
    learned from them, so that their labels can test the predictions. Documents
    without an id are neither held out nor learned from.
    """
    docs = read(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    names, shares = learn_languages(docs.where(~held_out))
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language_of(spark, "text", names, shares).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
