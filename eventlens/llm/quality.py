"""Quality rules: text statistics and a decision list learned from labels.

The statistics are column expressions over one document's text. The rules are
learned by sequential covering: a rule grows one threshold condition at a time
on two thirds of the labelled documents, is pruned on the last third, and is
kept if it is precise there; the documents it covers leave, and the next rule
is grown on the rest. The result is an ordered list of readable conditions,
applied as one ``CASE`` expression.

Only counts per feature and threshold bin reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.tables import keep, read

#: White space that separates words.
BLANKS = r"[\x20\x09-\x0D]+"
#: Characters counted as symbols.
SYMBOLS = r"#*$%&|<>"
#: Words in a window that is looked up again in the same text.
WINDOW = 8

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: What the rules may test: each is a number per document.
FEATURES: dict[str, str] = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "bangs_per_word": "n_bangs / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "n_words": "CAST(n_words AS DOUBLE)",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found at least twice in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            def twin(row: Column, at: Column) -> Column:
                before = F.get(rows, at - 1)["h"] == row["h"]
                after = F.get(rows, at + 1)["h"] == row["h"]
                return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

            starts = F.array_sort(F.transform(F.filter(rows, twin), lambda r: r["i"]))
            return let(
                starts,
                lambda s: F.aggregate(
                    F.transform(s, lambda start, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - start, F.lit(WINDOW)))),
                    F.lit(0),
                    lambda total, n: total + n,
                ),
            )

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, repeated))

    codes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(
        codes,
        lambda c: F.transform(F.sequence(F.lit(1), F.size(c) - WINDOW + 1), lambda i: F.xxhash64(F.slice(c, i, WINDOW))),
    )
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(windows, covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each text; a null text has no words.

    ``word_chars`` are the code points in words, ``n_dup_lines`` the lines with
    a word that equal an earlier one, ``n_repeat_words`` the words in windows of
    eight that occur twice or more. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))

    def removed(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.select(
        "doc_id",
        let(words, of_words).alias("w"),
        let(lines, of_lines).alias("l"),
        removed(f"[^{SYMBOLS}]+").alias("n_symbols"),
        removed("[^!]+").alias("n_bangs"),
        removed(r"\P{Lu}+").alias("n_capitals"),
    ).select("doc_id", "w.*", "l.*", "n_symbols", "n_bangs", "n_capitals")


def base_failed() -> Column:
    """The fixed rule: too short, or mostly repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def rejected_by(rules: list[Rule]) -> Column:
    """Number of the first rule that a row of statistics meets, from 1; null if none."""
    out = None
    for number, rule in enumerate(rules, 1):
        out = F.when(_holds(rule), number) if out is None else out.when(_holds(rule), number)
    return F.lit(None).cast("int") if out is None else out


def _binned(labelled: DataFrame, bins: int) -> tuple[DataFrame, dict[str, list[float]]]:
    """Documents counted by ``held_out``, ``bad`` and their bin in each feature, with the bins' bounds.

    The bounds lie halfway between neighbouring quantiles of the good and of
    the bad documents. A document's bin is the number of bounds below its value.
    """
    quantiles = [i / bins for i in range(bins + 1)]
    bad = F.col("quality") == 0
    found = labelled.agg(
        *[F.percentile_approx(F.when(bad == side, F.expr(e)), quantiles, 1000).alias(f"{name} {side}")
          for name, e in FEATURES.items() for side in (True, False)]
    ).first()
    bounds = {}
    for name in FEATURES:
        values = sorted({*(found[f"{name} True"] or []), *(found[f"{name} False"] or [])})
        bounds[name] = [(a + b) / 2 for a, b in zip(values, values[1:], strict=False)]

    def place(name: str) -> Column:
        value = F.expr(FEATURES[name])
        return F.size(F.filter(F.lit(bounds[name]).cast("array<double>"), lambda bound: bound < value))

    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    counted = labelled.groupBy(held_out.alias("held_out"), bad.alias("bad"), F.array(*map(place, FEATURES)).alias("places")).count()
    return keep(counted, "binned-labels"), bounds


def learn_rules(
    labelled: DataFrame,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.95,
    min_share: float = 0.005,
    bins: int = 20,
) -> list[Rule]:
    """An ordered list of rules that reject documents of quality 0.

    ``labelled`` has the columns of ``text_statistics``, ``doc_id`` and
    ``quality`` (0 or 1; rows with other values are ignored). A rule must cover
    ``min_share`` of the bad documents with ``min_precision`` on documents it
    was not grown on. No bad documents, or no such rule, gives an empty list.
    """
    rest, bounds = _binned(labelled.where("quality IN (0, 1)"), bins)
    names = list(FEATURES)

    def holds(rule: Rule) -> Column:
        out = F.lit(True)
        for c in rule:
            place, at = F.col("places")[names.index(c.feature)], bounds[c.feature].index(c.threshold)
            out = out & (place > at if c.above else place <= at)
        return out

    def counts(rule: Rule, held_out: bool) -> tuple[int, int]:
        rows = rest.where(holds(rule) & (F.col("held_out") == held_out))
        found = {r["bad"]: r["n"] for r in rows.groupBy("bad").agg(F.sum("count").alias("n")).collect()}
        return found.get(True, 0), found.get(False, 0)

    def splits(rule: Rule) -> dict[Condition, tuple[int, int]]:
        """Bad and good documents left by each further condition."""
        rows = rest.where(holds(rule) & ~F.col("held_out")).select("bad", "count", F.posexplode("places"))
        found = {(r["pos"], r["col"], r["bad"]): r["n"]
                 for r in rows.groupBy("pos", "col", "bad").agg(F.sum("count").alias("n")).collect()}
        out = {}
        for pos, name in enumerate(names):
            total = [sum(n for (p, _, bad), n in found.items() if p == pos and bad == side) for side in (True, False)]
            below = [0, 0]
            for at, bound in enumerate(bounds[name]):
                below = [n + found.get((pos, at, side), 0) for n, side in zip(below, (True, False), strict=True)]
                out[Condition(name, False, bound)] = tuple(below)
                out[Condition(name, True, bound)] = total[0] - below[0], total[1] - below[1]
        return out

    all_bad = counts((), False)[0] + counts((), True)[0]
    least = max(1.0, min_share * all_bad)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        grown, (bad, good) = (), counts((), False)
        while good and bad >= least and len(grown) < max_conditions:
            now = log2(bad / (bad + good))
            covered = splits(grown)
            gain = {c: b * (log2(b / (b + g)) - now) for c, (b, g) in covered.items() if b >= least / 2}
            best = max(gain, key=lambda c: (gain[c], str(c)), default=None)
            if best is None or gain[best] <= 0:
                break
            grown, (bad, good) = (*grown, best), covered[best]
        if not grown:
            break
        held_out = {grown[:n]: counts(grown[:n], True) for n in range(1, len(grown) + 1)}
        rule = max(held_out, key=lambda r: ((held_out[r][0] - held_out[r][1]) / max(sum(held_out[r]), 1), -len(r)))
        bad, good = held_out[rule]
        if bad < least / 6 or bad < min_precision * (bad + good):
            break
        rules.append(rule)
        rest = rest.where(~holds(rule))
    return rules


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Adds ``base_failed``, ``rule`` (the number of the learned rule that rejects
    it, or null) and ``kept``. Documents are judged whether labelled or not;
    labels of unknown documents and null labels are ignored.
    """
    statistics = keep(text_statistics(docs), "text-statistics")
    known = labels.select("doc_id", "quality").where("quality IS NOT NULL").dropDuplicates(["doc_id"])
    labelled = keep(statistics.join(known, "doc_id"), "labelled-statistics")
    rules = learn_rules(labelled.where(~base_failed()))
    return (
        statistics.withColumn("base_failed", base_failed())
        .withColumn("rule", rejected_by(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality verdict of every document, with rules learned from ``labels``."""
    return judge_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "labels"))
