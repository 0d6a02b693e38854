"""Text-file sources: lines with their positions, delimited records, training rows.

``read_lines`` numbers lines 0, 1, ... over the files in path-name order without
sending lines through Python, and without moving them. The text source reads each file
in splits, and Spark's own row ids rise by one from line to line of a split. So a line's
number is its id, shifted by what the first id of its split and the lines of all earlier
splits say. That is a small table with one row per split.

Delimited readers split lines without quoting rules, take fields as they are
(no trimming or case change), read an empty field as NULL, and send lines with
the wrong field count or a malformed number to a quarantine with their
position and raw text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import empty_as_null, split_fields, whole_number
from eventlens.functions.time import event_time
from eventlens.session import new_run_dir
from eventlens.sources.sinks import write_table

#: Splits whose shifts are sent to every task at most, about 100 MB; beyond that, Spark joins them as it sees fit.
BROADCAST_SPLITS = 300_000

DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Field layouts of the shop's CSV exports, in file order: (name, type).
BEHAVIOR_LAYOUT = (
    ("user_id", "long"),
    ("item_id", "long"),
    ("category_id", "int"),
    ("behavior", "string"),
    ("epoch_s", "epoch_s"),
)
AD_CLICK_LAYOUT = (
    ("user_id", "long"),
    ("ad_id", "long"),
    ("province", "string"),
    ("city", "string"),
    ("epoch_s", "epoch_s"),
)
LOGIN_LAYOUT = (("user_id", "long"), ("ip", "string"), ("login_state", "string"), ("epoch_s", "epoch_s"))
ORDER_LAYOUT = (("order_id", "long"), ("event_type", "string"), ("tx_id", "string"), ("epoch_s", "epoch_s"))
RECEIPT_LAYOUT = (("tx_id", "string"), ("pay_channel", "string"), ("epoch_s", "epoch_s"))


def read_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """One row per line: ``pos`` (0-based over the files sorted by path) and ``line``.

    Lines end at a newline only; empty ones are kept as ''; text is unchanged.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_order"),
    )
    split = ["_file", "_block"]
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    splits = raw.groupBy(*split).agg(F.min("_order").alias("_first"), F.count(F.lit(1)).alias("_n"))
    splits = write_table(
        splits.select(*split, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")),
        new_run_dir(spark, "text-splits"),
    )
    if splits.count() <= BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    return raw.join(splits, split).select((F.col("_order") + F.col("_shift")).alias("pos"), "line")


def _typed(field: Column, kind: str) -> Column:
    if kind == "string":
        return empty_as_null(field)
    if kind in ("long", "epoch_s"):
        return whole_number(field, "long")
    if kind == "int":
        return whole_number(field, "int")
    if kind == "double":
        return F.when(field.rlike(DECIMAL), field.try_cast("double"))
    raise ValueError(f"unknown field type {kind!r}")


def parse_delimited(
    lines: DataFrame, layout: Sequence[tuple[str, str]], sep: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantine from ``pos, line`` rows.

    A field of type ``epoch_s`` becomes ``ts``. A line is bad when its field
    count differs from the layout or a non-empty numeric field does not parse
    as a whole number in range. Returns ``(rows, bad)``; ``bad`` has
    ``pos, line``.
    """
    fields = lines.select("*", F.inline(F.array(F.struct(split_fields("line", sep).alias("_f")))))
    typed = [
        _typed(F.get(F.col("_f"), i), kind).alias(name) for i, (name, kind) in enumerate(layout)
    ]
    numeric_ok = [
        (F.get(F.col("_f"), i) == "") | _typed(F.get(F.col("_f"), i), kind).isNotNull()
        for i, (name, kind) in enumerate(layout)
        if kind != "string"
    ]
    good = F.size("_f") == len(layout)
    for ok in numeric_ok:
        good = good & F.coalesce(ok, F.lit(False))
    marked = fields.select("pos", "line", F.coalesce(good, F.lit(False)).alias("_good"), *typed)
    out_cols = ["pos"]
    for name, kind in layout:
        out_cols.append(event_time(name, "s").alias("ts") if kind == "epoch_s" else F.col(name))
    rows = marked.filter("_good").select(*out_cols)
    bad = marked.filter(~F.col("_good")).select("pos", "line")
    return rows, bad


def read_delimited(
    spark: SparkSession, paths: Sequence[str] | str, layout: Sequence[tuple[str, str]], sep: str = ","
) -> tuple[DataFrame, DataFrame]:
    """Read delimited text files with a fixed field layout: ``(rows, quarantine)``."""
    return parse_delimited(read_lines(spark, paths), layout, sep)


def read_points(spark: SparkSession, paths: Sequence[str] | str) -> tuple[DataFrame, DataFrame]:
    """Training rows from ``x,y`` lines: ``pos, label, features`` (``[x]``), and the quarantine.

    A line without exactly two fields, or with an empty or non-numeric field,
    is bad. Repeated lines are kept.
    """
    lines = read_lines(spark, paths).select(
        "*", F.inline(F.array(F.struct(split_fields("line", ",").alias("_f"))))
    )
    x = _typed(F.get(F.col("_f"), 0), "double")
    y = _typed(F.get(F.col("_f"), 1), "double")
    good = F.coalesce((F.size("_f") == 2) & x.isNotNull() & y.isNotNull(), F.lit(False))
    marked = lines.select("pos", "line", good.alias("_good"), x.alias("x"), y.alias("y"))
    rows = marked.filter("_good").select("pos", F.col("y").alias("label"), F.array("x").alias("features"))
    bad = marked.filter(~F.col("_good")).select("pos", "line")
    return rows, bad
