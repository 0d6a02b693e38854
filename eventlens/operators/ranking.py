"""Per-window rankings, ranking changelogs and text reports.

``top_n_per_window`` is a ``row_number`` over the window end with a filter
``<= n``; Spark plans it as a partial group limit before the shuffle, so each
task sends at most ``n`` rows per window end, however many keys a window has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_window(
    counts: DataFrame, key: str, n: int, window: str = "window_end", cnt: str = "cnt"
) -> DataFrame:
    """Top ``n`` keys per window by count descending, then key ascending.

    Ranks run 1..n with no extra rows for ties; a window with fewer keys has
    fewer rows. Returns ``window, rank, key, cnt``.
    """
    order = Window.partitionBy(window).orderBy(F.col(cnt).desc(), F.col(key).asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select(window, F.col("rank").cast("int").alias("rank"), key, cnt)
    )


def ranking_changelog(ranked: DataFrame, key: str, step_s: int, window: str = "window_end") -> DataFrame:
    """Insert and retract records between each ranking and the one ``step_s`` earlier.

    For each window end E with a ranking: keys ranked at E but not at
    ``E - step_s`` give ``is_insert = true`` with their rank and count at E; keys
    ranked at ``E - step_s`` but not at E give ``is_insert = false``, stamped E,
    with their earlier rank and count. Keys in both give nothing.
    """
    cur = ranked.select(F.col(window), F.col(key), F.col("rank"), F.col("cnt"))
    prev = ranked.select(
        (F.col(window) + F.expr(f"INTERVAL {int(step_s)} SECONDS")).alias(window),
        F.col(key),
        F.col("rank").alias("p_rank"),
        F.col("cnt").alias("p_cnt"),
    )
    ends = ranked.select(window).distinct()
    both = cur.join(prev, [window, key], "full_outer")
    inserts = both.filter(F.col("p_rank").isNull()).select(
        window, F.lit(True).alias("is_insert"), key, "rank", "cnt"
    )
    retracts = (
        both.filter(F.col("rank").isNull())
        .join(ends, window, "left_semi")
        .select(window, F.lit(False).alias("is_insert"), key, F.col("p_rank").alias("rank"), F.col("p_cnt").alias("cnt"))
    )
    return inserts.unionByName(retracts)


def leaderboard_report(ranked: DataFrame, key: str = "item_id", window: str = "window_end") -> DataFrame:
    """One text block per window end: a header line, then one line per rank.

    Header ``window end: yyyy-MM-dd HH:mm:ss`` (UTC), then
    ``No. R: item_id = I count = C``. Each group holds at most ``n`` rows.
    """
    lines = F.transform(
        F.array_sort(F.collect_list(F.struct("rank", key, "cnt"))),
        lambda r: F.format_string(
            f"No. %d: {key} = %d count = %d", r["rank"], r[key], r["cnt"]
        ),
    )
    header = F.concat(F.lit("window end: "), F.date_format(F.col(window), "yyyy-MM-dd HH:mm:ss"))
    return ranked.groupBy(window).agg(
        F.count(F.lit(1)).cast("int").alias("n_items"),
        F.array_join(F.concat(F.array(F.first(header)), lines), "\n").alias("report"),
    )
