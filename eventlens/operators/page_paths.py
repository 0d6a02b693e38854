"""How visitors move from page to page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR, MINUTE
from eventlens.operators.ranking import top_n_per_window
from eventlens.operators.sequences import BUCKET, CONTEXT, with_context
from eventlens.session import new_run_dir
from eventlens.sources.sinks import write_table


def page_steps(requests: DataFrame, idle_s: int = 30 * MINUTE, bucket_s: int = 3 * HOUR) -> DataFrame:
    """``from_page, to_page, steps``: neighbouring requests of a visitor at most ``idle_s`` apart.

    ``requests`` holds ``seq, ip, ts, url``, each request once. A visitor is an address, a page is
    the URL without its query. A reload is no step. A crawler's requests are spread over
    tasks by time; only the last ``idle_s`` of a bucket are seen by its neighbour too.
    """
    visits = requests.select(
        "seq", "ip", F.unix_seconds("ts").alias("epoch_s"), F.substring_index("url", "?", 1).alias("to_page")
    )
    in_bucket = Window.partitionBy("ip", BUCKET).orderBy("epoch_s", "seq")
    moves = with_context(visits, "epoch_s", max(bucket_s, idle_s), back_s=idle_s).select(
        "to_page",
        CONTEXT,
        F.lag("to_page").over(in_bucket).alias("from_page"),
        (F.col("epoch_s") - F.lag("epoch_s").over(in_bucket)).alias("idle"),
    )
    steps = moves.filter(~F.col(CONTEXT) & (F.col("idle") <= idle_s) & (F.col("from_page") != F.col("to_page")))
    return steps.groupBy("from_page", "to_page").agg(F.count("*").alias("steps"))


def page_paths(requests: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` pages most often opened after each page: ``from_page, rank, to_page, steps, share``.

    ``share`` is relative to all steps from the page. Equal counts are ranked by page.
    """
    steps = write_table(page_steps(requests), new_run_dir(requests.sparkSession, "page-steps"))
    total = steps.groupBy("from_page").agg(F.sum("steps").alias("total"))
    best = top_n_per_window(steps, "to_page", n, window="from_page", cnt="steps")
    return best.join(total, "from_page").select("from_page", "rank", "to_page", "steps", (F.col("steps") / F.col("total")).alias("share"))
