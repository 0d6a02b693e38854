"""Raw web-server log lines: tokens, strict times, parsed requests and quarantine.

A line is split at every single blank into tokens numbered from 0; empty
tokens between blanks are kept (a doubled blank shifts later tokens) and
trailing empty tokens are dropped. Token 0 is the client address, 1 the user
id or ``-``, 3 the time ``dd/MM/yyyy:HH:mm:ss`` in UTC, 5 the method and 6 the
URL. A line is good with at least 7 tokens and a valid time; other lines go to
a quarantine with a reason, ``short`` or ``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import split_tokens, token, whole_number
from eventlens.functions.time import log_time
from eventlens.sources.feeds import deliveries

MIN_TOKENS = 7


def _computed_once(df: DataFrame, **cols) -> DataFrame:
    """Add columns through a one-row generator, so later filters cannot re-inline them.

    Filters are pushed below projections by substituting the projected
    expressions; for the tokens of a line that would split it again in every
    predicate that reads a token.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in cols.items()]))))


def tokenized(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each line with ``tokens`` and ``n_tokens``; each delivery once unless ``dedupe`` is off."""
    lines = log.select("seq", "line")
    if dedupe:
        lines = deliveries(lines)
    with_tokens = _computed_once(lines, tokens=split_tokens("line"))
    return with_tokens.withColumn("n_tokens", F.size("tokens").cast("int"))


def split_fields(log: DataFrame) -> DataFrame:
    """``seq, n_tokens, tokens, user_num``: the user token as a whole number where it is one."""
    t = tokenized(log)
    return t.select("seq", "n_tokens", "tokens", whole_number(token("tokens", 1)).alias("user_num"))


def log_times(log: DataFrame) -> DataFrame:
    """``seq, time_text, ts``: token 3 and its strict UTC reading, or NULL."""
    t = tokenized(log)
    text = token("tokens", 3)
    return t.select("seq", text.alias("time_text"), log_time(text).alias("ts"))


def classified(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each line with its fields, ``ts`` and ``reason`` (NULL for good lines)."""
    t = _computed_once(tokenized(log, dedupe), ts=log_time(token("tokens", 3)))
    reason = (
        F.when(F.col("n_tokens") < MIN_TOKENS, F.lit("short"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
    )
    return t.withColumn("reason", reason)


def request_columns() -> list[Column]:
    """``ip, user_id, ts, method, url`` of a classified good line."""
    fields = {"ip": 0, "user_id": 1, "method": 5, "url": 6}
    ip, user_id, method, url = (token("tokens", i).alias(name) for name, i in fields.items())
    return [ip, user_id, F.col("ts"), method, url]


def parsed_requests(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Good lines as ``seq, ip, user_id, ts, method, url``; each delivery once unless ``dedupe`` is off."""
    found = classified(log, dedupe=False).filter(F.col("reason").isNull()).select("seq", *request_columns())
    return deliveries(found) if dedupe else found


def quarantine(log: DataFrame) -> DataFrame:
    """Bad lines as ``seq, line, reason``."""
    return deliveries(classified(log, dedupe=False).filter(F.col("reason").isNotNull()).select("seq", "line", "reason"))
