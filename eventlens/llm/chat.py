"""Reply trees formatted as conversations.

Messages form trees: each names the one it answers. Every path from a first
message to one without answers is a possible conversation. Paths are found by
self-joins that double their reach each time, so a thread of a thousand replies
takes ten. Paths are ranked by the scores of their messages, and the chosen ones
are written as one text each::

    <|turn|>user
    Hello<|end|>
    <|turn|>assistant
    Hi!<|end|>

Control strings of this and of other common chat templates are escaped inside
texts: a backslash goes behind their first bracket, and one more if there are
some already. Taking one away gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.tables import keep

TURN, END, LINE = "<|turn|>", "<|end|>", "<|line|>"
#: What makes a control string of a bracket before it: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """Text without any control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def reply_paths(messages: DataFrame) -> DataFrame:
    """``tree, leaf, message, above``: every path, with each message's distance from the leaf.

    ``messages`` has ``tree``, ``message`` (unique in its tree) and ``parent``
    (null for first messages). Messages that answer each other in a loop have no
    first message; they and all answers to them are in no path.
    """
    largest = messages.groupBy("tree").agg(F.count("*").alias("n")).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    jumps = [keep(messages.where("parent IS NOT NULL").select("tree", "message", F.col("parent").alias("up")), "reply-jumps")]
    while True:
        last = jumps[-1]
        further = keep(
            last.join(last.select("tree", F.col("message").alias("up"), F.col("up").alias("further")), ["tree", "up"])
            .select("tree", "message", F.col("further").alias("up")),
            "reply-jumps",
        )
        if further.isEmpty() or 2 ** len(jumps) >= largest:
            break
        jumps.append(further)
    answered = jumps[0].select("tree", F.col("up").alias("message"))
    leaves = messages.join(answered, ["tree", "message"], "left_anti")
    # No tree has room for what is left of the jumps: they go round in loops.
    leaves = leaves.join(further, ["tree", "message"], "left_anti")
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("above"))
    for power in reversed(range(len(jumps))):
        longer = paths.join(jumps[power], ["tree", "message"]).select(
            "tree", "leaf", F.col("up").alias("message"), (F.col("above") + 2**power).alias("above")
        )
        paths = keep(paths.unionByName(longer), "reply-paths")
    return paths


def format_conversations(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """``tree, leaf, rank, score, formatted, loss_spans``: the best paths of every tree as texts.

    ``messages`` has ``tree``, ``message``, ``parent``, ``role``, ``text`` and
    ``score``. A path's score is the mean over its messages, null counting as 0;
    ties go to the smaller leaf. ``best`` is the number of paths per tree, None
    for all. ``loss_spans`` are the start and length, in code points, of the
    assistant texts inside ``formatted``. Null roles and texts are empty. Of rows
    that repeat a message, the smallest counts. Messages without a tree or a
    number are left out, and so are loops of answers.
    """
    said = F.min(F.struct("parent", "role", "text", "score")).alias("said")
    messages = messages.where("tree IS NOT NULL AND message IS NOT NULL").groupBy("tree", "message").agg(said)
    messages = keep(messages.select("tree", "message", "said.*"), "messages")
    paths = reply_paths(messages.select("tree", "message", "parent"))
    scored = paths.join(messages.select("tree", "message", F.coalesce("score", F.lit(0)).alias("score")), ["tree", "message"])
    ranked = scored.groupBy("tree", "leaf").agg(F.avg("score").alias("score")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    )
    chosen = ranked if best is None else ranked.where(F.col("rank") <= best)

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = messages.select(
        "tree",
        "message",
        (role == "assistant").alias("is_reply"),
        F.concat(F.lit(TURN), F.replace(escaped(role), F.lit("\n"), F.lit(LINE)), F.lit("\n")).alias("head"),
        escaped(text).alias("body"),
    )
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    piece = F.concat("head", "body", F.lit(f"{END}\n"))
    placed = (
        paths.join(chosen, ["tree", "leaf"])
        .join(written, ["tree", "message"])
        .withColumn("piece", piece)
        .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head"))
    )
    turns = F.array_sort(F.collect_list(F.struct("start", "piece")))
    spans = F.collect_list(F.when(F.col("is_reply"), F.struct("start", F.length("body").cast("long").alias("length"))))
    return placed.groupBy("tree", "leaf", "rank", "score").agg(
        F.array_join(F.transform(turns, lambda t: t["piece"]), "").alias("formatted"), F.array_sort(spans).alias("loss_spans")
    )


def parsed_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn of a formatted conversation."""
    turns = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30)

    def turn(written: Column) -> Column:
        role = F.substring_index(written, "\n", 1)
        text = F.substring(written, F.length(role) + 2, F.length(written) - F.length(role) - len(END) - 2)
        return F.struct(unescaped(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    return F.transform(turns, turn)


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that a model is trained to write, as the messages had it."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Linear conversations as reply trees: each turn answers the one before.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows that
    repeat a turn stay, next to each other.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("message"), "role", "text")
    return numbered.withColumns(
        {"parent": F.when(F.col("message") > 1, F.col("message") - 1), "score": F.lit(0.0)}
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read the texts back, and return what they hold as digests."""
    output = keep(format_conversations(threads(conversations)), "formatted-conversations")
    read_back = output.select(
        F.col("tree").alias("conv_id"),
        parsed_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
