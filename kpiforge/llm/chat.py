"""Conversations cut into token-budgeted training windows.

A window is whole turns: the conversation's system turn, some turns repeated
from before as history, and the new turns it trains on. Prefix sums of the
turns' tokens decide where windows end and how far back history reaches. Only
new assistant turns are targets, so every assistant turn is learned once
however often windows repeat it. Everything here is Spark expressions.

The text marks a turn as ``<s>role`` + newline + text + ``</s>``. Control
strings of common chat templates inside a role or text are escaped by a
backslash after their first character, so they can never open or close a turn;
strings that already look escaped get one more, which makes it reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
# Control strings of common chat templates, after their first character.
_CONTROL = r"/?s>|/?INST\]|\|im_start\|>|\|im_end\||/?SYS>>|<SYS>>|\|start_header_id\||\|end_header_id\||\|eot_id\||\|endoftext\||\|system\||\|user\||\|assistant\|"
_TOKEN = r"\w+|[^\w\s]"


def escape(text: Column) -> Column:
    """Text without control strings; ``unescape`` gives the original back."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL})", "$1$2")


def token_count(text: Column) -> Column:
    """Words and punctuation marks, an estimate that needs no tokenizer."""
    return F.regexp_count(text, F.lit(_TOKEN))


def training_windows(turns: DataFrame, budget: int = 1024, history: int = 256, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Windows of every conversation: (conv_id, window, text, repeated, loss_spans).

    New turns fill a window up to ``budget`` tokens, less the system turn and
    ``history``; a single longer turn gets a window of its own and stays whole.
    From the second window on, the system turn (the first turn, if its role is
    ``system``) and the latest earlier turns of up to ``history`` tokens stand
    before them: the first ``repeated`` turns of the text. ``loss_spans`` are
    (start, length) in characters, starting at 1, of the target texts as
    escaped in the window.

    Turns are ordered by turn (nulls first), then role and text, so repeated
    turns stay. Null roles and texts count as empty. A conversation is put
    together in one task, as its text is.
    """
    escaped = lambda name: escape(F.coalesce(F.col(name), F.lit("")))
    # A role stands on one line: line breaks in it are escaped too.
    header = F.replace(F.replace(escaped(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    rows = turns.select(
        F.col(conversation).alias("conv_id"),
        F.struct(F.col(turn).alias("turn"), header.alias("role"), escaped(text).alias("text"), (token_count(F.coalesce(F.col(text), F.lit(""))) + 3).alias("tokens")).alias("turn"),
    )
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    first = F.element_at("turns", 1)
    has_system = first["role"] == "system"
    talks = talks.withColumn("system", F.when(has_system, first["tokens"]).otherwise(0))
    sums = F.aggregate("turns", F.array(F.lit(0)), lambda done, t: F.concat(done, F.array(F.element_at(done, -1) + t["tokens"])))
    talks = talks.withColumn("sums", sums)
    # The windows' first turns, counted from 0: one begins where the tokens since the last one's would pass what is free.
    free = F.greatest(F.lit(1), F.lit(budget - history) - F.col("system"))
    begins = F.aggregate(
        F.sequence(F.lit(1), F.size("turns")),
        F.array(F.lit(0)),
        lambda done, k: F.when((F.element_at("sums", k + 1) - F.element_at("sums", F.element_at(done, -1) + 1) > free) & (k - 1 > F.element_at(done, -1)), F.concat(done, F.array(k - 1))).otherwise(done),
    )
    windows = talks.withColumn("begins", begins).select("*", F.posexplode("begins").alias("window", "begin"))
    end = F.coalesce(F.get("begins", F.col("window") + 1), F.size("turns"))
    # History begins at the earliest turn from which no more than ``history`` tokens lead to the window.
    kept = F.size(F.filter("sums", lambda s, k: (k < F.col("begin")) & (F.element_at("sums", F.col("begin") + 1) - s <= history)))
    windows = windows.withColumn("end", end).withColumn("from", F.col("begin") - kept)
    windows = windows.withColumn("lead", (F.col("system") > 0) & (F.col("from") > 0))
    shown = F.concat(F.when(F.col("lead"), F.slice("turns", 1, 1)).otherwise(F.slice("turns", 1, 0)), F.slice("turns", F.col("from") + 1, F.col("end") - F.col("from")))
    windows = windows.select("conv_id", "window", (F.col("begin") - F.col("from") + F.col("lead").cast("int")).alias("repeated"), shown.alias("shown"))
    head = lambda t: F.concat(F.lit(OPEN), t["role"], F.lit("\n"))
    rendered = F.array_join(F.transform("shown", lambda t: F.concat(head(t), t["text"], F.lit(CLOSE))), "")
    lengths = F.aggregate("shown", F.array(F.lit(1)), lambda done, t: F.concat(done, F.array(F.element_at(done, -1) + F.length(head(t)) + F.length(t["text"]) + len(CLOSE))))
    windows = windows.withColumn("at", lengths)
    spans = F.transform("shown", lambda t, k: F.when((k >= F.col("repeated")) & (t["role"] == "assistant"), F.struct((F.get("at", k) + F.length(head(t))).alias("start"), F.length(t["text"]).alias("length"))))
    return windows.select("conv_id", "window", rendered.alias("text"), "repeated", F.filter(spans, lambda s: s.isNotNull()).alias("loss_spans"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows' text.

    Returns (conv_id, turns, targets, formatted_chars): every turn once, in
    order, as (role, text), the texts under the loss mask, and the windows'
    characters.
    """
    marked = F.split(F.col("text"), OPEN)
    turns = F.slice(marked, F.col("repeated") + 2, F.greatest(F.lit(0), F.size(marked) - F.col("repeated") - 1))
    line = F.lit("\n")

    def parse(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = F.substr(turn, F.instr(turn, "\n") + 1, F.length(turn) - F.instr(turn, "\n") - len(CLOSE))
        plain = F.replace(F.replace(F.replace(role, F.lit("\\\\"), F.lit("\0")), F.lit("\\n"), line), F.lit("\0"), F.lit("\\"))
        return F.struct(unescape(plain).alias("role"), unescape(body).alias("text"))

    masked = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("text"), s["start"], s["length"])))
    parts = windows.select("conv_id", F.struct("window", F.transform(turns, parse).alias("turns"), masked.alias("targets"), F.length("text").alias("chars")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return whole.select(
        "conv_id",
        F.flatten(F.col("parts.turns")).alias("turns"),
        F.flatten(F.col("parts.targets")).alias("targets"),
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["chars"]).alias("formatted_chars"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe what the windows hold, read back from their text.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars): digests of every turn's role and text, and of all text
    under the loss mask.
    """
    read = read_windows(training_windows(conversations))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("targets", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
