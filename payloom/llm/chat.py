"""Format conversations into training windows of a token budget, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tokens that a window holds, and those of earlier turns that it may repeat.
BUDGET, HISTORY = 2048, 256


def escape(text: Column) -> Column:
    """Text in which no control string of the template can occur: ``<|`` becomes ``<\\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The exact inverse of ``escape``."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


#: Tokens of a turn's role and marks.
MARKS = 4


def estimated_tokens(text: Column) -> Column:
    """One token for about four bytes. Digits and rare scripts take more."""
    return (F.octet_length(text) / 4).cast("long")


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: str | None = None) -> DataFrame:
    """One row per training window of each conversation.

    Returns ``conv_id``, ``window`` (from 0), ``formatted``, ``n_context`` (turns at its head that
    earlier windows hold already) and ``targets``, an array of (``start``, ``length``) in code
    points: the assistant texts that count for the loss.

    Running sums of turn tokens cut a conversation between turns, so that the new turns of a window
    fit the budget beside its context: the system turn, if the conversation begins with one, and
    the latest earlier turns that fit ``history``. A single turn above the budget has a window of
    its own. Context is never a target, so each assistant text is one exactly once.

    ``tokens`` names a column with the token count of each text. Without it, or where it is null,
    counts are estimated from bytes, and a window may hold more real tokens than its budget.

    A null text or role is empty. Rows of one turn number stand in the order of role and text.
    Rows with a null ``conv_id`` form one conversation.
    """
    estimate = estimated_tokens(F.coalesce("text", F.lit("")))
    size = (F.coalesce(F.col(tokens).cast("long"), estimate) if tokens else estimate) + MARKS
    fields = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), size.alias("size"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(fields)).alias("turns"))
    talks = talks.withColumn("sizes", F.transform("turns", lambda t: t["size"]))
    talks = talks.withColumn("system", F.when(F.col("turns")[0]["role"] == "system", F.lit(1)).otherwise(F.lit(0)))
    room = F.lit(budget - history) - F.when(F.col("system") == 1, F.col("sizes")[0]).otherwise(F.lit(0))

    start = F.struct(F.array(F.lit(0)).alias("cuts"), F.lit(0).cast("long").alias("used"), F.lit(0).alias("n"))

    def place(state: Column, size: Column) -> Column:
        new = (state["used"] > 0) & (state["used"] + size > room)
        return F.struct(
            F.when(new, F.concat(state["cuts"], F.array(state["n"]))).otherwise(state["cuts"]).alias("cuts"),
            F.when(new, size).otherwise(state["used"] + size).alias("used"),
            (state["n"] + 1).alias("n"),
        )

    cuts = F.aggregate("sizes", start, place, lambda s: F.concat(s["cuts"], F.array(s["n"])))
    windows = talks.withColumn("cuts", cuts).select("*", F.posexplode(F.slice("cuts", 1, F.size("cuts") - 1)).alias("window", "first"))
    windows = windows.withColumn("stop", F.element_at("cuts", F.col("window") + 2))

    def remembered(state: Column, size: Column) -> Column:
        fits = ~state["full"] & (state["used"] + size <= history)
        return F.struct(
            (state["n"] + fits.cast("int")).alias("n"), (state["used"] + size).alias("used"), (~fits).alias("full")
        )

    # No turn takes fewer tokens than its marks, so history never reaches further back than this.
    reach = F.greatest(F.lit(0), F.least(F.lit(history // MARKS), F.col("first") - F.col("system")))
    behind = F.reverse(F.slice("sizes", F.col("first") - reach + 1, reach))
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("used"), F.lit(False).alias("full"))
    windows = windows.withColumn("repeated", F.aggregate(behind, nothing, remembered, lambda s: s["n"]))
    system = F.slice("turns", 1, F.when(F.col("first") > 0, F.col("system")).otherwise(F.lit(0)))
    shown = F.concat(system, F.slice("turns", F.col("first") - F.col("repeated") + 1, F.col("stop") - F.col("first") + F.col("repeated")))
    windows = windows.withColumn("n_context", F.size(system) + F.col("repeated")).withColumn("shown", shown)

    pieces = F.transform("shown", lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("target"),
    ))
    windows = windows.select("conv_id", "window", "n_context", pieces.alias("pieces"))
    origin = F.struct(F.lit(0).alias("at"), F.lit(0).alias("k"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"))

    def measure(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["head"])
        span = F.struct(begin.alias("start"), F.length(piece["text"]).alias("length"))
        counts = piece["target"] & (state["k"] >= F.col("n_context"))
        return F.struct(
            (begin + F.length(piece["text"]) + len(END)).alias("at"), (state["k"] + 1).alias("k"),
            F.when(counts, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    return windows.select(
        "conv_id", "window",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], F.lit(END))), "").alias("formatted"),
        "n_context", F.aggregate("pieces", origin, measure, lambda s: s["spans"]).alias("targets"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations read back from their windows, with a digest of all turns and of all targets.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed for each
    turn), ``loss_chars``, ``loss_sha256`` (all target texts, nothing between) and
    ``formatted_chars``.
    """
    marked = F.slice(F.split("formatted", r"<\|turn\|>"), 2, 1 << 30)
    fresh = F.slice(marked, F.col("n_context") + 1, 1 << 30)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, TEXT, 1)
        text = F.substr(piece, F.length(role) + len(TEXT) + 1, F.length(piece) - F.length(role) - len(TEXT) - len(END))
        return F.concat(unescape(role), F.lit("\n"), unescape(text), F.lit("\n"))

    loss = F.transform("targets", lambda s: unescape(F.substr("formatted", s["start"] + 1, s["length"])))
    parts = windows.select(
        "conv_id", F.size(fresh).alias("n"), F.length("formatted").alias("chars"),
        F.struct("window", F.array_join(F.transform(fresh, turn), "").alias("turns"), F.array_join(loss, "").alias("loss")).alias("part"),
    )
    talks = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts"))
    turns, loss = F.array_join("parts.turns", ""), F.array_join("parts.loss", "")
    return talks.select(
        "conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
