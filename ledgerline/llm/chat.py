"""Format conversations as training windows under a token budget.

Turns are written in a fixed template, and prefix sums of their tokens cut each
conversation between turns.  Every window starts with the system turn and a few of
the turns before it as context.  Only assistant turns are learned from, and only in
the window where they are new: repeated ones are masked.

The template marks turns with control strings.  Where a text contains one itself, it
gets a backslash behind the first character, and one more if it had some already, so
texts can't open or close turns and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import with_running_totals

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings, without their first character, that common chat templates give a meaning.
_CONTROL = r"\|im_(?:start|sep|end)\||/?s>|/?INST\]|/?SYS>"
_PLAIN, _ESCAPED = rf"([<\[])(\\*)(?={_CONTROL})", rf"([<\[])\\(\\*)(?={_CONTROL})"
#: Tokens that the template adds to a turn.
MARKS = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def n_tokens(text: Column) -> Column:
    """Words and signs: a stand-in for a tokenizer that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def chat_windows(turns: DataFrame, budget: int = 4096, history: int = 2, chunk_turns: int = 1000) -> DataFrame:
    """Windows of at most ``budget`` tokens, turn by turn.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are
    ordered by turn, nulls first, then role and text; repeated rows are repeated
    turns.  Null roles and texts count as empty.

    Returns (conv_id, window, n_context, n_tokens, segments).  The text of a window is
    that of its segments (text, learned) in order; the loss covers the learned ones.
    The first ``n_context`` turns repeat earlier ones.  The system turn is the first
    turn if its role says so.  History is the last ``history`` turns before the window
    that fit a quarter of the budget.  Turns are never cut: a turn of more than half the
    budget gets a window without history, and if even that exceeds the budget, as with a
    very long system turn, ``n_tokens`` shows it.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conv"),
        F.coalesce(F.floor(F.col("turn") / chunk_turns), F.lit(-(1 << 62))).alias("chunk"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("tokens", (n_tokens(F.col("text")) + n_tokens(F.col("role")) + MARKS).cast("long"))
    placed = with_running_totals(rows, ["conv"], "chunk", ["turn", "role", "text"], {"tokens": "start"}, "position").drop("chunk")

    # New turns of a window begin in the same stretch of prefix sums.  A stretch and its last turn
    # fill half the budget; the rest is left for the system turn and the history.
    stretch = budget // 4
    placed = placed.withColumns(
        {
            "part": F.floor(F.col("start") / stretch) * 2 + (F.col("tokens") > stretch).cast("int"),
            "system": (F.col("position") == 0) & (F.col("role") == "system"),
        }
    )
    begins = placed.groupBy("conv", "part").agg(F.min("position").alias("begin"), F.min("start").alias("begin_start"), F.sum("tokens").alias("new"))
    wanted = begins.where("begin > 0").withColumn(
        "position",
        F.explode(F.array_distinct(F.concat(F.array(F.lit(0).cast("long")), F.sequence(F.greatest(F.col("begin") - history, F.lit(0)), F.col("begin") - 1)))),
    )
    turn = ["position", "role", "text", "tokens"]
    recent = (F.col("position") >= F.col("begin") - history) & (F.col("begin_start") - F.col("start") <= budget // 4)
    in_history = recent & (F.col("new") <= budget // 2)
    context = (
        placed.drop("part").join(wanted, ["conv", "position"]).where(F.col("system") | in_history)
        .select("conv", "part", *turn, F.lit(True).alias("repeated"))
    )
    everything = placed.select("conv", "part", *turn, F.lit(False).alias("repeated")).unionByName(context)

    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    no = F.lit(False)
    written = lambda t: F.array(
        segment(F.concat(F.lit(START), escape(t["role"]), F.lit(MIDDLE)), no),
        segment(escape(t["text"]), (t["role"] == "assistant") & ~t["repeated"]),
        segment(F.lit(END), no),
    )
    return everything.groupBy("conv", "part").agg(
        F.sum(F.col("repeated").cast("int")).alias("n_context"),
        F.sum("tokens").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("position", "role", "text", "repeated"))).alias("turns"),
    ).select(
        "conv.conv_id", F.col("part").alias("window"), "n_context", "n_tokens",
        F.flatten(F.transform("turns", written)).alias("segments"),
    )


def formatted(segments: Column) -> Column:
    """The text of a window."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def new_turns(segments: Column, n_context: Column) -> Column:
    """Read the turns that aren't repeated back from a window's text: array of (role, text)."""
    parts = F.split(formatted(segments), END.replace("|", r"\|"))
    # What follows the last end mark is empty.
    turns = F.slice(parts, n_context + 1, F.size(parts) - 1 - n_context)
    after = lambda part, mark: F.substring_index(part, mark, -1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(after(F.substring_index(t, MIDDLE, 1), START)).alias("role"), unescape(after(t, MIDDLE)).alias("text")
        ),
    )


def learned_text(segments: Column) -> Column:
    """All text under the loss mask of a window, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Check sums of each conversation, read back from its formatted windows."""
    windows = chat_windows(turns).select(
        "conv_id", "window", new_turns(F.col("segments"), F.col("n_context")).alias("turns"),
        learned_text(F.col("segments")).alias("learned"), F.length(formatted(F.col("segments"))).alias("chars"),
    ).select(
        "conv_id", "window", "learned", "chars", F.size("turns").alias("n"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
    )
    joined = lambda name: F.array_join(F.transform(F.array_sort("parts"), lambda p: p[name]), "")
    return windows.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sum(F.length("learned")).alias("loss_chars"),
        F.collect_list(F.struct("window", "turns", "learned")).alias("parts"),
    ).select(
        "conv_id", "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"), "loss_chars",
        F.sha2(joined("learned"), 256).alias("loss_sha256"), "formatted_chars",
    )
