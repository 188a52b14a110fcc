"""Chat transcripts as training examples, one for each assistant reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the reply is trained on. A conversation that doesn't end in
a reply gives one last example with nothing to train on, so no turn is lost.

Control strings that a text happens to contain are escaped, so they can
neither open nor close a turn, and :func:`unescape` restores the text exactly.

Everything is built from Spark SQL functions. Turns are ordered by number, then
role and text; repeated rows are repeated turns; null roles and texts are empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Behind a bracket, what makes it a control string of this or other common chat formats.
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put one more backslash into everything that could be read as a control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: conv_id, n_turns, formatted, loss_start, loss_end.

    ``n_turns`` counts the turns in the example. The reply to train on is the
    code points from ``loss_start`` up to ``loss_end`` of ``formatted``.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct(F.col("turn").alias("turn"), role.alias("role"), text.alias("text")))).alias("turns"))
    written = turns.select(
        "conv_id", F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"),
        F.transform("turns", lambda t: F.concat(
            F.lit(OPEN), escape(t["role"]), F.lit(MIDDLE), escape(t["text"]), F.lit(CLOSE))).alias("written"))
    ends = F.filter(F.sequence(F.lit(1), F.size("written")),
                    lambda n: F.get("replies", n - 1) | (n == F.size("written")))
    formatted = written.select("conv_id", "replies", "written", F.explode(ends).alias("n_turns")).select(
        "conv_id", "n_turns", F.get("replies", F.col("n_turns") - 1).alias("is_reply"),
        F.length(F.get("written", F.col("n_turns") - 1)).alias("last_chars"),
        F.array_join(F.slice("written", 1, F.col("n_turns")), "").alias("formatted"))
    chars = F.length("formatted")
    head = len(f"{OPEN}assistant{MIDDLE}")
    return formatted.select(
        "conv_id", F.col("n_turns").cast("long").alias("n_turns"), "formatted",
        F.when(F.col("is_reply"), chars - F.col("last_chars") + head).otherwise(chars).alias("loss_start"),
        F.when(F.col("is_reply"), chars - len(CLOSE)).otherwise(chars).alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs that a formatted example was written from."""
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(part, MIDDLE, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(part, MIDDLE, -1), CLOSE, 1)).alias("text")))


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of all text trained on.

    Both are read back from the formatted examples, so they show that the
    format loses nothing and trains on each reply once.
    """
    trained = unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "n_turns").alias("longest"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("n_turns", trained.alias("text")))).alias("trained"))
    read = whole.select("conv_id", "formatted_chars", read_turns(F.col("longest")).alias("turns"),
                        F.array_join(F.transform("trained", lambda t: t["text"]), "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
