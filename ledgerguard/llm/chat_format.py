"""Turn conversations into training examples, one for each assistant turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Where a control string could begin: this template's marks and those of other common chat templates.
_CONTROL = r"(<(?=[|~]|/?s>)|\[(?=~|/?INST\]))"
_GUARD = "~"


def escape(text: Column) -> Column:
    """Break every control string in ``text``, so that only the template can write one.

    A tilde goes behind the first character of each; one that stands there
    already gets another, so ``unescape`` restores every text.
    """
    return F.regexp_replace(text, _CONTROL, "$1" + _GUARD)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])" + _GUARD, "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """Expand conversations (``conv_id``, ``turn``, ``role``, ``text``) into examples.

    Every assistant turn becomes one example: ``context`` has all turns before
    it, ``target`` its own text, the only part that is trained on; the loss mask
    of ``context || target || '<|end|>'`` covers ``target``.  Turns after the
    last reply, or a conversation without one, make a final example with an
    empty target and ``trainable`` false, so that no turn is lost.

    Returns ``conv_id``, ``example`` (from 0), ``context``, ``target``,
    ``trainable``.  Turns go by ``turn`` (NULL first), then role and text;
    repeated rows count as turns of their own.  A NULL role or text is empty, a
    NULL ``conv_id`` is one conversation, further columns are ignored.
    """
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = chats.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t.role), F.lit(TEXT))).alias("heads"),
        F.transform("turns", lambda t: escape(t.text)).alias("texts"),
        F.filter(
            F.transform("turns", lambda t, i: F.when(t.role == "assistant", i)), lambda i: i.isNotNull()
        ).alias("replies"),
        F.size("turns").alias("n"),
    )
    rest = (F.size("replies") == 0) | (F.element_at("replies", -1) < F.col("n") - 1)
    ends = F.when(rest, F.concat("replies", F.array("n"))).otherwise(F.col("replies"))
    whole = F.zip_with("heads", "texts", lambda head, text: F.concat(head, text, F.lit(END)))
    examples = written.select(
        "conv_id", whole.alias("whole"), "heads", "texts", "n", F.posexplode(ends).alias("example", "at")
    )
    before = F.array_join(F.slice("whole", 1, F.col("at")), "")
    return examples.select(
        "conv_id",
        "example",
        F.concat(before, F.coalesce(F.try_element_at("heads", F.col("at") + 1), F.lit(""))).alias("context"),
        F.coalesce(F.try_element_at("texts", F.col("at") + 1), F.lit("")).alias("target"),
        (F.col("at") < F.col("n")).alias("trainable"),
    )


def read_chats(examples: DataFrame) -> DataFrame:
    """Read the conversations back from the text of their examples.

    Returns per ``conv_id``: ``turns`` (array of role and text, from the last
    example, which holds every turn), ``replies`` (the trained texts in order)
    and ``formatted_chars``, the length of all its examples.
    """
    full = F.concat("context", "target", F.when(F.col("trainable"), END).otherwise(""))
    chats = examples.select("conv_id", "example", "target", "trainable", full.alias("full")).groupBy("conv_id").agg(
        F.max_by("full", "example").alias("full"),
        F.sum(F.length("full")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.when(F.col("trainable"), F.struct("example", "target")))).alias("replies"),
    )
    pieces = F.slice(F.split("full", r"<\|turn\|>"), 2, F.greatest(F.size(F.split("full", r"<\|turn\|>")) - 1, F.lit(0)))

    def parse(piece: Column) -> Column:
        parts = F.split(piece, r"<\|text\|>|<\|end\|>")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return chats.select(
        "conv_id",
        F.transform(pieces, parse).alias("turns"),
        F.transform("replies", lambda r: unescape(r.target)).alias("replies"),
        "formatted_chars",
    )


def digest_chats(turns: DataFrame) -> DataFrame:
    """Format conversations and check what a trainer would read: turns and trained text per conversation."""
    chats = read_chats(format_chats(turns))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    trained = F.array_join("replies", "")
    return chats.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
