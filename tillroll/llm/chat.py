"""Chat formatting from an event log.

Chats arrive as events: streamed pieces of a message (``delta``), corrections
that replace it (``edit``) and fresh starts after which new pieces follow
(``regenerate``). Messages are folded first, each by itself, so text that was
thrown away never travels further; then each conversation becomes one training
example. All of it is plain DataFrame work.

Turns are marked by control strings. A control string inside a text or role,
of this template or a common other one, gets an invisible character after its
first, which reading back takes out again: ``unescape(escape(x)) == x`` for
every text, also for one that was escaped before.

Null texts and roles count as empty. Events that arrive again count once.
Different events of one message with the same sequence number are taken in the
order delta, edit, regenerate, then by text; the last correction or fresh start
replaces all before it. A null conversation id is a
conversation of its own. One conversation has to fit a row; that is what a
training example is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What may follow the opening sign of a control string: sentence marks, instruction marks, named tokens.
_REST = r"(?=/?s>|/?INST\]|\|[A-Za-z0-9_]+\|>)"
_MARK = "⁠"  # word joiner: no width, no break


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]{_MARK}*){_REST}", f"$1{_MARK}")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]{_MARK}*){_MARK}{_REST}", "$1")


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) of an event log.

    ``events``: conv_id, turn (the message's place), seq, kind, role, text.
    """
    event = F.struct("seq", "kind", "text")
    messages = events.groupBy("conv_id", "turn").agg(
        F.max(F.when(F.col("kind").isin("edit", "regenerate"), event)).alias("since"),
        F.min(F.struct("seq", "role")).alias("first"), F.sort_array(F.collect_set(event)).alias("pieces"))
    lasting = F.filter("pieces", lambda piece: F.col("since").isNull() | (piece >= F.col("since")))
    text = F.array_join(F.transform(lasting, lambda piece: F.coalesce(piece["text"], F.lit(""))), "")
    return messages.select("conv_id", "turn", F.coalesce("first.role", F.lit("")).alias("role"), text.alias("text"))


def format_chats(events: DataFrame) -> DataFrame:
    """One training example per conversation.

    Returns conv_id, ``formatted`` and ``loss_spans``: start and length, in
    code points of ``formatted``, of every assistant text. Those are what a
    model should learn to write.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turns = fold_messages(events).select("conv_id", "turn", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    turns = turns.withColumn("shown", F.concat("head", "body", F.lit(END)))
    upto = Window.partitionBy("conv_id").orderBy("turn")
    turns = turns.withColumn("start", F.sum(F.length("shown")).over(upto) - F.length("shown"))
    learned = F.when(F.col("role") == "assistant", F.struct(
        (F.col("start") + F.length("head")).cast("int").alias("start"), F.length("body").alias("length")))
    return turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "shown"))).alias("turns"),
        F.sort_array(F.collect_list(learned)).alias("loss_spans"),
    ).select("conv_id", F.array_join("turns.shown", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    marked = F.split(formatted, r"<\|end\|>")
    turns = F.slice(marked, F.lit(1), F.size(marked) - 1)

    def turn(shown: Column) -> Column:
        parts = F.split(shown, r"<\|text\|>")
        return F.struct(unescape(F.substring(parts[0], len(TURN) + 1, 2**31 - 1)).alias("role"),
                        unescape(parts[1]).alias("text"))

    return F.transform(turns, turn)


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what reading the output back gives."""
    read = formatted.withColumn("turns", read_turns(F.col("formatted")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform("loss_spans", lambda span: unescape(
        F.substring(F.col("formatted"), span["start"] + 1, span["length"])))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.array_join(learned, "").alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"),
    ).select("conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"),
             F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
