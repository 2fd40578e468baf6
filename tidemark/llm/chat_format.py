"""Chat conversations as training text that can be read back turn by turn.

The grammar, after the mark ``<s>`` that begins a conversation::

    user       [INST] text [/INST]
    assistant  text</s>
    any other  [ROLE] role [/ROLE]text</s>

A text can hold such marks itself. Each turn is therefore parsed again as soon as it
is written, and if another turn comes out than went in, the marks within it get a
backslash: ``</s>`` becomes ``<\\/s>``, and ``<\\/s>`` becomes ``<\\\\/s>``. A mark has no
bracket but its first, so none can arise where a text meets a mark. All steps are
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BEGIN, END = "<s>", "</s>"
_MARKS = r"/?s>|/?INST\]|/?ROLE\]"
# A mark without its bracket, behind any number of backslashes.
_MARK = rf"([<\[])(\\*)({_MARKS})"
_ESCAPED_MARK = rf"([<\[])\\(\\*)({_MARKS})"
_AFTER_TURN = r"(?<=</s>|\[/INST\])"


def escape(text: Column) -> Column:
    """One more backslash in every mark; :func:`unescape` takes it away."""
    return F.regexp_replace(text, _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED_MARK, "$1$2$3")


def render(role: Column, text: Column) -> Column:
    """One turn by the grammar, as it is."""
    return (F.when(role == "user", F.concat(F.lit("[INST] "), text, F.lit(" [/INST]")))
            .when(role == "assistant", F.concat(text, F.lit(END)))
            .otherwise(F.concat(F.lit("[ROLE] "), role, F.lit(" [/ROLE]"), text, F.lit(END))))


def parse(turns: Column) -> Column:
    """The turns in written text, as an array of ``role, text``."""

    def read(turn: Column) -> Column:
        inner = lambda begin, end: F.substring(turn, F.lit(begin + 1), F.length(turn) - (begin + end))
        named = F.startswith(turn, F.lit("[ROLE] "))
        name = F.substring_index(turn, " [/ROLE]", 1)
        return (F.when(F.startswith(turn, F.lit("[INST] ")), F.struct(F.lit("user").alias("role"), unescape(inner(7, 8)).alias("text")))
                .when(named, F.struct(unescape(F.substring(name, F.lit(8), F.length(name))).alias("role"),
                                      unescape(F.substring(turn, F.length(name) + 9, F.length(turn) - F.length(name) - 12)).alias("text")))
                .otherwise(F.struct(F.lit("assistant").alias("role"), unescape(inner(0, 4)).alias("text"))))

    return F.transform(F.filter(F.split(turns, _AFTER_TURN), lambda t: t != ""), read)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss``: one text for each conversation of ``turns(conv_id, turn, role, text)``.

    ``loss`` lists the ``start`` and ``end`` of every assistant text in ``formatted``,
    in code points. Turns come in the order of ``turn``, nulls first, and in a tie by
    role and text; repeated rows are turns of their own. A null role or text counts as
    empty. Turns with a null conv_id form one conversation.
    """
    order = ["turn", "role", "text"]
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in order[1:]))
    plain = render(F.col("role"), F.col("text"))
    same = parse(F.col("plain")) == F.array(F.struct("role", "text"))
    known = F.col("role").isin("user", "assistant")
    safe = render(F.when(known, F.col("role")).otherwise(escape(F.col("role"))), escape(F.col("text")))
    written = filled.withColumn("plain", plain).withColumn("written", F.when(same, F.col("plain")).otherwise(safe))
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    size = F.length("written").cast("long")
    end = F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) + len(BEGIN)
    placed = written.select("conv_id", F.row_number().over(in_order).alias("place"), "written",
                            F.when(F.col("role") == "assistant", F.struct((end - size).alias("start"), (end - len(END)).alias("end"))).alias("span"))
    listed = F.array_sort(F.collect_list(F.struct("place", "written", "span")))
    return placed.groupBy("conv_id").agg(listed.alias("turns")).select(
        "conv_id", F.concat(F.lit(BEGIN), F.array_join(F.col("turns.written"), "")).alias("formatted"), F.array_compact(F.col("turns.span")).alias("loss"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns``, parsed from the text, and ``learned``: the texts that its loss spans cut out, unescaped."""
    whole = F.col("formatted")
    return formatted.withColumn("turns", parse(F.substring(whole, F.lit(len(BEGIN) + 1), F.length(whole)))).withColumn(
        "learned", F.transform("loss", lambda s: unescape(F.substring(whole, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations give back: turns, texts to learn from, and their sizes and digests.

    ``turns_sha256`` covers each turn's role and text, a line break after either;
    ``loss_sha256`` the texts to learn from, with nothing between them.
    """
    read = read_conversations(format_conversations(turns))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), digest(learned).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
