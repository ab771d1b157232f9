"""Format conversations as training text that reads back to exactly the turns it was made from.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break. A text that holds such
marks itself would read back as something else. So each turn is rendered, parsed again and compared with its source; one
that does not come back the same is rendered with its content escaped, until it does. The parser always removes the escape.

An escaped mark has a backslash between ``<`` and ``|``; where backslashes stand there already, it has one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break inside a role.
BREAK = "<|br|>"


def escape(content: Column) -> Column:
    return F.regexp_replace(content, r"<(\\*)\|", r"<$1\\|")


def unescape(content: Column) -> Column:
    return F.regexp_replace(content, r"<(\\*)\\\|", "<$1|")


def parse(text: Column) -> Column:
    """The turns ``(role, text)`` that a formatted text holds; null where it breaks the grammar."""

    def turn(piece: Column) -> Column:
        parts = F.split(piece, f"\\Q{END}\\E", -1)
        body = parts[0]
        line = F.locate("\n", body)
        whole = (F.size(parts) == 2) & (F.try_element_at(parts, F.lit(2)) == "\n") & (line > 0)
        role = unescape(F.replace(F.substring(body, F.lit(1), line - 1), F.lit(BREAK), F.lit("\n")))
        return F.when(whole, F.struct(role.alias("role"), unescape(F.substring(body, line + 1, F.char_length(body))).alias("text")))

    pieces = F.split(text, f"\\Q{START}\\E", -1)
    return F.when(pieces[0] == "", F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn))


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``, whose texts joined are the formatted conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each segment says whether a model
    learns from it (``learn``): the texts of ``learn_role`` alone, without the marks around them. Turns are ordered by
    ``turn``, null first, and rows of an equal one by role and text; repeated rows are repeated turns. A null role or text is
    empty. Rows with a null ``conv_id`` form one conversation. A formatted conversation must fit into one row, as training needs it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = F.struct(_header(F.col("role")).alias("header"), F.col("text").alias("content"))
    escaped = F.struct(_header(F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK))).alias("header"), escape(F.col("text")).alias("content"))

    def comes_back(rendering: Column) -> Column:
        parsed = parse(F.concat(rendering["header"], rendering["content"], F.lit(END + "\n")))
        return parsed.eqNullSafe(F.array(F.struct("role", "text")))

    # Only marks, their escapes and line breaks in roles can fail to come back; other turns need no second look.
    suspect = F.col("text").rlike(r"<\\*\|") | F.col("role").rlike(r"<\\*\||\n")
    rendered = F.when(~suspect | comes_back(plain), plain).when(comes_back(escaped), escaped).otherwise(F.raise_error(F.lit("a turn cannot be written so that it reads back")))
    pieces = source.select("conv_id", "turn", (F.col("role") == learn_role).alias("learn"), rendered.alias("rendered"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "rendered", "learn")))

    def segments(t: Column) -> Column:
        segment = lambda content, learn: F.struct(content.alias("text"), learn.alias("learn"))
        return F.array(segment(t["rendered"]["header"], F.lit(False)), segment(t["rendered"]["content"], t["learn"]), segment(F.lit(END + "\n"), F.lit(False)))

    return pieces.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: ``formatted`` text, its parsed ``turns``, and ``learned``, all text a model learns from, unescaped."""
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"])), "")
    joined = formatted.select("conv_id", text.alias("formatted"), learned.alias("learned"))
    return joined.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), "learned")
