"""Turn conversations into training examples, one for every assistant reply.

Each reply becomes an example of its own: all turns before it are context,
and only the reply itself is trained on.  A conversation that goes on after
its last reply, or has none, also gets a last example with nothing to train
on, so that the examples hold every turn.

A formatted turn is ``### Role: text</turn>`` and a line break.  Text that
looks like such a mark gets a backslash within it (``<\\/turn>``), and what
had one gets another, so no text can pose as a turn and every text can be
read back exactly.

Turns are ordered by number, role and text; repeated rows stay, and turns
without a number come first.  Null texts and roles count as empty, and rows
without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import bind, indexes

END = "</turn>\n"
ROLES = ("system", "user", "assistant")

# A mark in a text, with the backslashes it may hold already; each pair is (mark, escaped mark).
_HEADERS = "|".join([*[f" {r.capitalize()}: " for r in ROLES], r" \["])
_MARKS = (
    (rf"###(\\*)({_HEADERS})", rf"###\\(\\*)({_HEADERS})", "###", "$2"),
    (r"<(\\*)/turn>", r"<\\(\\*)/turn>", "<", "/turn>"),
)
_ROLE_END = (r"\](\\*): ", r"\]\\(\\*): ", "]", ": ")


def escape(text: Column, marks: tuple = _MARKS) -> Column:
    """``text`` without anything that could be taken for a mark."""
    for mark, _, head, tail in marks:
        text = F.regexp_replace(text, mark, rf"{head}\\$1{tail}")
    return text


def unescape(text: Column, marks: tuple = _MARKS) -> Column:
    """The text that ``escape`` was given."""
    for _, escaped, head, tail in reversed(marks):
        text = F.regexp_replace(text, escaped, rf"{head}$1{tail}")
    return text


def _header(role: Column) -> Column:
    """``### Role: ``, with roles other than the usual ones spelt out in brackets."""
    named = F.concat(F.lit("["), escape(role, (*_MARKS, _ROLE_END)), F.lit("]"))
    return F.concat(F.lit("### "), F.when(role.isin(*ROLES), F.initcap(role)).otherwise(named), F.lit(": "))


def format_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per example: (conversation, example, text, loss_start, loss_end, is_last).

    ``text`` from ``loss_start`` to ``loss_end`` (code points, end exclusive)
    is what to train on; both are null where there is nothing.  Examples are
    numbered from 0, and the last one of a conversation holds all its turns.
    """
    who, said = F.coalesce(F.col(f"`{role}`"), F.lit("")), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    each = turns.select(F.col(f"`{conversation}`").alias("id"), F.col(f"`{turn}`").alias("turn"), who.alias("role"), said.alias("said"))
    each = each.select("id", F.struct("turn", "role", "said", _header(F.col("role")).alias("header"), escape(F.col("said")).alias("body")).alias("t"))
    gathered = each.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    replies = F.filter(indexes(F.size("turns")), lambda i: F.get("turns", i)["role"] == "assistant")
    last = F.size("turns") - 1
    ends = bind(replies, lambda r: F.when(F.array_contains(r, last), r).otherwise(F.concat(r, F.array(last))))
    lines = F.transform("turns", lambda t: F.concat(t["header"], t["body"], F.lit(END)))
    spread = gathered.select("id", "turns", lines.alias("lines"), F.posexplode(ends).alias("example", "end"))

    target = F.get("turns", F.col("end"))
    before = F.array_join(F.slice("lines", F.lit(1), F.col("end")), "")
    example = spread.select(
        "id", "example", before.alias("before"), F.get("lines", F.col("end")).alias("line"),
        F.when(target["role"] == "assistant", F.length(target["header"])).alias("skip"), F.length(target["body"]).alias("size"),
        (F.col("end") == last).alias("is_last"),
    )
    start = F.length("before") + F.col("skip")
    return example.select(
        F.col("id").alias(conversation), "example", F.concat("before", "line").alias("text"),
        start.alias("loss_start"), (start + F.col("size")).alias("loss_end"), "is_last",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of struct<role, text>."""
    lines = F.split(text, END)
    header = rf"(?s)^### (?:({'|'.join(r.capitalize() for r in ROLES)})|\[(.*?)\]): (.*)$"

    def turn(line: Column) -> Column:
        usual = F.lower(F.regexp_extract(line, header, 1))
        other = unescape(F.regexp_extract(line, header, 2), (*_MARKS, _ROLE_END))
        return F.struct(F.when(usual != "", usual).otherwise(other).alias("role"), unescape(F.regexp_extract(line, header, 3)).alias("text"))

    return F.transform(F.slice(lines, 1, F.size(lines) - 1), turn)


def read_loss(text: Column, start: Column, end: Column) -> Column:
    """The text to train on, as it was said; empty where there is nothing."""
    return F.coalesce(unescape(F.substring(text, start + 1, end - start)), F.lit(""))
