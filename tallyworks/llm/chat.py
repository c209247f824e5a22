"""Chat formatting with relational operations only.

Each conversation becomes one text::

    <turn user>
    Hello
    </turn>
    <turn assistant>
    Hi
    <turn+>
    How can I help?
    </turn>

Adjacent turns of one role share a block, with ``<turn+>`` between them.  A control string
inside a text gets a backslash in front (as does one that has backslashes already), so no
text can end its turn.  ``>``, line feeds and backslashes in a role are written as ``\\g``, ``\\n`` and
``\\b``.  :func:`read_turns` gives back every turn as it was.

``loss_spans`` lists the stretches (start and length in characters) that a model learns
from: the texts of the assistant.  NULL texts and roles count as empty; turns with equal
numbers are ordered by role and text, and repeated rows are turns of their own.  An empty
table gives no conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"

CONTROL = r"(\\*)(</?turn)"
ESCAPED_CONTROL = r"\\(\\*)(</?turn)"
TURN_END = "\n</turn>\n"
SAME_ROLE = "\n<turn+>\n"
# How characters that would break an opening mark are written in roles; the backslash comes first.
ROLE_ESCAPES = {"\\": "\\b", ">": "\\g", "\n": "\\n"}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_CONTROL, "$1$2")


def _opening(role: Column) -> Column:
    for character, written in ROLE_ESCAPES.items():
        role = F.replace(role, F.lit(character), F.lit(written))
    return F.concat(F.lit("<turn "), role, F.lit(">\n"))


def _role(written: Column) -> Column:
    for character, escaped in reversed(ROLE_ESCAPES.items()):
        written = F.replace(written, F.lit(escaped), F.lit(character))
    return written


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """``conv_id, formatted, loss_spans`` from rows of ``conv_id, turn, role, text``."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def marked(t: Column, i: Column) -> Column:
        """What comes before a turn's text, and the text."""
        before = F.get(F.col("turns"), i - 1)["role"]
        lead = (
            F.when(i == 0, _opening(t["role"]))
            .when(before == t["role"], F.lit(SAME_ROLE))
            .otherwise(F.concat(F.lit(TURN_END), _opening(t["role"])))
        )
        return F.struct(lead.alias("lead"), escape(t["text"]).alias("text"), (t["role"] == learned_role).alias("learn"))

    pieces = F.col("pieces")

    def after(mask: Column, p: Column) -> Column:
        """The length so far and the learned stretches in it, with one more piece."""
        start, length = mask["length"] + F.char_length(p["lead"]), F.char_length(p["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(p["learn"], F.array_append(mask["spans"], span)).otherwise(mask["spans"])
        return F.struct((start + length).alias("length"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return gathered.withColumn("pieces", F.transform("turns", marked)).select(
        "conv_id",
        F.concat(F.array_join(F.transform(pieces, lambda p: F.concat(p["lead"], p["text"])), ""), F.lit(TURN_END)).alias("formatted"),
        F.aggregate(pieces, nothing, after, lambda mask: mask["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, in order."""
    blocks = F.filter(F.split(formatted, TURN_END), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        opening = F.substring_index(block, ">\n", 1)
        role = _role(F.substring(opening, len("<turn ") + 1, 1 << 30))
        texts = F.substring(block, F.char_length(opening) + 3, F.lit((1 << 31) - 1))
        return F.transform(
            F.split(texts, r"\n<turn\+>\n"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns_of))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
