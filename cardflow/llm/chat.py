"""Turn chat records of different layouts into one marked-up training text.

A record's layout is recognised by a fingerprint of its nested field paths. Each known layout has
a declarative mapping to canonical turns (role, text). The template writes every turn between
markers; control strings inside roles and texts get a backslash after their first character,
which reading back removes, so no text can end its own turn or open another.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
# The rest of strings that mark turns in this template or in others in common use: <|, <s>, </s>,
# <<SYS>>, <</SYS>>, [INST] and [/INST].
CONTROL = r"(\||/?s>|<SYS>>|</SYS>>|/?INST\])"
# The JSON reader refuses texts over 20 million characters otherwise.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}
TURNS = "array<struct<role string, text string>>"


def _turn(role: Column | str, text: Column) -> Column:
    return F.struct((F.lit(role) if isinstance(role, str) else F.coalesce(role, F.lit(""))).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))


class Layout(NamedTuple):
    """What a layout's nested field paths look like, how to read it, and the turns it holds."""

    paths: str
    schema: str
    turns: Callable[[Column], Column]


LAYOUTS = {
    "messages": Layout(
        "OBJECT<messages: ARRAY<OBJECT<content, role>>>", "messages array<struct<role string, content string>>",
        lambda r: F.transform(r.messages, lambda m: _turn(m.role, m.content))),
    "speakers": Layout(
        "OBJECT<conversations: ARRAY<OBJECT<from, value>>>", "conversations array<struct<`from` string, value string>>",
        lambda r: F.transform(r.conversations, lambda m: _turn(
            F.when(m["from"] == "human", "user").when(m["from"] == "gpt", "assistant").otherwise(m["from"]), m.value))),
    "prompt": Layout(
        "OBJECT<completion, prompt>", "prompt string, completion string",
        lambda r: F.array(_turn("user", r.prompt), _turn("assistant", r.completion))),
    "instruction": Layout(
        "OBJECT<input, instruction, output>", "instruction string, input string, output string",
        lambda r: F.array(_turn("user", F.concat_ws("\n\n", r.instruction, F.nullif(r.input, F.lit("")))), _turn("assistant", r.output))),
}


def field_paths(record: Column) -> Column:
    """The nested field names of a JSON record in name order, whatever their scalar types.

    Texts are emptied first: they don't matter here, and the parser refuses very long ones.
    """
    bare = F.regexp_replace(record, r'([:\[,]\s*+)"(?:[^"\\]++|\\.)*+"(?!\s*:)', '$1""')
    return F.regexp_replace(F.schema_of_variant(F.try_parse_json(bare)), r": (?!OBJECT|ARRAY)[A-Z]+(\(\d+,\d+\))?", "")


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``layout`` and ``turns`` (array of role, text) to rows with a JSON text column.

    The mapping is chosen by the fingerprint of the record's field paths. Unknown layouts and
    unreadable or null records get a null layout and null turns; null roles and texts are empty.
    """
    marked = records.withColumn("_fingerprint", F.xxhash64(field_paths(F.col(record))))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for name, known in LAYOUTS.items():
        chosen = F.col("_fingerprint") == F.xxhash64(F.lit(known.paths))
        layout = F.when(chosen, F.lit(name)).otherwise(layout)
        turns = F.when(chosen, known.turns(F.from_json(record, known.schema, ANY_LENGTH))).otherwise(turns)
    return marked.withColumns({"layout": layout, "turns": turns}).drop("_fingerprint")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def format_turns(records: DataFrame) -> DataFrame:
    """Add ``formatted``, the marked-up text of ``turns``, and ``loss``, the spans to learn.

    Spans are (start, end) in code points of ``formatted`` and cover the assistant texts. Rows
    without turns give an empty text and no spans; null turns give nulls.
    """
    escaped = records.withColumn("_escaped", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), escape(t.role), F.lit(MIDDLE)).alias("head"), escape(t.text).alias("text"),
        (t.role == "assistant").alias("learn"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, end int>>").alias("spans"))

    def walk(done: Column, turn: Column) -> Column:
        begin = done.at + F.length(turn["head"])
        end = begin + F.length(turn["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(CLOSE)).alias("at"), F.when(turn["learn"], F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    return escaped.withColumns({
        "formatted": F.array_join(F.transform("_escaped", lambda t: F.concat(t["head"], t["text"], F.lit(CLOSE))), ""),
        "loss": F.aggregate("_escaped", start, walk, lambda done: done.spans)}).drop("_escaped")


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds."""
    parts = F.filter(F.split(formatted, F.lit(CLOSE.replace("|", r"\|"))), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(part, MIDDLE, 1).substr(F.lit(len(OPEN) + 1), F.length(part))).alias("role"),
        unescape(F.substring_index(part, MIDDLE, -1)).alias("text")))


def learned_text(formatted: str, loss: str) -> Column:
    """All text under the loss spans, unescaped, with nothing in between."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(F.col(formatted), s.start + 1, s.end - s.start))), "")


def conversation_records(turns: DataFrame) -> DataFrame:
    """One JSON record per conversation from rows by turn (conv_id, turn, role, text).

    Turns are in order of turn, then role and text; rows without a turn number come first and
    repeated rows are repeated turns. A conversation is one value, so it must fit in memory.
    """
    message = F.struct("turn", "role", F.col("text").alias("content"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
            .select("conv_id", F.to_json(F.struct(F.transform("messages", lambda m: F.struct(m.role.alias("role"), m.content.alias("content")))
                                                  .alias("messages")), {"ignoreNullFields": "false"}).alias("record")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what reading the formatted texts gives back."""
    formatted = format_turns(canonical_turns(conversation_records(turns)))
    back = formatted.withColumns({"read": read_turns(F.col("formatted")), "learned": learned_text("formatted", "loss")})
    whole = F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
