"""Formatting chat records of different layouts as training text with a loss mask.

A record is a variant value.  The hashes of its nested field paths select a
declarative mapping that turns it into turns of role and text: the first one
whose fields are all there.  Further fields are ignored.  The template
then marks each turn with control strings, escapes whatever looks like a
control string inside roles and texts, and notes where assistant texts lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MESSAGES = "transform(variant_get(record, '$.{list}', 'array<struct<{role}:string,{text}:string>>'), m -> named_struct('role', {as_role}, 'text', m.{text}))"
SHORT_ROLES = "CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END"
FIELD = "variant_get(record, '$.{}', 'string')"


def _exchange(question: str, answer: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {question}), named_struct('role', 'assistant', 'text', {answer}))"


def _turn(text: str) -> str:
    return f"array(named_struct('role', {FIELD.format('role')}, 'text', {FIELD.format(text)}))"


#: The field paths that each known layout needs (``[]`` stands for the elements of a list), and the SQL
#: that maps a variant ``record`` to its turns.  The first layout that fits a record counts.
LAYOUTS = {
    ("messages[].role", "messages[].content"): MESSAGES.format(list="messages", role="role", text="content", as_role="m.role"),
    ("conversations[].from", "conversations[].value"): MESSAGES.format(list="conversations", role="`from`", text="value", as_role=SHORT_ROLES),
    ("instruction", "output"): _exchange(
        f"concat_ws('\\n\\n', {FIELD.format('instruction')}, nullif({FIELD.format('input')}, ''))", FIELD.format("output")
    ),
    ("prompt", "completion"): _exchange(FIELD.format("prompt"), FIELD.format("completion")),
    ("prompt", "response"): _exchange(FIELD.format("prompt"), FIELD.format("response")),
    ("role", "text"): _turn("text"),
    ("role", "content"): _turn("content"),
}
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings start with one of these; a backslash behind each keeps texts from forming any.
OPENERS = r"([<\[]\\*)"


def escape(text: Column) -> Column:
    """Adds a backslash behind every opener and the backslashes that follow it."""
    return F.regexp_replace(text, OPENERS, r"$1\\")


def unescape(text: Column) -> Column:
    """Takes back what ``escape`` added."""
    return F.regexp_replace(text, OPENERS + r"\\", "$1")


def _has(path: str) -> str:
    """SQL that tells whether a record has a field path; a field that is null counts."""
    whole, _, inner = path.partition("[].")
    if not inner:
        return f"variant_get(record, '$.{path}', 'variant') IS NOT NULL"
    return f"exists(try_variant_get(record, '$.{whole}', 'array<variant>'), m -> try_variant_get(m, '$.{inner}', 'variant') IS NOT NULL)"


def path_hashes(record: str = "record") -> Column:
    """The hashes of the field paths of a variant column that some layout needs."""
    paths = dict.fromkeys(path for needed in LAYOUTS for path in needed)
    found = [F.when(F.expr(_has(path).replace("(record,", f"(`{record}`,")), F.xxhash64(F.lit(path))) for path in paths]
    return F.array_compact(F.array(*found))


def canonical_turns(record: str = "record", paths: str = "paths") -> Column:
    """Turns (role, text) of a variant column by the first layout whose field paths are there; null without one."""
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for needed, mapping in reversed(LAYOUTS.items()):
        known = F.expr(mapping.replace("(record,", f"(`{record}`,"))
        fits = F.size(F.array_except(F.array(*[F.xxhash64(F.lit(path)) for path in needed]), F.col(paths))) == 0
        turns = F.when(fits, known).otherwise(turns)
    return turns


def format_chats(records: DataFrame, conversation: str = "conv_id", turn: str = "turn", record: str = "record") -> DataFrame:
    """One training text per conversation: conversation, formatted, loss_spans, unknown_records.

    ``records`` has a variant per row, for one turn or several; rows of a
    conversation are put in order of ``turn`` (null first), then by role and text.
    Repeated rows stay.  A null role or text is empty.  ``loss_spans`` are the
    starts (from 0) and lengths, in code points, of the assistant texts within
    ``formatted``.  Records of an unknown layout add no turn and are counted.
    """
    taken = records.select(
        F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").alias("turn"), F.col(f"`{record}`").alias("record")
    )
    turns = (
        taken.withColumn("paths", path_hashes())
        .withColumn("turns", canonical_turns())
        .select("conversation", "turn", F.col("turns").isNull().alias("unknown"), F.posexplode_outer("turns").alias("at", "said"))
        .select(
            "conversation",
            "turn",
            "at",
            "unknown",
            F.coalesce("said.role", F.lit("")).alias("role"),
            escape(F.coalesce("said.text", F.lit(""))).alias("text"),
        )
        .withColumn("head", F.when(F.col("at").isNull(), "").otherwise(F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))))
        .withColumn("said", F.when(F.col("at").isNull(), "").otherwise(F.concat("head", "text", F.lit(END))))
    )
    order = Window.partitionBy("conversation").orderBy("turn", "at", "role", "text")
    placed = turns.withColumn("n", F.row_number().over(order)).withColumn(
        "start", F.sum(F.length("said")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.length("said") + F.length("head")
    )
    span = F.when(F.col("role") == "assistant", F.struct("start", F.length("text").cast("long").alias("length")))
    grouped = placed.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("n", "said", span.alias("span")))).alias("parts"),
        F.count_if(F.col("unknown")).alias("unknown_records"),
    )
    return grouped.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.col("parts.said"), "").alias("formatted"),
        F.filter(F.col("parts.span"), lambda s: s.isNotNull()).alias("loss_spans"),
        "unknown_records",
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, unescaped."""
    marked = F.split(formatted, r"<\|turn\|>")
    return F.transform(
        F.slice(marked, 2, F.greatest(F.size(marked) - 1, F.lit(0))),
        lambda part: F.struct(
            unescape(F.substring_index(part, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(part, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s.start + 1, s.length))), "")
