"""Chat data of many layouts as one training format.

Instruction, prompt and message tables name and nest the same things differently.
The nested field paths of a table's schema that can hold turns are hashed, and the
hash selects a declarative mapping, written in SQL, to canonical turns of role and text.

The template marks turns with control strings. Control strings inside texts are
broken up reversibly, so a formatted conversation always reads back exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Where a control string of this or another common template begins.
CONTROL = r"<(?=\||/?s>|</?SYS>>|</SYS>>)|\[(?=/?INST\])"
TURNS = "array<struct<role string, text string>>"


def field_paths(schema: T.DataType, path: str = "") -> list[str]:
    """All paths to plain fields, such as `messages[].role`, in lower case and sorted."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{path}[]")
    if isinstance(schema, T.StructType):
        prefix = f"{path}." if path else ""
        return sorted(p for f in schema.fields for p in field_paths(f.dataType, f"{prefix}{f.name.lower()}"))
    return [path]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _pair(user: str, assistant: str) -> str:
    return f"array(struct('user' AS role, {user} AS text), struct('assistant' AS role, {assistant} AS text))"


_NAMED = "CASE lower(m.from) WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END"
_ASKED = "concat_ws('\\n\\n', instruction, nullif(input, ''))"
#: Field paths of a layout, and the SQL that gives its turns.
LAYOUTS = {
    ("messages[].content", "messages[].role"): "transform(messages, m -> struct(m.role, m.content AS text))",
    ("conversations[].from", "conversations[].value"): f"transform(conversations, m -> struct({_NAMED} AS role, m.value AS text))",
    ("input", "instruction", "output"): _pair(_ASKED, "output"),
    ("instruction", "output"): _pair("instruction", "output"),
    ("input", "output"): _pair("input", "output"),
    ("completion", "prompt"): _pair("prompt", "completion"),
    ("prompt", "response"): _pair("prompt", "response"),
    ("answer", "question"): _pair("question", "answer"),
}
#: Fields that any of these may have besides, and the turns they put first.
BEFORE = {
    "system": "filter(array(struct('system' AS role, system AS text)), s -> s.text != '')",
    "history[][]": "coalesce(flatten(transform(history, h -> " + _pair("get(h, 0)", "get(h, 1)") + ")), array())",
}
#: A table with a row for each turn; its rows are gathered first.
TURN_TABLE = {("role", "text", "turn"): "transform(array_sort(collect_list(struct(turn, role, text))), m -> struct(m.role, m.text))"}


def _mappings() -> dict[str, str]:
    found = {fingerprint(list(paths)): mapping for paths, mapping in TURN_TABLE.items()}
    for paths, mapping in LAYOUTS.items():
        for extra in ([], ["system"], ["history[][]"], ["system", "history[][]"]):
            parts = [f"CAST({part} AS {TURNS})" for part in (*(BEFORE[e] for e in extra), mapping)]
            found[fingerprint([*paths, *extra])] = f"concat({', '.join(parts)})"
    return found


MAPPINGS = _mappings()
#: All field paths that hold turns in some layout; others are taken for metadata.
TURN_FIELDS = {path for paths in (*LAYOUTS, *TURN_TABLE) for path in paths} | set(BEFORE)


def canonical_turns(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Conversations as rows (conv_id, turns); turns are structs of role and text.

    The table's field paths that can hold turns are hashed, and the hash selects the
    mapping. So a system prompt or a history is never lost: if the fields form no known
    layout, ValueError names them; drop those that hold no turns. All other columns are
    ignored. In a table with a row per turn, rows of one id, null included, are one
    conversation in order of turn, then role and text; repeated rows repeat. A null
    list of messages has no turns.
    """
    held = [path for path in field_paths(chats.schema) if path in TURN_FIELDS and path != id_column.lower()]
    mapping = MAPPINGS.get(fingerprint(held))
    if mapping is None:
        raise ValueError(f"no mapping for the fields {held} of {chats.columns}")
    turns = F.coalesce(F.expr(mapping).cast(TURNS), F.array().cast(TURNS)).alias("turns")
    if "collect_list" in mapping:
        return chats.groupBy(F.col(id_column).alias("conv_id")).agg(turns)
    return chats.select(F.col(id_column).alias("conv_id"), turns)


def escape(text: Column) -> Column:
    """Break up control strings; null becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"({CONTROL})", r"$1\\-")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(?:(\\)|-)", "$1")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Add `formatted` and `loss_spans` to rows (conv_id, turns).

    loss_spans are the (start, n_chars) of the assistant's texts in `formatted`, in code
    points from 0: the text that a model is trained to write.
    """
    head = F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)))
    parts = conversations.withColumn("heads", head).withColumn("texts", F.transform("turns", lambda t: escape(t["text"])))
    pieces = F.zip_with("heads", "texts", lambda a, b: F.concat(a, b, F.lit(END)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start int, n_chars int>>").alias("spans"))

    def step(state: Column, i: Column) -> Column:
        begin = state["at"] + F.length(F.get("heads", i))
        size = F.length(F.get("texts", i))
        span = F.array(F.struct(begin.alias("start"), size.alias("n_chars")))
        spans = F.when(F.get("turns", i)["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((begin + size + len(END)).alias("at"), spans.alias("spans"))

    order = F.filter(F.sequence(F.lit(0), F.size("turns")), lambda i: i < F.size("turns"))
    spans = F.aggregate(order, start, step, lambda state: state["spans"])
    return parts.select("conv_id", "turns", F.array_join(pieces, "").alias("formatted"), spans.alias("loss_spans"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Turns and trained text read back from `formatted` and `loss_spans` alone."""
    pieces = F.filter(F.split("formatted", r"<\|end\|>"), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        sides = F.split(F.substring(piece, len(TURN) + 1, 2**31 - 1), r"<\|text\|>")
        return F.struct(unescape(F.get(sides, F.lit(0))).alias("role"), unescape(F.get(sides, F.lit(1))).alias("text"))

    trained = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["n_chars"])))
    return formatted.select("conv_id", "formatted", F.transform(pieces, turn).alias("turns"), F.array_join(trained, "").alias("trained"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Format conversations, read them back, and condense what was read to counts and digests."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(format_chats(canonical_turns(chats))).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
