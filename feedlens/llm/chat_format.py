"""Bring chat data of different layouts into one form and render it for training.

A layout is recognised by a fingerprint: the hash of its nested field paths.  Each known
fingerprint selects a declarative mapping, a few SQL expressions that give one row for each
turn.  Turns are then rendered with a template that marks them; control strings inside a
text are escaped so that they can be restored exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Marks around each turn: before the role, between role and text, after the text.
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: What follows "<" or "[" in the control strings of common chat templates.
_TAIL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


@dataclass(frozen=True)
class Layout:
    """Field paths of a layout and how to read its turns.

    ``turns`` is an SQL expression for an array of (role, text).  Layouts with one row for
    each turn name their columns in ``row`` instead: turn, role, text.
    """

    paths: tuple[str, ...]
    turns: str = ""
    row: tuple[str, str, str] | None = None


def _pair(user: str, answer: str) -> str:
    return f"array(struct('user' as role, {user} as text), struct('assistant' as role, {answer} as text))"


_ROLES = "case x.`from` when 'human' then 'user' when 'gpt' then 'assistant' else x.`from` end"
_WITH_INPUT = "if(coalesce(input, '') = '', instruction, concat(instruction, '\\n\\n', input))"

LAYOUTS = (
    Layout(("role", "text", "turn"), row=("turn", "role", "text")),
    Layout(("content", "role", "turn"), row=("turn", "role", "content")),
    Layout(("messages[].content", "messages[].role"),
           "transform(messages, x -> struct(x.role as role, x.content as text))"),
    Layout(("conversations[].from", "conversations[].value"),
           f"transform(conversations, x -> struct({_ROLES} as role, x.value as text))"),
    Layout(("prompt", "response"), _pair("prompt", "response")),
    Layout(("completion", "prompt"), _pair("prompt", "completion")),
    Layout(("instruction", "output"), _pair("instruction", "output")),
    Layout(("input", "instruction", "output"), _pair(_WITH_INPUT, "output")),
)


def field_paths(kind: T.DataType, at: str = "") -> list[str]:
    """Paths of all leaf fields; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.StructType):
        return [path for f in kind.fields for path in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return [at]


def fingerprint(paths) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def recognised(schema: T.StructType, key: str) -> list[Layout]:
    """The layouts that rows of a schema can have, the one with the most fields first.

    Fields that no layout knows, and the key, don't count.  If the rest has a known fingerprint, that layout
    is the only one.  Otherwise all count whose fields are there, but for those that are part of another.
    """
    known = {fingerprint(layout.paths): layout for layout in LAYOUTS}
    names = {path for layout in LAYOUTS for path in layout.paths}
    there = {path for path in field_paths(schema) if path in names and path != key}
    if (found := known.get(fingerprint(there))) is not None:
        return [found]
    whole = [layout for layout in LAYOUTS if there.issuperset(layout.paths)]
    if not whole:
        raise ValueError(f"no chat layout has the fields {sorted(field_paths(schema))}")
    widest = [layout for layout in whole if not any(set(layout.paths) < set(other.paths) for other in whole)]
    return sorted(widest, key=lambda layout: -len(layout.paths))


def _turn_list(layout: Layout):
    """Turns of a row as an array of (turn, role, text)."""
    if layout.row:
        turn, role, text = (F.col(c) for c in layout.row)
        return F.array(F.struct(turn.cast("long").alias("turn"), role.alias("role"), text.alias("text")))
    return F.transform(F.expr(layout.turns), lambda x, i: F.struct(
        i.cast("long").alias("turn"), x["role"].alias("role"), x["text"].alias("text")))


def canonical_turns(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each turn of any known layout: conv_id, turn, role, text.

    In a table with the fields of several layouts, each row is read by the layout of which it fills the most
    fields.  Null roles and texts become empty.
    """
    layouts = recognised(chats.schema, key)
    turns = _turn_list(layouts[0])
    if len(layouts) > 1:
        filled = [sum((F.col(path.split("[")[0]).isNotNull().cast("int") for path in layout.paths), F.lit(0))
                  for layout in layouts]
        most = F.greatest(*filled)
        turns = F.coalesce(*[F.when(n == most, _turn_list(layout)) for n, layout in zip(filled, layouts)])
    elif layouts[0].row:
        turn, role, text = (F.col(c) for c in layouts[0].row)
        return chats.select(F.col(key).alias("conv_id"), turn.alias("turn"), role.alias("role"),
                            text.alias("text")).fillna("", ["role", "text"])
    return chats.select(F.col(key).alias("conv_id"), F.explode(turns).alias("x")).select(
        "conv_id", "x.turn", "x.role", "x.text").fillna("", ["role", "text"])


def escaped(text):
    """``text`` with a backslash inside every control string; adds one to those there."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1\\$2")


def unescaped(text):
    """Inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAIL, "$1$2")


def format_chats(chats: DataFrame, key: str = "conv_id") -> DataFrame:
    """Render each conversation: conv_id, formatted, loss_spans.

    ``loss_spans`` holds (start, length), from 1 and in code points, of each assistant text in
    ``formatted``: the part that a model learns to write.  Turns are ordered by turn, null first,
    then by role and text; repeated rows are repeated turns.  Rows with a null key form one
    conversation.  An empty table gives an empty result.
    """
    before = F.concat(F.lit(START), escaped("role"), F.lit(MIDDLE))
    turns = canonical_turns(chats, key).select(
        "conv_id", "turn", "role", "text", before.alias("before"), escaped("text").alias("body"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    length = F.length("before") + F.length("body") + len(END)
    placed = turns.select(
        "conv_id", "role", F.concat("before", "body", F.lit(END)).alias("piece"), F.length("body").alias("length"),
        F.row_number().over(ordered).alias("place"),
        (F.sum(length).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
         - F.length("body") - len(END) + 1).alias("start"))
    gathered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", "piece", "role", F.struct(F.col("start").cast("int").alias("start"), "length").alias("span")))).alias("t"))
    return gathered.select(
        "conv_id", F.array_join("t.piece", "").alias("formatted"),
        F.transform(F.filter("t", lambda x: x["role"] == "assistant"), lambda x: x["span"]).alias("loss_spans"))


def read_back(formatted):
    """Turns (role, text) of a rendered conversation, unescaped."""
    pieces = F.split(formatted, END.replace("|", r"\|"), -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.struct(
        unescaped(F.substring_index(F.substr(piece, F.lit(len(START) + 1)), MIDDLE, 1)).alias("role"),
        unescaped(F.substr(piece, F.instr(piece, MIDDLE) + len(MIDDLE))).alias("text")))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of rendered conversations, computed from the rendered text alone.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn),
    loss_chars and loss_sha256 (all text under the loss spans), formatted_chars.
    """
    spans = F.transform("loss_spans", lambda s: unescaped(F.substr("formatted", s["start"], s["length"])))
    read = formatted.select("conv_id", "formatted", read_back("formatted").alias("turns"),
                            F.array_join(spans, "").alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
