"""Chat records of any known layout as training text with a loss mask.

Corpora keep conversations in different shapes: a list of messages, an
instruction with its answer, a prompt with its completion. The nested fields
that a record fills are its layout's fingerprint, and their hash selects the
mapping that turns the record into turns of a role and a text. Mappings are
data: a new layout needs a new entry in `LAYOUTS`, no code.

Turns are then written in one template. Strings in roles or texts that the
template, or a common model, would take for control marks get a backslash after
their first character, one more if they have some, so that reading the text back
gives exactly the turns that went in.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control marks, without their first characters. Those occur nowhere else in a
# mark, so that marks never overlap.
CONTROL = {"<": ("|", "s>", "/s>"), "[": ("INST]", "/INST]")}

LEARNT_ROLES = ("assistant",)


@dataclass(frozen=True)
class Field:
    """A turn of a fixed role. Its text is that of the fields that a record has,
    with an empty line between them."""

    role: str
    texts: tuple[str, ...]


@dataclass(frozen=True)
class Layout:
    """Turns in an array of structs (`turns`, with the names of role and text), or
    in single fields. `optional` fields may be missing."""

    name: str
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    fields: tuple[Field, ...] = ()
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        nested = [f"{self.turns}[].{name}" for name in (self.role, self.text)] if self.turns else []
        return nested + [text for each in self.fields for text in each.texts]

    def fingerprints(self) -> list[str]:
        """One for each choice of optional fields."""
        always = [path for path in self.paths() if path not in self.optional]
        return [
            fingerprint([*always, *some])
            for count in range(len(self.optional) + 1)
            for some in combinations(self.optional, count)
            if always or some
        ]


LAYOUTS = (
    Layout("messages", turns="messages", fields=(Field("system", ("system",)),), optional=("system",)),
    Layout(
        "speakers",
        turns="conversations",
        role="from",
        text="value",
        fields=(Field("system", ("system",)),),
        optional=("system",),
        roles={"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "instruction",
        fields=(
            Field("system", ("system",)),
            Field("user", ("instruction", "input")),
            Field("assistant", ("output",)),
        ),
        optional=("system", "input"),
    ),
    Layout("prompt", fields=(Field("user", ("prompt",)), Field("assistant", ("completion",)))),
    Layout("question", fields=(Field("user", ("question",)), Field("assistant", ("answer",)))),
)


def fingerprint(paths: list[str]) -> str:
    return ",".join(sorted(paths))


def _filled_paths(schema: T.StructType) -> dict[str, Column]:
    """The paths of all texts that a schema has room for, in single fields and in
    arrays of structs, and whether a record fills them."""
    found = {}
    for item in schema.fields:
        filled = F.col(f"`{item.name}`").isNotNull()
        if isinstance(item.dataType, T.ArrayType) and isinstance(item.dataType.elementType, T.StructType):
            texts = [inner.name for inner in item.dataType.elementType if isinstance(inner.dataType, T.StringType)]
            found |= {f"{item.name}[].{name}": filled for name in texts}
        elif isinstance(item.dataType, T.StringType):
            found[item.name] = filled
    return found


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns(layout: Layout, present: dict[str, Column]) -> Column:
    """The turns of a record of this layout."""

    def single(each: Field) -> Column:
        texts = [F.col(f"`{name}`") for name in each.texts if name in present]
        if not texts:
            return F.array().cast("array<struct<role:string,text:string>>")
        turn = F.array(_turn(F.lit(each.role), F.concat_ws("\n\n", *texts)))
        return F.when(F.coalesce(*texts).isNotNull(), turn).otherwise(F.slice(turn, 1, 0))

    def listed(turn: Column) -> Column:
        role = turn[layout.role]
        for name, canonical in layout.roles.items():
            role = F.when(turn[layout.role] == name, canonical).otherwise(role)
        return _turn(role, turn[layout.text])

    parts = [single(each) for each in layout.fields]
    if layout.turns:
        parts.append(F.transform(F.col(f"`{layout.turns}`"), listed))
    return F.concat(*parts)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """`records` with two more columns: `layout`, the name of the layout that the
    filled fields of a record stand for, and `turns`, an array of (role, text).

    `records` has the fields of all its layouts as columns, as Spark reads them
    from JSON files of different shapes; in each row, other layouts' fields are
    null. Fields that no layout names don't matter. Records that fit none have
    null in both columns. Null roles and texts within a turn count as empty.
    """
    named = {path for layout in layouts for path in layout.paths()}
    present = {path: filled for path, filled in _filled_paths(records.schema).items() if path in named}
    filled = F.concat_ws(",", *[F.when(present[path], path) for path in sorted(present)])
    known = [layout for layout in layouts if set(layout.paths()) - set(layout.optional) <= set(present)]
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in known:
        fits = F.col("_fingerprint").isin([F.xxhash64(F.lit(paths)) for paths in layout.fingerprints()])
        name = F.when(fits, layout.name).otherwise(name)
        turns = F.when(fits, _turns(layout, present)).otherwise(turns)
    hashed = records.withColumn("_fingerprint", F.xxhash64(filled))
    return hashed.withColumns({"layout": name, "turns": turns}).drop("_fingerprint")


def _after_first(rests: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, rests))


def escape(text: Column) -> Column:
    """`text` with one more backslash inside each control mark."""
    marks = "|".join(rf"(?<={re.escape(first)})\\*(?={_after_first(rests)})" for first, rests in CONTROL.items())
    return F.regexp_replace(text, marks, r"\\$0")


def unescape(text: Column) -> Column:
    """What `escape` was given."""
    marks = "|".join(rf"(?<={re.escape(first)})\\(?=\\*(?:{_after_first(rests)}))" for first, rests in CONTROL.items())
    return F.regexp_replace(text, marks, "")


def format_turns(turns: Column, learnt: tuple[str, ...] = LEARNT_ROLES) -> Column:
    """The training text of an array of turns, in pieces (text, loss) that follow
    one another. Only texts of the roles in `learnt` are in pieces with loss."""

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), escape(turn["role"]), F.lit(MIDDLE))
        parts = [(head, F.lit(False)), (escape(turn["text"]), turn["role"].isin(*learnt)), (F.lit(f"{END}\n"), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    return F.flatten(F.transform(turns, pieces))


def training_text(pieces: Column) -> Column:
    """The pieces as one text."""
    return F.array_join(pieces["text"], "")


def learnt_text(pieces: Column) -> Column:
    """All that the loss mask covers, as it was before it was escaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a training text."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, MIDDLE, 1)
        said = F.substring(part, F.length(role) + len(MIDDLE) + 1, F.length(part) - F.length(role) - len(MIDDLE + END) - 1)
        return F.struct(unescape(role).alias("role"), unescape(said).alias("text"))

    parts = F.split(text, re.escape(START))
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def gather_messages(rows: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """(key, messages) from a table with a row for each turn (role, text).

    Rows follow one another by `turn`; nulls come first, and rows of the same
    turn are ordered by role and text. A conversation is one training text, so
    all of it must fit into a row. Null keys make one conversation.
    """
    each = F.struct(F.col(turn).alias("turn"), "role", F.col("text").alias("content"))
    gathered = rows.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(each)).alias("messages"))
    return gathered.withColumnRenamed("key", key)


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """`records` with their `layout`, `turns` (see `canonical_turns`) and `pieces`
    of training text (see `format_turns`), each null for unknown layouts. Columns
    of these names are replaced. Repeated records stay."""
    return canonical_turns(records, layouts).withColumn("pieces", format_turns(F.col("turns")))
