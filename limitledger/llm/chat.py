"""Format chat records of different layouts as training text with a loss mask.

Chat data comes as prompt and completion, as instruction, input and output, or as lists of
messages with this or that field name.  A record's layout is told by its schema fingerprint: the
hash of the nested field paths that it fills.  Each fingerprint selects a declarative mapping
(``LAYOUTS``) that turns the record into the same canonical turns of role and text.

The template writes a turn as ``<turn ROLE>``, a line break, its text and ``</turn>``.  Inside roles
and texts the characters ``& < >`` are escaped, so no text can open or close a turn, and the turns
can be read back exactly.  Everything is a column expression over one record: no shuffle, no
Python worker.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

ASSISTANT = "assistant"

# In this order for writing; the reverse order reads.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))

_TURN = r"<turn ([^>]*)>\n([^<]*)</turn>\n"
_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class MessageList:
    """A list of messages: where the list, a message's role and its text stand, and how roles are called there."""

    name: str
    items: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[tuple[str, ...]]:
        """The sets of field paths that records of this layout fill; a role or text may be missing throughout."""
        return [(self.items, *some) for some in _subsets([f"{self.items}[].{f}" for f in (self.role, self.text)])]

    def fits(self, schema: StructType) -> bool:
        kind = _type(schema, self.items)
        item = kind.elementType if isinstance(kind, ArrayType) else None
        return isinstance(item, StructType) and all(isinstance(_type(item, f), StringType) for f in (self.role, self.text))

    def turns(self) -> Column:
        def turn(message: Column) -> Column:
            role = message[self.role]
            for theirs, ours in self.roles:
                role = F.when(message[self.role] == theirs, F.lit(ours)).otherwise(role)
            return _turn(role, message[self.text])

        return F.transform(F.col(f"`{self.items}`"), turn)


@dataclass(frozen=True)
class Fields:
    """One field per part of a turn: (role, fields) in order; several fields are joined by an empty
    line.  Fields named in ``optional`` may be missing, and a turn with none of its fields is left out."""

    name: str
    parts: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> list[tuple[str, ...]]:
        needed = [f for _, fields in self.parts for f in fields if f not in self.optional]
        return [(*needed, *some) for some in _subsets(self.optional)]

    def fits(self, schema: StructType) -> bool:
        fields = [f for _, part in self.parts for f in part]
        return all(isinstance(_type(schema, f), StringType) or (f in self.optional and _type(schema, f) is None) for f in fields)

    def turns(self, schema: StructType) -> Column:
        turns = []
        for role, fields in self.parts:
            given = [F.col(f"`{f}`") for f in fields if _type(schema, f) is not None]
            if given:
                turns.append(F.when(F.coalesce(*given).isNotNull(), _turn(F.lit(role), F.concat_ws("\n\n", *given))))
        return F.array_compact(F.array(*turns))


LAYOUTS = (
    MessageList("messages", "messages", "role", "content"),
    MessageList("conversations", "conversations", "from", "value", (("human", "user"), ("gpt", ASSISTANT))),
    Fields("completion", (("system", ("system",)), ("user", ("prompt",)), (ASSISTANT, ("completion",))), ("system",)),
    Fields("instruction", (("system", ("system",)), ("user", ("instruction", "input")), (ASSISTANT, ("output",))), ("system", "input")),
)


def _subsets(items) -> list[tuple[str, ...]]:
    return list(chain.from_iterable(combinations(items, n) for n in range(len(items) + 1)))


def _type(schema: StructType, field: str) -> DataType | None:
    return schema[field].dataType if field in schema.names else None


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _hash(paths: list[Column]) -> Column:
    return F.xxhash64(F.array_join(F.array_compact(F.array(*paths)), "\n"))


def _any_filled(items: Column, field: str) -> Column:
    return F.exists(items, lambda item: item[field].isNotNull())


def schema_fingerprint(schema: StructType, layouts=LAYOUTS) -> Column:
    """Hash of the nested field paths that a record fills, among those that the layouts know.

    Fields of no layout, such as an identifier or a licence, do not change it."""
    known = sorted({path for layout in layouts if layout.fits(schema) for paths in layout.paths() for path in paths})
    present = []
    for path in known:
        field, _, inner = path.partition("[].")
        if field not in schema.names:
            continue
        column = F.col(f"`{field}`")
        filled = _any_filled(column, inner) if inner else column.isNotNull()
        present.append(F.when(filled, F.lit(path)))
    return _hash(present) if present else F.lit(None).cast("long")


def canonical_turns(records: DataFrame, into: str = "chat", layouts=LAYOUTS) -> DataFrame:
    """Add a struct ``into`` of ``fingerprint, layout, turns`` to every record.

    ``turns`` is an array of role and text.  A missing role or text within a message is empty, an
    empty list gives no turns, and repeated records are each converted.  A record whose
    fingerprint no layout has, such as one without any field or with fields of two layouts, stays,
    with null ``layout`` and ``turns``.  Layouts whose fields the table lacks or holds in another type
    are passed over.  A column already called ``into`` is replaced; other columns stay."""
    schema = records.schema
    fitting = [layout for layout in layouts if layout.fits(schema)]
    fingerprint, name, turns = schema_fingerprint(schema, layouts), F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for layout in fitting:
        own = fingerprint.isin(*[_hash([F.lit(p) for p in sorted(paths)]) for paths in layout.paths()])
        made = layout.turns() if isinstance(layout, MessageList) else layout.turns(schema)
        name, turns = F.when(own, F.lit(layout.name)).otherwise(name), F.when(own, made).otherwise(turns)
    return records.withColumn(into, F.struct(fingerprint.alias("fingerprint"), name.alias("layout"), turns.alias("turns")))


def escaped(text: Column) -> Column:
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def chat_segments(turns: Column) -> Column:
    """Formatted text in segments, each with the loss mask over it: ``array<struct<text, loss>>``.

    Only the texts of the assistant count for the loss, not the marks around them."""

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            segment(F.concat(F.lit("<turn "), escaped(turn["role"]), F.lit(">\n")), F.lit(False)),
            segment(escaped(turn["text"]), turn["role"] == ASSISTANT),
            segment(F.lit("</turn>\n"), F.lit(False)),
        )

    return F.flatten(F.transform(turns, segments))


def formatted_text(segments: Column | str) -> Column:
    """The whole text of a formatted record."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def text_under_loss(segments: Column | str) -> Column:
    """The text that the loss mask covers, as it was before escaping."""
    return unescaped(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were given."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(group)) for group in (1, 2))
    return F.zip_with(roles, texts, lambda role, text: F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))


def format_chats(records: DataFrame, into: str = "segments", layouts=LAYOUTS) -> DataFrame:
    """Add the formatted segments of every record as the column ``into``; null for an unknown layout."""
    named = canonical_turns(records, into, layouts)
    return named.withColumn(into, chat_segments(F.col(f"`{into}`.turns")))


def format_digest(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the formatted records hold, read back from the formatted text: number of turns, digest
    of all roles and texts, size and digest of the text under the loss mask, and formatted size."""
    formatted = format_chats(records)
    text = formatted.select(key, "segments", formatted_text(F.col("segments")).alias("formatted"))
    read = text.select(
        key, read_turns(F.col("formatted")).alias("turns"), text_under_loss(F.col("segments")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
