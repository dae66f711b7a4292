"""Format conversations of different layouts for training.

A record is a JSON object. The paths of its fields, without their values, are
hashed to a fingerprint, and the fingerprint selects the declared mapping that
turns the record into canonical turns of a role and a text. A turn is written as

    <s>role newline text</s>

Control strings inside a role or text get a mark after their first character, so
a text can neither end its turn nor start another, and reading back is exact.
Each formatted conversation carries the spans that count for the loss: the texts
of the assistant, and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: Strings that tokenizers of chat models read as commands.
CONTROL = r"(<(?=/?s>|</?SYS>>|\|[a-z_]+\|>)|\[(?=/?INST\]))"

TURNS = "array<struct<role:string,text:string>>"
#: Texts have no bound, so JSON strings may be as long as a string can be.
_LONG = "map('maxStringLen', '2147483647')"
_PAIRS = "transform(from_json(record, '{schema}', " + _LONG + ").{field}, m -> struct(m.{role} as role, m.{text} as text))"
#: A JSON string: what an outline keeps of it, which is longer than any declared field name, and the rest.
_STRING = r'(?s)"((?:\\u[0-9a-fA-F]{4}|\\.|[^"\\]){0,16}+)(?:[^"\\]++|\\.)*+"'
#: Shorter records, and outlines, are within the bounds of variants, which are 20 million characters a string and 128 MiB in all.
_VARIANT_BYTES = 16_000_000


def _listed(field: str, role: str, text: str) -> tuple[str, str]:
    schema = f"{field} array<struct<{role}:string,{text}:string>>"
    return f"{field}[{','.join(sorted((role, text)))}]", _PAIRS.format(schema=schema, field=field, role=role, text=text)


def _said(*turns: tuple[str, str]) -> tuple[str, str]:
    """A layout with one field for each turn, of (role, field)."""
    made = ", ".join(f"struct('{role}' as role, from_json(record, '{field} string', {_LONG}).{field} as text)" for role, field in turns)
    return ",".join(sorted(f for _, f in turns)), f"array({made})"


#: From the paths of a record's fields to the SQL that makes its turns.
LAYOUTS = dict([
    _listed("messages", "role", "content"),
    _listed("conversations", "from", "value"),
    _said(("user", "prompt"), ("assistant", "completion")),
    _said(("user", "prompt"), ("assistant", "response")),
    _said(("user", "question"), ("assistant", "answer")),
    _said(("system", "instruction"), ("user", "input"), ("assistant", "output")),
    _said(("user", "instruction"), ("assistant", "output")),
])


def field_paths(record: Column) -> Column:
    """Names of the nested fields of a JSON object in one string; null for anything else.

    Long records are read by their outline, in which strings are cut short. An outline
    that is too long itself raises an error if it can't be read, as it may be a conversation.
    """
    outline = F.when(F.octet_length(record) > _VARIANT_BYTES, F.regexp_replace(record, _STRING, '"$1"')).otherwise(record)
    parsed = F.try_parse_json(outline)
    unread = parsed.isNull() & (F.octet_length(outline) > _VARIANT_BYTES)
    shape = F.when(unread, F.raise_error(F.lit("a record has too many fields to be read")).cast("string")).otherwise(F.schema_of_variant(parsed))
    names = F.regexp_replace(shape, r": (?!ARRAY<OBJECT<|OBJECT<)[A-Z]+(\([0-9,]+\)|<[A-Z]+>)?", "")
    names = F.regexp_replace(F.regexp_replace(names, r": ARRAY<OBJECT<([^<>]*)>>", "[$1]"), r"^OBJECT<(.*)>$", "$1")
    return F.when(shape.startswith("OBJECT<"), F.replace(names, F.lit(", "), F.lit(",")))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add `fingerprint` and `turns` to rows with a JSON `record`.

    Where the rows have a column `messages`, of (role, content), the record is only its
    outline and the turns come from the column.
    Records without a declared layout, and those that are no JSON object, keep
    their row with null turns. A null role or text becomes empty; `human` and `gpt` become
    `user` and `assistant`.
    """
    marked = records.withColumn("fingerprint", F.xxhash64(field_paths(F.col("record"))))
    turns = F.lit(None).cast(TURNS)
    own = {"messages[content,role]": "transform(messages, m -> struct(m.role as role, m.content as text))"} if "messages" in records.columns else {}
    for paths, made in (LAYOUTS | own).items():
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(paths)), F.expr(made).cast(TURNS)).otherwise(turns)
    role = lambda r: F.when(r == "human", "user").when(r == "gpt", "assistant").otherwise(F.coalesce(r, F.lit("")))
    return marked.withColumn("turns", F.transform(turns, lambda t: F.struct(
        role(t["role"]).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))))


def escaped(text: Column) -> Column:
    """Break up control strings; `unescaped` gives the text back."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\e")), CONTROL, r"$1\\~")


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\~"), F.lit("")), F.lit("\\e"), F.lit("\\"))


def formatted_conversations(records: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per record that has turns: key, formatted and loss_spans.

    `loss_spans` lists (start, length) of the assistant's texts in `formatted`,
    in code points from 0. Turns are laid out one row each while their places are
    summed, so a long conversation costs no more per turn than a short one. Records
    with the same key each need a key of their own first.
    """
    turns = canonical_turns(records).select(F.col(key).alias("key"), F.posexplode("turns").alias("at", "turn"))
    head = F.concat(F.lit(OPEN), F.replace(escaped(F.col("turn.role")), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    pieces = turns.select("key", "at", (F.col("turn.role") == "assistant").alias("learned"), head.alias("head"), escaped(F.col("turn.text")).alias("body"))
    size = F.length("head") + F.length("body") + len(CLOSE)
    start = F.sum(size).over(Window.partitionBy("key").orderBy("at")) - len(CLOSE) - F.length("body")
    piece = F.struct("at", F.concat("head", "body", F.lit(CLOSE)).alias("piece"), "learned",
                     start.cast("int").alias("start"), F.length("body").alias("length"))
    return (
        pieces.select("key", piece.alias("p")).groupBy("key").agg(F.array_sort(F.collect_list("p")).alias("p"))
        .select(F.col("key").alias(key), F.array_join("p.piece", "").alias("formatted"),
                F.transform(F.filter("p", lambda x: x["learned"]), lambda x: F.struct(x["start"], x["length"])).alias("loss_spans")))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece))
        return F.struct(unescaped(F.replace(F.substring(role, F.lit(len(OPEN) + 1), F.length(role)), F.lit("\\n"), F.lit("\n"))).alias("role"),
                        unescaped(text).alias("text"))

    pieces = F.split(formatted, CLOSE)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def records_of_turn_rows(rows: DataFrame) -> DataFrame:
    """Collect rows of (conv_id, turn, role, text) into `messages` for each conversation, with an outline as its `record`.

    Turns stand by number, those with equal numbers by role and text; repeated
    rows all stay. The texts are not in the record, so they can be of any length.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(message)), lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    outline = F.transform(F.slice("messages", 1, 1), lambda m: F.struct(*(F.lit("").alias(name) for name in ("role", "content"))))
    return rows.groupBy("conv_id").agg(messages.alias("messages")).select("conv_id", "messages", F.to_json(F.struct(outline.alias("messages"))).alias("record"))


def formatting_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given one row per turn, and digest what reads back from the result."""
    done = formatted_conversations(records_of_turn_rows(rows))
    turns = done.withColumn("turns", read_back(F.col("formatted"))).withColumn("learned", loss_text(F.col("formatted"), F.col("loss_spans")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
