"""JSON column builders over Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(c: Column) -> Column:
    """Parse JSON text once into a variant; invalid text (or duplicate keys) gives null."""
    return F.try_parse_json(c)


def text_at(v: Column, path: str) -> Column:
    """Value at a JSON path as text, like `->>`: missing or JSON null gives null."""
    return F.try_variant_get(v, path, "string")


def opens_object(raw: Column) -> Column:
    """True when the first character after JSON's white space opens an object; for valid JSON, that makes it one."""
    return F.ltrim(raw, F.lit(" \t\r\n")).startswith("{")


def is_object_text(raw: Column, parsed: Column) -> Column:
    """True when the text is valid JSON whose top-level value is an object."""
    return parsed.isNotNull() & opens_object(raw)


def canonical_hash(v: Column) -> Column:
    """Lowercase hex SHA-256 of the value as JSON with sorted keys and no spaces."""
    return F.sha2(F.to_json(v), 256)
