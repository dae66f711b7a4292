"""Text column builders: cleaning, slugs and keyword tests."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean(c: Column) -> Column:
    """Trim spaces and turn a blank value into null."""
    return F.nullif(F.trim(c), F.lit(""))


def normalize_title(c: Column) -> Column:
    """Trim, lowercase and collapse each white-space run to one space."""
    return F.regexp_replace(F.lower(F.trim(c)), r"\s+", " ")


def slug(c: Column) -> Column:
    """Trim, lowercase and turn each run outside a-z0-9 into `_`; edge underscores stay."""
    return F.regexp_replace(F.lower(F.trim(c)), "[^a-z0-9]+", "_")


def scope_slug(c: Column) -> Column:
    """Slug for search scope keys: as `slug`, edge underscores stripped, `any` if empty."""
    s = F.regexp_replace(F.regexp_replace(F.lower(F.trim(c)), "[^a-z0-9]+", "_"), "^_+|_+$", "")
    return F.when(s == "", F.lit("any")).otherwise(s)


def contains_any(text: Column, words: Iterable[str]) -> Column:
    """True when the text holds any of the literal substrings (null text gives null)."""
    out = None
    for w in words:
        t = text.contains(w)
        out = t if out is None else (out | t)
    return out if out is not None else F.lit(False)


def matches_any(text: Column, patterns: Iterable[str]) -> Column:
    """True when the text matches any of the regular expressions, unanchored."""
    return text.rlike("|".join(f"(?:{p})" for p in patterns))


_WHOLE_WORD = re.compile(r"(?:(?<=\|)|^)\(\^\|\[\^a-z0-9\]\)\(([^()]*)\)\(\[\^a-z0-9\]\|\$\)(?=\||$)")
_GAP = r"(?:\[[a-z0-9 -]+\]|\\s)[?*+]?"
_WORDS = re.compile(rf"[a-z0-9 ]+(?:{_GAP}[a-z0-9 ]+)*")


def needed_words(pattern: str) -> list[str]:
    """Words of which each match of a regular expression has at least one; none if that can't be told simply.

    That takes alternatives of plain text, perhaps with white space or a choice of characters between, perhaps as whole words.
    """
    parts = _WHOLE_WORD.sub(r"\1", pattern).split("|")
    return [max(re.split(_GAP, part), key=len) for part in parts] if all(_WORDS.fullmatch(part) for part in parts) else []


def matches(text: Column, pattern: str | None) -> Column:
    """True when the text matches the regular expression, which is tried only where its words are: they are found much sooner."""
    words = needed_words(pattern or "")
    return contains_any(text, words) & text.rlike(pattern) if words else text.rlike(pattern)


def joined_lower(*parts: Column) -> Column:
    """Lowercased concatenation with single spaces, nulls as empty text."""
    return F.lower(F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts]))


def label_array(pairs: Iterable[tuple[Column, str]]) -> Column:
    """Array of the labels whose flag holds, in the given order; never null."""
    return F.array_compact(F.array(*[F.when(flag, F.lit(label)) for flag, label in pairs]))


def clamp(c: Column, lo: int, hi: int) -> Column:
    return F.least(F.lit(hi), F.greatest(F.lit(lo), c))
