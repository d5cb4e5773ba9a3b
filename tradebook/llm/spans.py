"""Marked passages of a text: (start, end, kind) in code points, end exclusive."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int, str]


def in_order(spans: Iterable[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Spans by start, those of one start in the order of `kinds`."""
    return sorted(spans, key=lambda s: (s[0], kinds.index(s[2]), s[1]))


def written(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def without_overlap(more: Iterable[Span], base: list[Span]) -> list[Span]:
    """Those of `more` that share no character with a span of `base`."""
    return [s for s in more if not any(s[0] < b[1] and b[0] < s[1] for b in base)]


def matches(text: str, pattern: re.Pattern, kind: str, valid) -> list[Span]:
    return [(m.start(), m.end(), kind) for m in pattern.finditer(text) if valid(m)]


def replaced(text: str, spans: Iterable[Span], mark) -> str:
    """`text` with each span replaced by mark(kind); overlapping spans are replaced once."""
    parts, at = [], 0
    for start, end, kind in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark(kind)]
        at = max(at, end) if start >= at else at
        if end > at:
            at = end
    return "".join(parts) + text[at:]


def bounded_sample(rows: DataFrame, column: str, most: int) -> DataFrame:
    """At most `most` rows, chosen by the hash of a column, so that a rerun takes the same ones."""
    return rows.orderBy(F.xxhash64(column), column).limit(most)


def word_count(text: Column, between: str) -> Column:
    """How many words a text has, where `between` matches a character between words; 0 for null.

    A class of the few characters between words is looked up in a table. The class of all others, by
    which words could be counted directly, is tried range by range and takes several times as long.
    """
    return F.coalesce(F.size(F.array_remove(F.split(text, f"{between}++"), "")), F.lit(0)).cast("long")
