"""Secrets in texts: exact formats, and strings that look random.

Assigned secrets, access keys and hexadecimal strings are first found by their formats. Every other
long run of letters, digits and signs is then scored by two character Markov models, one of random
strings and one of ordinary identifiers and words: a run is a secret if the first explains it better
by a wide margin. Both are trained from labelled samples, which one pass over the texts gathers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.spans import Span, bounded_sample, in_order, matches, sha256, without_overlap, written
from tradebook.session import work_dir

KINDS = ("assign", "access", "hex", "random")
SAMPLE_ROWS = 4000
"""Most labelled strings of each class that the models are trained from."""
LEAST_LENGTH = 16
MARGIN = 25.0
"""Least log-likelihood ratio of a secret, in nats. Random strings of 16 letters and digits reach 50 on
average and 35 nearly always; names in a language that the models have not seen stay below 25."""

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{16,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_UUID = re.compile("[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
_WORDS = re.compile(r"[A-Za-z]{2,12}")


def formatted(text: str) -> list[Span]:
    """Spans that keep to a format: leftmost matches that do not overlap, for each kind."""
    spans = matches(text, _ASSIGN, "assign", lambda m: len(m[1]) >= 12) if ":" in text or "=" in text else []
    spans += matches(text, _ACCESS, "access", lambda m: len(m[0]) >= 18) if "AKIA" in text else []
    spans += matches(text, _HEX, "hex", lambda m: True)
    return in_order(spans, KINDS)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The strings' bytes in a row, each after a zero byte, and where each begins. A string all in
    capitals is read as small letters, for a shouted word is no secret."""
    data = np.frombuffer(("\0" + "\0".join(t.lower() if t.isupper() else t for t in texts)).encode(), np.uint8) & 127
    return data, np.flatnonzero(data == 0)


@dataclass
class RandomnessModel:
    """Log-likelihood ratio of each character after another: random strings over ordinary ones."""

    ratio: np.ndarray

    @classmethod
    def train(cls, random: list[str], ordinary: list[str]) -> RandomnessModel:
        """From labelled strings. Secrets of one alphabet say little about others, so the random
        model starts from an even chance of all letters, digits and signs. The ordinary one starts
        from how often each is seen at all. Signs that join words in identifiers and paths speak
        for neither."""
        allowed = np.zeros(128)
        allowed[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = 1
        tables = []
        for texts, even, weight in ((random, True, 10_000), (ordinary, False, 5)):
            counts = np.zeros((128, 128))
            if texts:
                data, _ = _joined(texts)
                np.add.at(counts, (data[:-1], data[1:]), 1)
            before = allowed if even else (counts.sum(axis=0) + 0.5) * allowed
            counts = counts * allowed + weight * before / before.sum()
            tables.append(np.log(np.maximum(counts / counts.sum(axis=1, keepdims=True), 1e-12)))
        ratio = tables[0] - tables[1]
        signs = list(b"+/_=-")
        ratio[signs], ratio[:, signs] = 0, 0
        return cls(ratio)

    def scores(self, texts: list[str]) -> np.ndarray:
        """The ratio of each whole string."""
        if not texts:
            return np.zeros(0)
        data, starts = _joined(texts)
        steps = np.where(data[1:] == 0, 0, self.ratio[data[:-1], data[1:]])
        return np.add.reduceat(np.append(steps, 0), starts)


def identifier(words: list[str], draw: int) -> str:
    """An ordinary name made of words, as programs, paths and logs have them; `draw` picks its form."""
    form, number, low = draw % 8, draw // 8 % 1000, [w.lower() for w in words]
    if form == 0:
        return low[0] + "".join(w.capitalize() for w in low[1:]) + str(number % 10)
    if form == 1:
        return "".join(w.capitalize() for w in low)
    if form == 2:
        return low[0].upper()[:4] + "".join(w.capitalize() for w in low[1:-1]) + f"V{number % 10}" + low[-1].capitalize()
    if form == 3:
        return "_".join(low) + f"_{number}"
    if form == 4:
        return "-".join(low)
    if form == 5:
        return "/".join(low) + "/" + low[0].capitalize() + low[-1].capitalize()
    if form == 6:
        return f"20{number % 40:02}-{number % 12 + 1:02}-{number % 28 + 1:02}T{number % 24:02}-{number % 60:02}-{draw % 60:02}"
    return f"{low[0]}-{low[-1]}-{number}-20{number % 40:02}{number % 12 + 1:02}{number % 28 + 1:02}"


def labelled_samples(docs: DataFrame, rows: int = SAMPLE_ROWS, text: str = "text") -> DataFrame:
    """A labelled table (value, secret) from a corpus: strings that keep to a secret's format, and as
    ordinary ones long words and names made of neighbouring words. It has at most `rows` different
    strings of each class, those of smallest checksum; the texts are read once, and the table written."""
    work_dir(docs.sparkSession)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, set[str]] = {True: set(), False: set()}
        for batch in batches:
            for value in batch.column(0):
                content = value.as_py() or ""
                found[True].update(content[a:b] if kind != "assign" else _ASSIGN.match(content, a)[1] for a, b, kind in formatted(content))
                found[False].update(x for x in _RUN.findall(content) if x.isalpha())
                draw = zlib.crc32(content.encode())
                words = _WORDS.findall(content, draw % max(len(content) - 60, 1))[1:5]
                if len(words) == 4:
                    found[False].add(identifier(words, draw))
            for flag, values in found.items():
                found[flag] = set(sorted(values, key=lambda x: (zlib.crc32(x.encode()), x))[:rows]) if len(values) > 2 * rows else values
        for flag, values in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(sorted(values), pa.string()), pa.array([flag] * len(values), pa.bool_())], ["value", "secret"])

    gathered = docs.select(text).mapInArrow(label, "value string, secret boolean").distinct().checkpoint()
    least = [gathered.where(F.col("secret") == flag).orderBy(F.crc32("value"), "value").limit(rows) for flag in (True, False)]
    return least[0].unionByName(least[1])


def train_models(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> RandomnessModel:
    """Models from a table of `value` and `secret`; at most `rows` of either class are used."""
    known = labelled.where("value is not null and secret is not null")
    parts = [[r["value"] for r in bounded_sample(known.where(F.col("secret") == flag), "value", rows).collect()] for flag in (True, False)]
    return RandomnessModel.train(*parts)


def all_spans(texts: list[str], model: RandomnessModel) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans by format and all spans: a run that looks random is added if it
    meets none of the former and is no UUID, which names things and opens none."""
    base = [formatted(t) for t in texts]
    runs = [(n, m.start(), m[0]) for n, t in enumerate(texts) for m in _RUN.finditer(t) if not _UUID.fullmatch(m[0])]
    scores = model.scores([r[2] for r in runs])
    more: list[list[Span]] = [[] for _ in texts]
    for k in np.flatnonzero(scores >= MARGIN):
        n, start, run = runs[k]
        more[n].append((start, start + len(run), "random"))
    return [(b, in_order([*b, *(without_overlap(m, b) if m else [])], KINDS)) for b, m in zip(base, more)]


def find_secrets(docs: DataFrame, model: RandomnessModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets in each row's whole text: doc_id, the number of spans by format of each kind
    (n_assign, n_access, n_hex), base_sha256 (of those spans, written kind:start:end and joined by
    commas) and spans (all of them, written likewise; kind `random` comes from the models).

    A null or empty text has no spans. Ids may be null or repeat: each row is read by itself.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = all_spans([x.as_py() or "" for x in part.column(1)], model)
                counts = [pa.array([sum(s[2] == k for s in base) for base, _ in found], pa.int64()) for k in KINDS[:3]]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *counts, pa.array([sha256(written(b)) for b, _ in found]), pa.array([written(s) for _, s in found])],
                    ["doc_id", *(f"n_{k}" for k in KINDS[:3]), "base_sha256", "spans"],
                )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
