"""Personal data in texts: exact formats, and what a conditional random field adds to them.

E-mail addresses, IP addresses, card and phone numbers are first found by their formats. A
linear-chain conditional random field (CRF) then reads the tokens around every digit and @. It knows
tokens by their shapes only ("+1" is "+d1", "555-0142" is "d3-d4"), is trained from a small labelled
table, and tags what is written like personal data without keeping to a format.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.spans import Span, bounded_sample, in_order, matches, replaced, sha256, without_overlap, written

KINDS = ("email", "ip", "card", "phone")
TAGS = ("other", *(f"{part}-{kind}" for kind in KINDS for part in ("begin", "inside")))
LABELLED_ROWS = 3000
"""Most rows of the labelled table that a model is trained from."""

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ISLAND = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\s{1,3}[^\s0-9@]*+[0-9@]\S*+)*+")
_TOKEN = re.compile(r"\S+")
_EDGES = "\"'`,;:!?|<>[]{}$#&*%."


def luhn(digits: str) -> bool:
    """The check-sum rule of card numbers."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in values[1::2]) % 10


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    run = 0
    while at >= 0:
        # The local part is what precedes the sign, back to the last match or other character.
        start = at
        while start > max(free, run) and _LOCAL_PART.fullmatch(text, start - 1, start):
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end(), "email"
            free = found.end()
        run = at + 1
        at = text.find("@", max(at + 1, free))


def _digits(found: re.Match) -> str:
    return re.sub("[^0-9]", "", found[0])


def formatted(text: str) -> list[Span]:
    """Spans that keep to a format: leftmost matches that do not overlap, for each kind."""
    spans = list(_emails(text))
    if _ANY_DIGIT.search(text):
        spans += matches(text, _IP, "ip", lambda m: all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) <= 255 for x in m.groups()))
        spans += matches(text, _CARD, "card", lambda m: 14 <= len(d := _digits(m)) <= 19 and luhn(d))
        spans += matches(text, _PHONE, "phone", lambda m: 10 <= len(_digits(m)) <= 15)
    return in_order(spans, KINDS)


_ANY_DIGIT = re.compile("[0-9]")


def islands(text: str) -> list[list[tuple[int, int]]]:
    """Runs of tokens that hold a digit or @, as lists of token places. Other tokens are never
    personal data of these kinds, so the field needs not read them."""
    if "@" not in text and not _ANY_DIGIT.search(text):
        return []
    return [[(t.start(), t.end()) for t in _TOKEN.finditer(text, m.start(), m.end())] for m in _ISLAND.finditer(text)]


def _shape(token: str) -> str:
    token = re.sub("[A-Z]+", "A", re.sub("[^\\W\\d_]+", lambda m: "A" if m[0].isupper() else "a", token))
    return re.sub("[0-9]+", lambda m: f"d{min(len(m[0]), 20)}", token)[:40]


def token_features(tokens: list[str]) -> list[list[str]]:
    """What the field sees of each token: its shape, its ends, its digits and its neighbours."""
    shapes = [_shape(t.strip(_EDGES)) for t in tokens]
    rows = []
    for k, (token, shape) in enumerate(zip(tokens, shapes)):
        digits = re.sub("[^0-9]", "", token)
        rows.append(
            [
                "bias",
                f"shape={shape}",
                f"loose={re.sub('d[0-9]+', 'd', shape)}",
                f"digits={min(len(digits), 20)}",
                f"sum={14 <= len(digits) <= 19 and luhn(digits)}",
                f"before={shapes[k - 1] if k else '-'}",
                f"after={shapes[k + 1] if k + 1 < len(shapes) else '-'}",
            ]
        )
    return rows


@dataclass
class ShapeField:
    """A linear-chain conditional random field: weights of (feature, tag) and of (tag, next tag)."""

    features: dict[str, int] = field(default_factory=dict)
    emission: np.ndarray = field(default_factory=lambda: np.zeros((1, len(TAGS))))
    step: np.ndarray = field(default_factory=lambda: np.zeros((len(TAGS), len(TAGS))))

    def _padded(self, rows: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers as (sequence, place, feature), unknown ones being 0, and the lengths."""
        lengths = np.array([len(r) for r in rows])
        ids = np.zeros((len(rows), lengths.max(), 7), np.int64)
        for n, row in enumerate(rows):
            for k, names in enumerate(row):
                ids[n, k] = [self.features.get(x, 0) for x in names]
        return ids, lengths

    def train(self, rows: list[list[list[str]]], tags: list[list[int]], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> ShapeField:
        """Maximises the labelled sequences' likelihood by gradient steps of adapted size."""
        names = sorted({x for row in rows for token in row for x in token})
        self.features = {x: k + 1 for k, x in enumerate(names)}
        n_tags = len(TAGS)
        self.emission, self.step = np.zeros((len(names) + 1, n_tags)), np.zeros((n_tags, n_tags))
        if not rows:
            return self
        ids, lengths = self._padded(rows)
        count, longest = ids.shape[:2]
        live = np.arange(longest) < lengths[:, None]
        truth = np.zeros((count, longest, n_tags))
        for n, row in enumerate(tags):
            truth[n, np.arange(len(row)), row] = 1
        true_steps = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        moments = [np.zeros_like(w) for w in (self.emission, self.emission, self.step, self.step)]
        for turn in range(1, steps + 1):
            score = self.emission[ids].sum(axis=2)
            forward, backward = np.zeros_like(score), np.zeros_like(score)
            forward[:, 0] = score[:, 0]
            for t in range(1, longest):
                forward[:, t] = score[:, t] + _log_sum(forward[:, t - 1, :, None] + self.step, 1)
            for t in range(longest - 2, -1, -1):
                ahead = _log_sum(self.step + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
                backward[:, t] = np.where(live[:, t + 1, None], ahead, 0)
            total = _log_sum(forward[np.arange(count), lengths - 1], 1)
            belief = np.exp(forward + backward - total[:, None, None]) * live[:, :, None]
            expected = np.zeros_like(self.step)
            for t in range(1, longest):
                pair = forward[:, t - 1, :, None] + self.step + (score[:, t] + backward[:, t])[:, None, :]
                expected += (np.exp(pair - total[:, None, None]) * live[:, t, None, None]).sum(axis=0)
            gap = (truth - belief)[live]
            slope = np.stack([np.bincount(ids[live].ravel(), np.repeat(gap[:, k], 7), len(names) + 1) for k in range(n_tags)], 1)
            slope[0] = 0
            for k, (weights, g) in enumerate(((self.emission, slope), (self.step, true_steps - expected))):
                g = g / count - decay * weights
                moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * g
                moments[2 * k + 1] = 0.99 * moments[2 * k + 1] + 0.01 * g * g
                weights += rate * (moments[2 * k] / (1 - 0.9**turn)) / (np.sqrt(moments[2 * k + 1] / (1 - 0.99**turn)) + 1e-8)
        return self

    def decode(self, rows: list[list[list[str]]]) -> list[np.ndarray]:
        """The likeliest tags of each sequence (Viterbi), for all sequences of a batch at once."""
        found: list[np.ndarray] = [np.zeros(0, int)] * len(rows)
        by_length = sorted(range(len(rows)), key=lambda n: len(rows[n]))
        for at in range(0, len(rows), 512):
            part = by_length[at : at + 512]
            ids, lengths = self._padded([rows[n] for n in part])
            score = self.emission[ids].sum(axis=2)
            best, back = score[:, 0], np.zeros((*score.shape[:2], len(TAGS)), np.int8)
            ends = np.where(lengths == 1, best.argmax(axis=1), 0)
            for t in range(1, score.shape[1]):
                options = best[:, :, None] + self.step
                back[:, t] = options.argmax(axis=1)
                best = options.max(axis=1) + score[:, t]
                ends = np.where(lengths == t + 1, best.argmax(axis=1), ends)
            tags = np.zeros(score.shape[:2], np.int64)
            tag = ends
            for t in range(score.shape[1] - 1, -1, -1):
                tag = np.where(lengths == t + 1, ends, tag)
                tags[:, t] = tag
                tag = back[np.arange(len(part)), t, tag]
            for k, n in enumerate(part):
                found[n] = tags[k, : lengths[k]]
        return found


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def _tags(tokens: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    tags = []
    for start, end in tokens:
        kind = next((s for s in spans if s[0] < end and start < s[1]), None)
        tags.append(0 if kind is None else TAGS.index(f"{'begin' if kind[0] >= start else 'inside'}-{kind[2]}"))
    return tags


def labelled_table(docs: DataFrame, rows: int = LABELLED_ROWS, text: str = "text") -> DataFrame:
    """A small labelled table (tokens, tags) from a corpus: runs of tokens with digits or @, tagged
    by the formats; different runs, chosen by hash. A hand-labelled table may take its place."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, tags = [], []
            for value in batch.column(0):
                content = value.as_py() or ""
                runs = islands(content)
                spans = formatted(content) if runs else []
                for run in runs:
                    if len(run) <= 24:
                        tokens.append(" ".join(content[a:b] for a, b in run))
                        tags.append(_tags(run, touching(spans, run)))
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.string()), pa.array(tags, pa.list_(pa.int32()))], ["tokens", "tags"])

    found = docs.select(text).mapInArrow(label, "tokens string, tags array<int>")
    return bounded_sample(found.groupBy("tokens").agg(F.min("tags").alias("tags")), "tokens", rows)


def touching(spans: list[Span], run: list[tuple[int, int]]) -> list[Span]:
    return [s for s in spans if s[0] < run[-1][1] and run[0][0] < s[1]]


def train_field(labelled: DataFrame, rows: int = LABELLED_ROWS) -> ShapeField:
    """A field trained from a table of `tokens` (joined by blanks) and `tags` (numbers in TAGS);
    at most `rows` of its rows are used. From an empty table comes a field that tags nothing."""
    table = bounded_sample(labelled.where("size(tags) > 0"), "tokens", rows).collect()
    return ShapeField().train([token_features(r["tokens"].split()) for r in table], [list(r["tags"]) for r in table])


def all_spans(texts: list[str], model: ShapeField) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans by format and all spans: a tagged run that meets none of the
    former is added to them."""
    base = [formatted(t) for t in texts]
    runs = [(n, run) for n, t in enumerate(texts) for run in islands(t)]
    tags = model.decode([token_features([texts[n][a:b] for a, b in run]) for n, run in runs]) if runs else []
    more: list[list[Span]] = [[] for _ in texts]
    for (n, run), row in zip(runs, tags):
        k = 0
        while k < len(run):
            last = k
            if row[k]:
                kind = TAGS[row[k]].split("-")[1]
                while last + 1 < len(run) and TAGS[row[last + 1]] == f"inside-{kind}":
                    last += 1
                content = texts[n][run[k][0] : run[last][1]]
                left = len(content) - len(content.lstrip(_EDGES))
                if kept := content.strip(_EDGES):
                    more[n].append((run[k][0] + left, run[k][0] + left + len(kept), kind))
            k = last + 1
    return [(b, in_order([*b, *(without_overlap(m, b) if m else [])], KINDS)) for b, m in zip(base, more)]


def find_personal_data(docs: DataFrame, model: ShapeField, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in each row's whole text: doc_id, the number of spans by format of each kind
    (n_email, n_ip, n_card, n_phone), base_sha256 (of those spans, written kind:start:end and joined
    by commas) and spans (all of them, written likewise).

    A null or empty text has no spans. Ids may be null or repeat: each row is read by itself.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = all_spans([x.as_py() or "" for x in part.column(1)], model)
                counts = [pa.array([sum(s[2] == k for s in base) for base, _ in found], pa.int64()) for k in KINDS]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *counts, pa.array([sha256(written(b)) for b, _ in found]), pa.array([written(s) for _, s in found])],
                    ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
                )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame, model: ShapeField, text: str = "text") -> DataFrame:
    """`docs` with each span of personal data in `text` replaced by its kind, as in <email>.
    Null texts stay null, and all other columns are kept as they are."""
    place = docs.columns.index(text)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(place).to_pylist()
                found = all_spans([t or "" for t in texts], model)
                masked = [t if t is None else replaced(t, s, lambda kind: f"<{kind}>") for t, (_, s) in zip(texts, found)]
                yield part.set_column(place, part.schema.field(place), pa.array(masked, part.schema.field(place).type))

    return docs.mapInArrow(mask, docs.schema)
