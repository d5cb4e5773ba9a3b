"""Text quality by a generalised additive model with pairwise interactions.

A score is the sum of one lookup table for each feature and one for each of a few feature pairs.
The tables are learned by boosting: in each round, a shallow tree is fitted to what is left
unexplained for one feature after another, and added to its table in small steps; then pairs that
explain most of the rest get trees of two features. Scoring a document is a handful of additions,
and each table can be read and drawn by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradebook.llm.spans import bounded_sample
from tradebook.llm.text_arrays import Words, chunks

FEATURES = (
    "words", "word_length", "letters", "capitals", "digits", "punctuation", "signs", "sign_endings",
    "distinct_words", "top_word", "repeats", "line_words", "repeated_lines", "bars",
)
BINS = 32
LABELLED_ROWS = 20_000
"""Most labelled documents that a model is fitted to."""


def _class_table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_CAPITAL = _class_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _CAPITAL | _class_table("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
_DIGIT = _class_table("0123456789")
_STOP = _class_table(".,;:!?'\"()-")
_SIGN = _class_table("#$%&*@^~<>{}[]\\/+=_|")
_LINE = _class_table("\n")


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The features of each text of a chunk, as rows; shares are of the text's bytes or words."""
    words = Words(data, offsets)
    n_bytes, n_words = np.diff(offsets), np.diff(words.first)
    at_least_1 = np.maximum(n_bytes, 1), np.maximum(n_words, 1)

    def share(table: np.ndarray) -> np.ndarray:
        seen = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return (seen[offsets[1:]] - seen[offsets[:-1]]) / at_least_1[0]

    def word_share(flags: np.ndarray) -> np.ndarray:
        seen = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (seen[words.first[1:]] - seen[words.first[:-1]]) / at_least_1[1]

    hashes = words.hashes()
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[words.first[:-1][n_words > 0]] = False
    last = data[words.end - 1] if len(words.end) else data[:0]
    distinct, top = np.zeros(len(n_words)), np.zeros(len(n_words))
    lines = Words(data, offsets, _LINE)
    line_hashes, n_lines = lines.hashes(), np.maximum(np.diff(lines.first), 1)
    repeated = np.zeros(len(n_words))
    for k in range(len(n_words)):
        own = np.sort(hashes[words.first[k] : words.first[k + 1]])
        if len(own):
            cuts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1], [True]]))
            distinct[k], top[k] = (len(cuts) - 1) / len(own), np.diff(cuts).max() / len(own)
            repeated[k] = 1 - len(np.unique(line_hashes[lines.first[k] : lines.first[k + 1]])) / n_lines[k]
    columns = [
        np.log1p(n_words), n_bytes / at_least_1[1], share(_LETTER), share(_CAPITAL), share(_DIGIT), share(_STOP), share(_SIGN),
        word_share(_SIGN[last] | (last == ord("!"))), distinct, top, word_share(again), np.log1p(n_words / n_lines), repeated,
        word_share((words.end - words.start == 1) & (last == ord("|"))),
    ]
    return np.stack(columns, axis=1)


@dataclass
class AdditiveModel:
    """Bin edges of the features, a table for each, tables for pairs, and the starting score."""

    start: float
    edges: list[np.ndarray]
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k], "right") for k, e in enumerate(self.edges)], axis=1)

    def logits(self, bins: np.ndarray) -> np.ndarray:
        score = self.start + sum(self.single[k][bins[:, k]] for k in range(len(self.edges)))
        for (a, b), table in self.pairs.items():
            score = score + table[bins[:, a], bins[:, b]]
        return score

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality of each row of measures."""
        return 1 / (1 + np.exp(-self.logits(self.bins(rows))))


def _split(gain: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The best cut of a row of bins in two, by how much it explains, and its place."""
    g, w = np.cumsum(gain), np.cumsum(weight)
    left, right = g[:-1] ** 2 / (w[:-1] + 1), (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
    worth = left + right
    return float(worth.max()), int(worth.argmax()) + 1


def _leaves(gain: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The table of a tree of the given depth over one feature's bins."""
    if depth and len(gain) > 1:
        _, cut = _split(gain, weight)
        return np.concatenate([_leaves(gain[:cut], weight[:cut], depth - 1), _leaves(gain[cut:], weight[cut:], depth - 1)])
    return np.full(len(gain), gain.sum() / (weight.sum() + 1))


def _pair_leaves(gain: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts the first feature once and each side by the second, and its worth."""
    best = (-1.0, np.zeros_like(gain))
    for cut in range(1, len(gain), 2):
        sides = [(slice(0, cut), *_split(gain[:cut].sum(0), weight[:cut].sum(0))), (slice(cut, None), *_split(gain[cut:].sum(0), weight[cut:].sum(0)))]
        if (worth := sum(s[1] for s in sides)) > best[0]:
            table = np.zeros_like(gain)
            for rows, _, at in sides:
                for columns in (slice(0, at), slice(at, None)):
                    table[rows, columns] = gain[rows, columns].sum() / (weight[rows, columns].sum() + 1)
            best = (worth, table)
    return best


def fit_additive_model(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, n_pairs: int = 4, rate: float = 0.15) -> AdditiveModel:
    """Cyclic boosting of log-loss: every round gives each table one small tree. With one class
    only, or no rows, the model scores that class's share everywhere."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(rows[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if len(rows) else np.zeros(0) for k in range(rows.shape[1])]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((rows.shape[1], BINS)), {})
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(rows)
    score = model.logits(bins)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k in range(rows.shape[1]):
            gain, weight = (np.bincount(bins[:, k], x, BINS) for x in rest())
            table = rate * _leaves(gain, weight, 2)
            model.single[k] += table
            score = score + table[bins[:, k]]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        place = bins[:, a] * BINS + bins[:, b]
        return _pair_leaves(*(np.bincount(place, x, BINS * BINS).reshape(BINS, BINS) for x in rest()))

    worth = {(a, b): grid(a, b)[0] for a in range(rows.shape[1]) for b in range(a + 1, rows.shape[1])}
    chosen = sorted(worth, key=worth.get, reverse=True)[:n_pairs]
    model.pairs = {pair: np.zeros((BINS, BINS)) for pair in chosen}
    for _ in range(rounds // 5):
        for pair in chosen:
            table = rate * grid(*pair)[1]
            model.pairs[pair] += table
            score = score + table[bins[:, pair[0]], bins[:, pair[1]]]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> AdditiveModel:
    """A model from the doc_id and text of `docs` and the doc_id and quality of `labels` (1 is good,
    0 is bad; others are left out). At most `rows` labels are used, chosen by the hash of doc_id
    among those whose document is there."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(measures(data, offsets)), pa.list_(pa.float64()))], ["quality", "measures"])

    present = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")).join(docs.select("doc_id"), "doc_id", "left_semi")
    # The sample has at most `rows` rows, so that texts need not be shuffled to meet it.
    texts = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(present, "doc_id", rows)), "doc_id").select("quality", "text")
    table = texts.mapInArrow(measure, "quality int, measures array<double>").toPandas()
    values = np.stack(table["measures"].to_numpy()) if len(table) else np.zeros((0, len(FEATURES)))
    return fit_additive_model(values, table["quality"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", name: str = "score") -> DataFrame:
    """`docs` with the probability that a text is of good quality added as `name`. The score
    depends on the text alone; a null text is scored as an empty one, and a column that already has
    the name is replaced."""
    docs = docs.drop(name)
    names = docs.columns
    place = names.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = pa.RecordBatch.from_arrays(batch.columns, [f"c{k}" for k in range(batch.num_columns)])
            for part, data, offsets in chunks(batch, f"c{place}"):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.scores(measures(data, offsets)))], [*names, name])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))
