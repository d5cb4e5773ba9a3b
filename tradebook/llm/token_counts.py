"""Token counts of whole texts under a byte-level BPE vocabulary, without making token ids.

A text is cut into pieces by the vocabulary's split pattern. Within a piece, the adjacent pair of
the lowest merge rank is merged first, over and over: pairs wait in a heap, and symbols form a
linked list, so a piece of n bytes takes O(n log n). Its count is the bytes it began with minus the
merges done. Counts of pieces are remembered, as text repeats most of them.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SPLIT_ASCII = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+""", re.ASCII)
"""The same pattern for texts of ASCII letters only, which the standard library splits faster."""

REMEMBERED = 1_000_000
REMEMBERED_LENGTH = 64

ID_BITS, PLACE_BITS = 24, 32
PLACE_MASK = (1 << PLACE_BITS) - 1
NOTHING = (1 << ID_BITS) - 1


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: printable Latin-1 bytes stand for
    themselves, the others for the code points from 256 on, in order."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class PieceCounter(dict):
    """Maps a piece of text to its number of tokens."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        model = vocabulary["model"]
        ids = model["vocab"]
        self.letters = [ids[x] for x in byte_letters()]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.rank_of, self.made = {}, []
        for rank, (a, b) in enumerate(pairs):
            self.rank_of[(ids[a] << ID_BITS) + ids[b]] = rank
            self.made.append(ids[a + b])
        special = [x["content"] for x in vocabulary.get("added_tokens") or []]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def __missing__(self, piece: str) -> int:
        count = self.merged(piece.encode())
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = count
        return count

    def merged(self, piece: bytes) -> int:
        """The number of symbols left when no adjacent pair merges. A heap entry is a pair's rank
        and its place in one number; it is stale if that place no longer begins such a pair."""
        n = count = len(piece)
        symbols = [self.letters[b] for b in piece]
        symbols.append(NOTHING)
        rank_of, made = self.rank_of, self.made
        heap = [
            (rank << PLACE_BITS) + i
            for i in range(n - 1)
            if (rank := rank_of.get((symbols[i] << ID_BITS) + symbols[i + 1])) is not None
        ]
        if not heap:
            return count
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        while heap:
            entry = heapq.heappop(heap)
            i, rank = entry & PLACE_MASK, entry >> PLACE_BITS
            if symbols[i] == NOTHING or rank_of.get((symbols[i] << ID_BITS) + symbols[after[i]]) != rank:
                continue
            j = after[i]
            symbols[i], symbols[j] = made[rank], NOTHING
            k = after[i] = after[j]
            before[k] = i
            count -= 1
            if (rank := rank_of.get((symbols[i] << ID_BITS) + symbols[k])) is not None:
                heapq.heappush(heap, (rank << PLACE_BITS) + i)
            h = before[i]
            if h >= 0 and (rank := rank_of.get((symbols[h] << ID_BITS) + symbols[i])) is not None:
                heapq.heappush(heap, (rank << PLACE_BITS) + h)
        return count

    def tokens(self, text: str) -> int:
        if self.special and (parts := self.special.split(text))[1:]:
            return len(parts) - 1 + sum(map(self.plain_tokens, parts))
        return self.plain_tokens(text)

    def plain_tokens(self, text: str) -> int:
        return sum(map(self.__getitem__, (SPLIT_ASCII if text.isascii() else SPLIT).findall(text)))


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> PieceCounter:
    return PieceCounter(json.loads(vocabulary))


def token_counts(
    docs: DataFrame, vocabulary: str | None = None, limit: int = 512, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit) for each row of `docs`.

    `vocabulary` is the path of a byte-level BPE file as the `tokenizers` library writes it, read
    once by the caller's process and sent to the executors; the default is byte_bpe_50k.json in
    the folder that TOKENIZER_DIR names. Special strings inside a text count as their one token,
    and none is added. A null or empty text has no tokens; a null id stays null; repeated rows are
    counted alike, and other columns are not read.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(content.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            tokens = np.fromiter((counter.tokens(x.as_py()) for x in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
