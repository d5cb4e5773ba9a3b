"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted to a bounded sample, and every vector is put into the leaf it falls to. A query
walks the tree best bin first: a priority queue holds the nodes seen but not entered, on top the one
whose centre and spread promise the largest inner products. How many leaves it visits is widened until sampled queries reach the wanted recall against
brute force. Vectors and queries then meet leaf by leaf, in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.spans import bounded_sample
from tradebook.session import work_dir

SAMPLE_ROWS = 20_000
"""Most vectors that the tree is fitted to and the number of visits is tried on."""
LEAF_SHARE = 1 / 64
"""Largest share of the sample in one leaf: a tree has about as many leaves for any table."""
BRANCHES = 8
PROMISE = 2
"""How many spreads beyond its centre a node is expected to reach."""
RECALL = 0.97
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000


@dataclass
class MeansTree:
    """Nodes as rows of `centres`; the `spreads` of their vectors around these, along one dimension;
    `children` of each, and the leaf number of those without."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)

    @classmethod
    def fit(cls, vectors: np.ndarray, leaf_share: float = LEAF_SHARE, branches: int = BRANCHES, seed: int = 8) -> MeansTree:
        random, leaf_rows = np.random.default_rng(seed), max(20, int(len(vectors) * leaf_share))
        centres, spreads, children, leaf, leaves = [vectors.mean(axis=0)], [0.0], [[]], [-1], 0
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            own = vectors[rows]
            spreads[node] = np.sqrt(((own - centres[node]) ** 2).mean())
            different = np.unique(own, axis=0) if len(rows) > leaf_rows else own[:0]
            if len(different) < 2:
                leaf[node], leaves = leaves, leaves + 1
                continue
            means = different[random.choice(len(different), min(branches, len(different)), replace=False)]
            for _ in range(12):
                near = _nearest(own, means)
                means = np.stack([own[near == k].mean(axis=0) if (near == k).any() else means[k] for k in range(len(means))])
            near = _nearest(own, means)
            if len(np.unique(near)) < 2:
                leaf[node], leaves = leaves, leaves + 1
                continue
            for k in np.unique(near):
                children[node].append(len(centres))
                waiting.append((len(centres), rows[near == k]))
                centres.append(means[k])
                spreads.append(0.0)
                children.append([])
                leaf.append(-1)
        return cls(np.array(centres), np.array(spreads), children, leaf)

    @property
    def leaves(self) -> int:
        return max(self.leaf) + 1

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector falls to, always taking the nearest child."""
        found, waiting = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if self.leaf[node] >= 0:
                found[rows] = self.leaf[node]
                continue
            near = _nearest(vectors[rows], self.centres[self.children[node]])
            waiting += [(child, rows[near == k]) for k, child in enumerate(self.children[node]) if (near == k).any()]
        return found

    def visits(self, query: np.ndarray, leaves: int, others: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first leaves that a query enters, best bin first, and more until they hold `least`
        candidates, where `others` has the number of each leaf."""
        worth = self.centres @ query + PROMISE * np.linalg.norm(query) * self.spreads
        queue, found, held = [(-worth[0], 0)], [], 0
        while queue and (len(found) < leaves or held < least):
            node = heapq.heappop(queue)[1]
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
                held += 0 if others is None else others[self.leaf[node]]
            for child in self.children[node]:
                heapq.heappush(queue, (-worth[child], child))
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def calibrated_visits(tree: MeansTree, vectors: np.ndarray, neighbours: int, recall: float = RECALL, tried: int = 300) -> int:
    """The least number of leaves whose visit finds the wanted share of the true neighbours, for
    sampled queries among the sampled vectors."""
    own = tree.assign(vectors)
    turns = []
    for k in range(0, len(vectors), max(1, len(vectors) // tried)):
        scores = vectors @ vectors[k]
        scores[k] = -np.inf
        turn = np.zeros(tree.leaves, np.int64)
        turn[tree.visits(vectors[k], tree.leaves)] = np.arange(1, tree.leaves + 1)
        turns.append(turn[own[np.argsort(-scores)[: min(neighbours, len(vectors) - 1)]]])
    turns = np.sort(np.concatenate(turns)) if turns else np.zeros(0, int)
    return int(turns[min(len(turns) - 1, int(np.ceil(recall * len(turns))))]) if len(turns) else 1


def usable_vectors(embeddings: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id and v (doubles) of the rows that can take part: a vector that is null, zero, or holds a
    null, infinite or undefined component cannot, nor can a row with a null id."""
    rows = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & sound & F.exists("v", lambda x: x != 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def without_repeats(vectors: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One of each row that repeats an id and a vector. Such rows always meet in one block."""
    _, number, counts = np.unique(ids, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[number] > 1)
    if not len(again):
        return vectors, ids
    kept = counts[number] == 1
    kept[again[np.unique(np.column_stack([number[again], vectors[again]]), axis=0, return_index=True)[1]]] = True
    return vectors[kept], ids[kept]


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, neighbours: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query, its own id, the ids of its best vectors in a block and their scores. Equal
    vectors get equal scores, and of these the smaller ids are kept."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    rough = np.round(queries @ vectors.T, 11)
    for k, own in enumerate(query_ids):
        others = np.flatnonzero(ids != own)
        if len(others) > neighbours:
            row = rough[k, others]
            least = np.partition(row, len(row) - neighbours)[len(row) - neighbours]
            better, equal = others[row > least], others[row == least]
            others = np.concatenate([better, equal[: neighbours - len(better)]])
        yield np.full(len(others), own), ids[others], (vectors[others] * queries[k]).sum(axis=1)


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, neighbours: int = 20, recall: float = RECALL, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The `neighbours` nearest vectors found for each query, by largest inner product: query_id,
    rank (from 1, ties to the smaller id), vec_id and score. A query's own id is no candidate.

    Rows that `usable_vectors` leaves out take no part, nor do queries of another length than most
    vectors. Fewer candidates give fewer rows. Rows that repeat an id and a vector count once.
    """
    work_dir(embeddings.sparkSession)
    rows = usable_vectors(embeddings, id_column, vector)
    asked = usable_vectors(queries, id_column, vector)
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sizes is None:
        return empty
    same_length = F.size("v") == sizes["n"]
    rows, asked = rows.where(same_length), asked.where(same_length)
    sample = np.array([r["v"] for r in bounded_sample(rows, "vec_id", SAMPLE_ROWS).select("v").collect()])
    tree = MeansTree.fit(sample)
    visits = calibrated_visits(tree, sample, neighbours, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.assign(_matrix(batch.column(1))))], ["vec_id", "v", "leaf"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [tree.visits(q, visits, others, neighbours) for q in _matrix(batch.column(1))] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], ["query_id", "q", "leaves"])

    indexed = rows.mapInArrow(place, "vec_id long, v array<double>, leaf long").checkpoint()
    # Ids in each leaf but one, which can be the query's own.
    others = np.zeros(tree.leaves, np.int64)
    for r in indexed.groupBy("leaf").agg(F.count_distinct("vec_id").alias("ids")).collect():
        others[r["leaf"]] = r["ids"] - 1
    asking = (
        asked.mapInArrow(walk, "query_id long, q array<double>, leaves array<long>").select("query_id", "q", F.explode("leaves").alias("leaf")).checkpoint()
    )
    # One row for each leaf; a leaf with many vectors or queries is met block by block.
    blocks = (
        indexed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("vs"))
        .join(asking.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("qs")), "leaf")
    )
    blocks = F.broadcast(blocks)  # as many rows as leaves, whose number the sample bounds

    def dealt(table: DataFrame, key: str, own: str, other: str, names: tuple[str, str]) -> DataFrame:
        mine = F.pmod(F.xxhash64(key), F.col(own)).cast("int").alias(names[0])
        return table.join(blocks, "leaf").select("*", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(names[1])).drop("vs", "qs")

    left = dealt(indexed, "vec_id", "vs", "qs", ("vb", "qb")).groupBy("leaf", "vb", "qb")
    right = dealt(asking, "query_id", "qs", "vs", ("qb", "vb")).groupBy("leaf", "vb", "qb")

    def meet(vectors: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and wanted.num_rows:
            sought = _matrix(wanted["q"]), wanted["query_id"].to_numpy()
            block = without_repeats(_matrix(vectors["v"]), vectors["vec_id"].to_numpy())
            for at in range(0, wanted.num_rows, 200):
                found += best_of(sought[0][at : at + 200], sought[1][at : at + 200], *block, neighbours)
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    met = left.cogroup(right).applyInArrow(meet, "query_id long, vec_id long, score double").distinct()
    ranked = met.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
