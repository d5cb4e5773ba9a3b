"""Near-duplicate documents by a chosen-path similarity join over their word shingles.

1. Each document becomes a set of hashed word shingles and a sketch: the smallest value of the set
   under each of 128 hash functions. Documents with equal sets are one from here on.
2. Several independent trees branch the documents: a node picks one or two sketch places, and a
   document goes to the child named by its value there. The number of children is 1 / threshold on
   average, so that a pair at the threshold is expected to meet in one child of each node that it
   shares. Similar documents meet in some leaf; others part early. A node that is still crowded is
   branched further: documents near its leader stay with the leader, the others go to its children.
3. In a leaf, documents are compared by sketch with its leaders: the first document, and each one
   unlike all leaders so far. A leaf of any size is read as a stream and keeps its leaders only.
   By the triangle inequality, two similar documents are both near the leader of either, so joining
   documents near a leader gives clusters that hold every link.
4. In a cluster the full sets are compared exhaustively, as a product of incidence matrices. A large
   cluster is cut into blocks, each compared with itself and with the cluster's main leaders. That
   joins most of it into one group, and only documents outside this group meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradebook.llm.components import connected_components
from tradebook.llm.text_arrays import chunks, mix, shingle_sets
from tradebook.session import work_dir

SKETCH = 128
COMPARED = 64
TREES = 10
DEPTH = 3
CROWDED = 2000
"""Most documents in a node that is not branched further."""
FURTHER = 4
"""Most levels below `DEPTH`; what is crowded even then is compared with leaders as a stream."""
FURTHER_PLACES = 1.5
LEADERS = 8
"""Documents of a large cluster that are compared with each of its blocks."""
LEADER_LIKENESS = 0.8
CLUSTER_LIKENESS = 0.5
BLOCK_SHINGLES = 1_000_000

_FACTORS = np.random.default_rng(85).integers(1, 2**63, SKETCH, dtype=np.uint64) | np.uint64(1)


def _sketch(values: np.ndarray) -> np.ndarray:
    """The least value of a set under each hash function, for sets of any size in bounded memory."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max)
    for at in range(0, len(values), 4096):
        np.minimum(least, (values[at : at + 4096, None] * _FACTORS).min(axis=0), out=least)
    return mix(least)


def _children(doc: np.ndarray, path: np.ndarray, sketches: np.ndarray, places: float) -> tuple[np.ndarray, np.ndarray]:
    """(document, child) pairs for (document, node) pairs. A node's path fixes which sketch places it
    branches by: floor(places) of them, and one more with the probability that is left."""
    sure, rest = divmod(places, 1)
    docs, paths = [], []
    for k in range(int(sure) + 1):
        draw = mix(path + np.uint64(k + 1))
        taken = np.ones(len(path), bool) if k < sure else (draw >> np.uint64(11)) / 2.0**53 < rest
        place = (mix(draw) % np.uint64(sketches.shape[1])).astype(np.int64)[taken]
        docs.append(doc[taken])
        paths.append(mix(draw[taken] ^ sketches[docs[-1], place]))
    return np.concatenate(docs), np.concatenate(paths)


def leaf_paths(sketches: np.ndarray, likeness: float, trees: int = TREES, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """(document, leaf) pairs of every tree."""
    doc = np.tile(np.arange(len(sketches)), trees)
    path = mix(np.repeat(np.arange(1, trees + 1, dtype=np.uint64), len(sketches)) * np.uint64(0x9E3779B97F4A7C15))
    for _ in range(depth):
        doc, path = _children(doc, path, sketches, 1 / likeness)
    return doc, path


def _signatures(docs: DataFrame, size: int, likeness: float) -> DataFrame:
    """doc_id, n_shingles, the set's two-part hash, a short sketch and the leaves of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                sets = shingle_sets(data, offsets, size)
                counts = np.array([len(s) for s in sets])
                sketches = np.array([_sketch(s) for s in sets])
                whole = np.array([[np.bitwise_xor.reduce(mix(s + np.uint64(7)), initial=0), s.sum(dtype=np.uint64)] for s in sets], np.uint64)
                doc, path = leaf_paths(sketches, likeness)
                order = np.argsort(doc, kind="stable")
                ends = np.searchsorted(doc[order], np.arange(len(sets) + 1)).astype(np.int32)
                short = np.ascontiguousarray((sketches[:, :COMPARED] >> np.uint64(56)).astype(np.uint8))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(counts, pa.int64()),
                        pa.array(whole[:, 0].view(np.int64)),
                        pa.array(whole[:, 1].view(np.int64)),
                        pa.array([row.tobytes() for row in short], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(path[order].view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "h1", "h2", "sketch", "leaves"],
                )

    schema = "doc_id long, n_shingles long, h1 long, h2 long, sketch binary, leaves array<long>"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def _marks(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COMPARED)


def _branch_crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For documents of crowded nodes, each with its node's leader: a row with `leader` for one near it,
    and rows with `leaf`, the children it goes to, for one that the leader cannot stand for."""
    for batch in batches:
        if not batch.num_rows:
            continue
        leaf, ids, leader = (batch.column(k).to_numpy() for k in (0, 1, 3))
        sketch = _marks(batch.column(2))
        like = (sketch == _marks(batch.column(4))).mean(axis=1)
        near, on = np.flatnonzero((like >= CLUSTER_LIKENESS) & (ids != leader)), np.flatnonzero(like < LEADER_LIKENESS)
        doc, child = _children(on, leaf[on].view(np.uint64), sketch.astype(np.uint64), FURTHER_PLACES)
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.nulls(len(near), pa.int64()), pa.array(child.view(np.int64))]),
                pa.array(ids[np.concatenate([near, doc])]),
                pa.concat_arrays([pa.nulls(len(near), pa.binary()), batch.column(2).take(pa.array(doc))]),
                pa.concat_arrays([pa.array(leader[near]), pa.nulls(len(doc), pa.int64())]),
            ],
            ["leaf", "doc_id", "sketch", "leader"],
        )


def _leaves_and_ties(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(leaf, doc_id, sketch) rows after crowded nodes were branched, and links (a, b) of documents to
    the leaders of such nodes, if there were any."""
    leaves, ties = [], []
    for _ in range(FURTHER):
        crowded = rows.groupBy("leaf").count().where(F.col("count") > CROWDED).select("leaf").checkpoint()
        if crowded.isEmpty():
            break
        inside = rows.join(crowded, "leaf")
        leader = inside.groupBy("leaf").agg(F.min_by(F.struct("doc_id", "sketch"), F.xxhash64("doc_id", "leaf")).alias("l"))
        led = inside.join(leader, "leaf").select("leaf", "doc_id", "sketch", F.col("l.doc_id").alias("leader"), F.col("l.sketch").alias("led"))
        parted = led.mapInArrow(_branch_crowded, "leaf long, doc_id long, sketch binary, leader long").checkpoint()
        leaves.append(rows.join(crowded, "leaf", "left_anti"))
        ties.append(parted.where("leader is not null").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
        rows = parted.where("leader is null").select("leaf", "doc_id", "sketch")
    return reduce(DataFrame.unionByName, leaves, rows), reduce(DataFrame.unionByName, ties) if ties else None


class _Leaf:
    """The leaders of one leaf, and which of them have been tied together."""

    def __init__(self, name: int | None = None):
        self.name, self.ids, self.tie = name, [], []
        self.marks: list[np.ndarray] = []

    def _top(self, k: int) -> int:
        while self.tie[k] != k:
            k = self.tie[k]
        return k

    def links(self, ids: np.ndarray, sketch: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ties new documents to a leader near them, and leaders near one document to each other:
        never more links than documents and leaders."""
        alone, first, k = np.ones(len(ids), bool), np.full(len(ids), -1), 0
        while k < len(self.ids) or alone.any():
            if k == len(self.ids):
                new = int(alone.argmax())
                self.ids.append(int(ids[new]))
                self.marks.append(sketch[new])
                self.tie.append(k)
            like = (sketch == self.marks[k]).mean(axis=1)
            near = like >= CLUSTER_LIKENESS
            for other in np.unique(first[near & (first >= 0)]):
                mine, theirs = self._top(k), self._top(int(other))
                if mine != theirs:
                    self.tie[mine] = theirs
                    yield self.ids[k], self.ids[other]
            first[near & (first < 0)] = k
            alone &= like < LEADER_LIKENESS
            k += 1
        yield from ((int(a), self.ids[b]) for a, b in zip(ids, first) if a != self.ids[b])


def _near_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of documents to the leaders of their leaf; rows come sorted by leaf."""
    leaf = _Leaf()
    for batch in batches:
        if not batch.num_rows:
            continue
        leaves, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        sketch = _marks(batch.column(2))
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(leaves)) + 1, [len(leaves)]])
        # A leaf with one row links nothing, but the first and the last may go on in other batches.
        live = np.diff(cuts) > 1
        live[[0, -1]] = True
        found: set[tuple[int, int]] = set()
        for k in np.flatnonzero(live):
            rows = slice(cuts[k], cuts[k + 1])
            if leaves[cuts[k]] != leaf.name:
                leaf = _Leaf(leaves[cuts[k]])
            found.update(leaf.links(ids[rows], sketch[rows]))
        if found:
            a, b = zip(*sorted(found))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def similar_pairs(sets: list[np.ndarray], likeness: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of index pairs (i < j) whose sets share at least likeness[0] / likeness[1] of their
    union, from exact intersection sizes."""
    sizes = np.array([len(s) for s in sets])
    doc = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    doc, column = doc[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    width = max(1, 4_000_000 // len(sets))
    rows = max(1, 4_000_000 // len(sets))
    columns = int(shared.sum())
    for top in range(0, len(sets), rows):
        common = np.zeros((min(rows, len(sets) - top), len(sets)), np.float64)
        for left in range(0, columns, width):
            a, b = np.searchsorted(column, [left, left + width])
            present = np.zeros((len(sets), min(width, columns - left)), np.float32)
            present[doc[a:b], column[a:b] - left] = 1
            common += present[top : top + rows] @ present.T
        union = sizes[top : top + rows, None] + sizes - common
        i, j = np.nonzero(likeness[1] * common >= likeness[0] * union)
        i += top
        yield i[i < j], j[i < j]


def _forest(sets: list[np.ndarray], ids: np.ndarray, likeness: tuple[int, int]) -> list[tuple[int, int]]:
    """Links that join each component found among the given sets to its smallest id."""
    root = np.arange(len(sets))
    for i, j in similar_pairs(sets, likeness):
        while len(i):
            low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
            apart = low != high
            i, j = i[apart], j[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root != root[root]).any():
                root = root[root]
    return [(int(ids[k]), int(ids[r])) for k, r in enumerate(root) if k != r]


def _linked_in_clusters(texts: DataFrame, clusters: DataFrame, links: DataFrame, shingle_words: int, likeness: tuple[int, int]) -> DataFrame:
    """(node, root) of the documents that are linked by their full sets, given the clusters (node, root,
    n_shingles) that hold all links, and the links to leaders that made them."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.select(["doc_id", "text"])
        sets = [s for batch in table.combine_chunks().to_batches() for _, data, offsets in chunks(batch, "text") for s in shingle_sets(data, offsets, shingle_words)]
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        found = _forest([sets[k] for k in order], ids[order], likeness)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    def compared(members: DataFrame) -> DataFrame:
        """Links within each (root, i, j) of `members`."""
        return members.join(texts, "doc_id").groupBy("root", "i", "j").applyInArrow(compare, "a long, b long")

    def block(blocks: str) -> F.Column:
        return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")

    counted = clusters.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    large = counted.where("blocks > 1").checkpoint()
    own = clusters.join(counted, "root").select(F.col("node").alias("doc_id"), "root", block("blocks").alias("i"), F.lit(0).alias("j"))
    if large.isEmpty():
        return connected_components(compared(own))
    leading = links.groupBy(F.col("b").alias("node")).count().join(clusters.join(large, "root"), "node")
    leading = leading.withColumn("place", F.row_number().over(Window.partitionBy("root").orderBy(F.desc("count"), "node"))).where(F.col("place") <= LEADERS)
    everywhere = leading.select(F.col("node").alias("doc_id"), "root", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"), F.lit(0).alias("j"))
    joined = connected_components(compared(own.unionByName(everywhere).distinct()))

    # A large cluster's biggest group needs no more links within itself; all others meet everything.
    groups = (
        clusters.join(large.select("root"), "root")
        .join(joined.select("node", F.col("root").alias("part")), "node", "left")
        .withColumn("part", F.coalesce("part", "node"))
        .checkpoint()
    )
    parts = groups.groupBy("root", "part").agg(F.sum("n_shingles").alias("n"))
    main = parts.groupBy("root").agg(
        F.max_by("part", F.struct("n", "part")).alias("main"),
        F.ceil(F.max("n") / BLOCK_SHINGLES).cast("int").alias("main_blocks"),
        F.ceil((F.sum("n") - F.max("n")) / BLOCK_SHINGLES).cast("int").alias("other_blocks"),
    )
    apart, last = F.col("part") != F.col("main"), F.col("other_blocks") + F.col("main_blocks") - 1
    rest = (
        groups.join(main.where("other_blocks > 0"), "root")
        .withColumn("own", F.when(apart, block("other_blocks")).otherwise(F.col("other_blocks") + block("main_blocks")))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.when(apart, last).otherwise(F.col("other_blocks") - 1))))
        .select(F.col("node").alias("doc_id"), "root", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"))
    )
    return connected_components(joined.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(compared(rest)))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, likeness: tuple[int, int] = (80, 100), id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of documents linked by a shared part of their word shingles.

    Two documents are linked when their intersection is at least likeness[0] / likeness[1] of their
    union; case (A-Z) is ignored and white space separates words. Returns doc_id, n_shingles and
    component_id, the smallest id that a document reaches, for each row of `docs`.

    A null or empty text has no shingles and links with nothing; a text with fewer words than a
    shingle is one shingle. Rows that repeat an id share its component; a row with a null id has a
    null component. An empty table gives an empty result. Other columns are not read.

    A pair exactly at the threshold never meets in ten trees about once in 30,000, or once in 1,500 if
    its nodes are crowded down to the last level. Where a leader stands for a document, the estimate of
    their likeness can lose another few in 10,000. Pairs above the threshold are lost less often.
    """
    work_dir(docs.sparkSession)
    ratio = likeness[0] / likeness[1]
    signed = _signatures(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text")), shingle_words, ratio).checkpoint()
    first = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("h1", "h2", "n_shingles").agg(F.min_by(F.struct("doc_id", "sketch", "leaves"), "doc_id").alias("d"))
        .checkpoint()
    )
    leaves, ties = _leaves_and_ties(first.select(F.explode("d.leaves").alias("leaf"), "d.doc_id", "d.sketch"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = leaves.repartition(partitions, "leaf").sortWithinPartitions("leaf").mapInArrow(_near_leaders, "a long, b long")
    links = (links if ties is None else links.unionByName(ties)).checkpoint()
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sizes = first.select(F.col("d.doc_id").alias("node"), "n_shingles")
    roots = _linked_in_clusters(texts, connected_components(links).join(sizes, "node").checkpoint(), links, shingle_words, likeness)
    same = first.select("h1", "h2", "n_shingles", F.col("d.doc_id").alias("first"))
    return (
        signed.select("doc_id", "n_shingles", "h1", "h2")
        .join(same, ["h1", "h2", "n_shingles"], "left")
        .join(roots, F.col("first") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "first", "doc_id")).alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """`docs` without those whose group holds a smaller id; parameters as for `near_duplicates`.

    Rows with a null id stay."""
    key = options.get("id_column", "doc_id")
    repeated = near_duplicates(docs, **options).where("component_id < doc_id").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(repeated, key, "left_anti")
