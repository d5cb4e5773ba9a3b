"""Exact similarity join of documents by the Jaccard likeness of their word n-grams.

1. Documents with equal sets of n-grams are one from here on.
2. Two sets that are alike enough must share one of their first few n-grams, in any order that all sets
   keep to (those that many documents hold come last). Each of these n-grams names a tile, parted into
   bands of similar size, as sets of very different sizes are never alike.
3. In a tile, sets are compared by signatures: bitmaps in which each n-gram flips one bit. Two bitmaps
   differ in no more bits than the sets do in n-grams, so counting bits bounds the overlap from above.
4. Pairs that the bound lets through are checked exactly, by intersecting the sorted sets.

A large group of near copies would fill its tiles with pairs. So documents are first linked to the
smallest id with the same least hash, and pairs that such links already connect are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.components import connected_components
from tradebook.llm.text_arrays import chunks, mix, shingle_sets
from tradebook.session import work_dir

LISTED_SHINGLES = 100_000
"""Most n-grams that are put last for being common. The rest are in order of their hash: that changes
how large tiles are, never what is found."""
PICKS = 4
BITMAP_BITS = (1024, 32_768)
"""Narrowest and widest bitmap. In a narrow one, members often undo each other's flips, and sets just below
the limit pass for alike; short documents get more bits than members, as that costs little."""
TILE_BITS = 8192
"""Widest bitmap that goes to the tiles; pairs that it lets through are tried with the whole ones."""
TILE_ROWS = 20_000
"""Documents of a tile that are compared at once; a larger tile is compared block by block."""
BROADCAST_IDS = 500_000

_FACTORS = np.random.default_rng(13).integers(1, 2**63, PICKS, dtype=np.uint64) | np.uint64(1)
_BIT_COUNT = np.array([bin(k).count("1") for k in range(256)], np.uint8)


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The n-grams that most documents hold, rarest first. Each task reports those that it meets in one
    document out of 500; the reports are added up over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                values, counts = np.unique(np.concatenate(shingle_sets(data, offsets, size)), return_counts=True)
                often = counts >= max(4, part.num_rows // 500)
                yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["shingle", "held"])

    held = docs.select("text").mapInArrow(count, "shingle long, held long").groupBy("shingle").agg(F.sum("held").alias("held"))
    most = held.orderBy(F.desc("held"), "shingle").limit(LISTED_SHINGLES).collect()
    return np.array([r["shingle"] for r in reversed(most)], np.int64).view(np.uint64)


def bitmap(values: np.ndarray) -> bytes:
    """The signature of a set: as many bits as it has members or more, up to the widest, each flipped by some of them."""
    bits = min(max(1 << (len(values) - 1).bit_length(), BITMAP_BITS[0]), BITMAP_BITS[1])
    return np.packbits(np.bincount((values % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def folded(bitmaps: list[bytes], bits: int = BITMAP_BITS[1]) -> np.ndarray:
    """Bitmaps as rows of equal width, that of the narrowest or `bits`: a wider one is folded, as its
    halves count the same members."""
    width, rows = min(bits // 8, *map(len, bitmaps)), []
    for content in bitmaps:
        row = np.frombuffer(content, np.uint8)
        while len(row) > width:
            row = row[: len(row) // 2] ^ row[len(row) // 2 :]
        rows.append(row)
    return np.array(rows)


def may_be_alike(sizes: tuple[np.ndarray, np.ndarray], differing: np.ndarray, likeness: tuple[int, int]) -> np.ndarray:
    """Whether two sets can be alike enough, if they differ in at least so many members."""
    total = sizes[0] + sizes[1]
    overlap = np.minimum((total - differing) // 2, np.minimum(*sizes))
    return likeness[1] * overlap >= likeness[0] * (total - overlap)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a two-part hash of the set, its least values under PICKS hash functions, its
    bitmap, and the same folded for the tiles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                sets = shingle_sets(data, offsets, size)
                whole = np.array([[np.bitwise_xor.reduce(mix(s + np.uint64(7)), initial=0), s.sum(dtype=np.uint64)] for s in sets], np.uint64)
                least = [[(s * f).min() for f in _FACTORS] if len(s) else [] for s in sets]
                bits = [bitmap(s) if len(s) else b"" for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *(pa.array(whole[:, k].view(np.int64)) for k in range(2)),
                        pa.array([np.array(x, np.uint64).view(np.int64) for x in least], pa.list_(pa.int64())),
                        pa.array(bits, pa.binary()),
                        pa.array([folded([b], TILE_BITS)[0].tobytes() for b in bits], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "h1", "h2", "least", "bits", "mark"],
                )

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, h1 long, h2 long, least array<long>, bits binary, mark binary")


def _tiles(docs: DataFrame, size: int, likeness: tuple[int, int]) -> DataFrame:
    """doc_id and tile: the first n-grams of each document, as many as may be missing from a set that is
    alike enough, and one more."""
    common = common_shingles(docs, size)
    by_value = np.argsort(common)
    known = common[by_value]

    def first_few(values: np.ndarray) -> np.ndarray:
        count = len(values) - -(-likeness[0] * len(values) // likeness[1]) + 1
        if len(known) and len(values):
            at = np.minimum(np.searchsorted(known, values), len(known) - 1)
            rank = np.where(known[at] == values, by_value[at] + 1, 0)
            values = values[np.argsort(rank, kind="stable")]
        return values[:count].view(np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "text"):
                tiles = [first_few(s) for s in shingle_sets(data, offsets, size)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tiles, pa.list_(pa.int64()))], ["doc_id", "tiles"])

    return docs.mapInArrow(place, "doc_id long, tiles array<long>").select("doc_id", F.explode("tiles").alias("tile"))


def _leader_pairs(sets: DataFrame) -> DataFrame:
    """Each set with the smallest id that shares one of its least values."""
    picked = sets.select("doc_id", F.posexplode("least").alias("pick", "value"))
    leaders = picked.groupBy("pick", "value").agg(F.min("doc_id").alias("leader"), F.count("*").alias("held")).where("held > 1")
    return picked.join(leaders, ["pick", "value"]).where("doc_id != leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()


def _within_bound(pairs: DataFrame, sets: DataFrame, likeness: tuple[int, int]) -> DataFrame:
    """Those pairs whose bitmaps leave it open that they are alike enough."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b, sizes, others, bits, theirs = batch.columns
                differing = np.array([_BIT_COUNT[np.bitwise_xor(*folded(list(x)))].sum(dtype=np.int64) for x in zip(bits.to_pylist(), theirs.to_pylist())])
                kept = pa.array(may_be_alike((sizes.to_numpy(), others.to_numpy()), differing, likeness))
                yield pa.RecordBatch.from_arrays([a.filter(kept), b.filter(kept)], ["a", "b"])

    own, other = (sets.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    ratio = likeness[1] * F.least("n_a", "n_b") >= likeness[0] * F.greatest("n_a", "n_b")
    joined = pairs.join(own, "a").join(other, "b").where(ratio)
    return joined.select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(bound, "a long, b long")


def tile_pairs(tile: np.ndarray, doc: np.ndarray, group: np.ndarray, sizes: np.ndarray, bits: list[bytes], likeness: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of documents that may be alike, among those that share a tile and are of different groups.

    `tile` and `doc` name the tiles of the documents, which are numbered; the others have a value for
    each document. All rows advance together, each to its next partner, and skip their own group."""
    order = np.lexsort((group[doc], tile))
    tile, doc = tile[order], doc[order]
    ends = np.searchsorted(tile, tile, "right")
    change = np.flatnonzero(np.append((tile[1:] != tile[:-1]) | (group[doc[1:]] != group[doc[:-1]]), True)) + 1
    partner = change[np.searchsorted(change, np.arange(len(tile)), "right")]
    width = np.array([len(b) for b in bits])
    maps = {}
    for w in np.unique(width):  # documents of at least that width, folded to it
        wide = np.flatnonzero(width >= w)
        place = np.full(len(bits), -1)
        place[wide] = np.arange(len(wide))
        maps[w] = place, folded([bits[k] for k in wide], int(w) * 8)
    row, found = np.arange(len(tile)), []
    while True:
        going = partner < ends[row]
        row, partner = row[going], partner[going]
        if not len(row):
            break
        a, b = doc[row], doc[partner]
        close = may_be_alike((sizes[a], sizes[b]), np.abs(sizes[a] - sizes[b]), likeness)
        a, b = a[close], b[close]
        narrow = np.minimum(width[a], width[b])
        for w in np.unique(narrow):
            x, y = a[narrow == w], b[narrow == w]
            place, rows = maps[w]
            for at in range(0, len(x), 50_000):
                one, other = x[at : at + 50_000], y[at : at + 50_000]
                differing = _BIT_COUNT[rows[place[one]] ^ rows[place[other]]].sum(axis=1, dtype=np.int64)
                fits = may_be_alike((sizes[one], sizes[other]), differing, likeness)
                found.append((one[fits], other[fits]))
        partner = partner + 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _tiled_pairs(tiles: DataFrame, sets: DataFrame, likeness: tuple[int, int]) -> DataFrame:
    """Pairs of sets in different groups that meet in a tile and may be alike."""
    partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A band is a trifle wider than likeness allows, so partners are in the same band or the next one.
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / float(-np.log(likeness[0] / likeness[1]) * (1 + 1e-9)))
    placed = tiles.where("doc_id is not null and tile is not null").repartition(partitions, "tile")
    # Most n-grams are found in one document only, and meet nothing.
    shared = placed.groupBy("tile").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high").select("tile")
    met = placed.join(shared, "tile").join(sets.select("doc_id", "group", band.alias("band")), "doc_id")
    banded = met.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    blocks = banded.groupBy("tile", "band").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("blocks"), F.min("group").alias("low"), F.max("group").alias("high"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (
        banded.join(blocks.where("low != high"), ["tile", "band"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("tile", "band", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "doc_id")
    )
    # Tiles are dealt to bins, and a document's bitmap goes once to each bin that has one of its tiles.
    packed = dealt.groupBy(F.pmod("tile", F.lit(partitions)).alias("bin"), "doc_id").agg(F.collect_set("tile").alias("tiles"))
    binned = packed.join(sets.select("doc_id", "group", "n_shingles", "mark"), "doc_id").select("bin", "doc_id", "group", "n_shingles", "mark", "tiles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(rows: pa.Table) -> pa.RecordBatch:
            ids, group, sizes = (rows[k].to_numpy() for k in ("doc_id", "group", "n_shingles"))
            tiles = rows["tiles"].combine_chunks()
            doc = np.repeat(np.arange(len(ids)), tiles.value_lengths().to_numpy())
            found = tile_pairs(tiles.flatten().to_numpy(), doc, group, sizes, rows["mark"].to_pylist(), likeness)
            ends = np.sort(np.column_stack([ids[x] for x in found]), axis=1)
            a, b = np.unique(ends, axis=0).T
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        waiting: list[pa.RecordBatch] = []  # of one bin, a small part of all tiles
        for batch in batches:
            bins = batch.column(0).to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(bins)) + 1, [len(bins)]])
            for first, last in zip(cuts[:-1], cuts[1:]):
                if last > first:
                    if waiting and waiting[0].column(0)[0].as_py() != bins[first]:
                        yield pairs(pa.Table.from_batches(waiting))
                        waiting = []
                    waiting.append(batch.slice(first, last - first))
        if waiting:
            yield pairs(pa.Table.from_batches(waiting))

    return binned.repartition(partitions, "bin").sortWithinPartitions("bin").mapInArrow(compare, "a long, b long").distinct()


def alike_pairs(pairs: DataFrame, texts: DataFrame, size: int, likeness: tuple[int, int]) -> DataFrame:
    """Those pairs (a, b) whose sets are alike enough, by exact intersection of the sorted sets."""
    pairs = pairs.checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    few = pairs.count() * 2 <= BROADCAST_IDS
    needed = texts.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")
    first = needed.select(F.col("doc_id").alias("a"), F.col("text").alias("text"))
    second = needed.select(F.col("doc_id").alias("b"), F.col("text").alias("other"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine, theirs = ([s for _, data, offsets in chunks(batch, name) for s in shingle_sets(data, offsets, size)] for name in ("text", "other"))
            kept = []
            for x, y in zip(mine, theirs):
                overlap = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(likeness[1] * overlap >= likeness[0] * (len(x) + len(y) - overlap))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.join(first, "a").join(second, "b").select("a", "b", "text", "other").mapInArrow(check, "a long, b long")


def joined_documents(docs: DataFrame, shingle_words: int = 5, likeness: tuple[int, int] = (80, 100), id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents that are linked by likeness: doc_id, n_shingles and component_id, the smallest
    id that links lead to, for each row of `docs`.

    Two documents are linked if the intersection of their sets of word n-grams is at least likeness[0] /
    likeness[1] of the union. White space separates words, and case (A-Z) is ignored. No link is missed.

    A text with fewer words than an n-gram is one n-gram; a null or empty text has none and links with
    nothing. Rows that repeat an id should repeat its text. A row with a null id has a null component.
    """
    work_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = _signatures(texts, shingle_words).checkpoint()
    one = signed.where("n_shingles > 0 and doc_id is not null").groupBy("h1", "h2", "n_shingles").agg(F.min_by(F.struct("doc_id", "least", "bits", "mark"), "doc_id").alias("one"))
    sets = one.select("h1", "h2", "n_shingles", "one.*").checkpoint()
    near = alike_pairs(_within_bound(_leader_pairs(sets), sets, likeness), texts, shingle_words, likeness).checkpoint()
    groups = connected_components(near).select(F.col("node").alias("doc_id"), F.col("root").alias("group"))
    grouped = sets.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    met = _tiled_pairs(_tiles(texts, shingle_words, likeness), grouped, likeness)
    far = alike_pairs(_within_bound(met, sets, likeness), texts, shingle_words, likeness)
    roots = connected_components(near.unionByName(far)).select(F.col("node").alias("doc_id"), "root")
    found = sets.join(roots, "doc_id", "left").select("h1", "h2", "n_shingles", F.coalesce("root", "doc_id").alias("root"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return signed.select("doc_id", "n_shingles", "h1", "h2").join(found, ["h1", "h2", "n_shingles"], "left").select("doc_id", "n_shingles", component.alias("component_id"))
