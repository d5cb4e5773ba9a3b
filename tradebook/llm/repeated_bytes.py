"""Exact repeats of long strings across a whole corpus, one bucket of them at a time.

Every string of 100 bytes names a place inside it, that of the smallest hash among its strings of 32
bytes. Equal strings name the same place, so repeats always meet in the bucket of that hash, although
only one position in some thirty is ever named.

1. Neighbouring strings that name the same place form a segment. One that equals an earlier segment
   repeats as a whole: copied text is settled here, by hashes of whole segments.
2. Segments that are left over and share a bucket with others are loaded with their bytes, and their
   strings are sorted by hash, document and place, to see which start earlier elsewhere. A few buckets
   make one load. A phrase in very many different surroundings would make a bucket of any size: such
   buckets are cut again by a second, independent hash, which parts the surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.text_arrays import chunks, mix, string_hashes
from tradebook.session import new_output_dir

REPEAT_BYTES = 100
COVER_BYTES = 32
LOAD_ROWS = 50_000
"""Segments that are loaded at once; a bucket with more of them is cut again."""
AGAIN = np.uint64(0x9E3779B97F4A7C15)

CUT_TOGETHER = 1000
"""Large buckets that are cut again by name; if there are more, all buckets are cut again."""

_CONTEXT = "cover long, doc_id long, start int, content binary"
_SEGMENT = "cover long, content long, doc_id long, start int, length int"


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each full window of `width` values, the place of its first smallest one, by doubling."""
    place, size = np.arange(len(values), dtype=np.int32), 1

    def joined(place: np.ndarray, shift: int) -> np.ndarray:
        left, right = place[: len(place) - shift], place[shift:]
        return np.where(values[right] < values[left], right, left)

    while size * 2 <= width:
        place, size = joined(place, size), size * 2
    return joined(place, width - size) if size < width else place


def segments(data: np.ndarray, offsets: np.ndarray, repeat: int = REPEAT_BYTES, cover: int = COVER_BYTES, other: np.uint64 = np.uint64(0)) -> tuple[np.ndarray, ...]:
    """(document, cover value, content hash, start, length in bytes) of each segment of a chunk. Any
    value of `other` but 0 gives other hashes, and so other places."""
    if len(data) < repeat:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = string_hashes(data)
    short = hashes(np.arange(len(data) - cover + 1), cover)
    short = mix(short ^ other) if other else short
    named = first_smallest(short, repeat - cover + 1)
    starts = np.ones(len(named), bool)
    starts[1:] = named[1:] != named[:-1]
    inside = np.zeros(len(named) + 1, np.int64)
    # Strings that start too late in their document would cross into the next one.
    late = np.maximum(offsets[:-1], offsets[1:] - repeat + 1)
    np.add.at(inside, np.minimum(late, len(named)), 1)
    np.add.at(inside, np.minimum(offsets[1:], len(named)), -1)
    whole = np.cumsum(inside)[:-1] == 0
    starts[1:] |= whole[1:] & ~whole[:-1]
    first = np.flatnonzero(starts & whole)
    stops = np.flatnonzero(np.append(starts[1:] | ~whole[1:], True) & whole) + 1
    length = stops - first + repeat - 1
    doc = np.searchsorted(offsets, first, "right") - 1
    content = mix(hashes(first, length) + length.astype(np.uint64))
    return doc, short[named[first]].view(np.int64), content.view(np.int64), first - offsets[doc], length


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of each document. One that equals an earlier one of the same chunk is known to
    repeat and needs no ranking: its cover is null. So a string repeated without end is ranked once."""
    for batch in batches:
        for part, data, offsets in chunks(batch, "text"):
            doc, cover, content, start, length = segments(data, offsets)
            ids = part.column(0).to_numpy()[doc]
            order = np.lexsort((start, ids, content, cover))
            known = np.zeros(len(order), bool)
            known[order[1:]] = (cover[order[1:]] == cover[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(cover, mask=known), pa.array(content), pa.array(ids), pa.array(start, pa.int32()), pa.array(length, pa.int32())],
                ["cover", "content", "doc_id", "start", "length"],
            )


def _rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments that repeat as a whole (cover null), and those of buckets with several contents.

    Rows come sorted by cover, content, document and start. The first row of the last content is
    carried to the next batch, with whether it has been given out."""
    carried, given = None, False
    for batch in batches:
        settled = batch.column(0).is_null()
        if batch.column(0).null_count:
            yield batch.filter(settled)
            batch = batch.filter(pc.invert(settled))
        if not batch.num_rows:
            continue
        if carried is not None:
            batch = pa.Table.from_batches([carried, batch]).combine_chunks().to_batches()[0]
        cover, content = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        new = np.ones(len(cover), bool)
        new[1:] = (cover[1:] != cover[:-1]) | (content[1:] != content[:-1])
        firsts = np.flatnonzero(new)
        same = cover[firsts[1:]] == cover[firsts[:-1]]
        several = np.append(same, False) | np.insert(same, 0, carried is not None and given)
        several[1:] |= same
        out = firsts[several]
        if carried is not None and given:
            out = out[out != 0]
        last_given = bool(several[-1])
        repeated = batch.filter(pa.array(~new))
        if repeated.num_rows:
            yield repeated.set_column(0, "cover", pa.nulls(repeated.num_rows, pa.int64()))
        if len(out):
            yield batch.take(pa.array(out))
        carried, given = batch.slice(int(firsts[-1]), 1), last_given


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed segment of each document."""
    for batch in batches:
        for row in range(batch.num_rows):
            text = batch.column(1)[row].as_py().encode()
            wanted = batch.column(2)[row].values
            cover, start, length = (wanted.field(k) for k in range(3))
            content = [text[a : a + n] for a, n in zip(start.to_pylist(), length.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [cover, pa.array(np.full(len(content), batch.column(0)[row].as_py())), start, pa.array(content, pa.binary())], ["cover", "doc_id", "start", "content"]
            )


def _cut_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of large buckets in smaller parts, each in a bucket of its own and the old one's hash."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            contents = part.column(3).to_pylist()
            offsets = np.concatenate([[0], np.cumsum([len(c) for c in contents])]).astype(np.int64)
            whole = b"".join(contents)
            row, cover, _, start, length = segments(np.frombuffer(whole, np.uint8), offsets, other=AGAIN)
            first = offsets[row] + start
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(mix(cover.view(np.uint64) + part.column(0).to_numpy()[row].view(np.uint64)).view(np.int64)),
                    pa.array(part.column(1).to_numpy()[row]),
                    pa.array(part.column(2).to_numpy()[row] + start, pa.int32()),
                    pa.array([whole[a : a + n] for a, n in zip(first.tolist(), length.tolist())], pa.binary()),
                ],
                ["cover", "doc_id", "start", "content"],
            )


def repeated_parts(docs: np.ndarray, starts: np.ndarray, contents: list[bytes], repeat: int = REPEAT_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, length) of the runs of bytes in the given segments that lie in a string which
    starts earlier in another of them: strings are sorted by their hash, then by document and place."""
    sizes = np.array([len(c) for c in contents])
    begin = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    counts = sizes - repeat + 1
    row = np.repeat(np.arange(len(contents)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    value = string_hashes(np.frombuffer(b"".join(contents), np.uint8))(begin[row] + within, repeat)
    order = np.lexsort((starts[row] + within, docs[row], value))
    again = np.zeros(len(row) + 1, bool)
    equal = value[order[1:]] == value[order[:-1]]
    again[order[1:][equal]] = True
    edge = np.append(row[1:] != row[:-1], True)
    head = again[:-1] & np.insert(~again[:-2] | edge[:-1], 0, True)
    tail = again[:-1] & (~again[1:] | edge)
    first, last = np.flatnonzero(head), np.flatnonzero(tail)
    return row[first], starts[row[first]] + within[first], last - first + repeat


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs among segments; rows come sorted by cover, and no bucket is parted."""

    def run(load: pa.Table) -> pa.RecordBatch:
        docs = load["doc_id"].to_numpy()
        row, start, length = repeated_parts(docs, load["start"].to_numpy(), load["content"].to_pylist())
        return pa.RecordBatch.from_arrays([pa.array(docs[row]), pa.array(start, pa.int32()), pa.array(length, pa.int32())], ["doc_id", "start", "length"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= LOAD_ROWS:
            load = pa.Table.from_batches(waiting)
            cover = load["cover"].to_numpy()
            cut = int(np.searchsorted(cover, cover[-1]))
            if cut:
                yield run(load.slice(0, cut))
                waiting = load.slice(cut).to_batches()
    if waiting:
        yield run(pa.Table.from_batches(waiting))


def _remove(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text without the given runs, and how many runs they make together."""
    change = np.zeros(len(content) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(content, np.uint8)[~gone].tobytes(), int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())


def _loaded(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The given segments with their bytes."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("cover", "start", "length")).alias("wanted"))
    return texts.join(lists, "doc_id").select("doc_id", "text", "wanted").mapInArrow(_contexts, _CONTEXT)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text once every byte is removed that lies in a string of 100 bytes which
    also starts earlier: in a document of smaller id, or earlier in the same one.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept (the bytes left, which may
    cut a character in two). Strings are judged on the texts as given. A null text is an empty one.
    Texts of null id are kept whole and compared with none. Ids should be unique: rows that repeat
    one lose what the document loses, but not to each other.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = ["cover", "content", "doc_id", "start"]
    cut = texts.where("doc_id is not null").mapInArrow(_cut, _SEGMENT)
    path = new_output_dir(spark, "ranked-segments")
    dealt = F.coalesce("cover", F.xxhash64("doc_id", "start"))
    cut.repartition(partitions, dealt).sortWithinPartitions(*order).mapInArrow(_rank, _SEGMENT).drop("content").write.parquet(path)
    ranked = spark.read.schema("cover long, doc_id long, start int, length int").parquet(path)

    left = ranked.where("cover is not null")
    # Few buckets are that large, so it is known before any text is loaded which ones must be cut again.
    large = [r["cover"] for r in left.groupBy("cover").count().where(F.col("count") > LOAD_ROWS).select("cover").limit(CUT_TOGETHER + 1).collect()]
    contexts = _loaded(texts, left.where(~F.col("cover").isin(large)) if 0 < len(large) <= CUT_TOGETHER else left)
    if large:
        again = left.where(F.col("cover").isin(large)) if len(large) <= CUT_TOGETHER else left
        cut_again = _loaded(texts, again).mapInArrow(_cut_again, _CONTEXT)
        contexts = contexts.unionByName(cut_again) if len(large) <= CUT_TOGETHER else cut_again
    parts = contexts.repartition(partitions, "cover").sortWithinPartitions("cover").mapInArrow(_sort_buckets, "doc_id long, start int, length int")
    runs = ranked.where("cover is null").select("doc_id", "start", "length").unionByName(parts)
    lists = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part, rows = batch.slice(at, 64), []
                for content, found in zip(part.column(1), part.column(2)):
                    content = content.as_py().encode()
                    kept, spans = content, 0
                    if found.is_valid:
                        kept, spans = _remove(content, *(found.values.field(k).to_numpy() for k in range(2)))
                    rows.append((len(content), len(content) - len(kept), spans, kept))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                )

    joined = texts.join(lists, "doc_id", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
