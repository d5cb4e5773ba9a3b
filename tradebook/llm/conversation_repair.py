"""Repair of conversations whose turns are blank, repeated, cut short, or in the wrong order of roles.

A repaired conversation is system (at most once, first), then user and assistant in turn, ending with
the assistant. The cheapest edits are found with the block tables of `repair_tables`. They are found on
a slim table without texts, spread over ranges of (conversation, turn), so that a conversation of any
length is shared by many tasks: a range says what it does to the costs behind it and to the state
before it, and the driver composes these answers, a few small numbers for each range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.repair_tables import AFTER_INSERT, DELETE, INSERT, MUST_GO, OTHER, REROLE, ROLES, START, TRUNCATED, repairs, summary, tables
from tradebook.session import work_dir

_BLACK = r"[^\x20\x09-\x0D]"
_WHOLE = r"[.!?][\x20\x09-\x0D]*\z"
_ORDER = ["conv_id", "turn", "role", "text_hash", "copy"]
_GIVEN = np.array([None, None, "user", "assistant"], object)
_PAIRS = np.zeros((OTHER + 1, OTHER + 1), bool)
_PAIRS[[0, 1, 2], [1, 2, 1]] = True  # system user, user assistant, assistant user


def _read(turns: DataFrame) -> DataFrame:
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return rows.withColumn("text_hash", F.unhex(F.md5("text")))


def marked_turns(turns: DataFrame) -> DataFrame:
    """The turns without their texts, but with their first fault: `blank`, `duplicate` (role and text
    have been seen earlier in the conversation) or `truncated` (no mark ends the last sentence)."""
    known = _read(turns).withColumns({"blank": ~F.col("text").rlike(_BLACK), "cut": ~F.col("text").rlike(_WHOLE)})
    counted = known.groupBy("conv_id", "turn", "role", "text_hash", "blank", "cut").count()
    first = counted.groupBy("conv_id", "role", "text_hash").agg(F.min(F.struct("turn")).alias("first"))
    rows = counted.join(first, ["conv_id", "role", "text_hash"]).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "count")))
    again = (F.col("copy") > 1) | ~F.col("turn").eqNullSafe(F.col("first.turn"))
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("cut"), "truncated")
    return rows.select(*_ORDER, fault.alias("fault"))


def _stretches(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray] | None:
    """The rows of one range, where each conversation begins (and the end), role classes and symbols."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return None
    rows = pa.Table.from_batches(held).combine_chunks()
    ids = rows["conv_id"]
    new = np.flatnonzero(pc.not_equal(ids[1:], ids[:-1]).to_numpy()) + 1 if len(ids) > 1 else np.zeros(0, np.int64)
    roles = rows["role"].combine_chunks().dictionary_encode()
    role = np.array([ROLES.find(r[0]) % 4 if r else OTHER for r in roles.dictionary.to_pylist()])[roles.indices.to_numpy()]
    fault = pc.index_in(rows["fault"], pa.array(["blank", "duplicate", "truncated"])).fill_null(3).to_numpy()
    symbols = np.where(fault < 2, MUST_GO, role + (OTHER + 1) * (fault == 2))
    return rows, np.concatenate([[0], new, [len(ids)]]), role, symbols


def _handed_over(ranged: DataFrame) -> dict[tuple[int, int], tuple[int, int, int, bool]]:
    """For each range and its first (0) or last (1) conversation, where it goes on in other ranges: the
    state before it, the vector after it, the role before it (-1: none), and whether it ends here."""
    edges = ranged.groupBy("part").agg(F.min("conv_id"), F.max("conv_id")).orderBy("part").collect()
    shared = {a[2] for a, b in zip(edges, edges[1:]) if a[2] == b[1]}
    if not shared:
        return {}
    wanted = {part: [low in shared, high in shared and high != low] for part, low, high in edges}

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _stretches(batches)
        if found is None:
            return
        rows, bounds, role, symbols = found
        part, out = rows["part"][0].as_py(), []
        for side, at in ((0, 0), (1, len(bounds) - 2)):
            if wanted[part][side]:
                vector, state = summary(symbols[bounds[at] : bounds[at + 1]])
                out.append((part, side, vector.tolist(), state.ravel().tolist(), int(role[bounds[at + 1] - 1])))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["part", "side", "vector", "state", "role"])

    answers = {(r["part"], r["side"]): r for r in ranged.mapInArrow(summarise, "part long, side long, vector array<long>, state array<long>, role long").collect()}
    chains: dict[object, list[tuple[int, int]]] = {}
    for part, low, high in edges:
        for side, name in ((0, low), (1, high)):
            if (part, side) in answers:
                chains.setdefault(name, []).append((part, side))
    handed = {}
    for chain in chains.values():
        after = [0]
        for key in reversed(chain[1:]):
            after.append(answers[key]["vector"][after[-1]])
        state, before = START, -1
        for key, vector in zip(chain, reversed(after)):
            handed[key] = (state, vector, before, key == chain[-1])
            state, before = answers[key]["state"][vector * 4 + state], answers[key]["role"]
    return handed


def planned_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation, in the order of `step`: conv_id, step, edit (K keep, R
    give the other role, D delete, I insert an empty turn), turn, fault, role (as repaired), disorder
    (whether this turn could not follow the one before it), and old_role and text_hash of a turn that stays.

    Edits cost 0, 1, 2 and 5, and a truncated turn that stays costs 5 more. Blank and repeated turns
    must go. Of edits of equal cost, those whose letters come first in ASCII order are taken.
    """
    spark = turns.sparkSession
    work_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        marked_turns(turns)
        .repartitionByRange(partitions, *_ORDER)
        .sortWithinPartitions(*_ORDER)
        .withColumn("part", F.spark_partition_id().cast("long"))
        .checkpoint()
    )
    handed = _handed_over(ranged)
    kind = ranged.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _stretches(batches)
        if found is None:
            return
        rows, bounds, role, symbols = found
        part, count = rows["part"][0].as_py(), len(bounds) - 1
        entry, after, ends, before = np.full(count, START), np.zeros(count, np.int64), np.ones(count, bool), np.roll(role, 1)
        disorder = np.ones(len(role), bool)
        disorder[bounds[:-1]] = False
        for side, at in ((0, 0), (1, count - 1)):
            if (part, side) in handed:
                entry[at], after[at], before[bounds[at]], ends[at] = handed[part, side]
                disorder[bounds[at]] = before[bounds[at]] >= 0
        disorder &= ~_PAIRS[before, role]
        letters, state, last = repairs(symbols, bounds, entry, after)
        # After the last turn of a conversation comes a place for what must still be inserted.
        places = bounds[1:][ends]
        source = np.insert(np.arange(len(role)), places, -1)
        letters, state = np.insert(letters, places, tables().ending[last[ends]]), np.insert(state, places, last[ends])
        sizes = np.char.str_len(letters)
        item = np.repeat(np.arange(len(letters)), sizes)
        turn = np.arange(len(item)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        letter, state = np.array(list("".join(letters)), "U1"), state[item]
        for k in range(int(turn.max(initial=0))):
            state = np.where(turn > k, AFTER_INSERT[state], state)
        source = pa.array(source[item], mask=letter == "I")
        stays = pa.array(source.to_numpy(zero_copy_only=False), pa.int64(), mask=(letter == "I") | (letter == "D"), from_pandas=True)
        old = rows["role"].take(stays)
        given = pa.array(np.where((letter == "I") | (letter == "R"), _GIVEN[AFTER_INSERT[state]], None), pa.string())
        conversation = np.insert(np.arange(len(role)), places, places - 1)[item]
        columns = {
            "conv_id": rows["conv_id"].take(pa.array(conversation)),
            "step": pa.array((part << 33) + np.arange(len(item))),
            "edit": pa.array(letter),
            "turn": rows["turn"].take(source),
            "fault": rows["fault"].take(source),
            "role": pc.coalesce(given, old.combine_chunks()),
            "disorder": pa.chunked_array([pa.array(disorder)]).take(source).fill_null(False),
            "old_role": old,
            "text_hash": rows["text_hash"].take(stays),
        }
        yield from pa.table(columns).to_batches(max_chunksize=20_000)

    schema = f"conv_id {kind}, step long, edit string, turn long, fault string, role string, disorder boolean, old_role string, text_hash binary"
    return ranged.mapInArrow(edit, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit of `planned_edits` with the text that stays: conv_id, step, edit, turn, fault,
    disorder, role and text (both null where the turn is deleted; an inserted turn has an empty text).

    `turns` has conv_id, turn, role and text; its turns are read in their order, nulls first, those
    with equal numbers by role and text. A null role or text is an empty one, a role is known by its
    first letter, and rows without conv_id are left out.
    """
    texts = _read(turns).groupBy("conv_id", F.col("role").alias("old_role"), "text_hash").agg(F.any_value("text").alias("text"))
    joined = planned_edits(turns).join(texts, ["conv_id", "old_role", "text_hash"], "left")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return joined.select("conv_id", "step", "edit", "turn", "fault", "disorder", "role", text.alias("text"))


class _Report:
    """Running totals of one conversation, whose edits come in order."""

    def __init__(self, name):
        self.name, self.low, self.high, self.turns = name, None, None, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.disorder = self.cost = 0
        self.letters: list[str] = []
        self.digest, self.started = hashlib.sha256(), False

    def add(self, edits, turns, faults, disorder, roles, texts) -> None:
        for edit, turn, fault, role, text in zip(edits, turns, faults, roles, texts):
            if turn is not None and turn != self.high:
                self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
            if fault is not None:
                self.faults[fault] += 1
            self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit != "D":
                self.cost += TRUNCATED * (fault == "truncated")
                self.digest.update((("\n" if self.started else "") + f"{role}:{text}").encode())
                self.started = True
        self.disorder += sum(disorder)
        self.letters.append("".join(edits))

    def row(self) -> tuple:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return self.name, gaps, *self.faults.values(), self.disorder, self.cost, "".join(self.letters), self.digest.hexdigest()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of `repaired_turns`: conv_id, gaps (turn numbers missing between the
    first and the last), blank, duplicate and truncated (turns with that fault), illegal (turns that could
    not follow the one before), cost, audit (the letters of the edits) and repaired_sha256 (of the
    repaired turns as role:text, one a line). Texts pass through as a stream: none is held."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, *columns = (c.to_pylist() for c in batch.columns)
            cuts = [0, *(k for k in range(1, len(ids)) if ids[k] != ids[k - 1]), len(ids)]
            done = []
            for a, b in zip(cuts, cuts[1:]):
                if current is None or current.name != ids[a]:
                    done += [] if current is None else [current.row()]
                    current = _Report(ids[a])
                current.add(*(c[a:b] for c in columns))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in current.row()], names)

    partitions = int(repaired.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = repaired.select("conv_id", "edit", "turn", "fault", "disorder", "role", "text", "step").repartition(partitions, "conv_id").sortWithinPartitions("conv_id", "step").drop("step")
    return ordered.mapInArrow(report, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
