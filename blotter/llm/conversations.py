"""Repair the turn structure of conversations with as few edits as possible.

A sound conversation may open with a system turn and then alternates between user
and assistant, ending with the assistant.  Turns are kept, given another role or
deleted, and empty turns are inserted.  The cheapest edits follow from the cost of
finishing a conversation from each turn on, worked out backwards (Viterbi).

Long conversations are cut into chunks that are worked out at the same time.  A
chunk that isn't the last starts from guessed costs.  Costs that differ by a constant
lead to the same edits, and after a few turns they hardly ever differ otherwise; so
only chunks whose guess was wrong by more than a constant run again, until none is
left.  Each chunk is then traced from the state in which the one before it ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from blotter.functions.digest import row_digest
from blotter.session import new_work_dir

CHUNK_TURNS = 10_000
CHUNK_BYTES = 4 << 20
BATCH_BYTES = 16 << 20
SPACE = " \t\n\v\f\r"

DELETE, INSERT, RELABEL = 3, 2, 2  # costs of the edits; keeping is free
TRUNCATED = 1  # added for a turn that stays though its text breaks off

# What a conversation can be at: its start, or after a turn of one of these roles.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that edits may put next, and what finishing costs from there.
NEXT = (USER, USER, ASSISTANT, USER)
FINISH = (0, 2 * INSERT, INSERT, 0)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
# Initials of roles that may follow as they are, and where they lead.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
SOUND_PAIRS = ("su", "ua", "au")

# A turn is written as two letters: its role's initial (or x), and its first fault.
FINE, BLANK, DUPLICATE, BROKEN = ".", "b", "d", "t"

SOLVED = ("conv_id long, chunk long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,"
          " turns array<struct<role: string, text: string>>")


def turn_letters(role: str, text: str, seen: bool) -> str:
    text = text.strip(SPACE)
    fault = BLANK if not text else DUPLICATE if seen else FINE if text[-1] in ".!?" else BROKEN
    return (role[:1] if role[:1] in ("s", "u", "a") else "x") + fault


@lru_cache(maxsize=1 << 16)
def _choices(turn: str, after: tuple[int, ...]) -> tuple[tuple[int, str, int], ...]:
    """For each state the least cost before a turn, the edit that comes first (the
    first in ASCII order of those that cost the same), and where it leads."""
    role, fault = turn
    stays = TRUNCATED * (fault == BROKEN)
    found = []
    for state in range(4):
        options = [(DELETE + after[state], "D", state)]
        if fault not in (BLANK, DUPLICATE):
            if role in FOLLOWS[state]:
                to = FOLLOWS[state][role]
                options.append((stays + after[to], "K", to))
            options.append((RELABEL + stays + after[NEXT[state]], "R", NEXT[state]))
        found.append(min(options))
    for _ in range(4):  # no cheapest edits insert more than twice in a row
        found = [min(found[s], (INSERT + found[NEXT[s]][0], "I", NEXT[s])) for s in range(4)]
    return tuple(found)


def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs less their smallest, so that those that differ by a constant are equal."""
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1 << 12)
def costs_before(turns: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of finishing from before a chunk, by state, less their smallest."""
    for i in range(len(turns) - 2, -1, -2):
        after = _level(tuple(c[0] for c in _choices(turns[i:i + 2], after)))
    return after


@lru_cache(maxsize=1 << 12)
def trace(turns: str, after: tuple[int, ...], last: bool) -> tuple[tuple[str, int, int], ...]:
    """The edits of a chunk from each state, where they end, and their cost."""
    steps = []
    for i in range(len(turns) - 2, -1, -2):
        steps.append(_choices(turns[i:i + 2], after))
        after = _level(tuple(c[0] for c in steps[-1]))
    found = []
    for state in range(4):
        edits, cost = [], 0
        for i, step in enumerate(reversed(steps)):
            while True:
                _, edit, to = step[state]
                edits.append(edit)
                cost += {"D": DELETE, "I": INSERT, "R": RELABEL, "K": 0}[edit]
                state = to
                if edit != "I":
                    cost += TRUNCATED * (edit != "D" and turns[2 * i + 1] == BROKEN)
                    break
        while last and FINISH[state]:
            edits.append("I")
            cost, state = cost + INSERT, NEXT[state]
        found.append(("".join(edits), state, cost))
    return tuple(found)


def apply_edits(roles: list[str], texts: list[str], edits: str, state: int) -> list[tuple[str, str]]:
    """The repaired turns of a chunk that is entered in ``state``."""
    out, i = [], 0
    for edit in edits:
        if edit == "K":
            out.append((roles[i], texts[i]))
            state = FOLLOWS[state][roles[i][0]]
        elif edit != "D":
            state = NEXT[state]
            out.append((ROLE_NAMES[state], texts[i] if edit == "R" else ""))
        i += edit != "I"
    return out


def _chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Sorted turns as chunks of one conversation each, numbered in their order."""
    names = ["conv_id", "chunk", "turns", "roles", "texts"]
    number, size, waiting = TaskContext.get().partitionId() << 33, 0, 0
    done, chunk = [], None

    def flush() -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.string())]
        columns = list(zip(*done))
        columns[2] = ["".join(t) for t in columns[2]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        for conv, role, text, copies, seen in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "role", "text", "copies", "seen"))):
            for copy in range(copies):
                if chunk is None or chunk[0] != conv or len(chunk[2]) >= most or size > CHUNK_BYTES:
                    if waiting > BATCH_BYTES:
                        yield flush()
                        done, waiting = [], 0
                    chunk, size, number = (conv, number, [], [], []), 0, number + 1
                    done.append(chunk)
                again = seen or copy > 0
                chunk[2].append(turn_letters(role, text, again))
                chunk[3].append(role)
                # The text of a duplicate is never used again.
                chunk[4].append("" if again else text)
                size += len(text) * (not again) + 64
                waiting += len(text) * (not again) + 64
    if done:
        yield flush()


def _cut(turns: DataFrame, most: int) -> DataFrame:
    """Turns (conv_id, turn, role, text) in order, as chunks in a written table."""
    said = row_digest(["conv_id", "role", "text"])
    rows = (turns.where("conv_id IS NOT NULL")
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                    *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("said", said))
    first = rows.groupBy("said").agg(F.min(F.struct("turn")).alias("first"))
    order = ["conv_id", "turn", "role"]
    marked = rows.join(first, "said").withColumn("seen", ~F.col("turn").eqNullSafe(F.col("first.turn")))
    ordered = (marked.repartitionByRange(*order, F.substring("text", 1, 50)).sortWithinPartitions(*order, "text")
               .select("conv_id", "role", "text", "copies", "seen"))
    path = new_work_dir(turns.sparkSession, "conversation-chunks")
    ordered.mapInArrow(lambda batches: _chunks(batches, most), "conv_id long, chunk long, turns string,"
                       " roles array<string>, texts array<string>").write.parquet(path)
    return turns.sparkSession.read.parquet(path)


@F.arrow_udf(ArrayType(IntegerType()))
def _costs_before(turns: pa.Array, after: pa.Array) -> pa.Array:
    return pa.array([t and costs_before(t, tuple(a)) for t, a in zip(turns.to_pylist(), after.to_pylist())],
                    pa.list_(pa.int32()))


@F.arrow_udf(ArrayType(IntegerType()))
def _ends(turns: pa.Array, after: pa.Array, last: pa.Array) -> pa.Array:
    return pa.array([[end for _, end, _ in trace(t, tuple(a), z)] for t, a, z in zip(
        turns.to_pylist(), after.to_pylist(), last.to_pylist())], pa.list_(pa.int32()))


def _settle(chunks: DataFrame) -> DataFrame:
    """For each chunk, whether it is its conversation's last, and the costs after it
    as far as they matter.

    A pass hands each chunk the costs found before the next one.  It ends at the
    latest after as many passes as the longest conversation has chunks."""
    spark = chunks.sparkSession
    along = Window.partitionBy("conv_id").orderBy("chunk")
    finish, guess = (F.array(*map(F.lit, c)) for c in (FINISH, (0,) * 4))
    state = (chunks.select("conv_id", "chunk", "turns").withColumn("last", F.lead("chunk").over(along).isNull())
             .withColumn("after", F.when(F.col("last"), finish).otherwise(guess))
             .withColumn("before", _costs_before("turns", "after")))
    while True:
        path = new_work_dir(spark, "conversation-costs")
        state.write.parquet(path)
        state = spark.read.parquet(path).withColumn("told", F.coalesce(F.lead("before").over(along), "after"))
        wrong = F.col("told") != F.col("after")
        if state.where(wrong).isEmpty():
            return state.select("conv_id", "chunk", "turns", "after", "last")
        again = _costs_before(F.when(wrong, F.col("turns")), "told")
        state = state.withColumn("before", F.coalesce(again, "before")).withColumn("after", F.col("told")).drop("told")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, batch.num_rows, 256):
            rows = []
            for r in batch.slice(a, 256).to_pylist():
                turns, state = r["turns"], r["state"]
                edits, _, cost = trace(turns, tuple(r["after"]), r["last"])[state]
                initials, faults = (r["initial_before"] or "") + turns[::2], turns[1::2]
                illegal = sum(initials[i:i + 2] not in SOUND_PAIRS for i in range(len(initials) - 1))
                fixed = [{"role": x, "text": y} for x, y in apply_edits(r["roles"], r["texts"], edits, state)]
                rows.append((r["conv_id"], r["chunk"], *map(faults.count, (BLANK, DUPLICATE, BROKEN)), illegal, cost,
                             edits, fixed))
            types = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
            names = ["conv_id", "chunk", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def repair_chunks(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Repair conversations given as turns (conv_id, turn, role, text).

    Turns count in the order of turn, NULL first, then role and text.  A NULL role or
    text counts as one space; turns without a conv_id are left out.  Blank turns and
    those whose role and text came before are deleted.  Other columns are ignored, and
    texts of any length are used whole.

    Returns the chunks of every conversation in ascending order of chunk: conv_id,
    chunk, its blank, duplicate and truncated turns (the first fault of each), illegal
    (neighbouring roles that may not follow each other), cost, audit (the edits'
    initials: Keep, Rerole, Delete, Insert) and turns, the repaired turns.  Of edits that
    cost the same, the first in ASCII order are taken.

    Chunks and costs are kept in new folders below ``spark.checkpoint.dir``."""
    chunks = _cut(turns, chunk_turns)
    known = _settle(chunks).withColumn("ends", _ends("turns", "after", "last"))
    earlier = Window.partitionBy("conv_id").orderBy("chunk")
    entered = F.aggregate(F.collect_list("ends").over(earlier.rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(START), lambda state, ends: ends[state])
    initial = F.lag(F.substring("turns", -2, 1)).over(earlier)
    solved = known.withColumns({"state": entered, "initial_before": initial}).drop("ends", "turns", "conv_id")
    return chunks.join(solved, "chunk").mapInArrow(_repaired, SOLVED)


def repaired_turns(chunks: DataFrame) -> DataFrame:
    """The repaired turns one by one: conv_id, chunk, position in it, role and text."""
    return chunks.select("conv_id", "chunk", F.posexplode("turns").alias("position", "turn")).select(
        "conv_id", "chunk", "position", "turn.role", "turn.text")


def summarise_repairs(chunks: DataFrame) -> DataFrame:
    """Faults, cost and audit of each whole conversation."""
    edits = F.sort_array(F.collect_list(F.struct("chunk", "audit")))
    return chunks.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
        F.array_join(F.transform(edits, lambda e: e["audit"]), "").alias("audit"))


def conversation_digests(chunks: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns written ``role:text`` on
    lines of their own.  Chunks pass by one at a time, so a long conversation takes
    time but no memory."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, empty = None, None, True

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([state.hexdigest()])],
                                              ["conv_id", "repaired_sha256"])

        for batch in batches:
            for i in range(batch.num_rows):
                r = batch.slice(i, 1).to_pylist()[0]
                if state is None or r["conv_id"] != conv:
                    if state is not None:
                        yield row()
                    conv, state, empty = r["conv_id"], hashlib.sha256(), True
                for turn in r["turns"]:
                    state.update(("" if empty else "\n").encode() + f"{turn['role']}:{turn['text']}".encode())
                    empty = False
        if state is not None:
            yield row()

    return (chunks.select("conv_id", "chunk", "turns").repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
            .mapInArrow(digest, "conv_id long, repaired_sha256 string"))


def turn_gaps(turns: DataFrame) -> DataFrame:
    """How many turn numbers are missing between the first and last of each
    conversation; NULL numbers don't count."""
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))


def audit_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """One row for each conversation: conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit and repaired_sha256 (see the functions above)."""
    spark, path = turns.sparkSession, new_work_dir(turns.sparkSession, "repaired-conversations")
    repair_chunks(turns, chunk_turns).write.parquet(path)
    chunks = spark.read.parquet(path)
    return (turn_gaps(turns).join(summarise_repairs(chunks), "conv_id").join(conversation_digests(chunks), "conv_id"))
