"""Pack documents into as few training sequences as possible.

Only the number of pieces of each length decides how to fill sequences, and
there are at most ``capacity`` lengths.  So the plan is made on that small
table: first the reduction of Martello and Toth fixes sequences that no other
choice can beat, then best-fit decreasing fills the rest.  The plan says how
often to repeat each filling; every piece finds its place in it from its rank
among the pieces of its length, without gathering the pieces anywhere.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.byte_bpe import byte_bpe
from blotter.llm.texts import column_texts, slices
from blotter.session import ensure_checkpoint_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
END_ID = 0
RANK_BITS = 44

Filling = tuple[int, list[tuple[int, int]]]  # times used, [(length, pieces of it)]


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Encode each text (null: empty), end it with id 0 and cut what is longer
    than ``capacity`` so that only the first piece is shorter.

    Returns doc_id, piece (from 0), start (ids before it), length and
    ids_crc32.  Repeated rows are packed as often as they occur."""

    def cut(batches) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer_file)
        end = np.array([END_ID], "<u4").tobytes()
        for part in slices(batches, "text"):
            rows = []
            for doc, text in zip(part.column("doc_id").to_pylist(), column_texts(part, "text")):
                ids = memoryview(encoder.encode(text) + end)
                n = len(ids) // 4
                stops = range((n - 1) % capacity + 1, n + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def _reduce(left: dict[int, int], capacity: int) -> list[Filling]:
    """Fix fillings that dominate every other use of their longest piece; take
    them out of ``left`` (length to count).

    A pair that fills a sequence exactly dominates: whatever else shares a
    sequence with the longer piece could change places with the shorter one.
    So does the longest fitting partner where no two pieces fit, and a piece
    alone where nothing fits."""
    fixed = []

    def fix(times: int, *lengths: int) -> None:
        fixed.append((times, [(n, lengths.count(n)) for n in dict.fromkeys(lengths)]))
        for n in lengths:
            left[n] -= times
            if not left[n]:
                del left[n]

    changed = True
    while changed:
        changed = False
        sizes = sorted(left)
        for long in reversed(sizes):
            while long in left:
                while sizes and sizes[0] not in left:
                    sizes.pop(0)
                room = capacity - long
                low = sizes[0]
                if room < low or len(left) == 1 and left[long] == 1:
                    fix(left[long], long)
                    continue
                at = bisect_left(sizes, room + 1) - 1
                while at >= 0 and (sizes[at] not in left or sizes[at] == long and left[long] < 2):
                    at -= 1
                if at < 0:
                    fix(left[long], long)
                    continue
                mate = sizes[at]
                second = low if left[low] > 1 else next((n for n in sizes[1:] if n in left), low)
                if mate != room and room >= low + second:
                    break
                fix(left[long] // 2 if mate == long else min(left[long], left[mate]), long, mate)
                changed = True
    return fixed


def _best_fit(left: dict[int, int], capacity: int) -> list[Filling]:
    """Best-fit decreasing over counted lengths: each length goes where it
    leaves the least room, before a new sequence is opened."""
    open_: dict[int, list[Filling]] = {}
    rooms: list[int] = []

    def put(room: int, filling: Filling) -> None:
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append(filling)

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, times, held = capacity, math.ceil(count / (capacity // length)), []
            else:
                room = rooms[at]
                times, held = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            each = min(room // length, count)
            used = min(times, count // each)
            put(room - each * length, (used, [*held, (length, each)]))
            if times > used and held:
                put(room, (times - used, held))
            count -= used * each
    return [filling for fillings in open_.values() for filling in fillings]


def plan_fillings(counts: dict[int, int], capacity: int) -> list[Filling]:
    """How to fill sequences with ``counts`` pieces of each length."""
    left = {n: c for n, c in counts.items() if c}
    return _reduce(left, capacity) + _best_fit(left, capacity)


def _places(fillings: list[Filling]) -> dict[str, np.ndarray]:
    """For each length, runs of ranks with their first sequence, first offset
    and pieces per sequence, sorted by (length, first rank)."""
    runs, ranks, sequence = [], {}, 0
    for times, held in fillings:
        offset = 0
        for length, each in held:
            rank = ranks.get(length, 0)
            runs.append((length, rank, sequence, offset, each))
            ranks[length] = rank + times * each
            offset += length * each
        sequence += times
    runs.sort()
    return dict(zip(("length", "rank", "sequence", "offset", "each"),
                    np.array(runs, np.int64).reshape(-1, 5).T.copy()))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to a table of pieces (PIECES), none longer
    than ``capacity``.  Offsets within a sequence start at 0 and leave no gap."""
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    columns = pieces.columns
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(plan_fillings(counts, capacity))
    # Ranks come from counts of small groups and a rank inside each, so that
    # a very common length is not ranked in one task.
    groups = max(1, math.isqrt(sum(counts.values())))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "_group").agg(F.count("*").alias("_n"))
              .select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (dealt.withColumn("_rank", F.row_number().over(inside) - 1)
              .join(starts, ["length", "_group"])
              .select(*columns, (F.col("_rank") + F.col("_before")).alias("_rank")))

    def place(batches) -> Iterator[pa.RecordBatch]:
        runs = places["length"] << RANK_BITS | places["rank"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            run = np.searchsorted(runs, length << RANK_BITS | rank, "right") - 1
            nth = rank - places["rank"][run]
            each = places["each"][run]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(places["sequence"][run] + nth // each),
                 pa.array(places["offset"][run] + nth % each * length)],
                [*columns, "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Cut documents (doc_id, text) into pieces and pack them; an empty table
    gives an empty result."""
    return pack_pieces(cut_documents(docs, tokenizer_file, capacity), capacity)
