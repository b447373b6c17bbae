"""Remove every stretch of bytes that an earlier document already has.

A byte goes when it lies in a string of LENGTH bytes that also starts in a
document with a smaller id.  Comparing the suffix arrays of all parts of a corpus
with each other would take time with the square of its size.  Instead each
string of LENGTH bytes is named by the least hash of the short strings in it:
equal strings have equal names.  First, names that only one document has are
dropped.  Then the text around each remaining name goes to the shard of that name,
where a suffix array puts equal strings side by side and shows which document
has each first.  What it finds goes back to the documents.

A group of documents sends each piece of text once, with the least id A group of documents sends each piece of text once, with the least id it has
there, and keeps the other places to itself.  Where many groups have a name, the
text around a common sentence would still fill its shard.  Strings of such names go
one by one, as 128-bit digests, to shards chosen by these.

Documents are handled in groups of some megabytes, exact copies once.  The
groups' texts are shuffled once and used by all three passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENGTH = 50
NAMING = 20  # bytes of the strings whose least hash names a longer one
GROUP_BYTES = 4 << 20
# Input text for each shard; sorting takes about 100 bytes for each of its own.
SHARD_BYTES = 2 << 20
PART_BYTES = 1 << 20  # text whose names are computed at once
COMMON = 64  # a name that groups report more often than this is common
NO_ID = np.iinfo(np.int64).max
ADDED = ("n_bytes", "n_removed", "n_spans")
_NOTES = "_group long, copy long, data binary, more binary"


def _words_at(text: np.ndarray, size: int = 8) -> np.ndarray:
    """The ``size`` bytes from each place on as one big-endian number."""
    out = text.astype(np.uint64)
    step = 1
    while step < size:
        out = out[:-step] << np.uint64(8 * step) | out[step:]
        step *= 2
    return out


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _names(text: np.ndarray) -> np.ndarray:
    """A name for the string of LENGTH bytes from each place on."""
    words = _words_at(text)
    n = len(text) - NAMING + 1
    mixed = words[:n] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= words[NAMING - 8:NAMING - 8 + n] * np.uint64(0x165667B19E3779F9)
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    least = _least(mixed ^ mixed >> np.uint64(32), LENGTH - NAMING + 1)
    # Least values are small; mixed again, they spread evenly over the shards.
    return (least ^ least >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)


def _equal_strings(text: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of ``places`` by a digest of the strings of LENGTH bytes there, the
    digests as two numbers each, and for each the first in this order with the same
    string."""
    words = _words_at(text)
    offsets = (*range(0, LENGTH - 8, 8), LENGTH - 8)
    digests = np.zeros((len(places), 2), np.uint64)
    for half, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
        hashes = np.full(len(places), factor, np.uint64)
        for at in offsets:
            hashes = (hashes ^ words[places + at]) * np.uint64(factor)
            hashes ^= hashes >> np.uint64(32)
        digests[:, half] = hashes * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(digests[:, 0], kind="stable")
    digests, places, own = digests[order], places[order], np.arange(len(order))
    hashes = digests[:, 0]
    first = np.maximum.accumulate(np.where(np.append(True, hashes[1:] != hashes[:-1])[:len(own)], own, 0))
    same = np.ones(len(own), bool)
    for at in offsets:
        same &= words[places + at] == words[places[first] + at]
    return order, digests, np.where(same, first, own)


def suffix_order(text: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``length`` bytes at ``starts``.

    Returns the sorted starts and for each whether it equals the one before.
    After Larsson and Sadakane, places are ranked by their first 8 bytes; then
    ranks of places further on double the depth, and only places that still
    share their rank are sorted again.  Equal ranks in the end are common
    prefixes of ``length``."""
    first = _words_at(np.append(text, np.zeros(7, np.uint8)))
    order = np.argsort(first, kind="stable")
    new = np.append(True, first[order[1:]] != first[order[:-1]])
    rank = np.empty(len(text) + length, np.int64)
    rank[len(text):] = -1
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    depth = 8
    while depth < length:
        step = min(depth, length - depth)
        tied = ~new | np.append(~new[1:], False)
        places = np.flatnonzero(tied)
        own = order[places]
        own_rank, next_rank = rank[own], rank[own + step]
        again = np.lexsort((next_rank, own_rank))
        own, own_rank, next_rank = own[again], own_rank[again], next_rank[again]
        order[places] = own
        new[places] = np.append(True, (own_rank[1:] != own_rank[:-1]) | (next_rank[1:] != next_rank[:-1]))
        heads = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        rank[own] = heads[places]
        depth += step
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    found = order[wanted[order]]
    ranks = rank[found]
    return found, np.append(False, ranks[1:] == ranks[:-1])[:len(found)]


class _Group:
    """The documents of a group in a fixed order, as one run of bytes."""

    def __init__(self, docs: pa.Table, notes: pa.Table):
        order = pa.table({"id": pc.fill_null(docs.column("doc_id").cast(pa.int64()), NO_ID),
                          "text": pc.fill_null(docs.column("text"), "")})
        places = pc.sort_indices(order, [("id", "ascending"), ("text", "ascending")])
        self.docs, order = docs.take(places), order.take(places)
        self.ids = order.column("id").to_numpy()
        raw = order.column("text").cast(pa.binary()).to_pylist()
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        self.text = np.frombuffer(b"".join(raw), np.uint8)
        copies = {(c, d) for c, d in zip(notes.column("copy").to_pylist(), notes.column("data").to_pylist())
                  if c is not None}
        known = np.isin(self.ids, np.array([c for c, _ in copies], np.int64))
        self.copies = np.zeros(len(raw), bool)
        for i in np.flatnonzero(known):
            self.copies[i] = (int(self.ids[i]), hashlib.md5(raw[i]).digest()) in copies

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Runs of strings with one name: document, first and last place, name."""
        own = np.flatnonzero(~self.copies & (self.ends - self.begins >= LENGTH))
        sizes = self.ends[own] - self.begins[own]
        for part in np.split(own, np.flatnonzero(np.diff(np.cumsum(sizes) // PART_BYTES)) + 1) if len(own) else ():
            for i in [part] if self.ends[part[-1]] - self.begins[part[0]] < 4 * PART_BYTES else part[:, None]:
                a, b = self.begins[i[0]], self.ends[i[-1]]
                names = _names(self.text[a:b])
                places = np.arange(a, a + len(names))
                doc = np.searchsorted(self.ends, places, "right")
                inside = (places + LENGTH <= self.ends[doc]) & ~self.copies[doc]
                places, names, doc = places[inside], names[inside], doc[inside]
                new = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
                                               | (places[1:] != places[:-1] + 1)))
                last = np.append(new[1:], len(names)) - 1
                yield doc[new], places[new], places[last], names[new]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, ``sizes`` of them, in a row."""
    sizes = sizes.astype(np.int64)
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _table(columns: dict[str, list], types: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({k: pa.array(columns.get(k, []), t) for k, t in types.items()})


_NOTE_TYPES = {"_group": pa.int64(), "copy": pa.int64(), "data": pa.binary(), "more": pa.binary()}
_NAME_TYPES = {"bucket": pa.int64(), "_group": pa.int64(), "names": pa.binary()}
_TEXT_TYPES = {"shard": pa.int64(), "_group": pa.int64(), "ids": pa.binary(), "places": pa.binary(),
               "sizes": pa.binary(), "text": pa.binary()}


def _by_bucket(names: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Slices of sorted names that share their first ``bits`` bits."""
    buckets = (names >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])) if len(names) else []
    for a, b in zip(cuts, [*cuts[1:], len(names)]):
        yield int(buckets[a]), slice(a, b)


def _found(rows: pa.Table, source: np.ndarray, at: np.ndarray) -> pa.Table:
    """Notes to the groups of ``rows`` that the strings at these places go."""
    new = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(source) != 0))) if len(at) else np.zeros(0, int)
    last = np.append(new[1:], len(at))[:len(new)] - 1
    out = {"_group": [], "data": [], "more": []}
    cuts = np.searchsorted(source[new], np.arange(rows.num_rows + 1))
    for group, a, b in zip(rows.column("_group").to_pylist(), cuts, cuts[1:]):
        if b > a:
            out["_group"].append(group)
            out["data"].append(at[new[a:b]].tobytes())
            out["more"].append(at[last[a:b]].tobytes())
    return _table(out | {"copy": [None] * len(out["data"])}, _NOTE_TYPES)


def _numbers(rows: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in rows.column(name).to_pylist()])


def _find_digests(rows: pa.Table) -> pa.Table:
    """Which single strings an earlier document has."""
    ids, places = _numbers(rows, "ids", "<i8"), _numbers(rows, "places", "<i8")
    digests = _numbers(rows, "text", "<u8").reshape(-1, 2)
    order = np.lexsort((digests[:, 1], digests[:, 0]))
    sorted_digests, sorted_ids = digests[order], ids[order]
    heads = np.flatnonzero(np.append(True, (sorted_digests[1:] != sorted_digests[:-1]).any(axis=1)))
    least = np.repeat(np.minimum.reduceat(sorted_ids, heads), np.diff(np.append(heads, len(order))))
    again = np.sort(order[least < sorted_ids])
    source = np.repeat(np.arange(rows.num_rows), [len(x) // 8 for x in rows.column("ids").to_pylist()])
    return _found(rows, source[again], places[again])


def _unused(name: str, columns: list[str]) -> str:
    """``name``, made longer until no column has it."""
    while name.lower() in {c.lower() for c in columns}:
        name += "_"
    return name


def remove_repeated_bytes(docs: DataFrame, raw: bool = False) -> DataFrame:
    """Cut from each row's ``text`` the bytes that earlier documents have.

    All rows and columns stay; n_bytes (before), n_removed and n_spans (removed
    runs) are added or replaced.  With ``raw`` the text is binary; otherwise a
    character that lost some of its bytes goes as a whole.  Null texts become
    empty.  Rows without a doc_id come after all others, and rows that share an
    id take nothing from each other."""
    docs = docs.drop(*ADDED)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // GROUP_BYTES + 1
    bits = max(1, int(total // SHARD_BYTES).bit_length())
    # Rows without an id take nothing from each other, so they need not meet.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    group, own_group = F.pmod(spread, F.lit(groups)), _unused("_group", docs.columns)
    texts = docs.select("*", group.alias(own_group)).repartition(own_group)

    digests = docs.where("octet_length(text) > 0").select(
        "doc_id", group.alias("_group"), F.unhex(F.md5("text")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(first, "digest").where("doc_id > first").select(
        "_group", F.col("doc_id").cast("long").alias("copy"), F.col("digest").alias("data"),
        F.lit(None).cast("binary").alias("more")).distinct()

    columns = [*docs.columns, *ADDED]
    schema = T.StructType([T.StructField("text", T.BinaryType()) if raw and f.name == "text" else f for f in docs.schema]
                          + [T.StructField(c, T.LongType()) for c in ADDED])

    def name(docs: pa.Table, notes: pa.Table) -> pa.Table:
        """All names in the group; twice if two documents have one."""
        held = _Group(docs, notes)
        found = []
        for doc, _, _, names in held.runs():
            order = np.lexsort((held.ids[doc], names))
            names, ids = names[order], held.ids[doc][order]
            found.append(names[np.append(True, (names[1:] != names[:-1]) | (ids[1:] != ids[:-1]))])
        names = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        third = np.append([False, False], names[2:] == names[:-2])[:len(names)].astype(bool)
        names = names[~third]
        out = {"bucket": [], "names": []}
        for bucket, own in _by_bucket(names, bits):
            out["bucket"].append(bucket)
            out["names"].append((names[own] << np.uint64(bits) >> np.uint64(32)).astype("<u4").tobytes())
        out["_group"] = [docs.column(own_group)[0].as_py()] * len(out["bucket"]) if docs.num_rows else []
        return _table(out, _NAME_TYPES)

    def share(rows: pa.Table) -> pa.Table:
        """Tell each group which of its names occur elsewhere too."""
        parts = [np.frombuffer(n, "<u4") for n in rows.column("names").to_pylist()]
        names = np.sort(np.concatenate(parts))
        shared = np.unique(names[1:][names[1:] == names[:-1]])
        common = np.unique(names[COMMON:][names[COMMON:] == names[:-COMMON]])
        bucket = rows.column("bucket")[0].as_py()
        out = {"_group": [], "data": [], "more": []}
        for group, own in zip(rows.column("_group").to_pylist(), parts):
            own = own[_among(own, shared)]
            often = _among(own, common)
            for flag, data in enumerate((own[~often], own[often])):
                if len(data):
                    out["_group"].append(group)
                    out["data"].append(data.tobytes())
                    out["more"].append(np.array([bucket, flag], "<i8").tobytes())
        return _table(out | {"copy": [None] * len(out["data"])}, _NOTE_TYPES)

    def send(docs: pa.Table, notes: pa.Table) -> pa.Table:
        """The text around shared names, for the shards of these names."""
        held = _Group(docs, notes)
        shared: tuple[list, list] = ([], [])
        for data, more in zip(notes.column("data").to_pylist(), notes.column("more").to_pylist()):
            if more:
                bucket, flag = np.frombuffer(more, "<i8")
                shared[flag].append(np.frombuffer(data, "<u4").astype(np.uint64) | np.uint64(bucket << 32))
        out = {k: [] for k in _TEXT_TYPES}
        if not any(shared):
            return _table(out, _TEXT_TYPES)
        group = docs.column(own_group)[0].as_py()

        def add(*row) -> None:
            for k, v in zip(out, row):
                out[k].append(v)

        def deliver(doc, begin, last, names, first, digests=None) -> None:
            """Send pieces that are their own first, or their digests; note the places
            of others."""
            ids, own = held.ids[doc], np.arange(len(doc))
            later, same = ids > ids[first], (ids == ids[first]) & (first != own)
            # An earlier document of the group has the whole piece, or the same one does.
            add(-1 - group, group, np.stack([begin[first[same]], begin[same], (last - begin)[same] + 1]).tobytes(),
                begin[later].tobytes(), last[later].tobytes(), b"")
            sent = first == own
            ids, begin, names, sizes = ids[sent], begin[sent], names[sent], (last - begin)[sent] + LENGTH
            if digests is not None:
                digests = digests[sent]
            for shard, part in _by_bucket(names, bits):
                if digests is not None:
                    part = part.start + np.argsort(begin[part])  # in a row, ids and places pack well
                    add(shard, group, ids[part].tobytes(), begin[part].tobytes(), b"", digests[part].tobytes())
                    continue
                n = sizes[part]
                add(shard, group, ids[part].tobytes(), begin[part].tobytes(), n.astype("<i4").tobytes(),
                    held.text[_ranges(begin[part], n)].tobytes())

        known = [np.sort(np.concatenate(s)) if s else np.zeros(0, np.uint64) for s in shared]
        kept: tuple[list, list] = ([], [])
        for doc, begin, last, names in held.runs():
            keys = names >> np.uint64(64 - bits) << np.uint64(32) | names << np.uint64(bits) >> np.uint64(32)
            for own, found in zip(kept, known):
                if len(found):
                    hit = _among(keys, found)
                    own.append((doc[hit], begin[hit], last[hit], names[hit]))
        if kept[0]:
            doc, begin, last, names = (np.concatenate(c) for c in zip(*kept[0]))
            order = np.argsort(names, kind="stable")
            doc, begin, last, names = doc[order], begin[order], last[order], names[order]
            first, pieces = np.arange(len(names)), {}
            tied = names[1:] == names[:-1]
            for i in np.flatnonzero(np.append(False, tied) | np.append(tied, False)) if len(names) else ():
                first[i] = pieces.setdefault(held.text[begin[i]:last[i] + LENGTH].tobytes(), i)
            deliver(doc, begin, last, names, first)
        if kept[1]:
            doc, begin, last, _ = (np.concatenate(c) for c in zip(*kept[1]))
            doc, places = np.repeat(doc, last - begin + 1), _ranges(begin, last - begin + 1)
            order, digests, first = _equal_strings(held.text, places)
            deliver(doc[order], places[order], places[order], digests[:, 0], first, digests)
        return _table(out, _TEXT_TYPES)

    def find(rows: pa.Table) -> pa.Table:
        """Which strings an earlier document has, by the shard's suffix array.

        What a group noted for itself passes through, under a number below 0."""
        if rows.column("shard")[0].as_py() < 0:
            groups, none = rows.column("_group").to_pylist(), [None] * rows.num_rows
            return _table({"_group": groups * 2, "copy": none * 2,
                           "data": rows.column("places").to_pylist() + rows.column("ids").to_pylist(),
                           "more": rows.column("sizes").to_pylist() + none}, _NOTE_TYPES)

        single = pc.equal(pc.binary_length(rows.column("sizes")), 0)
        parts = [(_find_digests, rows.filter(single)), (find_pieces, rows.filter(pc.invert(single)))]
        return pa.concat_tables([found(part) for found, part in parts if part.num_rows])

    def find_pieces(rows: pa.Table) -> pa.Table:
        ids, places, sizes, text = (_numbers(rows, c, kind) for c, kind in (
            ("ids", "<i8"), ("places", "<i8"), ("sizes", "<i4"), ("text", "u1")))
        # Equal pieces of text are sorted once, under their least id.
        kinds: dict[bytes, int] = {}
        whole, stops = text.tobytes(), np.cumsum(sizes, dtype=np.int64)
        kind = np.array([kinds.setdefault(whole[a:b], len(kinds))
                         for a, b in zip((stops - sizes).tolist(), stops.tolist())])
        kind_id = np.full(len(kinds), NO_ID)
        np.minimum.at(kind_id, kind, ids)
        kind_size = np.fromiter(map(len, kinds), np.int64, len(kinds))
        kind_begin = np.cumsum(kind_size) - kind_size
        starts = _ranges(kind_begin, kind_size - LENGTH + 1)
        found, same = suffix_order(np.frombuffer(b"".join(kinds), np.uint8), starts)
        heads = np.flatnonzero(~same)
        owner = kind_id[np.searchsorted(kind_begin, found, "right") - 1]
        least = np.empty(kind_size.sum(), np.int64)
        least[found] = np.repeat(np.minimum.reduceat(owner, heads), np.diff(np.append(heads, len(found))))
        strings = sizes - LENGTH + 1
        of = np.repeat(np.arange(len(sizes)), strings)
        again = np.flatnonzero(least[_ranges(kind_begin[kind], strings)] < ids[of])
        of, at = of[again], _ranges(places, strings)[again]
        per_row = np.array([len(x) // 8 for x in rows.column("ids").to_pylist()])
        source = np.repeat(np.arange(len(per_row)), per_row)[of]
        return _found(rows, source, at)

    def remove(docs: pa.Table, notes: pa.Table) -> pa.Table:
        held = _Group(docs, notes)
        edges = np.zeros(len(held.text) + 1, np.int64)
        equal = []
        for copy, data, last in zip(*(notes.column(c).to_pylist() for c in ("copy", "data", "more"))):
            if last:
                np.add.at(edges, np.frombuffer(data, "<i8"), 1)
                np.add.at(edges, np.frombuffer(last, "<i8") + 1, -1)
            elif copy is None and data:
                equal.append(np.frombuffer(data, "<i8").reshape(3, -1))
        starts = np.cumsum(edges[:-1]) > 0
        for first, other, n in equal:
            starts[_ranges(other, n)] = starts[_ranges(first, n)]
        gone = np.cumsum(starts)
        gone[LENGTH:] -= gone[:-LENGTH].copy()
        gone = gone > 0
        rows = []
        for a, b, copy in zip(held.begins, held.ends, held.copies):
            own = gone[a:b] | (copy and b - a >= LENGTH)
            left = held.text[a:b][~own].tobytes()
            rows.append((left if raw else left.decode(errors="ignore"), b - a, own.sum(),
                         (own[1:] > own[:-1]).sum() + own[:1].sum()))
        text, *counts = list(zip(*rows)) or [[]] * 4
        new = {"text": pa.array(text, pa.binary() if raw else pa.string())} | {
            c: pa.array(n, pa.int64()) for c, n in zip(ADDED, counts)}
        return pa.table([new[c] if c in new else held.docs.column(c) for c in columns], columns)

    def with_notes(notes: DataFrame):
        return texts.groupBy(own_group).cogroup(notes.groupBy("_group"))

    names = with_notes(copies).applyInArrow(name, "bucket long, _group long, names binary")
    shared = names.groupBy("bucket").applyInArrow(share, _NOTES)
    sent = with_notes(copies.union(shared)).applyInArrow(
        send, "shard long, _group long, ids binary, places binary, sizes binary, text binary")
    found = sent.groupBy("shard").applyInArrow(find, _NOTES)
    return with_notes(copies.union(found)).applyInArrow(remove, schema)
