"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits; texts are linked when few of them differ.  Each text
gets its fingerprint in one pass, and the search runs on distinct fingerprints
only, so copies of one text cost nothing there.

With 64 bits in ``distance + 2`` blocks, two linked fingerprints agree in two
whole blocks at least.  For every pair of blocks, fingerprints that agree there
meet in one partition.  There they are sorted by Gray rank, which puts those with many
common bits side by side, and neighbours are put under nodes that hold the bits
they share.  Comparing two nodes counts differences in their shared bits; once
these pass the distance, none of the texts below them can be linked.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import connected_components, local_roots
from blotter.llm.texts import column_bytes, slices
from blotter.session import ensure_checkpoint_dir

SEED = 42
FAN_OUT = 8
FRONTIER = 1 << 20  # node pairs compared at once
_EACH_BYTE = np.uint64(0x0101010101010101)


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For runs of ``counts`` hashes, the bits set in over half of each run."""
    # Eight one-byte counters fit a word; they hold up to 255 hashes.
    starts, pieces = [], []
    at = 0
    for n in counts.tolist():
        cut = range(at, at + n, 255)
        starts.extend(cut)
        pieces.append(len(cut))
        at += n
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        first = np.cumsum(pieces)[full] - np.array(pieces)[full]
        half = counts[full, None] // 2
        for bit in range(8):
            sums = np.add.reduceat(hashes >> np.uint64(bit) & _EACH_BYTE, starts)
            ones = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
            out[full] |= (ones > half).astype(np.uint8).view(np.uint64).ravel() << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3, carried: Sequence[str] = ()) -> DataFrame:
    """Return doc_id and fingerprint (long, the 64 bits) for each row, and the text
    columns ``carried`` as they are.

    Words are runs of characters other than space and U+0009 to U+000D, with
    A-Z in lower case.  Each shingle of ``shingle_words`` words in a row counts
    as often as it occurs; a shorter text is one shingle, and a null text or one
    without words has fingerprint 0."""

    def hashed(batches) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_digest
        for part in slices(batches, "text"):
            found, counts = [], []
            for text in column_bytes(part, "text"):
                words = text.lower().split()
                line = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
                begins = [0, *(ends[:-1] + 1).tolist()]
                ends = ends.tolist()[shingle_words - 1:] or ends[-1:].tolist()
                found.extend([digest(line[a:b], SEED) for a, b in zip(begins, ends)])
                counts.append(len(ends))
            hashes = np.frombuffer(b"".join(found), ">u8").astype(np.uint64)
            bits = _majority_bits(hashes, np.array(counts, np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(bits.view(np.int64)), *map(part.column, carried)],
                ["doc_id", "fingerprint", *carried])

    return docs.select("doc_id", "text", *carried).mapInArrow(
        hashed, ", ".join(["doc_id long", "fingerprint long", *(f"{c} string" for c in carried)]))


def _blocks(distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the blocks that the 64 bits are cut into."""
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _leading(bits: np.ndarray, first: int, second: int, blocks: list[tuple[int, int]]) -> np.ndarray:
    """The fingerprints with two of their blocks moved to the front."""
    out = np.zeros(len(bits), np.uint64)
    for i in [first, second, *(i for i in range(len(blocks)) if i not in (first, second))]:
        low, width = blocks[i]
        out = out << np.uint64(width) | bits >> np.uint64(low) & np.uint64((1 << width) - 1)
    return out


def _gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each 64-bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits ^ bits >> np.uint64(shift)
    return bits


def close_pairs(codes: np.ndarray, groups: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``codes`` in the same group with at most ``distance``
    differing bits.  Both arrays are sorted by group, then by Gray rank."""
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    # Levels from single codes up to one node a group: shared bits, which bits
    # those are, group, and where each node's children start.
    levels = [(codes, np.full(len(codes), ones), groups, None)]
    while (levels[-1][2][1:] == levels[-1][2][:-1]).any():
        shared, mask, group, _ = levels[-1]
        new = np.append(True, group[1:] != group[:-1])
        place = np.arange(len(group)) - np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
        first = np.flatnonzero(place % FAN_OUT == 0)
        all_set = np.bitwise_and.reduceat(shared | ~mask, first)
        any_set = np.bitwise_or.reduceat(shared & mask, first)
        same = np.bitwise_and.reduceat(mask, first) & ~(all_set ^ any_set)
        levels.append((any_set & same, same, group[first], np.append(first, len(group))))
    top = np.arange(len(levels[-1][2]))
    work = [(len(levels) - 1, top[i:i + FRONTIER], top[i:i + FRONTIER]) for i in range(0, len(top), FRONTIER)]
    while work:
        level, a, b = work.pop()
        if not level:
            yield a, b
            continue
        starts = levels[level][3]
        wide = starts[b + 1] - starts[b]
        pairs = (starts[a + 1] - starts[a]) * wide
        begin = np.cumsum(pairs) - pairs
        of = np.repeat(np.arange(len(a)), pairs)
        nth = np.arange(len(of)) - begin[of]
        x, y = starts[a][of] + nth // wide[of], starts[b][of] + nth % wide[of]
        shared, mask = levels[level - 1][:2]
        keep = np.bitwise_count((shared[x] ^ shared[y]) & mask[x] & mask[y]) <= distance
        keep &= x < y if level == 1 else x <= y
        x, y = x[keep], y[keep]
        step = FRONTIER // FAN_OUT ** 2
        work.extend((level - 1, x[i:i + step], y[i:i + step]) for i in range(0, len(x), step))


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between the distinct values of ``fingerprint`` that join all
    those within ``distance`` bits of each other, directly or through others.

    Within a partition only one link a fingerprint is kept, so a large group of
    near copies does not turn into all its pairs."""
    blocks = _blocks(distance)
    pairs = list(combinations(range(len(blocks)), 2))

    def deal(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy()
            for k, (i, j) in enumerate(pairs):
                code = _leading(own.view(np.uint64), i, j, blocks)
                key = code >> np.uint64(64 - blocks[i][1] - blocks[j][1]) | np.uint64(k << 48)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(own)], ["key", "fingerprint"])

    def link(batches) -> Iterator[pa.RecordBatch]:
        held = [(b.column("key").to_numpy(), b.column("fingerprint").to_numpy()) for b in batches]
        if not held:
            return
        key, own = (np.concatenate(x) for x in zip(*held))
        code = np.empty(len(own), np.uint64)
        for k, (i, j) in enumerate(pairs):
            of = key >> 48 == k
            code[of] = _leading(own[of].view(np.uint64), i, j, blocks)
        order = np.lexsort((_gray_rank(code), key))
        key, own, code = key[order], own[order], code[order]
        alone = np.append(True, key[1:] != key[:-1])
        alone &= np.append(alone[1:], True)
        key, own, code = key[~alone], own[~alone], code[~alone]
        root = np.arange(len(own))
        for a, b in close_pairs(code, key, distance) if len(own) else ():
            apart = root[a] != root[b]
            if apart.any():
                root = local_roots(np.concatenate([a[apart], np.arange(len(root))]),
                                   np.concatenate([b[apart], root]), len(root))
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[root[linked]])], ["a", "b"])

    return (prints.select("fingerprint").distinct().mapInArrow(deal, "key long, fingerprint long")
            .repartition("key").mapInArrow(link, "a long, b long"))


def _grouped(prints: DataFrame, distance: int) -> DataFrame:
    """Add to rows with a fingerprint their group: component, the least fingerprint in
    it, and component_id, the least doc_id."""
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    found = connected_components(fingerprint_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    named = least.join(found, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(named.join(ids, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_copies(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked by chains of
    at most ``distance`` differing bits.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id of
    the group.  Rows with a null doc_id take part; only a group of such rows
    alone has a null component_id.  Repeated rows are all returned."""
    ensure_checkpoint_dir(docs.sparkSession)
    return _grouped(fingerprints(docs, shingle_words).checkpoint(), distance).select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The documents (doc_id, text and any other columns) with one row of each group
    of near copies: that with the smallest doc_id, one without an id only if none has
    one.

    Rows are told apart by id and text, so a doc_id that stands on unrelated texts
    loses none of them, and of exact repeats one row stays."""
    ensure_checkpoint_dir(docs.sparkSession)
    own = F.md5(F.concat_ws("\0", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))))
    prints = fingerprints(docs.select("doc_id", "text", own.alias("same")), shingle_words, ["same"]).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "same"))
    kept = _grouped(prints, distance).groupBy("component").agg(first.alias("first")).select("first.same")
    rows = docs.select(F.struct("*").alias("row"), own.alias("same"))
    return rows.join(kept, "same", "left_semi").dropDuplicates(["same"]).select("row.*")
