"""Groups of vectors that point almost the same way.

Two unit vectors of cosine c lie sqrt(2 - 2c) apart.  When rotated vectors are
split into blocks of coordinates, a pair within that distance must be within a
proportional share of its square in at least one block.  Each block is therefore
joined by itself on a grid of a few of its coordinates, and the pairs found are
measured exactly.  A pair found in several blocks counts in the first of them
only, so no list of pairs is ever written: tasks return the number of links of
each vector and one link that keeps its group together.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.digest import row_digest
from blotter.llm.components import connected_components, local_roots
from blotter.session import new_work_dir

GRID_BITS = 12  # of a grid line's number
PART_ROWS = 8_000  # of one grid cell, compared at once with as many others
TILE = 2_048
PAIRS = 1 << 14
SLACK = 1e-7  # rounding of rotated coordinates


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Lists of one length as unit vectors in double precision."""
    v = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)  # keeps squares within range
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


class Subspaces:
    """Rotated vectors in blocks of coordinates, with a grid over each block.

    The rotation is a Hadamard matrix with random signs.  It works on whole
    numbers, so every task gets the same coordinates to the last bit."""

    def __init__(self, threshold: float, blocks: int, grid_dims: int):
        self.threshold, self.blocks, self.grid_dims = threshold, blocks, grid_dims

    def square_budget(self, blocks: int) -> float:
        return (2 - 2 * self.threshold) / blocks + SLACK

    def rotate(self, units: np.ndarray) -> np.ndarray:
        """Coordinates by vector and block."""
        n, size = units.shape
        turn = np.ones((1, 1))
        while len(turn) < size:
            turn = np.block([[turn, turn], [turn, -turn]])
        signs = np.random.default_rng(11).choice([-1.0, 1.0], len(turn))
        whole = np.rint(units * 2.0 ** 30)
        turned = whole @ (turn * signs[:, None])[:size] / (2.0 ** 30 * np.sqrt(len(turn)))
        return turned.reshape(n, min(self.blocks, len(turn)), -1)

    def places(self, column: pa.Array) -> pa.Array:
        """The grid cells where each vector is compared, as numbers.

        A vector stays in its own cell, and visits those cells before it that may
        hold partners.  The last bit tells visits."""
        lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
        alike = [np.flatnonzero(lengths == n) for n in np.unique(lengths)]
        found = [self._places(column.take(pa.array(rows))) for rows in alike]
        return (pa.concat_arrays(found).take(pa.array(np.argsort(np.concatenate(alike)))) if found
                else pa.array([], pa.list_(pa.int64())))

    def _places(self, column: pa.Array) -> pa.Array:
        """:meth:`places` for vectors of one length."""
        turned = self.rotate(unit_vectors(column))
        n, blocks, width = turned.shape
        dims, budget = min(self.grid_dims, width), self.square_budget(blocks)
        step = max(3 * np.sqrt(budget), 2.0 ** (2 - GRID_BITS))
        x = turned[:, :, :dims]
        line = np.floor(x / step)
        below, above = x - line * step, (line + 1) * step - x
        codes, there = [], []
        for move in product((-1, 0, 1), repeat=dims):
            if move <= (0,) * dims:
                gaps = sum((below, None, above)[m + 1][:, :, i] ** 2 for i, m in enumerate(move) if m)
                code = np.broadcast_to(np.arange(blocks), (n, blocks)).astype(np.int64)
                for i, m in enumerate(move):
                    code = (code << GRID_BITS) + line[:, :, i].astype(np.int64) + m + (1 << (GRID_BITS - 1))
                codes.append(code * 2 + any(move))
                there.append(np.broadcast_to(gaps <= budget * (1 + 1e-9), (n, blocks)))
        codes, there = np.concatenate(codes, axis=1), np.concatenate(there, axis=1)
        ends = np.append(0, np.cumsum(there.sum(axis=1)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes[there]))

    def links(self, column: pa.Array, copies: np.ndarray, part: np.ndarray, visits: np.ndarray,
              cell: int) -> tuple[np.ndarray, np.ndarray]:
        """For each vector of a cell, its links counted with copies, and the first
        vector of its group.  With two parts, only pairs between them count."""
        units = unit_vectors(column)
        turned = self.rotate(units)
        n, blocks, width = turned.shape
        budget, block = self.square_budget(blocks), cell >> (GRID_BITS * min(self.grid_dims, width))
        own = turned[:, block]
        squares = (own * own).sum(axis=1)
        both = part.min() != part.max()
        count, root = np.zeros(n), np.arange(n)
        for a, b in product(range(0, n, TILE), repeat=2):
            if a > b:
                continue
            left, right = slice(a, a + TILE), slice(b, b + TILE)
            apart = squares[left, None] + squares[right] - 2 * own[left] @ own[right].T
            i, j = np.nonzero(apart <= budget + 1e-12)
            i, j = i + a, j + b
            use = (i < j) & ~(visits[i] & visits[j]) & ((part[i] != part[j]) | (not both))
            i, j = i[use], j[use]
            for p in range(0, len(i), PAIRS):
                r, s = i[p:p + PAIRS], j[p:p + PAIRS]
                near = (units[r] * units[s]).sum(axis=1) >= self.threshold
                r, s = r[near], s[near]
                within = ((turned[r] - turned[s]) ** 2).sum(axis=2) <= budget
                first = within[:, block] & (within.argmax(axis=1) == block)
                r, s = r[first], s[first]
                count += np.bincount(r, copies[s], n) + np.bincount(s, copies[r], n)
                root = local_roots(np.append(np.arange(n), r), np.append(root, s), n)
        return count.astype(np.int64), root


def group_near_vectors(vectors: DataFrame, threshold: float = 0.98, blocks: int = 4,
                       grid_dims: int = 2) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Takes vectors (vec_id, embedding, label), ignoring other columns, and returns
    one row for each: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reached by links, its own included) and kept
    (whether that is its own).  Vectors without a label, null or zero vectors and
    those with null or non-finite components link with nothing, nor do vectors of
    different length.  Rows without a vec_id are kept without a component.

    Equal vectors are compared once and counted as many.  Cells of the grid with
    many vectors are dealt in parts, and each pair of parts is one group.  More
    ``grid_dims`` make smaller cells and more visits: raise it for large tables.
    Crowded cells and links are kept in new folders below ``spark.checkpoint.dir``."""
    spark, spaces = vectors.sparkSession, Subspaces(threshold, blocks, grid_dims)
    # Adding zero makes -0.0 and 0.0 equal.
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.transform("embedding", lambda x: x + F.lit(0).cast("float")).alias("embedding"))
    usable = rows.where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL"
        " AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)")
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))

    places = F.arrow_udf(spaces.places, "array<long>")
    placed = (distinct.withColumn("size", F.size("embedding")).withColumn("place", F.explode(places("embedding")))
              .withColumns({"cell": F.shiftright("place", 1), "visits": F.col("place") % 2 == 1}).drop("place"))
    key = ["label", "size", "cell"]
    # Written first, so that Spark knows from the table's size how to join it.
    cells_path = new_work_dir(spark, "crowded-cells")
    (placed.groupBy(*key).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")).where("parts > 1")
     .write.parquet(cells_path))
    dealt = (placed.join(spark.read.parquet(cells_path), key, "left").fillna(1, "parts")
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        ids = cell.column("vec_id").to_numpy()
        count, root = spaces.links(cell.column("embedding").chunk(0), *(
            cell.column(c).to_numpy() for c in ("copies", "part", "visits")), cell.column("cell")[0].as_py())
        linked = count > 0
        return pa.table({"vec_id": ids[linked], "n_links": count[linked], "linked_to": ids[root[linked]]})

    path = new_work_dir(spark, "vector-links")
    (dealt.select(*key, "low", "high", "vec_id", "copies", "part", "visits", "embedding")
     .repartition(*key, "low", "high")  # a join by cell would keep all of its parts in one task
     .groupBy(*key, "low", "high").applyInArrow(compare, "vec_id long, n_links long, linked_to long")
     .write.parquet(path))
    found = spark.read.parquet(path)
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    same = row_digest(["label", "embedding"])
    known = (distinct.select("vec_id", "copies", same.alias("same")).join(links, "vec_id", "left")
             .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select("same", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    thin = rows.select("vec_id", F.when(F.col("vec_id").isNotNull() & F.col("label").isNotNull(), same).alias("same"))
    return (thin.join(known, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
