"""Groups of near vectors against a comparison of all pairs."""

import numpy as np
import pytest

from blotter.llm import vector_copies

SCHEMA = "vec_id long, embedding array<double>, label int, size string, cell string"


def odd_vectors(seed: int, dims: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    for group in range(6):
        centre = rng.standard_normal(dims)
        for _ in range(25):
            v = centre + rng.standard_normal(dims) * rng.choice([0.05, 0.1, 0.14, 0.2])
            rows.append((v * 10.0 ** rng.integers(-3, 3)).tolist())
    rows += rows[:20] + [rows[0]] * 30 + [[-0.0] + rows[1][1:], [0.0] + rows[1][1:]]
    rows += [[x * 1e200 for x in rows[2]], [x * 1e-300 for x in rows[3]]]
    rows = [(i, v, int(i % 7 == 0)) for i, v in enumerate(rows)]
    bad = [None, [], [0.0] * dims, [float("nan")] * dims, [None] + [1.0] * (dims - 1), [float("inf")] * dims,
           [1.0] * (dims + 1), rows[0][1]]
    rows += [(1000 + i, v, None if i == 7 else 0) for i, v in enumerate(bad)]
    return [(*r, "own", "columns") for r in rows]


def by_all_pairs(rows, threshold):
    usable = {i: np.array(v) / max(map(abs, v)) for i, v, label, *_ in rows if label is not None and v and None not in v
              and np.isfinite(v).all() and any(v)}
    labels = {r[0]: r[2] for r in rows}
    near = {r[0]: set() for r in rows}
    for i, a in usable.items():
        for j, b in usable.items():
            if i != j and labels[i] == labels[j] and len(a) == len(b):
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold:
                    near[i].add(j)
    out = {}
    for i in near:
        group, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        out[i] = (len(near[i]), min(group), min(group) == i)
    return out


@pytest.mark.parametrize("dims,blocks,grid_dims,part", [(64, 4, 2, 8_000), (24, 8, 3, 10), (3, 4, 2, 8_000), (1, 4, 2, 8_000)])
def test_links_match_all_pairs(spark, monkeypatch, dims, blocks, grid_dims, part):
    monkeypatch.setattr(vector_copies, "PART_ROWS", part)
    rows = odd_vectors(dims, dims)
    got = vector_copies.group_near_vectors(spark.createDataFrame(rows, SCHEMA), 0.98, blocks, grid_dims).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == by_all_pairs(rows, 0.98)
    assert len(got) == len(rows)


def test_empty_table_and_missing_ids(spark):
    assert vector_copies.group_near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, [1.0, 2.0], 1, "", ""), (5, [1.0, 2.0], 1, "", "")]
    got = vector_copies.group_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == [(5, 0, 5, True), (None, 0, None, True)]
