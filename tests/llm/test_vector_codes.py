"""Vector codes equal a direct computation, whatever the rows look like."""

import hashlib
import math
import random

import numpy as np
import pytest

from ebbflow.llm.vector_codes import hilbert_keys, nearest_entries, vector_codes


def expected(rows):
    """The same codes by comparing every part with every entry, in plain Python."""
    kept = [(k, [math.floor(1024 * x) for x in v], label) for k, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = -(-max((len(v) for _, v, _ in kept), default=0) // 4) * 4
    kept = sorted(((k, v + [0] * (width - len(v)), label) for k, v, label in kept), key=lambda r: (r[0], r[1]))
    size = width // 4
    parts = [[v[p * size:(p + 1) * size] for _, v, _ in kept] for p in range(4)]
    books = [[list(v) for v in part[:256]] for part in parts]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    near = lambda v, book: min((apart(v, e), k) for k, e in enumerate(book))
    for _ in range(4):
        for part, book in zip(parts, books, strict=True):
            own = {}
            for v in part:
                own.setdefault(near(v, book)[1], []).append(v)
            for k, vs in own.items():
                book[k] = [sum(xs) // len(vs) for xs in zip(*vs, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = [[near(part[i], book) for part, book in zip(parts, books, strict=True)] for i in range(len(kept))]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for (_, _, label), error in zip(kept, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + error
    return sorted((k, "".join(f"{c:02x}" for _, c in f), error, by_label[label], digest)
                  for (k, _, label), f, error in zip(kept, found, errors, strict=True))


def table(spark, rows):
    return spark.createDataFrame([(k, v, label, "x", "y") for k, v, label in rows],
                                 "vec_id long, embedding array<double>, label int, vector string, code string")


def odd_rows():
    """Made-up vectors: copies, ties, unusable components, different lengths and repeated ids."""
    random.seed(5)
    rows = [(k, [random.choice([-0.3, 0.0, 0.1, random.gauss(0, 0.2)]) for _ in range(8)], k % 3) for k in range(300)]
    rows += [(k, [0.25] * 8, None) for k in range(300, 420)]
    rows += [(7, [0.5] * 8, 1), (7, [0.5] * 8, 1), (500, [0.1] * 5, 2), (501, [], None), (502, None, 1),
             (503, [0.1, None] + [0.0] * 6, 1), (504, [math.nan] * 8, 1), (505, [math.inf] + [0.0] * 7, 1),
             (-1, [-900.0] * 8, 9)]
    return rows


@pytest.mark.parametrize("rows", [odd_rows(), odd_rows()[:9], [(1, None, 1)], []], ids=["odd", "few", "null", "empty"])
def test_codes_equal_a_direct_computation(spark, rows):
    out = vector_codes(table(spark, rows))
    assert out.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, out.collect())) == expected(rows)


def test_the_curve_visits_every_cell_and_only_moves_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_a_block_far_from_all_but_one_entry_needs_no_vectors():
    part = np.array([[1, 1], [2, 3]], np.int32)
    book = np.array([[500, 0], [0, 0], [0, 400]], np.int64)
    near = nearest_entries(part, part.min(0), part.max(0), book, distances=False)
    assert (near.common, near.entries) == (1, None)
    huge = np.array([[(1 << 25) - 1] * 16], np.int32)
    near = nearest_entries(huge, huge[0], huge[0], -huge.astype(np.int64))
    assert near.distances[0] == 16 * (2 * ((1 << 25) - 1)) ** 2
