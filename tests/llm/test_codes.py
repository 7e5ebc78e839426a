"""Vector codes against plain rounds over all vectors; all vectors are made up."""

import numpy as np

from eodlake.llm.codes import Forest, compress, nearest_entries, plant, with_group_total


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry."""
    points = np.floor(4096 * np.array(vectors, dtype=np.float64)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        away = np.square(points[:, :, None] - books[None]).sum(axis=-1)
        code = away.argmin(axis=-1)
        for p in range(parts if step < rounds else 0):
            for e in range(books.shape[1]):
                if (code[:, p] == e).any():
                    books[p, e] = points[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    return code, away.min(axis=-1).sum(axis=-1), books


def test_trees_give_the_nearest_entry_of_every_point():
    rng = np.random.default_rng(1)
    for shape in [(1, 2, 3), (500, 4, 2), (700, 3, 8)]:
        points = rng.integers(-40, 40, shape) * rng.choice([1, 50], (shape[0], 1, 1))
        points[rng.random(shape[0]) < 0.4] = points[0]
        books = np.concatenate((points[:5], rng.integers(-40, 40, (9, *shape[1:])))).transpose(1, 0, 2)
        forest = Forest.unpacked(plant(points).packed())
        begin, end, part, entry = nearest_entries(forest, books)
        order = np.argsort(begin)
        assert begin[order][0] == 0 and (begin[order][1:] == end[order][:-1]).all() and end.max() == shape[0] * shape[1]
        found = np.empty(shape[0] * shape[1], dtype=np.int64)
        found[forest.source] = np.repeat(entry[order], (end - begin)[order])
        expected = np.square(points[:, :, None] - books[None]).sum(axis=-1).argmin(axis=-1)
        assert (found.reshape(shape[1], -1).T == expected).all()
        assert (forest.running_sums()[-1] == points.sum(axis=(0, 1))).all()


def test_codes_equal_plain_rounds_with_odd_rows(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).round(2) + rng.integers(0, 3, (3000, 1))
    vectors[1000:1800] = vectors[7]
    rows = [(i, v.tolist(), None if i % 3 else i % 2, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 8]
    rows += [(-i if v != [1.0] * 8 else 9000, v, 1, "x") for i, v in enumerate(odd, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(3)
    found, books = compress(table, keep=("label",))
    code, error, expected = plain_codes(vectors)
    assert (books == expected).all()
    got = sorted(with_group_total(found, "label", "error", "all_errors").collect(), key=lambda r: r.vec_id)
    assert [(r.vec_id, r.code, r.error) for r in got] == [(i, bytes(c.tolist()), e) for i, (c, e) in enumerate(zip(code, error))]
    labels = np.array([-1 if i % 3 else i % 2 for i in range(3000)])
    assert [r.all_errors for r in got] == [error[labels == k].sum() for k in labels]


def test_fewer_vectors_than_entries_and_none(spark):
    table = spark.createDataFrame([(1, [0.5] * 8), (1, [0.5] * 8), (2, [-0.5] * 8)], "vec_id long, embedding array<float>")
    found, books = compress(table)
    assert [bytes(r.code) for r in found.orderBy("vec_id").collect()] == [bytes(8), bytes(8), b"\2" * 8] and books.shape == (8, 3, 1)
    assert compress(table.where("false"))[0].count() == 0
