"""Vector codes against a plain k-means over all points."""

import numpy as np
import pytest

from tallyframe.llm import codebooks


@pytest.mark.parametrize("width, bits", [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours(width, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * width), -1).reshape(-1, width)
    places = codebooks.hilbert_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    steps = np.diff(cells[np.argsort(places)], axis=0)
    assert (np.abs(steps).sum(1) == 1).all()


def plain(vectors, parts, entries, rounds):
    codes, errors, books = [], 0, []
    for own in np.split(vectors, parts, axis=1):
        book = own[:entries].copy()
        for again in range(rounds + 1):
            distances = ((own[:, None] - book) ** 2).sum(-1)
            best = distances.argmin(1)
            for entry in set(best.tolist()) if again < rounds else ():
                members = own[best == entry]
                book[entry] = [int(x) // len(members) for x in members.sum(0)]
        codes.append(best)
        errors += distances.min(1)
        books.append(book)
    return np.stack(codes, 1), errors, books


@pytest.mark.parametrize("spread, scale", [(3, 40), (400, 2), (2, 200_000)])
def test_codes_match_plain_search(spark, spread, scale):
    chosen = np.random.default_rng(spread)
    centres = chosen.integers(-scale, scale, (12, 8)) * 10
    vectors = centres[chosen.integers(0, 12, 900)] + chosen.integers(-spread, spread + 1, (900, 8))
    vectors[100:400] = vectors[100]  # a third of the rows are copies
    rows = [(i, v.tolist(), "x", "y", i % 3) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, row string, codes string, label int")
    coded, books = codebooks.compress(table.repartition(6), entries=20, rounds=3, block=16)
    codes, errors, expected = plain(vectors, 4, 20, 3)
    assert coded.columns == ["vec_id", "row", "label", "codes", "error"]
    assert all((a == b).all() for a, b in zip(books, expected))
    assert {r.vec_id: (r.row, r.codes, r.error) for r in coded.collect()} == {
        i: ("x", codes[i].tolist(), errors[i]) for i in range(900)
    }


def test_odd_vectors(spark):
    rows = [(1, [1, 2, 3, 4]), (1, [1, 2, 3, 4]), (None, [9, 9, 9, 9]), (2, None), (3, [1, None, 2, 3]), (4, []), (5, [1, 2]), (6, [2**40, 0, 0, 0])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    coded, books = codebooks.compress(table, entries=3, rounds=0)
    assert [book.ravel().tolist() for book in books] == [[1, 1, 2**24], [2, 2, 0], [3, 3, 0], [4, 4, 0]]
    found = sorted(((r.vec_id or 0, r.codes, r.error) for r in coded.collect()), key=str)
    far = 8**2 + 7**2 + 6**2 + 5**2
    assert found == [(0, [0, 0, 0, 0], far), (1, [0, 0, 0, 0], 0), (1, [0, 0, 0, 0], 0), (5, None, None), (6, [2, 2, 2, 2], 0)]
    coded, books = codebooks.compress(table.limit(0))
    assert coded.count() == 0 and books == []
