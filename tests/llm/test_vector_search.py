import numpy as np
import pytest

from tradelens.llm import vector_search

SCHEMA = "vec_id long, vector array<long>, score string"


def expected(rows, is_query, k):
    usable = [(i, v) for i, v, _ in rows if i is not None and v is not None and None not in v]
    result = []
    for query, left in usable:
        if is_query(query):
            scores = [(-sum(a * b for a, b in zip(left, right)), i) for i, right in usable if i != query]
            result += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(result)


def found(spark, rows, k=5):
    vectors = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, vector_search.search(vectors.filter("vec_id % 7 = 0"), vectors, k).collect()))


@pytest.fixture
def clusters():
    rng = np.random.default_rng(5)
    centres = rng.integers(-2000, 2000, (12, 6))
    return [(i, (centres[i % 12] + rng.integers(-9, 9, 6)).tolist(), "x") for i in range(900)]


def test_equals_brute_force(spark, clusters, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_PER_GROUP", 20)
    monkeypatch.setattr(vector_search, "_BLOCK", 16)
    monkeypatch.setattr(vector_search, "MIN_SLICES", 2)
    assert found(spark, clusters) == expected(clusters, lambda i: i % 7 == 0, 5)


def test_groups_need_only_near_cells():
    pivots = np.array([[0, 100], [100, 0], [-100, 0]])
    space = vector_search.Space(pivots, 100.0)
    cells = {cell: vector_search.Cell(50, 5.0, [(10 * cell + n, float(n)) for n in range(3)]) for cell in range(3)}
    asked = {0: vector_search.Cell(5, 2.0), 1: vector_search.Cell(2, 3.0)}
    groups = vector_search.group_queries(space, asked, cells, 3)
    assert [(group.cells, set(group.rings)) for group in groups] == [([0], {0}), ([1], {1})]
    # Cells that need the same vectors are answered together.
    wide = {cell: vector_search.Cell(5, 300.0) for cell in range(3)}
    (group,) = vector_search.group_queries(space, wide, cells, 3)
    assert (sorted(group.cells), group.queries, set(group.rings)) == ([0, 1, 2], 15, {0, 1, 2})


def test_clustered_vectors_are_compared_within_few_cells(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 8))
    centres *= 5000 / np.linalg.norm(centres, axis=1, keepdims=True)
    clusters = [(i, (centres[i % 30] + rng.integers(-9, 9, 8)).astype(int).tolist(), "x") for i in range(900)]
    compared = []
    group_queries = vector_search.group_queries

    def watched(space, asked, cells, wanted):
        groups = group_queries(space, asked, cells, wanted)
        compared.append(sum(g.queries * g.vectors(cells) for g in groups))
        return groups

    monkeypatch.setattr(vector_search, "group_queries", watched)
    result = found(spark, clusters)
    assert result == expected(clusters, lambda i: i % 7 == 0, 5)
    queries = len({row[0] for row in result})
    assert compared[0] < 0.2 * queries * len(clusters)


def test_odd_rows(spark):
    same = [(i, [3, 4], "copy") for i in range(40)]
    odd = [(None, [1, 1], "a"), (42, None, "b"), (49, [1, None], "c"), (56, [], "d"), (63, [9], "e"), (70, [-5, 2, 7], None)]
    rows = same + odd + [(77, [10**6, -(10**6)], "large"), (78, [10**6, 1], "large")]
    assert found(spark, rows) == expected(rows, lambda i: i % 7 == 0, 5)
    repeated = [(7, [1, 2], "r")] * 9 + [(8, [1, 2], "r"), (9, [0, 1], "r")]
    assert found(spark, repeated) == sorted([(7, 1, 8, 5), (7, 2, 9, 2)] * 9)
    assert found(spark, rows[:1]) == []
    assert found(spark, []) == []
