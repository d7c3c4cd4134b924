"""Exact search for the vectors with the highest inner products.

A Voronoi join: sampled vectors serve as pivots, and every query and vector
belongs to the cell of its nearest pivot. From each cell's summary (its radius,
and the distances of the vectors closest to its pivot) follows how far away the
results of a group of queries can be at most. Only vectors that can be as near
as that are sent to the group, where blocks of scores settle the rest. Each cell's
queries are a group; neighbouring cells share one if they need the same vectors.

With one more component, chosen so that all vectors get the same length, the
nearest vectors are those with the highest inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tradelens.llm.storage import stored

PIVOTS = 64
# A task compares about as many queries with as many vectors, at most.
QUERIES_PER_GROUP = 200_000
VECTORS_PER_SLICE = 200_000
# Vectors are divided further if need be, so that a small search has many tasks too.
MIN_SLICES = 32
# Cells share a group if that adds at most this share of comparisons.
SHARING = 0.1
_BLOCK = 2048


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


@dataclass
class Space:
    """The pivots, and the length that one more component gives to all vectors."""

    pivots: np.ndarray
    length: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.length**2 - (vectors.astype(np.float64) ** 2).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """From each point to each pivot."""
        pivots = self.lift(self.pivots)
        squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
        return np.sqrt(np.maximum(squares, 0))


def _in_cells(vectors: DataFrame, space: Space, are_queries: bool) -> DataFrame:
    """(id, cell, distance, content): each vector's nearest pivot and its packed
    components. Queries get a last component of 0."""
    width = space.pivots.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            points = np.column_stack([rows, np.zeros(len(rows))]) if are_queries else space.lift(rows)
            distances = space.distances(points)
            cells = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(cells.astype(np.int32)),
                    pa.array(distances[np.arange(len(rows)), cells]),
                    pa.array([row.tobytes() for row in rows], pa.binary()),
                ],
                ["id", "cell", "distance", "content"],
            )

    schema = T.StructType(
        [
            vectors.schema["id"],
            T.StructField("cell", T.IntegerType()),
            T.StructField("distance", T.DoubleType()),
            T.StructField("content", T.BinaryType()),
        ]
    )
    return vectors.select("id", "vector").mapInArrow(assign, schema)


def _chain(between: np.ndarray) -> list[int]:
    """All pivots in an order in which each is followed by the nearest one left."""
    order, left = [0], set(range(1, len(between)))
    while left:
        order.append(min(left, key=between[order[-1]].__getitem__))
        left.remove(order[-1])
    return order


@dataclass
class Cell:
    """The number of vectors in a cell, their largest distance from its pivot, and
    the ids and distances of the closest ones."""

    size: int
    radius: float
    closest: list[tuple[int, float]] = field(default_factory=list)


@dataclass
class Group:
    """Cells whose `queries` are answered together. `rings` has the distances from
    each pivot between which the vectors that they need lie."""

    cells: list[int]
    queries: int
    rings: dict[int, tuple[float, float]]

    def join(self, other: Group) -> Group:
        rings = dict(self.rings)
        for cell, (low, high) in other.rings.items():
            own = rings.get(cell, (low, high))
            rings[cell] = min(low, own[0]), max(high, own[1])
        return Group(self.cells + other.cells, self.queries + other.queries, rings)

    def vectors(self, cells: dict[int, Cell]) -> int:
        """How many vectors it gets, at most."""
        return sum(cells[cell].size for cell in self.rings)


def group_queries(space: Space, asked: dict[int, Cell], cells: dict[int, Cell], wanted: int) -> list[Group]:
    """The groups of the queries in `asked`, with what they need of the vectors in
    `cells`.

    `wanted` different vectors are at most as far from a query as the way over both
    pivots, so no result is farther than that.
    """
    between = space.distances(space.lift(space.pivots))
    slack = 1e-6 * (space.length + max((cell.radius for cell in asked.values()), default=0.0))
    groups: list[Group] = []
    for cell in _chain(between):
        if cell not in asked:
            continue
        ways: dict[int, float] = {}
        for other, held in cells.items():
            for name, distance in held.closest:
                ways[name] = min(between[cell][other] + distance, ways.get(name, np.inf))
        radius = asked[cell].radius
        farthest = radius + sorted(ways.values())[wanted - 1] if len(ways) >= wanted else np.inf
        reach = farthest + radius + slack
        rings = {
            other: (float(between[cell][other] - reach), float(between[cell][other] + reach))
            for other, held in cells.items()
            if between[cell][other] - reach <= held.radius
        }
        groups.append(Group([cell], asked[cell].size, rings))
        if len(groups) > 1:
            parts = groups[-2:]
            both = parts[0].join(parts[1])
            apart = sum(part.queries * part.vectors(cells) for part in parts)
            if both.queries * both.vectors(cells) <= (1 + SHARING) * apart:
                groups[-2:] = [both]
    return groups


def candidates(scores: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the scores above each row's `floor` that can be among
    the row's `k` highest."""
    above = scores > floor[:, None]
    if scores.shape[1] > k and np.isneginf(floor).any():
        above &= scores >= np.partition(scores, -k, axis=1)[:, -k :][:, :1]
    return np.nonzero(above)


def _unpack(contents: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(contents.to_pylist()), np.int64).reshape(-1, width)


def _solve(queries: pa.Table, vectors: pa.Table, width: int, k: int) -> Iterator[pa.Table]:
    # In the order of the ids, a later vector only counts if it scores higher.
    vectors = vectors.sort_by("id")
    left, right = _unpack(queries["content"], width), _unpack(vectors["content"], width)
    # Sums of whole numbers are exact in floating point up to these bounds.
    lengths = [np.sqrt((side.astype(float) ** 2).sum(axis=1).max(initial=0)) for side in (left, right)]
    kind = np.float32 if lengths[0] * lengths[1] < 2**24 else np.float64
    left, right = left.astype(kind), right.astype(kind)
    own, ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
    for first in range(0, len(left), _BLOCK):
        part = slice(first, first + _BLOCK)
        floor = np.full(len(left[part]), -np.inf, kind)
        rows, columns, found = np.array([], np.int64), np.array([], np.int64), np.array([], kind)
        for begin in range(0, len(right), _BLOCK):
            scores = left[part] @ right[begin : begin + _BLOCK].T
            block_ids = ids[begin : begin + _BLOCK]
            for row in np.flatnonzero(np.isin(own[part], block_ids)):
                scores[row, block_ids == own[first + row]] = -np.inf
            new_rows, new_columns = candidates(scores, floor, k)
            rows = np.append(rows, new_rows)
            columns = np.append(columns, new_columns + begin)
            found = np.append(found, scores[new_rows, new_columns])
            order = np.lexsort((columns, -found, rows))
            place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
            order, place = order[place < k], place[place < k]
            rows, columns, found = rows[order], columns[order], found[order]
            floor[rows[place == k - 1]] = found[place == k - 1]
        yield pa.table(
            {
                "row": queries["row"].take(pa.array(rows + first)),
                "query": queries["id"].take(pa.array(rows + first)),
                "id": vectors["id"].take(pa.array(columns)),
                "score": pa.array(found.astype(np.int64)),
            }
        )


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    whole = F.col(vector).cast("array<bigint>")
    usable = vectors.select(F.col(key).cast("long").alias("id"), whole.alias("vector"))
    return usable.filter(F.col("id").isNotNull() & F.coalesce(~F.exists("vector", F.isnull), F.lit(False)))


def search(
    queries: DataFrame, vectors: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """(query_id, rank, `key`, score): the `k` highest inner products of each
    query with `vectors`, or as many as there are; equal ones by smaller key.

    Vectors are arrays of whole numbers, in both tables under the same column
    names; shorter ones count as ending in zeros. A query is not compared with
    vectors that have its own key. Rows without a key or vector, or with a null
    in it, take no part. Repeated queries are answered each, and repeated
    vectors found each. Other columns are left out. Scores are exact up to
    2^53.
    """
    spark = vectors.sparkSession
    source, asked = _usable(vectors, key, vector), _usable(queries, key, vector)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = source.agg(
        F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.sqrt(F.max(square)), F.lit(0.0))
    ).first()
    width = max(width, asked.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0], 1)
    sample = source.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = np.zeros((max(len(sample), 1), width), np.int64)
    for place, row in enumerate(sample):
        pivots[place, : len(row.vector)] = row.vector
    space = Space(pivots, longest)

    placed = stored(_in_cells(source, space, are_queries=False), "vectors-in-cells")
    asked = _in_cells(asked, space, are_queries=True).withColumn("row", F.monotonically_increasing_id())
    asked = stored(asked, "queries-in-cells")

    # All summaries are bounded by the number of pivots.
    def summary(members: DataFrame) -> dict[int, Cell]:
        rows = members.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()
        return {row.cell: Cell(row.n, row.radius) for row in rows}

    cells = summary(placed)
    by_distance = Window.partitionBy("cell").orderBy("distance")
    closest = placed.select("cell", "id", "distance", F.row_number().over(by_distance).alias("place"))
    for row in closest.filter(F.col("place") <= k + 1).collect():
        cells[row.cell].closest.append((row.id, row.distance))
    # One more than asked for, as a query's own vector may be among them.
    groups = group_queries(space, summary(asked), cells, k + 1)

    # A group of many queries becomes several, each with the same needs.
    needed = sum(group.vectors(cells) for group in groups)
    per_slice = max(1, min(VECTORS_PER_SLICE, needed // MIN_SLICES))
    places, rings, first = [], [], 0
    for group in groups:
        slices, parts = -(-group.vectors(cells) // per_slice), -(-group.queries // QUERIES_PER_GROUP)
        if slices:
            places += [(cell, first, parts, slices) for cell in group.cells]
        for part in range(first, first + parts):
            rings += [(cell, part, slices, low, high) for cell, (low, high) in group.rings.items()]
        first += parts

    place_of_cell = spark.createDataFrame(places, "cell int, first int, parts int, slices int")
    left = asked.join(F.broadcast(place_of_cell), "cell").select(
        (F.col("first") + F.pmod(F.xxhash64("row"), F.col("parts"))).cast("int").alias("group"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        "row",
        "id",
        "content",
    )
    needs = spark.createDataFrame(rings, "cell int, group int, slices int, low double, high double")
    right = (
        placed.withColumn("place", F.monotonically_increasing_id())
        .join(F.broadcast(needs), "cell")
        .filter(F.col("distance").between(F.col("low"), F.col("high")))
        .select("group", F.pmod("place", "slices").cast("int").alias("slice"), "id", "content")
    )

    def solve(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        schema = pa.schema([("row", pa.int64()), ("query", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
        return pa.concat_tables([schema.empty_table(), *_solve(queries, vectors, width, k)])

    found = (
        left.groupBy("group", "slice")
        .cogroup(right.groupBy("group", "slice"))
        .applyInArrow(solve, "row long, query long, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "id"))
    return (
        found.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(key), "score")
    )
