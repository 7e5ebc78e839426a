"""Compress vectors to short codes: each part of a vector becomes the number of the nearest codebook entry.

Codebooks are found by Lloyd's rounds over trees that are built once. Every block of vectors has
one cover tree for each part position: below a node lie points within its radius, and its children
are far from each other and cover half the radius. A round walks down from the roots. Where the
triangle inequality leaves one entry for a whole subtree, running sums give the subtree's sum at
once. Only where several entries remain at the leaves are points compared, in whole numbers.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodlake.sources.storage import new_work_dir

#: Vectors whose parts share one set of trees.
BLOCK = 2048
#: Nodes with no more points than this are leaves.
LEAF = 32
#: Joining the totals of groups to their rows spreads each group over this many tasks.
SPREAD = 32


class Forest(NamedTuple):
    """Cover trees of all part positions. A node's points are neighbours in ``points``, its children in the other arrays."""

    points: np.ndarray  # whole-numbered coordinates in tree order
    source: np.ndarray  # for each point: part position * number of vectors + vector
    begin: np.ndarray
    end: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    part: np.ndarray
    child: np.ndarray  # number of the first child
    children: np.ndarray

    def packed(self) -> bytes:
        """The arrays with whole numbers in as few bytes as they need."""
        least = lambda a: np.result_type(*(np.min_scalar_type(x) for x in (-1, a.min(), a.max())))
        return pickle.dumps([a if a.dtype.kind == "f" else a.astype(least(a)) for a in self], protocol=5)

    @classmethod
    def unpacked(cls, data: bytes) -> Forest:
        return cls(*(a if a.dtype.kind == "f" else a.astype(np.int64) for a in pickle.loads(data)))

    def running_sums(self) -> np.ndarray:
        """Sums of all points before each place."""
        return np.concatenate((np.zeros((1, self.points.shape[1]), dtype=np.int64), np.cumsum(self.points, axis=0)))


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square((a - b).astype(np.float64)).sum(axis=-1))


def _shared_out(points: np.ndarray, owner: np.ndarray, centre: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """For each point the number of its child within its node: the first centre in reach.

    The first centre is the node's own, each later one is the node's first point that is still left.
    """
    child, left, number = np.zeros(len(points), dtype=np.int64), np.arange(len(points)), 0
    while len(left):
        if number:
            first = np.flatnonzero(np.diff(owner[left], prepend=-1))
            centre[owner[left[first]]] = points[left[first]]
        far = _distance(points[left], centre[owner[left]]) > reach[owner[left]]
        child[left[~far]] = number
        left, number = left[far], number + 1
    return child


def plant(vectors: np.ndarray) -> Forest:
    """Cover trees over whole-numbered ``vectors`` of shape (vector, part position, coordinate)."""
    total, parts, _ = vectors.shape
    points = vectors.transpose(1, 0, 2).reshape(parts * total, -1)
    order = np.arange(len(points))
    begin, end, part = np.arange(parts) * total, np.arange(1, parts + 1) * total, np.arange(parts)
    centre, levels, made = points[begin], [], parts
    while len(begin):
        size = end - begin
        owner = np.repeat(np.arange(len(begin)), size)
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - begin, size)
        radius = np.maximum.reduceat(_distance(points[order[place]], centre[owner]), np.cumsum(size) - size)
        split = (size > LEAF) & (radius > 0)
        inner = split[owner]
        place, owner = place[inner], owner[inner]
        child = _shared_out(points[order[place]], owner, centre.copy(), radius / 2)
        sort = np.lexsort((child, owner))
        order[place] = order[place[sort]]
        new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(child[sort], prepend=-1) != 0))
        children = np.bincount(owner[new], minlength=len(begin))
        levels.append((begin, end, centre, radius, part, made + np.cumsum(children) - children, children))
        made += len(new)
        begin, part = place[new], part[owner[new]]
        end = begin + np.diff(new, append=len(place))
        centre = points[order[begin]]
    return Forest(points[order], order, *(np.concatenate(x) for x in zip(*levels, strict=True)))


def nearest_entries(forest: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of points with their part position and nearest entry; ties go to the lower entry.

    ``books`` has shape (part position, entry, coordinate).
    """
    node = np.arange(len(books))
    open_entries = np.ones((len(node), books.shape[1]), dtype=bool)
    found = []
    while len(node):
        part, reach = forest.part[node], 2 * forest.radius[node][:, None]
        away = np.where(open_entries, _distance(forest.centre[node][:, None], books[part]), np.inf)
        open_entries &= away <= (away.min(axis=1, keepdims=True) + reach) * (1 + 1e-9)
        sure = open_entries.sum(axis=1) == 1
        found.append((forest.begin[node[sure]], forest.end[node[sure]], part[sure], open_entries[sure].argmax(axis=1)))
        leaf = node[~sure & (forest.children[node] == 0)]
        size = forest.end[leaf] - forest.begin[leaf]
        point = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - forest.begin[leaf], size)
        part = np.repeat(forest.part[leaf], size)
        exact = np.square(forest.points[point][:, None] - books[part]).sum(axis=-1)
        found.append((point, point + 1, part, exact.argmin(axis=1)))
        inner = ~sure & (forest.children[node] > 0)
        count = forest.children[node[inner]]
        open_entries = np.repeat(open_entries[inner], count, axis=0)
        node = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - forest.child[node[inner]], count)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _usable(vector: Column) -> Column:
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, fine) & (F.size(vector) > 0), F.lit(False))


def _whole(vectors: list[list[float]] | np.ndarray, parts: int, scale: int) -> np.ndarray:
    vectors = np.asarray(vectors, dtype=np.float64)
    return np.floor(scale * vectors).astype(np.int64).reshape(len(vectors), parts, -1)


def _totals(trees: DataFrame, books: np.ndarray) -> list:
    """For every part position and entry in use: how many points are nearest to it, and their sum."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts * entries, width), dtype=np.int64), np.zeros(parts * entries, dtype=np.int64)
        for batch in batches:
            for tree in batch.column("tree"):
                forest = Forest.unpacked(tree.as_buffer())
                begin, end, part, entry = nearest_entries(forest, books)
                sums = forest.running_sums()
                np.add.at(total, part * entries + entry, sums[end] - sums[begin])
                np.add.at(count, part * entries + entry, end - begin)
        used = np.flatnonzero(count)
        columns = [used // entries, used % entries, count[used], *total[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = ["part", "entry", "count", *(f"sum{i}" for i in range(width))]
    rows = trees.select("tree").mapInArrow(summed, ", ".join(f"{n} long" for n in names))
    return rows.groupBy("part", "entry").agg(*(F.sum(n) for n in names[2:])).collect()


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
    id_column: str = "vec_id", vector_column: str = "embedding", keep: tuple[str, ...] = (),
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks with shape (part position, entry, coordinate).

    Components become whole numbers, ``floor(scale * x)``, and vectors are cut into ``parts`` equal
    parts. Codebooks begin with the parts of the ``entries`` smallest ids. In each round every entry
    becomes the mean of the parts nearest to it, rounded down; unused ones stay.

    Returns one row per vector: its id, the columns to ``keep``, ``code`` (one byte per part) and
    ``error`` (its squared distance from the entries). Vectors that are NULL, empty, hold a NULL or
    non-finite component or have another length than the vector with the smallest id take no part;
    an empty table gives an empty table. Repeated rows stay. Squared distances must fit 64 bits.
    """
    spark = vectors.sparkSession
    row = F.struct(*(F.col(c) for c in dict.fromkeys((id_column, *keep))))
    rows = vectors.select(row.alias("row"), F.col(vector_column).cast("array<double>").alias("vector")).where(_usable(F.col("vector")))
    first = rows.select(F.col("row").getField(id_column).alias("id"), "vector").orderBy("id", "vector").limit(entries).collect()
    length = len(first[0].vector) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    first = [r.vector for r in first if len(r.vector) == length]
    books = _whole(first, parts, scale).transpose(1, 0, 2) if first else np.zeros((parts, 0, 1), dtype=np.int64)

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                own = batch.slice(at, BLOCK)
                forest = plant(_whole(own.column("vector").flatten().to_numpy().reshape(own.num_rows, -1), parts, scale))
                held = pa.ListArray.from_arrays(pa.array([0, own.num_rows], pa.int32()), pa.concat_arrays([own.column("row")]))
                yield pa.RecordBatch.from_arrays([held, pa.array([forest.packed()])], names=["rows", "tree"])

    kind = rows.schema["row"].dataType
    folder = new_work_dir(spark, "vector_trees")
    trees = rows.where(F.size("vector") == length).mapInArrow(
        planted, T.StructType([T.StructField("rows", T.ArrayType(kind)), T.StructField("tree", T.BinaryType())])
    )
    trees.write.parquet(folder)
    trees = spark.read.parquet(folder)
    for _ in range(rounds if first else 0):
        for part, entry, count, *total in _totals(trees, books):
            books[part, entry] = [x // count for x in total]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, tree in enumerate(batch.column("tree")):
                forest = Forest.unpacked(tree.as_buffer())
                begin, end, part, entry = nearest_entries(forest, books)
                order = np.argsort(begin)
                entry, part = (np.repeat(x[order], (end - begin)[order]) for x in (entry, part))
                code, error = np.empty(len(entry), dtype=np.uint8), np.empty(len(entry), dtype=np.int64)
                code[forest.source] = entry
                error[forest.source] = np.square(forest.points - books[part, entry]).sum(axis=1)
                codes = [bytes(c) for c in code.reshape(parts, -1).T]
                errors = error.reshape(parts, -1).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rows")[i].values, pa.array(codes, pa.binary()), pa.array(errors)], names=["row", "code", "error"]
                )

    out = T.StructType([T.StructField("row", kind), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return trees.mapInArrow(coded, out).select("row.*", "code", "error"), books


def with_group_total(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """The rows with the sum of ``value`` over all rows of their group; NULL is a group too.

    Each group's total is repeated for ``SPREAD`` tasks, so a very large group is joined by many.
    """
    totals = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name))
    totals = totals.withColumn("_spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = rows.withColumn("_own", F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int"))
    joined = spread.join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_own") == F.col("_spread")))
    return joined.drop("_group", "_spread", "_own")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, and the errors of all that share a label."""
    found, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_group_total(found, "label", "error", "label_error").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
