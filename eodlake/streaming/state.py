"""Tables that a stream keeps current, partition by partition.

A micro-batch writes new versions of the partitions it touches to a folder of its own, and then a
manifest that names the folder of every current partition. The table switches with that manifest:
no stored row is replaced in place, an interrupted write changes nothing, and a replayed
micro-batch starts from the manifest before it. Reading and writing look at the newest manifests only, so
the work of a micro-batch does not depend on how many came before.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodlake.sources.storage import list_dirs, list_files, path_exists, read_marker, remove, write_marker

#: Manifests that stay readable: a replay needs the last but one, and running queries may still read older ones.
KEPT_MANIFESTS = 4
#: New rows of one month that one task merges and writes, about.
PART_ROWS = 500_000

#: By table: what this run has written and not removed. Nothing else is ever removed.
_written: dict[str, dict[str, int]] = defaultdict(dict)


def _manifests(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the micro-batches that have a manifest, newest first."""
    folder = f"{root}/_manifests"
    names = list_files(spark, folder, ".json") if path_exists(spark, folder) else []
    return sorted((int(n.rsplit("/", 1)[1].removesuffix(".json")) for n in names), reverse=True)


def _partitions(spark: SparkSession, root: str, before: int | None = None) -> dict[str, str]:
    """The folder of each partition, by the newest whole manifest (written before a micro-batch)."""
    for number in _manifests(spark, root):
        if before is None or number < before:
            try:
                return json.loads(read_marker(spark, f"{root}/_manifests/{number}.json"))
            except json.JSONDecodeError:  # cut off while it was written
                continue
    return {}


def read_state(
    spark: SparkSession, root: str, schema: T.StructType, before: int | None = None, only: set[str] | None = None
) -> DataFrame:
    """The current rows, or those before a micro-batch; ``only`` names the partitions of interest."""
    held = _partitions(spark, root, before)
    paths = [f"{root}/{folder}/{name}" for name, folder in held.items() if only is None or name in only]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.fieldNames())


@contextmanager
def keeping(batch: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that keeps rows which several steps of a micro-batch use, so that they are computed once.

    Kept rows lie in twice as many partitions as the micro-batch is read in, at most: a small one needs few tasks.
    """
    kept: list[DataFrame] = []
    partitions = 2 * batch.rdd.getNumPartitions()

    def keep(rows: DataFrame) -> DataFrame:
        kept.append(rows.coalesce(partitions).persist())
        return kept[-1]

    try:
        yield keep
    finally:
        for rows in kept:
            rows.unpersist()


def merge_rows(
    new_rows: DataFrame, totals: list[Column], root: str, schema: T.StructType, batch_id: int
) -> None:
    """Reduce the stored and the new rows of each (ticker, date) to one row by the aggregates ``totals``.

    The table is partitioned by ``month``. Rows are shuffled and sorted once, for the reduction and for
    writing; a month of many rows is split over several tasks by ticker.
    """
    spark = new_rows.sparkSession
    counts = {f"month={r['month']}": r["count"] for r in new_rows.groupBy("month").count().collect()}
    if not counts:
        return
    rows = read_state(spark, root, schema, batch_id, set(counts)).unionByName(new_rows.select(*schema.fieldNames()))
    part = F.pmod(F.xxhash64("ticker"), F.lit(1 + max(counts.values()) // PART_ROWS)).alias("part")
    keys = ["month", "part", "ticker", "date"]
    merged = rows.select("*", part).repartition("month", "part").groupBy(*keys).agg(*totals)
    _write(merged.select(*schema.fieldNames()), set(counts), root, "month", batch_id)


def replace_keys(
    new_rows: DataFrame, keys: DataFrame, key_cols: list[str], root: str, schema: T.StructType, partition_col: str,
    batch_id: int,
) -> None:
    """Replace every stored row whose key is in ``keys`` by ``new_rows``.

    ``keys`` carries the key columns and the partition column. Only the partitions those keys
    fall in are read and written anew. The ``rebalance`` hint keeps each partition in few files
    while splitting an oversized one over several tasks.
    """
    touched = {f"{partition_col}={r[0]}" for r in keys.select(partition_col).distinct().collect()}
    if not touched:
        return
    stored = read_state(new_rows.sparkSession, root, schema, batch_id, touched)
    kept = stored.join(keys.select(*key_cols), key_cols, "left_anti")
    rows = kept.unionByName(new_rows.select(*schema.fieldNames())).hint("rebalance", partition_col)
    _write(rows.sortWithinPartitions(partition_col, "ticker"), touched, root, partition_col, batch_id)


def _write(rows: DataFrame, touched: set[str], root: str, partition_col: str, batch_id: int) -> None:
    """Write the touched partitions anew, then the manifest that names them."""
    spark = rows.sparkSession
    held = _partitions(spark, root, batch_id)
    folder = f"batch_id={batch_id}"
    rows.write.mode("overwrite").partitionBy(partition_col).parquet(f"{root}/{folder}")
    written = [name for name in list_dirs(spark, f"{root}/{folder}") if "=" in name]
    current = {name: f for name, f in held.items() if name not in touched} | dict.fromkeys(written, folder)
    write_marker(spark, f"{root}/_manifests/{batch_id}.json", json.dumps(current))
    _written[root] |= {f"{folder}/{name}": batch_id for name in written} | {f"_manifests/{batch_id}.json": batch_id}
    _retire(spark, root)


def _retire(spark: SparkSession, root: str) -> None:
    """Remove what this run wrote and no kept manifest needs any more."""
    kept = _manifests(spark, root)[:KEPT_MANIFESTS]
    needed = {f"_manifests/{number}.json" for number in kept}
    for number in kept:
        needed |= {f"{folder}/{name}" for name, folder in _partitions(spark, root, number + 1).items()}
    for path in [p for p, written in _written[root].items() if p not in needed and written < kept[-1]]:
        remove(spark, f"{root}/{path}")
        del _written[root][path]
