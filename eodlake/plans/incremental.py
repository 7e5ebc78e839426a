"""Incremental maintenance of the price table and the moving-average table.

* ``merge_into_price_table`` upserts the provider's current bars into a versioned
  price table: readers see the previous or the new snapshot, never a mix.
* ``FeedIngest`` loads the feed pull run by pull run. It keeps every run's winning
  deliveries (raw values and arrival time), so applying runs in any order, or a run
  twice, reaches the same table.
* ``MovingAverageTable`` adds newly arrived sessions to a stored moving average,
  reading only the last ``window - 1`` sessions of the affected tickers.
* ``reload_price_window`` replaces one window of dates and leaves all other months alone.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodlake.functions.expressions import rnd, rounded_rolling_mean
from eodlake.operators.feed import (
    CANDIDATE_FIELDS,
    DEFAULT_END,
    DEFAULT_START,
    build_price_panel,
    finalize_bars,
    merge_candidates,
    merge_feed_into_prices,
    valid_bars,
)
from eodlake.operators.prepare import PANEL_REQUIRED, coerce_panel
from eodlake.operators.series import series_window
from eodlake.sources.monthly import MonthlyTable
from eodlake.sources.storage import commit_version, path_exists, read_latest, write_marker
from eodlake.sources.tables import PRICE_COLUMNS, PRICE_SCHEMA


def merge_into_price_table(
    prices: DataFrame, feed: DataFrame, table_root: str, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Upsert ``build_price_panel(feed)`` into the versioned price table at ``table_root``.

    The first call seeds the table with ``prices``. Each merge writes a new
    snapshot; a rerun with the same feed produces a snapshot with the same rows.
    """
    spark = prices.sparkSession
    current = read_latest(spark, table_root, PRICE_SCHEMA)
    if current is None:
        commit_version(prices.select(*PRICE_COLUMNS), table_root)
        current = read_latest(spark, table_root, PRICE_SCHEMA)
    merged = merge_feed_into_prices(current, build_price_panel(feed, start, end))
    commit_version(merged, table_root)
    return read_latest(spark, table_root, PRICE_SCHEMA)


#: Time between two saves of an ingest's progress.
SAVE_SECONDS = 1.0


def _numbered(runs: DataFrame) -> DataFrame:
    """The runs with a ``number`` from 1 on, day by day; only the days' counts meet in one task."""
    dated = runs.withColumn("day", F.substring(F.col("run_id").cast("string"), 1, 8))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("day").agg(F.count(F.lit(1)).alias("runs"))
    days = days.select("day", F.coalesce(F.sum("runs").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("day").orderBy("run_id"))
    return dated.join(days, "day").select("run_id", (F.col("before") + place).alias("number"))


class FeedIngest:
    """Apply pull runs to a price table exactly once, in any order.

    Deliveries of new runs are staged together as one segment, in which each run has a number. Runs
    are applied one at a time by raising the segment's progress, so the cost depends neither on the table
    nor on the runs before. A run that stops midway has no effect. Progress is saved in a small file, once
    for all runs of ``SAVE_SECONDS``. After a crash, runs that it does not name yet are applied again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._unsaved: tuple[str, int] | None = None
        self._saves, self._saved_at = 0, 0.0

    def applied_runs(self) -> DataFrame:
        """``run_id`` and ``segment`` (where its deliveries lie) of every applied run."""
        self.save_progress()
        if not path_exists(self.spark, f"{self.root}/progress"):
            return self.spark.createDataFrame([], "run_id long, segment string")
        entry = F.split("value", " ")
        lines = self.spark.read.text(f"{self.root}/progress").filter(F.col("value").rlike("^[0-9a-f]{32} [0-9]+$"))
        done = lines.groupBy(entry[0].alias("segment")).agg(F.max(entry[1].cast("long")).alias("done"))
        runs = self.spark.read.parquet(f"{self.root}/runs").join(done, "segment")
        return runs.filter(F.col("number") <= F.col("done")).select("run_id", "segment")

    def apply(self, landed: DataFrame, run_ids: list[int] | None = None, start=DEFAULT_START, end=DEFAULT_END) -> list[int]:
        """Apply the runs of ``landed`` (or those named) one after the other; returns those that were new."""
        if run_ids is not None:
            offered = self.spark.createDataFrame([(int(r),) for r in run_ids], "run_id long")
            landed = landed.join(offered, "run_id", "left_semi")
        new = landed.join(self.applied_runs(), "run_id", "left_anti")
        segment = uuid.uuid4().hex
        _numbered(new.select("run_id").distinct()).write.parquet(f"{self.root}/runs/segment={segment}")
        deliveries = valid_bars(new, start, end).groupBy("run_id", "ticker", "date")
        deliveries.agg(F.max(F.struct(*CANDIDATE_FIELDS)).alias("bar")).write.parquet(f"{self.root}/bars/segment={segment}")
        pending = self.spark.read.parquet(f"{self.root}/runs/segment={segment}").orderBy("number").select("run_id")
        applied = []
        try:
            for number, run in enumerate(pending.toLocalIterator(), start=1):
                self.publish(segment, number)
                applied.append(run[0])
        finally:
            self.save_progress()
        return applied

    def publish(self, segment: str, number: int) -> None:
        """Apply a segment's runs up to ``number``: from now on, their deliveries count."""
        self._unsaved = segment, number
        if time.monotonic() - self._saved_at >= SAVE_SECONDS:
            self.save_progress()

    def save_progress(self) -> None:
        """Record the runs applied since the last save.

        Two files take turns, so one of them is whole at any moment.
        """
        if self._unsaved is None:
            return
        segment, number = self._unsaved
        write_marker(self.spark, f"{self.root}/progress/{segment}-{self._saves % 2}", f"{segment} {number}")
        self._unsaved, self._saves, self._saved_at = None, self._saves + 1, time.monotonic()

    def current_prices(self) -> DataFrame:
        """The clean price table over all applied runs."""
        if not path_exists(self.spark, f"{self.root}/bars"):
            return self.spark.createDataFrame([], PRICE_SCHEMA)
        bars = self.spark.read.parquet(f"{self.root}/bars").join(self.applied_runs(), ["run_id", "segment"], "left_semi")
        return finalize_bars(merge_candidates(bars.select("ticker", "date", "bar"))).select(*PRICE_COLUMNS)


class MovingAverageTable:
    """A stored moving average that grows by segments of newer sessions.

    Beside the averages it keeps each ticker's last ``window - 1`` sessions and their numbers. A new
    segment reads only those and its own rows, however long the history is.
    """

    def __init__(self, spark: SparkSession, root: str, window: int = 200):
        self.spark, self.root, self.window = spark, root.rstrip("/"), window

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/sma200").drop("segment")

    def store(self, prices: DataFrame, segment: str, after: str | None = None) -> None:
        """Store the averages of ``prices``, whose sessions all follow those of the segment ``after``.

        Storing a segment again replaces it, so reruns change nothing.
        """
        fresh = coerce_panel(prices.select(*TAIL_COLUMNS[:4]), PANEL_REQUIRED)
        rows = fresh.select(*TAIL_COLUMNS[:4], F.lit(None).cast("long").alias("session"), F.lit(True).alias("new"))
        if after is not None:
            tails = self.spark.read.parquet(f"{self.root}/tails/{after}")
            touched = fresh.select("ticker").distinct()
            rows = rows.unionByName(tails.join(touched, "ticker", "left_semi").withColumn("new", F.lit(False)))
        w, own = series_window(), Window.partitionBy("ticker")
        before = F.coalesce(F.min("session").over(own) - 1, F.lit(0))
        numbered = rows.select(
            *TAIL_COLUMNS[:4], "new", (before + F.row_number().over(w)).alias("session"),
            rounded_rolling_mean("close", 4, self.window, w).alias("average"),
        )
        close = rnd("close", 4)
        averages = numbered.filter(F.col("new") & (F.col("session") >= self.window)).select(
            "date", "ticker", close.alias("close"), F.col("average").alias("sma200"),
            F.when(close > F.col("average"), 1).otherwise(0).cast("int").alias("above_sma200"),
        )
        averages.write.mode("overwrite").parquet(f"{self.root}/sma200/segment={segment}")
        last = numbered.withColumn("last", F.max("session").over(own)).filter(F.col("session") > F.col("last") - self.window + 1)
        last = last.select(*TAIL_COLUMNS)
        if after is not None:
            last = last.unionByName(tails.join(touched, "ticker", "left_anti").select(*TAIL_COLUMNS))
        last.write.mode("overwrite").parquet(f"{self.root}/tails/{segment}")


TAIL_COLUMNS = ["date", "ticker", "close", "volume", "session"]


def extend_sma200(prices: DataFrame, root: str, cutoff: str = "2025-01-01", window: int = 200) -> DataFrame:
    """Store the moving average of sessions before ``cutoff``, then extend it with the rest."""
    table = MovingAverageTable(prices.sparkSession, root, window)
    cut = F.lit(cutoff).cast("date")
    table.store(prices.filter(F.col("date") < cut), "base")
    table.store(prices.filter((F.col("date") >= cut) | F.col("date").isNull()), f"from_{cutoff}", after="base")
    return table.read()


def reload_price_window(table: MonthlyTable, feed: DataFrame, start: str, end: str) -> None:
    """Replace all stored rows dated in ``[start, end)`` by the feed's current bars of that window.

    Rows of other dates, or without one, stay exactly as they are, and months outside the window are
    not even read. Fails, leaving the table as it was, if the feed has no valid bar in the window.
    """
    first, last = (F.lit(d).cast("date") for d in (start, end))
    bars = build_price_panel(feed, start, end).select(*PRICE_COLUMNS)

    def replaced(stored: DataFrame) -> DataFrame:
        outside = (F.col("date") < first) | (F.col("date") >= last)
        return stored.filter(outside).unionByName(bars)

    table.replace_months(start, end, replaced)
