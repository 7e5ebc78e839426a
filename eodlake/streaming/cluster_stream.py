"""Clusters of suspicious moves while the provider feed streams in.

After each micro-batch the clusters of the tickers it touched are formed again, since one late bar can
join or part clusters and moves every later session by one place. Moves before a ticker's first changed
session stay as stored; those from there on are found again in its current bars. A cluster closes once
enough sessions without a move have followed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eodlake.operators.adjustments import cluster_moves, is_move, session_returns
from eodlake.operators.feed import DEFAULT_END, DEFAULT_START
from eodlake.streaming import feed_stream as fs
from eodlake.streaming.state import keeping, read_state, replace_keys

#: Partitions of the stored clusters, by a hash of the ticker.
BUCKETS = 64

CLUSTER_COLUMNS = ["ticker", "date", "trading_index", "daily_return", "cluster_id", "cluster_size"]
CLUSTER_SCHEMA = (
    T.StructType().add("ticker", "string").add("date", "date").add("trading_index", "long").add("daily_return", "double")
    .add("cluster_id", "long").add("cluster_size", "long").add("closed", "boolean").add("bucket", "integer")
)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("ticker"), F.lit(BUCKETS)).cast("int")


def ticker_changes(prices: DataFrame, changed: DataFrame) -> DataFrame:
    """One row per touched ticker: first changed session ``d0``, sessions before it, the last of them, and all sessions."""
    starts = changed.groupBy("ticker").agg(F.min("date").alias("d0"))
    earlier = F.col("date") < F.col("d0")
    return prices.select("ticker", "date").join(F.broadcast(starts), "ticker").groupBy("ticker", "d0").agg(
        F.count_if(earlier).alias("n_before"), F.max(F.when(earlier, F.col("date"))).alias("last_before"), F.count(F.lit(1)).alias("sessions"),
    )


def moves_of_changes(prices: DataFrame, changes: DataFrame, threshold: float) -> DataFrame:
    """The moves of each touched ticker from its first changed session on, numbered within its whole history.

    ``changes`` has one row per ticker and goes to every task, so that only sessions from there on are shuffled.
    """
    changes = F.broadcast(changes)
    since = prices.select("ticker", "date", "close", "volume").join(changes, "ticker")
    since = since.filter(F.col("date") >= F.coalesce("last_before", "d0")).select("ticker", "date", "close", "volume")
    moves = session_returns(since).filter(is_move(threshold)).join(changes, "ticker").filter(F.col("date") >= F.col("d0"))
    # the session before the first changed one is number 0 here
    place = F.col("trading_index") + F.greatest(F.col("n_before") - 1, F.lit(0))
    return moves.select("ticker", "date", place.alias("trading_index"), "daily_return")


def clusters_with_state(moves: DataFrame, changes: DataFrame, gap: int) -> DataFrame:
    """The moves in their clusters, each with whether its cluster is closed."""
    last = F.max("trading_index").over(Window.partitionBy("ticker", "cluster_id"))
    closed = F.col("sessions") - 1 - last >= gap
    clusters = cluster_moves(moves, gap).join(F.broadcast(changes.select("ticker", "sessions")), "ticker")
    return clusters.select(*CLUSTER_COLUMNS, closed.alias("closed"), _bucket().alias("bucket"))


def read_clusters(spark: SparkSession, out_root: str, before: int | None = None) -> DataFrame:
    """All current moves with their clusters, open ones included, and the column ``closed``."""
    rows = read_state(spark, f"{out_root}/clusters", CLUSTER_SCHEMA, before)
    return rows.select(*CLUSTER_COLUMNS, "closed")


def stream_move_clusters(
    spark: SparkSession, landing_glob: str, out_root: str, threshold: float = 0.15, gap: int = 5,
    files_per_trigger: int = 1, available_now: bool = True, start=DEFAULT_START, end=DEFAULT_END,
) -> StreamingQuery:
    """Maintain prices and move clusters as bars arrive, and report each cluster when it closes.

    ``{out_root}/reports`` gets the rows of clusters that closed (``action`` is ``closed``) and those of
    reported clusters that a late or revised bar changed (``withdrawn``); the changed cluster is then
    reported anew once it is closed. Progress is saved, so a restart resumes where the stream stopped.
    """
    root = out_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with keeping(batch) as keep:
            changed = fs.apply_deliveries(batch, root, batch_id, start, end, keep)
            prices = fs.price_rows(spark, f"{root}/prices")
            changes = keep(ticker_changes(prices, changed))
            held = keep(read_clusters(spark, root, batch_id).join(F.broadcast(changes.select("ticker", "d0")), "ticker"))
            moves = moves_of_changes(prices, changes, threshold)
            moves = moves.unionByName(held.filter(F.col("date") < F.col("d0")).select(*moves.columns))
            fresh = keep(clusters_with_state(moves, changes, gap))
            before, after = (rows.filter("closed").select(*CLUSTER_COLUMNS) for rows in (held, fresh))
            closed = after.exceptAll(before).withColumn("action", F.lit("closed"))
            reports = closed.unionByName(before.exceptAll(after).withColumn("action", F.lit("withdrawn")))
            reports.write.mode("overwrite").parquet(f"{root}/reports/batch_id={batch_id}")
            tickers = changes.select("ticker", _bucket().alias("bucket"))
            replace_keys(fresh, tickers, ["ticker"], f"{root}/clusters", CLUSTER_SCHEMA, "bucket", batch_id)

    stream = fs.landed_feed_stream(spark, landing_glob, files_per_trigger)
    return fs._start(stream, handle, f"{root}/_checkpoint", available_now)
