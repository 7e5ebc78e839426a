"""Incremental maintenance of the daily market regime under late and revised bars.

Two small state tables sit between the price table and the regime:

* ``contributions`` — one row per (ticker, date): the session's finite daily return,
  whether its 200-session moving average exists, and whether the close is above it
  (partitioned by month);
* ``daily`` — one row per date: the sums those rows add up to (return sum and count,
  panel rows, tickers with an average, tickers above it).

A changed bar can only alter its own ticker's contributions from its date onwards,
and only up to ``window - 1`` sessions later. So each micro-batch recomputes, per
touched ticker, the sessions from its earliest changed date with ``window - 1``
sessions of context read from a bounded calendar look-back (falling back to the
ticker's whole history when the look-back is too short), replaces those
contributions, re-sums only the affected dates, and relabels the daily series,
which holds one row per date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodlake.functions.expressions import div, is_finite, rnd, rounded_rolling_mean
from eodlake.operators import regime
from eodlake.operators.prepare import SESSION_KEYS
from eodlake.sources.storage import commit_version, latest_version, version_path
from eodlake.streaming.state import merge_rows, read_state

#: A later micro-batch's value replaces an earlier one: ``batch`` comes first, so it is the larger.
CONTRIBUTION_TYPE = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("r", T.DoubleType()),
        T.StructField("has_sma", T.BooleanType()),
        T.StructField("above", T.IntegerType()),
    ]
)
CONTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("value", CONTRIBUTION_TYPE),
        T.StructField("month", T.DateType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("sum_r", T.DoubleType()),
        T.StructField("n_r", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_sma", T.LongType()),
        T.StructField("n_above", T.LongType()),
    ]
)


def context(prices: DataFrame, starts: DataFrame, window: int, lookback_days: int) -> DataFrame:
    """Each touched ticker's rows from ``window - 1`` sessions before its first change.

    Rows come from a calendar look-back; tickers with fewer than ``window - 1`` earlier sessions in
    it are read over their whole history (``_complete``). ``starts`` has one row per ticker and goes to every
    task, so that only the rows of interest are shuffled.
    """
    floor = starts.agg(F.min("d0")).collect()[0][0]
    if floor is None:
        none = F.lit(None).cast("date")
        return prices.limit(0).select("ticker", "date", "close", "volume", none.alias("d0"), none.alias("d1"), F.lit(True).alias("_complete"))
    lower_month = (floor - dt.timedelta(days=lookback_days)).replace(day=1)
    recent = F.col("date") >= F.date_sub("d0", lookback_days)
    earlier = prices.filter(F.col("month") >= F.lit(lower_month)).select("ticker", "date").join(F.broadcast(starts), "ticker")
    earlier = earlier.filter(recent & (F.col("date") < F.col("d0"))).groupBy("ticker").agg(F.count(F.lit(1)).alias("n_before"))
    short = F.coalesce("n_before", F.lit(0)) < window - 1
    starts = starts.join(earlier, "ticker", "left").select("ticker", "d0", "d1", short.alias("_complete"))
    rows = prices.select("ticker", "date", "close", "volume").join(F.broadcast(starts), "ticker")
    return rows.filter(F.col("_complete") | recent)


def refresh_contributions(
    prices: DataFrame, changed: DataFrame, contrib_root: str, batch_id: int, window: int = 200, lookback_days: int = 300,
    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Recompute and store the contributions of touched tickers, from their first changed date until no average reaches back to the last.

    Returns the dates whose contributions were rewritten.
    """
    starts = changed.groupBy("ticker").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    ctx = context(prices, starts, window, lookback_days)
    w = Window.partitionBy("ticker").orderBy(*SESSION_KEYS)
    rows = ctx.select(
        "ticker", "date", "close", "d0", "_complete",
        F.lag("close", 1).over(w).alias("prev_close"),
        F.row_number().over(w).alias("_n"),
        rounded_rolling_mean("close", 4, window, w).alias("_sma"),
        F.count_if(F.col("date") > F.col("d1")).over(w).alias("_after"),
    ).filter((F.col("date") >= F.col("d0")) & (F.col("_after") < window))
    # Rows emitted from a look-back context have at least window - 1 predecessors,
    # so their average is always complete; whole histories count from session one.
    has_sma = ~F.col("_complete") | (F.col("_n") >= window)
    ret = div("close", "prev_close") - 1
    value = F.struct(
        F.lit(batch_id).cast("long").alias("batch"),
        F.when(is_finite(ret), ret).alias("r"),
        has_sma.alias("has_sma"),
        F.when(has_sma & (rnd("close", 4) > F.col("_sma")), 1).otherwise(0).cast("int").alias("above"),
    )
    out = keep(rows.select("ticker", "date", value.alias("value"), F.trunc("date", "month").alias("month")))
    merge_rows(out, [F.max("value").alias("value")], contrib_root, CONTRIBUTION_SCHEMA, batch_id)
    return out.select("date", "month").distinct()


def refresh_daily(spark: SparkSession, contrib_root: str, dates: DataFrame, daily_root: str, batch_id: int) -> DataFrame:
    """Re-sum the affected dates and store the daily table as snapshot ``batch_id + 1``.

    The base is the newest snapshot written before this micro-batch, so a replayed
    micro-batch reproduces the same snapshot.
    """
    months = {f"month={r[0]}" for r in dates.select("month").distinct().collect()}
    contrib = read_state(spark, contrib_root, CONTRIBUTION_SCHEMA, only=months)
    contrib = contrib.join(F.broadcast(dates.select("date")), "date", "left_semi").select("date", "value.*")
    sums = contrib.groupBy("date").agg(
        F.sum("r").alias("sum_r"),
        F.count("r").alias("n_r"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("has_sma").alias("n_sma"),
        F.count_if(F.col("has_sma") & (F.col("above") != 0)).alias("n_above"),
    )
    base_version = latest_version(spark, daily_root, at_most=batch_id)
    if base_version is None:
        daily = sums
    else:
        base = spark.read.schema(DAILY_SCHEMA).parquet(version_path(daily_root, base_version))
        daily = base.join(dates.select("date"), "date", "left_anti").unionByName(sums.select(*DAILY_SCHEMA.fieldNames()))
    commit_version(daily.select(*DAILY_SCHEMA.fieldNames()).coalesce(1), daily_root, version=batch_id + 1)
    return spark.read.schema(DAILY_SCHEMA).parquet(version_path(daily_root, batch_id + 1))


def regime_from_daily(daily: DataFrame) -> DataFrame:
    """The regime rows from the per-date sums (one row per panel date)."""
    dates = daily.filter(F.col("n_rows") > 0)
    ewr = dates.select(
        "date",
        F.when(F.col("n_r") > 0, F.col("sum_r") / F.col("n_r")).otherwise(F.lit(0.0)).alias("equal_weight_return"),
    )
    breadth = dates.filter(F.col("n_sma") > 0).select(
        "date", rnd(F.col("n_above") / F.col("n_sma"), 6).alias("breadth")
    )
    series = regime.index_series(ewr)
    labelled = regime.label_regime(series, breadth)
    return labelled.select(
        "date",
        rnd("index_close", 4).alias("index_close"),
        rnd("index_sma200", 4).alias("index_sma200"),
        "above_index_sma200", "breadth", "regime_valid", "regime",
    )
