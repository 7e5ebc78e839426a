"""Price faults in a stock's history: splits, moves unusual for the stock, and what they touch.

All figures come from the sessions of one ticker, so each job shuffles the panel by ticker once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.operators.adjustments import _reverses, adjustment_audit, is_move, session_returns, with_session_returns
from eodlake.operators.indicators import momentum_factors
from eodlake.operators.prepare import PANEL_REQUIRED, coerce_panel
from eodlake.operators.ranking import momentum_ranking
from eodlake.operators.series import series_window

#: New price of one share over its old price, for the splits and reverse splits that exchanges use.
SPLIT_RATIOS = (1 / 10, 1 / 5, 1 / 4, 1 / 3, 1 / 2, 2 / 3, 3 / 2, 2.0, 3.0, 4.0, 5.0, 10.0)
#: Windows sorted at once.
WINDOWS = 2000


def split_adjusted_prices(prices: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Every session with the split inferred on it and a close that is comparable over all sessions.

    A split is a jump by one of ``SPLIT_RATIOS`` (within ``tolerance`` of it) that lasts: the median
    close of the session and the four after it has moved from the median of the five before by the
    same ratio. ``factor`` multiplies the ratios of all later splits. Stored closes stay as they are.
    """
    by_session = Window.partitionBy("ticker").orderBy("trading_index")
    close = F.col("close")
    after = F.sort_array(F.array(close, *(F.lead("close", i).over(by_session) for i in range(1, 5))))[2]
    before = F.sort_array(F.array(*(F.lag("close", i).over(by_session) for i in range(1, 6))))[2]
    rows = session_returns(prices).select(
        "ticker", "trading_index", "date", "close", "prev_close", after.alias("after"), before.alias("before"),
        (F.lag("close", 5).over(by_session).isNotNull() & F.lead("close", 4).over(by_session).isNotNull()).alias("inside"),
    )
    positive = F.least("close", "prev_close", "after", "before") > 0
    near = lambda x, q: F.abs(x - q) <= tolerance * q
    fits = F.filter(
        F.array(*map(F.lit, SPLIT_RATIOS)),
        lambda q: near(F.col("close") / F.col("prev_close"), q) & near(F.col("after") / F.col("before"), q),
    )
    rows = rows.withColumn("split_ratio", F.when(F.col("inside") & positive, F.get(fits, F.lit(0))))
    latest_first = Window.partitionBy("ticker").orderBy(F.desc("trading_index")).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product(F.coalesce("split_ratio", F.lit(1.0))).over(latest_first), F.lit(1.0))
    return rows.withColumn("factor", factor).select(
        "ticker", "trading_index", "date", "close", "split_ratio", "factor", (close * F.col("factor")).alias("split_adjusted_close")
    )


def trailing_medians(values: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every place after the first ``window``: median of the finite values before it, and of their distances from it."""

    def medians(rows: np.ndarray) -> np.ndarray:
        count = np.isfinite(rows).sum(axis=1)
        ordered = np.sort(np.where(np.isfinite(rows), rows, np.inf), axis=1)
        at = np.arange(len(rows))
        middle = (ordered[at, np.maximum(count - 1, 0) // 2] + ordered[at, np.minimum(count // 2, window - 1)]) / 2
        return np.where(count > 0, middle, np.nan)

    past = np.lib.stride_tricks.sliding_window_view(values, window)[:-1]
    found = [np.zeros((2, 0))]
    for i in range(0, len(past), WINDOWS):
        middle = medians(past[i : i + WINDOWS])
        found.append(np.stack((middle, medians(np.abs(past[i : i + WINDOWS] - middle[:, None])))))
    return tuple(np.concatenate(found, axis=1))


def unusual_moves(prices: DataFrame, window: int = 252, k: float = 8) -> DataFrame:
    """Sessions whose return lies more than ``k`` median deviations from the median of the ``window`` sessions before.

    NULL and infinite returns are no part of that past; an infinite return itself is unusual. Sessions
    with a shorter history are left out.
    """

    def flagged(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("trading_index")
        values = rows["daily_return"].to_numpy()
        middle, deviation = np.full(len(values), np.nan), np.full(len(values), np.nan)
        if len(values) > window:
            middle[window:], deviation[window:] = trailing_medians(values, window)
        rows = rows.append_column("median_return", pa.array(middle)).append_column("deviation", pa.array(deviation))
        return rows.filter(pa.array(np.abs(values - middle) > k * deviation))

    returns = session_returns(prices).select("ticker", "trading_index", "date", "daily_return")
    return returns.groupBy("ticker").applyInArrow(
        flagged, "ticker string, trading_index long, date date, daily_return double, median_return double, deviation double"
    )


def cut_date_study(prices: DataFrame, threshold: float = 0.15) -> DataFrame:
    """For each calendar year: what a history cut at its start keeps, and the price faults left in it.

    A cut takes away only the return of each ticker's first session in it. So faults are summed once
    per ticker and year, and the cuts of all years come from running totals over these few rows.
    """
    panel = coerce_panel(prices.select("date", "ticker", "low", "high", "close", "volume"), PANEL_REQUIRED)
    year, w = F.year("date"), series_window()
    move = is_move(threshold)
    reverses = move & (_reverses("next_1d_return", threshold) | _reverses("next_3d_return", threshold))
    outside = F.coalesce(F.col("close") < F.col("low"), F.lit(False)) | F.coalesce(F.col("close") > F.col("high"), F.lit(False))
    rows = with_session_returns(panel).select(
        "ticker", year.alias("year"), move.alias("move"), reverses.alias("reverses"), outside.alias("outside"),
        F.coalesce(F.lag(year).over(w) != year, F.lit(True)).alias("first"),
    )
    by_year = rows.groupBy("ticker", "year").agg(
        *(F.count_if(c).alias(c) for c in ("move", "reverses", "outside")),
        *(F.count_if(F.col("first") & F.col(c)).alias(f"first_{c}") for c in ("move", "reverses")),
    )
    later = Window.partitionBy("ticker").orderBy(F.desc("year")).rowsBetween(Window.unboundedPreceding, 0)
    left = lambda c: F.sum(c).over(later) - F.col(f"first_{c}")
    years = prices.filter("date IS NOT NULL").groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias("rows"))
    first_year = years.agg(F.min("year")).first()[0] or 0
    previous = F.coalesce(F.lag("year").over(Window.partitionBy("ticker").orderBy("year")), F.lit(first_year - 1))
    cuts = by_year.select(
        F.sequence(previous + 1, F.col("year")).alias("years"), left("move").alias("moves"),
        left("reverses").alias("reversals"), F.sum("outside").over(later).alias("outside"),
    ).withColumn("year", F.explode("years"))
    unreliable = (F.col("outside") > 0) | (F.col("reversals") > 0) | (F.col("moves") >= 5)
    totals = cuts.groupBy("year").agg(
        F.sum("moves").alias("suspicious_moves"), F.sum("reversals").alias("likely_adjustment_moves"),
        F.count_if(~unreliable & (F.col("moves") == 0)).alias("clean"),
        F.count_if(~unreliable & (F.col("moves") > 0)).alias("usable_with_warnings"), F.count_if(unreliable).alias("unreliable"),
    )
    kept = F.sum("rows").over(Window.orderBy(F.desc("year")).rowsBetween(Window.unboundedPreceding, 0))  # one row a year
    faults = [c for c in totals.columns if c != "year"]
    return years.select("year", kept.alias("row_count")).join(totals, "year", "left").select(
        F.make_date("year", F.lit(1), F.lit(1)).alias("start_date"), "row_count", *(F.coalesce(c, F.lit(0)).alias(c) for c in faults)
    )


def ranking_fault_trace(prices: DataFrame, sessions: int = 252) -> DataFrame:
    """Every ranking place with the suspicious moves inside the ``sessions`` closes it was scored on.

    A ticker's moves are few and join its ranking rows as one list.
    """
    start = F.lag("date", sessions - 1).over(series_window())
    ranked = momentum_ranking(momentum_factors(prices).withColumn("window_start", start), carry=["window_start"])
    likely = F.contains("suspected_reason", F.lit("likely_adjustment_issue"))
    moves = adjustment_audit(prices).groupBy("ticker").agg(F.collect_list(F.struct("date", likely.alias("likely"))).alias("found"))
    inside = F.filter(F.coalesce("found", F.array()), lambda m: (m["date"] > F.col("window_start")) & (m["date"] <= F.col("date")))
    traced = ranked.join(moves, "ticker", "left").withColumn("inside", inside)
    return traced.select(
        "date", "rank", "ticker", F.size("inside").cast("long").alias("moves"),
        F.size(F.filter("inside", lambda m: m["likely"])).cast("long").alias("likely_adjustment_moves"),
        F.array_max(F.transform("inside", lambda m: m["date"])).alias("last_move_date"),
    )
