"""Session returns, suspicious moves and the price-adjustment audit.

A *suspicious move* is a session whose close moved more than a threshold from the
previous session's close. A move that reverses after one or three sessions is the
typical footprint of a missing split or dividend adjustment; moves that follow each
other within a few sessions form a *cluster*.

Everything is computed with one window per ticker (one shuffle by ticker); the moves
are filtered before the cluster window, so clustering touches only the few flagged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.expressions import div, rnd
from eodlake.operators.prepare import PANEL_REQUIRED, coerce_panel
from eodlake.operators.series import series_window, session_number


def _check_positive(**params: float) -> None:
    for name, value in params.items():
        if value is None or value <= 0:
            raise ValueError(f"{name} must be positive, got {value!r}")


def with_session_returns(panel: DataFrame) -> DataFrame:
    """Add the session position, previous close and backward/forward returns to a coerced panel."""
    w = series_window()
    close = F.col("close")
    return (
        panel.withColumn("trading_index", (session_number() - 1).cast("long"))
        .withColumn("prev_close", F.lag("close", 1).over(w))
        .withColumn("_next_1", F.lead("close", 1).over(w))
        .withColumn("_next_3", F.lead("close", 3).over(w))
        .withColumn("daily_return", div(close, "prev_close") - 1)
        .withColumn("next_1d_return", div("_next_1", close) - 1)
        .withColumn("next_3d_return", div("_next_3", close) - 1)
        .drop("_next_1", "_next_3")
    )


def session_returns(prices: DataFrame) -> DataFrame:
    """Every panel row with its trading_index, prev_close, daily and forward returns, unrounded."""
    panel = coerce_panel(prices.select("date", "ticker", "close", "volume"), PANEL_REQUIRED)
    return with_session_returns(panel).select(
        "ticker", "date", "trading_index", "close", "prev_close",
        "daily_return", "next_1d_return", "next_3d_return",
    )


def is_move(threshold: float):
    return F.coalesce(F.abs(F.col("daily_return")) > F.lit(float(threshold)), F.lit(False))


def suspicious_moves(prices: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Sessions whose close moved more than ``threshold`` from the previous close.

    Tested before rounding; a ticker's first session never qualifies and infinite
    returns (a zero previous close) do.
    """
    _check_positive(threshold=threshold)
    returns = session_returns(prices)
    return returns.filter(is_move(threshold)).select(
        "date", "ticker",
        rnd("prev_close", 4).alias("previous_close"),
        rnd("close", 4).alias("close"),
        rnd("daily_return", 6).alias("daily_return"),
    )


def _reverses(forward: str, threshold: float):
    fwd, ret = F.col(forward), F.col("daily_return")
    opposite = ((ret > 0) & (fwd < 0)) | ((ret < 0) & (fwd > 0))
    return F.coalesce(fwd.isNotNull() & opposite & (F.abs(fwd) > F.lit(float(threshold))), F.lit(False))


def cluster_moves(moves: DataFrame, cluster_window: int = 5) -> DataFrame:
    """Number a ticker's moves into chained clusters and add each cluster's size.

    A move joins the previous move's cluster when it is at most ``cluster_window``
    sessions after it, so clusters chain. Only flagged rows reach this window.
    """
    w = Window.partitionBy("ticker").orderBy("trading_index")
    gap = F.col("trading_index") - F.lag("trading_index", 1).over(w)
    starts = F.when(gap.isNull() | (gap > F.lit(int(cluster_window))), 1).otherwise(0)
    return (
        moves.withColumn("_start", starts)
        .withColumn("cluster_id", (F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1).cast("long"))
        .withColumn("cluster_size", F.count(F.lit(1)).over(Window.partitionBy("ticker", "cluster_id")).cast("long"))
        .drop("_start")
    )


def move_clusters(prices: DataFrame, threshold: float = 0.15, cluster_window: int = 5) -> DataFrame:
    _check_positive(threshold=threshold, cluster_window=cluster_window)
    moves = session_returns(prices).filter(is_move(threshold))
    return cluster_moves(moves, cluster_window).select(
        "ticker", "date", "trading_index", "daily_return", "cluster_id", "cluster_size"
    )


def adjustment_audit(prices: DataFrame, threshold: float = 0.15, cluster_window: int = 5) -> DataFrame:
    """Explain every suspicious move as a likely adjustment error, a clustered move or an isolated one."""
    _check_positive(threshold=threshold, cluster_window=cluster_window)
    moves = session_returns(prices).filter(is_move(threshold))
    clustered = cluster_moves(moves, cluster_window)
    reversal = (
        F.when(_reverses("next_1d_return", threshold), F.lit("likely_adjustment_issue_reversal_1d"))
        .when(_reverses("next_3d_return", threshold), F.lit("likely_adjustment_issue_reversal_3d"))
    )
    clustered_label = F.when(
        F.col("cluster_size") > 1, F.lit(f"clustered_within_{int(cluster_window)}_trading_days")
    )
    reason = F.coalesce(
        F.nullif(F.concat_ws("|", reversal, clustered_label), F.lit("")),
        F.lit("isolated_suspicious_move"),
    )
    return clustered.select(
        "ticker", "date",
        rnd("close", 4).alias("close"),
        rnd("prev_close", 4).alias("prev_close"),
        rnd("daily_return", 6).alias("daily_return"),
        rnd("next_1d_return", 6).alias("next_1d_return"),
        rnd("next_3d_return", 6).alias("next_3d_return"),
        reason.alias("suspected_reason"),
    )


def ticker_quality(prices: DataFrame, threshold: float = 0.15, cluster_window: int = 5) -> DataFrame:
    """Rate each ticker's history ``clean``, ``usable_with_warnings`` or ``unreliable``.

    One aggregate over the same per-ticker window as the audit: the window's
    partitioning by ticker is reused, so the grouping adds no shuffle.
    """
    _check_positive(threshold=threshold, cluster_window=cluster_window)
    panel = coerce_panel(prices.select("date", "ticker", "low", "high", "close", "volume"), PANEL_REQUIRED)
    rows = with_session_returns(panel)
    move = is_move(threshold)
    reversal = move & (_reverses("next_1d_return", threshold) | _reverses("next_3d_return", threshold))
    outside = F.coalesce(F.col("close") < F.col("low"), F.lit(False)) | F.coalesce(
        F.col("close") > F.col("high"), F.lit(False)
    )
    summary = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(move).alias("suspicious_moves_count"),
        F.count_if(outside).alias("close_outside_range_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.bool_or(reversal).alias("_reversal"),
    )
    status = (
        F.when(
            (F.col("close_outside_range_count") > 0) | F.col("_reversal") | (F.col("suspicious_moves_count") >= 5),
            F.lit("unreliable"),
        )
        .when(F.col("suspicious_moves_count") > 0, F.lit("usable_with_warnings"))
        .otherwise(F.lit("clean"))
    )
    return summary.select(
        "ticker",
        F.col("row_count").cast("long"),
        F.col("suspicious_moves_count").cast("long"),
        F.col("close_outside_range_count").cast("long"),
        "first_date", "last_date",
        status.alias("quality_status"),
    )
