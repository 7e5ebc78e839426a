"""Per-ticker indicators: moving average, liquidity and the momentum factors.

All trailing windows include the current session and give no value until they are
full; a ``row_number() >= n`` guard enforces that, because Spark would otherwise
aggregate a partial frame. Every factor uses the same window specification (a
ticker's sessions ordered by date, close, volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.expressions import div, rnd, rounded_rolling_mean, scaled_rolling_mean
from eodlake.operators.prepare import PANEL_REQUIRED, coerce_panel, momentum_panel
from eodlake.operators.series import series_window, session_number


def sma200(prices: DataFrame, window: int = 200) -> DataFrame:
    """Moving average of close over ``window`` sessions and whether the close is above it.

    Warm-up sessions are left out. The mean is summed over exact scaled integers, so
    its rounding never depends on summation order; the comparison uses both values
    rounded to 4 decimals.
    """
    if window is None or int(window) <= 0:
        raise ValueError(f"window must be positive, got {window!r}")
    n = int(window)
    panel = coerce_panel(prices.select("date", "ticker", "close", "volume"), PANEL_REQUIRED)
    w = series_window()
    rows = panel.select(
        "date", "ticker", "close",
        session_number().alias("_n"),
        rounded_rolling_mean("close", 4, n, w).alias("_sma"),
    )
    close = rnd("close", 4)
    return rows.filter(F.col("_n") >= n).select(
        "date", "ticker",
        close.alias("close"),
        F.col("_sma").alias("sma200"),
        F.when(close > F.col("_sma"), 1).otherwise(0).cast("int").alias("above_sma200"),
    )


def momentum_factors(prices: DataFrame, liquidity_threshold: float = 20_000_000) -> DataFrame:
    """Liquidity and the four unrounded momentum factors for every panel row.

    Columns: date, ticker, close (rounded to 4), volume, traded_value, the unrounded
    and rounded 20-session mean traded value, liquid, rs_63d, rs_126d, avg_volume_20d,
    volume_expansion, high_close_252d and distance_52w_high.
    """
    panel = momentum_panel(prices)
    w = series_window()
    session = session_number()
    traded_value = rnd(F.col("close") * F.col("volume"), 2)
    base = panel.select(
        "date", "ticker", "volume",
        rnd("close", 4).alias("close"),
        traded_value.alias("traded_value"),
    )
    full20 = session >= 20
    mean_value = scaled_rolling_mean("traded_value", 2, 20, w)
    mean_volume = F.sum("volume").over(w.rowsBetween(-19, 0)) / F.lit(20.0)
    high_252 = F.max("close").over(w.rowsBetween(-251, 0))
    out = base.select(
        "date", "ticker", "close", "volume", "traded_value",
        F.when(full20, mean_value).alias("_avg_value"),
        F.when(full20, rounded_rolling_mean("traded_value", 2, 20, w)).alias("avg_traded_value_20d"),
        F.lag("close", 63).over(w).alias("_close_63"),
        F.lag("close", 126).over(w).alias("_close_126"),
        F.when(full20, mean_volume).alias("avg_volume_20d"),
        F.when(session >= 252, high_252).alias("high_close_252d"),
    )
    return (
        out.withColumn("rs_63d", div("close", "_close_63") - 1)
        .withColumn("rs_126d", div("close", "_close_126") - 1)
        .drop("_close_63", "_close_126")
        .withColumn("liquid", F.coalesce(F.col("_avg_value") >= F.lit(float(liquidity_threshold)), F.lit(False)))
        .withColumn(
            "volume_expansion",
            F.when(F.col("avg_volume_20d") != 0, F.col("volume") / F.col("avg_volume_20d")),
        )
        .withColumn(
            "distance_52w_high",
            F.when(F.col("high_close_252d").isNotNull(), div("close", "high_close_252d") - 1),
        )
        .drop("_avg_value")
    )


def ticker_features(prices: DataFrame, window: int = 200) -> DataFrame:
    """The momentum factors of every session with its return and moving average, from one sort by ticker."""
    w = series_window()
    return momentum_factors(prices).select(
        "*", (div("close", F.lag("close", 1).over(w)) - 1).alias("daily_return"),
        F.when(session_number() >= window, rounded_rolling_mean("close", 4, window, w)).alias("sma200"),
    )


def liquidity(prices: DataFrame, threshold: float = 20_000_000) -> DataFrame:
    """Each session's traded value, its 20-session mean and whether the ticker is liquid then."""
    f = momentum_factors(prices, threshold)
    return f.select("date", "ticker", "close", "volume", "traded_value", "avg_traded_value_20d", "liquid")


def relative_strength(prices: DataFrame) -> DataFrame:
    """The ticker's own 63- and 126-session return (not relative to an index)."""
    f = momentum_factors(prices)
    return f.select(
        "date", "ticker", "close",
        rnd("rs_63d", 6).alias("rs_63d"),
        rnd("rs_126d", 6).alias("rs_126d"),
    )


def volume_expansion(prices: DataFrame) -> DataFrame:
    """Volume against its 20-session mean; NULL during warm-up or when all 20 volumes are zero."""
    f = momentum_factors(prices)
    return f.select(
        "date", "ticker", "volume",
        rnd("avg_volume_20d", 6).alias("avg_volume_20d"),
        rnd("volume_expansion", 6).alias("volume_expansion"),
    )


def distance_from_high(prices: DataFrame) -> DataFrame:
    """How far the close sits below the highest close of the last 252 sessions."""
    f = momentum_factors(prices)
    return f.select(
        "date", "ticker", "close", "high_close_252d",
        rnd("distance_52w_high", 6).alias("distance_52w_high"),
    )


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Per ticker, the largest fall of the close from its running peak, and when it bottomed.

    The running peak is a running maximum over the ticker's sessions. On a tie of drawdowns the earliest trough is reported.
    """
    panel = coerce_panel(prices.select("date", "ticker", "close", "volume"), PANEL_REQUIRED)
    running = F.max("close").over(series_window().rowsBetween(Window.unboundedPreceding, 0))
    peaks = panel.select("ticker", "date", "close", running.alias("peak_close"))
    drawdown = div("close", "peak_close") - 1
    worst = peaks.select("ticker", "date", "peak_close", drawdown.alias("_dd")).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min_by(F.struct("date", "peak_close", "_dd"), F.struct("_dd", "date")).alias("_w"),
    )
    return worst.select(
        "ticker",
        F.col("sessions").cast("long"),
        rnd("_w._dd", 6).alias("max_drawdown"),
        F.col("_w.date").alias("trough_date"),
        rnd("_w.peak_close", 4).alias("peak_close"),
    )
