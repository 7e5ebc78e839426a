"""Market index, breadth and the daily Risk-On / Risk-Off regime with its diagnostics.

The panel is reduced to one row per date (partial aggregation before the shuffle)
before any window runs over dates. The date series holds one row per session of the
calendar, so the windows over it (cumulative product, 200-day mean, runs of equal
labels) are small whatever the number of instruments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.expressions import div, is_finite, rnd, rounded_rolling_mean, text_flag
from eodlake.operators.prepare import PANEL_REQUIRED, coerce_panel
from eodlake.operators.series import series_window, session_number

RISK_ON = "Risk-On"
RISK_OFF = "Risk-Off"
UNAVAILABLE = "REGIME_UNAVAILABLE"


def daily_equal_weight_return(prices: DataFrame) -> DataFrame:
    """Per panel date, the mean of the finite daily returns of all rows (0 when none), unrounded."""
    panel = coerce_panel(prices.select("date", "ticker", "close", "volume"), PANEL_REQUIRED)
    prev = panel.select("date", "close", F.lag("close", 1).over(series_window()).alias("prev_close"))
    rows = prev.select("date", (div("close", "prev_close") - 1).alias("r"))
    return rows.groupBy("date").agg(
        F.coalesce(F.avg(F.when(is_finite("r"), F.col("r"))), F.lit(0.0)).alias("equal_weight_return")
    )


def equal_weight_return(prices: DataFrame) -> DataFrame:
    daily = daily_equal_weight_return(prices)
    return daily.select("date", rnd("equal_weight_return", 6).alias("equal_weight_return"))


def index_series(daily: DataFrame, trend_window: int = 200) -> DataFrame:
    """Index level, its trend and the trend flag from unrounded daily returns (one row per date)."""
    n = int(trend_window)
    by_date = Window.orderBy("date")
    running = by_date.rowsBetween(Window.unboundedPreceding, 0)
    trailing = by_date.rowsBetween(-(n - 1), 0)
    level = daily.withColumn(
        "index_close", F.lit(100.0) * F.product(F.lit(1.0) + F.col("equal_weight_return")).over(running)
    )
    full = F.count(F.lit(1)).over(trailing) >= n
    lo, hi = F.min("index_close").over(trailing), F.max("index_close").over(trailing)
    mean = F.when(lo == hi, lo).otherwise(F.avg("index_close").over(trailing))
    out = level.withColumn("index_sma200", F.when(full, mean))
    out = out.withColumn("regime_valid", F.col("index_sma200").isNotNull())
    return out.withColumn(
        "above_index_sma200",
        F.col("regime_valid") & F.coalesce(F.col("index_close") > F.col("index_sma200"), F.lit(False)),
    )


def market_index(prices: DataFrame, trend_window: int = 200) -> DataFrame:
    return index_rows(daily_equal_weight_return(prices), trend_window)


def index_rows(daily: DataFrame, trend_window: int = 200) -> DataFrame:
    """The index table from unrounded daily returns."""
    return index_series(daily.select("date", "equal_weight_return"), trend_window).select(
        "date",
        rnd("equal_weight_return", 6).alias("equal_weight_return"),
        rnd("index_close", 4).alias("index_close"),
        rnd("index_sma200", 4).alias("index_sma200"),
        "regime_valid",
        "above_index_sma200",
    )


def market_breadth(sma: DataFrame) -> DataFrame:
    """Per date: tickers with a moving average, rows above it, and their ratio."""
    rows = sma.dropna(subset=["date", "ticker", "above_sma200"])
    grouped = rows.groupBy("date").agg(
        F.countDistinct("ticker").alias("tickers_with_sma200"),
        F.count_if(F.col("above_sma200") != 0).alias("tickers_above_sma200"),
    )
    return grouped.select(
        "date",
        F.col("tickers_with_sma200").cast("long"),
        F.col("tickers_above_sma200").cast("long"),
        rnd(F.col("tickers_above_sma200") / F.col("tickers_with_sma200"), 6).alias("breadth"),
    )


def breadth_by_market(sma: DataFrame, instruments: DataFrame) -> DataFrame:
    """Breadth per listing market and date; unmatched tickers form a NULL market."""
    listing = instruments.select("ticker", "market_code")
    rows = sma.join(listing, "ticker", "left")
    grouped = rows.groupBy("market_code", "date").agg(
        F.countDistinct("ticker").alias("tickers_with_sma200"),
        F.count_if(F.col("above_sma200") == 1).alias("tickers_above_sma200"),
    )
    return grouped.select(
        "market_code", "date",
        F.col("tickers_with_sma200").cast("long"),
        F.col("tickers_above_sma200").cast("long"),
        rnd(F.col("tickers_above_sma200") / F.col("tickers_with_sma200"), 6).alias("breadth"),
    )


def label_regime(series: DataFrame, breadth: DataFrame, breadth_threshold: float = 0.55) -> DataFrame:
    """Join breadth (0 when missing) to the index series and label each date on its own values."""
    joined = series.join(breadth.select("date", "breadth"), "date", "left").withColumn(
        "breadth", F.coalesce(F.col("breadth"), F.lit(0.0))
    )
    return _labelled(joined, breadth_threshold)


def _labelled(series: DataFrame, breadth_threshold: float = 0.55) -> DataFrame:
    regime = (
        F.when(~F.col("regime_valid"), F.lit(UNAVAILABLE))
        .when(F.col("above_index_sma200") & (F.col("breadth") > F.lit(float(breadth_threshold))), F.lit(RISK_ON))
        .otherwise(F.lit(RISK_OFF))
    )
    return series.withColumn("regime", regime)


def market_days(prices: DataFrame, window: int = 200) -> DataFrame:
    """One row per date: the unrounded equal-weight return, and the breadth counts over moving averages.

    Returns and moving averages come from one window over a ticker's sessions, so the panel is
    scanned and shuffled by ticker once.
    """
    panel = coerce_panel(prices.select("date", "ticker", "close", "volume"), PANEL_REQUIRED)
    w = series_window()
    rows = panel.select(
        "date", "ticker", (div("close", F.lag("close", 1).over(w)) - 1).alias("r"), rnd("close", 4).alias("close"),
        F.when(session_number() >= window, rounded_rolling_mean("close", 4, window, w)).alias("sma"),
    )
    return market_day_totals(rows)


def market_day_totals(rows: DataFrame) -> DataFrame:
    """The dates of ``rows``, which hold each session's return ``r``, its rounded close and its moving average ``sma``."""
    totals = rows.groupBy("date").agg(
        F.coalesce(F.avg(F.when(is_finite("r"), F.col("r"))), F.lit(0.0)).alias("equal_weight_return"),
        F.countDistinct(F.when(F.col("sma").isNotNull(), F.col("ticker"))).alias("tickers_with_sma200"),
        F.count_if(F.col("close") > F.col("sma")).alias("tickers_above_sma200"),
    )
    return totals.withColumn(
        "breadth", F.when(F.col("tickers_with_sma200") > 0, rnd(F.col("tickers_above_sma200") / F.col("tickers_with_sma200"), 6))
    )


def market_regime_rows(days: DataFrame, trend_window: int = 200) -> DataFrame:
    """Regime rows plus the unrounded daily return (used by the return profile), from ``market_days``."""
    series = index_series(days.select("date", "equal_weight_return", F.coalesce("breadth", F.lit(0.0)).alias("breadth")), trend_window)
    return _labelled(series).select(
        "date",
        F.col("equal_weight_return").alias("_equal_weight_return"),
        rnd("index_close", 4).alias("index_close"),
        rnd("index_sma200", 4).alias("index_sma200"),
        "above_index_sma200", "breadth", "regime_valid", "regime",
    )


REGIME_COLUMNS = ["date", "index_close", "index_sma200", "above_index_sma200", "breadth", "regime_valid", "regime"]


def market_regime(prices: DataFrame, trend_window: int = 200) -> DataFrame:
    return market_regime_rows(market_days(prices), trend_window).select(*REGIME_COLUMNS)


def regime_return_profile(regime_rows: DataFrame) -> DataFrame:
    """Days, mean daily return and up/down days per regime label."""
    r = F.col("_equal_weight_return")
    grouped = regime_rows.groupBy("regime").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(r).alias("_avg"),
        F.count_if(r > 0).alias("up_days"),
        F.count_if(r < 0).alias("down_days"),
    )
    return grouped.select(
        "regime",
        F.col("days").cast("long"),
        rnd("_avg", 6).alias("avg_return"),
        F.col("up_days").cast("long"),
        F.col("down_days").cast("long"),
    )


def valid_regime_days(regime: DataFrame) -> DataFrame:
    """Dates with a usable Risk-On or Risk-Off label; text flags (from files) become booleans."""
    rows = regime.select(
        F.col("date").cast("date").alias("date"),
        F.col("index_close").cast("double").alias("index_close"),
        F.col("index_sma200").cast("double").alias("index_sma200"),
        text_flag("above_index_sma200").alias("above_index_sma200"),
        F.col("breadth").cast("double").alias("breadth"),
        text_flag("regime_valid").alias("regime_valid"),
        F.col("regime").cast("string").alias("regime"),
    )
    return rows.filter(
        F.col("date").isNotNull() & F.col("regime").isNotNull() & F.col("breadth").isNotNull()
        & F.col("regime_valid") & F.col("regime").isin(RISK_ON, RISK_OFF)
    )


def regime_periods(valid: DataFrame) -> DataFrame:
    """Collapse consecutive equal labels into periods; dropped invalid dates do not break a run."""
    by_date = Window.orderBy("date")
    changed = F.coalesce(F.col("regime") != F.lag("regime", 1).over(by_date), F.lit(True))
    runs = valid.withColumn("_start", changed.cast("int")).withColumn(
        "_period", F.sum("_start").over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    )
    grouped = runs.groupBy("_period").agg(
        F.first("regime").alias("regime"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("long").alias("duration_days"),
        F.min_by("breadth", "date").alias("start_breadth"),
        F.max_by("breadth", "date").alias("end_breadth"),
        F.min_by("above_index_sma200", "date").alias("start_above_index_sma200"),
        F.max_by("above_index_sma200", "date").alias("end_above_index_sma200"),
    )
    return grouped.select(
        "regime", "start_date", "end_date", "duration_days",
        rnd("start_breadth", 6).alias("start_breadth"),
        rnd("end_breadth", 6).alias("end_breadth"),
        "start_above_index_sma200", "end_above_index_sma200",
    )


def transitions_by_year(periods: DataFrame) -> DataFrame:
    """Period starts per calendar year, leaving out the earliest period."""
    first = Window.orderBy("start_date", "end_date")
    later = periods.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") > 1)
    return later.groupBy(F.year("start_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("transition_count")
    )


def regime_diagnostics(periods: DataFrame) -> DataFrame:
    """One summary row of the regime history.

    Period and yearly-transition rows are stacked and reduced by a single global
    aggregate, so the result always has exactly one row, also for empty input.
    """
    yearly = transitions_by_year(periods)
    stacked = periods.select(
        F.lit("p").alias("_kind"), "regime", "duration_days",
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("long").alias("transition_count"),
    ).unionByName(
        yearly.select(
            F.lit("y").alias("_kind"), F.lit(None).cast("string").alias("regime"),
            F.lit(None).cast("long").alias("duration_days"), "year", "transition_count",
        )
    )
    is_p = F.col("_kind") == "p"
    d = F.col("duration_days")

    def of(label: str):
        return F.when(is_p & (F.col("regime") == label), d)

    year_key = F.when(F.col("_kind") == "y", F.struct((-F.col("transition_count")).alias("n"), F.col("year").alias("y")))
    row = stacked.agg(
        F.coalesce(F.sum(F.when(is_p, d)), F.lit(0)).cast("long").alias("valid_days"),
        F.coalesce(F.sum(of(RISK_ON)), F.lit(0)).cast("long").alias("risk_on_days"),
        F.coalesce(F.sum(of(RISK_OFF)), F.lit(0)).cast("long").alias("risk_off_days"),
        F.greatest(F.count_if(is_p) - 1, F.lit(0)).cast("long").alias("transition_count"),
        rnd(F.avg(of(RISK_ON)), 2).alias("avg_risk_on_duration"),
        rnd(F.avg(of(RISK_OFF)), 2).alias("avg_risk_off_duration"),
        rnd(F.median(of(RISK_ON)), 2).alias("median_risk_on_duration"),
        rnd(F.median(of(RISK_OFF)), 2).alias("median_risk_off_duration"),
        F.min(of(RISK_ON)).cast("long").alias("shortest_risk_on_duration"),
        F.min(of(RISK_OFF)).cast("long").alias("shortest_risk_off_duration"),
        F.max(of(RISK_ON)).cast("long").alias("longest_risk_on_duration"),
        F.max(of(RISK_OFF)).cast("long").alias("longest_risk_off_duration"),
        F.min_by(F.col("year"), year_key).cast("int").alias("year_with_most_transitions"),
        F.count_if(is_p & d.between(1, 3)).cast("long").alias("very_short_regime_count_1_3_days"),
    )
    return row


def breadth_by_sector(sma: DataFrame, instruments: DataFrame) -> DataFrame:
    """Breadth per sector and date; tickers without a sector (or unknown) form a NULL sector."""
    sectors = instruments.select("ticker", "sector")
    rows = sma.join(sectors, "ticker", "left")
    grouped = rows.groupBy("sector", "date").agg(
        F.countDistinct("ticker").alias("tickers_with_sma200"),
        F.count_if(F.col("above_sma200") == 1).alias("tickers_above_sma200"),
    )
    return grouped.select(
        "sector", "date",
        F.col("tickers_with_sma200").cast("long"),
        F.col("tickers_above_sma200").cast("long"),
        rnd(F.col("tickers_above_sma200") / F.col("tickers_with_sma200"), 6).alias("breadth"),
    )
