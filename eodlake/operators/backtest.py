"""What the momentum ranking would have earned.

Holdings of a date come only from that date's ranking and regime, so later prices never change
them; later prices only say what the holdings returned. Costs are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.expressions import rnd
from eodlake.operators.indicators import momentum_factors
from eodlake.operators.ranking import momentum_ranking
from eodlake.operators.regime import RISK_OFF, RISK_ON, UNAVAILABLE, market_regime
from eodlake.operators.series import series_window

HORIZONS = (1, 3, 63, 126)
PORTFOLIO_SIZES = (1, 3, 5, 10)
BREADTH_THRESHOLDS = (0.45, 0.5, 0.55, 0.6, 0.65)
START_EQUITY = 100.0


def ranking_forward_returns(prices: DataFrame, horizons: tuple[int, ...] = HORIZONS, groups: int = 5) -> DataFrame:
    """Mean return and share of gains after a ranking day, by rank group (1 is best) and sessions held.

    The later closes are read in the same window as the factors, so the panel is shuffled by
    ticker once. Sessions without a later close, or with a close of zero, are not observed.
    """
    w = series_window()
    later = F.array(*(
        F.struct(F.lit(h).alias("horizon"), F.when(F.col("close") != 0, F.lead("close", h).over(w) / F.col("close") - 1).alias("earned"))
        for h in horizons
    ))
    ranked = momentum_ranking(momentum_factors(prices).withColumn("later", later), carry=["later"])
    size = F.count(F.lit(1)).over(Window.partitionBy("date"))
    group = (F.floor(F.lit(groups) * (F.col("rank") - 1) / size) + 1).cast("int")
    rows = ranked.select(group.alias("rank_group"), "later").select("rank_group", F.inline("later")).where("earned IS NOT NULL")
    return rows.groupBy("horizon", "rank_group").agg(
        F.count(F.lit(1)).alias("observations"),
        rnd(F.avg("earned"), 6).alias("avg_forward_return"),
        rnd(F.avg((F.col("earned") > 0).cast("double")), 6).alias("positive_share"),
    )


def ranked_returns(prices: DataFrame, k: int) -> DataFrame:
    """Distinct tickers in places 1 to ``k`` of each date, with their best place and return to their next date.

    A ticker's price on a date is its largest close. The return is 0 where there is no next
    date or the price is 0.
    """
    factors = momentum_factors(prices)
    top = momentum_ranking(factors).where(F.col("rank") <= k).groupBy("ticker", "date").agg(F.min("rank").alias("rank"))
    daily = factors.groupBy("ticker", "date").agg(F.max("close").alias("price"))
    following = F.lead("price").over(Window.partitionBy("ticker").orderBy("date"))
    earned = F.when(F.col("price") != 0, following / F.col("price") - 1)
    returns = daily.select("ticker", "date", F.coalesce(earned, F.lit(0.0)).alias("holding_return"))
    return top.join(returns, ["ticker", "date"])


def daily_regime(prices: DataFrame) -> DataFrame:
    return market_regime(prices)


def holdings(returns: DataFrame, regime: DataFrame) -> DataFrame:
    """What is held on each Risk-On date."""
    return returns.join(regime.where(F.col("regime") == RISK_ON).select("date"), "date").select("date", "ticker", "rank", "holding_return")


def _equity(returns: str, *by: str) -> Column:
    so_far = Window.partitionBy(*by).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return F.lit(START_EQUITY) * F.product(F.lit(1.0) + F.col(returns)).over(so_far)


def equity_curve(regime: DataFrame, held: DataFrame) -> DataFrame:
    """One row per regime date: holdings, their mean return and the equity, which starts at 100."""
    daily = held.groupBy("date").agg(F.count(F.lit(1)).alias("held"), F.avg("holding_return").alias("earned"))
    rows = regime.select("date", "regime").join(daily, "date", "left").select(
        "date", "regime", F.coalesce("held", F.lit(0)).cast("long").alias("holdings"),
        F.coalesce("earned", F.lit(0.0)).alias("earned"),
    )
    return rows.select(
        "date", "regime", "holdings", rnd("earned", 6).alias("portfolio_return"), rnd(_equity("earned"), 4).alias("equity"),
    )


def backtest_sensitivity(
    prices: DataFrame, sizes: tuple[int, ...] = PORTFOLIO_SIZES, thresholds: tuple[float, ...] = BREADTH_THRESHOLDS,
) -> DataFrame:
    """The backtest's outcome for every portfolio size and breadth threshold.

    Ranking, returns and regime inputs are computed once and reduced to one row per date; only
    that short series is repeated for each pair of parameters.
    """
    means = [F.avg(F.when(F.col("rank") <= k, F.col("holding_return"))).alias(f"top_{k}") for k in sizes]
    series = daily_regime(prices).select("date", "breadth", "regime_valid", "above_index_sma200").join(
        ranked_returns(prices, max(sizes)).groupBy("date").agg(*means), "date", "left"
    )
    pair = lambda k, t: (F.lit(k).alias("k"), F.lit(float(t)).alias("breadth_threshold"))
    runs = F.array(*(
        F.struct(*pair(k, t), F.coalesce(f"top_{k}", F.lit(0.0)).alias("earned")) for k in sizes for t in thresholds
    ))
    by = ["k", "breadth_threshold"]
    on = F.col("above_index_sma200") & (F.col("breadth") > F.col("breadth_threshold"))
    label = F.when(~F.col("regime_valid"), UNAVAILABLE).when(on, RISK_ON).otherwise(RISK_OFF)
    rows = series.select("*", F.inline(runs)).withColumn("label", label).withColumn(
        "earned", F.when(F.col("label") == RISK_ON, F.col("earned")).otherwise(0.0)
    )
    ordered = Window.partitionBy(*by).orderBy("date")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    valid_label = F.when(F.col("regime_valid"), F.col("label"))
    rows = rows.withColumn("equity", _equity("earned", *by)).withColumn(
        "before", F.last(valid_label, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("peak", F.greatest(F.lit(START_EQUITY), F.max("equity").over(so_far)))
    found = rows.groupBy(*by).agg(
        F.count_if(F.col("label") == RISK_ON).alias("risk_on_days"),
        F.count_if(valid_label != F.col("before")).alias("transitions"),
        F.max_by("equity", "date").alias("equity"),
        F.min(F.col("equity") / F.col("peak") - 1).alias("fall"),
    )
    asked = prices.sparkSession.range(1).select(F.inline(F.array(*(F.struct(*pair(k, t)) for k in sizes for t in thresholds))))
    return asked.join(found, by, "left").select(
        *by,
        F.coalesce("risk_on_days", F.lit(0)).cast("long").alias("risk_on_days"),
        F.coalesce("transitions", F.lit(0)).cast("long").alias("transitions"),
        rnd(F.coalesce("equity", F.lit(START_EQUITY)), 4).alias("final_equity"),
        rnd(F.coalesce("fall", F.lit(0.0)), 6).alias("max_drawdown"),
    )
