"""Laws the analytics obey on the stored tables."""

from pyspark.sql import functions as F

from eodlake.operators import adjustments, ranking, regime, indicators
from eodlake.sources.tables import read_prices


def test_percentiles_sum_per_date(spark, data_root):
    prices = read_prices(spark, f"{data_root}/sf0.01")
    ranked = ranking.cross_section_rank(prices)
    bad = ranked.groupBy("date").agg(F.sum("percentile").alias("s"), F.count("*").alias("n")).filter(
        F.abs(F.col("s") - (F.col("n") + 1) / 2) > 1e-9
    )
    assert bad.count() == 0


def test_ranks_are_dense_per_date(spark, data_root):
    ranked = ranking.momentum_strategy(read_prices(spark, f"{data_root}/odd"))
    per_date = ranked.groupBy("date").agg(F.count("*").alias("n"), F.max("rank").alias("m"), F.countDistinct("rank").alias("d"))
    assert per_date.filter((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_trading_index_has_no_gaps(spark, data_root):
    rows = adjustments.session_returns(read_prices(spark, f"{data_root}/odd"))
    per = rows.groupBy("ticker").agg(F.count("*").alias("n"), F.max("trading_index").alias("m"), F.min("trading_index").alias("lo"))
    assert per.filter((F.col("m") != F.col("n") - 1) | (F.col("lo") != 0)).count() == 0


def test_period_lengths_sum_to_valid_days(spark, data_root):
    prices = read_prices(spark, f"{data_root}/sf0.01")
    valid = regime.valid_regime_days(regime.market_regime(prices))
    periods = regime.regime_periods(valid)
    assert periods.agg(F.sum("duration_days")).collect()[0][0] == valid.count()


def test_input_order_and_partitioning_do_not_matter(spark, data_root):
    prices = read_prices(spark, f"{data_root}/odd")
    shuffled = prices.repartition(13, F.rand(seed=7))
    a = ranking.momentum_strategy(prices).orderBy("date", "rank").collect()
    b = ranking.momentum_strategy(shuffled).orderBy("date", "rank").collect()
    assert a == b


def test_appending_later_dates_keeps_earlier_rows(spark, data_root):
    prices = read_prices(spark, f"{data_root}/sf0.01")
    cut = F.lit("2024-01-01").cast("date")
    early = indicators.sma200(prices.filter(F.col("date") < cut))
    full = indicators.sma200(prices).filter(F.col("date") < cut)
    assert early.exceptAll(full).count() == 0 and full.exceptAll(early).count() == 0


def test_drawdown_is_never_positive(spark, data_root):
    found = indicators.max_drawdown(read_prices(spark, f"{data_root}/odd"))
    assert found.count() > 0 and found.filter(F.col("max_drawdown") > 0).count() == 0
