"""Boundary cases worked out by hand from the documented rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from eodlake.operators import adjustments, coverage, feed, indicators, quality, ranking, regime
from eodlake.operators.prepare import clip_dates, coerce_panel
from helpers import day, price_rows, prices


def test_fall_of_fifteen_percent_is_a_move_but_rise_is_not(spark):
    df = prices(spark, price_rows("A", [100.0, 85.0]) + price_rows("B", [100.0, 115.0]))
    moves = adjustments.suspicious_moves(df).collect()
    assert [(r.ticker, r.daily_return) for r in moves] == [("A", -0.15)]


def test_zero_close_gives_infinite_and_minus_one_returns(spark):
    df = prices(spark, price_rows("A", [100.0, 0.0, 100.0]))
    moves = sorted(adjustments.suspicious_moves(df).collect(), key=lambda r: r.date)
    assert moves[0].daily_return == -1.0
    assert math.isinf(moves[1].daily_return) and moves[1].daily_return > 0


def test_threshold_must_be_positive(spark):
    df = prices(spark, price_rows("A", [1.0, 2.0]))
    with pytest.raises(ValueError):
        adjustments.suspicious_moves(df, 0)


def test_clusters_chain_within_gap(spark):
    closes, level = [], 100.0
    for i in range(30):
        if i in (10, 15, 21):
            level *= 1.3  # permanent steps: moves at sessions 10, 15 and 21
        closes.append(round(level, 4))
    rows = adjustments.move_clusters(prices(spark, price_rows("A", closes))).collect()
    by_index = {r.trading_index: (r.cluster_id, r.cluster_size) for r in rows}
    assert by_index == {10: (0, 2), 15: (0, 2), 21: (1, 1)}


def test_one_day_reversal_and_cluster(spark):
    df = prices(spark, price_rows("A", [100.0, 150.0, 100.0, 100.0, 100.0, 100.0]))
    rows = sorted(adjustments.adjustment_audit(df).collect(), key=lambda r: r.date)
    assert rows[0].suspected_reason == "likely_adjustment_issue_reversal_1d|clustered_within_5_trading_days"
    assert rows[1].suspected_reason == "clustered_within_5_trading_days"


def test_three_day_reversal(spark):
    df = prices(spark, price_rows("A", [100.0, 130.0, 130.0, 130.0, 100.0]))
    rows = sorted(adjustments.adjustment_audit(df).collect(), key=lambda r: r.date)
    assert rows[0].suspected_reason == "likely_adjustment_issue_reversal_3d|clustered_within_5_trading_days"


def test_session_two_is_never_examined(spark):
    df = prices(spark, price_rows("A", [100.0, 130.0, 130.0, 100.0, 130.0]))
    first = sorted(adjustments.adjustment_audit(df).collect(), key=lambda r: r.date)[0]
    assert first.suspected_reason == "clustered_within_5_trading_days"


def test_quality_status_rules(spark):
    warned = price_rows("W", [100.0, 125.0, 125.0, 125.0, 125.0])
    outside = price_rows("U", [100.0, 100.0], low=90.0, high=95.0)
    clean = price_rows("C", [100.0, 101.0, 102.0])
    q = {r.ticker: r for r in adjustments.ticker_quality(prices(spark, warned + outside + clean)).collect()}
    assert q["W"].quality_status == "usable_with_warnings" and q["W"].suspicious_moves_count == 1
    assert q["U"].quality_status == "unreliable" and q["U"].close_outside_range_count == 2
    assert q["C"].quality_status == "clean"


def test_sma_window_three(spark):
    rows = indicators.sma200(prices(spark, price_rows("A", [1.0, 2.0, 3.0, 2.0, 1.0])), window=3).collect()
    got = [(r.sma200, r.above_sma200) for r in sorted(rows, key=lambda r: r.date)]
    assert got == [(2.0, 1), (2.3333, 0), (2.0, 0)]


def test_liquidity_warm_up(spark):
    df = prices(spark, price_rows("A", [100.0] * 20, volume=200_000))
    rows = sorted(indicators.liquidity(df).collect(), key=lambda r: r.date)
    assert all(r.avg_traded_value_20d is None and r.liquid is False for r in rows[:19])
    assert rows[19].avg_traded_value_20d == 20_000_000.0 and rows[19].liquid is True


def test_percentile_averages_ties(spark):
    df = spark.createDataFrame([(day(0), t, v) for t, v in [("a", 10.0), ("b", 20.0), ("c", 20.0), ("d", 30.0)]],
                               "date date, ticker string, v double")
    got = {r.ticker: r.p for r in df.select("ticker", ranking.percentile("v").alias("p")).collect()}
    assert got == {"a": 0.25, "b": 0.625, "c": 0.625, "d": 1.0}


def test_top_k_review_blanks_and_repeat(spark):
    ranked = spark.createDataFrame([(day(0), "A", 1), (day(0), "B", 2)], "date date, ticker string, rank long")
    row = ranking.top_k_review(ranked).collect()[0]
    assert (row.rank_1_ticker, row.rank_2_ticker, row.rank_3_ticker) == ("A", "B", None)
    repeated = spark.createDataFrame([(day(0), "A", 1), (day(0), "B", 1)], "date date, ticker string, rank long")
    with pytest.raises(Exception):
        ranking.top_k_review(repeated).collect()


def test_equal_weight_index(spark):
    a = price_rows("A", [100.0, 110.0, 121.0])
    b = price_rows("B", [100.0, 90.0])
    idx = sorted(regime.market_index(prices(spark, a + b)).collect(), key=lambda r: r.date)
    assert [r.index_close for r in idx] == [100.0, 100.0, 110.0]


def test_flat_index_is_not_above_trend(spark):
    daily = spark.createDataFrame([(day(i), 0.0) for i in range(250)], "date date, equal_weight_return double")
    series = regime.index_series(daily).collect()
    assert not any(r.above_index_sma200 for r in series)


def test_periods_bridge_invalid_days(spark):
    labels = ["Risk-On", "Risk-On", "REGIME_UNAVAILABLE", "Risk-On", "Risk-Off"]
    rows = [(day(i), 100.0, 99.0, True, 0.6, lab != "REGIME_UNAVAILABLE", lab) for i, lab in enumerate(labels)]
    df = spark.createDataFrame(rows, "date date, index_close double, index_sma200 double, above_index_sma200 boolean, "
                                     "breadth double, regime_valid boolean, regime string")
    periods = sorted(regime.regime_periods(regime.valid_regime_days(df)).collect(), key=lambda r: r.start_date)
    assert [(p.regime, p.duration_days) for p in periods] == [("Risk-On", 3), ("Risk-Off", 1)]


def test_text_flags(spark):
    rows = [(day(0), "1", " TRUE ", "Risk-On"), (day(1), "y", "yes", "Risk-On"), (day(2), None, "true", "Risk-Off")]
    df = spark.createDataFrame(rows, "date date, above_index_sma200 string, regime_valid string, regime string")
    df = df.withColumn("index_close", F.lit(1.0)).withColumn("index_sma200", F.lit(1.0)).withColumn("breadth", F.lit(0.5))
    valid = {r.date: r.above_index_sma200 for r in regime.valid_regime_days(df).collect()}
    assert valid == {day(0): True, day(1): False, day(2): False}


def test_diagnostics_of_nothing_is_one_row(spark):
    empty = spark.createDataFrame([], "regime string, start_date date, end_date date, duration_days long")
    row = regime.regime_diagnostics(empty).collect()
    assert len(row) == 1 and row[0].valid_days == 0 and row[0].avg_risk_on_duration is None


def test_diagnostics_earliest_busiest_year(spark):
    periods = [("Risk-On", dt.date(y, m, 1), dt.date(y, m, 2), 2) for y, m in [(2019, 1), (2020, 1), (2020, 5), (2021, 1), (2021, 5)]]
    df = spark.createDataFrame(periods, "regime string, start_date date, end_date date, duration_days long")
    assert regime.regime_diagnostics(df).collect()[0].year_with_most_transitions == 2020


def test_report_rows_exist_for_empty_table(spark):
    empty = prices(spark, [])
    report, _ = quality.quality_report(empty)
    assert report.count() == 18


def test_open_outside_range_with_missing_high(spark):
    row = (day(0), "A", 5.0, None, 6.0, 6.5, 10, None, 65.0)
    checks = {r.check: r.issue_count for r in quality.ohlc_range_checks(prices(spark, [row])).collect()}
    assert checks["open_outside_high_low"] == 1 and checks["high_less_than_low"] == 0


def test_duplicates_count_every_row(spark):
    rows = price_rows("A", [1.0]) * 2 + price_rows("a", [1.0], start=0)
    row = quality.duplicate_keys(prices(spark, rows)).collect()[0]
    assert row.issue_count == 3


def test_clip_dates_bounds(spark):
    df = prices(spark, price_rows("A", [1.0, 2.0, 3.0]) + [(None, "A", 1.0, 1.0, 1.0, 1.0, 1, None, 1.0)])
    kept = clip_dates(df, start=day(1), end=day(2)).collect()
    assert [r.date for r in kept] == [day(1)]
    assert clip_dates(df, start=None, end=None).count() == 4


def test_coerce_keeps_spaces_and_drops_nan_close(spark):
    rows = [(day(0), "abc ", 1.0, 1.0, 1.0, float("nan"), 1, None, 1.0), (day(0), "abc ", 1.0, 1.0, 1.0, 2.0, 1, None, float("nan"))]
    out = coerce_panel(prices(spark, rows)).collect()
    assert len(out) == 1 and out[0].ticker == "ABC " and out[0].traded_value is None


def test_feed_parsing_and_current_bar(spark):
    ts = dt.datetime(2020, 1, 3, 3, 0)
    # Made-up provider rows for the test: a revision, an exact repeat and junk values.
    rows = [
        (20200103, ts, "daily.csv", " abc ", "2020-01-02", "10.00004", "11", "9", "10.00004", None, "2.5"),
        (20200104, ts + dt.timedelta(days=1), "daily.csv", "ABC", "2020-01-02", "10", "11", "9", "10.5", "nan", "3"),
        (20200104, ts + dt.timedelta(days=1), "daily.csv", "ABC", "2020-01-02", "10", "11", "9", "10.5", "nan", "3"),
        (20200104, ts, "daily.csv", "ABC", "2020-02-30", "10", "11", "9", "10", None, "3"),
        (20200104, ts, "daily.csv", "  ", "2020-01-03", "N/A", "11", "9", "10", None, "-"),
    ]
    landed = spark.createDataFrame(rows, "run_id long, received_at timestamp, batch_file string, symbol string, "
                                         "bar_date string, open string, high string, low string, close string, "
                                         "adj_close string, volume string")
    bars = feed.build_price_panel(landed).collect()
    assert len(bars) == 1 and bars[0].close == 10.5 and bars[0].volume == 3 and bars[0].adjusted_close is None
    cleaned = feed.clean_prices(landed.limit(1)).collect()[0]
    assert (cleaned.ticker, cleaned.close, cleaned.volume, cleaned.traded_value) == (" ABC ", 10.0, 2, 20.0)
    reasons = {r.bar_date: r.reasons for r in feed.quarantine_feed_rows(landed).collect()}
    assert reasons["2020-02-30"] == "bad_date"
    assert reasons["2020-01-03"] == "blank_symbol|missing_open|missing_volume"


def test_small_counts_are_exact(spark):
    rows = [(day(0), f"T{i}") for i in range(100)] * 2
    df = spark.createDataFrame(rows, "date date, ticker string")
    row = coverage.approx_daily_ticker_count(df).collect()[0]
    assert (row.exact_rows, row.approx_tickers) == (200, 100)


def test_ranking_by_market_ranks_each_market_separately(spark, data_root):
    from eodlake.sources.tables import read_prices

    prices = read_prices(spark, f"{data_root}/sf0.01")
    factors = indicators.momentum_factors(prices).withColumn("market", F.substring_index("ticker", ".", -1))
    ranked = ranking.momentum_ranking(factors, by=["market"])
    per = ranked.groupBy("date", "market").agg(F.count("*").alias("n"), F.max("rank").alias("m"))
    assert per.filter(F.col("n") != F.col("m")).count() == 0
    whole = ranking.momentum_ranking(indicators.momentum_factors(prices))
    assert ranked.count() == whole.count()


def test_filtered_ranking_keeps_the_original_order(spark):
    rows = [(day(0), 1, "ZZZ", 0.5), (day(0), 2, "BAD", 0.5), (day(0), 3, "AAA", 0.5)]
    ranked = spark.createDataFrame(rows, "date date, rank long, ticker string, score double")
    quality = spark.createDataFrame([("ZZZ", "clean"), ("AAA", "clean"), ("BAD", "unreliable")], "ticker string, quality_status string")
    found = {r.ticker: r["rank"] for r in ranking.quality_filtered_ranking(ranked, quality).collect()}
    assert found == {"ZZZ": 1, "AAA": 2}


def test_wide_headers_with_separators_in_tickers(spark):
    wide = spark.createDataFrame([("2021-01-04", 1.0, 2.0)], "date string, BRK_B_close double, BRK_B_adj_close double")
    assert [(r.ticker, r.close, r.adj_close) for r in feed.unpivot_feed(wide).collect()] == [("BRK_B", "1.0", "2.0")]
    with pytest.raises(ValueError, match="BRK_size"):
        feed.unpivot_feed(wide.withColumnRenamed("BRK_B_close", "BRK_size"))


def test_rollup_of_an_empty_table_has_its_grand_total(spark):
    rows = coverage.monthly_coverage_rollup(prices(spark, [])).collect()
    assert [(r.level, r.rows, r.tickers) for r in rows] == [(2, 0, 0)]


def test_unpivot_of_many_downloads_has_one_plan(spark):
    headers = [(1, ["BRK_B_close", "BRK_B_Adj Close", "AAA_open"]), (2, ["CCC_volume"])]
    cells = [(1, "2021-03-01", ["1.0", "2.0", None]), (1, "2021-03-02", [None, None, "3"]), (2, "2021-03-01", ["7"])]
    wide = spark.createDataFrame(cells, "download long, date string, cells array<string>")
    found = feed.unpivot_feed(wide, headers=spark.createDataFrame(headers, "download long, names array<string>"))
    rows = {(r.ticker, r.date, r.open, r.close, r.adj_close, r.volume) for r in found.collect()}
    assert rows == {
        ("BRK_B", "2021-03-01", None, "1.0", "2.0", None), ("AAA", "2021-03-02", "3", None, None, None),
        ("CCC", "2021-03-01", None, None, None, "7"),
    }
    unknown = spark.createDataFrame([(1, ["BRK_size"]), (2, ["CCC_volume"])], "download long, names array<string>")
    with pytest.raises(Exception, match="no ticker and known field: BRK_size"):
        feed.unpivot_feed(wide, headers=unknown).collect()
