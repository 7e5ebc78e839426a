"""Queries without check SQL, checked against brute-force versions."""

import math
import os

import pytest
from pyspark.sql import functions as F

from eodlake.functions.expressions import is_finite
from eodlake.operators import adjustments, coverage, feed, indicators, quality, ranking, regime
from eodlake.plans import jobs
from eodlake.sources.storage import commit_version, read_latest
from eodlake.sources.tables import read_feed, read_prices, read_table, write_table


def test_return_quantiles_within_rank_tolerance(spark, data_root):
    prices = read_prices(spark, f"{data_root}/odd")
    got = {r.ticker: r for r in coverage.approx_return_quantiles(prices).collect()}
    returns = adjustments.session_returns(prices).filter(is_finite("daily_return"))
    values = {}
    for r in returns.select("ticker", "daily_return").collect():
        values.setdefault(r.ticker, []).append(r.daily_return)
    assert set(got) == set(values)
    for ticker, xs in values.items():
        xs.sort()
        n = len(xs)
        row = got[ticker]
        assert row.n == n and row.p01 <= row.p50 <= row.p99
        for q, est in [(0.01, row.p01), (0.5, row.p50), (0.99, row.p99)]:
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            positions = [i + 1 for i, x in enumerate(xs) if x == est]
            assert any(abs(p - target) <= slack for p in positions), (ticker, q, est)


def test_nightly_refresh_counts_match_each_analytic(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    prices, landed = read_prices(spark, data_dir), read_feed(spark, data_dir)
    counts = jobs.nightly_refresh(prices, landed, scratch)
    assert set(counts) == {*jobs.NIGHTLY_TABLES, "prices"} and len(counts) == 17
    merged = feed.merge_feed_into_prices(prices, feed.build_price_panel(landed))
    cut = merged.filter(F.col("date") >= F.lit("2014-01-01").cast("date"))
    report, moves = quality.quality_report(cut)
    ranked = ranking.momentum_strategy(merged)
    labels = regime.market_regime(merged)
    valid = regime.valid_regime_days(labels)
    expected = {
        "prices": merged.count(),
        "prices_v2": cut.count(),
        "data_quality_report": report.count(),
        "suspicious_price_moves": moves.count(),
        "adjustment_audit_report": adjustments.adjustment_audit(cut).count(),
        "ticker_quality_summary": adjustments.ticker_quality(cut).count(),
        "sma200": indicators.sma200(cut).count(),
        "liquidity": indicators.liquidity(merged).count(),
        "ranking": ranked.count(),
        "top3": ranking.top_k_review(ranked).count(),
        "stability": ranking.ranking_stability(ranked).count(),
        "market_index": regime.market_index(merged).count(),
        "market_breadth": regime.market_breadth(indicators.sma200(merged)).count(),
        "regime": labels.count(),
        "valid_days": valid.count(),
        "periods": regime.regime_periods(valid).count(),
        "diagnostics": 1,
    }
    assert counts == expected
    with pytest.raises(FileExistsError):
        jobs.nightly_refresh(prices, landed, scratch)


def test_next_night_refreshes_a_stored_price_table(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    prices, landed = read_prices(spark, data_dir), read_feed(spark, data_dir)
    commit_version(prices, f"{scratch}/prices")
    counts = jobs.nightly_refresh(read_latest(spark, f"{scratch}/prices"), landed, scratch)
    merged = feed.merge_feed_into_prices(prices, feed.build_price_panel(landed))
    assert counts["prices"] == merged.count() == read_latest(spark, f"{scratch}/prices").count()


def test_read_table_names_every_missing_column(spark, scratch):
    path = f"{scratch}/p.csv"
    with open(path, "w") as f:
        f.write("ticker,close,date,extra\nabc,1.5,2020-01-02,x\n")
    with pytest.raises(ValueError, match="open, high, low, volume, adjusted_close, traded_value"):
        read_table(spark, path, fmt="csv")
    df = read_table(spark, path, required=["date", "ticker", "close"], fmt="csv")
    row = df.collect()[0]
    assert df.columns == ["date", "ticker", "close"] and str(row.date) == "2020-01-02" and row.close == 1.5


def test_csv_round_trip(spark, data_root, scratch):
    prices = read_prices(spark, f"{data_root}/sf0.001")
    back = write_table(prices, f"{scratch}/csv", mode="replace", fmt="csv")
    assert back.count() == prices.count() and back.schema == prices.schema
    assert os.path.isdir(f"{scratch}/csv")


def test_combining_landed_files_with_different_columns(spark, data_root):
    landed = read_feed(spark, f"{data_root}/sf0.001")
    without_adj = landed.drop("adj_close")
    combined = feed.combine_landed([landed, without_adj])
    assert combined.count() == 2 * landed.count()
    assert combined.filter(F.col("adj_close").isNull()).count() >= landed.count()
