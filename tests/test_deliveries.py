"""Panels delivered as CSV files, and wide tables built from the feed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eodlake.operators import feed, indicators, quality, ranking, regime
from eodlake.plans import from_tables, jobs
from eodlake.sources.tables import read_csv_text, read_feed
from sql_compare import canonical_rows


def same_rows(a, b) -> bool:
    return canonical_rows([tuple(r) for r in a.collect()]) == canonical_rows([tuple(r) for r in b.collect()])


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "p").mkdir()
    (tmp_path / "p" / "a.csv").write_bytes(
        b'date,ticker,open,high,low,close,volume,traded_value\n2020-01-01,"a ""b"", \r\nc",1,2,0,1.5,10.0,15\n'
        b"2020-01-02,,x,2,1e0,nan,1e19,N/A\nbad, abc ,1,1,1,1,7,7\n"
    )
    (tmp_path / "p" / "b.csv").write_text(
        "\ufeffvolume,note,close,ticker,low,high,open,traded_value,date,adjusted_close\n5,n,3,abc,1,4,2,15,2020-01-03,9\n"
    )
    panel = feed.typed_panel(read_csv_text(spark, str(tmp_path / "p"), quality.AUDITED_COLUMNS))
    found = {(r.date, r.ticker, r.open, r.high, r.low, r.close, r.volume, r.traded_value) for r in panel.collect()}
    assert found == {
        (dt.date(2020, 1, 1), 'A "B", \r\nC', 1.0, 2.0, 0.0, 1.5, 10, 15.0), (dt.date(2020, 1, 2), None, None, 2.0, 1.0, None, None, None),
        (None, " ABC ", 1.0, 1.0, 1.0, 1.0, 7, 7.0), (dt.date(2020, 1, 3), "ABC", 2.0, 4.0, 1.0, 3.0, 5, 15.0),
    }
    counts = jobs.csv_panel_audit(spark, str(tmp_path / "p"), str(tmp_path / "out"))
    assert counts["suspicious_price_moves"] == 0
    report = spark.read.parquet(str(tmp_path / "out" / "data_quality_report")).filter("section = 'missing_values'")
    assert {r.column: r.issue_count for r in report.collect()} == {
        "date": 1, "ticker": 1, "open": 1, "high": 0, "low": 0, "close": 1, "volume": 1, "traded_value": 1,
    }
    (tmp_path / "p" / "c.csv").write_text("date,ticker\n")
    with pytest.raises(ValueError, match="open, high, low, close, volume, traded_value"):
        jobs.csv_panel_audit(spark, str(tmp_path / "p"), str(tmp_path / "out"))


def test_features_equal_each_analytic(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    bars = feed.build_price_panel(read_feed(spark, data_dir)).cache()
    wide = from_tables.daily_feature_table(spark, data_dir).cache()
    assert wide.count() == bars.count()
    sma = indicators.sma200(bars)
    assert sma.count() and same_rows(wide.filter("sma200 IS NOT NULL").select(sma.columns), sma)
    assert same_rows(wide.select("date", "ticker", "avg_traded_value_20d", "liquid"),
                     indicators.liquidity(bars).select("date", "ticker", "avg_traded_value_20d", "liquid"))
    for analytic, columns in [(indicators.relative_strength, ["rs_63d", "rs_126d"]), (indicators.volume_expansion, ["volume_expansion"]),
                              (indicators.distance_from_high, ["distance_52w_high"])]:
        assert same_rows(wide.select("date", "ticker", *columns), analytic(bars).select("date", "ticker", *columns))
    ranked = ranking.momentum_strategy(bars).select("date", "ticker", "score", "rank")
    assert same_rows(wide.filter("rank IS NOT NULL").select(ranked.columns), ranked)
    assert same_rows(wide.select("date", "regime").distinct(), regime.market_regime(bars).select("date", "regime"))


def test_features_sort_each_ticker_once(spark, data_root):
    bars = from_tables._prices(spark, f"{data_root}/sf0.001")
    plan = indicators.ticker_features(bars)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(ticker") == 1 and plan.count("FileScan") == 1
    days = regime.market_days(bars)._jdf.queryExecution().executedPlan().toString()
    assert days.count("Exchange hashpartitioning(ticker") == 1 and days.count("FileScan") == 1
