"""Backtests, gaps and outages on cases worked out by hand and by plain Python."""

import datetime as dt

import pytest

from eodlake.operators import backtest, coverage
from eodlake.plans import from_tables
from eodlake.sources.tables import FAILURE_SCHEMA
from helpers import day, feed, price_rows, prices


def listed(spark, *rows):
    return spark.createDataFrame(rows, "ticker string, market_code string")


def test_gaps_lie_between_a_tickers_own_bars(spark):
    rows = price_rows("A", [1.0] * 8) + price_rows(" b ", [1.0]) + price_rows("B", [1.0, 2.0], start=3) + price_rows("B", [1.0], start=6)
    rows += price_rows("C", [1.0]) + price_rows("C", [1.0], start=4) + price_rows("D", [1.0], start=2) + rows[:2]
    found = coverage.session_gaps(prices(spark, rows), listed(spark, ("A", "X"), ("B", "X"))).collect()
    assert {tuple(r) for r in found} == {
        ("X", "B", day(1), day(2), 2), ("X", "B", day(5), day(5), 1), (None, "C", day(2), day(2), 1),
    }


def test_outages_end_with_the_next_strictly_later_arrival(spark):
    at = lambda d, hour: dt.datetime(2024, 1, d, hour)
    bar = lambda ticker, when, close="1": (1, when, "f", ticker, "2024-01-01", "1", "1", "1", close, "1", "5")
    landed = feed(spark, [bar("a ", at(1, 5)), bar("A", at(1, 9)), bar("A", at(1, 9)), bar("A", at(2, 1), "junk"), bar("A", at(4, 1))])
    failed = [("1", "A", at(1, 5)), ("2", "a", at(1, 6)), ("2", "a", at(1, 6)), ("3", "A", at(1, 9)), ("4", "A", at(3, 2)), ("5", "A", at(5, 1)), ("6", "Z", at(1, 1))]
    values = {"outcome": "error", "message": "m"}
    rows = [tuple({"run_id": int(r), "ticker": t, "failed_at": f, **values}[c] for c in FAILURE_SCHEMA.names) for r, t, f in failed]
    failures = spark.createDataFrame(rows, FAILURE_SCHEMA).selectExpr(
        *(f"CAST({c} AS timestamp) AS {c}" if c == "failed_at" else c for c in FAILURE_SCHEMA.names)
    )
    found = coverage.feed_outages(failures, landed).selectExpr(
        "ticker", "date_format(started_at, 'd H')", "date_format(last_failed_at, 'd H')", "date_format(ended_at, 'd H')", "failed_runs"
    )
    assert {tuple(r) for r in found.collect()} == {
        ("A", "1 5", "1 6", "1 9", 2), ("A", "1 9", "3 2", "4 1", 2), ("A", "5 1", "5 1", None, 1), ("Z", "1 1", "1 1", None, 1),
    }


def test_liquid_shares_of_markets(spark):
    rows = [("A", day(0), True), ("A", day(0), False), ("B", day(0), False), ("C", day(0), True), ("A", day(1), False)]
    found = coverage.liquidity_by_market(spark.createDataFrame(rows, "ticker string, date date, liquid boolean"), listed(spark, ("A", "X"), ("B", "X")))
    assert {tuple(r) for r in found.collect()} == {
        ("X", day(0), 2, 1, 0.5, 0.5), (None, day(0), 1, 1, 1.0, 0.5), ("X", day(1), 1, 0, 0.0, None),
    }


def test_equity_compounds_mean_returns_of_risk_on_dates(spark):
    regime = spark.createDataFrame([(day(i), r) for i, r in enumerate(["Risk-On", "Risk-Off", "Risk-On", "Risk-On"])], "date date, regime string")
    earned = [(day(0), "A", 1, 0.1), (day(0), "B", 2, 0.3), (day(1), "A", 1, 9.0), (day(2), "A", 1, -0.5)]
    held = backtest.holdings(spark.createDataFrame(earned, "date date, ticker string, rank long, holding_return double"), regime)
    rows = backtest.equity_curve(regime, held).orderBy("date").collect()
    assert [(r.holdings, r.portfolio_return, r.equity) for r in rows] == [(2, 0.2, 120.0), (0, 0.0, 120.0), (1, -0.5, 60.0), (0, 0.0, 60.0)]


def test_forward_returns_of_steadily_rising_tickers(spark):
    rows = [r for n in range(5) for r in price_rows(f"T{n}", [100.0 * (1 + n / 1000) ** i for i in range(256)], volume=10**7)]
    found = {(r.horizon, r.rank_group): r for r in backtest.ranking_forward_returns(prices(spark, rows)).collect()}
    # places start with session 252, so four later sessions exist for the first ranked day
    assert {key: r.observations for key, r in found.items()} == {(h, g): 5 - h for h in (1, 3) for g in range(1, 6)}
    assert found[1, 1].avg_forward_return == pytest.approx(0.004, abs=1e-5) and found[1, 1].positive_share == 1.0
    assert found[1, 5].avg_forward_return == 0.0 and found[1, 5].positive_share == 0.0


def test_sensitivity_agrees_with_the_backtest(spark, data_root):
    pairs = {(r.k, r.breadth_threshold): r for r in from_tables.backtest_sensitivity(spark, f"{data_root}/sf0.01").collect()}
    curve = from_tables.momentum_backtest(spark, f"{data_root}/sf0.01").orderBy("date").collect()
    own, peak, fall = pairs[3, 0.55], 100.0, 0.0
    for row in curve:
        peak = max(peak, row.equity)
        fall = min(fall, row.equity / peak - 1)
    assert own.final_equity == curve[-1].equity and own.max_drawdown == pytest.approx(fall, abs=1e-5)
    assert own.risk_on_days == sum(r.regime == "Risk-On" for r in curve) > 0
    labels = [r.regime for r in curve if r.regime != "REGIME_UNAVAILABLE"]
    assert own.transitions == sum(a != b for a, b in zip(labels, labels[1:]))
    assert len(pairs) == 20


def test_sensitivity_of_an_empty_panel(spark):
    rows = backtest.backtest_sensitivity(prices(spark, [])).collect()
    assert len(rows) == 20 and {(r.risk_on_days, r.transitions, r.final_equity, r.max_drawdown) for r in rows} == {(0, 0, 100.0, 0.0)}
