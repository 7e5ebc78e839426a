"""Splits, unusual moves, cut dates and stored versions, by hand-worked cases and plain searches."""

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from eodlake.operators import adjustments, faults, feed, indicators
from eodlake.plans.sketches import ReturnSketches
from eodlake.sources.bucketed import store_bucketed
from eodlake.sources.tables import read_feed, read_prices
from helpers import price_rows, prices
from sql_compare import canonical_rows


def same_rows(a, b) -> bool:
    return canonical_rows([tuple(r) for r in a.collect()]) == canonical_rows([tuple(r) for r in b.collect()])


def test_splits_last_and_multiply_backwards(spark):
    closes = [100.0] * 6 + [50.0, 52.0, 50.0, 50.0, 50.0, 50.0, 51.0] + [150.0] * 5 + [75.0, 150.0, 150.0, 150.0, 150.0]
    rows = price_rows("A", closes) + price_rows("SHORT", [10.0] * 5 + [5.0] * 4) + price_rows("ZERO", [0.0] * 6 + [5.0] * 6)
    found = {(r.ticker, r.trading_index): r for r in faults.split_adjusted_prices(prices(spark, rows)).collect()}
    assert {k: r.split_ratio for k, r in found.items() if r.split_ratio} == {("A", 6): 0.5, ("A", 13): 3.0}
    assert found["A", 0].factor == 1.5 and found["A", 6].factor == 3.0 and found["A", 13].factor == 1.0
    assert found["A", 5].split_adjusted_close == 150.0 == found["A", 6].split_adjusted_close
    assert found["A", 18].split_adjusted_close == 75.0  # undone the next session


def test_unusual_moves_equal_a_plain_search(spark):
    rng, closes = random.Random(2), {"QUIET": [5.0] * 40 + [5.5] + [5.0] * 3}
    for ticker in "AB":
        closes[ticker] = [10.0]
        for _ in range(300):
            closes[ticker].append(rng.choice([0.0, 20.0]) if rng.random() < 0.05 else round(closes[ticker][-1] * rng.choice([1, 1.01, 0.99]), 2))
    expected = set()
    for ticker, values in closes.items():
        returns = [None]
        for a, b in zip(values, values[1:]):
            returns.append(b / a - 1 if a else (math.inf if b else None))
        for i in range(20, len(values)):
            past = [r for r in returns[i - 20 : i] if r is not None and math.isfinite(r)]
            if not past or returns[i] is None:
                continue
            middle = statistics.median(past)
            if abs(returns[i] - middle) > 4 * statistics.median([abs(r - middle) for r in past]):
                expected.add((ticker, i))
    rows = [row for ticker, values in closes.items() for row in price_rows(ticker, values)]
    found = faults.unusual_moves(prices(spark, rows), window=20, k=4).collect()
    assert {(r.ticker, r.trading_index) for r in found} == expected and ("QUIET", 40) in expected
    assert any(math.isinf(r.daily_return) for r in found)


def test_cut_dates_equal_the_audits_of_each_cut(spark, data_root):
    for folder in ("sf0.01", "odd"):
        panel = read_prices(spark, f"{data_root}/{folder}")
        study = {r.start_date: r for r in faults.cut_date_study(panel).collect()}
        assert set(study) == {dt.date(r[0], 1, 1) for r in panel.filter("date IS NOT NULL").select(F.year("date")).distinct().collect()}
        for start in [min(study), sorted(study)[len(study) // 2], max(study)]:
            cut = panel.filter(F.col("date") >= F.lit(start)).cache()
            reasons = [r.suspected_reason for r in adjustments.adjustment_audit(cut).collect()]
            status = [r.quality_status for r in adjustments.ticker_quality(cut).collect()]
            assert tuple(study[start])[1:] == (
                cut.count(), len(reasons), sum("likely_adjustment_issue" in r for r in reasons),
                *(status.count(s) for s in ("clean", "usable_with_warnings", "unreliable")),
            )


def test_versions_give_the_table_of_any_moment(spark, data_root):
    landed = read_feed(spark, f"{data_root}/sf0.01")
    versions = feed.bar_versions(landed).cache()
    for moment in ("2024-01-01 00:00:00", "2025-03-04 12:00:00"):
        current = versions.filter((F.col("valid_from") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))))
        expected = feed.panel_as_of(landed, moment)
        assert expected.count() and same_rows(current.select(expected.columns), expected)


def test_bucketed_panel_is_not_shuffled_again(spark, data_root, scratch):
    panel = read_prices(spark, f"{data_root}/odd")
    stored = store_bucketed(panel, "panel_by_ticker", f"{scratch}/a", buckets=4)
    for analytic in (adjustments.session_returns, indicators.sma200, indicators.liquidity):
        result = analytic(stored)
        assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
        assert same_rows(result, analytic(panel))
    assert same_rows(store_bucketed(stored, "panel_again", f"{scratch}/b", buckets=3), stored)
    spark.sql("DROP TABLE panel_by_ticker")
    spark.sql("DROP TABLE panel_again")


def test_merged_summaries_stay_within_one_percent(spark, scratch):
    rng = random.Random(6)
    values = [(dt.date(2020 + i % 3, 1 + i % 11, 2), round(rng.gauss(0, 1), 2)) for i in range(60_000)]
    rows = spark.createDataFrame(values + [(None, 1.0), (dt.date(2020, 1, 1), math.inf), (dt.date(2020, 1, 1), None)], "date date, daily_return double")
    sketches = ReturnSketches(spark, f"{scratch}/s")
    sketches.store(rows.filter("year(date) < 2022 OR date IS NULL"))
    sketches.store(rows.filter("year(date) = 2022"))
    found = sketches.quantiles().collect()
    assert len(found) == 33 + 3 + 1
    for r in found:
        own = sorted(v for d, v in values if r.period == "all" or d.year == r.period_start.year and (r.period == "year" or d.month == r.period_start.month))
        assert r.n == len(own)
        for q, estimate in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            places = [i + 1 for i, v in enumerate(own) if v == estimate]
            slack, target = max(1, 0.01 * len(own)), math.ceil(q * len(own))
            assert places[0] - slack <= target <= places[-1] + slack
