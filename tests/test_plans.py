"""Plan shape: native expressions only, pruned scans, and per-key windows on the panel."""

from eodlake.operators import adjustments, indicators, ranking
from eodlake.plans import from_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, data_root):
    prices = from_tables._prices(spark, f"{data_root}/sf0.001")
    for df in [ranking.momentum_strategy(prices), adjustments.adjustment_audit(prices), indicators.sma200(prices)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(indicators.sma200(from_tables._prices(spark, f"{data_root}/sf0.001")))
    assert "ReadSchema: struct<date:date,ticker:string,close:double,volume:bigint>" in plan


def test_date_filter_reaches_the_scan(spark, data_root):
    plan = _plan(from_tables.clip_dates(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan
