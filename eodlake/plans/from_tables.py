"""Each analytic as a function of (spark, data_dir) over the project's stored tables.

``data_dir`` is a folder holding ``eod_prices``, ``bar_feed``, ``instruments``,
``universe_members`` and ``fetch_failures`` as Parquet. Each function reads only the
tables and columns it needs (Catalyst prunes the rest at the scan) and returns a
lazy DataFrame; the jobs that must write tables write them under a fresh folder of
the session's shared work root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eodlake.operators import adjustments, backtest, coverage, faults, feed, indicators, quality, ranking, regime
from eodlake.operators.prepare import clip_dates as _clip_dates
from eodlake.operators.prepare import coerce_panel as _coerce_panel
from eodlake.operators.prepare import select_universe as _select_universe
from eodlake.plans import jobs, sketches
from eodlake.sources.bucketed import store_bucketed
from eodlake.sources.storage import new_work_dir
from eodlake.sources.tables import PRICE_COLUMNS, PRICE_SCHEMA, read_failures, read_feed, read_named, read_prices, read_table, table_path
from eodlake.sources.tables import write_table as _write_table


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_prices(spark, data_dir)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir)


def _ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.momentum_strategy(_prices(spark, data_dir))


def _sma(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.sma200(_prices(spark, data_dir))


def _regime_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.market_regime_rows(regime.market_days(_prices(spark, data_dir)))


# -- sources and preparation --------------------------------------------------------

def read_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "eod_prices"), PRICE_COLUMNS)


def coerce_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _coerce_panel(_prices(spark, data_dir))


def clip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clip_dates(_prices(spark, data_dir), start="2014-01-01", end=None)


def select_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select_universe(_prices(spark, data_dir), read_named(spark, data_dir, "universe_members"), "research")


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel to a fresh target (refusing mode) and return it read back."""
    root = new_work_dir(spark, "write_table")
    return _write_table(_prices(spark, data_dir), [f"{root}/prices"], mode="refuse")


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.normalize_feed(_feed(spark, data_dir))


def combine_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all landed files as one bar set, build the price table from it, and report what each file gave."""
    landed = _feed(spark, data_dir)
    if landed.isEmpty():
        raise ValueError("no landed feed file has a row")
    target = f"{new_work_dir(spark, 'combine_feeds')}/combined"
    landed.write.parquet(target)
    combined = spark.read.schema(landed.schema).parquet(target)
    jobs.build_price_table(combined, f"{target}_prices")
    return feed.combine_feeds(combined)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.clean_prices(_feed(spark, data_dir))


def build_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the clean price table, returning it read back."""
    target = f"{new_work_dir(spark, 'build_price_panel')}/prices"
    jobs.build_price_table(_feed(spark, data_dir), target)
    return spark.read.parquet(target)


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected rows and the price table built from the others; returns the rejected rows read back."""
    root, landed = new_work_dir(spark, "quarantine_feed_rows"), _feed(spark, data_dir)
    rejected = _write_table(feed.quarantine_feed_rows(landed), f"{root}/quarantine", mode="refuse")
    jobs.build_price_table(landed, f"{root}/prices")
    return rejected


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_revisions(_feed(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.late_deliveries(_feed(spark, data_dir))


PANEL_AS_OF = "2024-01-01 00:00:00"


def panel_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.panel_as_of(_feed(spark, data_dir), PANEL_AS_OF)


def feed_panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_panel_reconciliation(_prices(spark, data_dir), feed.build_price_panel(_feed(spark, data_dir)))


def merge_feed_into_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    from eodlake.plans.incremental import merge_into_price_table

    root = new_work_dir(spark, "merge_feed_into_prices")
    return merge_into_price_table(_prices(spark, data_dir), _feed(spark, data_dir), root)


def missing_feed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    members = read_named(spark, data_dir, "universe_members")
    bars = feed.build_price_panel(_feed(spark, data_dir))
    if coverage.universe_with_bars(members, bars).isEmpty():
        failures = coverage.missing_feed_tickers(members, bars, read_failures(spark, data_dir))
        names = ", ".join(r["ticker"] for r in failures.select("ticker").collect())
        raise RuntimeError(f"no research ticker has bars in the feed; failing tickers: {names}")
    return coverage.missing_feed_tickers(members, bars, read_failures(spark, data_dir))


def fetch_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.fetch_failure_summary(read_failures(spark, data_dir))


# -- quality audit --------------------------------------------------------------------

def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_summary(_prices(spark, data_dir))


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ticker_coverage(_prices(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_values(_prices(spark, data_dir))


def nonpositive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.nonpositive_prices(_prices(spark, data_dir))


def ohlc_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ohlc_range_checks(_prices(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(_prices(spark, data_dir))


def suspicious_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjustments.suspicious_moves(_prices(spark, data_dir))


def move_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.move_summary(adjustments.suspicious_moves(_prices(spark, data_dir)))


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report and the moves, and return the report read back."""
    root = new_work_dir(spark, "data_quality_audit")
    jobs.data_quality_audit(_prices(spark, data_dir), root)
    return spark.read.parquet(f"{root}/data_quality_report")


# -- adjustment audit ---------------------------------------------------------------

def session_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjustments.session_returns(_prices(spark, data_dir))


def move_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjustments.move_clusters(_prices(spark, data_dir))


def adjustment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ticker quality and the audit, and return the audit rows read back."""
    root = new_work_dir(spark, "adjustment_audit")
    jobs.adjustment_audit(_prices(spark, data_dir), root)
    return spark.read.parquet(f"{root}/adjustment_audit_report")


def ticker_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjustments.ticker_quality(_prices(spark, data_dir))


# -- indicators and ranking ---------------------------------------------------------

def sma200(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the moving-average table and return it read back."""
    root = new_work_dir(spark, "sma200")
    jobs.sma200(_prices(spark, data_dir), root)
    return spark.read.parquet(f"{root}/sma200")


def liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.liquidity(_prices(spark, data_dir))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.relative_strength(_prices(spark, data_dir))


def volume_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.volume_expansion(_prices(spark, data_dir))


def distance_from_high(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.distance_from_high(_prices(spark, data_dir))


def cross_section_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.cross_section_rank(_prices(spark, data_dir))


def momentum_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write liquidity and ranking, and return the ranking read back."""
    root = new_work_dir(spark, "momentum_strategy")
    jobs.momentum_strategy(_prices(spark, data_dir), root)
    return spark.read.parquet(f"{root}/ranking")


def momentum_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily momentum ranking without writing it."""
    return _ranking(spark, data_dir)


def top_k_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_k_review(_ranking(spark, data_dir), 3)


def ranking_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top-3 and stability tables, and return the stability read back."""
    root = new_work_dir(spark, "ranking_review")
    jobs.ranking_review(_ranking(spark, data_dir), root)
    return spark.read.parquet(f"{root}/stability")


def quality_filtered_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = _prices(spark, data_dir)
    return ranking.quality_filtered_ranking(ranking.momentum_strategy(prices), adjustments.ticker_quality(prices))


def sector_momentum_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.sector_momentum_leaders(_ranking(spark, data_dir), read_named(spark, data_dir, "instruments"))


def ranking_with_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = _prices(spark, data_dir)
    labels = regime.market_regime(prices)
    return ranking.ranking_with_regime(ranking.momentum_strategy(prices), labels, 10)


# -- regime -----------------------------------------------------------------------

def equal_weight_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.equal_weight_return(_prices(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.market_index(_prices(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.market_breadth(_sma(spark, data_dir))


def breadth_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.breadth_by_sector(_sma(spark, data_dir), read_named(spark, data_dir, "instruments"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.max_drawdown(_prices(spark, data_dir))


def breadth_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.breadth_by_market(_sma(spark, data_dir), read_named(spark, data_dir, "instruments"))


def market_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write index, breadth and regime, and return the regime read back."""
    root = new_work_dir(spark, "market_regime")
    jobs.market_regime(_prices(spark, data_dir), root)
    return spark.read.parquet(f"{root}/regime")


def valid_regime_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.valid_regime_days(_regime_rows(spark, data_dir))


def regime_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the periods and return them read back."""
    periods = regime.regime_periods(regime.valid_regime_days(_regime_rows(spark, data_dir)))
    root = new_work_dir(spark, "regime_periods")
    return _write_table(periods, f"{root}/periods", mode="refuse")


def transitions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.transitions_by_year(regime.regime_periods(regime.valid_regime_days(_regime_rows(spark, data_dir))))


def regime_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid days, periods and diagnostics, and return the diagnostics row read back."""
    root = new_work_dir(spark, "regime_diagnostics")
    jobs.regime_diagnostics(_regime_rows(spark, data_dir).select(*regime.REGIME_COLUMNS), root)
    return spark.read.parquet(f"{root}/diagnostics")


def regime_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return regime.regime_return_profile(_regime_rows(spark, data_dir))


# -- backtests ----------------------------------------------------------------------

BACKTEST_START = "2014-01-01"


def _backtest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clip_dates(_prices(spark, data_dir), start=BACKTEST_START)


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write holdings and equity of the top three momentum tickers, and return the equity read back."""
    root = new_work_dir(spark, "momentum_backtest")
    jobs.momentum_backtest(_backtest_prices(spark, data_dir), root)
    return spark.read.parquet(f"{root}/equity")


def backtest_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.backtest_sensitivity(_backtest_prices(spark, data_dir))


def ranking_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.ranking_forward_returns(_backtest_prices(spark, data_dir))


# -- coverage and monitoring ----------------------------------------------------------

def monthly_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.monthly_coverage_rollup(_prices(spark, data_dir))


def liquidity_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.liquidity_by_market(indicators.liquidity(_prices(spark, data_dir)), read_named(spark, data_dir, "instruments"))


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.session_gaps(_prices(spark, data_dir), read_named(spark, data_dir, "instruments"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.feed_outages(read_failures(spark, data_dir), _feed(spark, data_dir))


def approx_daily_ticker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.approx_daily_ticker_count(_prices(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.approx_return_quantiles(_prices(spark, data_dir))


def universe_quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.universe_quality_status(
        read_named(spark, data_dir, "universe_members"), adjustments.ticker_quality(_prices(spark, data_dir))
    )


# -- whole-chain jobs -------------------------------------------------------------------

def research_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "research_dataset")
    return jobs.counts_frame(spark, jobs.research_dataset(_prices(spark, data_dir), root))


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "nightly_refresh")
    return jobs.counts_frame(spark, jobs.nightly_refresh(_prices(spark, data_dir), _feed(spark, data_dir), root))


def incremental_sma200(spark: SparkSession, data_dir: str) -> DataFrame:
    from eodlake.plans.incremental import extend_sma200

    root = new_work_dir(spark, "incremental_sma200")
    return extend_sma200(_prices(spark, data_dir), root, cutoff="2025-01-01")


def incremental_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    from eodlake.plans.incremental import FeedIngest

    root = new_work_dir(spark, "incremental_feed_ingest")
    landed = _feed(spark, data_dir)
    ingest = FeedIngest(spark, root)
    ingest.apply(landed)
    return ingest.current_prices()


def reload_price_window(spark: SparkSession, data_dir: str, start: str = "2026-01-01", end: str = "2026-04-01") -> DataFrame:
    """Store the panel by month, reload one quarter from the feed, and return the table."""
    from eodlake.plans import incremental
    from eodlake.sources.monthly import MonthlyTable

    table = MonthlyTable(spark, new_work_dir(spark, "reload_price_window"), PRICE_SCHEMA)
    table.store(_prices(spark, data_dir))
    incremental.reload_price_window(table, _feed(spark, data_dir), start, end)
    return table.read()


def daily_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide feature table and return it read back."""
    root = new_work_dir(spark, "daily_feature_table")
    jobs.daily_feature_table(_feed(spark, data_dir), root)
    return spark.read.parquet(f"{root}/features")


# -- price faults and history ---------------------------------------------------------------

def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return faults.split_adjusted_prices(_prices(spark, data_dir))


def unusual_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return faults.unusual_moves(_prices(spark, data_dir))


def cut_date_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return faults.cut_date_study(_prices(spark, data_dir))


def ranking_fault_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return faults.ranking_fault_trace(_prices(spark, data_dir))


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.bar_versions(_feed(spark, data_dir))


def bucketed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel by ticker under a new table name and return the table."""
    folder = new_work_dir(spark, "bucketed_prices")
    return store_bucketed(_prices(spark, data_dir), folder.rsplit("/", 1)[1].replace("-", "_"), folder)


def monthly_return_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.monthly_return_sketches(_prices(spark, data_dir), new_work_dir(spark, "monthly_return_sketches"))
