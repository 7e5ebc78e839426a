"""Multi-table research jobs: each reads its inputs, writes its tables and reports sizes.

Jobs that refuse to overwrite check every target before the first write. Row
counts are observed while writing, so no table is scanned twice. Where several
outputs derive from one panel, the panel is written first and read back, which
both persists it for the later outputs and cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodlake.functions.expressions import rnd
from eodlake.operators import adjustments, backtest, indicators, quality, ranking, regime
from eodlake.operators.feed import DEFAULT_END, DEFAULT_START, build_price_panel, merge_feed_into_prices, typed_panel
from eodlake.operators.prepare import clip_dates
from eodlake.sources.storage import latest_version, new_work_dir, read_latest, version_path
from eodlake.sources.tables import PRICE_COLUMNS, check_targets_absent, read_csv_text, write_one, write_tables

RESEARCH_TABLES = [
    "prices_v2", "data_quality_report", "suspicious_price_moves",
    "adjustment_audit_report", "ticker_quality_summary", "sma200",
]
COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], COUNT_SCHEMA)


def _target(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def data_quality_audit(prices: DataFrame, out_root: str, threshold: float = 0.15) -> dict[str, int]:
    """Write the suspicious moves, then the quality report over them, replacing previous versions."""
    _, moves = quality.quality_report(prices, threshold)
    target = _target(out_root, "suspicious_price_moves")
    counts = {"suspicious_price_moves": write_one(moves, target, "replace")}
    report, _ = quality.quality_report(prices, threshold, prices.sparkSession.read.parquet(target))
    return counts | {"data_quality_report": write_one(report, _target(out_root, "data_quality_report"), "replace")}


def csv_panel_audit(spark: SparkSession, path: str, out_root: str, threshold: float = 0.15) -> dict[str, int]:
    """The same audit of a panel delivered as CSV files; cells that can't be read count as missing.

    The typed panel is written once, so the files are parsed once. A column of adjusted closes isn't read.
    """
    staged = new_work_dir(spark, "csv_panel")
    write_one(typed_panel(read_csv_text(spark, path, quality.AUDITED_COLUMNS)), staged, "replace")
    return data_quality_audit(spark.read.parquet(staged), out_root, threshold)


def adjustment_audit(
    prices: DataFrame, out_root: str, threshold: float = 0.15, cluster_window: int = 5
) -> dict[str, int]:
    """Write ticker quality and the audit rows; refuses if either output exists."""
    audit = adjustments.adjustment_audit(prices, threshold, cluster_window)
    summary = adjustments.ticker_quality(prices, threshold, cluster_window)
    return write_tables({"ticker_quality_summary": summary, "adjustment_audit_report": audit}, out_root, "refuse")


def sma200(prices: DataFrame, out_root: str, window: int = 200) -> dict[str, int]:
    return write_tables({"sma200": indicators.sma200(prices, window)}, out_root, "replace")


def momentum_strategy(prices: DataFrame, out_root: str, liquidity_threshold: float = 20_000_000) -> dict[str, int]:
    """Write the liquidity and ranking tables; refuses if either exists.

    The factors are staged once in the shared work folder; the liquidity table and
    the ranking both read them back, so the per-ticker windows run once.
    """
    spark = prices.sparkSession
    check_targets_absent(spark, [_target(out_root, "liquidity"), _target(out_root, "ranking")])
    factors = indicators.momentum_factors(prices, liquidity_threshold)
    counts = {}
    liquidity_cols = ["date", "ticker", "close", "volume", "traded_value", "avg_traded_value_20d", "liquid"]
    staged = new_work_dir(spark, "momentum_factors")
    write_one(factors, staged, "replace")
    stored = spark.read.parquet(staged)
    counts["liquidity"] = write_one(stored.select(*liquidity_cols), _target(out_root, "liquidity"), "refuse")
    counts["ranking"] = write_one(
        ranking.momentum_ranking(stored), _target(out_root, "ranking"), "refuse"
    )
    return counts


def ranking_review(ranked: DataFrame, out_root: str, k: int = 3) -> dict[str, int]:
    """Write the daily top-k table and the per-ticker stability; refuses if either exists."""
    return write_tables(
        {"top3": ranking.top_k_review(ranked, k), "stability": ranking.ranking_stability(ranked)},
        out_root, "refuse",
    )


def market_regime(prices: DataFrame, out_root: str) -> dict[str, int]:
    """Write market index, breadth and regime, all from one daily table; refuses if any exists."""
    spark = prices.sparkSession
    names = ["market_index", "market_breadth", "regime"]
    check_targets_absent(spark, [_target(out_root, n) for n in names])
    staged = new_work_dir(spark, "market_days")
    write_one(regime.market_days(prices), staged, "replace")
    days = spark.read.parquet(staged)
    breadth = ["date", "tickers_with_sma200", "tickers_above_sma200", "breadth"]
    tables = {
        "market_index": regime.index_rows(days),
        "market_breadth": days.filter(F.col("tickers_with_sma200") > 0).select(*breadth),
        "regime": regime.market_regime_rows(days).select(*regime.REGIME_COLUMNS),
    }
    return write_tables(tables, out_root, "refuse")


def daily_feature_table(feed: DataFrame, out_root: str, start=DEFAULT_START, end=DEFAULT_END) -> int:
    """Every indicator, rank and regime label per ticker and session of the clean price table, as one wide table.

    All figures of a ticker come from one sort of its sessions and are staged. Ranks and the daily
    regime are computed from the staged rows and joined to them.
    """
    spark = feed.sparkSession
    target, staged = _target(out_root, "features"), new_work_dir(spark, "ticker_features")
    check_targets_absent(spark, [target])
    write_one(indicators.ticker_features(build_price_panel(feed, start, end)), staged, "replace")
    stored = spark.read.parquet(staged)
    ranked = ranking.momentum_ranking(stored).select("date", "ticker", "score", "rank")
    days = regime.market_day_totals(stored.select("date", "ticker", "close", F.col("daily_return").alias("r"), F.col("sma200").alias("sma")))
    labels = regime.market_regime_rows(days).select("date", "regime")
    wide = stored.join(ranked, ["date", "ticker"], "left").join(labels, "date", "left")
    factors = [rnd(c, 6).alias(c) for c in ("rs_63d", "rs_126d", "volume_expansion", "distance_52w_high")]
    above = F.when(F.col("sma200").isNotNull(), (F.col("close") > F.col("sma200")).cast("int"))
    return write_one(
        wide.select(
            "date", "ticker", "close", "sma200", above.alias("above_sma200"), "avg_traded_value_20d", "liquid",
            *factors, "score", "rank", "regime",
        ),
        target, "refuse",
    )


def momentum_backtest(prices: DataFrame, out_root: str, k: int = 3) -> dict[str, int]:
    """Write each date's holdings with their returns, then the equity curve; refuses if either exists."""
    spark = prices.sparkSession
    check_targets_absent(spark, [_target(out_root, "holdings"), _target(out_root, "equity")])
    staged = new_work_dir(spark, "backtest_regime")
    write_one(backtest.daily_regime(prices), staged, "replace")
    labels = spark.read.parquet(staged)
    held = backtest.holdings(backtest.ranked_returns(prices, k), labels)
    counts = {"holdings": write_one(held, _target(out_root, "holdings"), "refuse")}
    held = spark.read.parquet(_target(out_root, "holdings"))
    counts["equity"] = write_one(backtest.equity_curve(labels, held), _target(out_root, "equity"), "refuse")
    return counts


def regime_diagnostics(regime_rows: DataFrame, out_root: str) -> dict[str, int]:
    """Write the valid days, the periods and the one-row diagnostics; refuses if any exists."""
    spark = regime_rows.sparkSession
    names = ["valid_days", "periods", "diagnostics"]
    check_targets_absent(spark, [_target(out_root, n) for n in names])
    counts = {"valid_days": write_one(regime.valid_regime_days(regime_rows), _target(out_root, names[0]), "refuse")}
    valid = spark.read.parquet(_target(out_root, names[0]))
    counts["periods"] = write_one(regime.regime_periods(valid), _target(out_root, names[1]), "refuse")
    periods = spark.read.parquet(_target(out_root, names[1]))
    counts["diagnostics"] = write_one(regime.regime_diagnostics(periods), _target(out_root, names[2]), "refuse")
    return counts


def research_dataset(prices: DataFrame, out_root: str, start: str = "2014-01-01") -> dict[str, int]:
    """Cut history at ``start``, then rerun both audits and the moving average on the cut.

    The cut is written first and every later table reads it back, so returns,
    clusters and warm-ups restart at the cut.
    """
    spark = prices.sparkSession
    check_targets_absent(spark, [_target(out_root, n) for n in RESEARCH_TABLES])
    counts = {}
    cut = clip_dates(prices.select(*PRICE_COLUMNS), start=start)
    counts["prices_v2"] = write_one(cut, _target(out_root, "prices_v2"), "refuse")
    panel = spark.read.parquet(_target(out_root, "prices_v2"))
    counts |= data_quality_audit(panel, out_root)
    outputs = {
        "adjustment_audit_report": adjustments.adjustment_audit(panel),
        "ticker_quality_summary": adjustments.ticker_quality(panel),
        "sma200": indicators.sma200(panel),
    }
    for name, df in outputs.items():
        counts[name] = write_one(df, _target(out_root, name), "refuse")
    return counts


def build_price_table(feed: DataFrame, target: str, start=DEFAULT_START, end=DEFAULT_END) -> int:
    """Build the clean price table from the landed feed and write it, replacing any previous one."""
    return write_one(build_price_panel(feed, start, end), target, "replace")


NIGHTLY_TABLES = RESEARCH_TABLES + [
    "liquidity", "ranking", "top3", "stability",
    "market_index", "market_breadth", "regime",
    "valid_days", "periods", "diagnostics",
]


def nightly_refresh(
    prices: DataFrame, feed: DataFrame, out_root: str, start=DEFAULT_START, end=DEFAULT_END
) -> dict[str, int]:
    """Merge the feed into the panel, then rebuild every research table from the merged panel.

    The merged panel becomes the next snapshot of the price table ``prices`` and is read back by
    every later step; earlier snapshots stay, so ``prices`` may itself come from that table. If
    any other output exists, the job refuses to start.
    """
    spark = prices.sparkSession
    check_targets_absent(spark, [_target(out_root, n) for n in NIGHTLY_TABLES])
    table = _target(out_root, "prices")
    merged = merge_feed_into_prices(prices, build_price_panel(feed, start, end))
    version = (latest_version(spark, table) or 0) + 1
    counts = {"prices": write_one(merged, version_path(table, version), "replace")}
    panel = read_latest(spark, table)
    counts |= research_dataset(panel, out_root)
    counts |= momentum_strategy(panel, out_root)
    counts |= ranking_review(spark.read.parquet(_target(out_root, "ranking")), out_root)
    counts |= market_regime(panel, out_root)
    return counts | regime_diagnostics(spark.read.parquet(_target(out_root, "regime")), out_root)
