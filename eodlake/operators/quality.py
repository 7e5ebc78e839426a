"""The long-form data-quality report of the research price panel.

Each check emits rows of one 11-column report tagged ``section / check``. The
column checks (missing values, non-positive prices, OHLC ranges) share a single
aggregate over the panel, reshaped into rows with ``inline``; dataset-level checks
are global aggregates, so their rows exist even for an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodlake.functions.expressions import nan_to_null, rnd
from eodlake.operators.adjustments import _check_positive, suspicious_moves
from eodlake.sources.tables import require_columns

REPORT_TYPES: dict[str, T.DataType] = {
    "section": T.StringType(),
    "check": T.StringType(),
    "ticker": T.StringType(),
    "column": T.StringType(),
    "issue_count": T.LongType(),
    "trading_day_count": T.LongType(),
    "first_date": T.DateType(),
    "last_date": T.DateType(),
    "min_value": T.DoubleType(),
    "max_value": T.DoubleType(),
    "notes": T.StringType(),
}
REPORT_COLUMNS = list(REPORT_TYPES)
AUDITED_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume", "traded_value"]
PRICE_FIELDS = ["open", "high", "low", "close"]


def report_rows(df: DataFrame) -> DataFrame:
    """Project to the report layout, filling columns a row type does not use with typed NULLs."""
    return df.select(
        *[
            (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
            for c, t in REPORT_TYPES.items()
        ]
    )


def _audited(prices: DataFrame) -> DataFrame:
    """All rows with upper-case tickers and NaN read as NULL; nothing is dropped."""
    cols = []
    for field in prices.schema.fields:
        if field.name == "ticker":
            cols.append(F.upper("ticker").alias("ticker"))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return prices.select(*cols)


def key_counts(prices: DataFrame) -> DataFrame:
    """Rows per (date, upper-case ticker) key, NULL keys included.

    The dataset summary, the ticker coverage and the duplicate check are all derived
    from this one partially aggregated table, so the report shuffles the panel's
    keys once and Spark reuses that exchange for the three of them.
    """
    return _audited(prices.select("date", "ticker")).groupBy("date", "ticker").agg(F.count(F.lit(1)).alias("n"))


def dataset_summary(prices: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Rows, distinct sessions and tickers, and the span of dates; from ``keys`` where these are counted anyway."""
    rows = _audited(prices.select("date", "ticker")) if keys is None else keys
    agg = rows.agg(
        (F.count(F.lit(1)) if keys is None else F.coalesce(F.sum("n"), F.lit(0))).alias("issue_count"),
        F.countDistinct("date").alias("trading_day_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("ticker").alias("_tickers"),
    )
    return report_rows(
        agg.withColumn("section", F.lit("summary"))
        .withColumn("check", F.lit("dataset_rows"))
        .withColumn("notes", F.concat(F.lit("unique_tickers="), F.col("_tickers").cast("string")))
    )


def ticker_coverage(prices: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    keys = key_counts(prices) if keys is None else keys
    agg = keys.filter(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count_if(F.col("date").isNotNull()).alias("trading_day_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return report_rows(
        agg.withColumn("section", F.lit("coverage"))
        .withColumn("check", F.lit("trading_day_count"))
        .withColumn("issue_count", F.lit(0))
    )


def _column_check_aggregates(rows: DataFrame) -> DataFrame:
    """One pass computing every per-column and range statistic of the panel."""
    aggs: list[Column] = []
    for c in AUDITED_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"missing_{c}"))
    for c in PRICE_FIELDS:
        bad = F.col(c) <= 0
        aggs += [
            F.count_if(bad).alias(f"np_{c}"),
            F.min(F.when(bad, F.col("date"))).alias(f"np_first_{c}"),
            F.max(F.when(bad, F.col("date"))).alias(f"np_last_{c}"),
            F.min(c).alias(f"min_{c}"),
            F.max(c).alias(f"max_{c}"),
        ]
    for name, cond in _range_conditions().items():
        aggs += [
            F.count_if(cond).alias(f"rc_{name}"),
            F.min(F.when(cond, F.col("date"))).alias(f"rc_first_{name}"),
            F.max(F.when(cond, F.col("date"))).alias(f"rc_last_{name}"),
        ]
    return rows.agg(*aggs)


def _range_conditions() -> dict[str, Column]:
    def strict(a: Column) -> Column:
        return F.coalesce(a, F.lit(False))

    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    return {
        "high_less_than_low": strict(h < lo),
        "open_outside_high_low": strict(o < lo) | strict(o > h),
        "close_outside_high_low": strict(c < lo) | strict(c > h),
    }


def _stacked_checks(stats: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    null_date = F.lit(None).cast("date")
    null_double = F.lit(None).cast("double")
    entries = []
    if "missing" in kinds:
        for c in AUDITED_COLUMNS:
            entries.append(
                F.struct(
                    F.lit("missing_values").alias("section"), F.lit("missing_values").alias("check"),
                    F.lit(c).alias("column"), F.col(f"missing_{c}").cast("long").alias("issue_count"),
                    null_date.alias("first_date"), null_date.alias("last_date"),
                    null_double.alias("min_value"), null_double.alias("max_value"),
                )
            )
    if "nonpositive" in kinds:
        for c in PRICE_FIELDS:
            entries.append(
                F.struct(
                    F.lit("price_integrity").alias("section"), F.lit("price_less_or_equal_zero").alias("check"),
                    F.lit(c).alias("column"), F.col(f"np_{c}").cast("long").alias("issue_count"),
                    F.col(f"np_first_{c}").alias("first_date"), F.col(f"np_last_{c}").alias("last_date"),
                    rnd(f"min_{c}", 6).alias("min_value"), rnd(f"max_{c}", 6).alias("max_value"),
                )
            )
    if "range" in kinds:
        for name in _range_conditions():
            entries.append(
                F.struct(
                    F.lit("price_integrity").alias("section"), F.lit(name).alias("check"),
                    F.lit(None).cast("string").alias("column"), F.col(f"rc_{name}").cast("long").alias("issue_count"),
                    F.col(f"rc_first_{name}").alias("first_date"), F.col(f"rc_last_{name}").alias("last_date"),
                    null_double.alias("min_value"), null_double.alias("max_value"),
                )
            )
    return report_rows(stats.select(F.inline(F.array(*entries))))


def _check_rows(prices: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    rows = _audited(prices.select(*AUDITED_COLUMNS))
    return _stacked_checks(_column_check_aggregates(rows), kinds)


def missing_values(prices: DataFrame) -> DataFrame:
    return _check_rows(prices, ("missing",))


def nonpositive_prices(prices: DataFrame) -> DataFrame:
    return _check_rows(prices, ("nonpositive",))


def ohlc_range_checks(prices: DataFrame) -> DataFrame:
    return _check_rows(prices, ("range",))


def duplicate_keys(prices: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Rows whose (date, upper-case ticker) key occurs more than once; NULL keys equal each other."""
    keys = key_counts(prices) if keys is None else keys
    repeated = keys.filter(F.col("n") > 1)
    agg = repeated.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("issue_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return report_rows(
        agg.withColumn("section", F.lit("duplicates")).withColumn("check", F.lit("duplicate_date_ticker"))
    )


def threshold_note(threshold: float) -> str:
    return f"threshold=+/-{threshold * 100:.2f}%"


def move_summary(moves: DataFrame, threshold: float = 0.15) -> DataFrame:
    """The overall suspicious-move row (always present) and one row per affected ticker."""
    stats = [
        F.count(F.lit(1)).alias("issue_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min("daily_return").alias("min_value"),
        F.max("daily_return").alias("max_value"),
    ]
    note = F.lit(threshold_note(threshold))
    overall = moves.agg(*stats).select(
        F.lit("returns").alias("section"), F.lit("suspicious_daily_return").alias("check"), "*", note.alias("notes")
    )
    per_ticker = moves.groupBy("ticker").agg(*stats).select(
        F.lit("returns").alias("section"), F.lit("suspicious_daily_return_by_ticker").alias("check"),
        "*", note.alias("notes"),
    )
    return report_rows(overall).unionByName(report_rows(per_ticker))


def quality_report(
    prices: DataFrame, threshold: float = 0.15, moves: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The stacked report (summary, coverage, column checks, duplicates, moves) and the moves.

    Fails naming every missing price column and rejects a non-positive threshold
    before any Spark job starts. ``moves`` that are already stored save computing returns again.
    """
    require_columns(prices, AUDITED_COLUMNS, "price panel")
    _check_positive(threshold=threshold)
    moves = suspicious_moves(prices, threshold) if moves is None else moves
    keys = key_counts(prices)
    report = (
        dataset_summary(prices, keys)
        .unionByName(ticker_coverage(prices, keys))
        .unionByName(_check_rows(prices, ("missing", "nonpositive", "range")))
        .unionByName(duplicate_keys(prices, keys))
        .unionByName(move_summary(moves, threshold))
    )
    return report, moves
