"""DuckDB check SQL for the quality report rows."""

from eodlake.operators.adjustments_sql import SUSPICIOUS_MOVES_SQL
from eodlake.operators.sql_fragments import nn, rnd

_AUDITED = f"""a AS (
  SELECT date, upper(ticker) AS ticker, {nn('open')} AS open, {nn('high')} AS high, {nn('low')} AS low,
         {nn('close')} AS close, volume, {nn('traded_value')} AS traded_value
  FROM eod_prices
)"""

_DATASET_SUMMARY_BODY = """SELECT 'summary' AS section, 'dataset_rows' AS "check", CAST(NULL AS VARCHAR) AS ticker,
       CAST(NULL AS VARCHAR) AS "column", CAST(count(*) AS BIGINT) AS issue_count,
       CAST(count(DISTINCT date) AS BIGINT) AS trading_day_count, min(date) AS first_date, max(date) AS last_date,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value,
       'unique_tickers=' || CAST(count(DISTINCT ticker) AS VARCHAR) AS notes
FROM a"""

_TICKER_COVERAGE_BODY = """SELECT 'coverage' AS section, 'trading_day_count' AS "check", ticker, CAST(NULL AS VARCHAR) AS "column",
       CAST(0 AS BIGINT) AS issue_count, CAST(count(DISTINCT date) AS BIGINT) AS trading_day_count,
       min(date) AS first_date, max(date) AS last_date, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value,
       CAST(NULL AS VARCHAR) AS notes
FROM a WHERE ticker IS NOT NULL GROUP BY ticker"""

DATASET_SUMMARY_SQL = f"WITH {_AUDITED}\n{_DATASET_SUMMARY_BODY}"
TICKER_COVERAGE_SQL = f"WITH {_AUDITED}\n{_TICKER_COVERAGE_BODY}"


def _missing(c: str) -> str:
    return (f"SELECT 'missing_values' AS section, 'missing_values' AS \"check\", CAST(NULL AS VARCHAR) AS ticker, "
            f"'{c}' AS \"column\", CAST(count_if({c} IS NULL) AS BIGINT) AS issue_count, "
            f"CAST(NULL AS BIGINT) AS trading_day_count, CAST(NULL AS DATE) AS first_date, CAST(NULL AS DATE) AS last_date, "
            f"CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS VARCHAR) AS notes FROM a")


def _nonpositive(c: str) -> str:
    return (f"SELECT 'price_integrity' AS section, 'price_less_or_equal_zero' AS \"check\", CAST(NULL AS VARCHAR) AS ticker, "
            f"'{c}' AS \"column\", CAST(count_if({c} <= 0) AS BIGINT) AS issue_count, CAST(NULL AS BIGINT) AS trading_day_count, "
            f"min(CASE WHEN {c} <= 0 THEN date END) AS first_date, max(CASE WHEN {c} <= 0 THEN date END) AS last_date, "
            f"{rnd(f'min({c})', 6)} AS min_value, {rnd(f'max({c})', 6)} AS max_value, CAST(NULL AS VARCHAR) AS notes FROM a")


_RANGES = {
    "high_less_than_low": "coalesce(high < low, false)",
    "open_outside_high_low": "(coalesce(open < low, false) OR coalesce(open > high, false))",
    "close_outside_high_low": "(coalesce(close < low, false) OR coalesce(close > high, false))",
}


def _range(name: str) -> str:
    cond = _RANGES[name]
    return (f"SELECT 'price_integrity' AS section, '{name}' AS \"check\", CAST(NULL AS VARCHAR) AS ticker, "
            f"CAST(NULL AS VARCHAR) AS \"column\", CAST(count_if({cond}) AS BIGINT) AS issue_count, "
            f"CAST(NULL AS BIGINT) AS trading_day_count, min(CASE WHEN {cond} THEN date END) AS first_date, "
            f"max(CASE WHEN {cond} THEN date END) AS last_date, CAST(NULL AS DOUBLE) AS min_value, "
            f"CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS VARCHAR) AS notes FROM a")


_MISSING_UNION = "\nUNION ALL ".join(_missing(c) for c in ["date", "ticker", "open", "high", "low", "close", "volume", "traded_value"])
_NONPOSITIVE_UNION = "\nUNION ALL ".join(_nonpositive(c) for c in ["open", "high", "low", "close"])
_RANGE_UNION = "\nUNION ALL ".join(_range(n) for n in _RANGES)

MISSING_VALUES_SQL = f"WITH {_AUDITED}\n{_MISSING_UNION}"
NONPOSITIVE_PRICES_SQL = f"WITH {_AUDITED}\n{_NONPOSITIVE_UNION}"
OHLC_RANGE_CHECKS_SQL = f"WITH {_AUDITED}\n{_RANGE_UNION}"

_REPEATED_KEYS = "k AS (SELECT date, ticker, count(*) AS n FROM a GROUP BY date, ticker HAVING count(*) > 1)"

_DUPLICATE_KEYS_BODY = """SELECT 'duplicates' AS section, 'duplicate_date_ticker' AS "check", CAST(NULL AS VARCHAR) AS ticker,
       CAST(NULL AS VARCHAR) AS "column", CAST(coalesce(sum(n), 0) AS BIGINT) AS issue_count,
       CAST(NULL AS BIGINT) AS trading_day_count, min(date) AS first_date, max(date) AS last_date,
       CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS VARCHAR) AS notes
FROM k"""

_MOVE_SUMMARY_BODY = """SELECT 'returns' AS section, 'suspicious_daily_return' AS "check", CAST(NULL AS VARCHAR) AS ticker,
       CAST(NULL AS VARCHAR) AS "column", CAST(count(*) AS BIGINT) AS issue_count, CAST(NULL AS BIGINT) AS trading_day_count,
       min(date) AS first_date, max(date) AS last_date, min(daily_return) AS min_value, max(daily_return) AS max_value,
       'threshold=+/-15.00%' AS notes FROM m
UNION ALL
SELECT 'returns', 'suspicious_daily_return_by_ticker', ticker, CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT),
       CAST(NULL AS BIGINT), min(date), max(date), min(daily_return), max(daily_return), 'threshold=+/-15.00%'
FROM m GROUP BY ticker"""

DUPLICATE_KEYS_SQL = f"WITH {_AUDITED},\n{_REPEATED_KEYS}\n{_DUPLICATE_KEYS_BODY}"
MOVE_SUMMARY_SQL = f"WITH m AS ({SUSPICIOUS_MOVES_SQL})\n{_MOVE_SUMMARY_BODY}"

# The whole report: every row type stacked in report order.
DATA_QUALITY_AUDIT_SQL = f"""WITH {_AUDITED},
{_REPEATED_KEYS},
m AS ({SUSPICIOUS_MOVES_SQL})
SELECT * FROM ({_DATASET_SUMMARY_BODY})
UNION ALL SELECT * FROM ({_TICKER_COVERAGE_BODY})
UNION ALL SELECT * FROM ({_MISSING_UNION})
UNION ALL SELECT * FROM ({_NONPOSITIVE_UNION})
UNION ALL SELECT * FROM ({_RANGE_UNION})
UNION ALL SELECT * FROM ({_DUPLICATE_KEYS_BODY})
UNION ALL SELECT * FROM ({_MOVE_SUMMARY_BODY})"""

STATEMENTS = {
    "dataset_summary": DATASET_SUMMARY_SQL,
    "ticker_coverage": TICKER_COVERAGE_SQL,
    "missing_values": MISSING_VALUES_SQL,
    "nonpositive_prices": NONPOSITIVE_PRICES_SQL,
    "ohlc_range_checks": OHLC_RANGE_CHECKS_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "move_summary": MOVE_SUMMARY_SQL,
    "data_quality_audit": DATA_QUALITY_AUDIT_SQL,
}
