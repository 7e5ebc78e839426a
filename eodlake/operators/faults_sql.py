"""DuckDB check SQL for splits, unusual moves and the study of cut dates."""

from eodlake.operators.adjustments_sql import ADJUSTMENT_AUDIT_SQL, SESSION_RETURNS_SQL
from eodlake.operators.sql_fragments import RANKING_CTE

SPLIT_ADJUSTED_PRICES_SQL = f"""WITH s AS ({SESSION_RETURNS_SQL}),
m AS (
  SELECT *, list_sort(list(close) OVER (PARTITION BY ticker ORDER BY trading_index ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)) AS post,
         list_sort(list(close) OVER (PARTITION BY ticker ORDER BY trading_index ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS pre
  FROM s
),
q AS (
  SELECT *, CASE WHEN len(pre) = 5 AND len(post) = 5 AND least(close, prev_close, pre[3], post[3]) > 0 THEN
    list_filter([1/10, 1/5, 1/4, 1/3, 1/2, 2/3, 3/2, 2.0, 3.0, 4.0, 5.0, 10.0]::DOUBLE[],
                lambda r: abs(close / prev_close - r) <= 0.1 * r AND abs(post[3] / pre[3] - r) <= 0.1 * r)[1] END AS split_ratio
  FROM m
),
f AS (
  SELECT *, coalesce(product(coalesce(split_ratio, 1.0)) OVER (
           PARTITION BY ticker ORDER BY trading_index DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) AS factor
  FROM q
)
SELECT ticker, trading_index, date, close, split_ratio, factor, close * factor AS split_adjusted_close FROM f"""

UNUSUAL_MOVES_SQL = f"""WITH s AS ({SESSION_RETURNS_SQL}),
p AS (
  SELECT *, list_filter(list(daily_return) OVER (PARTITION BY ticker ORDER BY trading_index ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING),
                        lambda r: r IS NOT NULL AND isfinite(r)) AS past
  FROM s
),
m AS (SELECT *, list_median(past) AS median_return FROM p WHERE trading_index >= 252 AND len(past) > 0),
d AS (SELECT *, list_median(list_transform(past, lambda r: abs(r - median_return))) AS deviation FROM m)
SELECT ticker, trading_index, date, daily_return, median_return, deviation
FROM d WHERE abs(daily_return - median_return) > 8 * deviation"""

RANKING_FAULT_TRACE_SQL = f"""WITH a AS ({ADJUSTMENT_AUDIT_SQL}),
{RANKING_CTE.replace("FROM mbase", ", lag(date, 251) OVER w AS window_start FROM mbase").replace(
    "SELECT date, ticker, close, avg_traded_value_20d, liquid,", "SELECT date, ticker, close, window_start, liquid,")}
SELECT r.date, r.rank, r.ticker, count(a.date) AS moves,
       count(a.date) FILTER (contains(a.suspected_reason, 'likely_adjustment_issue')) AS likely_adjustment_moves,
       max(a.date) AS last_move_date
FROM ranking r LEFT JOIN a ON a.ticker = r.ticker AND a.date > r.window_start AND a.date <= r.date
GROUP BY r.date, r.rank, r.ticker, r.close, r.window_start"""

STATEMENTS = {
    "split_adjusted_prices": SPLIT_ADJUSTED_PRICES_SQL,
    "unusual_moves": UNUSUAL_MOVES_SQL,
    "ranking_fault_trace": RANKING_FAULT_TRACE_SQL,
}
