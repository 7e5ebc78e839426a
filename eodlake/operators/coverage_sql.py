"""DuckDB check SQL for coverage reporting and research-list status."""

from eodlake.operators.adjustments_sql import TICKER_QUALITY_SQL
from eodlake.operators.feed_sql import QUARANTINE_FEED_ROWS_SQL
from eodlake.operators.indicators_sql import LIQUIDITY_SQL

MONTHLY_COVERAGE_ROLLUP_SQL = """WITH r AS (
  SELECT upper(trim(ticker)) AS ticker,
         CASE WHEN contains(upper(trim(ticker)), '.') THEN split_part(upper(trim(ticker)), '.', -1) END AS market,
         CAST(date_trunc('month', date) AS DATE) AS month
  FROM eod_prices WHERE date IS NOT NULL
)
SELECT market, month, CAST(CASE grouping(market, month) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT ticker) AS BIGINT) AS tickers
FROM r GROUP BY ROLLUP (market, month)"""

APPROX_DAILY_TICKER_COUNT_SQL = """SELECT date, CAST(count(*) AS BIGINT) AS exact_rows, CAST(count(DISTINCT upper(ticker)) AS BIGINT) AS approx_tickers
FROM eod_prices WHERE date IS NOT NULL AND ticker IS NOT NULL GROUP BY date"""

UNIVERSE_QUALITY_STATUS_SQL = f"""WITH q AS ({TICKER_QUALITY_SQL}),
m AS (SELECT list_name, upper(trim(ticker)) AS ticker, min(added_on) AS added_on FROM universe_members GROUP BY 1, 2)
SELECT m.list_name, m.ticker, m.added_on, coalesce(q.quality_status, 'no_prices') AS quality_status,
       CAST(coalesce(q.row_count, 0) AS BIGINT) AS row_count,
       CAST(coalesce(q.suspicious_moves_count, 0) AS BIGINT) AS suspicious_moves_count
FROM m LEFT JOIN q ON q.ticker = m.ticker"""

LIQUIDITY_BY_MARKET_SQL = f"""WITH l AS ({LIQUIDITY_SQL}),
m AS (
  SELECT i.market_code, l.date, count(DISTINCT l.ticker) AS tickers, count(DISTINCT l.ticker) FILTER (l.liquid) AS liquid_tickers
  FROM l LEFT JOIN instruments i ON i.ticker = l.ticker GROUP BY 1, 2
),
d AS (SELECT date, sum(liquid_tickers) AS total FROM m GROUP BY 1)
SELECT market_code, date, tickers, liquid_tickers, round_even(liquid_tickers / tickers, 6) AS liquid_share,
       CASE WHEN total > 0 THEN round_even(CAST(liquid_tickers AS DOUBLE) / CAST(total AS DOUBLE), 6) END AS universe_share
FROM m JOIN d USING (date)"""

SESSION_GAPS_SQL = """WITH b AS (
  SELECT DISTINCT upper(trim(p.ticker)) AS ticker, p.date, i.market_code
  FROM eod_prices p LEFT JOIN instruments i ON i.ticker = upper(trim(p.ticker))
  WHERE p.date IS NOT NULL AND p.close IS NOT NULL AND NOT isnan(p.close)
),
s AS (SELECT market_code, date, row_number() OVER (PARTITION BY market_code ORDER BY date) AS n FROM (SELECT DISTINCT market_code, date FROM b)),
t AS (SELECT ticker, market_code, min(date) AS first_date, max(date) AS last_date FROM b GROUP BY 1, 2),
missing AS (
  SELECT t.market_code, t.ticker, s.date, s.n - row_number() OVER (PARTITION BY t.ticker ORDER BY s.date) AS run
  FROM t JOIN s ON s.market_code IS NOT DISTINCT FROM t.market_code AND s.date BETWEEN t.first_date AND t.last_date
  WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.ticker = t.ticker AND b.date = s.date)
)
SELECT market_code, ticker, min(date) AS first_missing, max(date) AS last_missing, count(*) AS missing_sessions
FROM missing GROUP BY market_code, ticker, run"""

FEED_OUTAGES_SQL = f"""WITH bad AS ({QUARANTINE_FEED_ROWS_SQL}),
good AS (SELECT * FROM bar_feed EXCEPT SELECT * EXCLUDE (reasons) FROM bad),
a AS (SELECT DISTINCT upper(trim(symbol)) AS ticker, received_at FROM good),
f AS (
  SELECT run_id, upper(trim(ticker)) AS ticker, failed_at,
         (SELECT min(received_at) FROM a WHERE a.ticker = upper(trim(x.ticker)) AND a.received_at > x.failed_at) AS ended_at
  FROM fetch_failures x
)
SELECT ticker, min(failed_at) AS started_at, max(failed_at) AS last_failed_at, ended_at, count(DISTINCT run_id) AS failed_runs
FROM f GROUP BY ticker, ended_at"""

STATEMENTS = {
    "liquidity_by_market": LIQUIDITY_BY_MARKET_SQL,
    "session_gaps": SESSION_GAPS_SQL,
    "feed_outages": FEED_OUTAGES_SQL,
    "monthly_coverage_rollup": MONTHLY_COVERAGE_ROLLUP_SQL,
    "approx_daily_ticker_count": APPROX_DAILY_TICKER_COUNT_SQL,
    "universe_quality_status": UNIVERSE_QUALITY_STATUS_SQL,
}
