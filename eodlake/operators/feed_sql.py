"""DuckDB check SQL for the feed: parsing, the current-bar build, quarantine and monitoring."""

from eodlake.operators.sql_fragments import FEED_PARSED_CTE, VALID_BARS_CTE, bars_cte, nn, rnd
from eodlake.sources.tables import PRICE_COLUMNS

BUILD_PRICE_PANEL_SQL = f"""WITH {VALID_BARS_CTE},
{bars_cte()}
SELECT * FROM bars"""

PANEL_AS_OF_SQL = f"""WITH {VALID_BARS_CTE},
cut AS (SELECT * FROM feed_valid WHERE received_at <= TIMESTAMP '2024-01-01 00:00:00'),
{bars_cte('cut')}
SELECT * FROM bars"""

CLEAN_PRICES_SQL = f"""WITH {FEED_PARSED_CTE},
p2 AS (SELECT parsed.* REPLACE (upper(symbol) AS ticker) FROM parsed)
SELECT date, ticker, {rnd('open', 4)} AS open, {rnd('high', 4)} AS high, {rnd('low', 4)} AS low,
       {rnd('close', 4)} AS close, CAST(round_even(volume, 0) AS BIGINT) AS volume, {rnd('adj_close', 4)} AS adjusted_close,
       {rnd(rnd('close', 4) + ' * CAST(round_even(volume, 0) AS BIGINT)', 2)} AS traded_value
FROM p2
WHERE date IS NOT NULL AND ticker IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL"""

NORMALIZE_FEED_SQL = """SELECT run_id, batch_file, upper(trim(symbol)) AS ticker, bar_date AS date, open, high, low, close,
       volume, adj_close AS adjusted_close FROM bar_feed"""

_REASONS = """concat_ws('|',
    CASE WHEN trim(symbol) = '' OR symbol IS NULL THEN 'blank_symbol' END,
    CASE WHEN date IS NULL THEN 'bad_date' END,
    CASE WHEN open IS NULL THEN 'missing_open' END,
    CASE WHEN high IS NULL THEN 'missing_high' END,
    CASE WHEN low IS NULL THEN 'missing_low' END,
    CASE WHEN close IS NULL THEN 'missing_close' END,
    CASE WHEN volume IS NULL THEN 'missing_volume' END)"""

QUARANTINE_FEED_ROWS_SQL = f"""WITH {FEED_PARSED_CTE.replace('FROM bar_feed', 'FROM (SELECT *, row_number() OVER () AS _row FROM bar_feed)').replace('SELECT run_id,', 'SELECT _row, run_id,', 1)},
tagged AS (SELECT _row, {_REASONS} AS reasons FROM parsed),
raw AS (SELECT *, row_number() OVER () AS _row FROM bar_feed)
SELECT raw.run_id, CAST(raw.received_at AS TIMESTAMP) AS received_at, raw.batch_file, raw.symbol, raw.bar_date,
       raw.open, raw.high, raw.low, raw.close, raw.adj_close, raw.volume, tagged.reasons
FROM raw JOIN tagged USING (_row) WHERE tagged.reasons <> ''"""

COMBINE_FEEDS_SQL = f"""WITH {FEED_PARSED_CTE}
SELECT batch_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT CASE WHEN ticker <> '' THEN ticker END) AS BIGINT) AS tickers,
       CAST(count_if({_REASONS} = '') AS BIGINT) AS usable_bars,
       min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM parsed GROUP BY batch_file"""

FEED_REVISIONS_SQL = f"""WITH {VALID_BARS_CTE},
r AS (
  SELECT ticker, date, received_at, {rnd('open', 4)} AS open, {rnd('high', 4)} AS high, {rnd('low', 4)} AS low,
         {rnd('close', 4)} AS close, CAST(round_even(volume, 0) AS BIGINT) AS volume
  FROM feed_valid WHERE NOT starts_with(batch_file, 'intraday_poll')
),
g AS (
  SELECT ticker, date, CAST(count(*) AS BIGINT) AS deliveries,
         CAST(count(DISTINCT (open, high, low, close, volume)) AS BIGINT) AS distinct_versions,
         min(received_at) AS first_received_at, max(received_at) AS last_received_at,
         arg_min(close, (received_at, close)) AS first_close, arg_max(close, (received_at, close)) AS last_close
  FROM r GROUP BY ticker, date
)
SELECT ticker, date, deliveries, distinct_versions, first_received_at, last_received_at, first_close, last_close,
       CASE WHEN first_close <> 0 THEN {rnd('last_close / first_close - 1', 6)} END AS close_change
FROM g WHERE distinct_versions > 1"""

LATE_DELIVERIES_SQL = f"""WITH {FEED_PARSED_CTE},
f AS (
  SELECT ticker, date, min(received_at) AS first_received_at FROM parsed
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND ticker <> '' AND batch_file <> 'backfill_20130101_all.csv'
    AND NOT starts_with(batch_file, 'intraday_poll')
  GROUP BY ticker, date
)
SELECT ticker, date, first_received_at, CAST(date_diff('day', date, CAST(first_received_at AS DATE)) AS INTEGER) AS lag_days
FROM f WHERE date_diff('day', date, CAST(first_received_at AS DATE)) >= 5"""


def _near(a: str, b: str) -> str:
    return (f"(({a} IS NULL AND {b} IS NULL) OR ({a} IS NOT NULL AND {b} IS NOT NULL AND "
            f"({a} = {b} OR abs({a} - {b}) <= 1e-9 * greatest(abs({a}), abs({b})))))")


FEED_PANEL_RECONCILIATION_SQL = f"""WITH {VALID_BARS_CTE},
{bars_cte()},
p AS (
  SELECT upper(trim(ticker)) AS ticker, date, count(*) AS n, any_value({nn('open')}) AS open, any_value({nn('high')}) AS high,
         any_value({nn('low')}) AS low, any_value({nn('close')}) AS close, any_value(volume) AS volume
  FROM eod_prices WHERE date IS NOT NULL GROUP BY 1, 2
),
j AS (
  SELECT coalesce(p.ticker, b.ticker) AS ticker, coalesce(p.date, b.date) AS date, p.n,
         p.open AS po, p.high AS ph, p.low AS pl, p.close AS pc, p.volume AS pv,
         b.open AS fo, b.high AS fh, b.low AS fl, b.close AS fc, b.volume AS fv, b.ticker IS NOT NULL AS in_feed
  FROM p FULL OUTER JOIN bars b ON p.ticker = b.ticker AND p.date = b.date
),
s AS (
  SELECT *, CASE WHEN n > 1 THEN 'duplicate_in_panel'
                 WHEN n IS NOT NULL AND NOT in_feed THEN 'panel_only'
                 WHEN n IS NULL AND in_feed THEN 'feed_only'
                 WHEN NOT ({_near('po', 'fo')} AND {_near('ph', 'fh')} AND {_near('pl', 'fl')} AND {_near('pc', 'fc')}
                           AND pv IS NOT DISTINCT FROM fv) THEN 'mismatch' END AS status
  FROM j
)
SELECT ticker, date, status, CASE WHEN n = 1 THEN pc END AS panel_close, fc AS feed_close FROM s WHERE status IS NOT NULL"""

MERGE_FEED_INTO_PRICES_SQL = f"""WITH {VALID_BARS_CTE},
{bars_cte()}
SELECT e.date, e.ticker, e.open, e.high, e.low, e.close, e.volume, e.adjusted_close, e.traded_value
FROM eod_prices e
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = upper(trim(e.ticker)) AND b.date = e.date)
UNION ALL
SELECT date, ticker, open, high, low, close, volume, adjusted_close, traded_value FROM bars"""

MISSING_FEED_TICKERS_SQL = f"""WITH {VALID_BARS_CTE},
{bars_cte()},
u AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM universe_members WHERE ticker IS NOT NULL),
m AS (SELECT ticker FROM u WHERE ticker NOT IN (SELECT DISTINCT ticker FROM bars)),
f AS (
  SELECT upper(trim(ticker)) AS ticker, CAST(count(*) AS BIGINT) AS failure_count, max(CAST(failed_at AS TIMESTAMP)) AS last_failed_at,
         arg_max(outcome, (failed_at, message)) AS last_outcome, arg_max(message, (failed_at, message)) AS last_message
  FROM fetch_failures GROUP BY 1
)
SELECT m.ticker, coalesce(f.failure_count, 0) AS failure_count, f.last_failed_at, f.last_outcome, f.last_message
FROM m LEFT JOIN f USING (ticker)"""

FETCH_FAILURE_SUMMARY_SQL = """WITH d AS (
  SELECT DISTINCT run_id, upper(trim(ticker)) AS ticker, failed_at, lower(trim(outcome)) AS outcome, message FROM fetch_failures
),
n AS (SELECT upper(trim(ticker)) AS ticker, run_id, CAST(failed_at AS TIMESTAMP) AS failed_at,
             lower(trim(outcome)) AS outcome, message FROM d)
SELECT ticker, CAST(count(*) AS BIGINT) AS failures, CAST(count_if(outcome = 'empty') AS BIGINT) AS empty_count,
       CAST(count_if(outcome = 'error') AS BIGINT) AS error_count, CAST(count(DISTINCT run_id) AS BIGINT) AS runs,
       min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at,
       arg_max(message, (failed_at, message)) AS last_message
FROM n GROUP BY ticker"""

BAR_VERSIONS_SQL = f"""WITH {VALID_BARS_CTE},
{bars_cte().replace("PARTITION BY ticker, date", "PARTITION BY ticker, date, received_at").replace("SELECT date, ticker,", "SELECT received_at, date, ticker,")},
changes AS (
  SELECT *, lag(row(open, high, low, close, volume, adjusted_close)) OVER (PARTITION BY ticker, date ORDER BY received_at)
              IS DISTINCT FROM row(open, high, low, close, volume, adjusted_close) AS changed
  FROM bars
)
SELECT ticker, date, row_number() OVER w AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       open, high, low, close, volume, adjusted_close, traded_value
FROM changes WHERE changed WINDOW w AS (PARTITION BY ticker, date ORDER BY received_at)"""

RELOAD_PRICE_WINDOW_SQL = f"""WITH {VALID_BARS_CTE},
{bars_cte()}
SELECT {", ".join(PRICE_COLUMNS)} FROM eod_prices WHERE date IS NULL OR date < DATE '2026-01-01' OR date >= DATE '2026-04-01'
UNION ALL SELECT {", ".join(PRICE_COLUMNS)} FROM bars WHERE date >= DATE '2026-01-01' AND date < DATE '2026-04-01'"""

STATEMENTS = {
    "bar_versions": BAR_VERSIONS_SQL,
    "reload_price_window": RELOAD_PRICE_WINDOW_SQL,
    "build_price_panel": BUILD_PRICE_PANEL_SQL,
    "incremental_feed_ingest": BUILD_PRICE_PANEL_SQL,
    "stream_feed_to_prices": BUILD_PRICE_PANEL_SQL,
    "panel_as_of": PANEL_AS_OF_SQL,
    "clean_prices": CLEAN_PRICES_SQL,
    "normalize_feed": NORMALIZE_FEED_SQL,
    "quarantine_feed_rows": QUARANTINE_FEED_ROWS_SQL,
    "combine_feeds": COMBINE_FEEDS_SQL,
    "feed_revisions": FEED_REVISIONS_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
    "feed_panel_reconciliation": FEED_PANEL_RECONCILIATION_SQL,
    "merge_feed_into_prices": MERGE_FEED_INTO_PRICES_SQL,
    "missing_feed_tickers": MISSING_FEED_TICKERS_SQL,
    "fetch_failure_summary": FETCH_FAILURE_SUMMARY_SQL,
}
