"""Shared pieces of the DuckDB check SQL used to test the operators.

The tables are registered as views under their own names (``eod_prices``,
``bar_feed`` ...). Spark orders NULLs first in ascending order, so the SQL says
``NULLS FIRST`` wherever a NULL volume could break a tie.
"""

from __future__ import annotations


def rnd(expr: str, digits: int) -> str:
    """Half-even rounding at ``digits`` decimals of a double."""
    scale = f"1e{digits}"
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def div(a: str, b: str) -> str:
    """``a / b`` with x/0 = +/-inf by the sign of x and 0/0 = NULL."""
    return (
        f"(CASE WHEN ({b}) = 0 THEN CASE WHEN ({a}) > 0 THEN 'inf'::DOUBLE "
        f"WHEN ({a}) < 0 THEN '-inf'::DOUBLE END ELSE ({a}) / ({b}) END)"
    )


def nn(c: str) -> str:
    """NaN read as NULL."""
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


SESSION_ORDER = "ORDER BY date, close NULLS FIRST, volume NULLS FIRST"

# eod_prices with upper-case tickers, NaN as NULL, rows missing date, ticker or close dropped.
PANEL_CTE = f"""panel AS (
  SELECT date, upper(ticker) AS ticker, {nn('open')} AS open, {nn('high')} AS high, {nn('low')} AS low,
         {nn('close')} AS close, volume, {nn('adjusted_close')} AS adjusted_close, {nn('traded_value')} AS traded_value
  FROM eod_prices
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
)"""

# Session returns over the panel, unrounded.
RETURNS_CTE = f"""{PANEL_CTE},
returns AS (
  SELECT ticker, date, close, low, high, volume,
         CAST(row_number() OVER w - 1 AS BIGINT) AS trading_index,
         lag(close, 1) OVER w AS prev_close,
         {div('close', 'lag(close, 1) OVER w')} - 1 AS daily_return,
         {div('lead(close, 1) OVER w', 'close')} - 1 AS next_1d_return,
         {div('lead(close, 3) OVER w', 'close')} - 1 AS next_3d_return
  FROM panel
  WINDOW w AS (PARTITION BY ticker {SESSION_ORDER})
)"""

# The momentum panel: complete date, ticker, close, volume; volume rounded half-even.
MOMENTUM_CTE = f"""mpanel AS (
  SELECT date, upper(ticker) AS ticker, close, CAST(round_even(volume, 0) AS BIGINT) AS volume
  FROM eod_prices
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL
),
mbase AS (
  SELECT date, ticker, volume, {rnd('close', 4)} AS close, {rnd('close * volume', 2)} AS traded_value
  FROM mpanel
),
factors AS (
  SELECT date, ticker, close, volume, traded_value,
         CASE WHEN row_number() OVER w >= 20 THEN
           sum(CAST(round_even(traded_value * 100, 0) AS BIGINT)) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) / 20.0 / 100.0
         END AS avg_value_raw,
         CASE WHEN row_number() OVER w >= 20 THEN
           round_even(sum(CAST(round_even(traded_value * 100, 0) AS BIGINT)) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) / 20.0, 0) / 100.0
         END AS avg_traded_value_20d,
         {div('close', 'lag(close, 63) OVER w')} - 1 AS rs_63d,
         {div('close', 'lag(close, 126) OVER w')} - 1 AS rs_126d,
         CASE WHEN row_number() OVER w >= 20 THEN
           CAST(sum(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS DOUBLE) / 20.0
         END AS avg_volume_20d,
         CASE WHEN row_number() OVER w >= 252 THEN max(close) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) END
           AS high_close_252d
  FROM mbase
  WINDOW w AS (PARTITION BY ticker {SESSION_ORDER})
),
liq AS (
  SELECT *, coalesce(avg_value_raw >= 20000000.0, false) AS liquid,
         CASE WHEN avg_volume_20d <> 0 THEN volume / avg_volume_20d END AS volume_expansion,
         CASE WHEN high_close_252d IS NOT NULL THEN {div('close', 'high_close_252d')} - 1 END AS distance_52w_high
  FROM factors
)"""


def pct(c: str) -> str:
    """Average ascending rank of ``c`` per date over the date's row count."""
    return (
        f"((rank() OVER (PARTITION BY date ORDER BY {c}) + count(*) OVER (PARTITION BY date ORDER BY {c} "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 / count(*) OVER (PARTITION BY date))"
    )


RANKING_CTE = f"""{MOMENTUM_CTE},
eligible AS (
  SELECT * FROM liq
  WHERE liquid AND rs_63d IS NOT NULL AND rs_126d IS NOT NULL AND volume_expansion IS NOT NULL
    AND distance_52w_high IS NOT NULL
),
scored AS (
  SELECT *, 4e-1 * {pct('rs_126d')} + 3e-1 * {pct('rs_63d')} + 2e-1 * {pct('volume_expansion')}
            + 1e-1 * {pct('distance_52w_high')} AS score
  FROM eligible
),
ranking AS (
  SELECT date, ticker, close, avg_traded_value_20d, liquid,
         {rnd('rs_63d', 6)} AS rs_63d, {rnd('rs_126d', 6)} AS rs_126d,
         {rnd('volume_expansion', 6)} AS volume_expansion, {rnd('distance_52w_high', 6)} AS distance_52w_high,
         {rnd('score', 6)} AS score,
         CAST(row_number() OVER (PARTITION BY date ORDER BY score DESC, ticker, close, volume) AS BIGINT) AS rank
  FROM scored
)"""

SMA_CTE = f"""{PANEL_CTE},
sma_raw AS (
  SELECT date, ticker, close, row_number() OVER w AS session,
         round_even(sum(CAST(round_even(close * 1e4, 0) AS BIGINT)) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) / 200.0, 0) / 1e4 AS sma
  FROM panel
  WINDOW w AS (PARTITION BY ticker {SESSION_ORDER})
),
sma AS (
  SELECT date, ticker, {rnd('close', 4)} AS close, sma AS sma200,
         CAST(CASE WHEN {rnd('close', 4)} > sma THEN 1 ELSE 0 END AS INTEGER) AS above_sma200
  FROM sma_raw WHERE session >= 200
)"""

# Daily equal-weight return (unrounded), the index and its trend.
INDEX_CTE = f"""{PANEL_CTE},
r AS (
  SELECT date, {div('close', 'lag(close, 1) OVER (PARTITION BY ticker ' + SESSION_ORDER + ')')} - 1 AS r FROM panel
),
daily AS (
  SELECT date, coalesce(avg(CASE WHEN r IS NOT NULL AND isfinite(r) THEN r END), 0.0) AS equal_weight_return
  FROM r GROUP BY date
),
lvl AS (
  SELECT date, equal_weight_return,
         100.0 * product(1.0 + equal_weight_return) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS index_close
  FROM daily
),
trend AS (
  SELECT *,
         CASE WHEN count(*) OVER t >= 200 THEN
           CASE WHEN min(index_close) OVER t = max(index_close) OVER t THEN min(index_close) OVER t
                ELSE avg(index_close) OVER t END
         END AS sma
  FROM lvl
  WINDOW t AS (ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
),
idx AS (
  SELECT date, equal_weight_return AS ewr_raw, {rnd('equal_weight_return', 6)} AS equal_weight_return,
         {rnd('index_close', 4)} AS index_close, {rnd('sma', 4)} AS index_sma200,
         sma IS NOT NULL AS regime_valid,
         (sma IS NOT NULL AND coalesce(index_close > sma, false)) AS above_index_sma200
  FROM trend
)"""

BREADTH_CTE = f"""breadth AS (
  SELECT date, CAST(count(DISTINCT ticker) AS BIGINT) AS tickers_with_sma200,
         CAST(count_if(above_sma200 <> 0) AS BIGINT) AS tickers_above_sma200,
         {rnd('count_if(above_sma200 <> 0) / count(DISTINCT ticker)', 6)} AS breadth
  FROM sma WHERE date IS NOT NULL AND ticker IS NOT NULL AND above_sma200 IS NOT NULL
  GROUP BY date
)"""

REGIME_CTE = f"""{SMA_CTE},
{BREADTH_CTE},
{INDEX_CTE.replace(PANEL_CTE + ',', '', 1)},
regime AS (
  SELECT i.date, i.ewr_raw, i.index_close, i.index_sma200, i.above_index_sma200,
         coalesce(b.breadth, 0.0) AS breadth, i.regime_valid,
         CASE WHEN NOT i.regime_valid THEN 'REGIME_UNAVAILABLE'
              WHEN i.above_index_sma200 AND coalesce(b.breadth, 0.0) > 0.55 THEN 'Risk-On'
              ELSE 'Risk-Off' END AS regime
  FROM idx i LEFT JOIN breadth b USING (date)
),
valid AS (
  SELECT date, index_close, index_sma200, above_index_sma200, breadth, regime_valid, regime FROM regime
  WHERE date IS NOT NULL AND regime IS NOT NULL AND breadth IS NOT NULL AND regime_valid
    AND regime IN ('Risk-On', 'Risk-Off')
),
starts AS (
  SELECT *, CASE WHEN lag(regime) OVER (ORDER BY date) IS DISTINCT FROM regime THEN 1 ELSE 0 END AS s FROM valid
),
runs AS (
  SELECT *, sum(s) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM starts
),
periods AS (
  SELECT any_value(regime) AS regime, min(date) AS start_date, max(date) AS end_date,
         CAST(count(*) AS BIGINT) AS duration_days,
         {rnd('arg_min(breadth, date)', 6)} AS start_breadth, {rnd('arg_max(breadth, date)', 6)} AS end_breadth,
         arg_min(above_index_sma200, date) AS start_above_index_sma200,
         arg_max(above_index_sma200, date) AS end_above_index_sma200
  FROM runs GROUP BY period
),
yearly AS (
  SELECT CAST(year(start_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS transition_count
  FROM (SELECT *, row_number() OVER (ORDER BY start_date, end_date) AS n FROM periods) WHERE n > 1
  GROUP BY 1
)"""

# The feed parsed and reduced to one current bar per (ticker, date).
FEED_PARSED_CTE = """parsed AS (
  SELECT run_id, CAST(received_at AS TIMESTAMP) AS received_at, batch_file, symbol,
         upper(trim(symbol)) AS ticker,
         CASE WHEN regexp_full_match(trim(bar_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(bar_date), '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN regexp_full_match(trim(open), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(open) AS DOUBLE) END AS open,
         CASE WHEN regexp_full_match(trim(high), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(high) AS DOUBLE) END AS high,
         CASE WHEN regexp_full_match(trim(low), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(low) AS DOUBLE) END AS low,
         CASE WHEN regexp_full_match(trim(close), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(close) AS DOUBLE) END AS close,
         CASE WHEN regexp_full_match(trim(adj_close), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(adj_close) AS DOUBLE) END AS adj_close,
         CASE WHEN regexp_full_match(trim(volume), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(volume) AS DOUBLE) END AS volume
  FROM bar_feed
)"""

VALID_BARS_CTE = f"""{FEED_PARSED_CTE},
feed_valid AS (
  SELECT * FROM parsed
  WHERE ticker IS NOT NULL AND ticker <> '' AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
    AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND date >= DATE '2010-01-01' AND date < DATE '2026-07-01'
)"""


def bars_cte(source: str = "feed_valid") -> str:
    """One current bar per key from ``source``, rounded into the price-table layout."""
    return f"""ranked_bars AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
             ORDER BY received_at DESC, close DESC, volume DESC, open DESC, high DESC, low DESC, adj_close DESC NULLS LAST) AS pick
  FROM {source}
),
bars AS (
  SELECT date, ticker, {rnd('open', 4)} AS open, {rnd('high', 4)} AS high, {rnd('low', 4)} AS low,
         {rnd('close', 4)} AS close, CAST(round_even(volume, 0) AS BIGINT) AS volume,
         {rnd('adj_close', 4)} AS adjusted_close,
         {rnd(rnd('close', 4) + ' * CAST(round_even(volume, 0) AS BIGINT)', 2)} AS traded_value
  FROM ranked_bars WHERE pick = 1
)"""
