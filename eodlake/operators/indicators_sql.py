"""DuckDB check SQL for the moving average and the momentum factors."""

from eodlake.operators.sql_fragments import MOMENTUM_CTE, PANEL_CTE, SESSION_ORDER, SMA_CTE, div, rnd

SMA200_SQL = f"""WITH {SMA_CTE}
SELECT date, ticker, close, sma200, above_sma200 FROM sma"""

LIQUIDITY_SQL = f"""WITH {MOMENTUM_CTE}
SELECT date, ticker, close, volume, traded_value, avg_traded_value_20d, liquid FROM liq"""

RELATIVE_STRENGTH_SQL = f"""WITH {MOMENTUM_CTE}
SELECT date, ticker, close, {rnd('rs_63d', 6)} AS rs_63d, {rnd('rs_126d', 6)} AS rs_126d FROM liq"""

VOLUME_EXPANSION_SQL = f"""WITH {MOMENTUM_CTE}
SELECT date, ticker, volume, {rnd('avg_volume_20d', 6)} AS avg_volume_20d,
       {rnd('volume_expansion', 6)} AS volume_expansion FROM liq"""

DISTANCE_FROM_HIGH_SQL = f"""WITH {MOMENTUM_CTE}
SELECT date, ticker, close, high_close_252d, {rnd('distance_52w_high', 6)} AS distance_52w_high FROM liq"""

MAX_DRAWDOWN_SQL = f"""WITH {PANEL_CTE},
peaks AS (
  SELECT ticker, date, close,
         max(close) OVER (PARTITION BY ticker {SESSION_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM panel
),
dd AS (SELECT *, {div('close', 'peak')} - 1 AS d FROM peaks),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY d, date) AS pick,
                  count(*) OVER (PARTITION BY ticker) AS sessions FROM dd)
SELECT ticker, CAST(sessions AS BIGINT) AS sessions, {rnd('d', 6)} AS max_drawdown, date AS trough_date,
       {rnd('peak', 4)} AS peak_close
FROM ranked WHERE pick = 1"""

STATEMENTS = {
    "sma200": SMA200_SQL,
    "incremental_sma200": SMA200_SQL,
    "liquidity": LIQUIDITY_SQL,
    "relative_strength": RELATIVE_STRENGTH_SQL,
    "volume_expansion": VOLUME_EXPANSION_SQL,
    "distance_from_high": DISTANCE_FROM_HIGH_SQL,
    "max_drawdown": MAX_DRAWDOWN_SQL,
}
