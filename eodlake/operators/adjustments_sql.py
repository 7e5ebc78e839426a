"""DuckDB check SQL for the adjustment audit (tests compare the operators with it)."""

from eodlake.operators.sql_fragments import RETURNS_CTE, rnd

SESSION_RETURNS_SQL = f"""WITH {RETURNS_CTE}
SELECT ticker, date, trading_index, close, prev_close, daily_return, next_1d_return, next_3d_return FROM returns"""

SUSPICIOUS_MOVES_SQL = f"""WITH {RETURNS_CTE}
SELECT date, ticker, {rnd('prev_close', 4)} AS previous_close, {rnd('close', 4)} AS close,
       {rnd('daily_return', 6)} AS daily_return
FROM returns WHERE abs(daily_return) > 0.15"""

_CLUSTERS = f"""{RETURNS_CTE},
moves AS (SELECT * FROM returns WHERE abs(daily_return) > 0.15),
starts AS (
  SELECT *, CASE WHEN lag(trading_index) OVER (PARTITION BY ticker ORDER BY trading_index) IS NULL
                   OR trading_index - lag(trading_index) OVER (PARTITION BY ticker ORDER BY trading_index) > 5
                 THEN 1 ELSE 0 END AS s
  FROM moves
),
clustered AS (
  SELECT *, CAST(sum(s) OVER (PARTITION BY ticker ORDER BY trading_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS cluster_id
  FROM starts
),
sized AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY ticker, cluster_id) AS BIGINT) AS cluster_size FROM clustered
)"""

MOVE_CLUSTERS_SQL = f"""WITH {_CLUSTERS}
SELECT ticker, date, trading_index, daily_return, cluster_id, cluster_size FROM sized"""


def _rev(c: str) -> str:
    return (f"coalesce({c} IS NOT NULL AND ((daily_return > 0 AND {c} < 0) OR (daily_return < 0 AND {c} > 0)) "
            f"AND abs({c}) > 0.15, false)")


ADJUSTMENT_AUDIT_SQL = f"""WITH {_CLUSTERS}
SELECT ticker, date, {rnd('close', 4)} AS close, {rnd('prev_close', 4)} AS prev_close,
       {rnd('daily_return', 6)} AS daily_return, {rnd('next_1d_return', 6)} AS next_1d_return,
       {rnd('next_3d_return', 6)} AS next_3d_return,
       coalesce(nullif(concat_ws('|',
           CASE WHEN {_rev('next_1d_return')} THEN 'likely_adjustment_issue_reversal_1d'
                WHEN {_rev('next_3d_return')} THEN 'likely_adjustment_issue_reversal_3d' END,
           CASE WHEN cluster_size > 1 THEN 'clustered_within_5_trading_days' END), ''),
         'isolated_suspicious_move') AS suspected_reason
FROM sized"""

TICKER_QUALITY_SQL = f"""WITH {RETURNS_CTE},
flags AS (
  SELECT ticker, date,
         coalesce(abs(daily_return) > 0.15, false) AS mv,
         coalesce(abs(daily_return) > 0.15, false) AND ({_rev('next_1d_return')} OR {_rev('next_3d_return')}) AS rev,
         coalesce(close < low, false) OR coalesce(close > high, false) AS outside
  FROM returns
),
agg AS (
  SELECT ticker, CAST(count(*) AS BIGINT) AS row_count, CAST(count_if(mv) AS BIGINT) AS suspicious_moves_count,
         CAST(count_if(outside) AS BIGINT) AS close_outside_range_count, min(date) AS first_date, max(date) AS last_date,
         bool_or(rev) AS rev
  FROM flags GROUP BY ticker
)
SELECT ticker, row_count, suspicious_moves_count, close_outside_range_count, first_date, last_date,
       CASE WHEN close_outside_range_count > 0 OR rev OR suspicious_moves_count >= 5 THEN 'unreliable'
            WHEN suspicious_moves_count > 0 THEN 'usable_with_warnings' ELSE 'clean' END AS quality_status
FROM agg"""

STATEMENTS = {
    "session_returns": SESSION_RETURNS_SQL,
    "suspicious_moves": SUSPICIOUS_MOVES_SQL,
    "move_clusters": MOVE_CLUSTERS_SQL,
    "adjustment_audit": ADJUSTMENT_AUDIT_SQL,
    "ticker_quality": TICKER_QUALITY_SQL,
}
