"""DuckDB check SQL for the streaming jobs' final tables.

Once every landed row has arrived, each stream must equal a batch result over the
price table built from the whole feed. A CTE named ``eod_prices`` holding that
build shadows the stored table, so the batch statements apply unchanged.
"""

from eodlake.operators.adjustments_sql import MOVE_CLUSTERS_SQL, SUSPICIOUS_MOVES_SQL
from eodlake.operators.regime_sql import MARKET_REGIME_SQL
from eodlake.operators.sql_fragments import FEED_PARSED_CTE, VALID_BARS_CTE, bars_cte, rnd

_FEED_AS_PRICES = f"""{VALID_BARS_CTE},
{bars_cte()},
eod_prices AS (SELECT * FROM bars)"""


def _over_feed(batch_sql: str) -> str:
    assert batch_sql.startswith("WITH ")
    return f"WITH {_FEED_AS_PRICES},\n{batch_sql[len('WITH '):]}"


STREAM_SUSPICIOUS_MOVE_ALERTS_SQL = _over_feed(SUSPICIOUS_MOVES_SQL)
STREAM_MOVE_CLUSTERS_SQL = _over_feed(MOVE_CLUSTERS_SQL)
STREAM_MARKET_REGIME_SQL = _over_feed(MARKET_REGIME_SQL)

STREAM_INTRADAY_LATEST_BAR_SQL = f"""WITH {FEED_PARSED_CTE},
r AS (
  SELECT ticker, date, received_at, close, volume, length(CAST(run_id AS VARCHAR)) AS digits FROM parsed
  WHERE ticker IS NOT NULL AND ticker <> '' AND date IS NOT NULL AND close IS NOT NULL
),
polls AS (
  SELECT *, count(*) OVER (PARTITION BY ticker, date) AS polls,
         row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, close DESC, volume DESC NULLS LAST) AS pick
  FROM r WHERE digits = 14
),
daily AS (SELECT DISTINCT ticker, date FROM r WHERE digits = 8)
SELECT p.ticker, p.date, p.received_at AS polled_at, {rnd('p.close', 4)} AS close,
       CAST(round_even(p.volume, 0) AS BIGINT) AS volume, CAST(p.polls AS BIGINT) AS polls,
       d.ticker IS NOT NULL AS superseded
FROM polls p LEFT JOIN daily d ON d.ticker = p.ticker AND d.date = p.date
WHERE p.pick = 1"""

STATEMENTS = {
    "stream_suspicious_move_alerts": STREAM_SUSPICIOUS_MOVE_ALERTS_SQL,
    "stream_move_clusters": STREAM_MOVE_CLUSTERS_SQL,
    "stream_market_regime": STREAM_MARKET_REGIME_SQL,
    "stream_intraday_latest_bar": STREAM_INTRADAY_LATEST_BAR_SQL,
}
