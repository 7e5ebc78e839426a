"""DuckDB check SQL for the market index, breadth, regime and diagnostics."""

from eodlake.operators.sql_fragments import RANKING_CTE, VALID_BARS_CTE, bars_cte, BREADTH_CTE, INDEX_CTE, REGIME_CTE, SMA_CTE, rnd

EQUAL_WEIGHT_RETURN_SQL = f"""WITH {INDEX_CTE}
SELECT date, equal_weight_return FROM idx"""

MARKET_INDEX_SQL = f"""WITH {INDEX_CTE}
SELECT date, equal_weight_return, index_close, index_sma200, regime_valid, above_index_sma200 FROM idx"""

MARKET_BREADTH_SQL = f"""WITH {SMA_CTE},
{BREADTH_CTE}
SELECT * FROM breadth"""

BREADTH_BY_MARKET_SQL = f"""WITH {SMA_CTE}
SELECT i.market_code, s.date, CAST(count(DISTINCT s.ticker) AS BIGINT) AS tickers_with_sma200,
       CAST(count_if(s.above_sma200 = 1) AS BIGINT) AS tickers_above_sma200,
       {rnd('count_if(s.above_sma200 = 1) / count(DISTINCT s.ticker)', 6)} AS breadth
FROM sma s LEFT JOIN instruments i ON i.ticker = s.ticker
GROUP BY i.market_code, s.date"""

BREADTH_BY_SECTOR_SQL = f"""WITH {SMA_CTE}
SELECT i.sector, s.date, CAST(count(DISTINCT s.ticker) AS BIGINT) AS tickers_with_sma200,
       CAST(count_if(s.above_sma200 = 1) AS BIGINT) AS tickers_above_sma200,
       {rnd('count_if(s.above_sma200 = 1) / count(DISTINCT s.ticker)', 6)} AS breadth
FROM sma s LEFT JOIN instruments i ON i.ticker = s.ticker
GROUP BY i.sector, s.date"""

MARKET_REGIME_SQL = f"""WITH {REGIME_CTE}
SELECT date, index_close, index_sma200, above_index_sma200, breadth, regime_valid, regime FROM regime"""

VALID_REGIME_DAYS_SQL = f"""WITH {REGIME_CTE}
SELECT * FROM valid"""

REGIME_PERIODS_SQL = f"""WITH {REGIME_CTE}
SELECT * FROM periods"""

TRANSITIONS_BY_YEAR_SQL = f"""WITH {REGIME_CTE}
SELECT * FROM yearly"""

REGIME_DIAGNOSTICS_SQL = f"""WITH {REGIME_CTE},
p AS (SELECT
  CAST(coalesce(sum(duration_days), 0) AS BIGINT) AS valid_days,
  CAST(coalesce(sum(CASE WHEN regime = 'Risk-On' THEN duration_days END), 0) AS BIGINT) AS risk_on_days,
  CAST(coalesce(sum(CASE WHEN regime = 'Risk-Off' THEN duration_days END), 0) AS BIGINT) AS risk_off_days,
  CAST(greatest(count(*) - 1, 0) AS BIGINT) AS transition_count,
  {rnd("avg(CASE WHEN regime = 'Risk-On' THEN duration_days END)", 2)} AS avg_risk_on_duration,
  {rnd("avg(CASE WHEN regime = 'Risk-Off' THEN duration_days END)", 2)} AS avg_risk_off_duration,
  {rnd("median(CASE WHEN regime = 'Risk-On' THEN CAST(duration_days AS DOUBLE) END)", 2)} AS median_risk_on_duration,
  {rnd("median(CASE WHEN regime = 'Risk-Off' THEN CAST(duration_days AS DOUBLE) END)", 2)} AS median_risk_off_duration,
  CAST(min(CASE WHEN regime = 'Risk-On' THEN duration_days END) AS BIGINT) AS shortest_risk_on_duration,
  CAST(min(CASE WHEN regime = 'Risk-Off' THEN duration_days END) AS BIGINT) AS shortest_risk_off_duration,
  CAST(max(CASE WHEN regime = 'Risk-On' THEN duration_days END) AS BIGINT) AS longest_risk_on_duration,
  CAST(max(CASE WHEN regime = 'Risk-Off' THEN duration_days END) AS BIGINT) AS longest_risk_off_duration,
  CAST(count_if(duration_days BETWEEN 1 AND 3) AS BIGINT) AS very_short_regime_count_1_3_days
  FROM periods),
y AS (SELECT (SELECT year FROM yearly ORDER BY transition_count DESC, year LIMIT 1) AS year_with_most_transitions)
SELECT valid_days, risk_on_days, risk_off_days, transition_count, avg_risk_on_duration, avg_risk_off_duration,
       median_risk_on_duration, median_risk_off_duration, shortest_risk_on_duration, shortest_risk_off_duration,
       longest_risk_on_duration, longest_risk_off_duration, CAST(y.year_with_most_transitions AS INTEGER) AS year_with_most_transitions,
       very_short_regime_count_1_3_days
FROM p, y"""

REGIME_RETURN_PROFILE_SQL = f"""WITH {REGIME_CTE}
SELECT regime, CAST(count(*) AS BIGINT) AS days, {rnd('avg(ewr_raw)', 6)} AS avg_return,
       CAST(count_if(ewr_raw > 0) AS BIGINT) AS up_days, CAST(count_if(ewr_raw < 0) AS BIGINT) AS down_days
FROM regime GROUP BY regime"""

DAILY_FEATURE_TABLE_SQL = f"""WITH {VALID_BARS_CTE},
{bars_cte()},
eod_prices AS (SELECT * FROM bars),
{RANKING_CTE},
{REGIME_CTE}
SELECT date, ticker, b.close, sma200, above_sma200, l.avg_traded_value_20d, l.liquid, {rnd('l.rs_63d', 6)} AS rs_63d,
       {rnd('l.rs_126d', 6)} AS rs_126d, {rnd('l.volume_expansion', 6)} AS volume_expansion,
       {rnd('l.distance_52w_high', 6)} AS distance_52w_high, score, rank, regime
FROM bars b LEFT JOIN liq l USING (date, ticker) LEFT JOIN sma USING (date, ticker) LEFT JOIN ranking USING (date, ticker)
LEFT JOIN regime USING (date)"""

STATEMENTS = {
    "daily_feature_table": DAILY_FEATURE_TABLE_SQL,
    "equal_weight_return": EQUAL_WEIGHT_RETURN_SQL,
    "market_index": MARKET_INDEX_SQL,
    "market_breadth": MARKET_BREADTH_SQL,
    "breadth_by_market": BREADTH_BY_MARKET_SQL,
    "breadth_by_sector": BREADTH_BY_SECTOR_SQL,
    "market_regime": MARKET_REGIME_SQL,
    "valid_regime_days": VALID_REGIME_DAYS_SQL,
    "regime_periods": REGIME_PERIODS_SQL,
    "transitions_by_year": TRANSITIONS_BY_YEAR_SQL,
    "regime_diagnostics": REGIME_DIAGNOSTICS_SQL,
    "regime_return_profile": REGIME_RETURN_PROFILE_SQL,
}
