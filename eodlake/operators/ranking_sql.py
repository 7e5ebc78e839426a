"""DuckDB check SQL for the cross-sectional ranking and its reviews."""

from eodlake.operators.adjustments_sql import TICKER_QUALITY_SQL
from eodlake.operators.regime_sql import MARKET_REGIME_SQL
from eodlake.operators.sql_fragments import MOMENTUM_CTE, RANKING_CTE, pct, rnd

CROSS_SECTION_RANK_SQL = f"""WITH {MOMENTUM_CTE},
rs AS (SELECT date, ticker, {rnd('rs_126d', 6)} AS rs_126d FROM liq)
SELECT date, ticker, rs_126d AS factor_value, {pct('rs_126d')} AS percentile FROM rs WHERE rs_126d IS NOT NULL"""

MOMENTUM_STRATEGY_SQL = f"""WITH {RANKING_CTE}
SELECT date, ticker, close, avg_traded_value_20d, liquid, rs_63d, rs_126d, volume_expansion, distance_52w_high,
       score, rank FROM ranking"""

TOP_K_REVIEW_SQL = f"""WITH {RANKING_CTE}
SELECT date, max(CASE WHEN rank = 1 THEN ticker END) AS rank_1_ticker,
       max(CASE WHEN rank = 2 THEN ticker END) AS rank_2_ticker,
       max(CASE WHEN rank = 3 THEN ticker END) AS rank_3_ticker
FROM ranking WHERE rank BETWEEN 1 AND 3 GROUP BY date"""

RANKING_REVIEW_SQL = f"""WITH {RANKING_CTE}
SELECT ticker, CAST(count_if(rank <= 3) AS BIGINT) AS days_in_top3, CAST(count_if(rank <= 5) AS BIGINT) AS days_in_top5,
       CAST(count_if(rank <= 10) AS BIGINT) AS days_in_top10,
       min(CASE WHEN rank <= 3 THEN date END) AS first_top3_date, max(CASE WHEN rank <= 3 THEN date END) AS last_top3_date
FROM ranking GROUP BY ticker"""

QUALITY_FILTERED_RANKING_SQL = f"""WITH {RANKING_CTE},
quality AS ({TICKER_QUALITY_SQL})
SELECT r.date, CAST(row_number() OVER (PARTITION BY r.date ORDER BY r.rank) AS BIGINT) AS rank,
       r.ticker, r.score, r.rank AS original_rank, q.quality_status
FROM ranking r JOIN quality q ON q.ticker = r.ticker WHERE q.quality_status <> 'unreliable'"""

SECTOR_MOMENTUM_LEADERS_SQL = f"""WITH {RANKING_CTE},
j AS (SELECT r.*, i.sector FROM ranking r LEFT JOIN instruments i ON i.ticker = r.ticker)
SELECT date, sector, arg_min(ticker, rank) AS ticker, min(rank) AS rank, arg_min(score, rank) AS score,
       CAST(count(*) AS BIGINT) AS ranked_in_sector
FROM j GROUP BY date, sector"""

RANKING_WITH_REGIME_SQL = f"""WITH {RANKING_CTE},
reg AS ({MARKET_REGIME_SQL})
SELECT r.date, r.rank, r.ticker, r.score, g.regime, g.breadth
FROM ranking r LEFT JOIN reg g ON g.date = r.date WHERE r.rank <= 10"""

STATEMENTS = {
    "cross_section_rank": CROSS_SECTION_RANK_SQL,
    "momentum_strategy": MOMENTUM_STRATEGY_SQL,
    "top_k_review": TOP_K_REVIEW_SQL,
    "ranking_review": RANKING_REVIEW_SQL,
    "quality_filtered_ranking": QUALITY_FILTERED_RANKING_SQL,
    "sector_momentum_leaders": SECTOR_MOMENTUM_LEADERS_SQL,
    "ranking_with_regime": RANKING_WITH_REGIME_SQL,
}
