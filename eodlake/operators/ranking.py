"""Cross-sectional ranking: percentiles, the momentum score and its reviews.

A cross-section is one date's rows. Per-date windows hold one day's universe, so
they grow with the number of instruments, not with history; the per-ticker factor
windows run before the first per-date shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.expressions import rnd
from eodlake.operators.indicators import momentum_factors, relative_strength

SCORE_WEIGHTS = [("rs_126d", 0.40), ("rs_63d", 0.30), ("volume_expansion", 0.20), ("distance_52w_high", 0.10)]
FACTORS = [name for name, _ in SCORE_WEIGHTS]


def percentile(c: str, by: str | list[str] = "date") -> Column:
    """Ascending rank of ``c`` within ``by``, ties sharing their average rank, over the group size.

    ``rank()`` gives the first place of a tie and ``count`` over the default RANGE
    frame its last, so their mean is the average rank; it lies in (0, 1].
    """
    by = [by] if isinstance(by, str) else list(by)
    ordered = Window.partitionBy(*by).orderBy(F.col(c).asc())
    group = Window.partitionBy(*by)
    first = F.rank().over(ordered)
    last = F.count(F.lit(1)).over(ordered)
    return (first + last).cast("double") / F.lit(2.0) / F.count(F.lit(1)).over(group)


def cross_section_rank(prices: DataFrame, factor: str = "rs_126d") -> DataFrame:
    """Per-date percentile of a relative-strength factor (rows with rs_126d present)."""
    if factor not in ("rs_63d", "rs_126d"):
        raise ValueError("factor must be rs_63d or rs_126d")
    rs = relative_strength(prices).filter(F.col("rs_126d").isNotNull() & F.col(factor).isNotNull())
    return rs.select(
        "date", "ticker", F.col(factor).alias("factor_value"), percentile(factor).alias("percentile")
    )


def momentum_ranking(factors: DataFrame, by: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Rank liquid rows with all four factors per date by the weighted percentile score.

    Factors are computed on every row first, then filtered, so a ticker is ranked
    from its 252nd session at the earliest. The score terms are added left to right
    in doubles; ``rank`` orders the unrounded score, then ticker. ``by`` (for example
    a market or sector column carried by ``factors``) ranks each group's
    cross-section separately and spreads one date over several partitions. ``carry``
    names further columns of ``factors`` to keep.
    """
    groups = ["date", *(by or [])]
    eligible = factors.filter(
        F.col("liquid") & F.col("rs_63d").isNotNull() & F.col("rs_126d").isNotNull()
        & F.col("volume_expansion").isNotNull() & F.col("distance_52w_high").isNotNull()
    )
    score: Column | None = None
    for name, weight in SCORE_WEIGHTS:
        term = F.lit(weight) * percentile(name, groups)
        score = term if score is None else score + term
    scored = eligible.withColumn("score", score)
    order = Window.partitionBy(*groups).orderBy(
        F.col("score").desc(), F.col("ticker").asc(), F.col("close").asc(), F.col("volume").asc()
    )
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.select(
        "date", *(by or []), "ticker",
        rnd("close", 4).alias("close"),
        F.col("avg_traded_value_20d"),
        "liquid",
        *[rnd(c, 6).alias(c) for c in ["rs_63d", "rs_126d", "volume_expansion", "distance_52w_high", "score"]],
        "rank", *(carry or []),
    )


def momentum_strategy(prices: DataFrame, liquidity_threshold: float = 20_000_000) -> DataFrame:
    return momentum_ranking(momentum_factors(prices, liquidity_threshold))


def normalize_ranking(ranking: DataFrame) -> DataFrame:
    """Ranking rows as a reviewer reads them: upper-case ticker, whole rank, complete keys."""
    return ranking.select(
        "date",
        F.upper(F.col("ticker")).alias("ticker"),
        F.col("rank").cast("double").cast("long").alias("rank"),
    ).dropna(subset=["date", "ticker", "rank"])


def top_k_review(ranking: DataFrame, k: int = 3) -> DataFrame:
    """One row per date with the tickers in places 1..k; fails on a repeated (date, rank).

    A single aggregation by date both pivots and checks for repeats, so the review
    costs one shuffle.
    """
    rows = normalize_ranking(ranking).filter(F.col("rank").between(1, k))
    aggs = []
    for i in range(1, k + 1):
        aggs.append(F.count_if(F.col("rank") == i).alias(f"_n{i}"))
        aggs.append(F.max(F.when(F.col("rank") == i, F.col("ticker"))).alias(f"rank_{i}_ticker"))
    grouped = rows.groupBy("date").agg(*aggs)
    repeated = None
    for i in range(1, k + 1):
        cond = F.col(f"_n{i}") > 1
        repeated = cond if repeated is None else repeated | cond
    message = F.concat(F.lit("repeated (date, rank) in ranking on "), F.col("date").cast("string"))
    checked = grouped.withColumn("date", F.when(repeated, F.raise_error(message).cast("date")).otherwise(F.col("date")))
    return checked.select("date", *[f"rank_{i}_ticker" for i in range(1, k + 1)])


def ranking_stability(ranking: DataFrame) -> DataFrame:
    """How often and when each ticker reached the top 3, 5 and 10."""
    rows = normalize_ranking(ranking)
    top3 = F.col("rank") <= 3
    return rows.groupBy("ticker").agg(
        F.count_if(top3).cast("long").alias("days_in_top3"),
        F.count_if(F.col("rank") <= 5).cast("long").alias("days_in_top5"),
        F.count_if(F.col("rank") <= 10).cast("long").alias("days_in_top10"),
        F.min(F.when(top3, F.col("date"))).alias("first_top3_date"),
        F.max(F.when(top3, F.col("date"))).alias("last_top3_date"),
    )


def quality_filtered_ranking(ranking: DataFrame, quality: DataFrame) -> DataFrame:
    """Drop tickers whose history is unreliable (or unrated) and renumber each date's places."""
    kept = quality.filter(F.col("quality_status") != F.lit("unreliable")).select("ticker", "quality_status")
    joined = ranking.join(kept, "ticker", "inner")
    order = Window.partitionBy("date").orderBy("rank")
    return joined.select(
        "date",
        F.row_number().over(order).cast("long").alias("rank"),
        "ticker", "score",
        F.col("rank").alias("original_rank"),
        "quality_status",
    )


def sector_momentum_leaders(ranking: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per date and sector, the best-ranked ticker and how many of the sector's tickers were ranked."""
    sectors = instruments.select("ticker", "sector")
    rows = ranking.join(sectors, "ticker", "left")
    best = F.min_by(F.struct("ticker", "rank", "score"), F.col("rank"))
    grouped = rows.groupBy("date", "sector").agg(
        best.alias("_best"), F.count(F.lit(1)).cast("long").alias("ranked_in_sector")
    )
    return grouped.select(
        "date", "sector",
        F.col("_best.ticker").alias("ticker"),
        F.col("_best.rank").alias("rank"),
        F.col("_best.score").alias("score"),
        "ranked_in_sector",
    )


def ranking_with_regime(ranking: DataFrame, regime: DataFrame, k: int = 10) -> DataFrame:
    """The top-k rows of each date next to that date's regime label and breadth."""
    top = ranking.filter(F.col("rank") <= k).select("date", "rank", "ticker", "score")
    labels = regime.select("date", "regime", "breadth")
    return top.join(labels, "date", "left").select("date", "rank", "ticker", "score", "regime", "breadth")
