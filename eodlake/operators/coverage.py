"""Coverage and monitoring: rollups, sketches, research-list status and provider failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.expressions import clean_ticker, is_finite, nan_to_null, rnd
from eodlake.operators.adjustments import session_returns
from eodlake.operators.feed import quarantine_reasons


def monthly_coverage_rollup(prices: DataFrame) -> DataFrame:
    """Bars and distinct tickers per market and month, with market subtotals and a grand total.

    ``rollup`` computes all three levels in one aggregation; ``grouping_id`` tells a
    subtotal from a detail row whose market is NULL (dotless tickers).
    """
    ticker = clean_ticker("ticker")
    market = F.when(ticker.contains("."), F.substring_index(ticker, ".", -1))
    rows = prices.filter(F.col("date").isNotNull()).select(
        ticker.alias("ticker"), market.alias("market"), F.trunc("date", "month").alias("month")
    )
    grouped = rows.rollup("market", "month").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("ticker").cast("long").alias("tickers"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    levels = grouped.select("market", "month", level.alias("level"), "rows", "tickers")
    # an empty table has a grand total too
    zero = prices.sparkSession.range(1).select(
        *(F.lit(None).cast(levels.schema[c].dataType).alias(c) for c in ("market", "month")), F.lit(2).alias("level"),
        F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("tickers"),
    )
    return levels.union(zero).groupBy("market", "month", "level").agg(F.max("rows").alias("rows"), F.max("tickers").alias("tickers"))


def approx_daily_ticker_count(prices: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact rows and an HLL estimate of distinct tickers per date.

    The DataSketches HLL sketch is exact in its sparse mode (small counts) and keeps
    about 0.8% relative error at ``lg_config_k = 14`` beyond; sketches merge on the
    map side, so a date's work never gathers its tickers in one place.
    """
    rows = prices.filter(F.col("date").isNotNull() & F.col("ticker").isNotNull()).select(
        "date", F.upper("ticker").alias("ticker")
    )
    grouped = rows.groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("exact_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("ticker", lg_config_k)).cast("long").alias("approx_tickers"),
    )
    return grouped


def approx_return_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentile daily return per ticker.

    ``percentile_approx`` returns values of the data with a rank error of at most
    ``n / accuracy``, merged from per-partition summaries.
    """
    returns = session_returns(prices).filter(is_finite("daily_return"))
    grouped = returns.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("daily_return", [0.01, 0.5, 0.99], accuracy).alias("_q"),
    )
    return grouped.select(
        "ticker", "n",
        F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"),
    )


def universe_quality_status(members: DataFrame, quality: DataFrame) -> DataFrame:
    """Every (list, cleaned ticker) membership with its quality status, ``no_prices`` when unrated."""
    pairs = members.groupBy("list_name", clean_ticker("ticker").alias("ticker")).agg(
        F.min("added_on").alias("added_on")
    )
    rated = quality.select("ticker", "quality_status", "row_count", "suspicious_moves_count")
    joined = pairs.join(rated, "ticker", "left")
    return joined.select(
        "list_name", "ticker", "added_on",
        F.coalesce(F.col("quality_status"), F.lit("no_prices")).alias("quality_status"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("suspicious_moves_count"), F.lit(0)).cast("long").alias("suspicious_moves_count"),
    )


def fetch_failure_summary(failures: DataFrame) -> DataFrame:
    """Per cleaned ticker: distinct failures, their outcomes, runs, time span and latest message.

    Rows that differ only in case or outer spaces of the ticker or outcome are one failure.
    """
    rows = failures.select(
        "run_id", clean_ticker("ticker").alias("ticker"), "failed_at", F.lower(F.trim("outcome")).alias("outcome"), "message"
    ).distinct()
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("long").alias("failures"),
        F.count_if(F.col("outcome") == "empty").cast("long").alias("empty_count"),
        F.count_if(F.col("outcome") == "error").cast("long").alias("error_count"),
        F.countDistinct("run_id").cast("long").alias("runs"),
        F.min("failed_at").alias("first_failed_at"),
        F.max("failed_at").alias("last_failed_at"),
        F.max_by("message", F.struct("failed_at", "message")).alias("last_message"),
    )


def missing_feed_tickers(members: DataFrame, bars: DataFrame, failures: DataFrame) -> DataFrame:
    """Research-list tickers without any current bar, with their recorded pull failures."""
    universe = members.select(clean_ticker("ticker").alias("ticker")).where(F.col("ticker").isNotNull()).distinct()
    with_bars = bars.select("ticker").distinct()
    missing = universe.join(with_bars, "ticker", "left_anti")
    per_ticker = failures.select(
        clean_ticker("ticker").alias("ticker"), "failed_at", "outcome", "message"
    ).groupBy("ticker").agg(
        F.count(F.lit(1)).cast("long").alias("failure_count"),
        F.max("failed_at").alias("last_failed_at"),
        F.max_by(F.struct("outcome", "message"), F.struct("failed_at", "message")).alias("_last"),
    )
    joined = missing.join(per_ticker, "ticker", "left")
    return joined.select(
        "ticker",
        F.coalesce(F.col("failure_count"), F.lit(0)).cast("long").alias("failure_count"),
        "last_failed_at",
        F.col("_last.outcome").alias("last_outcome"),
        F.col("_last.message").alias("last_message"),
    )


def universe_with_bars(members: DataFrame, bars: DataFrame) -> DataFrame:
    """Research-list tickers that do have bars (used to fail a load that delivered none)."""
    universe = members.select(clean_ticker("ticker").alias("ticker")).distinct()
    return universe.join(bars.select("ticker").distinct(), "ticker", "left_semi")


def liquidity_by_market(liquidity: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per listing market and date: tickers, liquid tickers, their share, and the market's share of all liquid ones.

    Tickers that are not listed form a NULL market. ``universe_share`` is NULL on dates without a liquid ticker.
    """
    rows = liquidity.join(instruments.select("ticker", "market_code"), "ticker", "left")
    counts = rows.groupBy("market_code", "date").agg(
        F.countDistinct("ticker").alias("tickers"),
        F.countDistinct(F.when(F.col("liquid"), F.col("ticker"))).alias("liquid_tickers"),
    )
    everywhere = F.sum("liquid_tickers").over(Window.partitionBy("date"))
    return counts.select(
        "market_code", "date", "tickers", "liquid_tickers",
        rnd(F.col("liquid_tickers") / F.col("tickers"), 6).alias("liquid_share"),
        rnd(F.when(everywhere > 0, F.col("liquid_tickers") / everywhere), 6).alias("universe_share"),
    )


def session_gaps(prices: DataFrame, instruments: DataFrame) -> DataFrame:
    """Runs of sessions on which a ticker has no bar although others of its market do.

    A market's sessions are numbered once; a ticker's neighbouring bars whose numbers are not
    consecutive enclose a gap. Days before its first and after its last bar are no gaps.
    """
    priced = prices.where(F.col("date").isNotNull() & nan_to_null("close").isNotNull())
    bars = priced.select(clean_ticker("ticker").alias("ticker"), "date").where("ticker IS NOT NULL").distinct()
    bars = bars.join(instruments.select("ticker", "market_code"), "ticker", "left")
    calendar = Window.partitionBy("market").orderBy("session")
    sessions = bars.select(F.col("market_code").alias("market"), F.col("date").alias("session")).distinct().select(
        "market", "session", F.row_number().over(calendar).alias("n"),
        F.lag("session").over(calendar).alias("session_before"), F.lead("session").over(calendar).alias("session_after"),
    )
    placed = bars.join(sessions, F.col("market_code").eqNullSafe(F.col("market")) & (F.col("date") == F.col("session")))
    own = Window.partitionBy("ticker").orderBy("date")
    gaps = placed.select(
        "market_code", "ticker", F.lag("session_after").over(own).alias("first_missing"),
        F.col("session_before").alias("last_missing"), (F.col("n") - F.lag("n").over(own) - 1).cast("long").alias("missing_sessions"),
    )
    return gaps.where("missing_sessions > 0")


def feed_outages(failures: DataFrame, feed: DataFrame) -> DataFrame:
    """Failed pulls of a ticker joined into outages that last until its next usable bar arrives.

    A ticker polled all day has very many arrivals. So the next arrival is looked up within the
    day of the failure first, and else among the first arrivals of the later days.
    """
    arrivals = feed.where(quarantine_reasons(feed) == "").select(
        clean_ticker("symbol").alias("ticker"), F.col("received_at").alias("at"), F.col("received_at").alias("arrived"),
        F.lit(None).cast("long").alias("run_id"),
    ).distinct()
    failed = failures.select(
        clean_ticker("ticker").alias("ticker"), F.col("failed_at").alias("at"), F.lit(None).cast("timestamp").alias("arrived"), "run_id"
    )
    # from the latest to the earliest; at equal times a failure comes first, as it needs a strictly later arrival
    backwards = Window.partitionBy("ticker", "day").orderBy(F.desc("at"), F.col("arrived").isNotNull())
    events = arrivals.union(failed).withColumn("day", F.to_date("at"))
    same_day = events.withColumn("next_arrival", F.min("arrived").over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    days = events.groupBy("ticker", "day").agg(F.min("arrived").alias("first_arrival"))
    after = Window.partitionBy("ticker").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later = days.select("ticker", "day", F.min("first_arrival").over(after).alias("later_arrival"))
    ended = same_day.where("arrived IS NULL").join(later, ["ticker", "day"]).withColumn(
        "ended_at", F.coalesce("next_arrival", "later_arrival")
    )
    return ended.groupBy("ticker", "ended_at").agg(
        F.min("at").alias("started_at"), F.max("at").alias("last_failed_at"), F.countDistinct("run_id").alias("failed_runs")
    ).select("ticker", "started_at", "last_failed_at", "ended_at", "failed_runs")
