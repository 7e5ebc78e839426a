"""Structured Streaming jobs over the provider's landed feed files.

Landed files are read with Spark's file source in arrival order, a bounded number
per micro-batch. Progress lives in each query's checkpoint folder, so a restarted
query resumes after the last committed micro-batch.

Sinks are ``foreachBatch`` upserts into tables partitioned by month (see ``state``), so a replayed
micro-batch starts from the same state and leaves the same table:

* prices keep each key's winning delivery (a ``max`` over arrival time, close,
  volume), which new deliveries only ever raise, so late and repeated rows of any
  age are safe;
* intraday polls keep each key's count, latest poll and whether its daily bar has landed,
  merged with the months that a micro-batch touches;
* alerts are raised or withdrawn for the changed sessions and those that follow them, and
  the regime is recomputed for the dates that a change can reach.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eodlake.functions.expressions import clean_ticker, parse_decimal, parse_iso_date, rnd, round_volume
from eodlake.operators import adjustments
from eodlake.operators.feed import (
    DEFAULT_END,
    DEFAULT_START,
    bar_columns,
    candidate,
    candidates_within,
    rejected_rows,
    sort_out,
    valid_bars,
)
from eodlake.operators.prepare import PANEL_REQUIRED, coerce_panel
from eodlake.operators.series import series_window
from eodlake.sources.storage import commit_version, read_latest
from eodlake.sources.tables import FEED_SCHEMA, PRICE_COLUMNS, as_instant
from eodlake.streaming import regime_state
from eodlake.streaming.regime_state import context
from eodlake.streaming.state import keeping, merge_rows, read_state, replace_keys

BAR_TYPE = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
    ]
)
#: The winning delivery of each key; the price table is computed from it (see ``price_rows``).
PRICE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("bar", BAR_TYPE),
        T.StructField("month", T.DateType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("previous_close", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("daily_return", T.DoubleType()),
        T.StructField("month", T.DateType()),
    ]
)
INTRADAY_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("polls", T.LongType()),
        T.StructField("latest", T.StructType(BAR_TYPE.fields[:3])),
        T.StructField("superseded", T.BooleanType()),
        T.StructField("month", T.DateType()),
    ]
)
#: Days before a changed session in which the one before it is looked for first.
SESSION_GAP_DAYS = 40


def landed_feed_stream(spark: SparkSession, landing_glob: str, files_per_trigger: int = 1) -> DataFrame:
    """The landed feed files as a stream, with the feed's explicit schema."""
    raw = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", int(files_per_trigger))
        .parquet(landing_glob)
    )
    return as_instant(raw, "received_at")


def price_rows(spark: SparkSession, table_root: str) -> DataFrame:
    """The current price table with the column ``month``, by which it is partitioned."""
    return read_state(spark, table_root, PRICE_STATE_SCHEMA).select(*bar_columns(), "month")


def read_stream_prices(spark: SparkSession, table_root: str) -> DataFrame:
    """The current price table a feed stream maintains, in the price-table layout."""
    return price_rows(spark, table_root).select(*PRICE_COLUMNS)


def _upsert_candidates(fresh: DataFrame, prices_root: str, batch_id: int) -> DataFrame:
    fresh = fresh.withColumn("month", F.trunc("date", "month"))
    merge_rows(fresh, [F.max("bar").alias("bar")], prices_root, PRICE_STATE_SCHEMA, batch_id)
    return fresh.select("ticker", "date")


def upsert_price_batch(
    batch: DataFrame, prices_root: str, batch_id: int, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Merge one micro-batch of landed rows into the price table; returns the changed keys.

    The batch is first reduced to one candidate per key (map-side), then merged with
    the stored winners of the months it touches.
    """
    return _upsert_candidates(candidate(valid_bars(batch, start, end)), prices_root, batch_id)


def apply_deliveries(batch: DataFrame, root: str, batch_id: int, start, end, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring ``{root}/prices`` up to date with a micro-batch and set its rejected rows aside; returns the changed keys.

    Rejected rows go to the micro-batch's own folder in ``{root}/quarantine``, which a replay overwrites.
    """
    rows = keep(sort_out(batch))
    changed = _upsert_candidates(candidates_within(rows, start, end), f"{root}/prices", batch_id)
    rejected_rows(rows).hint("rebalance").write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
    return changed


def _start(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_feed_to_prices(
    spark: SparkSession, landing_glob: str, out_root: str, files_per_trigger: int = 1, available_now: bool = True,
    start=DEFAULT_START, end=DEFAULT_END,
) -> StreamingQuery:
    """Keep ``{out_root}/prices`` equal to the clean price table of every row landed so far.

    Rejected rows go to ``{out_root}/quarantine``; progress to ``{out_root}/_checkpoint``.
    """
    root = out_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with keeping(batch) as keep:
            apply_deliveries(batch, root, batch_id, start, end, keep)

    return _start(landed_feed_stream(spark, landing_glob, files_per_trigger), handle, f"{root}/_checkpoint", available_now)


def alerts_of_changes(
    prices: DataFrame, changed: DataFrame, threshold: float, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> tuple[DataFrame, DataFrame]:
    """The suspicious moves of changed sessions and of those right after one, and the keys of all these sessions.

    ``prices`` has a column ``month``. Only sessions from shortly before a ticker's first change are read;
    a ticker without an earlier one there is read as a whole.
    """
    starts = changed.groupBy("ticker").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    near = context(prices, starts, window=2, lookback_days=SESSION_GAP_DAYS).select("ticker", "date", "close", "volume")
    near = near.join(changed.select("ticker", "date", F.lit(True).alias("changed")), ["ticker", "date"], "left")
    returns = adjustments.with_session_returns(coerce_panel(near, PANEL_REQUIRED))
    due = F.coalesce("changed", F.lag("changed", 1).over(series_window()))
    judged = keep(
        returns.withColumn("due", due).filter("due").select(
            "date", "ticker",
            rnd("prev_close", 4).alias("previous_close"), rnd("close", 4).alias("close"), rnd("daily_return", 6).alias("daily_return"),
            F.trunc("date", "month").alias("month"), adjustments.is_move(threshold).alias("move"),
        )
    )
    return judged.filter("move").drop("move"), judged.select("ticker", "date", "month")


def read_alerts(spark: SparkSession, alerts_root: str, before: int | None = None) -> DataFrame:
    return read_state(spark, alerts_root, ALERT_SCHEMA, before).drop("month")


def stream_suspicious_move_alerts(
    spark: SparkSession,
    landing_glob: str,
    out_root: str,
    threshold: float = 0.15,
    files_per_trigger: int = 1,
    available_now: bool = True,
    start=DEFAULT_START,
    end=DEFAULT_END,
) -> StreamingQuery:
    """Maintain prices and the current suspicious-move alerts as bars arrive.

    A revised or late bar can raise, change or withdraw the alert of its own session and
    the next one, so these are judged again. The raised and
    withdrawn alerts of each micro-batch are also written to ``alert_log``.
    """
    root = out_root.rstrip("/")
    alerts_root = f"{root}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        with keeping(batch) as keep:
            changed = apply_deliveries(batch, root, batch_id, start, end, keep)
            fresh, keys = alerts_of_changes(price_rows(spark, f"{root}/prices"), changed, threshold, keep)
            held = read_state(spark, alerts_root, ALERT_SCHEMA, batch_id)
            held = keep(held.join(keys.select("ticker", "date"), ["ticker", "date"], "left_semi"))
            before, after = (rows.select(*ALERT_SCHEMA.fieldNames()[:-1]) for rows in (held, fresh))
            raised = after.exceptAll(before).withColumn("action", F.lit("raised"))
            withdrawn = before.exceptAll(after).withColumn("action", F.lit("withdrawn"))
            log = raised.unionByName(withdrawn)
            log.write.mode("overwrite").parquet(f"{root}/alert_log/batch_id={batch_id}")
            judged = held.unionByName(fresh).select("ticker", "date", "month")
            replace_keys(fresh, judged, ["ticker", "date"], alerts_root, ALERT_SCHEMA, "month", batch_id)

    return _start(landed_feed_stream(spark, landing_glob, files_per_trigger), handle, f"{root}/_checkpoint", available_now)


def stream_market_regime(
    spark: SparkSession, landing_glob: str, out_root: str, files_per_trigger: int = 1, available_now: bool = True,
    start=DEFAULT_START, end=DEFAULT_END,
) -> StreamingQuery:
    """Maintain prices and relabel the daily market regime after every micro-batch.

    Only the touched tickers' contributions from their first changed session, and
    the sums of the dates those contributions fall on, are recomputed (see
    ``regime_state``); the regime is then relabelled from the one-row-per-date
    series and stored as snapshot ``v=<batch_id + 1>``, which a replayed micro-batch
    rewrites identically.
    """
    root = out_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        with keeping(batch) as keep:
            changed = apply_deliveries(batch, root, batch_id, start, end, keep)
            if changed.isEmpty():
                return
            prices = price_rows(spark, f"{root}/prices")
            dates = regime_state.refresh_contributions(prices, changed, f"{root}/contributions", batch_id, keep=keep)
            daily = regime_state.refresh_daily(spark, f"{root}/contributions", dates, f"{root}/daily", batch_id)
            commit_version(regime_state.regime_from_daily(daily), f"{root}/regime", version=batch_id + 1)

    return _start(landed_feed_stream(spark, landing_glob, files_per_trigger), handle, f"{root}/_checkpoint", available_now)


def read_regime(spark: SparkSession, out_root: str) -> DataFrame | None:
    return read_latest(spark, f"{out_root.rstrip('/')}/regime")


def _intraday_rows(stream: DataFrame) -> DataFrame:
    digits = F.length(F.col("run_id").cast("string"))
    rows = stream.select(
        clean_ticker("symbol").alias("ticker"),
        parse_iso_date("bar_date").alias("date"),
        "received_at",
        parse_decimal("close").alias("close"),
        parse_decimal("volume").alias("volume"),
        (digits == 14).alias("is_poll"),
        (digits == 8).alias("is_daily"),
    )
    return rows.filter(
        F.col("ticker").isNotNull() & (F.col("ticker") != "") & F.col("date").isNotNull() & F.col("close").isNotNull()
    )


def stream_intraday_latest_bar(
    spark: SparkSession, landing_glob: str, out_root: str, files_per_trigger: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Keep, per (ticker, session), the latest intraday poll and whether the daily bar has landed.

    A micro-batch is reduced to one row per key (map-side), then merged with the stored rows of the
    months it touches. Keys without a poll are kept too, since their daily bar may land first.
    """
    root = out_root.rstrip("/")
    rows = _intraday_rows(landed_feed_stream(spark, landing_glob, files_per_trigger))
    poll = F.when(F.col("is_poll"), F.struct("received_at", "close", "volume"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        with keeping(batch) as keep:
            fresh = keep(batch.groupBy("ticker", "date").agg(
                F.count_if("is_poll").alias("polls"), F.max(poll).alias("latest"), F.bool_or("is_daily").alias("superseded"),
            )).withColumn("month", F.trunc("date", "month"))
            totals = [F.sum("polls").alias("polls"), F.max("latest").alias("latest"), F.bool_or("superseded").alias("superseded")]
            merge_rows(fresh, totals, f"{root}/intraday", INTRADAY_SCHEMA, batch_id)

    return _start(rows, handle, f"{root}/_checkpoint", available_now)


def read_intraday(spark: SparkSession, out_root: str) -> DataFrame:
    rows = read_state(spark, f"{out_root.rstrip('/')}/intraday", INTRADAY_SCHEMA).filter(F.col("polls") > 0)
    return rows.select(
        "ticker", "date",
        F.col("latest.received_at").alias("polled_at"),
        rnd("latest.close", 4).alias("close"),
        round_volume("latest.volume").alias("volume"),
        "polls", "superseded",
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))

