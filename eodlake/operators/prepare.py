"""Panel preparation: coercion, session order, date windows and universe selection.

A *panel* is the long daily-bar table keyed by (date, ticker). The key is not
enforced: repeated keys are kept and counted, never silently merged. Time is
counted in sessions, so every time window below is a ``rowsBetween`` frame over a
ticker's own rows, never a calendar range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodlake.functions.expressions import clean_ticker, nan_to_null, round_volume

SESSION_KEYS = ["date", "close", "volume"]
PANEL_REQUIRED = ["date", "ticker", "close"]
#: Mark in a column's metadata: tickers are upper-case and NaN is NULL already.
NORMALIZED = "normalized"
MOMENTUM_REQUIRED = ["date", "ticker", "close", "volume"]


def ticker_window(by: str = "ticker") -> Window:
    """A ticker's sessions: its rows by date; rows sharing a date order by close, then volume."""
    return Window.partitionBy(by).orderBy(*SESSION_KEYS)


def coerce_panel(prices: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Upper-case tickers (not trimmed), turn NaN into NULL and drop rows missing ``required``.

    Every other value passes unchanged; repeated rows are kept.
    """
    required = list(PANEL_REQUIRED if required is None else required)
    unknown = [c for c in required if c not in prices.columns]
    if unknown:
        raise ValueError(f"unknown required columns: {', '.join(unknown)}")
    # Plain IS NOT NULL tests on the stored columns reach the Parquet scan; the
    # derived checks (NaN, upper-casing) follow on the projected values.
    for c in required:
        prices = prices.filter(F.col(c).isNotNull())
    cols = []
    for field in prices.schema.fields:
        name = field.name
        if field.metadata.get(NORMALIZED):
            cols.append(F.col(name))
        elif name == "ticker":
            cols.append(F.upper(F.col(name)).alias(name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    out = prices.select(*cols)
    return out.dropna(subset=required) if required else out


def momentum_panel(prices: DataFrame) -> DataFrame:
    """The panel the momentum jobs read: complete date, ticker, close and a whole volume."""
    panel = coerce_panel(prices.select("date", "ticker", "close", "volume"), MOMENTUM_REQUIRED)
    return panel.withColumn("volume", round_volume("volume"))


def clip_dates(
    prices: DataFrame,
    start: str | dt.date | None = "2014-01-01",
    end: str | dt.date | None = None,
    date_col: str = "date",
) -> DataFrame:
    """Keep ``start <= date < end``; either bound is optional.

    With a bound, rows without a date are dropped; with neither, every row stays.
    Comparing typed dates lets the filter reach the Parquet scan.
    """
    cond: Column | None = None
    if start is not None:
        cond = F.col(date_col) >= F.lit(_as_date(start))
    if end is not None:
        upper = F.col(date_col) < F.lit(_as_date(end))
        cond = upper if cond is None else cond & upper
    return prices if cond is None else prices.filter(cond)


def _as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def universe_members(members: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct cleaned tickers of one research list (all lists when ``list_name`` is None)."""
    rows = members if list_name is None else members.filter(F.col("list_name") == F.lit(list_name))
    return rows.select(clean_ticker("ticker").alias("member")).where(F.col("member").isNotNull()).distinct()


def select_universe(prices: DataFrame, members: DataFrame, list_name: str = "research") -> DataFrame:
    """Every panel row, unchanged and with its repeats, whose cleaned ticker is on the list.

    A semi join never repeats rows for a member listed twice; AQE turns it into a
    broadcast when the member list is measured small at run time.
    """
    wanted = universe_members(members, list_name)
    keyed = prices.withColumn("_member", clean_ticker("ticker"))
    return keyed.join(wanted, keyed["_member"] == wanted["member"], "left_semi").drop("_member")
