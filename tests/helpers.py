"""Small hand-built panels for boundary tests."""

import datetime as dt

from eodlake.sources.tables import FEED_SCHEMA, PRICE_SCHEMA

START = dt.date(2020, 1, 1)


def day(i: int) -> dt.date:
    return START + dt.timedelta(days=i)


def price_rows(ticker: str, closes, volume: int = 1000, low=None, high=None, start: int = 0):
    rows = []
    for i, c in enumerate(closes):
        lo = (c * 0.9 if c is not None else None) if low is None else low
        hi = (c * 1.1 if c is not None else None) if high is None else high
        tv = None if c is None else round(c * volume, 2)
        rows.append((day(start + i), ticker, c, hi, lo, c, volume, None, tv))
    return rows


def prices(spark, rows):
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def feed(spark, rows):
    """Landed feed rows: (run_id, received_at, batch_file, symbol, bar_date, open, high, low, close, adj_close, volume)."""
    return spark.createDataFrame(rows, FEED_SCHEMA)
