"""A ticker's sessions in order.

Trailing means, lags and leads all run over this one window, so a job shuffles the panel by
ticker once. A ticker's daily history is bounded by the calendar: about 260 sessions a year.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

SESSION_KEYS = ["date", "close", "volume"]


def series_window() -> Window:
    return Window.partitionBy("ticker").orderBy(*SESSION_KEYS)


def session_number() -> Column:
    """A session's position in its ticker's history, from 1."""
    return F.row_number().over(series_window())
