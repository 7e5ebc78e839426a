"""Quantiles of daily returns from small summaries, one stored for each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.functions.expressions import is_finite
from eodlake.operators.adjustments import session_returns

#: Size of a summary: ranks are off by about 0.3 % of the values, a few kilobytes a month.
SKETCH_SIZE = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


class ReturnSketches:
    """Monthly summaries of returns at ``root``. They merge, so longer periods need no prices."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def store(self, returns: DataFrame) -> None:
        """Store the months of ``returns`` (``date`` and ``daily_return``), replacing only these.

        Summaries are built next to the data and merged, so no task holds a month's returns.
        """
        rows = returns.filter(F.col("date").isNotNull() & is_finite("daily_return"))
        months = rows.groupBy(F.trunc("date", "month").alias("month")).agg(
            F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("daily_return", F.lit(SKETCH_SIZE)).alias("sketch")
        )
        writer = months.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month").parquet(self.root)

    def quantiles(self) -> DataFrame:
        """Values and quantile estimates of every month, every year and all time, from the summaries alone."""
        stored = self.spark.read.schema("n long, sketch binary, month date").parquet(self.root)
        start = {"month": F.col("month"), "year": F.trunc("month", "year"), "all": F.lit(None).cast("date")}
        periods = F.array(*(F.struct(F.lit(p).alias("period"), s.alias("period_start")) for p, s in start.items()))
        merged = stored.select(F.inline(periods), "n", "sketch").groupBy("period", "period_start").agg(
            F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
        )
        estimates = (F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items())
        return merged.select("period", "period_start", "n", *estimates)


def monthly_return_sketches(prices: DataFrame, root: str) -> DataFrame:
    """Store the monthly summaries of all daily returns and return the quantiles they give."""
    sketches = ReturnSketches(prices.sparkSession, root)
    sketches.store(session_returns(prices))
    return sketches.quantiles()
