"""The price panel stored with each ticker's rows together.

A bucketed table tells Spark how its rows lie, so windows and groups by ticker over it need no
shuffle. The stored columns are marked as normalized, and the analytics then leave them as they
are; changing the ticker again would hide the layout from Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodlake.functions.expressions import nan_to_null
from eodlake.operators.prepare import NORMALIZED

#: Rows of the panel in one bucket, about 128 MB as Parquet.
BUCKET_ROWS = 4_000_000


def store_bucketed(prices: DataFrame, name: str, path: str, buckets: int | None = None) -> DataFrame:
    """Store all rows as table ``name`` below ``path``, by ticker and date, and return the table.

    Tickers are upper-cased, not trimmed, and NaN becomes NULL; every other value and every repeated row
    stays. ``buckets`` follows the number of rows unless given.
    """
    spark = prices.sparkSession
    buckets = buckets or max(8, -(-prices.count() // BUCKET_ROWS))
    columns = []
    for field in prices.schema.fields:
        floating = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        value = F.upper("ticker") if field.name == "ticker" else nan_to_null(field.name) if floating else F.col(field.name)
        columns.append(value.alias(field.name, metadata={NORMALIZED: True}))
    rows = prices.select(*columns).repartition(buckets, "ticker")
    rows.write.bucketBy(buckets, "ticker").sortBy("ticker", "date").option("path", path).saveAsTable(name)
    return spark.table(name)
