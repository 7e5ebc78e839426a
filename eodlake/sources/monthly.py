"""A table whose months are replaced one by one, while readers see the old or the new version.

Rows lie in immutable folders, one for each month and write. A manifest says which folder holds
which month. A change writes the new folders of its months, then the next manifest. The table
switches when that manifest is complete, and other months are neither read nor written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodlake.sources.storage import commit_version, list_dirs, read_latest

MANIFEST = "month string, folder string"
UNDATED = "undated"


class MonthlyTable:
    """The table at ``root`` with rows of ``schema``, which has a column ``date``; rows without one form a month too."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def folders(self) -> dict[str, str]:
        """The folder of each stored month, one entry a calendar month."""
        manifest = read_latest(self.spark, f"{self.root}/manifest", MANIFEST)
        return {} if manifest is None else {r["month"]: r["folder"] for r in manifest.collect()}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.root}/{f}" for f in folders))

    def read(self) -> DataFrame:
        return self._read(list(self.folders().values()))

    def store(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        self._commit({}, self._write(rows.select(*self.schema.fieldNames())))

    def replace_months(self, start: str, end: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Put ``change(rows)`` in place of the rows of all months that have a date in ``[start, end)``.

        If none of the changed rows is dated in that window, the job fails and the table stays as it was.
        """
        last = dt.date.fromisoformat(str(end)) - dt.timedelta(days=1)
        held = self.folders()
        touched = {m: f for m, f in held.items() if m != UNDATED and str(start)[:7] <= m <= str(last)[:7]}
        written = self._write(change(self._read(list(touched.values()))))
        dated = (F.col("date") >= F.lit(str(start)).cast("date")) & (F.col("date") < F.lit(str(end)).cast("date"))
        if self._read(list(written.values())).filter(dated).isEmpty():
            raise ValueError(f"nothing new to store from {start} to {end}; the table stays as it was")
        self._commit({m: f for m, f in held.items() if m not in touched}, written)

    def _write(self, rows: DataFrame) -> dict[str, str]:
        name = f"data/{uuid.uuid4().hex}"
        month = F.coalesce(F.date_format("date", "yyyy-MM"), F.lit(UNDATED))
        rows = rows.select(*self.schema.fieldNames(), month.alias("month")).hint("rebalance", "month")
        rows.write.partitionBy("month").parquet(f"{self.root}/{name}")
        return {f.removeprefix("month="): f"{name}/{f}" for f in list_dirs(self.spark, f"{self.root}/{name}") if "=" in f}

    def _commit(self, kept: dict[str, str], written: dict[str, str]) -> None:
        manifest = self.spark.createDataFrame(list({**kept, **written}.items()), MANIFEST)
        commit_version(manifest.coalesce(1), f"{self.root}/manifest")
