"""Typed reads and checked writes of the project's tables."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodlake.sources.storage import file_system, list_files, path_exists

PRICE_TYPES: dict[str, T.DataType] = {
    "date": T.DateType(),
    "ticker": T.StringType(),
    "open": T.DoubleType(),
    "high": T.DoubleType(),
    "low": T.DoubleType(),
    "close": T.DoubleType(),
    "volume": T.LongType(),
    "adjusted_close": T.DoubleType(),
    "traded_value": T.DoubleType(),
}
PRICE_COLUMNS = list(PRICE_TYPES)
PRICE_SCHEMA = T.StructType([T.StructField(c, t) for c, t in PRICE_TYPES.items()])

# The provider's landed rows: text values as read from its CSV files, plus the
# load metadata (run, arrival time and file) added when a file lands.
FEED_TEXT_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "adj_close", "volume"]
FEED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("batch_file", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

FAILURE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("failed_at", T.TimestampNTZType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: list[str], what: str = "table") -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs these columns too: {', '.join(missing)}")


def read_table(
    spark: SparkSession,
    path: str,
    required: list[str] | None = None,
    types: dict[str, T.DataType] | None = None,
    fmt: str = "parquet",
    optional: list[str] | None = None,
) -> DataFrame:
    """Read a table, fail naming every missing required column, and cast the rest by name.

    Columns are bound by name, never by position. An ``optional`` one that is missing is NULL. Extra columns are dropped; nothing
    is filtered, trimmed or deduplicated. CSV input is read as text and cast.
    """
    types = dict(types or PRICE_TYPES)
    required = list(required or types)
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    require_columns(raw, [c for c in required if c not in (optional or [])], path)
    # cells of a text file that are no value of their type become NULL and can be counted
    cast = (lambda c: F.col(c).try_cast(types[c])) if fmt == "csv" else (lambda c: F.col(c).cast(types[c]))
    for c in optional or []:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None))
    return raw.select(*[cast(c).alias(c) if c in types else F.col(c) for c in required])


def read_prices(spark: SparkSession, data_dir: str, required: list[str] | None = None) -> DataFrame:
    return read_table(spark, table_path(data_dir, "eod_prices"), required, optional=["adjusted_close"])


def as_instant(df: DataFrame, column: str) -> DataFrame:
    """Wall-clock arrival times (stored without a zone, UTC) as Spark timestamps."""
    return df.withColumn(column, F.col(column).cast(T.TimestampType()))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed provider rows with an explicit schema: load metadata typed, values as text."""
    raw = spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "bar_feed"))
    return as_instant(raw, "received_at")


def read_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = spark.read.schema(FAILURE_SCHEMA).parquet(table_path(data_dir, "fetch_failures"))
    return as_instant(raw, "failed_at")


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed provider CSV files, every column read as text and the metadata cast by name."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    require_columns(raw, FEED_COLUMNS, path)
    return raw.select(
        F.col("run_id").cast("long").alias("run_id"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        *[F.col(c).cast("string").alias(c) for c in ["batch_file", *FEED_TEXT_COLUMNS]],
    )


def _csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names in a CSV file's first record, which may span lines."""
    fs, hpath = file_system(spark, path)
    jvm = spark.sparkContext._jvm
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    record = lines.readLine() or ""
    while record.count('"') % 2 and (line := lines.readLine()) is not None:
        record += "\n" + line
    lines.close()
    return tuple(next(csv.reader([record.removeprefix("\ufeff")]), []))


def read_csv_text(spark: SparkSession, path: str, required: list[str]) -> DataFrame:
    """All CSV files of a folder (or one file) as text, with the ``required`` columns found by name.

    Every file is read by its own header, so columns may come in another order from file to file, and
    extra ones are ignored. Quoted cells keep spaces, commas, doubled quotes and line breaks. Fails if
    a file lacks a required column, naming all that are missing.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in list_files(spark, path, ".csv"):
        by_header.setdefault(_csv_header(spark, file), []).append(file)
    if not by_header:
        raise FileNotFoundError(f"no CSV file in {path}")
    found = None
    for header, own in by_header.items():
        missing = [c for c in required if c not in header]
        if missing:
            raise ValueError(f"{own[0]} needs these columns too: {', '.join(missing)}")
        # positions stand in for names, as extra columns may have equal or empty ones
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        reader = spark.read.schema(schema).option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
        rows = reader.csv(own).select(*(F.col(f"c{header.index(c)}").alias(c) for c in required))
        found = rows if found is None else found.unionByName(rows)
    return found


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# -- writing ----------------------------------------------------------------------


def check_targets_absent(spark: SparkSession, targets: list[str]) -> None:
    """Refuse before the first write when any target already exists, naming them all."""
    existing = [t for t in targets if path_exists(spark, t)]
    if existing:
        raise FileExistsError(f"these targets hold data, and only mode 'replace' may write over it: {', '.join(existing)}")


def write_tables(
    tables: dict[str, DataFrame],
    root: str,
    mode: str = "refuse",
    fmt: str = "parquet",
) -> dict[str, int]:
    """Write several tables under ``root`` and return the rows written to each.

    ``mode`` is ``refuse`` (check every target first, write nothing if one exists)
    or ``replace``. Row counts come from an observation taken during the write,
    so no table is scanned twice.
    """
    if mode not in ("refuse", "replace"):
        raise ValueError("mode must be 'refuse' or 'replace'")
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    targets = {name: f"{root.rstrip('/')}/{name}" for name in tables}
    if mode == "refuse":
        check_targets_absent(spark, list(targets.values()))
    counts: dict[str, int] = {}
    for name, df in tables.items():
        counts[name] = write_one(df, targets[name], mode, fmt)
    return counts


def write_one(df: DataFrame, target: str, mode: str = "replace", fmt: str = "parquet") -> int:
    if mode == "refuse":
        check_targets_absent(df.sparkSession, [target])
    obs = Observation(f"rows_{abs(hash(target))}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists" if mode == "refuse" else "overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(target)
    else:
        writer.format(fmt).save(target)
    return int(obs.get.get("rows", 0))


def write_table(
    df: DataFrame, targets: str | list[str], mode: str = "replace", fmt: str = "parquet"
) -> DataFrame:
    """Write ``df`` to one or more targets and return the first one read back.

    In ``refuse`` mode every target is checked before anything is written.
    """
    spark = df.sparkSession
    targets = [targets] if isinstance(targets, str) else list(targets)
    if mode == "refuse":
        check_targets_absent(spark, targets)
    for target in targets:
        write_one(df, target, "replace" if mode == "replace" else "refuse", fmt)
    reader = spark.read.schema(df.schema)
    if fmt == "csv":
        return reader.option("header", True).csv(targets[0])
    return reader.format(fmt).load(targets[0])
