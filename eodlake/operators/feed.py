"""From the provider's landed rows to the clean daily price table.

The feed holds every delivery as landed text: re-sends, revisions, late bars,
intraday partial bars and junk. The current bar of a (ticker, date) is the valid
delivery with the latest ``received_at`` (then the larger close, then the larger
volume). That choice is a ``max`` over a struct, an associative reduction: Spark
pre-aggregates it on the map side, so a ticker that holds a large share of all
deliveries (such as an intraday-polled one) is reduced before the shuffle, and the
same reduction merges a new pull into an existing table incrementally.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.expressions import clean_ticker, nan_to_null, parse_decimal, parse_iso_date, rnd, round_volume
from eodlake.sources.tables import FEED_COLUMNS, PRICE_COLUMNS

DEFAULT_START = "2010-01-01"
DEFAULT_END = "2026-07-01"
BACKFILL_FILE = "backfill_20130101_all.csv"
INTRADAY_PREFIX = "intraday_poll"
QUARANTINE_REASONS = [
    "blank_symbol", "bad_date", "missing_open", "missing_high", "missing_low", "missing_close", "missing_volume",
]


def parse_shares(text: str) -> Column:
    """Volume as delivered; more shares than a 64-bit integer can count are no volume."""
    shares = parse_decimal(text)
    return F.when(F.abs(shares) < F.lit(2.0**63), shares)


def parse_feed(feed: DataFrame, *others: str) -> DataFrame:
    """Type every landed row: trimmed upper-case ticker, ISO date, decimal prices; junk is NULL. ``others`` stay as they are."""
    return feed.select(
        "run_id", "received_at", "batch_file",
        clean_ticker("symbol").alias("ticker"),
        parse_iso_date("bar_date").alias("date"),
        parse_decimal("open").alias("open"),
        parse_decimal("high").alias("high"),
        parse_decimal("low").alias("low"),
        parse_decimal("close").alias("close"),
        parse_decimal("adj_close").alias("adj_close"),
        parse_shares("volume").alias("volume"),
        *others,
    )


def _complete(parsed: DataFrame) -> Column:
    return (
        F.col("ticker").isNotNull() & (F.col("ticker") != "")
        & F.col("date").isNotNull() & F.col("open").isNotNull() & F.col("high").isNotNull()
        & F.col("low").isNotNull() & F.col("close").isNotNull() & F.col("volume").isNotNull()
    )


def _in_window(start: str | dt.date | None, end: str | dt.date | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(dt.date.fromisoformat(str(start))))
    if end is not None:
        cond = cond & (F.col("date") < F.lit(dt.date.fromisoformat(str(end))))
    return cond


def valid_bars(feed: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Parsed rows that can become a bar: complete and dated inside ``[start, end)``."""
    parsed = parse_feed(feed)
    return parsed.filter(_complete(parsed) & _in_window(start, end))


# The delivery order that decides which row is current: latest arrival, then the
# larger close, then the larger volume; the remaining fields only make it total.
CANDIDATE_FIELDS = ["received_at", "close", "volume", "open", "high", "low", "adj_close"]


def candidate(bars: DataFrame) -> DataFrame:
    """Reduce deliveries to one candidate per (ticker, date), keeping the raw winning values."""
    return bars.groupBy("ticker", "date").agg(F.max(F.struct(*CANDIDATE_FIELDS)).alias("bar"))


def merge_candidates(*tables: DataFrame) -> DataFrame:
    """Combine candidate tables; the reduction is associative, so order and repeats do not matter."""
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return union.groupBy("ticker", "date").agg(F.max("bar").alias("bar"))


def sort_out(feed: DataFrame) -> DataFrame:
    """One candidate per (ticker, date) as ``bar``, and every landed row that cannot become one as ``rejected``.

    Each row is parsed once for both. ``rejected`` holds the columns of ``quarantine_feed_rows``; equal
    rejected rows are one row with their number in ``deliveries``. No date is left out.
    """
    landed = [F.col(c).alias(f"_{c}") for c in FEED_COLUMNS]
    parsed = parse_feed(feed.select("*", *landed), *[f"_{c}" for c in FEED_COLUMNS])
    complete = _complete(parsed)
    rejected = F.struct(*[F.col(f"_{c}").alias(c) for c in FEED_COLUMNS], _reasons(parsed).alias("reasons"))
    tagged = parsed.select(
        F.when(complete, F.col("ticker")).alias("ticker"),
        F.when(complete, F.col("date")).alias("date"),
        F.when(~complete, rejected).alias("rejected"),
        F.when(complete, F.struct(*CANDIDATE_FIELDS)).alias("bar"),
    )
    return tagged.groupBy("ticker", "date", "rejected").agg(F.max("bar").alias("bar"), F.count(F.lit(1)).alias("deliveries"))


def rejected_rows(sorted_out: DataFrame) -> DataFrame:
    """The rejected rows of ``sort_out`` as ``quarantine_feed_rows`` gives them, repeats included."""
    rows = sorted_out.filter(F.col("rejected").isNotNull())
    return rows.select("rejected", F.explode(F.sequence(F.lit(1).cast("long"), F.col("deliveries")))).select("rejected.*")


def candidates_within(sorted_out: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The candidates of ``sort_out`` dated inside ``[start, end)``."""
    return sorted_out.filter(F.col("rejected").isNull() & _in_window(start, end)).select("ticker", "date", "bar")


def bar_columns() -> list[Column]:
    """The price-table columns of a candidate's winning delivery, rounded."""
    close = rnd("bar.close", 4)
    volume = round_volume("bar.volume")
    return [
        F.col("date"), F.col("ticker"),
        rnd("bar.open", 4).alias("open"),
        rnd("bar.high", 4).alias("high"),
        rnd("bar.low", 4).alias("low"),
        close.alias("close"),
        volume.alias("volume"),
        rnd("bar.adj_close", 4).alias("adjusted_close"),
        rnd(close * volume, 2).alias("traded_value"),
    ]


def finalize_bars(candidates: DataFrame) -> DataFrame:
    """Round the winning values into the price-table layout."""
    return candidates.select(*bar_columns())


def build_price_panel(feed: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One current, typed, rounded and complete bar per (ticker, date) from the landed feed."""
    return finalize_bars(candidate(valid_bars(feed, start, end)))


def clean_prices(feed: DataFrame) -> DataFrame:
    """Every complete landed row as a typed bar, repeats kept, ticker upper-cased but not trimmed."""
    raw = feed.select(F.upper(F.col("symbol")).alias("_ticker"), *[F.col(c) for c in FEED_COLUMNS if c != "symbol"])
    parsed = raw.select(
        F.col("_ticker").alias("ticker"),
        parse_iso_date("bar_date").alias("date"),
        *[parse_decimal(c).alias(c) for c in ["open", "high", "low", "close", "adj_close"]],
        parse_shares("volume").alias("volume"),
    )
    kept = parsed.dropna(subset=["date", "ticker", "open", "high", "low", "close", "volume"])
    close = rnd("close", 4)
    volume = round_volume("volume")
    return kept.select(
        "date", "ticker",
        rnd("open", 4).alias("open"),
        rnd("high", 4).alias("high"),
        rnd("low", 4).alias("low"),
        close.alias("close"),
        volume.alias("volume"),
        rnd("adj_close", 4).alias("adjusted_close"),
        rnd(close * volume, 2).alias("traded_value"),
    )


def typed_panel(text: DataFrame) -> DataFrame:
    """A price panel delivered as text with typed columns; a cell that can't be read is NULL, and no row is dropped.

    Tickers are upper-cased, not trimmed; an empty one is NULL.
    """
    numbers = [c for c in text.columns if c not in ("date", "ticker", "volume")]
    return text.select(
        parse_iso_date("date").alias("date"),
        F.upper(F.nullif("ticker", F.lit(""))).alias("ticker"),
        *(parse_decimal(c).alias(c) for c in numbers),
        round_volume(parse_shares("volume")).alias("volume"),
    )


def _normalise_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


FEED_RENAMES = {"symbol": "ticker", "bar_date": "date", "adj_close": "adjusted_close"}
NORMALIZED_FEED_COLUMNS = ["run_id", "batch_file", "ticker", "date", "open", "high", "low", "close", "volume", "adjusted_close"]


def normalize_feed(feed: DataFrame, ticker: str | None = None) -> DataFrame:
    """Map landed rows onto the bar layout and names, keeping values as delivered text.

    Headers are trimmed, lower-cased and underscored; ``index`` becomes ``date`` when
    there is no date column, provider names map to ours, and a per-ticker file can
    take its ticker from ``ticker``. Applying it twice changes nothing.
    """
    named = feed.toDF(*[_normalise_name(c) for c in feed.columns])
    if "date" not in named.columns and "bar_date" not in named.columns and "index" in named.columns:
        named = named.withColumnRenamed("index", "date")
    for old, new in FEED_RENAMES.items():
        if old in named.columns and new not in named.columns:
            named = named.withColumnRenamed(old, new)
    if ticker is not None:
        named = named.withColumn("ticker", F.lit(ticker))
    cols = []
    for c in NORMALIZED_FEED_COLUMNS:
        if c == "ticker":
            cols.append(clean_ticker("ticker").alias("ticker"))
        elif c in ("run_id",):
            cols.append((F.col(c) if c in named.columns else F.lit(None)).cast("long").alias(c))
        else:
            cols.append((F.col(c) if c in named.columns else F.lit(None)).cast("string").alias(c))
    return named.select(*cols)


def _joined_reasons(ticker: Column, *values: Column) -> Column:
    failed = [ticker.isNull() | (ticker == ""), *(v.isNull() for v in values)]
    return F.concat_ws("|", *[F.when(cond, F.lit(name)) for name, cond in zip(QUARANTINE_REASONS, failed, strict=True)])


def _reasons(parsed: DataFrame) -> Column:
    return _joined_reasons(*(parsed[c] for c in ["ticker", "date", "open", "high", "low", "close", "volume"]))


def quarantine_reasons(feed: DataFrame) -> Column:
    """The '|'-joined reasons a landed row cannot become a bar (empty when it can)."""
    prices = [parse_decimal(c) for c in ["open", "high", "low", "close"]]
    return _joined_reasons(F.trim(F.col("symbol")), parse_iso_date("bar_date"), *prices, parse_shares("volume"))


def quarantine_feed_rows(feed: DataFrame) -> DataFrame:
    """Every landed row that cannot become a bar, unchanged, with its reasons."""
    tagged = feed.select(*FEED_COLUMNS, quarantine_reasons(feed).alias("reasons"))
    return tagged.filter(F.col("reasons") != "")


def combine_feeds(feed: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct tickers, usable bars and the run span."""
    sym = clean_ticker("symbol")
    return feed.groupBy("batch_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct(F.when(sym != "", sym)).cast("long").alias("tickers"),
        F.count_if(quarantine_reasons(feed) == "").cast("long").alias("usable_bars"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
    )


def combine_landed(frames: list[DataFrame]) -> DataFrame:
    """Append landed files whose column sets may differ (missing columns become NULL)."""
    if not frames:
        raise ValueError("no landed files to combine")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def feed_revisions(feed: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily bars delivered more than once with different values."""
    bars = valid_bars(feed, start, end).filter(~F.col("batch_file").startswith(INTRADAY_PREFIX))
    rounded = bars.select(
        "ticker", "date", "received_at",
        rnd("open", 4).alias("open"), rnd("high", 4).alias("high"), rnd("low", 4).alias("low"),
        rnd("close", 4).alias("close"), round_volume("volume").alias("volume"),
    )
    grouped = rounded.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.countDistinct("open", "high", "low", "close", "volume").cast("long").alias("distinct_versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("close", F.struct("received_at", "close")).alias("first_close"),
        F.max_by("close", F.struct("received_at", "close")).alias("last_close"),
    )
    change = F.when(F.col("first_close") != 0, rnd(F.col("last_close") / F.col("first_close") - 1, 6))
    return grouped.filter(F.col("distinct_versions") > 1).select(
        "ticker", "date", "deliveries", "distinct_versions", "first_received_at", "last_received_at",
        "first_close", "last_close", change.alias("close_change"),
    )


def late_deliveries(feed: DataFrame, min_lag_days: int = 5) -> DataFrame:
    """Daily bars whose first delivery landed ``min_lag_days`` or more calendar days after the session."""
    rows = feed.select(
        clean_ticker("symbol").alias("ticker"),
        parse_iso_date("bar_date").alias("date"),
        "received_at", "batch_file",
    ).filter(
        F.col("date").isNotNull() & F.col("ticker").isNotNull() & (F.col("ticker") != "")
        & (F.col("batch_file") != BACKFILL_FILE) & ~F.col("batch_file").startswith(INTRADAY_PREFIX)
    )
    first = rows.groupBy("ticker", "date").agg(F.min("received_at").alias("first_received_at"))
    lag = F.datediff(F.to_date("first_received_at"), F.col("date")).cast("int")
    return first.select("ticker", "date", "first_received_at", lag.alias("lag_days")).filter(
        F.col("lag_days") >= int(min_lag_days)
    )


def panel_as_of(feed: DataFrame, as_of, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The clean price table as it was known at ``as_of`` (deliveries received by then)."""
    cut = feed.filter(F.col("received_at") <= F.lit(as_of).cast("timestamp"))
    return build_price_panel(cut, start, end)


def bar_versions(feed: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every version of a bar with the time it was current; the last one has no ``valid_to``.

    Deliveries of one moment are reduced to the one that counts, as in the price build. A delivery
    that repeats the current values starts no version. Filtering on one moment gives the price table
    as it was known then.
    """
    moments = valid_bars(feed, start, end).groupBy("ticker", "date", "received_at")
    bars = moments.agg(F.max(F.struct(*CANDIDATE_FIELDS)).alias("bar")).select(*bar_columns(), "received_at")
    history = Window.partitionBy("ticker", "date").orderBy("received_at")
    values = F.struct("open", "high", "low", "close", "volume", "adjusted_close")
    changed = bars.withColumn("before", F.lag(values).over(history)).filter(~F.col("before").eqNullSafe(values))
    return changed.select(
        "ticker", "date", F.row_number().over(history).cast("long").alias("version"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(history).alias("valid_to"), "open", "high", "low", "close", "volume", "adjusted_close", "traded_value",
    )


def _close_enough(a: Column, b: Column) -> Column:
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return both_null | F.coalesce(a.isNotNull() & b.isNotNull() & ((a == b) | near), F.lit(False))


def feed_panel_reconciliation(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Keys where the research panel and the provider's current bars disagree."""
    panel = prices.filter(F.col("date").isNotNull()).select(
        clean_ticker("ticker").alias("ticker"), "date",
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]], "volume",
    )
    per_key = panel.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.first(c, ignorenulls=False).alias(f"p_{c}") for c in ["open", "high", "low", "close", "volume"]],
    )
    feed_side = bars.select(
        "ticker", "date", F.lit(True).alias("_in_feed"),
        *[F.col(c).alias(f"f_{c}") for c in ["open", "high", "low", "close", "volume"]],
    )
    joined = per_key.join(feed_side, ["ticker", "date"], "full_outer")
    in_panel, in_feed = F.col("_n").isNotNull(), F.col("_in_feed").isNotNull()
    same = _close_enough(F.col("p_open"), F.col("f_open"))
    for c in ["high", "low", "close", "volume"]:
        same = same & _close_enough(F.col(f"p_{c}"), F.col(f"f_{c}"))
    status = (
        F.when(in_panel & (F.col("_n") > 1), F.lit("duplicate_in_panel"))
        .when(in_panel & ~in_feed, F.lit("panel_only"))
        .when(~in_panel & in_feed, F.lit("feed_only"))
        .when(~same, F.lit("mismatch"))
    )
    out = joined.select(
        "ticker", "date", status.alias("status"),
        F.when(in_panel & (F.col("_n") == 1), F.col("p_close")).alias("panel_close"),
        F.col("f_close").alias("feed_close"),
    )
    return out.filter(F.col("status").isNotNull())


def merge_feed_into_prices(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Upsert current bars into the panel: stored rows of a delivered key are replaced.

    Stored rows whose (cleaned ticker, date) key is absent from the bars, or whose
    date is NULL, stay exactly as they are. The source is deduplicated per key, so a
    rerun with the same bars changes nothing.
    """
    keys = bars.select(F.col("ticker").alias("_k_ticker"), F.col("date").alias("_k_date"))
    target = prices.select(*PRICE_COLUMNS).withColumn("_k", clean_ticker("ticker"))
    kept = target.join(
        keys, (target["_k"] == keys["_k_ticker"]) & (target["date"] == keys["_k_date"]), "left_anti"
    ).drop("_k")
    return kept.unionByName(bars.select(*PRICE_COLUMNS))


WIDE_FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]


def _header_pattern(separator: str, ticker_level: str) -> str:
    """Matches a column's name; the field is a known one, so tickers may contain the separator."""
    field = rf"\s*({'|'.join(f.replace('_', '[ _]') for f in WIDE_FIELDS)})\s*"
    levels = ["(.+?)", field] if ticker_level == "first" else [field, "(.+)"]
    return f"(?i)^{re.escape(separator).join(levels)}$"


def _unpivot_downloads(
    wide: DataFrame, headers: DataFrame, date_column: str, pattern: str, ticker_group: int
) -> DataFrame:
    """The rows of many downloads; where a ticker's fields stand comes from data, so the plan stays small."""
    names = headers.select("download", F.posexplode("names").alias("place", "name"))
    ticker = F.regexp_extract("name", pattern, ticker_group)
    unplaced = F.raise_error(F.concat(F.lit("a column that names no ticker and known field: "), "name"))
    fields = names.select(
        "download", "place", F.when(ticker != "", ticker).otherwise(unplaced).alias("ticker"),
        F.translate(F.lower(F.regexp_extract("name", pattern, 3 - ticker_group)), " ", "_").alias("field"),
    )
    places = [F.max(F.when(F.col("field") == f, F.col("place"))).alias(f) for f in WIDE_FIELDS]
    tickers = fields.groupBy("download", "ticker").agg(*places)
    layouts = tickers.groupBy("download").agg(F.collect_list(F.struct("ticker", *WIDE_FIELDS)).alias("tickers"))
    bars = F.transform("tickers", lambda t: F.struct(
        t["ticker"].alias("ticker"), F.col(f"`{date_column}`").cast("string").alias("date"),
        *(F.get("cells", t[f]).cast("string").alias(f) for f in WIDE_FIELDS),
    ))
    return wide.join(F.broadcast(layouts), "download").select(F.inline(bars))


def unpivot_feed(
    wide: DataFrame, date_column: str = "date", separator: str = "_", ticker_level: str = "first",
    headers: DataFrame | None = None,
) -> DataFrame:
    """Reshape a wide download (one column per ticker and field) into one row per ticker and session.

    Column names join the two header levels with ``separator``; the ticker is the
    ``first`` or ``last`` level. All tickers are reshaped at once with ``inline`` over
    an array of structs, a narrow transformation without a shuffle; a ticker with
    no value on a date yields no row. Values stay as delivered.

    With ``headers``, many downloads are reshaped at once, whatever the number of their columns.
    ``headers`` has a row per ``download`` with the array ``names`` of its columns; ``wide`` has the columns
    ``download``, the date, and ``cells``, an array of the row's values in the order of those names.
    """
    if ticker_level not in ("first", "last"):
        raise ValueError("ticker_level must be 'first' or 'last'")
    pattern, ticker_group = _header_pattern(separator, ticker_level), 1 if ticker_level == "first" else 2
    has_value = F.coalesce(*WIDE_FIELDS).isNotNull()
    if headers is not None:
        return _unpivot_downloads(wide, headers, date_column, pattern, ticker_group).filter(has_value)
    by_ticker: dict[str, dict[str, str]] = {}
    unplaced = []
    for name in wide.columns:
        if name == date_column:
            continue
        found = re.match(pattern, name)
        if found:
            field = _normalise_name(found[3 - ticker_group])
            by_ticker.setdefault(found[ticker_group], {})[field] = name
        else:
            unplaced.append(name)
    if unplaced:
        raise ValueError(f"columns that name no ticker and known field: {', '.join(unplaced)}")
    if not by_ticker:
        raise ValueError("no ticker columns found in the wide frame")
    entries = []
    for ticker, fields in sorted(by_ticker.items()):
        values = [
            (F.col(f"`{fields[f]}`").cast("string") if f in fields else F.lit(None).cast("string")).alias(f)
            for f in WIDE_FIELDS
        ]
        entries.append(F.struct(F.lit(ticker).alias("ticker"), F.col(f"`{date_column}`").cast("string").alias("date"), *values))
    return wide.select(F.inline(F.array(*entries))).filter(has_value)
