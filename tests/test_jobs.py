"""Multi-table jobs: refusal before writing, row counts, idempotent and order-free maintenance."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eodlake.operators import feed, indicators
from eodlake.plans import incremental, jobs
from eodlake.plans.incremental import FeedIngest, extend_sma200, merge_into_price_table, reload_price_window
from eodlake.sources.monthly import MonthlyTable
from eodlake.sources.storage import write_marker
from eodlake.sources.tables import PRICE_SCHEMA, as_instant, read_feed, read_prices, write_table
from helpers import feed as landed_rows
from helpers import prices
from sql_compare import canonical_rows


def same_rows(a, b) -> bool:
    return canonical_rows([tuple(r) for r in a.collect()]) == canonical_rows([tuple(r) for r in b.collect()])


def test_write_table_round_trip_and_refusal(spark, data_root, scratch):
    prices = read_prices(spark, f"{data_root}/sf0.001")
    back = write_table(prices, [f"{scratch}/a", f"{scratch}/b"], mode="refuse")
    assert same_rows(back, prices) and back.schema == prices.schema
    os.makedirs(f"{scratch}/c")
    with pytest.raises(FileExistsError):
        write_table(prices, [f"{scratch}/d", f"{scratch}/c"], mode="refuse")
    assert not os.path.exists(f"{scratch}/d")
    replaced = write_table(prices.limit(5), f"{scratch}/a", mode="replace")
    assert replaced.count() == 5


def test_research_dataset_refuses_without_writing(spark, data_root, scratch):
    prices = read_prices(spark, f"{data_root}/sf0.001")
    os.makedirs(f"{scratch}/sma200")
    with pytest.raises(FileExistsError):
        jobs.research_dataset(prices, scratch)
    assert not os.path.exists(f"{scratch}/prices_v2")


def test_research_dataset_counts(spark, data_root, scratch):
    prices = read_prices(spark, f"{data_root}/sf0.001")
    counts = jobs.research_dataset(prices, scratch)
    assert set(counts) == set(jobs.RESEARCH_TABLES)
    cut = prices.filter(F.col("date") >= F.lit("2014-01-01").cast("date"))
    assert counts["prices_v2"] == cut.count()
    assert counts["sma200"] == indicators.sma200(cut).count()
    for name, n in counts.items():
        assert spark.read.parquet(f"{scratch}/{name}").count() == n


def test_merge_is_idempotent(spark, data_root, scratch):
    prices = read_prices(spark, f"{data_root}/sf0.001")
    landed = read_feed(spark, f"{data_root}/sf0.001")
    first = merge_into_price_table(prices, landed, f"{scratch}/prices")
    first_rows = canonical_rows([tuple(r) for r in first.collect()])
    again = merge_into_price_table(prices, landed, f"{scratch}/prices")
    assert canonical_rows([tuple(r) for r in again.collect()]) == first_rows
    bars = feed.build_price_panel(landed)
    assert first.join(bars, ["ticker", "date"], "left_semi").count() == bars.count()


def test_ingest_in_any_order_skips_applied_runs(spark, data_root, scratch):
    landed = read_feed(spark, f"{data_root}/sf0.001")
    runs = sorted(r.run_id for r in landed.select("run_id").distinct().collect())
    forward, backward = FeedIngest(spark, f"{scratch}/f"), FeedIngest(spark, f"{scratch}/b")
    half = len(runs) // 2
    forward.apply(landed, runs[:half])
    forward.apply(landed, runs[half:])
    backward.apply(landed, runs[half:])
    backward.apply(landed, runs[:half])
    assert backward.apply(landed, runs[:3]) == []
    expected = feed.build_price_panel(landed)
    assert same_rows(forward.current_prices(), expected)
    assert same_rows(backward.current_prices(), expected)


def test_stopped_ingest_keeps_whole_runs_and_resumes(spark, data_root, scratch, monkeypatch):
    landed = read_feed(spark, f"{data_root}/sf0.001")
    ingest, publish = FeedIngest(spark, f"{scratch}/i"), FeedIngest.publish

    def stops_after_five(self, segment, number):
        if number == 6:
            raise RuntimeError("stopped")
        publish(self, segment, number)

    monkeypatch.setattr(FeedIngest, "publish", stops_after_five)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.apply(landed)
    assert ingest.applied_runs().count() == 5
    applied = landed.join(ingest.applied_runs(), "run_id", "left_semi")
    assert same_rows(ingest.current_prices(), feed.build_price_panel(applied))
    monkeypatch.setattr(FeedIngest, "publish", publish)
    again = ingest.apply(landed)
    assert len(again) == landed.select("run_id").distinct().count() - 5
    assert same_rows(ingest.current_prices(), feed.build_price_panel(landed))


def test_progress_of_many_runs_is_saved_in_few_writes(spark, scratch, monkeypatch):
    saved = []
    monkeypatch.setattr(incremental, "write_marker", lambda spark, path, text: (saved.append(text), write_marker(spark, path, text)))
    row = lambda run: (run, dt.datetime(2026, 3, 1), "f", "abc", "2026-02-10", "2", "2", "2", str(run % 97), None, "7")
    runs = [20260211, *range(20260210070000, 20260210070000 + 3000)]  # made-up pulls of one stock
    ingest = FeedIngest(spark, f"{scratch}/i")
    assert sorted(ingest.apply(as_instant(landed_rows(spark, [row(r) for r in runs]), "received_at"))) == runs
    assert len(saved) < 100 and saved[-1].endswith(" 3001")
    assert FeedIngest(spark, f"{scratch}/i").applied_runs().count() == 3001
    assert [r.close for r in ingest.current_prices().collect()] == [96.0]


def test_reloading_a_window_leaves_other_months_alone(spark, scratch, monkeypatch):
    stored = [(dt.date(2026, m, d), t, *[1.0] * 4, 5, None, None) for m, d in [(1, 31), (2, 3), (2, 20), (3, 1)] for t in ("ABC", "old ")]
    stored += [(None, "x", *[float("nan")] * 4, None, None, None), stored[0]]
    table = MonthlyTable(spark, f"{scratch}/t", PRICE_SCHEMA)
    table.store(prices(spark, stored))
    before = table.folders()
    row = lambda day, close: (1, dt.datetime(2026, 3, 1), "f", "abc", day, "2", "2", "2", close, None, "7")
    landed = as_instant(landed_rows(spark, [row("2026-02-10", "2.5"), row("2026-02-20", "3"), row("2026-03-01", "9"), row("2026-02-11", "-")]), "received_at")
    reload_price_window(table, landed, "2026-02-02", "2026-02-21")
    new = [(dt.date(2026, 2, d), "ABC", 2.0, 2.0, 2.0, c, 7, None, 7 * c) for d, c in [(10, 2.5), (20, 3.0)]]
    expected = canonical_rows([r for r in stored if r[0] is None or r[0].month != 2] + new)
    assert canonical_rows([tuple(r) for r in table.read().collect()]) == expected
    assert {m for m, f in table.folders().items() if before[m] != f} == {"2026-02"}
    reload_price_window(table, landed, "2026-02-02", "2026-02-21")
    assert canonical_rows([tuple(r) for r in table.read().collect()]) == expected
    with pytest.raises(ValueError, match="nothing new"):
        reload_price_window(table, landed, "2026-01-01", "2026-02-01")
    monkeypatch.setattr("eodlake.sources.monthly.commit_version", lambda *a: 1 / 0)  # stopped before the switch
    with pytest.raises(ZeroDivisionError):
        reload_price_window(table, landed, "2026-03-01", "2026-03-02")
    assert canonical_rows([tuple(r) for r in table.read().collect()]) == expected


def test_extending_sma_equals_full_history(spark, data_root, scratch):
    prices = read_prices(spark, f"{data_root}/sf0.01")
    extended = extend_sma200(prices, scratch, cutoff="2024-06-01")
    assert same_rows(extended, indicators.sma200(prices))
    first = canonical_rows([tuple(r) for r in extended.collect()])
    rerun = extend_sma200(prices, scratch, cutoff="2024-06-01")
    assert canonical_rows([tuple(r) for r in rerun.collect()]) == first
