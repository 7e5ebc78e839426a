"""Streaming jobs on landed files: restarts resume, late and repeated rows are applied once."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from eodlake.operators import adjustments, feed
from eodlake.sources.storage import write_marker
from eodlake.streaming import cluster_stream, regime_state, state
from eodlake.streaming import feed_stream as fs
from helpers import feed as landed_rows
from sql_compare import canonical_rows

T0 = dt.datetime(2021, 3, 1, 2, 0)


def _land(spark, rows, path):
    landed_rows(spark, rows).write.parquet(path)


def _rows(ticker, closes, run_day0=0, delay=0, bump=0.0):
    # Made-up daily deliveries: one row per session, landing the day after (plus ``delay``).
    out = []
    for i, c in enumerate(closes):
        session = dt.date(2021, 3, 1) + dt.timedelta(days=i)
        received = T0 + dt.timedelta(days=i + 1 + delay)
        run = int(received.strftime("%Y%m%d"))
        out.append((run, received, f"daily_{run}.csv", ticker, session.isoformat(), str(c), str(c * 1.1),
                    str(c * 0.9), str(c + bump), None, "1000"))
    return out


def test_prices_and_alerts_survive_restart_and_late_revisions(spark, scratch):
    first = _rows("AAA", [100.0, 101.0, 102.0, 150.0, 103.0]) + _rows("BBB", [10.0, 10.0, 10.0])
    _land(spark, first, f"{scratch}/land/f1")
    fs.run_to_end(fs.stream_suspicious_move_alerts(spark, f"{scratch}/land/*", f"{scratch}/out"))
    alerts = fs.read_alerts(spark, f"{scratch}/out/alerts")
    assert {r.date.day for r in alerts.collect()} == {4, 5}
    # A late revision of session 4 (back to normal) withdraws both alerts; a junk row is quarantined.
    late = _rows("AAA", [100.0, 101.0, 102.0, 102.5], delay=9)[3:]
    junk = [(20210320, T0 + dt.timedelta(days=19), "daily_20210320.csv", "AAA", "bad", "1", "1", "1", "1", None, "1")]
    _land(spark, late + junk + first[:2], f"{scratch}/land/f2")
    fs.run_to_end(fs.stream_suspicious_move_alerts(spark, f"{scratch}/land/*", f"{scratch}/out"))
    assert fs.read_alerts(spark, f"{scratch}/out/alerts").count() == 0
    everything = landed_rows(spark, first + late + junk + first[:2])
    streamed = fs.read_stream_prices(spark, f"{scratch}/out/prices")
    expected = feed.build_price_panel(everything)
    assert canonical_rows([tuple(r) for r in streamed.collect()]) == canonical_rows([tuple(r) for r in expected.collect()])
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine").select("reasons").collect()
    assert [r.reasons for r in quarantined] == ["bad_date"]
    log = spark.read.parquet(f"{scratch}/out/alert_log").drop("batch_id")
    raised = log.filter(F.col("action") == "raised").drop("action")
    withdrawn = log.filter(F.col("action") == "withdrawn").drop("action")
    # No alert is left, so every raised alert was withdrawn exactly once.
    assert withdrawn.count() >= 2
    assert raised.exceptAll(withdrawn).count() == 0 and withdrawn.exceptAll(raised).count() == 0


def test_intraday_polls_and_supersession(spark, scratch):
    polls = []
    for k, close in enumerate([50.0, 51.0, 52.0]):
        at = dt.datetime(2021, 3, 2, 7 + k)
        polls.append((int(at.strftime("%Y%m%d%H%M%S")), at, "intraday_poll_aaa.csv", "AAA", "2021-03-02",
                      "50", "53", "49", str(close), None, str(100 * (k + 1))))
    _land(spark, polls[:2], f"{scratch}/land/p1")
    fs.run_to_end(fs.stream_intraday_latest_bar(spark, f"{scratch}/land/*", f"{scratch}/out"))
    _land(spark, polls[2:] + _rows("AAA", [52.5, 52.6]), f"{scratch}/land/p2")
    fs.run_to_end(fs.stream_intraday_latest_bar(spark, f"{scratch}/land/*", f"{scratch}/out"))
    rows = fs.read_intraday(spark, f"{scratch}/out").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.close, r.volume, r.polls, r.superseded) == (52.0, 300, 3, True)


def test_regime_stream_equals_batch(spark, scratch):
    rows = []
    for t, drift in [("AAA", 0.001), ("BBB", -0.0005), ("CCC", 0.0002)]:
        closes = [round(100 * (1 + drift) ** i, 4) for i in range(230)]
        rows += _rows(t, closes)
    _land(spark, rows[:300], f"{scratch}/land/a")
    fs.run_to_end(fs.stream_market_regime(spark, f"{scratch}/land/*", f"{scratch}/out"))
    _land(spark, rows[300:], f"{scratch}/land/b")
    fs.run_to_end(fs.stream_market_regime(spark, f"{scratch}/land/*", f"{scratch}/out"))
    # A late revision deep into one history is recomputed from a bounded look-back.
    late = _rows("AAA", [round(100 * 1.001 ** i, 4) for i in range(226)], delay=30, bump=5.0)[225:]
    _land(spark, late, f"{scratch}/land/c")
    fs.run_to_end(fs.stream_market_regime(spark, f"{scratch}/land/*", f"{scratch}/out"))
    rows = rows + late
    from eodlake.operators import indicators, regime

    bars = feed.build_price_panel(landed_rows(spark, rows))
    expected = regime.market_regime(bars)
    got = fs.read_regime(spark, f"{scratch}/out")
    assert canonical_rows([tuple(r) for r in got.collect()]) == canonical_rows([tuple(r) for r in expected.collect()])
    assert adjustments.suspicious_moves(bars).count() == 0


def test_replayed_and_interrupted_batches_lose_nothing(spark, scratch):
    root = f"{scratch}/prices"
    first = landed_rows(spark, _rows("AAA", [1.0, 2.0]) + _rows("BBB", [5.0]))
    second = landed_rows(spark, _rows("AAA", [1.0, 3.0], delay=5))
    fs.upsert_price_batch(first, root, 0)
    fs.upsert_price_batch(second, root, 1)
    expected = canonical_rows([tuple(r) for r in fs.read_stream_prices(spark, root).collect()])
    assert len(expected) == 3
    fs.upsert_price_batch(second, root, 1)
    assert canonical_rows([tuple(r) for r in fs.read_stream_prices(spark, root).collect()]) == expected
    # a write that was cut off has no success marker, so its rows do not count
    fs.read_stream_prices(spark, root).limit(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{root}/batch_id=2/month=2021-03-01")
    assert canonical_rows([tuple(r) for r in fs.read_stream_prices(spark, root).collect()]) == expected


def test_a_later_end_lets_newer_bars_in(spark, scratch):
    late = [(20270105, dt.datetime(2027, 1, 5), "daily_20270105.csv", "AAA", "2027-01-04", "1", "1", "1", "1", None, "1")]
    fs.upsert_price_batch(landed_rows(spark, late), f"{scratch}/p", 0, end="2028-01-01")
    assert fs.read_stream_prices(spark, f"{scratch}/p").count() == 1


def test_clusters_are_reported_when_closed_and_corrected_by_late_bars(spark, scratch):
    def advance(rows, name):
        _land(spark, rows, f"{scratch}/land/{name}")
        fs.run_to_end(cluster_stream.stream_move_clusters(spark, f"{scratch}/land/*", f"{scratch}/out", gap=2))
        reports = spark.read.parquet(f"{scratch}/out/reports").drop("batch_id").groupBy("action").count().collect()
        return cluster_stream.read_clusters(spark, f"{scratch}/out").orderBy("date"), {r["action"]: r["count"] for r in reports}

    closes = [100.0, 150.0, 150.0, 200.0, 200.0, 200.0, 300.0, 300.0]
    found, reports = advance(_rows("AAA", closes[:5]), "f1")
    assert [(r.trading_index, r.cluster_id, r.cluster_size, r.closed) for r in found.collect()] == [(1, 0, 2, False), (3, 0, 2, False)]
    assert reports == {}
    found, reports = advance(_rows("AAA", closes)[5:], "f2")
    assert [(r.trading_index, r.cluster_id, r.closed) for r in found.collect()] == [(1, 0, True), (3, 0, True), (6, 1, False)]
    assert reports == {"closed": 2}
    # a late bar before all others moves every later session by one place
    late = [(20210401, T0 + dt.timedelta(days=31), "daily_20210401.csv", "AAA", "2021-02-25", "90", "99", "80", "100", None, "5")]
    found, reports = advance(late, "f3")
    assert [(r.trading_index, r.closed) for r in found.collect()] == [(2, True), (4, True), (7, False)]
    assert reports == {"closed": 4, "withdrawn": 2}
    bars = fs.read_stream_prices(spark, f"{scratch}/out/prices")
    expected = adjustments.move_clusters(bars, cluster_window=2)
    assert canonical_rows([tuple(r) for r in found.drop("closed").collect()]) == canonical_rows([tuple(r) for r in expected.collect()])


def test_state_stays_small_and_survives_cut_off_writes(spark, scratch):
    root = f"{scratch}/prices"
    for number in range(7):
        rows = _rows("AAA", [1.0 + number, 2.0], delay=number) + _rows(f"T{number}", [5.0])
        fs.upsert_price_batch(landed_rows(spark, rows), root, number)
    expected = canonical_rows([tuple(r) for r in fs.read_stream_prices(spark, root).collect()])
    assert len(expected) == 9
    assert len(state._manifests(spark, root)) == state.KEPT_MANIFESTS
    assert len(list(Path(root).glob("batch_id=*/month=*"))) == state.KEPT_MANIFESTS
    # a manifest that was cut off, and with it the rows it would have named, does not count
    write_marker(spark, f"{root}/_manifests/7.json", '{"month=2021')
    assert canonical_rows([tuple(r) for r in fs.read_stream_prices(spark, root).collect()]) == expected
    fs.upsert_price_batch(landed_rows(spark, _rows("T9", [5.0])), root, 7)
    assert fs.read_stream_prices(spark, root).count() == 10


def test_only_sessions_next_to_a_change_are_judged_again(spark):
    bars = [("AAA", dt.date(2021, m, 1), c, 10, dt.date(2021, m, 1)) for m, c in [(1, 10.0), (5, 20.0), (6, 20.0), (7, 40.0), (8, 90.0)]]
    bars += [("BBB", dt.date(2021, 1, 1), 1.0, 10, dt.date(2021, 1, 1))]
    prices = spark.createDataFrame(bars, "ticker string, date date, close double, volume long, month date")
    changed = spark.createDataFrame([("AAA", dt.date(2021, 5, 1)), ("BBB", dt.date(2021, 1, 1))], "ticker string, date date")
    moves, keys = fs.alerts_of_changes(prices, changed, 0.15)
    assert {(r.ticker, r.date.month) for r in keys.collect()} == {("AAA", 5), ("AAA", 6), ("BBB", 1)}
    assert [(r.date.month, r.previous_close, r.close, r.daily_return) for r in moves.collect()] == [(5, 10.0, 20.0, 1.0)]


def test_rows_are_sorted_into_bars_and_rejects_in_one_pass(spark):
    rows = _rows("AAA", [1.0, 2.0]) + _rows("aaa ", [1.5], delay=3)
    junk = (20210320, T0, "daily_20210320.csv", " ", "2021-02-30", "1", "x", "1", "1", None, "1")  # made up for the test
    landed = landed_rows(spark, [*rows, junk, junk])
    found = feed.sort_out(landed)
    same = lambda a, b: canonical_rows([tuple(r) for r in a.collect()]) == canonical_rows([tuple(r) for r in b.collect()])
    assert same(feed.rejected_rows(found), feed.quarantine_feed_rows(landed)) and feed.rejected_rows(found).count() == 2
    assert same(feed.finalize_bars(feed.candidates_within(found)), feed.build_price_panel(landed))
    assert feed.candidates_within(found, end="2021-03-02").count() == 1


def test_only_sessions_since_the_first_change_are_searched_for_moves(spark):
    closes = [1.0, 2.0, 2.0, 2.0, 4.0, 4.0, 8.0]
    bars = [("AAA", dt.date(2021, 3, i + 1), c, 10) for i, c in enumerate(closes)] + [("BBB", dt.date(2021, 3, 1), 1.0, 10)]
    prices = spark.createDataFrame(bars, "ticker string, date date, close double, volume long")
    changed = spark.createDataFrame([("AAA", dt.date(2021, 3, 5)), ("AAA", dt.date(2021, 3, 7)), ("BBB", dt.date(2021, 3, 1))], "ticker string, date date")
    changes = cluster_stream.ticker_changes(prices, changed)
    assert {(r.ticker, r.n_before, r.sessions) for r in changes.collect()} == {("AAA", 4, 7), ("BBB", 0, 1)}
    moves = cluster_stream.moves_of_changes(prices, changes, 0.15).orderBy("date").collect()
    assert [(r.date.day, r.trading_index, r.daily_return) for r in moves] == [(5, 4, 1.0), (7, 6, 1.0)]


def test_prices_are_not_shuffled_to_find_the_context_of_a_change(spark):
    month = dt.date(2021, 3, 1)
    bars = [("AAA", dt.date(2021, 3, i), 1.0, 10, month) for i in range(1, 9)] + [("BBB", dt.date(2021, 3, 8), 1.0, 10, month)]
    prices = spark.createDataFrame(bars, "ticker string, date date, close double, volume long, month date")
    starts = spark.createDataFrame([("AAA", dt.date(2021, 3, 7), dt.date(2021, 3, 8))], "ticker string, d0 date, d1 date")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near = regime_state.context(prices, starts, window=3, lookback_days=3)
        top = near._jdf.queryExecution().sparkPlan().toString().splitlines()
        assert next(line for line in top if "Join" in line).strip().startswith(("BroadcastHashJoin", "+- BroadcastHashJoin"))
        assert sorted((r.ticker, r.date.day) for r in near.collect()) == [("AAA", d) for d in (4, 5, 6, 7, 8)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_months_without_alerts_are_not_written_anew(spark, scratch):
    for name, rows in (("f1", _rows("AAA", [1.0, 2.0])), ("f2", _rows("BBB", [1.0, 1.0]))):
        _land(spark, rows, f"{scratch}/land/{name}")
        fs.run_to_end(fs.stream_suspicious_move_alerts(spark, f"{scratch}/land/*", f"{scratch}/out"))
    assert [(r.ticker, r.daily_return) for r in fs.read_alerts(spark, f"{scratch}/out/alerts").collect()] == [("AAA", 1.0)]
    # the micro-batches of the second delivery touch the same month, but no alert of it
    assert len(list(Path(f"{scratch}/out/alerts").glob("batch_id=*"))) == 1


def test_a_daily_bar_can_land_before_its_polls(spark, scratch):
    at = dt.datetime(2021, 3, 1, 9)
    poll = (int(at.strftime("%Y%m%d%H%M%S")), at, "intraday_poll_aaa.csv", "AAA", "2021-03-01", "1", "1", "1", "7", None, "5")
    for name, rows in (("f1", _rows("AAA", [1.0])), ("f2", [poll])):
        _land(spark, rows, f"{scratch}/land/{name}")
        fs.run_to_end(fs.stream_intraday_latest_bar(spark, f"{scratch}/land/*", f"{scratch}/out"))
    assert [(r.close, r.polls, r.superseded) for r in fs.read_intraday(spark, f"{scratch}/out").collect()] == [(7.0, 1, True)]
    assert not Path(f"{scratch}/out/_checkpoint/state").exists()  # no key is held in the executors' memory
