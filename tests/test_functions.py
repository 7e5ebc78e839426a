"""Column helpers against NumPy and pandas on generated values."""

import math

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from eodlake.functions.expressions import div, parse_decimal, parse_iso_date, rnd
from eodlake.operators.ranking import percentile

finite = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(finite, finite), min_size=1, max_size=200))
def test_rounding_and_division_match_numpy(spark, pairs):
    pairs = pairs + [(0.0, 0.0), (1.5, 0.0), (-2.0, 0.0), (0.125, 8.0)]
    df = spark.createDataFrame(pairs, "a double, b double")
    rows = df.select("a", "b", rnd("a", 4).alias("r4"), rnd("a", 2).alias("r2"), div("a", "b").alias("q")).collect()
    for r in rows:
        assert r.r4 == np.rint(r.a * 1e4) / 1e4
        assert r.r2 == np.rint(r.a * 1e2) / 1e2
        if r.b != 0:
            assert r.q == r.a / r.b
        elif r.a == 0:
            assert r.q is None
        else:
            assert math.isinf(r.q) and (r.q > 0) == (r.a > 0)


def test_percentile_matches_average_rank(spark):
    rng = np.random.default_rng(7)
    frame = pd.DataFrame({"g": rng.integers(0, 20, 3000), "v": rng.integers(0, 15, 3000).astype(float)})
    frame.loc[::97, "v"] = np.inf  # infinite values rank as the largest
    expected = frame.groupby("g")["v"].rank(method="average", pct=True)
    df = spark.createDataFrame(frame.reset_index().rename(columns={"index": "i"}))
    got = df.select("i", percentile("v", "g").alias("p")).toPandas().set_index("i").sort_index()["p"]
    assert np.allclose(got.to_numpy(), expected.to_numpy(), rtol=0, atol=1e-12)


def test_text_parsing_accepts_only_decimals_and_real_days(spark):
    # Made-up provider text values, including the junk forms a feed delivers.
    values = [("1.5", "2020-02-29"), (" 43.53329849243164 ", " 2021-01-05 "), ("nan", "2021-02-29"), ("N/A", "bad"),
              ("-", "31/12/2019"), ("", ""), ("123400.0", "2021-1-05"), ("1e3", None), ("0x10", "2021-13-01")]
    df = spark.createDataFrame(values, "x string, d string")
    got = [(r.x, r.d) for r in df.select(parse_decimal("x").alias("x"), parse_iso_date("d").alias("d")).collect()]
    assert [g[0] for g in got] == [1.5, 43.53329849243164, None, None, None, None, 123400.0, 1000.0, None]
    assert [str(g[1]) if g[1] else None for g in got] == ["2020-02-29", "2021-01-05", None, None, None, None, None, None, None]
