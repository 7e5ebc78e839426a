"""Every batch analytic equals its DuckDB check statement over the stored tables."""

import pytest

from eodlake.operators.sql_checks import statements
from eodlake.plans import from_tables
from sql_compare import compare, duck_connection

STREAMS = {"stream_feed_to_prices", "stream_suspicious_move_alerts", "stream_market_regime", "stream_intraday_latest_bar",
           "stream_move_clusters"}
FUNCTIONS = {"read_table": "read_table_query"}
BATCH = sorted(n for n in statements() if n not in STREAMS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_matches_check_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    fn = getattr(from_tables, FUNCTIONS.get(name, name))
    ok, message = compare(fn(spark, data_dir), duck_connection(data_dir), statements()[name])
    assert ok, message
