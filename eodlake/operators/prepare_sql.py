"""DuckDB check SQL for reading, coercing, cutting and selecting the price panel."""

from eodlake.operators.sql_fragments import nn

_COERCED = f"""SELECT date, upper(ticker) AS ticker, {nn('open')} AS open, {nn('high')} AS high, {nn('low')} AS low,
       {nn('close')} AS close, volume, {nn('adjusted_close')} AS adjusted_close, {nn('traded_value')} AS traded_value
FROM eod_prices"""

COERCE_PANEL_SQL = f"""SELECT * FROM ({_COERCED}) WHERE date IS NOT NULL AND ticker IS NOT NULL AND close IS NOT NULL"""

READ_TABLE_SQL = """SELECT date, ticker, open, high, low, close, volume, adjusted_close, traded_value FROM eod_prices"""

CLIP_DATES_SQL = """SELECT date, ticker, open, high, low, close, volume, adjusted_close, traded_value
FROM eod_prices WHERE date >= DATE '2014-01-01'"""

SELECT_UNIVERSE_SQL = """SELECT date, ticker, open, high, low, close, volume, adjusted_close, traded_value
FROM eod_prices e
WHERE upper(trim(e.ticker)) IN (SELECT upper(trim(ticker)) FROM universe_members WHERE list_name = 'research' AND ticker IS NOT NULL)"""

STATEMENTS = {
    "bucketed_prices": _COERCED,
    "coerce_panel": COERCE_PANEL_SQL,
    "read_table": READ_TABLE_SQL,
    "write_table": READ_TABLE_SQL,
    "clip_dates": CLIP_DATES_SQL,
    "select_universe": SELECT_UNIVERSE_SQL,
}
