"""Loading daily history from a dump's data block and from vendor CSV files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from quantfold.sources.history import read_copy_dump, read_daily_history_csv
from quantfold.sources.schemas import DAILY_BARS


def test_copy_dump_keeps_only_the_data_block(spark):
    # A made-up dump: SQL around a tab-separated block, with a NULL volume and a bad number.
    text = "\n".join([
        "SET statement_timeout = 0;",
        "CREATE TABLE prices (symbol text, trade_date date);",
        "COPY public.prices (symbol, trade_date, open, high, low, close, adj_close, volume) FROM stdin;",
        "AAA-USD\t2024-01-01\t10\t11\t9\t10.5\t10.5\t100",
        "AAA-USD\t2024-01-02\t10.5\t12\t10\t11\t11\t\\N",
        "AAA-USD\t2024-01-03\tx\t12\t10\t11\t11\t5",
        "\\.",
        "ALTER TABLE prices OWNER TO someone;",
    ])
    path = os.path.join(tempfile.mkdtemp(prefix="dump-"), "dump.sql")
    with open(path, "w") as f:
        f.write(text)
    rows = sorted(read_copy_dump(spark, path, DAILY_BARS).collect(), key=lambda r: r.trade_date)
    assert [r.trade_date for r in rows] == [dt.date(2024, 1, d) for d in (1, 2, 3)]
    assert rows[0].close == 10.5 and rows[1].volume is None and rows[2].open is None


def test_vendor_csv_becomes_daily_bars(spark):
    # Made-up vendor rows with extra columns the loader drops.
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "hist.csv")
    with open(path, "w") as f:
        f.write("Date,Open,High,Low,Close,Volume,Dividends\n2024-01-01,10,11,9,10.5,100,0\n"
                "2024-01-02,10.5,12,10,11,,0\n")
    df = read_daily_history_csv(spark, path, "AAA-USD")
    assert df.columns == [f.name for f in DAILY_BARS.fields]
    rows = sorted(df.collect(), key=lambda r: r.trade_date)
    assert rows[0].adj_close == rows[0].close == 10.5 and rows[1].volume is None
    assert {r.symbol for r in rows} == {"AAA-USD"}
