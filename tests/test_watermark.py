"""Watermarked daily city revenue: every line is emitted once, still open, late or undated."""

import datetime as dt
import os
import time
from collections import Counter

from tiffin.streaming import orders as S
from tiffin.tables import RAW_SCHEMAS

AS_OF = dt.date(2021, 1, 1)

# Made-up export pieces.  Blank dates stand in each; the third brings a row for a day closed long before.
PIECES = [
    ["2020-01-01", "2020-01-02", None, "2020-01-30", "2020-01-01"],
    ["2020-01-29", " ", "2020-02-20", "02/01/2020"],
    ["2020-01-05", "2020-02-19", "2020-03-15", None],
    ["2020-03-16", ""],
]


def test_every_line_is_accounted_for(spark, tmp_path):
    src = tmp_path / "incoming"
    restaurants = spark.createDataFrame([(1, "Alpha")], "id bigint, city string")
    start = time.time() - 3600
    for i, dates in enumerate(PIECES):
        rows = [(10 * i + k, date, 1, 10, "INR", 5, 1) for k, date in enumerate(dates)]
        spark.createDataFrame(rows, RAW_SCHEMAS["raw_orders"]).coalesce(1).write.parquet(str(src / f"p{i}"))
        for name in os.listdir(src / f"p{i}"):
            os.utime(src / f"p{i}" / name, (start + 60 * i, start + 60 * i))
    out = str(tmp_path / "out")

    def run(trigger):
        stream = S.dated_lines(S.order_stream(spark, f"{src}/*", max_files_per_trigger=1))
        located = S.with_city(S.cleaned_order_stream(stream, AS_OF), restaurants)
        return S.daily_city_revenue_closing(located, out, str(tmp_path / "ckpt"), 7, trigger)

    first = run({"processingTime": "1 second"})
    first.processAllAvailable()
    first.stop()
    run({"availableNow": True}).awaitTermination()
    rows = S.closed_days(spark, out).collect()
    got = {r.order_date.isoformat(): r.order_lines for r in rows}
    assert len(rows) == len(got)  # a restart repeats nothing
    late, still_open = {"2020-01-05"}, {"2020-03-15", "2020-03-16"}
    dated = Counter(d for dates in PIECES for d in dates if d and d[:2] == "20")
    assert got == {d: n for d, n in dated.items() if d not in late | still_open}
