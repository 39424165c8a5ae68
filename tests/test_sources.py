"""CSV, zip archive and Parquet round trips on the shared test data."""

import io
import os
import zipfile

import pytest
from tiffin.sources.archive import any_archive_holds, zip_csv_scan
from tiffin.sources.csv import csv_scan
from tiffin.sources.raw import read_raw
from tiffin.tables import RAW_SCHEMAS

WRITE = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", sorted(RAW_SCHEMAS))
def test_csv_round_trip(spark, data_dir, tmp_path, name):
    src = read_raw(spark, os.path.join(data_dir, "odd"), name)
    path = str(tmp_path / name)
    src.repartition(3).write.options(**WRITE).csv(path)
    back = csv_scan(spark, path, RAW_SCHEMAS[name])
    a, b = _bag(src), _bag(back)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert repr(x) == repr(y)


def test_csv_short_long_and_bad_lines(spark, tmp_path):
    path = tmp_path / "t.csv"
    # Made-up lines: short, long, unparsable number, quoted empty text.
    path.write_text('h1,h2,h3\n1,a\n2,b,c,d\nx,"",e\n', encoding="utf-8")
    got = [tuple(r) for r in csv_scan(spark, str(path), "a bigint, b string, c string").collect()]
    assert got == [(1, "a", None), (2, "b", "c"), (None, "", "e")]


def test_zip_archives_give_the_csv_rows(spark, data_dir, tmp_path):
    src = read_raw(spark, os.path.join(data_dir, "sf0.001"), "raw_orders")
    csv_dir = str(tmp_path / "csv")
    src.repartition(3).write.options(**WRITE).csv(csv_dir)
    zips = tmp_path / "zips"
    zips.mkdir()
    parts = sorted(p for p in os.listdir(csv_dir) if p.endswith(".csv"))
    for i, part in enumerate(parts):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as archive:
            archive.writestr("readme.txt", "not data\n")
            archive.write(os.path.join(csv_dir, part), "orders.csv")
        (zips / f"piece{i}.zip").write_bytes(buf.getvalue())
    before = sorted(os.listdir(zips))
    got = zip_csv_scan(spark, str(zips), "orders.csv", RAW_SCHEMAS["raw_orders"], batch_lines=100)
    assert _bag(got) == _bag(csv_scan(spark, csv_dir, RAW_SCHEMAS["raw_orders"])) == _bag(src)
    assert sorted(os.listdir(zips)) == before


def test_archive_above_two_gib(spark, tmp_path):
    path = tmp_path / "large export.zip"
    with open(path, "wb") as file:
        file.truncate(5 << 30)  # a hole before the archive, as in self-extracting ones; takes no space on disk
    with zipfile.ZipFile(path, "a", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.csv", "n,t\n1,x\n2,\n")
    assert path.stat().st_size > 5 << 30
    assert any_archive_holds(spark, str(tmp_path), "a.csv") and not any_archive_holds(spark, str(tmp_path), "b.csv")
    assert [tuple(r) for r in zip_csv_scan(spark, str(tmp_path), "a.csv", "n int, t string").collect()] == [(1, "x"), (2, None)]
