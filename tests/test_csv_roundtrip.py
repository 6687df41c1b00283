"""Report CSV files read back exactly, one headerless part file, largest first."""

import glob
import os

from trendlens.sources.csv_reports import export_csv, export_csv_per_group, read_csv_report

# Made-up terms chosen to break naive CSV handling.
TERMS = [
    ("THE,", 9),
    ('MID"DLE', 8),
    ("ZIKA\nEBOLA", 7),
    ("  edge  ", 6),
    ("STRASSE ❤️ كسساص", 5),
    ("", 4),
    ('"', 3),
    ("a\r\nb", 2),
    ("tab\there", 2),
]


def test_report_round_trip(spark, tmp_path):
    df = spark.createDataFrame(TERMS, "word STRING, total BIGINT")
    out = str(tmp_path / "report")
    export_csv(df, out)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    raw = open(parts[0], "rb").read()
    assert not raw.startswith(b"word")
    back = [tuple(r) for r in read_csv_report(spark, out, "word STRING, total BIGINT").collect()]
    assert back == sorted(TERMS, key=lambda t: (-t[1], t[0]))
    assert raw.decode("utf-8").count("\n") >= len(TERMS)
    assert b"\r\n" not in raw.replace(b"a\r\nb", b"")


def test_one_file_per_anchor(spark, tmp_path):
    rows = [("2025-10-31 14:00:00", "FLU", 3), ("2025-10-31 14:00:00", "ZIKA", 5), ("2025-11-01 14:00:00", "TRUMP", 1)]
    df = spark.createDataFrame(rows, "as_of STRING, keyword STRING, total BIGINT")
    from pyspark.sql import functions as F

    out = str(tmp_path / "by_day")
    export_csv_per_group(df, out, "as_of", [F.desc("total"), F.asc("keyword")])
    folders = sorted(d for d in os.listdir(out) if d.startswith("as_of="))
    assert len(folders) == 2
    for d in folders:
        assert len(glob.glob(os.path.join(out, d, "part-*"))) == 1
    first = open(glob.glob(os.path.join(out, folders[0], "part-*"))[0], encoding="utf-8").read().splitlines()
    assert first == ['"ZIKA","5"', '"FLU","3"']
