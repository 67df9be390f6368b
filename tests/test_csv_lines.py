"""CSV records rebuilt from delivered lines, checked against Python's csv reader."""

from __future__ import annotations

import csv
import io
import os

import pandas as pd
import pytest

from kpiloom.sources import csv_lines, ingest, raw
from tests.conftest import data_dir


def brute_force(lines: pd.DataFrame, feed: str) -> list[dict]:
    """Every data record of ``feed`` as {column: text}, parsed file by file with the csv module."""
    out = []
    for path, part in lines[lines.feed == feed].groupby("file_path"):
        text = "\n".join(part.sort_values("line_number")["line"])
        rows = list(csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL))
        names = [n.lstrip("\ufeff").strip(" ") for n in rows[0]]
        for row in rows[1:]:
            if not row:
                continue
            out.append({n: (row[i] if i < len(row) else None) for i, n in enumerate(names)})
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_tables_match_csv_reader(spark, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip("no test tables")
    lines_pd = pd.read_parquet(os.path.join(path, "feed_lines.parquet"))
    lines = raw.read_table(spark, path, raw.FEED_LINES)
    for feed in sorted(lines_pd.feed.unique()):
        expected = brute_force(lines_pd, feed)
        got = ingest.raw_feed(spark, lines, feed).drop("_ingest_ts", "_source_file")
        cols = got.columns
        exp = sorted((tuple(r.get(c) for c in cols) for r in expected), key=repr)
        act = sorted((tuple(r) for r in got.collect()), key=repr)
        assert act == exp, feed


def test_quoting_edge_cases_across_blocks(spark):
    # made-up delivery: BOM, padded header names, quoted commas, doubled quotes,
    # a field spanning three lines, empty lines, a quoted empty field and a repeated record
    lines = [
        "\ufeffid , note,amount",
        '1,"a, b",10',
        '2,"he said ""hi""',
        "and left",
        '",20',
        "",
        '3,"",',
        '3,"",',
        "",
    ]
    rows = [("f", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, line_number bigint, line string")
    for block in (2, 3, 1 << 16):
        recs = csv_lines.records(df, block=block)
        data = recs.filter("record_number IS NOT NULL").orderBy("record_number")
        got = [(r.record_number, r.record_line) for r in data.collect()]
        assert got == [(1, 2), (2, 3), (3, 7), (4, 8)], block
    headers, data = csv_lines.parse(df)
    assert headers.first()["names"] == ["id", "note", "amount"]
    bound = csv_lines.bind(headers, data, ["id", "note", "amount"]).orderBy("record_number").collect()
    assert [(r.id, r.note, r.amount) for r in bound] == [
        ("1", "a, b", "10"),
        ("2", 'he said "hi"\nand left\n', "20"),
        ("3", "", None),
        ("3", "", None),
    ]


def test_values_bind_by_header_name(spark):
    rows = [("a", 1, "k,v"), ("a", 2, "1,x"), ("b", 1, "v,k,n"), ("b", 2, "y,2,new")]
    df = spark.createDataFrame(rows, "file_path string, line_number bigint, line string")
    headers, data = csv_lines.parse(df)
    got = sorted(tuple(r)[2:] for r in csv_lines.bind(headers, data, ["k", "v", "n"]).collect())
    assert got == [("1", "x", None), ("2", "y", "new")]


def test_repeated_header_name_keeps_first_field(spark):
    # made-up delivery whose header names one column twice
    rows = [("a", 1, "k,v,k"), ("a", 2, "1,x,2")]
    df = spark.createDataFrame(rows, "file_path string, line_number bigint, line string")
    headers, data = csv_lines.parse(df)
    got = [tuple(r)[2:] for r in csv_lines.bind(headers, data, ["k", "v"]).collect()]
    assert got == [("1", "x")]
