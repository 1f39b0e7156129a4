"""CSV content parsing against Python's csv module, and lossless write/read."""

import csv
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from textloom.functions.text import MISSING_TOKENS
from textloom.sources.csv_content import (
    parse_labelled_files,
    parse_test_files,
    read_csv_folder,
    read_text_csv,
    require_no_rejects,
    write_text_csv,
)

# Files made up for the test: quoting, line breaks, BOM, ragged records,
# reordered headers, missing tokens and a file without a label column.
FILES = [
    ("a.csv", "train", 'text,label,source\r\n"x, ""quoted""\r\nline",cls,web\r\nplain,NA,\r\n\r\n  spaced  ,cls,web\r\n'),
    ("b.csv", "dev", '﻿label,text\n"Abc","multi\nline\ntext"\nx,y,z\n"",null\n" abc",«ok»'),
    ("c.csv", "train", "text,class\nfoo,bar\n"),
    ("d.csv", "train", 'text,label\n"a""b",c\nshort\n'),
]


def brute_force(files):
    out, quarantined = [], 0
    for name, kind, content in files:
        if content.startswith("﻿"):
            content = content[1:]
        recs = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        header = recs[0]
        if "text" not in header or "label" not in header:
            continue
        for i, rec in enumerate(recs[1:], 1):
            if len(rec) != len(header):
                quarantined += 1
                continue
            d = dict(zip(header, rec))

            def val(k, d=d):
                return None if k not in d or d[k] in MISSING_TOKENS else d[k]

            out.append((name, kind, i, val("text"), val("label"), val("source")))
    return sorted(out, key=repr), quarantined


def test_parse_matches_python_csv(spark):
    files = spark.createDataFrame(FILES, "file_name string, kind string, content string")
    parsed = parse_labelled_files(files)
    got = sorted((tuple(r) for r in parsed.rows.select("file_name", "kind", "record_no", "text", "label", "source").collect()), key=repr)
    want, quarantined = brute_force(FILES)
    assert got == want
    assert parsed.quarantine.count() == quarantined == 2
    rejected = parsed.rejected.collect()
    assert [(r["file_name"], r["missing"]) for r in rejected] == [("c.csv", ["label"])]
    with pytest.raises(ValueError, match="label"):
        require_no_rejects(parsed)


def test_test_files_need_id_and_text(spark):
    files = spark.createDataFrame(
        [("t1.csv", "id,text\n1,hello\n,empty id\nx7,bad id\n"), ("t2.csv", "row,text\n1,a\n")],
        "file_name string, content string",
    )
    parsed = parse_test_files(files)
    got = sorted((r["record_no"], r["id"], r["text"]) for r in parsed.rows.collect())
    assert got == [(1, 1, "hello"), (2, None, "empty id"), (3, None, "bad id")]
    assert [r["missing"] for r in parsed.rejected.collect()] == [["id"]]


def test_folder_of_files_reads_like_the_table(spark):
    folder = tempfile.mkdtemp(prefix="csv-folder-")
    for name, _, content in FILES:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    files = read_csv_folder(spark, folder).withColumn("kind", F.lit("train"))
    got = parse_labelled_files(files).rows.count()
    assert got == len(brute_force(FILES)[0])


def test_write_then_read_is_lossless(spark):
    texts = ['a, "b"', "line\nbreak", "crlf\r\nbreak", "\ttab", "  outer  ", "«»", "й", "NA", "null", "x" * 100000]
    rows = [(i, i if i % 3 else None, t) for i, t in enumerate(texts)] + [(99, 5, None)]
    df = spark.createDataFrame(rows, "row_pos long, id long, text string")
    path = tempfile.mkdtemp(prefix="csv-rt-") + "/out"
    write_text_csv(df, path)
    back = read_text_csv(spark, path, ["row_pos", "id", "text"]).select(
        F.col("row_pos").cast("long"), F.col("id").cast("long"), "text"
    )
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


# Made-up file with a carriage return inside a field and with broken records.
def test_lone_carriage_returns_stay_and_broken_records_are_kept_whole(spark):
    from textloom.sources.csv_content import parse_labelled_files

    content = 'text,label\r\nab\rcd,x\r\nfoo,"lab"junk\n"a ""b""\nc",y\n"open,z\nlast,w'
    files = spark.createDataFrame([("f", "train", content)], "file_name string, kind string, content string")
    parsed = parse_labelled_files(files)
    assert [tuple(r) for r in parsed.rows.orderBy("record_no").select("text", "label").collect()] == [
        ("ab\rcd", "x"), ('a "b"\nc', "y"), ("last", "w")]
    assert [r["record"] for r in parsed.quarantine.orderBy("record_no").collect()] == ['foo,"lab"junk', '"open,z']
