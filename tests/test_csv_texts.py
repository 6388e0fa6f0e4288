"""Splitting whole CSV files, and building the stop table from them and the stored stops."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadside.plans import loading as LJ
from roadside.schema import CSV_FIELDS, STOP_COLUMN_NAMES
from roadside.sources.csv import split_csv_texts, split_records
from roadside.sources.stops import load_stops
from tests.conftest import assert_same_rows, spark_rows

HEADER = "a,b,c\n"


def by_letter(content: str) -> list[tuple[int, list[str], bool]]:
    """First line, fields and completeness of each record, read one letter at a time."""
    records, fields, field, state, line, first = [], [], "", "start", 1, 1
    content = content.removeprefix("﻿")
    at = 0
    while at < len(content):
        c = content[at]
        is_break = c in "\r\n"
        if is_break and content[at:at + 2] == "\r\n":
            c, at = "\r\n", at + 1
        line += is_break
        if state == "quoted":
            if c != '"':
                field += c
            elif content[at + 1:at + 2] == '"':
                field, at = field + '"', at + 1
            else:
                state = "plain"
        elif is_break or c == ",":
            fields, field, state = [*fields, field], "", "start"
            if is_break:
                records.append((first, fields, True))
                fields, first = [], line
        elif c == '"' and state == "start":
            state = "quoted"
        else:
            field, state = field + c, "plain"
        at += 1
    if fields or field or state != "start":
        records.append((first, [*fields, field], state != "quoted"))
    return records


# Made-up records for each rule of splitting.
@pytest.mark.parametrize("content,expected", [
    ('1,"x, y",3\n', [(2, ["1", "x, y", "3"], True)]),
    ('1,"say ""hi""",3\r\n4,5,6', [(2, ["1", 'say "hi"', "3"], True), (3, ["4", "5", "6"], True)]),
    ('1,"two\r\n\r\nlines",3\r4,5,6\r', [(2, ["1", "two\r\n\r\nlines", "3"], True), (5, ["4", "5", "6"], True)]),
    ('\n \t \n1,2,3\n\n', [(4, ["1", "2", "3"], True)]),
    ('1,5" pipe,"a"b"c\n', [(2, ["1", '5" pipe', 'ab"c'], True)]),
    ('1,2,3\n4,"open,\n5,6', [(2, ["1", "2", "3"], True), (3, ["4", "open,\n5,6"], False)]),
    ('""\n', [(2, [""], True)]),
    ('1,"', [(2, ["1", ""], False)]),
    ("", []),
])
def test_records_follow_the_rules(content, expected):
    for mark in ("", "﻿"):
        records = [(line, fields, complete) for line, fields, _, complete in split_records(mark + HEADER + content)]
        assert records == [(1, ["a", "b", "c"], True), *expected]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivered_files_equal_reading_by_letter(spark, sf001, folder):
    path = os.path.join(os.path.dirname(sf001), folder, "stop_csv_files.parquet")
    files = spark.read.parquet(path)
    split = split_csv_texts(files)
    found = {(r.file_id, r.line_number): (None if r.malformed_record else [r[c] for c in CSV_FIELDS]) for r in split.collect()}
    expected = {}
    for row in files.collect():
        lines = row.content.removeprefix("﻿")
        records = [r for r in by_letter(lines) if r[1] != [r[1][0]] or r[1][0].strip(" \t") or not r[2]]
        for first, fields, complete in records[1:]:
            whole = complete and len(fields) <= 16
            expected[row.file_id, first] = [f or None for f in fields + [""] * (16 - len(fields))] if whole else None
    assert found == expected


def test_broken_records_keep_their_text(spark):
    # Made-up file: one record with a field too many, one that breaks off.
    long, broken = ",".join("x" * 17) + "\r\n", '1,"never closed\n2,3'
    files = spark.createDataFrame([(1, "f", f"h\n{long}{broken}")], "file_id long, file_name string, content string")
    rows = split_csv_texts(files.withColumn("received_at", F.lit("2024-01-01").cast("timestamp_ntz"))).collect()
    assert [(r.line_number, r.malformed_record, r.stop_date) for r in rows] == [(2, long, None), (3, broken, None)]


def test_stop_table_can_be_built_again(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="build-", dir=spark.conf.get("spark.checkpoint.dir"))
    build = lambda: LJ.build_stop_table(spark, sf0001, os.path.join(folder, "stops"), os.path.join(folder, "quarantine"))
    rows = spark_rows(build())
    assert_same_rows(spark_rows(build()), rows)
    stored = spark_rows(load_stops(spark, sf0001))
    last = max(row[0] for row in stored)
    assert_same_rows([row for row in rows if row[0] <= last], stored)
    added = sorted(row[0] for row in rows if row[0] > last)
    assert added == list(range(last + 1, last + 1 + len(added)))
    records = spark.read.parquet(os.path.join(folder, "quarantine"), recursiveFileLookup=True)
    assert records.count() > 0


def test_a_stopped_build_goes_on_with_the_same_ids(spark, sf0001, monkeypatch):
    folder = tempfile.mkdtemp(prefix="build-", dir=spark.conf.get("spark.checkpoint.dir"))
    whole = spark_rows(LJ.build_stop_table(spark, sf0001, os.path.join(folder, "whole")))
    append, stopped = LJ.append_once, os.path.join(folder, "stopped")

    def fail(df, name, batch):
        if batch == "csv_files":
            raise OSError("made-up failure")
        return append(df, name, batch)

    monkeypatch.setattr(LJ, "append_once", fail)
    with pytest.raises(OSError):
        LJ.build_stop_table(spark, sf0001, stopped)
    monkeypatch.undo()
    result = LJ.build_stop_table(spark, sf0001, stopped)
    assert result.columns == STOP_COLUMN_NAMES
    assert_same_rows(spark_rows(result), whole)
