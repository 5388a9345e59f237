"""Exports without quoted line breaks are parsed in parts, all others as whole files, with the same rows."""

from __future__ import annotations

import csv

import pytest

from tillroll.sources.feed_csv import has_quoted_line_breaks, read_feed_csv

PLAIN = [["1", 'desk, 30" wide', "x"], ["2", '"', ""], ["3", '","', "Córdoba"], ["4", '""a""', "5.0"], ["5", "", " y "]]


def write(path, rows, newline="\n"):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=newline).writerows([["id", "name", "note"], *rows])


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
@pytest.mark.parametrize(("added", "breaks"), [([], False), ([["6", "two\nlines", "z"]], True), ([["6", "a", 'b\n",\n"c']], True), ([["6", "lone\rreturn", "z"]], True)])
def test_rows_equal_those_written(spark, tmp_path, newline, added, breaks):
    path = str(tmp_path / "feed.csv")
    write(path, PLAIN + added, newline)
    assert has_quoted_line_breaks(spark, path) == breaks
    rows, _ = read_feed_csv(spark, path)
    written = [tuple(value or None for value in row) for row in PLAIN + added]
    assert sorted(map(tuple, rows.collect())) == written


@pytest.mark.parametrize("line", ['1,5" pipe,"open\n', '"a"b,"c\n', '  \n'])
def test_lines_that_are_not_made_of_complete_fields_need_the_whole_file(spark, tmp_path, line):
    (tmp_path / "feed.csv").write_text("id,name,note\n" + line)
    assert has_quoted_line_breaks(spark, str(tmp_path / "feed.csv"))


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    path = str(tmp_path / "feed.csv")
    write(path, [[str(i), f'item "{i}", boxed', "note"] for i in range(20_000)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        rows, _ = read_feed_csv(spark, path)
        assert rows.rdd.getNumPartitions() > 4
        assert rows.count() == rows.distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
