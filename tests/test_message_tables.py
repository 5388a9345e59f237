"""Streams over a stored message table: one Parquet file, a folder of files, or no record at all."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.sources.messages import MESSAGE_SCHEMA
from tillroll.streaming import jobs


def _record(offset: int, value: bytes):
    return (None, bytearray(value), "erp.products", 0, offset, dt.datetime(2025, 1, 1), 0)


# Made-up change records.
RECORDS = [_record(0, b'{"product_id": 1}'), _record(1, b'{"product_id": 2}'), _record(2, b"broken")]


@pytest.mark.parametrize("files", [0, 1, 3])
def test_ingest_counts_of_a_folder(spark, tmp_path, files):
    rows = RECORDS if files else []
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(files or 1).write.parquet(f"{tmp_path}/erp_messages.parquet")
    counts = {(r.status, r.messages) for r in jobs.stream_ingest_quality(spark, str(tmp_path)).collect()}
    assert counts == ({("processed", 2), ("failed", 1)} if files else set())


def test_ingest_counts_of_a_single_file(spark, tmp_path):
    spark.createDataFrame(RECORDS, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/written")
    part = next((tmp_path / "written").glob("*.parquet"))
    (tmp_path / "erp_messages.parquet").write_bytes(part.read_bytes())
    assert sum(r.messages for r in jobs.stream_ingest_quality(spark, str(tmp_path)).collect()) == 3
