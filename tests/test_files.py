"""Tests that reading a file in multiple splits gives the same result as a sequential read."""

from __future__ import annotations

import csv
import io
from random import Random

import pytest

from tests.support.compare import assert_rows
from trovemart.documents.stages import parse_documents
from trovemart.sources.files import read_csv_files, read_delivery


@pytest.fixture(autouse=True)
def small_splits(configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")


def test_line_order_is_preserved(spark, tmp_path):
    for name, start in (("a.csv", 1), ("b.csv", 3_001)):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(start, start + 3_000))
        )
    lines_df = read_delivery(spark, str(tmp_path), "2021-07-01")
    assert_rows(
        lines_df.select("line_no", "line_text"),
        [(line_no, str(line_no)) for line_no in range(1, 6_001)],
    )


def test_large_csv_files_are_split_only_at_record_boundaries(spark, tmp_path):
    rng, expected = Random(8), []
    headers = {
        20_000: "stage_id,description\n",
        9_000: '"description",stage_id\r\n',
        50: "stage_id\n",
    }
    for length, header in headers.items():
        # Synthetic input: a random mix of text, delimiters, quotes and line endings.
        text = (
            header
            + "".join(rng.choices(["é", "b", ",", '"', '"', "\n", "\r\n"], k=length))
            + "\n"
        )
        (tmp_path / f"{length}.csv").write_bytes(text.encode())
        records = csv.DictReader(io.StringIO(text, newline=""))
        expected += [
            (record["stage_id"], record.get("description")) for record in records
        ]

    chunks_df = read_csv_files(spark, str(tmp_path), max_bytes=1_000, lines_per_piece=7)
    assert chunks_df.count() > 500
    assert_rows(parse_documents(chunks_df).select("stage_id", "description"), expected)
    file_names_df = (
        parse_documents(chunks_df)
        .selectExpr("substring_index(file_name, '/', -1)")
        .distinct()
    )
    assert_rows(file_names_df, [(f"{length}.csv",) for length in headers])
