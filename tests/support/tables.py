"""Write source tables from Python rows, and read them back."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from trovemart.sources.operational import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def binary_id(number: int) -> bytes:
    """Return a 16-byte ID that preserves numeric order. For 128 and above, the first byte is negative if read as signed."""
    return bytes([min(number, 255)]) + number.to_bytes(15)


def hex_id(number: int) -> str:
    """Return the ID as uppercase hex, as it appears in query results."""
    return binary_id(number).hex().upper()


def day(day_number: float) -> datetime:
    """Return the timestamp ``day_number`` days after noon on 2020-12-31, so 1 is noon on 2021-01-01."""
    return datetime(2020, 12, 31, 12) + timedelta(days=day_number)


def make_log_row(
    log_id: int,
    log_time: datetime,
    hunter: int = 1,
    treasure: int = 1,
    kind: int = 2,
    received=None,
) -> tuple:
    """Build a ``treasure_log`` row for a ten-minute search. Defaults to a find with no arrival delay."""
    return (
        binary_id(log_id),
        binary_id(hunter),
        binary_id(treasure),
        kind,
        log_time - timedelta(minutes=10),
        log_time,
        received or log_time,
    )


def make_minimal_tables(**tables: list[tuple]) -> dict[str, list[tuple]]:
    """Build tables with two cities, one user and one treasure found daily for twelve days; ``tables`` overrides these."""
    return {
        "country": [("XA", "XAA", "Alpha")],
        "city": [
            (binary_id(1), "A", 1.0, 1.0, "001", "XA"),
            (binary_id(2), "B", 2.0, 2.0, "002", "XA"),
        ],
        "user_table": [(binary_id(1), "Ann", "Lee", binary_id(1))],
        "treasure": [(binary_id(1), 1, 2, binary_id(1), None)],
        "stage": [(binary_id(1), 0, 3, 1, "under the bench")],
        "treasure_stages": [(binary_id(1), binary_id(1))],
        "treasure_log": [make_log_row(number, day(number)) for number in range(1, 13)],
        **tables,
    }


def write_table(path: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Write rows of the source table ``table_name`` to a single Parquet file."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_sources(folder: Path, **tables: list[tuple]) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        write_table(
            table_path(str(folder), table_name), table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[tuple]:
    """Read a source table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(folder, table_name)).to_pylist()
    ]
