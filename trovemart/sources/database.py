"""Read and write relational database tables over parallel JDBC connections."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trovemart.operators.frames import run_concurrently

# Spark settings with this prefix, such as user and password, are passed to every connection.
SETTINGS_PREFIX = "spark.trovemart.jdbc."
# Binary literal syntax: the SQL standard and per-dialect overrides.
STANDARD_BINARY_LITERAL = "X'{}'"
BINARY_LITERALS = {
    "sqlserver": "0x{}",
    "postgresql": "decode('{}', 'hex')",
    "oracle": "HEXTORAW('{}')",
}
# Column type for binary IDs: the SQL standard and per-dialect overrides.
STANDARD_BINARY_TYPE = "VARBINARY(64)"
BINARY_TYPES = {
    "derby": "VARCHAR(64) FOR BIT DATA",
    "postgresql": "BYTEA",
    "oracle": "RAW(64)",
}
ROWS_PER_ROUND_TRIP = 10_000
WRITE_ATTEMPTS = 3


class IncompleteWriteError(RuntimeError):
    """Raised when a table does not have the expected row count after a write."""


@dataclass(frozen=True)
class Delta:
    """The rows to upsert into a table and the keys to delete from it."""

    key: Sequence[str]
    written: DataFrame
    deleted: DataFrame


@dataclass(frozen=True)
class Database:
    """A client for the database at a JDBC ``url``. ``connections`` limits the concurrent connections per table."""

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = 8

    def read(
        self,
        table: str,
        split_by: str | None = None,
        since: tuple[str, str] | None = None,
    ) -> DataFrame:
        """Read a table or a parenthesized subquery with an alias. Timestamps are read as ``TIMESTAMP_NTZ``.

        ``split_by`` names a column of 16-byte IDs used to partition the read, one range per connection. ``since`` is a
        ``(column, timestamp)`` pair, pushed down to the database as an inclusive lower bound.
        """
        id_ranges = (
            self._id_ranges(split_by)
            if split_by and self.connections > 1
            else ["1 = 1"]
        )
        time_filter = (
            f" AND {since[0]} >= {{ts '{datetime.fromisoformat(since[1])}'}}"
            if since
            else ""
        )
        predicates = [f"({id_range}){time_filter}" for id_range in id_ranges]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(self.read(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0])

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Atomically overwrite the tables, creating missing ones, and return row counts. List parent tables first.

        Executors load new staging tables, and a single transaction then copies the rows to the targets. Readers never
        see a partial load, and the tables keep their indexes, constraints and grants.
        """
        for name, df in tables.items():
            self._create(name, df)
        with self._staged(tables) as (staging, counts):
            deletes = [f"DELETE FROM {name}" for name in reversed(tables)]
            self.execute(
                [
                    *deletes,
                    *(
                        self._insert(name, staging[name], tables[name].columns)
                        for name in tables
                    ),
                ]
            )
        return counts

    def update(self, deltas: Mapping[str, Delta]) -> dict[str, int]:
        """Stage upserts and deletes, apply them atomically to existing tables, and return their count per table."""
        changes = {
            (name, op): getattr(deltas[name], op)
            for name in deltas
            for op in ("written", "deleted")
        }
        with self._staged(changes) as (staging, counts):
            upserts, deletes = [], []
            for name, delta in deltas.items():
                cols, written, deleted = (
                    self._column_names(name),
                    staging[name, "written"],
                    staging[name, "deleted"],
                )
                key_match = " AND ".join(
                    f"s.{self._quoted(key)} = {name}.{cols[key]}" for key in delta.key
                )
                if counts[name, "written"]:
                    source_cols, from_clause = (
                        delta.written.columns,
                        f"FROM {written} s WHERE {key_match}",
                    )
                    non_key_cols = (col for col in source_cols if col not in delta.key)
                    assignments = (
                        f"{cols[col]} = (SELECT s.{self._quoted(col)} {from_clause})"
                        for col in non_key_cols
                    )
                    upserts.append(
                        f"UPDATE {name} SET {', '.join(assignments)} WHERE EXISTS (SELECT 1 {from_clause})"
                    )
                    is_new = f"NOT EXISTS (SELECT 1 FROM {name} WHERE {key_match})"
                    upserts.append(
                        f"{self._insert(name, written, source_cols)} WHERE {is_new}"
                    )
                if counts[name, "deleted"]:
                    deletes.append(
                        f"DELETE FROM {name} WHERE EXISTS (SELECT 1 FROM {deleted} s WHERE {key_match})"
                    )
            self.execute([*upserts, *reversed(deletes)])
        return {
            name: counts[name, "written"] + counts[name, "deleted"] for name in deltas
        }

    def execute(self, statements: Iterable[str]) -> None:
        """Execute the statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._credentials().items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    @contextmanager
    def _staged(
        self, dfs: Mapping[Any, DataFrame]
    ) -> Iterator[tuple[dict[Any, str], dict[Any, int]]]:
        """Write DataFrames to staging tables, yield the table names and row counts, and drop the tables on exit."""
        names: dict[Any, str] = {}
        try:
            for key, df in dfs.items():
                self._create(name := f"staging_{uuid.uuid4().hex[:12]}", df)
                names[key] = name
            counts = run_concurrently(
                self.spark,
                *(partial(self._fill, names[key], df) for key, df in dfs.items()),
            )
            yield names, dict(zip(dfs, counts))
        finally:
            self.execute(f"DROP TABLE {name}" for name in names.values())

    def _create(self, table: str, df: DataFrame) -> None:
        """Create a table if needed. Binary IDs are added separately because Spark maps them to non-comparable BLOBs."""
        id_type = BINARY_TYPES.get(self.url.split(":")[1], STANDARD_BINARY_TYPE)
        id_cols = [name for name, dtype in df.dtypes if dtype == "binary"]
        non_id_df = (
            df.drop(*id_cols)
            if len(id_cols) < len(df.columns)
            else df.selectExpr("int(NULL) AS filler")
        )
        self._write(non_id_df.limit(0), table, "ignore")
        missing_cols = [
            name for name in id_cols if name not in self._column_names(table)
        ]
        self.execute(
            f"ALTER TABLE {table} ADD {self._quoted(name)} {id_type}"
            for name in missing_cols
        )

    def _insert(self, table: str, staging: str, columns: Sequence[str]) -> str:
        targets = map(self._column_names(table).get, columns)
        values = (f"s.{self._quoted(name)}" for name in columns)
        return f"INSERT INTO {table} ({', '.join(targets)}) SELECT {', '.join(values)} FROM {staging} s"

    def _column_names(self, table: str) -> dict[str, str]:
        """Map a table's lowercase column names to their quoted SQL identifiers."""
        return {name.lower(): self._quoted(name) for name in self.read(table).columns}

    def _quoted(self, name: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(name)

    def _fill(self, staging: str, df: DataFrame) -> int:
        """Load a staging table and return its row count, retrying on a count mismatch.

        If an executor is lost just after a task commits, the task is rerun and writes duplicate rows.
        """
        expected = df.count()
        for _ in range(WRITE_ATTEMPTS):
            self._write(df.coalesce(self.connections), staging, "append")
            if (actual := self.count(staging)) == expected:
                return actual
            self.execute([f"DELETE FROM {staging}"])
        raise IncompleteWriteError(f"{staging} got {actual} rows instead of {expected}")

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.jdbc(self.url, table, mode, self._options())

    def _id_ranges(self, column: str) -> list[str]:
        """Build non-overlapping range predicates that cover every row. Random IDs are spread evenly across them."""
        literal = BINARY_LITERALS.get(self.url.split(":")[1], STANDARD_BINARY_LITERAL)
        bounds = [
            literal.format(f"{2**128 * index // self.connections:032X}")
            for index in range(1, self.connections)
        ]
        inner_ranges = (
            f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
        )
        return [
            f"{column} < {bounds[0]} OR {column} IS NULL",
            *inner_ranges,
            f"{column} >= {bounds[-1]}",
        ]

    def _credentials(self) -> dict[str, str]:
        settings = self.spark.conf.getAll.items()
        return {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in settings
            if key.startswith(SETTINGS_PREFIX)
        }

    def _options(self) -> dict[str, str]:
        batch_options = dict.fromkeys(
            ("fetchsize", "batchsize"), str(ROWS_PER_ROUND_TRIP)
        )
        return {"preferTimestampNTZ": "true", **batch_options, **self._credentials()}
