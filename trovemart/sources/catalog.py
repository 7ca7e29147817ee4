"""Publish tables to the Spark catalog so that any session can query them with SQL.

Files that a reader may have open are never modified. New data is written to a new *version* folder, and once all
versions are written, each table or partition is pointed at its new location. A session that has already used a table
may need ``REFRESH TABLE`` to see the change.

Without a metastore, catalog entries are lost when the application ends. Publishing therefore also writes a small
*manifest* of table locations, which a later application uses to register the tables again over the same files.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.operators.frames import run_concurrently
from trovemart.sources import filesystem

# Prefixes of the table properties that track a table's contents. A partition's value is "<checksum>@<version>".
_PROPERTY, _PARTITION = "trovemart.", "partition."
_RECORDS = "_records"


@dataclass(frozen=True)
class Publication:
    """The data and layout of a table to publish. ``origin`` identifies its inputs, such as immutable folders.

    A table may be partitioned by one non-null integer column, and may be hashed into ``buckets``. Existing
    partitions missing from ``rows`` are dropped unless ``keeps_other_partitions`` is set.
    """

    name: str
    rows: DataFrame
    origin: Sequence[object]
    partition_by: str | None = None
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0
    sort_by: tuple[str, ...] = ()
    keeps_other_partitions: bool = False

    def definition(self) -> str:
        """Return the schema, format, partitioning and bucketing clauses for ``CREATE TABLE``."""
        clauses = [
            f"({', '.join(f'`{name}` {dtype}' for name, dtype in self.rows.dtypes)}) USING parquet"
        ]
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({self.partition_by})")
        if self.bucket_by:
            bucket_cols = ", ".join(self.bucket_by)
            sort_cols = ", ".join(self.bucket_by + self.sort_by)
            clauses.append(
                f"CLUSTERED BY ({bucket_cols}) SORTED BY ({sort_cols}) INTO {self.buckets} BUCKETS"
            )
        return " ".join(clauses)


class Catalog:
    """A catalog database whose table files are stored under ``folder``. Only one job may publish at a time."""

    def __init__(self, spark: SparkSession, database: str, folder: str):
        if not re.fullmatch(r"[A-Za-z]\w*", database, re.ASCII):
            raise ValueError(f"{database!r} is no name for a database.")
        self.spark = spark
        self.database = database
        self.folder = filesystem.qualify_path(spark, folder)

    def name_of(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"`{self.database}`.{table}"

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self.name_of(table))

    def read(self, table: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.name_of(table))

    def is_current(self, table: str, origin: Sequence[object]) -> bool:
        """Return whether the table's latest publish completed and used ``origin``."""
        return self.published_from(table, [origin]) is not None

    def published_from(
        self, table: str, origins: Iterable[Sequence[object]]
    ) -> Sequence[object] | None:
        """Return the origin matching the table's latest publish, or None if none matches or it did not complete."""
        digest = self._properties(table).get("origin")
        return next(
            (origin for origin in origins if _digest([self.folder, *origin]) == digest),
            None,
        )

    def attach(self) -> None:
        """Register missing tables from the manifest, skipping those whose files are gone. No table data is read."""
        for table, (definition, column, properties) in self._latest_record()[1].items():
            root = f"{self.folder}/{table}"
            versions = {
                key: f"{root}/{value.partition('@')[2]}"
                for key, value in properties.items()
                if "@" in value
            }
            if self.has(table) or not all(
                filesystem.exists(self.spark, folder) for folder in {*versions.values()}
            ):
                continue
            partitions = (
                {
                    key.removeprefix(_PARTITION): folder
                    for key, folder in versions.items()
                }
                if column
                else {}
            )
            location = min(versions.values(), default=f"{root}/empty")
            clauses = _add_partition_clauses(column, partitions)
            self._create_database()
            for statement in _build_publish_statements(
                self.name_of(table), definition, location, clauses, properties
            ):
                self.spark.sql(statement)

    def publish(self, *tables: Publication) -> None:
        """Publish the tables in the given order, creating the database and tables if they do not exist.

        Tables with an unchanged origin are skipped without being read; otherwise only changed partitions are written.
        Raises ``ValueError`` if a table of the same name exists but was not published by this library.
        """
        self._create_database()
        self.attach()
        for statement in chain(
            *run_concurrently(
                self.spark, *(partial(self._prepare, table) for table in tables)
            )
        ):
            self.spark.sql(statement)
        self._record(tables)

    def define_views(self, queries: Mapping[str, str]) -> None:
        """Create the views that do not already exist."""
        for name, query in queries.items():
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name_of(name)} AS {query}")

    def unused_folders(self) -> list[str]:
        """List the unreferenced version folders of published tables, whether superseded or never used."""
        unused = []
        for root in filesystem.glob_paths(self.spark, f"{self.folder}/*"):
            referenced = {
                value.partition("@")[2]
                for value in self._properties(root.rpartition("/")[2]).values()
            }
            versions = (
                filesystem.glob_paths(self.spark, f"{root}/*") if referenced else ()
            )
            unused += [
                version
                for version in versions
                if version.rpartition("/")[2] not in referenced
            ]
        return unused

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quoted(self.folder)}"
        )

    def _latest_record(self) -> tuple[int, dict[str, list]]:
        """Return the latest manifest's sequence number and each table's definition, partition column and properties."""
        path = next(
            filesystem.glob_paths(self.spark, f"{self.folder}/{_RECORDS}/*.json"), None
        )
        return (
            tuple(json.loads(filesystem.read_text(self.spark, path)))
            if path
            else (0, {})
        )

    def _record(self, tables: Sequence[Publication]) -> None:
        sequence, manifest = self._latest_record()
        new = {
            table.name: [
                table.definition(),
                table.partition_by,
                self._properties(table.name),
            ]
            for table in tables
        }
        if manifest | new != manifest:
            path = f"{self.folder}/{_RECORDS}/{sequence + 1:010d}.json"
            filesystem.create_text(
                self.spark, path, json.dumps([sequence + 1, manifest | new], indent=1)
            )

    def _properties(self, table: str) -> dict[str, str]:
        rows = (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name_of(table)}").collect()
            if self.has(table)
            else []
        )
        return {
            key.removeprefix(_PROPERTY): value
            for key, value in rows
            if key.startswith(_PROPERTY)
        }

    def _prepare(self, table: Publication) -> list[str]:
        """Write a table's next version and return the DDL statements that switch to it."""
        name = self.name_of(table.name)
        stored_props = self._properties(table.name)
        definition = table.definition()
        if not stored_props and self.has(table.name):
            raise ValueError(
                f"{name} exists already and was not published by this library."
            )
        digests = {
            "definition": _digest([definition, self.folder]),
            "origin": _digest([self.folder, *table.origin]),
        }
        statements = []
        if digests.items() <= stored_props.items():
            return statements
        if (
            table.keeps_other_partitions
            and stored_props.get("definition") != digests["definition"]
        ):
            raise ValueError(f"{name} has no partitions of this definition to keep.")
        if stored_props and stored_props["definition"] != digests["definition"]:
            # The table is external, so dropping it does not delete its files.
            stored_props = {}
            statements = [f"DROP TABLE {name}"]

        folder = f"{self.folder}/{table.name}/{uuid.uuid4().hex}"
        write = (
            partial(self._write_partitions, known=stored_props)
            if table.partition_by
            else self._write
        )
        clauses, version_props = write(table, folder)
        return statements + _build_publish_statements(
            name, definition, folder, clauses, digests | version_props
        )

    def _write(
        self, table: Publication, folder: str
    ) -> tuple[list[str], dict[str, str]]:
        self._save(table, table.rows, folder)
        return [f"SET LOCATION {_quoted(folder)}"], {
            "edition": f"@{folder.rpartition('/')[2]}"
        }

    def _save(self, table: Publication, df: DataFrame, folder: str) -> None:
        column = table.partition_by
        if table.bucket_by:
            # Spark only supports bucketed writes through saveAsTable, so use a staging table.
            staging_table = self.name_of(f"draft_{uuid.uuid4().hex}")
            writer = df.repartition(table.buckets, *table.bucket_by).write
            writer = writer.bucketBy(table.buckets, *table.bucket_by).sortBy(
                *table.bucket_by, *table.sort_by
            )
            writer.saveAsTable(
                staging_table, "parquet", partitionBy=column, path=folder
            )
            self.spark.sql(f"DROP TABLE {staging_table}")
        elif column:
            sorted_df = df.hint("rebalance", column).sortWithinPartitions(
                column, *table.sort_by
            )
            sorted_df.write.partitionBy(column).parquet(folder)
        else:
            df.write.parquet(folder)

    def _write_partitions(
        self, table: Publication, folder: str, known: Mapping[str, str]
    ) -> tuple[list[str], dict[str, str]]:
        column = table.partition_by
        version = folder.rpartition("/")[2]
        checksum = F.concat_ws(
            "/", F.count("*"), F.bit_xor(F.xxhash64(*table.rows.columns))
        )
        checksums = dict(table.rows.groupBy(column).agg(checksum).collect())
        stored = {
            int(key.removeprefix(_PARTITION)): prop
            for key, prop in known.items()
            if key.startswith(_PARTITION)
        }
        changed = [
            value
            for value in checksums
            if not stored.get(value, "").startswith(f"{checksums[value]}@")
        ]

        self._save(table, table.rows.filter(F.col(column).isin(changed)), folder)
        dropped = set() if table.keeps_other_partitions else stored.keys() - checksums
        clauses = _add_partition_clauses(column, dict.fromkeys(changed, folder))
        moved = stored.keys() & changed
        clauses += [
            f"PARTITION ({column} = {value}) SET {_location_clause(folder, column, value)}"
            for value in moved
        ]
        clauses += [
            f"DROP IF EXISTS PARTITION ({column} = {value})" for value in dropped
        ]
        properties = dict.fromkeys(dropped, "") | {
            value: f"{checksums[value]}@{version}" for value in changed
        }
        return clauses, {
            f"{_PARTITION}{value}": prop for value, prop in properties.items()
        }


def _build_publish_statements(
    name: str,
    definition: str,
    folder: str,
    clauses: list[str],
    properties: Mapping[str, str],
) -> list[str]:
    """Build the DDL that creates a table if needed, applies the ``ALTER TABLE`` clauses and sets its properties."""
    # Invalidate the affected properties first, so that a later run repairs an interrupted publish.
    cleared_props = _format_properties(
        {**dict.fromkeys(properties, ""), "definition": properties["definition"]}
    )
    return [
        f"CREATE TABLE IF NOT EXISTS {name} {definition} LOCATION {_quoted(folder)} TBLPROPERTIES ({cleared_props})",
        f"ALTER TABLE {name} SET TBLPROPERTIES ({cleared_props})",
        *(f"ALTER TABLE {name} {clause}" for clause in clauses),
        f"ALTER TABLE {name} SET TBLPROPERTIES ({_format_properties(properties)})",
    ]


def _add_partition_clauses(
    column: str | None, versions: Mapping[int | str, str]
) -> list[str]:
    """Build the clause that adds partitions, if any. ``versions`` maps each partition value to its version folder."""
    specs = [
        f"PARTITION ({column} = {value}) {_location_clause(folder, column, value)}"
        for value, folder in versions.items()
    ]
    return [f"ADD IF NOT EXISTS {' '.join(specs)}"] if specs else []


def _location_clause(folder: str, column: str, value: int | str) -> str:
    return f"LOCATION {_quoted(f'{folder}/{column}={value}')}"


def _digest(values: Sequence[object]) -> str:
    return hashlib.sha256(repr(list(values)).encode()).hexdigest()


def _quoted(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"'{_PROPERTY}{key}' = '{value}'" for key, value in properties.items()
    )
