"""A file-based table store with atomic multi-table commits.

Plain Parquet cannot be safely updated or overwritten while it is being read. Each change is therefore written
to a new folder, ``<table>/commit=<n>``, and a JSON manifest, ``_commits/<n>.json``, then lists the folders that
make up each table. Readers see the previous version until the manifest is published, so a job that fails midway
has no visible effect. Data is never deleted: :meth:`Store.unused_folders` lists what a retention job can remove.
"""

from __future__ import annotations

import copy
import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trovemart.operators import constraints
from trovemart.operators.differences import (
    get_deleted_keys,
    diff_by_key,
    get_upserted_rows,
)
from trovemart.operators.frames import (
    run_concurrently,
    create_empty_df,
    top_n_per_group,
)
from trovemart.operators.screens import prefilter_by_keys
from trovemart.operators.sizes import is_much_larger, fits_broadcast
from trovemart.sources import filesystem
from trovemart.sources.operational import SchemaMismatch
from trovemart.sources.scratch import new_folder

logger = logging.getLogger(__name__)

# Compaction thresholds, in folders per table. Every read has to list the folders and merge the upserts.
MAX_APPENDS = 1024
MAX_UPSERTS = 32
_UPSERT_COLUMNS = ("_removed boolean", "commit string")


@dataclass(frozen=True, eq=False)
class Table:
    """A stored table's definition. ``columns`` (a DDL schema), ``key`` and ``rules`` are enforced on commit.

    ``key_step`` is passed as ``step`` to :func:`constraints.unique` for the primary key.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    rules: tuple[constraints.Rule, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    format: Literal["parquet", "json", "csv", "text"] = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    key_step: int | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def all_rules(self) -> list[constraints.Rule]:
        """Return the explicit rules plus those implied by the primary key and ``NOT NULL`` columns."""
        required_columns = [
            column.name
            for column in self.schema
            if not column.nullable or column.name in self.key
        ]
        primary_key_rules = (
            [constraints.unique(*self.key, step=self.key_step)] if self.key else []
        )
        return [
            *map(constraints.not_null, required_columns),
            *primary_key_rules,
            *self.rules,
        ]

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns from ``rows`` in schema order and cast them to the declared types."""
        return rows.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Range-partition and sort ``rows`` so that each output file covers its own range of ``cluster_by``."""
        sort_columns = (*self.partition_by, *self.cluster_by)
        return (
            rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
            if self.cluster_by
            else rows
        )

    def replace(self, rows: DataFrame) -> Change:
        """Return a change that overwrites the table with ``rows``."""
        return Change(self, "replace", self.conform(rows))

    def append(self, rows: DataFrame) -> Change:
        """Return a change that appends ``rows``."""
        return Change(self, "append", self.conform(rows))

    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> Change:
        """Return a change that deletes the keys in ``removed`` and then upserts ``rows`` by key.

        Only the changed rows are written, regardless of table size.
        """
        changed_rows = self.conform(rows).withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones = removed.select(*self.key, F.lit(True).alias("_removed"))
            changed_rows = changed_rows.unionByName(
                tombstones, allowMissingColumns=True
            )
        return Change(self, "upsert", changed_rows)

    def apply(self, diff_df: DataFrame) -> Change:
        """Return an upsert that applies the output of :func:`~trovemart.operators.differences.diff_by_key`."""
        return self.upsert(get_upserted_rows(diff_df), get_deleted_keys(diff_df))


@dataclass(frozen=True)
class Change:
    """A pending table write for :meth:`Store.commit`. ``folder`` is set once the rows have been written."""

    table: Table
    mode: Literal["replace", "append", "upsert"]
    rows: DataFrame
    folder: str | None = None


class Store:
    """A snapshot of the tables under ``root`` taken when the store is opened, plus this instance's own commits.

    Only one instance may write at a time: a commit raises ``FileExistsError`` if another instance committed first.
    Simultaneous commits are detected only on file systems whose rename does not overwrite, such as HDFS.
    Threads may share an instance as long as they write to different tables.
    Without ``root``, an empty store is created in the shared checkpoint folder and lasts until the application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_folder(spark, "store")).rstrip("/")
        self._state: dict[str, Any] = {"version": 0, "tables": {}, "notes": {}}
        self._publishing = threading.Lock()
        latest_manifest = root and next(
            filesystem.glob_paths(spark, f"{self.root}/_commits/*.json"), None
        )
        if latest_manifest:
            self._state = json.loads(filesystem.read_text(spark, latest_manifest))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    def has(self, table: Table) -> bool:
        """Return whether the table has been loaded, even if the load had no rows."""
        return bool(self.folders(table))

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value that a job committed with its tables, such as a watermark."""
        return self._state["notes"].get(name, default)

    def folders(self, table: Table) -> list[str]:
        """Return the data folders of the table's current version."""
        entry = self._entry(table)
        return [
            f"{self.root}/{table.name}/{folder}"
            for folder in entry["base"] + entry["upserts"]
        ]

    def unused_folders(self) -> list[str]:
        """Return the superseded or uncommitted data folders across all tables."""
        entries = self._state["tables"].items()
        referenced_folders = {
            (name, folder)
            for name, entry in entries
            for folder in entry["base"] + entry["upserts"]
        }
        all_paths = filesystem.glob_paths(self.spark, f"{self.root}/*/commit=*")
        return [
            path
            for path in all_paths
            if tuple(path.split("/")[-2:]) not in referenced_folders
        ]

    def read(
        self, table: Table, filter_keys: DataFrame | None = None, by: str | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing. Later commits do not affect the result.

        If ``filter_keys`` is given, :func:`prefilter_by_keys` drops most non-matching rows during the scan.
        ``by`` names a column to filter on instead of the key. Upserts may change it, so they are then read in full.
        """
        entry = self._entry(table)

        def prefilter(rows: DataFrame) -> DataFrame:
            return (
                rows
                if filter_keys is None
                else prefilter_by_keys(rows, filter_keys, by or table.key)
            )

        base_rows = prefilter(
            self._scan(table, entry["base"]).selectExpr(*table.schema.names)
        )
        if not entry["upserts"]:
            return base_rows
        upserts = self._scan(table, entry["upserts"], _UPSERT_COLUMNS)
        upserts = upserts if by else prefilter(upserts)
        unchanged_rows = _exclude_upserted_keys(base_rows, upserts, table)
        if len(entry["upserts"]) > 1:
            upserts = top_n_per_group(
                upserts, table.key, [F.desc("commit"), "_removed"]
            )
        return _drop_tombstones(upserts, table).unionByName(unchanged_rows)

    def snapshot(self) -> Store:
        """Return a snapshot of the store that is unaffected by this instance's later commits."""
        return copy.copy(self)

    def differences_since(self, snapshot: Store, table: Table) -> DataFrame:
        """Diff a table against an earlier snapshot. Unless it was replaced, only keys written since are compared."""
        old_folders, new_folders = (
            entry["base"] + entry["upserts"]
            for entry in (snapshot._entry(table), self._entry(table))
        )
        written_rows = (
            self._scan(table, new_folders[len(old_folders) :])
            if new_folders[: len(old_folders)] == old_folders
            else None
        )
        return diff_by_key(
            snapshot.read(table, written_rows),
            self.read(table, written_rows),
            table.key,
        )

    def preview(self, change: Change) -> DataFrame:
        """Return the rows the table would contain after applying ``change``."""
        table, rows = change.table, change.rows
        if change.mode == "upsert":
            return _drop_tombstones(rows, table).unionByName(
                _exclude_upserted_keys(self.read(table), rows, table)
            )
        return rows if change.mode == "replace" else self.read(table).unionByName(rows)

    def highest(self, table: Table, column: str, lower_bound: int = 0) -> int:
        """Return a numeric column's maximum, including deleted rows, or ``lower_bound`` if no value exceeds it."""
        if not self.has(table):
            return lower_bound
        entry = self._entry(table)
        exceeds_bound = F.col(column) > lower_bound
        rows_above_bound = self._scan(table, entry["base"] + entry["upserts"]).filter(
            exceeds_bound
        )
        return rows_above_bound.agg(F.max(column)).first()[0] or lower_bound

    def read_for(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the table for a key join with ``rows``.

        If only ``rows`` is small enough to broadcast, a semi join filters the table to its keys without a shuffle.
        """
        stored_rows = self.read(table)
        if fits_broadcast(stored_rows) or not fits_broadcast(rows):
            return stored_rows
        return stored_rows.join(
            F.broadcast(rows.select(*table.key)), list(table.key), "left_semi"
        )

    def unseen(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not yet in the table."""
        if not self.has(table):
            return rows
        return rows.join(
            self.read_for(table, rows).select(*table.key), list(table.key), "left_anti"
        )

    def create(self, *tables: Table) -> None:
        """Create each table as an empty table if it does not exist."""
        missing_tables = [
            table for table in tables if table.name not in self._state["tables"]
        ]
        if missing_tables:
            self._publish(
                {table.name: self._entry(table) for table in missing_tables}, {}
            )

    def stage(
        self,
        table: Table,
        rows: DataFrame,
        mode: Literal["append", "replace"] = "append",
    ) -> Change:
        """Write ``rows`` immediately and return the staged change, so that a job can reuse them before committing."""
        return self.staged(Change(table, mode, table.conform(rows)))

    def staged(self, change: Change) -> Change:
        """Like :meth:`stage`, but for any change. The result reads from the same files that a commit will publish."""
        change, table = self._write(change), change.table
        if change.mode == "upsert":
            rows = self._scan(table, [change.folder], _UPSERT_COLUMNS).selectExpr(
                *table.schema.names, "_removed"
            )
        else:
            rows = self._scan(table, [change.folder]).selectExpr(*table.schema.names)
        return replace(change, rows=rows)

    def commit(
        self,
        *changes: Change,
        notes: Mapping[str, Any] | None = None,
        check: bool = True,
        verify: Callable[[Store], None] | None = None,
    ) -> None:
        """Write the changes concurrently, validate the result, and publish them atomically with ``notes``.

        Missing tables are created. With ``check``, a violated rule raises ``ConstraintViolation``. Where a rule
        allows it, only the changed rows are validated, so that a small change to a large table stays cheap.
        ``verify`` is called with the pending state of the store and may also raise to abort the commit.
        """
        if len({change.table.name for change in changes}) < len(changes):
            raise ValueError("A commit takes one change per table.")
        written_changes = run_concurrently(
            self.spark,
            *(partial(self._write, change) for change in changes if not change.folder),
        )
        entries = {
            change.table.name: self._entry_after(change)
            for change in (*changes, *written_changes)
            if change.folder
        }
        pending_store = self._successor(entries, notes or {})
        if check:
            constraints.raise_on_violations(
                [
                    violations
                    for change in changes
                    for violations in pending_store._violations_after(change)
                ]
            )
        if verify:
            verify(pending_store)
        self._publish(entries, notes or {})
        for change in changes:
            entry = entries[change.table.name]
            if (
                len(entry["base"]) >= MAX_APPENDS
                or len(entry["upserts"]) >= MAX_UPSERTS
            ):
                self.compact(change.table)

    def check(self, *tables: Table) -> None:
        """Raise ``ConstraintViolation`` if any of the tables violates one of its rules."""
        constraints.raise_on_violations(
            [self.violations(table) for table in tables if table.all_rules()]
        )

    def violations(self, table: Table) -> DataFrame:
        """Return the table's rule violations in the format of :func:`constraints.violations`."""
        return constraints.violations(
            table.name, self.read(table), table.all_rules(), self.read
        )

    def compact(self, table: Table) -> None:
        """Rewrite a table that is fragmented across many commits into a single folder."""
        self.commit(table.replace(table.clustered(self.read(table))), check=False)

    def _entry(self, table: Table) -> dict[str, Any]:
        declared_schema = table.schema.simpleString()
        entry = self._state["tables"].get(
            table.name, {"schema": declared_schema, "base": [], "upserts": []}
        )
        if entry["schema"] != declared_schema:
            raise SchemaMismatch(
                f"{table.name} is stored as {entry['schema']}, not {declared_schema}"
            )
        return entry

    def _entry_after(self, change: Change) -> dict[str, Any]:
        entry = self._entry(change.table)
        folder = change.folder
        if change.mode == "replace" or not self.has(change.table):
            return {**entry, "base": [folder], "upserts": []}
        section = "upserts" if change.mode == "upsert" or entry["upserts"] else "base"
        return {**entry, section: [*entry[section], folder]}

    def _violations_after(self, change: Change) -> Iterator[DataFrame]:
        table = change.table
        entry = self._entry(change.table)
        rules = table.all_rules()
        full_table_rules = [
            rule
            for rule in rules
            if rule.needs_all_rows or (rule.compares_rows and change.mode == "append")
        ]
        if incremental_rules := [
            rule for rule in rules if rule not in full_table_rules
        ]:
            written_rows = _drop_tombstones(
                self._scan(
                    table, (entry["base"] + entry["upserts"])[-1:], _UPSERT_COLUMNS
                ),
                table,
            )
            yield constraints.violations(
                table.name, written_rows, incremental_rules, self.read
            )
        if full_table_rules:
            yield constraints.violations(
                table.name, self.read(table), full_table_rules, self.read
            )

    def _scan(
        self, table: Table, folders: list[str], extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table.schema)
        base_path = f"{self.root}/{table.name}"
        schema_ddl = ", ".join([table.columns, *extra_columns])
        reader = (
            self.spark.read.format(table.format)
            .schema(schema_ddl)
            .option("basePath", base_path)
        )
        return reader.load(
            [f"{base_path}/{folder}" for folder in folders], **table.options
        )

    def _write(self, change: Change) -> Change:
        table, rows = change.table, change.rows
        folder = f"commit={self.version + 1:010d}_{uuid.uuid4().hex[:8]}"
        if not self.has(table) and change.mode == "upsert":
            rows = _drop_tombstones(rows, table)
        writer = rows.write.format(table.format).partitionBy(*table.partition_by)
        writer.save(f"{self.root}/{table.name}/{folder}", **table.options)
        return replace(change, folder=folder)

    def _successor(self, entries: Mapping[str, Any], notes: Mapping[str, Any]) -> Store:
        successor = copy.copy(self)
        successor._state = {
            "version": self.version + 1,
            "tables": {**self._state["tables"], **entries},
            "notes": {**self._state["notes"], **notes},
        }
        return successor

    def _publish(self, entries: Mapping[str, Any], notes: Mapping[str, Any]) -> None:
        with self._publishing:
            successor = self._successor(entries, notes)
            manifest_path = f"{self.root}/_commits/{successor.version:010d}.json"
            filesystem.create_text(
                self.spark, manifest_path, json.dumps(successor._state, indent=1)
            )
            self._state = successor._state
        logger.info(
            "Published version %d of %s: %s",
            successor.version,
            self.root,
            ", ".join([*entries, *notes]),
        )


def _exclude_upserted_keys(
    rows: DataFrame, upserts: DataFrame, table: Table
) -> DataFrame:
    upserted_keys = upserts.select(*table.key)
    return rows.join(
        (
            prefilter_by_keys(upserted_keys, rows, table.key)
            if is_much_larger(upserted_keys, rows)
            else upserted_keys
        ),
        list(table.key),
        "left_anti",
    )


def _drop_tombstones(upserts: DataFrame, table: Table) -> DataFrame:
    return upserts.filter("_removed IS NOT TRUE").selectExpr(*table.schema.names)
