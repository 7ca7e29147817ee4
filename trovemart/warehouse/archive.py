"""Archive of all logs, partitioned by arrival date so that each day can be read or overwritten independently.

Each delivery is written to its own folder, with one partition per day. A store note then maps each day to the delivery
that holds it. This makes deliveries atomic: all their partitions change at once, and a failed one replaces none.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trovemart.functions.calendar import calendar_date, timestamp_ntz_literal
from trovemart.functions.classes import is_find
from trovemart.operators.frames import create_empty_df
from trovemart.operators.screens import prefilter_by_keys, selective_semi_join
from trovemart.operators.sizes import fits_broadcast
from trovemart.operators.skew import has_few_duplicates
from trovemart.session import shuffle_partitions
from trovemart.sources import filesystem
from trovemart.sources.operational import ARRIVAL_DAY, SCHEMAS, Sources
from trovemart.sources.scratch import materialize
from trovemart.sources.store import Change, Store
from trovemart.warehouse.tables import (
    FACTS_OUTDATED,
    LOGS_REVISED,
    RECEIVED_THROUGH,
    WITHDRAWN_LOGS,
)

# Keys of the store notes that hold each day's delivery folder, and the latest delivery's number and checksum.
ARCHIVED_DAYS = "archived_days"
LAST_DELIVERY = "last_delivery"
_COLUMNS = f"{SCHEMAS['treasure_log']}, load_no int, attempt string, {ARRIVAL_DAY} date"


class LogArchive:
    """A store's date-partitioned log archive. Days are ``yyyy-MM-dd`` strings."""

    def __init__(self, store: Store):
        self.store = store
        self.root = f"{store.root}/log_archive"

    @property
    def deliveries(self) -> int:
        """The number of committed deliveries."""
        return self.store.note(LAST_DELIVERY, [0])[0]

    def days(self) -> list[str]:
        """Return the days that have logs, in ascending order."""
        return sorted(self.store.note(ARCHIVED_DAYS, {}))

    def deliver(self, logs: DataFrame, days: Iterable[str] = ()) -> None:
        """Deduplicate ``logs`` and overwrite only the partitions for their arrival dates and any additional ``days``.

        Repeating the last delivery is a no-op. If a delivery inserts, updates or deletes a log in the range the
        warehouse has already loaded, the next refresh scans all logs and reconciles the warehouse.
        """
        self._replace_days(_deduplicate_and_partition(logs), days)

    def withdraw(self, logs: DataFrame) -> None:
        """Delete logs by ``log_id``, rewriting only the affected partitions.

        The remaining logs are already deduplicated and partitioned, so they are copied without repartitioning.
        """
        ids = materialize(logs.selectExpr("log_id AS id").distinct())
        deleted_logs = materialize(
            selective_semi_join(
                self.read().select("id", "hunter_id", "received_at", ARRIVAL_DAY),
                ids,
                "id",
            )
        )
        if days := [
            day
            for (day,) in deleted_logs.select(F.col(ARRIVAL_DAY).cast("string"))
            .distinct()
            .collect()
        ]:
            archived_logs = self.read(days).drop("load_no")
            remaining_logs = prefilter_by_keys(archived_logs, ids, "id", "left_anti")
            if not fits_broadcast(ids):
                remaining_logs = remaining_logs.unionByName(
                    prefilter_by_keys(archived_logs, ids, "id").join(
                        ids, "id", "left_anti"
                    )
                )
            self._replace_days(remaining_logs, days, deleted_logs)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the logs for ``days`` (default: all) with arrival date and ``load_no``, listing only those partitions."""
        folders = self.store.note(ARCHIVED_DAYS, {})
        return self._scan(
            folders
            if days is None
            else {day: folders[day] for day in days if day in folders}
        )

    def as_source(self, sources: Sources) -> Sources:
        """Return ``sources`` with the log table replaced by the archive."""
        return sources.replacing(treasure_log=self.read().drop("load_no"))

    def unused_folders(self) -> list[str]:
        """List the partition folders that were superseded or never committed."""
        referenced = {
            f"{folder}/{ARRIVAL_DAY}={day}"
            for day, folder in self.store.note(ARCHIVED_DAYS, {}).items()
        }
        partition_paths = filesystem.glob_paths(
            self.store.spark, f"{self.root}/*/*/{ARRIVAL_DAY}=*"
        )
        return [
            path
            for path in partition_paths
            if "/".join(path.split("/")[-3:]) not in referenced
        ]

    def _replace_days(
        self,
        logs: DataFrame,
        days: Iterable[str],
        deleted_logs: DataFrame | None = None,
    ) -> None:
        """Commit deduplicated, dated logs as a delivery. Pass ``deleted_logs`` if deletes are the only change."""
        folder = f"load_no={self.deliveries + 1}/attempt={uuid.uuid4().hex[:8]}"
        checksum = self._write(logs, f"{self.root}/{folder}")
        current_folders = self.store.note(ARCHIVED_DAYS, {})
        written_paths = filesystem.glob_paths(
            self.store.spark, f"{self.root}/{folder}/{ARRIVAL_DAY}=*"
        )
        new_folders = dict.fromkeys(
            (path.rpartition("=")[2] for path in written_paths), folder
        )
        dropped_days = (current_folders.keys() & set(days)) - new_folders.keys()
        if not dropped_days and checksum == self.store.note(LAST_DELIVERY, [0])[1:]:
            return
        changes, notes = (
            self._repairs(new_folders, dropped_days)
            if deleted_logs is None
            else (self._withdrawals(deleted_logs), {})
        )
        notes[ARCHIVED_DAYS] = {
            day: day_folder
            for day, day_folder in current_folders.items()
            if day not in dropped_days
        } | new_folders
        self.store.commit(
            *changes, notes={**notes, LAST_DELIVERY: [self.deliveries + 1, *checksum]}
        )

    def _write(self, logs: DataFrame, path: str) -> list[int]:
        """Write one delivery and return its checksum."""
        columns = logs.drop(ARRIVAL_DAY).columns
        observation = Observation()
        content_hash = F.coalesce(F.bit_xor(F.xxhash64(*columns)), F.lit(0))
        observed_logs = logs.observe(
            observation, F.count("*").alias("logs"), content_hash.alias("mixed")
        )
        observed_logs.write.partitionBy(ARRIVAL_DAY).parquet(path)
        return list(observation.get.values())

    def _scan(self, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.store.spark, StructType.fromDDL(_COLUMNS)).drop(
                "attempt"
            )
        paths = (
            f"{self.root}/{folder}/{ARRIVAL_DAY}={day}"
            for day, folder in folders.items()
        )
        return (
            self.store.spark.read.schema(_COLUMNS)
            .option("basePath", self.root)
            .parquet(*paths)
            .drop("attempt")
        )

    def _repairs(
        self, new_folders: dict[str, str], dropped_days: set[str]
    ) -> tuple[list[Change], dict]:
        """Return the changes and notes the next refresh needs to reconcile a delivery with the logs already loaded."""
        watermark = self.store.note(RECEIVED_THROUGH) or ""
        loaded_days = [day for day in {*new_folders, *dropped_days} if day <= watermark]
        if not self.deliveries or not loaded_days:
            return [], {}
        old_logs = self.read(loaded_days)
        new_logs = self._scan(
            {day: new_folders[day] for day in loaded_days if day in new_folders}
        )
        if changes := self._withdrawals(
            old_logs.drop("load_no").subtract(new_logs.drop("load_no"))
        ):
            return changes, {FACTS_OUTDATED: True, LOGS_REVISED: True}
        backdated_logs = new_logs.filter(
            F.col("received_at") < timestamp_ntz_literal(watermark)
        ).join(old_logs, "id", "left_anti")
        return [], {} if backdated_logs.isEmpty() else {FACTS_OUTDATED: True}

    def _withdrawals(self, deleted_logs: DataFrame) -> list[Change]:
        """Return the change that queues already loaded ``deleted_logs``, if any, for retraction by the next refresh."""
        loaded_logs = deleted_logs.filter(
            F.col("received_at")
            <= timestamp_ntz_literal(self.store.note(RECEIVED_THROUGH))
        )
        withdrawn_logs = materialize(
            loaded_logs.selectExpr("id AS log_id", "hunter_id")
        )
        return (
            [] if withdrawn_logs.isEmpty() else [WITHDRAWN_LOGS.append(withdrawn_logs)]
        )


def daily_summary(logs: DataFrame) -> DataFrame:
    """Summarize each arrival date and delivery: log and find counts, distinct finders and find dates, earliest find."""
    found_at = F.when(is_find(), F.col("log_time"))
    return logs.groupBy(ARRIVAL_DAY, "load_no").agg(
        F.count("*").alias("logs"),
        F.count(found_at).alias("finds"),
        F.count_distinct(F.when(found_at.isNotNull(), F.col("hunter_id"))).alias(
            "hunters"
        ),
        F.count_distinct(calendar_date(found_at)).alias("find_dates"),
        F.min(found_at).alias("earliest_find"),
    )


def _deduplicate_and_partition(logs: DataFrame) -> DataFrame:
    """Deduplicate logs, add the arrival date, and range-partition by date and ID to spread large days across tasks."""
    columns = StructType.fromDDL(SCHEMAS["treasure_log"]).names
    dated_logs = logs.select(
        *columns, calendar_date(F.col("received_at")).alias(ARRIVAL_DAY)
    )
    dated_logs = dated_logs if has_few_duplicates(logs) else dated_logs.distinct()
    return dated_logs.repartitionByRange(
        shuffle_partitions(logs.sparkSession), ARRIVAL_DAY, "id"
    ).distinct()
