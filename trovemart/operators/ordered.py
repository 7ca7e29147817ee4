"""Skew-resistant row numbering, lag/lead and as-of joins.

A window partitioned by hunter sends all rows of the most active hunter to one task. Here the rows are first
range-partitioned by (group, order) into slices of similar size, so a large group spans many slices. Windows run
within each slice, and a small carry-over table supplies the aggregates of the group's other slices. At most one
group crosses each slice boundary, so that table has fewer rows than there are slices and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trovemart.operators.sizes import input_bytes
from trovemart.operators.skew import distinct_lookup_join, find_hot_keys, lookup_join
from trovemart.session import shuffle_partitions
from trovemart.sources.scratch import materialize, materialize_with_metrics

# Slices are hash-partitioned, so they must be small to keep the partitions balanced.
SLICES_PER_PARTITION = 4
# Small inputs use fewer slices to avoid writing many small files.
MIN_SLICES, MIN_SLICE_BYTES = 16, 1 << 18
# As-of joins use a range join for keys with up to this many timeline rows, comparing each event with all of them.
SHORT_TIMELINE_ROWS = 32


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over ordered groups. Create with :meth:`of` and get the result with :meth:`rows`."""

    frame: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        census: DataFrame | None = None,
    ) -> OrderedGroups:
        """Create ordered groups from ``df``. ``group`` must be non-null, and ``order`` must be unique within a group.

        ``census`` is a cheap DataFrame with the same key distribution. If it has no hot keys, plain windows are used.
        """
        if census is not None and not find_hot_keys(census, group):
            return cls(df, group, order, is_sliced=False)
        partitioned_df = df.repartitionByRange(_slice_count(df), *group, *order)
        # Range boundaries come from sampling, so materialize to keep them stable.
        return cls(
            materialize(partitioned_df.withColumn("_slice", F.spark_partition_id())),
            group,
            order,
            is_sliced=True,
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.frame.drop("_slice")

    def filter(self, condition: Column) -> OrderedGroups:
        """Keep the rows matching ``condition``. Subsequent operations see only those rows."""
        return replace(self, frame=self.frame.filter(condition))

    def with_number(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.with_total(name, F.lit(1))

    def with_total(self, name: str, value: Column) -> OrderedGroups:
        """Add the running total of a non-null ``value`` within each group, including the current row."""
        running_window = self._window(F.asc).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.frame.withColumn(name, F.sum(value).over(running_window))
        if self.is_sliced:
            df = self._with_carried(df, F.sum(value), F.sum, F.asc)
            df = df.withColumn(name, F.expr(f"{name} + coalesce(_carried, 0)")).drop(
                "_carried"
            )
        return replace(self, frame=df)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` from the group's preceding rows."""
        return self._with_nearest(name, value, F.asc, F.max_by)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the first non-null ``value`` from the group's following rows."""
        return self._with_nearest(name, value, F.desc, F.min_by)

    def _with_nearest(
        self, name: str, value: Column, direction: Callable, last_by: Callable
    ) -> OrderedGroups:
        df = self.frame.withColumn(
            name, _last_non_null(value).over(_preceding_rows(self._window(direction)))
        )
        if self.is_sliced:
            last_in_slice = last_by(
                value, F.when(value.isNotNull(), F.struct(*self.order))
            )
            df = self._with_carried(df, last_in_slice, _last_non_null, direction)
            df = df.withColumn(name, F.coalesce(name, "_carried")).drop("_carried")
        return replace(self, frame=df)

    def _window(self, direction: Callable) -> WindowSpec:
        partition_cols = [*self.group, "_slice"] if self.is_sliced else self.group
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, self.order))

    def _with_carried(
        self,
        df: DataFrame,
        slice_agg: Column,
        accumulate: Callable,
        direction: Callable,
    ) -> DataFrame:
        """Add ``_carried``, the cumulative aggregate over the group's preceding slices."""
        slice_key = [*self.group, "_slice"]
        preceding_window = _preceding_rows(
            Window.partitionBy(*self.group).orderBy(direction("_slice"))
        )
        summaries_df = self.frame.groupBy(*slice_key).agg(slice_agg.alias("_summary"))
        carry_df = summaries_df.select(
            *slice_key, accumulate("_summary").over(preceding_window).alias("_carried")
        )
        joined_df = df.join(
            F.broadcast(carry_df.filter("_carried IS NOT NULL")), slice_key, "left"
        )
        return joined_df.select(*df.columns, "_carried")


def as_of_join(
    events_df: DataFrame,
    timeline_df: DataFrame,
    on: str,
    at: str,
    since: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Left join each distinct event to the latest timeline row for its key with ``since <= at``.

    The timeline must have at most one row per key and time, and is read several times. Most keys have few timeline
    rows and use a range join. For the rest a range join would cost O(events * timeline rows), so they are merged
    in time order at O(events + timeline rows). See ``lookup_join`` for ``census``.
    """
    timeline_df = timeline_df.dropna(subset=[on, since])
    key_counts_df = timeline_df.groupBy(on).count()
    long_keys_df, long_key_count = materialize_with_metrics(
        key_counts_df.filter(f"count > {SHORT_TIMELINE_ROWS}").select(on), F.count("*")
    )
    if not long_key_count:
        return _range_join(events_df, timeline_df, on, at, since, census)
    events_df = materialize(events_df)

    def filter_inputs(how: str) -> tuple[DataFrame, DataFrame]:
        return lookup_join(events_df, long_keys_df, on, how), lookup_join(
            timeline_df, long_keys_df, on, how
        )

    range_joined_df = _range_join(*filter_inputs("left_anti"), on, at, since, census)
    merge_joined_df = _merge_join(*filter_inputs("left_semi"), on, at, since)
    return range_joined_df.unionByName(merge_joined_df).select(
        *events_df.columns, *timeline_df.drop(on, since).columns
    )


def build_scd2_versions(
    states_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 versions by keeping rows that change a tracked column and closing each at the next change.

    ``states_df`` must have one row per ``key`` and ``valid_from``. The result adds an exclusive ``end_date``.
    """
    state = F.struct(*tracked_cols)
    groups = OrderedGroups.of(states_df, [key], ["valid_from"], census).with_previous(
        "_before", state
    )
    changes = groups.filter(~F.equal_null(state, "_before"))
    return changes.with_next("end_date", F.col("valid_from")).rows().drop("_before")


def _slice_count(df: DataFrame) -> int:
    max_slices = SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    size = input_bytes(df)
    return (
        max_slices
        if size is None
        else min(max_slices, max(size // MIN_SLICE_BYTES, MIN_SLICES))
    )


def _range_join(
    events_df: DataFrame,
    timeline_df: DataFrame,
    on: str,
    at: str,
    since: str,
    census: DataFrame | None,
) -> DataFrame:
    intervals_df = timeline_df.withColumn(
        "_until", F.lead(since).over(Window.partitionBy(on).orderBy(since))
    )
    in_interval = F.expr(f"{since} <= {at} AND (_until IS NULL OR {at} < _until)")
    columns = [*events_df.columns, *timeline_df.drop(on, since).columns]
    return distinct_lookup_join(
        events_df, intervals_df, on, columns, "left", where=in_interval, census=census
    )


def _merge_join(
    events_df: DataFrame, timeline_df: DataFrame, on: str, at: str, since: str
) -> DataFrame:
    values = F.struct(*timeline_df.drop(on, since).columns).alias("_values")
    changes_df = timeline_df.select(
        on, F.col(since).alias(at), F.lit(False).alias("_is_event"), values
    )
    # Salt the sort key so that events with the same key and timestamp can span several slices.
    probes_df = events_df.distinct().withColumns(
        {"_is_event": F.lit(True), "_scatter": F.xxhash64(*events_df.columns)}
    )
    merged_df = probes_df.unionByName(changes_df, allowMissingColumns=True)
    groups = OrderedGroups.of(
        merged_df, [on], [at, "_is_event", "_scatter"]
    ).with_previous("_match", F.col("_values"))
    return groups.rows().filter("_is_event").select(*events_df.columns, "_match.*")


def _last_non_null(column: Column | str) -> Column:
    return F.last(column, ignorenulls=True)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
