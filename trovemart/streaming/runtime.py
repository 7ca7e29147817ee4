"""Streaming sources and an exactly-once sink that commits each micro-batch to a store.

Rows can be duplicated or arrive years late, and none may be dropped. A watermark would drop late rows, and
without one Spark's state store would grow unbounded. These streams therefore keep their state in the stored tables
rather than in Spark: each batch produces table changes, which are committed atomically with the batch ID.
On restart, Spark resumes from its checkpoint and any batch that was already committed is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trovemart.functions.calendar import calendar_date
from trovemart.operators.frames import create_small_df, union_all
from trovemart.operators.sizes import input_bytes
from trovemart.session import shuffle_partitions
from trovemart.sources import filesystem
from trovemart.sources.operational import SCHEMAS, Sources, table_path
from trovemart.sources.scratch import scratch_scope
from trovemart.sources.store import Change, Store, Table

BatchJob = Callable[[DataFrame], Sequence[Change]]

# State is sorted by date and read a few days at a time. Small pages make Parquet page skipping more effective.
SMALL_PAGES = {"parquet.page.row.count.limit": "1000"}
# Approximate cap on a batch's on-disk bytes per shuffle partition, regardless of backlog size.
BATCH_BYTES_PER_PARTITION = 64 << 20
_LOG_DATES = {"received_date": "received_at", "date": "log_time"}
_DELIVERY = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def read_feed_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the schema of the source table ``table_name``."""
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(path)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union streams by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
    )


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    job: BatchJob,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies ``job`` to each batch. Without a ``trigger_interval``, it stops once caught up.

    ``name`` identifies the stream within the store, which also holds its checkpoint. A checkpoint is tied to its
    source paths, so a stream that reads other paths needs a different name.
    """
    checkpoint_dir = f"{store.root}/_checkpoints/{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so they are only unique together with the checkpoint's ID.
        progress = {
            "checkpoint": filesystem.read_text(
                store.spark, f"{checkpoint_dir}/metadata"
            ),
            "batch": batch_id,
        }
        if progress != store.note(f"{name}_progress"):
            with scratch_scope(store.spark):
                store.commit(
                    *job(batch), notes={f"{name}_progress": progress}, check=False
                )

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def backfill(
    store: Store,
    name: str,
    job: BatchJob,
    source_dir: str,
    tables: Sequence[str],
    min_batches: int,
) -> None:
    """Stream the new files of ``tables`` through ``job`` until caught up, targeting at least ``min_batches`` batches."""
    feeds = [
        _feed_with_new_files(store, source_dir, table, min_batches) for table in tables
    ]
    start(union_feeds(*feeds), store, name, job).awaitTermination()


def log_ledger(
    name: str, extra_columns: str, date_column: str = "received_date"
) -> Table:
    """Define a table that tracks the logs a stream has processed, clustered by ``date_column`` and ``id``."""
    columns = f"id binary, {date_column} date, {extra_columns}"
    return Table(
        name, columns, key=("id",), cluster_by=(date_column, "id"), options=SMALL_PAGES
    )


def filter_unseen_logs(logs: DataFrame, store: Store, *ledgers: Table) -> DataFrame:
    """Return the distinct logs not in any ledger, with only the ledgers' columns, sorted by date within partitions.

    Duplicates of a log share its dates, so only those dates are read from the ledgers. Ledgers store dates because
    Spark cannot skip Parquet row groups on a ``timestamp_ntz`` column.
    """
    dated_logs = logs.withColumns(
        {
            name: calendar_date(F.col(time_column))
            for name, time_column in _LOG_DATES.items()
        }
    )
    ledger_columns = {name for ledger in ledgers for name in ledger.schema.names}
    date_column = ledgers[0].cluster_by[0]
    new_logs = dated_logs.selectExpr(
        *(name for name in dated_logs.columns if name in ledger_columns)
    ).distinct()
    if any(map(store.has, ledgers)):
        date_filter = date_overlap_predicate(
            collect_epoch_days(dated_logs, date_column), date_column
        )
        processed_ids = union_all(
            store.read(ledger).filter(date_filter).select("id") for ledger in ledgers
        )
        new_logs = new_logs.join(processed_ids, "id", "left_anti")
    return new_logs.sortWithinPartitions(date_column)


def collect_epoch_days(
    df: DataFrame, start_expr: str, end_expr: str | None = None, margin: int = 0
) -> list[int]:
    """Collect the sorted, distinct epoch days covered by the rows' dates or date ranges, padded by ``margin`` days.

    The result size is bounded by the date span, not the row count.
    """
    day_ranges = df.selectExpr(
        f"unix_date({start_expr}) - {margin} AS low",
        f"unix_date({end_expr or start_expr}) + {margin} AS high",
    )
    return sorted(
        day
        for (day,) in day_ranges.selectExpr("explode(sequence(low, high))")
        .distinct()
        .collect()
    )


def date_overlap_predicate(
    days: Sequence[int], start_column: str, end_column: str | None = None
) -> str:
    """Build a Parquet pushdown predicate for rows whose date or date range includes any of the sorted ``days``."""
    consecutive_runs = (
        [day for _, day in run]
        for _, run in groupby(enumerate(days), lambda entry: entry[1] - entry[0])
    )
    overlap_template = f"{end_column or start_column} >= date_from_unix_date({{}}) AND {start_column} <= date_from_unix_date({{}})"
    return (
        " OR ".join(
            overlap_template.format(run[0], run[-1]) for run in consecutive_runs
        )
        or "false"
    )


def _feed_with_new_files(
    store: Store, source_dir: str, table_name: str, num_batches: int
) -> DataFrame:
    """Append the rows of a source table's new files to its feed table, and return that feed as a stream.

    Spark's file source tracks files by path only, so it would miss a file redelivered with different rows. Here
    files are tracked by path, size and modification time. The jobs themselves handle rows they have already processed.
    """
    spark = store.spark
    ledger = Table(
        f"{table_name}_deliveries", "delivery bigint, path string", key=("delivery",)
    )
    feed = Table(f"{table_name}_feed", SCHEMAS[table_name])
    files = spark.read.format("binaryFile").load(table_path(source_dir, table_name))
    # Safe to collect: the driver already holds the file listing.
    new_files = store.unseen(
        ledger, files.selectExpr(f"{_DELIVERY} AS delivery", "path")
    ).collect()
    if new_files or not store.has(feed):
        is_new = f"{_DELIVERY} IN ({', '.join(f'{fingerprint}L' for fingerprint, _ in new_files) or 'NULL'})"
        new_rows = Sources.parquet(spark, source_dir).table(table_name).filter(is_new)
        batched_feed = replace(
            feed,
            options={
                "maxRecordsPerFile": str(math.ceil(new_rows.count() / num_batches))
            },
        )
        store.commit(
            batched_feed.append(new_rows),
            ledger.append(create_small_df(spark, new_files, ledger.columns)),
            check=False,
        )
    backlog = spark.read.schema(feed.columns).parquet(store.folders(feed)[-1])
    num_batches = max(
        num_batches,
        input_bytes(backlog) / (BATCH_BYTES_PER_PARTITION * shuffle_partitions(spark)),
    )
    return read_feed_stream(
        spark,
        table_name,
        f"{store.root}/{feed.name}/*",
        math.ceil(len(backlog.inputFiles()) / num_batches),
    )
