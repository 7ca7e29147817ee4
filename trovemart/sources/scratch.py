"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a result truncates its lineage, protects it from executor loss, and gives Spark accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trovemart.sources.filesystem import get_filesystem_and_path

_RUN_ID = uuid.uuid4().hex
_owned_folders: set[str] = set()
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folders: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="trovemart-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's checkpoint subfolder, which is deleted on exit."""
    run_folder = f"{shared_folder(spark)}/trovemart-{_RUN_ID}"
    if run_folder not in _owned_folders:
        file_system, hadoop_path = get_filesystem_and_path(spark, run_folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _owned_folders.add(run_folder)
    return f"{run_folder}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``df`` to a temporary table and read it back. The table lasts until the application or scope ends."""
    spark = df.sparkSession
    folder = new_folder(spark, "step")
    df.write.parquet(folder, compression=codec)
    if (tracked_folders := _scope_folders.get()) is not None:
        tracked_folders.append(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            file_system, hadoop_path = get_filesystem_and_path(df.sparkSession, folder)
            file_system.delete(hadoop_path, True)


def materialize_with_metrics(
    df: DataFrame, *metrics: Column, codec: str | None = None
) -> tuple[Any, ...]:
    """Materialize ``df`` and return it followed by the aggregate ``metrics``, computed in the same pass."""
    observation = Observation()
    aliased_metrics = (
        metric.alias(f"measure_{index}") for index, metric in enumerate(metrics)
    )
    materialized_df = materialize(df.observe(observation, *aliased_metrics), codec)
    return materialized_df, *observation.get.values()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so that streaming jobs do not accumulate them."""
    tracked_folders: list[str] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            file_system, hadoop_path = get_filesystem_and_path(spark, folder)
            file_system.delete(hadoop_path, True)
