"""The game's operational source tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trovemart.functions.calendar import calendar_date, timestamp_ntz_literal

SCHEMAS = {
    "country": "code string, code3 string, name string",
    "city": "city_id binary, city_name string, latitude double, longitude double, postal_code string, "
    "country_code string",
    "user_table": "id binary, first_name string, last_name string, city_city_id binary",
    "user_move": "move_id bigint, user_id binary, city_city_id binary, moved_at timestamp_ntz",
    "treasure": "id binary, difficulty int, terrain int, city_city_id binary, owner_id binary",
    "stage": "id binary, sequence_number int, container_size int, visibility int, description string",
    "treasure_stages": "treasure_id binary, stages_id binary",
    "treasure_log": "id binary, hunter_id binary, treasure_id binary, log_type int, "
    "session_start timestamp_ntz, log_time timestamp_ntz, received_at timestamp_ntz",
    "rain_response": "response_id bigint, latitude double, longitude double, start_epoch bigint, "
    "end_epoch bigint, step_seconds int, rain array<float>",
    "geo_xml": "file_name string, file_text string",
    "graph_csv": "line_no bigint, export_date date, line_text string",
    "stage_csv": "file_name string, file_text string",
}
# Optional partition column of the log table, holding the date of ``received_at``.
ARRIVAL_DAY = "received_date"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


class Sources:
    """Exposes source tables as DataFrame attributes, e.g. ``sources.city``. Each is loaded on first access."""

    def __init__(self, table_loader: Callable[[str], DataFrame]):
        self._open_table = table_loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def parquet(cls, spark: SparkSession, source_dir: str) -> Sources:
        """Read tables stored in ``source_dir`` as ``NAME.parquet``, each a single file or a folder of files."""
        return cls(
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                table_path(source_dir, name)
            )
        )

    @classmethod
    def checked_parquet(cls, spark: SparkSession, source_dir: str) -> Sources:
        """Like :meth:`parquet`, but first validate each table against its declared schema."""
        return cls(
            lambda name: check_schema(
                name, spark.read.parquet(table_path(source_dir, name))
            )
        )

    def table(self, name: str) -> DataFrame:
        """Return the source table with the given name."""
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def received_before(self, cutoff: str) -> Sources:
        """Return a copy with only the logs received before ``cutoff``."""
        return self.replacing(
            treasure_log=self.treasure_log.filter(
                F.col("received_at") < timestamp_ntz_literal(cutoff)
            )
        )

    def received_through(self, cutoff: str | None) -> Sources:
        """Return a copy with only the logs received at or before ``cutoff``, or no logs if it is ``None``."""
        return self.replacing(
            treasure_log=self.treasure_log.filter(
                F.col("received_at") <= timestamp_ntz_literal(cutoff)
            )
        )

    def logs_since(self, start_time: str) -> DataFrame:
        """Return the logs received at or after ``start_time``, pruning earlier date partitions if there are any."""
        logs = self.treasure_log.filter(
            F.col("received_at") >= timestamp_ntz_literal(start_time)
        )
        return (
            logs.filter(
                F.col(ARRIVAL_DAY) >= calendar_date(timestamp_ntz_literal(start_time))
            )
            if ARRIVAL_DAY in logs.columns
            else logs
        )

    def latest_arrival(self) -> str | None:
        """Return the latest ``received_at`` timestamp, or ``None`` if there are no logs."""
        return self.treasure_log.agg(F.max("received_at").cast("string")).first()[0]


def table_path(source_dir: str, name: str) -> str:
    """Return the Parquet path of a source table under ``source_dir``."""
    return f"{source_dir}/{name}.parquet"


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Select a source table's declared columns. Raise :class:`SchemaMismatch` if any is missing or mistyped."""
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
    return df.select(*expected_types)
