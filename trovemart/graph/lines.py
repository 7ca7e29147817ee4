"""Parse, validate and export the six-field visit CSV used to load the graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.functions.calendar import month_start
from trovemart.functions.csv_text import split_csv_fields, csv_value
from trovemart.functions.text import id_from_hex, id_to_hex
from trovemart.operators.frames import with_pushdown_barrier
from trovemart.operators.sizes import ensure_parallelism
from trovemart.operators.skew import distinct_lookup_join, lookup_join
from trovemart.sources.operational import SCHEMAS, Sources
from trovemart.sources.store import Store, Table
from trovemart.warehouse.logs import deduplicate_logs
from trovemart.warehouse.users import get_city_addresses

FIELDS = ("hunter_id", "full_name", "log_id", "treasure_id", "city", "country")

MISMATCHED_LINES = Table("disputed_lines", f"{SCHEMAS['graph_csv']}, status string")
VISITS_CSV = Table(
    "visits_csv",
    ", ".join(f"{name} string" for name in FIELDS) + ", month date",
    partition_by=("month",),
    format="csv",
    options={
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a column with the exact text of each CSV field, and a ``well_formed`` flag for exactly six fields."""
    split_lines = with_pushdown_barrier(
        ensure_parallelism(lines, "line_no"),
        "fields",
        split_csv_fields(F.col("line_text")),
    )
    values = (
        csv_value(F.get("fields", index)).alias(name)
        for index, name in enumerate(FIELDS)
    )
    return split_lines.select(
        *lines.columns, (F.size("fields") == len(FIELDS)).alias("well_formed"), *values
    )


def parse_visits(lines: DataFrame) -> DataFrame:
    """Return ``line_no`` and the fields needed to build the graph for each well-formed line."""
    return (
        parse_lines(lines)
        .filter("well_formed")
        .select("line_no", *FIELDS)
        .drop("log_id")
    )


def classify_lines(lines: DataFrame, logs: DataFrame) -> DataFrame:
    """Add a ``status`` to each line: malformed, bad_id, unknown_log, mismatch or ok. Names are not compared."""
    ids = {
        name: id_from_hex(F.col(name))
        for name in ("hunter_id", "log_id", "treasure_id")
    }
    parsed = (
        parse_lines(lines).withColumns(ids).select(*lines.columns, "well_formed", *ids)
    )
    log_lookup = deduplicate_logs(logs, "hunter_id", "treasure_id").selectExpr(
        "log_id", "(hunter_id, treasure_id) AS logged"
    )
    status = (
        F.when(~F.col("well_formed"), "malformed")
        .when(
            F.expr("hunter_id IS NULL OR log_id IS NULL OR treasure_id IS NULL"),
            "bad_id",
        )
        .when(F.col("logged").isNull(), "unknown_log")
        .when(
            F.expr("logged.hunter_id = hunter_id AND logged.treasure_id = treasure_id"),
            "ok",
        )
        .otherwise("mismatch")
    )
    # Splitting on commas works for nearly all lines, which is enough to detect hot keys without parsing twice.
    approx_log_ids = lines.select(
        id_from_hex(F.expr("""btrim(split_part(line_text, ',', 3), '"')""")).alias(
            "log_id"
        )
    )
    return lookup_join(
        parsed, log_lookup, "log_id", "left", census=approx_log_ids
    ).select(*lines.columns, status.alias("status"))


def reconcile_lines(sources: Sources, store: Store) -> DataFrame:
    """Store the lines that do not match the log table, and return line counts by export date and status."""
    lines = sources.graph_csv
    store.commit(
        MISMATCHED_LINES.replace(
            classify_lines(lines, sources.treasure_log).filter("status != 'ok'")
        )
    )
    # Count every line as ok, then subtract each mismatched line from ok and add it to its actual status.
    adjustments = store.read(MISMATCHED_LINES).selectExpr(
        "export_date", "stack(2, 'ok', -1, status, 1) AS (status, lines)"
    )
    counts = lines.selectExpr(
        "export_date", "'ok' AS status", "1 AS lines"
    ).unionByName(adjustments)
    return (
        counts.groupBy("export_date", "status")
        .agg(F.sum("lines").alias("line_count"))
        .filter("line_count > 0")
    )


def build_visit_records(sources: Sources) -> DataFrame:
    """Return the CSV fields and ``month`` received for each log with a matching hunter, treasure, city and country."""

    def to_single_line(text: Column) -> Column:
        return F.translate(F.coalesce(text, F.lit("")), "\r\n", "  ")

    logs = sources.treasure_log
    full_name = to_single_line(F.concat_ws(" ", "first_name", "last_name")).alias(
        "full_name"
    )
    hunters = sources.user_table.select(F.col("id").alias("hunter_id"), full_name)
    addresses = get_city_addresses(sources).withColumns(
        {name: to_single_line(F.col(name)) for name in ("city", "country")}
    )
    treasures = sources.treasure.selectExpr(
        "id AS treasure_id", "city_city_id AS city_id"
    )
    treasure_locations = lookup_join(treasures, addresses, "city_id").drop("city_id")

    logs_with_month = logs.withColumn("month", month_start(F.col("received_at")))
    columns = ("id AS log_id", "hunter_id", "treasure_id", "month", "full_name")
    records = distinct_lookup_join(
        logs_with_month, hunters, "hunter_id", columns, census=logs
    )
    records = lookup_join(records, treasure_locations, "treasure_id", census=logs)
    return records.withColumns(
        {
            name: id_to_hex(F.col(name))
            for name in ("hunter_id", "log_id", "treasure_id")
        }
    )


def export_visits(sources: Sources, store: Store) -> DataFrame:
    """Write all visits as headerless CSV partitioned by month, and return a manifest of per-month counts."""
    store.commit(
        VISITS_CSV.replace(build_visit_records(sources).hint("rebalance", "month"))
    )
    distinct_count_fields = {
        "hunters": "hunter_id",
        "treasures": "treasure_id",
        "hunter_names": "full_name",
        "city_names": "city",
    }
    return (
        store.read(VISITS_CSV)
        .fillna("")
        .groupBy("month")
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_distinct(field).alias(name)
                for name, field in distinct_count_fields.items()
            ),
        )
    )
