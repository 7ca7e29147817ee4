"""Ingest raw XML and CSV files into the source tables ``geo_xml``, ``stage_csv`` and ``graph_csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trovemart.functions.csv_text import split_csv_records, ends_inside_quotes
from trovemart.operators.frames import create_empty_df
from trovemart.operators.ordered import OrderedGroups
from trovemart.operators.skew import lookup_join
from trovemart.sources import filesystem
from trovemart.sources.operational import SCHEMAS, Sources, table_path
from trovemart.sources.scratch import materialize

# A CSV file up to this size is read as one row. Larger files are split into chunks of about LINES_PER_CHUNK lines.
MAX_WHOLE_FILE_BYTES = 8 << 20
LINES_PER_CHUNK = 10_000
# A chunk's name is the file name, followed by this marker and the chunk index.
CHUNK_MARKER = "#piece="
_FILE_POSITION_COLUMNS = ("file_block_start", "order_in_block")


def read_whole_files(
    spark: SparkSession, path: str, max_bytes: int | None = None
) -> DataFrame:
    """Return ``file_name, file_text`` for each UTF-8 file under ``path``. Each file must fit in one task's memory."""
    files = spark.read.text(path, wholetext=True)
    files = (
        files
        if max_bytes is None
        else files.filter(F.col("_metadata.file_size") <= max_bytes)
    )
    return files.selectExpr("_metadata.file_path AS file_name", "value AS file_text")


def read_csv_files(
    spark: SparkSession,
    path: str,
    max_bytes: int = MAX_WHOLE_FILE_BYTES,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Read CSV files of any size that have a header row, with the same output schema as :func:`read_whole_files`.

    Files larger than ``max_bytes`` are read in parallel and split at record boundaries into chunks that each
    repeat the header.
    """
    large_file_lines = spark.read.text(path, lineSep="\n").filter(
        F.col("_metadata.file_size") > max_bytes
    )
    lines = _with_record_start(
        OrderedGroups.of(
            _with_file_position(large_file_lines), ["file_path"], _FILE_POSITION_COLUMNS
        )
    )
    chunk_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("number", "line_text")))["line_text"], "\n"
    )
    chunk_index = F.expr(f"(record_start - 1) div {lines_per_piece} AS piece")
    chunks = materialize(
        lines.groupBy("file_path", chunk_index).agg(
            F.concat(chunk_text, F.lit("\n")).alias("text")
        )
    )

    headers = chunks.filter("piece = 0").select(
        "file_path", F.get(split_csv_records(F.col("text")), 0).alias("header")
    )
    chunks_with_header = lookup_join(
        chunks, materialize(headers), "file_path"
    ).selectExpr(
        f"concat(file_path, '{CHUNK_MARKER}', piece) AS file_name",
        r"if(piece = 0, text, concat_ws('\n', header, text)) AS file_text",
    )
    return read_whole_files(spark, path, max_bytes).unionByName(chunks_with_header)


def read_delivery(
    spark: SparkSession, path: str, export_date: str, after_line: int = 0
) -> DataFrame:
    """Return ``line_no, export_date, line_text`` for each line of the UTF-8 files under ``path``, of any size.

    Lines are numbered from ``after_line + 1``, ordered by file name and then by position in the file.
    """
    lines = _with_file_position(spark.read.text(path)).withColumn(
        "export_date", F.lit(export_date).cast("date")
    )
    numbered_lines = (
        OrderedGroups.of(lines, ["export_date"], ["file_path", *_FILE_POSITION_COLUMNS])
        .with_number("number")
        .rows()
    )
    return numbered_lines.select(
        (F.col("number") + after_line).alias("line_no"), "export_date", "line_text"
    )


def land_files(files: DataFrame, source_dir: str, table_name: str) -> DataFrame:
    """Append new files to the source table and return them, skipping any already ingested whole or in chunks."""
    source_file_name = F.substring_index("file_name", CHUNK_MARKER, 1).alias("whole")
    existing_files = materialize(
        _read_existing_table(files.sparkSession, source_dir, table_name)
        .select(source_file_name)
        .distinct()
    )
    new_files = materialize(
        lookup_join(
            files.select("*", source_file_name), existing_files, "whole", "left_anti"
        ).drop("whole")
    )
    new_files.write.parquet(table_path(source_dir, table_name), mode="append")
    return new_files


def land_delivery(
    spark: SparkSession, path: str, source_dir: str, export_date: str
) -> DataFrame:
    """Append the lines under ``path`` to ``graph_csv`` if ``export_date`` is new, and return that date's lines."""
    existing_lines = _read_existing_table(spark, source_dir, "graph_csv")
    lines = existing_lines.filter(
        F.col("export_date") == F.lit(export_date).cast("date")
    )
    if lines.isEmpty():
        lines = read_delivery(
            spark,
            path,
            export_date,
            after_line=existing_lines.agg(F.max("line_no")).first()[0] or 0,
        )
        lines.write.parquet(table_path(source_dir, "graph_csv"), mode="append")
    return lines


def _with_file_position(text_df: DataFrame) -> DataFrame:
    """Return each line with its sort keys: the file path, the split offset and the position within the split."""
    position_expr = "monotonically_increasing_id() AS order_in_block"
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        position_expr,
        "value AS line_text",
    )


def _with_record_start(lines: OrderedGroups) -> DataFrame:
    """Add each CSV line's ``number`` and ``record_start``, the number of the first line of its record.

    Whether a line starts inside quotes depends on all preceding lines, but each line can only preserve, toggle
    or reset the quote state. The state therefore follows from the last reset and the parity of the toggles since.
    """
    line = F.col("line_text")
    ends_quoted_from_outside = ends_inside_quotes(line)
    ends_quoted_from_inside = ends_inside_quotes(F.concat(F.lit('"'), line))
    toggle = (ends_quoted_from_outside & ~ends_quoted_from_inside).cast("int")
    reset_offset = F.when(
        ends_quoted_from_outside == ends_quoted_from_inside,
        ends_quoted_from_outside.cast("int") + F.col("flips"),
    )
    lines_with_state = (
        lines.with_number("number")
        .with_total("flips", toggle)
        .with_previous("settled", reset_offset)
    )
    new_record_start = F.when(
        (F.coalesce("settled", F.lit(0)) + F.col("flips") - toggle) % 2 == 0,
        F.col("number"),
    )
    lines_with_start = lines_with_state.with_previous(
        "earlier_start", new_record_start
    ).rows()
    return lines_with_start.withColumn(
        "record_start", F.coalesce(new_record_start, "earlier_start")
    )


def _read_existing_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    if filesystem.exists(spark, table_path(source_dir, table_name)):
        return Sources.parquet(spark, source_dir).table(table_name)
    return create_empty_df(spark, StructType.fromDDL(SCHEMAS[table_name]))
