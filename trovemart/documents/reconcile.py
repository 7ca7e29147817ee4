"""Reconcile stage documents with the stage tables they were exported from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.functions.text import id_from_hex
from trovemart.operators.skew import lookup_join
from trovemart.sources.operational import Sources
from trovemart.sources.scratch import materialize

COMPARED_FIELDS = ("sequence_number", "container_size", "description")
_PROBLEM_EXPR = """CASE
    WHEN stage_id IS NULL OR treasure_id IS NULL THEN 'bad_id'
    WHEN stored IS NULL THEN 'unknown_stage'
    WHEN is_linked IS NULL THEN 'other_treasure'
    WHEN stored != written THEN 'other_content'
END"""


def find_mismatched_documents(documents: DataFrame, sources: Sources) -> DataFrame:
    """Return ``doc_id, file_name, stage_id, problem`` for each document that does not match the stage tables."""
    id_cols = (
        id_from_hex(F.col(name)).alias(name) for name in ("treasure_id", "stage_id")
    )
    doc_hashes = materialize(
        documents.select(
            "doc_id", "file_name", *id_cols, _content_hash().alias("written")
        )
    )
    stage_hashes = sources.stage.select(
        F.col("id").alias("stage_id"), _content_hash().alias("stored")
    )
    links = sources.treasure_stages.distinct().selectExpr(
        "treasure_id", "stages_id AS stage_id", "true AS is_linked"
    )

    joined = lookup_join(doc_hashes, stage_hashes, "stage_id", "left")
    joined = lookup_join(
        joined, links, ["treasure_id", "stage_id"], "left", census=doc_hashes
    )
    classified = joined.selectExpr(
        "doc_id", "file_name", "stage_id", f"{_PROBLEM_EXPR} AS problem"
    )
    return classified.filter("problem IS NOT NULL")


def _content_hash() -> Column:
    """Hash the compared fields to avoid shuffling long descriptions. Nulls become empty strings, as in CSV."""
    string_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in COMPARED_FIELDS
    )
    return F.unhex(F.sha2(F.to_json(F.array(*string_cols)), 256))
