"""Corpus pipeline that filters, deduplicates and decontaminates raw documents, then packs them into training sequences.

Each stage takes the Spark session, the previous stage's output and the source directory. All stages except the last
preserve their input columns, regardless of column names. Every stage treats null text as empty, processes text without
truncation, accepts rows with null or duplicate ids, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.llm.batches import read_source_table, short_lived_shuffles
from trovemart.llm.decontamination import drop_contaminated
from trovemart.llm.near_duplicates import drop_near_duplicates
from trovemart.llm.packing import assemble_sequences, pack_documents
from trovemart.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENS
from trovemart.llm.repeats import remove_repeats
from trovemart.llm.rules import drop_rejected
from trovemart.operators.frames import update_where
from trovemart.operators.sizes import ensure_parallelism
from trovemart.sources.scratch import new_folder, scratch_scope


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality rules, including those with no text.

    The rules evaluate each row's full text and ignore other columns, so duplicates are all kept or all dropped.
    """
    return drop_rejected(ensure_parallelism(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with a five-word shingle similarity of at least 0.8, keeping the lowest id per group.

    Null ids sort last, and duplicate rows collapse to one. Documents with no words never match and are all kept.
    Shingles are computed over the full text; other columns are ignored.
    """
    return drop_near_duplicates(ensure_parallelism(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages, update ``n_chars``, and drop documents that lose all their words.

    Every occurrence is removed, regardless of position or text length, so no tie-breaking is needed and duplicate rows
    are all dropped. Documents that had no words are kept. Other columns pass through, even if their names collide with
    the operator's output columns.
    """
    # Alias the extra columns by position to avoid name collisions with the operator's output columns.
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    deduped = remove_repeats(ensure_parallelism(docs).toDF(*aliases)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    new_values = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    updates = {
        name: new_values[name].cast(dtype)
        for name, dtype in docs.dtypes
        if name in new_values
    }
    return (
        update_where(deduped, F.col("n_removed") > 0, updates)
        .select(*aliases)
        .toDF(*docs.columns)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` source table, even if an earlier stage removed part of it.

    The full text is searched and other columns are ignored, so duplicates are all kept or all dropped. Documents with
    no words are kept.
    """
    originals = ensure_parallelism(
        read_source_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return drop_contaminated(
        ensure_parallelism(docs),
        read_source_table(spark, sf_dir, "benchmark"),
        originals=originals,
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, their checksum and its position in a sequence.

    Long texts are split into as many chunks as needed, empty texts yield only the end token, and duplicate rows are
    packed separately. Chunks of equal length are placed in id order. Columns other than id and text are dropped.
    """
    return pack_documents(
        ensure_parallelism(docs), SEQUENCE_TOKENS, SEQUENCE_END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` source table, writing each result to Parquet and reading it back.

    If given, ``output_dir`` must be a new directory. It retains one subdirectory per stage, plus the assembled
    ``sequences``.
    """
    output_root = output_dir or new_folder(spark, "corpus")
    docs = read_source_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output_root}/{name}"
        with scratch_scope(spark), short_lived_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    if output_dir:
        assemble_sequences(docs).write.parquet(f"{output_dir}/sequences")
    return docs
