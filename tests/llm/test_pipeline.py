"""Test that each corpus pipeline stage processes the output of the previous stage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    plain_ids,
    generate_words,
    text_of,
    write_corpus,
)
from tests.llm.test_odd_tables import CONFLICTING_COLUMNS
from tests.support.compare import assert_rows, collect_rows
from trovemart.sources.scratch import materialize

ITEM = generate_words("item", 20)
PASSAGE = generate_words("passage", 60)
ORIGINAL = generate_words("original", 200)
# Synthetic documents, each designed to exercise one stage.
INJECTED_DOCS = {
    201: text_of(generate_words("clean", 900)),
    202: "### ".join(generate_words("junk", 80)),
    203: text_of(ORIGINAL),
    204: text_of(ORIGINAL),
    205: text_of(replace_random_words(ORIGINAL, 3, 0)),
    206: text_of(generate_words("before", 30), PASSAGE),
    207: text_of(PASSAGE, generate_words("after", 30)),
    208: text_of(PASSAGE),
    209: text_of(generate_words("leaky", 50), ITEM),
}


def test_pipeline_applies_every_stage_and_packs_clean_documents(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, [*EDGE_CASE_ROWS, *INJECTED_DOCS.items()], items=[(1, text_of(ITEM))]
    )
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"))
    source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    remaining_ids = set(INJECTED_DOCS)
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{202}, {204, 205}, {208}, {209}]
    ):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        remaining_ids = remaining_ids - dropped_ids
        assert (
            stage_df.dtypes == source_df.dtypes
            and stage_df.filter("n_chars != length(text)").isEmpty()
        )
        assert_rows(
            stage_df.filter("doc_id > 200").select("doc_id"), zip(remaining_ids)
        )

    expected = [
        (201, INJECTED_DOCS[201]),
        (203, INJECTED_DOCS[203]),
        (206, text_of(generate_words("before", 30))),
    ]
    expected += [
        (207, text_of(generate_words("after", 30))),
        *{row for row in EDGE_CASE_ROWS[-6:] if row[1]},
    ]
    assert_rows(stage_df.select("doc_id", "text"), expected)
    assert packed_df.agg(F.sum("length")).first()[0] == sum(
        len(plain_ids(text)) + 1 for _, text in expected
    )
    pieces = sorted(
        collect_rows(packed_df.filter("doc_id = 201").select("piece", "ids"))
    )
    assert np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist() == [
        *plain_ids(INJECTED_DOCS[201]),
        2,
    ]


def test_decontamination_detects_partial_benchmark_item_after_passage_removal(
    spark, tmp_path
):
    item = generate_words("long item", 55)
    fully_repeated_item = generate_words("item that is cut away", 40)
    passages = [item, item[:36], fully_repeated_item, fully_repeated_item]
    rows = [
        (doc_id, text_of(generate_words(doc_id, 80), passage))
        for doc_id, passage in enumerate(passages)
    ]
    corpus_dir = write_corpus(
        tmp_path, rows, items=enumerate(map(text_of, [item, fully_repeated_item]))
    )
    deduplicated_df = materialize(
        corpus_pipeline.cut_repeated_passages(spark, documents(spark, rows), corpus_dir)
    )
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, deduplicated_df, corpus_dir
    )
    assert_rows(
        decontaminated_df,
        [(doc_id, text_of(generate_words(doc_id, 80))) for doc_id in (1, 2, 3)],
    )


def test_packing_handles_edge_case_rows_and_ignores_extra_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other"))
    )
    packed_df = corpus_pipeline.pack_into_sequences(spark, docs, "unused")
    assert packed_df.agg(F.sum("length")).first()[0] == sum(
        len(plain_ids(text)) + 1 for _, text in EDGE_CASE_ROWS
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES[:-1],
    ids=dict(corpus_pipeline.STAGES[:-1]),
)
def test_stage_preserves_schema_and_clean_rows(spark, tmp_path, name, stage):
    rows = [(1, INJECTED_DOCS[201]), (None, INJECTED_DOCS[203]), (2, None), (3, "")]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "others", "kept_text"], F.lit("other"))
    )
    result_df = stage(
        spark, docs, write_corpus(tmp_path, [], items=[(1, text_of(ITEM))])
    )
    assert result_df.dtypes == docs.dtypes
    assert_rows(
        result_df,
        collect_rows(docs.filter("text > ''") if name == "quality_rules" else docs),
    )
