"""Test that every operator handles empty tables, edge-case rows and extra columns with conflicting names."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    text_of,
    write_corpus,
)
from tests.support.compare import assert_rows, collect_rows
from trovemart.llm import licenses, queries, ranking, rules, toxicity
from trovemart.llm.decontamination import mark_contaminated
from trovemart.llm.near_duplicates import group_near_duplicates
from trovemart.llm.packing import pack_documents
from trovemart.llm.repeats import remove_repeats
from trovemart.llm.sharding import assign_shards
from trovemart.llm.token_files import read_token_files, write_token_files
from trovemart.sources.scratch import new_folder

JOBS = [
    queries.compressed_token_files,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.repeated_passage_removal,
    queries.packed_sequences,
    queries.license_scan,
    queries.balanced_shards,
    queries.near_duplicate_groups,
    queries.quality_rule_verdicts,
]
CONFLICTING_COLUMNS = """anchor copies digest evidence failure_bits first ids item_id kept label length license N_Words n_items
    n_removed node offset part position row score shard similarity size slot start strength with.dot""".split()


def make_labels(docs):
    return docs.selectExpr("doc_id", "doc_id % 2 AS label")


def make_license_catalogue(docs):
    return licenses.build_catalogue(docs.selectExpr("text", "'A' AS license"))


def through_token_files(docs):
    write_token_files(docs, tokens_dir := new_folder(docs.sparkSession, "tokens"), 0)
    return read_token_files(docs.sparkSession, tokens_dir)


OPERATORS = {
    "token files": through_token_files,
    "ranker": lambda docs: ranking.score_quality(
        docs, ranking.train_on_labels(docs, make_labels(docs))
    ),
    "leaks": lambda docs: mark_contaminated(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, make_labels(docs))
    ),
    "repeats": remove_repeats,
    "packing": lambda docs: pack_documents(docs, 16, 2).drop("sequence_id"),
    "licences": lambda docs: licenses.scan_licenses(docs, make_license_catalogue(docs)),
    "shards": lambda docs: assign_shards(docs, 2),
    "near duplicates": group_near_duplicates,
    "rules": lambda docs: rules.apply_policy(rules.evaluate_rules(docs)),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    result_df = job(spark, write_corpus(tmp_path, []))
    assert result_df.dtypes[0] == ("doc_id", "bigint") and not result_df.collect()


@pytest.mark.parametrize(
    "job",
    [queries.quality_scores, queries.toxicity_scores],
    ids=["quality", "toxicity"],
)
@pytest.mark.parametrize(
    "labels", [[], [(100, 1, 1), (3, None, None)]], ids=["no labels", "one class"]
)
def test_edge_case_rows_get_constant_score_with_empty_or_single_class_labels(
    spark, tmp_path, job, labels
):
    scored_rows = collect_rows(
        job(spark, write_corpus(tmp_path, EDGE_CASE_ROWS, labels)).select(
            "doc_id", "score"
        )
    )
    assert Counter(doc_id for doc_id, _ in scored_rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    (score,) = {score for _, score in scored_rows}
    assert 0 < score < 1


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_column_names_do_not_affect_results(spark, name):
    docs = documents(
        spark,
        [(doc_id, text_of(generate_words(doc_id // 2, 40))) for doc_id in range(5)],
        partitions=1,
    )
    baseline_df = OPERATORS[name](docs)
    result_df = OPERATORS[name](
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))
    )
    assert_rows(result_df.select(*baseline_df.columns), collect_rows(baseline_df))
    assert "text" not in baseline_df.columns or set(
        map(str.lower, CONFLICTING_COLUMNS)
    ) <= set(map(str.lower, result_df.columns))
