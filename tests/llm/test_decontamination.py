"""Tests for benchmark leak detection against a brute-force comparison of every window with every item."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    column,
    documents,
    replace_random_words,
    generate_words,
    text_of,
)
from tests.support.compare import assert_rows, collect_rows
from trovemart.llm import queries, shingle_screen
from trovemart.llm.decontamination import (
    HammingIndex,
    MatchConfig,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from trovemart.llm.words import Words
from trovemart.operators.frames import create_small_df

BENCHMARK_ITEMS = [
    generate_words(f"item {item_id}", length)
    for item_id, length in enumerate([8, 14, 30, 30, 55, 300])
]


@pytest.fixture
def benchmark(spark):
    rows = [(item_id, text_of(words)) for item_id, words in enumerate(BENCHMARK_ITEMS)]
    return create_small_df(
        spark, [*rows, rows[1], (8, None), (9, "?!")], "item_id long, text string"
    )


def compute_shingle_weights(words: list[str]) -> Counter:
    hashes = Words.of([text_of(words).encode()]).grams(3).tolist()
    weights = Counter()
    for pos in range(len(words) - 2):
        weights[hashes[pos]] += sum(min(len(word), 12) for word in words[pos : pos + 3])
    return weights


def reference_simhash(shingles: Counter) -> np.ndarray:
    return np.array(
        [
            sum(w if shingle >> bit & 1 else -w for shingle, w in shingles.items()) > 0
            for bit in range(64)
        ]
    )


@pytest.mark.parametrize(
    ("radius", "blocks"), [(0, 2), (3, 4), (11, 4), (17, 6), (20, 7)]
)
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 150, np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.permutation(64)[: radius + n % 2].tolist())
        for n in range(150)
    ]
    probes = fingerprints ^ np.array(flip_masks, np.uint64)
    actual = HammingIndex(
        fingerprints, MatchConfig(radius=radius, blocks=blocks)
    ).search(probes)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert len(expected[0]) >= 75 and np.array_equal(actual[:2], expected)


@pytest.mark.parametrize(
    ("part_bytes", "max_slots"), [(300, 1 << 20), (1 << 20, 1 << 20), (300, 8)]
)
def test_find_leaks_matches_brute_force(
    spark, benchmark, monkeypatch, part_bytes, max_slots
):
    monkeypatch.setattr(shingle_screen, "MAX_SLOTS", max_slots)
    texts = [
        generate_words(n, n % 3 * 9)
        + replace_random_words(BENCHMARK_ITEMS[n % 5], n // 10, n)[n % 2 :]
        + generate_words(-n, n % 4 * 5)
        for n in range(50)
    ]
    texts += [
        BENCHMARK_ITEMS[1] + BENCHMARK_ITEMS[2] + BENCHMARK_ITEMS[1],
        BENCHMARK_ITEMS[4][:45],
        BENCHMARK_ITEMS[4][:28],
        BENCHMARK_ITEMS[4][28:],
        replace_random_words(BENCHMARK_ITEMS[5], 9, "long"),
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(BENCHMARK_ITEMS):
            item_shingles = compute_shingle_weights(item)
            matches = []
            for start in range(max(len(words) - len(item), 0) + 1):
                window_shingles = compute_shingle_weights(
                    words[start : start + len(item)]
                )
                if (
                    similarity := (item_shingles & window_shingles).total()
                    / (item_shingles | window_shingles).total()
                ) >= 0.6:
                    end = min(start + len(item), len(words))
                    distance = (
                        reference_simhash(item_shingles)
                        != reference_simhash(window_shingles)
                    ).sum()
                    matches += [
                        (doc_id, item_id, start, end, int(distance), similarity)
                    ] * int(distance <= 20)
            expected += sorted(matches, key=lambda leak: -leak[-1])[:1]
    assert len(texts) / 2 < len(expected) < len(texts)
    docs = documents(
        spark,
        [(doc_id, text_of(words)) for doc_id, words in enumerate(texts)],
        partitions=1,
    )
    assert_rows(find_leaks(docs, benchmark, part_bytes=part_bytes), expected)


def test_scans_corpus_once_with_sharded_benchmark_and_skewed_matches(spark):
    items = [
        generate_words(f"part {item_id}", 20 + item_id % 9) for item_id in range(200)
    ]
    item_id_by_doc = {
        doc_id: doc_id % 200 if doc_id % 3 else 0
        for doc_id in range(900)
        if doc_id % 3 < 2
    }
    rows = [
        (
            n,
            text_of(
                generate_words(n, 400),
                items[item_id_by_doc[n]] if n in item_id_by_doc else [],
            ),
        )
        for n in range(900)
    ]
    docs = documents(spark, rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    benchmark = create_small_df(
        spark, enumerate(map(text_of, items)), "item_id long, text string"
    )
    leaks = find_leaks(
        docs.mapInArrow(count_rows, docs.schema), benchmark, part_bytes=600
    )
    assert_rows(
        leaks.select("doc_id", "item_id", "start_word"),
        [(*pair, 400) for pair in item_id_by_doc.items()],
    )
    assert rows_read.value == len(rows)


@pytest.mark.parametrize("items", [[], [(1, None), (None, "?!")]])
def test_keeps_all_rows_when_benchmark_has_no_words(spark, items):
    docs = documents(spark, EDGE_CASE_ROWS)
    benchmark = create_small_df(spark, items, "item_id long, text string")
    assert_rows(drop_contaminated(docs, benchmark, originals=docs), EDGE_CASE_ROWS)


def test_recall_is_at_least_90_percent_near_similarity_threshold(spark):
    items = [
        generate_words(f"recall {item_id}", 15 + item_id % 45)
        for item_id in range(1_200)
    ]
    texts = [
        replace_random_words(item, round(len(item) / 14), item_id)
        for item_id, item in enumerate(items)
    ]
    shingle_pairs = [
        (compute_shingle_weights(item), compute_shingle_weights(text))
        for item, text in zip(items, texts)
    ]
    borderline_ids = {
        n
        for n, (a, b) in enumerate(shingle_pairs)
        if 0.6 <= (a & b).total() / (a | b).total() < 0.7
    }
    benchmark = create_small_df(
        spark, enumerate(map(text_of, items)), "item_id long, text string"
    )
    leaks = find_leaks(documents(spark, enumerate(map(text_of, texts))), benchmark)
    detected_ids = {
        doc_id
        for (doc_id,) in collect_rows(leaks.filter("doc_id = item_id").select("doc_id"))
    }
    assert len(borderline_ids) > 500 and len(
        detected_ids & borderline_ids
    ) >= 0.9 * len(borderline_ids)


def test_detects_short_items_and_items_without_spaces(spark):
    # The benchmark items are synthetic.
    items = [
        "Who found Velmorath?",
        "zu quor",
        "Blorvish",
        "宝藏藏在哪座山的后面？它藏在北边的老松树下。",
        "สมบัติอยู่ที่ไหน",
    ]
    texts = [
        f"{text_of(generate_words(item, 30))} {item.upper()} and so on"
        for item in items[:3]
    ]
    texts += [
        f"他问道{items[3].replace('？', '，')}然后就走了",
        f"เขาถามว่า{items[4]}แล้วก็ไป",
        "who found zu blorvishes 宝藏",
    ]
    benchmark = create_small_df(spark, enumerate(items), "item_id long, text string")
    marked = mark_contaminated(documents(spark, enumerate(texts)), benchmark)
    assert_rows(
        marked.select("doc_id", "item_id"), [*zip(range(5), range(5)), (5, None)]
    )


def test_detects_leaks_regardless_of_case_punctuation_or_length_and_keeps_edge_case_rows(
    spark, benchmark
):
    # The leaks are synthetic.
    reformatted_item = "“" + "!!\n".join(BENCHMARK_ITEMS[2]).upper() + "”…"
    contaminated_rows = [
        (100, reformatted_item),
        (
            None,
            text_of(
                generate_words("far", 200_000), BENCHMARK_ITEMS[3], BENCHMARK_ITEMS[1]
            ),
        ),
    ] * 2
    docs = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    assert_rows(drop_contaminated(docs, benchmark), EDGE_CASE_ROWS)
    marked = (
        mark_contaminated(docs, benchmark)
        .filter("contaminated")
        .select("doc_id", "n_items", "item_id")
    )
    assert_rows(marked, [(100, 1, 2), (None, 2, 1)] * 2)


def test_marks_only_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalise_inner_words(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.casefold())[1:-1])

    items = [
        normalise_inner_words(text)
        for text in column(sample_dir, "benchmark", "text").values()
    ]
    texts = {
        doc_id: normalise_inner_words(text)
        for doc_id, text in column(sample_dir, "documents", "text").items()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
