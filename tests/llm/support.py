"""Helpers for building small test corpora. All texts are synthetic, and many are deliberate edge cases."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.support.compare import assert_rows, collect_rows
from trovemart.operators.frames import create_small_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ze".split()


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate seeded random words. Different seeds are unlikely to share a long word sequence."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def text_of(*parts: Iterable[str]) -> str:
    """Join word sequences into a single space-separated string."""
    return " ".join(word for part in parts for word in part)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_random_words(words: list[str], n_edits: int, seed: object) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    positions = set(Random(str(seed)).sample(range(len(words)), n_edits))
    return [
        f"x{seed}y{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two  words\n",
    "a\x00b \x1c c\x85d e\xa0f\u2003 g",
    "Écoute, écoute… 漢字\u3000かな 😀😀 İ ß",
    "it's <|endoftext|> they'll  \n\n 12,5",
    "x" * 5_000,
    "la " * 100,
    "same line\nsame line\r\nsame line\n \n \nsame line",
    text_of(generate_words("long", 250_000)),
]
# Includes null ids, a duplicate row, and two different texts with the same id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -2),
    (None, None),
    (None, text_of(generate_words("no id", 60))),
    *[(100, text_of(generate_words("twice", 60)))] * 2,
    (100, text_of(generate_words("namesake", 60))),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with the given number of partitions."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def write_corpus(
    source_dir: Path,
    rows: Iterable[tuple],
    labels: Iterable[tuple] = (),
    items: Iterable[tuple] = (),
) -> str:
    """Write the ``documents``, ``labels`` and ``benchmark`` tables as Parquet and return the directory path."""
    long_type = pa.int64()
    int_type = pa.int32()
    string_type = pa.string()
    doc_rows = [
        (doc_id, text, "en" if text else None, None, text and len(text) or None)
        for doc_id, text in rows
    ]
    for name, schema, table_rows in (
        (
            "documents",
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            doc_rows,
        ),
        (
            "labels",
            {"doc_id": long_type, "quality": int_type, "toxic": int_type},
            labels,
        ),
        ("benchmark", {"item_id": long_type, "text": string_type}, items),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in table_rows], pa.schema(schema)
        )
        pq.write_table(table, source_dir / f"{name}.parquet")
    return str(source_dir)


def column(source_dir: str, table_name: str, name: str) -> dict:
    """Read one column of a source table into a dict keyed by id."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[name].to_pylist()))


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    """Load a tokenizer from ``TOKENIZER_DIR`` directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def plain_ids(text: str | None) -> list[int]:
    """Return reference token ids by encoding the full text in one tokenizer call."""
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def assert_matches_sql(result: DataFrame, source_dir: str, query: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as a DuckDB query over the source documents."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{source_dir}/documents.parquet'"
        )
        actual = result.toArrow()
        expected = connection.sql(query).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, collect_rows(expected))
