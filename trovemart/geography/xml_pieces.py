"""Split XML files of any size into small documents for parallel parsing, so no task has to load a whole file.

Spark's built-in XML reader uses one task per file and matches the row tag at any depth. This module instead reads a
file as *blocks* that each start at ``<c``, the common prefix of ``<country`` and ``<city``. That delimiter may also
occur in a comment or deep inside another element, which can only be determined from all the preceding text. Each block
therefore gets a *summary* (the ``outline`` column) of the elements it closes and opens for every possible initial lexer
state. A sequential scan of a file's summaries then resolves each block's actual context.

A *chunk* (the ``piece`` column) is a sequence of blocks, prefixed with the file's prolog and the open start tags and
followed by the missing end tags. The chunks are all well-formed if and only if the file is, and they contain the same
cities under the same countries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.geography.xml_import import (
    CONTINUATION_MARKER,
    NOT_WELL_FORMED,
    parse_files,
)
from trovemart.operators.frames import with_pushdown_barrier
from trovemart.operators.skew import lookup_join
from trovemart.sources.files import CHUNK_MARKER, MAX_WHOLE_FILE_BYTES, read_whole_files
from trovemart.sources.scratch import materialize
from trovemart.sources.shipping import ship_library

ELEMENTS_PER_CHUNK = 5_000
_SPLIT_DELIMITER = "<c"
# Terminators for comments, CDATA sections and processing instructions. A block starts inside at most one of these.
_CLOSING_DELIMITERS = {"!--": "-->", "![CDATA[": "]]>", "?": "?>"}
_LEXER_STATES = ("", *_CLOSING_DELIMITERS.values())
_QUOTED = r""""[^"]*+"|'[^']*+'"""
_ASIDE = r"<!--.*?-->|<\?.*?\?>"
_TAG = re.compile(
    rf"""<(?:(!--|!\[CDATA\[|\?)|(/)[^<>]*+>|[^\s<>!/](?:{_QUOTED}|[^<>"']++)*+>)"""
)
_DOCTYPE = rf"""<!DOCTYPE(?:{_QUOTED}|\[(?:{_ASIDE}|{_QUOTED}|(?!<!--|<\?)[^\]"'])*+\]|[^\[>"'])*+>"""
_PROLOG = re.compile(rf"\ufeff?(?:\s++|{_ASIDE}|{_DOCTYPE})*+(?=<[^!?])", re.DOTALL)
_TAG_NAME = re.compile(r"<([^\s>]+)")

_BLOCK_SUMMARY_SCHEMA = "prolog string, effects array<struct<state: int, closed: int, opened: array<string>>>"
_TRANSITION_TYPE = pa.struct(
    {"state": pa.int32(), "closed": pa.int32(), "opened": pa.list_(pa.string())}
)
_WRAPPER_SCHEMA = "file_name string, split long, place long, piece long, before string, after string, is_broken boolean"
_BLOCK_KEY = ["file_name", "split", "place"]


def read_xml_files(
    spark: SparkSession,
    path: str,
    max_bytes: int = MAX_WHOLE_FILE_BYTES,
    elements_per_piece: int = ELEMENTS_PER_CHUNK,
) -> DataFrame:
    """Read the UTF-8 files under ``path`` as ``file_name, file_text``, chunking those larger than ``max_bytes``."""
    large_files = spark.read.text(path, lineSep=_SPLIT_DELIMITER).filter(
        F.col("_metadata.file_size") > max_bytes
    )
    metadata_columns = (
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
    )
    parts = large_files.selectExpr(
        *metadata_columns,
        "monotonically_increasing_id() AS number",
        "make_valid_utf8(value) AS part",
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("number", "part")))["part"],
        _SPLIT_DELIMITER,
    ).alias("text")
    raw_blocks = materialize(
        parts.groupBy(
            "file_name", "split", F.expr(f"number div {elements_per_piece} place")
        ).agg(text)
    )

    # The reader strips the delimiter, so prepend it to every block except the first in each file.
    first_blocks = materialize(
        raw_blocks.filter("split = 0")
        .groupBy("file_name")
        .agg(F.min("place").alias("first"))
    )
    restored_text = F.expr(
        f"if(split = 0 AND place = first, text, '{_SPLIT_DELIMITER}' || text)"
    )
    blocks = (
        lookup_join(raw_blocks, first_blocks, "file_name")
        .withColumn("text", restored_text)
        .drop("first")
    )
    return read_whole_files(spark, path, max_bytes).unionByName(
        _assemble_chunks(blocks)
    )


def split_large_files(
    files: DataFrame, elements_per_piece: int = ELEMENTS_PER_CHUNK
) -> DataFrame:
    """Split files with more than ``elements_per_piece`` elements into chunks, returning ``file_name, file_text``."""
    is_large = F.regexp_count("file_text", F.lit(_SPLIT_DELIMITER)) > elements_per_piece
    split_files = with_pushdown_barrier(
        files.filter(is_large), "parts", F.split("file_text", f"(?={_SPLIT_DELIMITER})")
    )
    block_starts = f"sequence(1, size(parts), {elements_per_piece})"
    block_texts = f"transform({block_starts}, start -> array_join(slice(parts, start, {elements_per_piece}), ''))"
    blocks = split_files.selectExpr(
        "file_name", "0L AS split", f"posexplode({block_texts}) AS (place, text)"
    )
    return files.filter(~is_large).unionByName(
        _assemble_chunks(blocks.repartition(*_BLOCK_KEY))
    )


def _assemble_chunks(blocks: DataFrame) -> DataFrame:
    """Assemble chunks for valid files. For invalid files, return the raw blocks with the error code in their names."""
    ship_library(blocks.sparkSession)
    summarized_blocks = materialize(
        blocks.withColumn(
            "outline", F.arrow_udf(_summarize_blocks, _BLOCK_SUMMARY_SCHEMA)("text")
        )
    )
    wrappers = (
        summarized_blocks.select(*_BLOCK_KEY, "outline.*")
        .groupBy("file_name")
        .applyInArrow(_compute_block_wrappers, _WRAPPER_SCHEMA)
    )
    assigned_blocks = lookup_join(summarized_blocks, materialize(wrappers), _BLOCK_KEY)

    wrapped_block = F.struct(
        "split", "place", F.concat("before", "text", "after").alias("text")
    )
    text = F.array_join(F.sort_array(F.collect_list(wrapped_block))["text"], "").alias(
        "file_text"
    )
    chunks = materialize(
        assigned_blocks.filter("NOT is_broken").groupBy("file_name", "piece").agg(text)
    )
    chunk_name = f"format_string('%s{CHUNK_MARKER}%09d', file_name, piece)"
    parse_results = parse_files(
        chunks.selectExpr(f"{chunk_name} AS file_name", "file_text")
    ).select("file_name", "problem")
    unbalanced_files = assigned_blocks.filter("is_broken").select(
        "file_name", F.lit(NOT_WELL_FORMED).alias("problem")
    )
    file_errors = materialize(
        parse_results.dropna()
        .union(unbalanced_files)
        .groupBy("file_name")
        .agg(F.expr("max(problem) problem"))
    )

    valid_chunks = lookup_join(
        chunks, file_errors, "file_name", "left_anti"
    ).selectExpr(f"{chunk_name} AS file_name", "file_text")
    rejected_block_name = f"format_string('%s{CHUNK_MARKER}%015d%019d:%s', file_name, split, place, problem)"
    return valid_chunks.union(
        lookup_join(summarized_blocks, file_errors, "file_name").selectExpr(
            rejected_block_name, "text"
        )
    )


def _summarize_blocks(texts: pa.Array) -> pa.Array:
    summaries = []
    for text in texts.to_pylist():
        prolog = None if text.startswith(_SPLIT_DELIMITER) else _PROLOG.match(text)
        transitions = [
            _compute_transition(text, prolog.end() if prolog else 0, terminator)
            for terminator in _LEXER_STATES
        ]
        summaries.append((prolog and prolog[0], transitions))
    return pa.array(
        summaries,
        pa.struct({"prolog": pa.string(), "effects": pa.list_(_TRANSITION_TYPE)}),
    )


def _compute_transition(
    text: str, position: int, terminator: str
) -> tuple[int, int, list[str]]:
    """Return a block's final lexer state, the number of earlier elements it closes, and its unclosed start tags."""
    closed_count, opened_tags = 0, []
    while (terminator_index := text.find(terminator, position)) >= 0:
        if not (tag := _TAG.search(text, terminator_index + len(terminator))):
            return 0, closed_count, opened_tags
        position = tag.end()
        terminator = _CLOSING_DELIMITERS.get(tag[1], "")
        if tag[2]:
            closed_count += not opened_tags
            del opened_tags[-1:]
        elif not terminator and not tag[0].endswith("/>"):
            opened_tags.append(tag[0])
    return _LEXER_STATES.index(terminator), closed_count, opened_tags


def _iter_parser_states(blocks: list[dict]) -> Iterator[tuple[int, list[str]]]:
    """Yield the lexer state and the stack of open start tags after each block of a file."""
    state, tag_stack = 0, []
    for block in blocks:
        state, closed_count, opened_tags = block["effects"][state].values()
        tag_stack[max(len(tag_stack) - closed_count, 0) :] = opened_tags
        yield state, tag_stack


def _compute_block_wrappers(outlines: pa.Table) -> pa.Table:
    """Compute each block's chunk index, prefix and suffix. Only loads one small summary row per block of a file."""
    blocks = outlines.sort_by(
        [("split", "ascending"), ("place", "ascending")]
    ).to_pylist()
    *_, final_state = _iter_parser_states(blocks)
    prolog = blocks[0]["prolog"]
    is_broken = final_state != (0, [])
    rows, chunk_index, prefix = [], 0, ""
    for block, (state, tag_stack) in zip(blocks, _iter_parser_states(blocks)):
        tag_names = (
            []
            if is_broken or state or prolog is None
            else [_TAG_NAME.match(tag)[1] for tag in tag_stack]
        )
        suffix = (
            ""
            if "city" in tag_names
            else "".join(f"</{name}>" for name in reversed(tag_names))
        )
        block_key = {name: block[name] for name in _BLOCK_KEY}
        rows.append(
            {
                **block_key,
                "piece": chunk_index,
                "before": prefix,
                "after": suffix,
                "is_broken": is_broken,
            }
        )
        prefix = suffix and prolog + "".join(
            f'{tag[:-1]} {CONTINUATION_MARKER}="yes">' for tag in tag_stack
        )
        chunk_index += bool(suffix)
    return pa.Table.from_pylist(rows)
