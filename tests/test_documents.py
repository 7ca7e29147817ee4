"""Tests for stage document import, sharding and search, and for treasure document export."""

from __future__ import annotations

import csv
import io
import json
from collections import Counter
from pathlib import Path

import pytest

from tests.support.compare import assert_rows, collect_rows, run_sql
from tests.support.tables import (
    hex_id,
    binary_id,
    read_rows,
    make_minimal_tables,
    write_sources,
)
from trovemart.documents import stages
from trovemart.documents.treasures import TREASURE_DOCUMENTS
from trovemart.operators.constraints import ConstraintViolation
from trovemart.plans import documents, documents_sql
from trovemart.sources.store import Store


def make_positions_file(name: str, positions) -> tuple[str, str]:
    records = (
        f"{name}{index},{lon},{lat}" for index, (lon, lat) in enumerate(positions)
    )
    return name, "\n".join(["stage_id,longitude,latitude", *records])


@pytest.fixture(scope="module")
def meridian_dir(tmp_path_factory):
    """Source data in which all documents share one longitude, so shards must split on latitude."""
    files = [make_positions_file("a", [(7, n / 10) for n in range(-450, 450)])]
    return write_sources(tmp_path_factory.mktemp("meridian"), stage_csv=files)


@pytest.fixture(
    scope="module", params=["sample_dir", "awkward_dir", "empty_dir", "meridian_dir"]
)
def imported(request, spark):
    source_dir = request.getfixturevalue(request.param)
    store_dir = Store(spark).root
    return (
        source_dir,
        store_dir,
        documents.stage_documents_import(spark, source_dir, store_dir),
    )


def test_imported_documents_match_python_csv_reader(imported):
    source_dir, _, stored_df = imported
    expected = [
        (file_name, *map(record.get, stages.FIELDS))
        for file_name, text in read_rows(source_dir, "stage_csv")
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]
    assert_rows(stored_df.drop("doc_id"), expected)
    assert stored_df.select("doc_id").dropna().distinct().count() == len(expected)


def test_shards_are_range_partitioned_and_balanced(spark, imported):
    source_dir, store_dir, stored_df = imported
    position_counts = Counter(
        collect_rows(run_sql(source_dir, documents_sql.VALID_COORDINATES))
    )
    total = stored_df.count()
    shards = sorted(
        documents.stage_documents_shard_status(spark, "unused", store_dir).collect()
    )
    assert [(shard.shard, shard.total_documents) for shard in shards] == [
        (shard_id, total) for shard_id in range(4)
    ]
    assert shards[0].documents == total - position_counts.total()
    assert all((shard.stored_bytes > 0) == (shard.documents > 0) for shard in shards)
    tolerance = position_counts.total() / 10 + max(position_counts.values(), default=0)
    assert all(
        abs(shard.documents - position_counts.total() / 3) <= tolerance
        for shard in shards[1:]
    )

    sharded_df = (
        Store(spark, store_dir)
        .read(stages.STAGE_DOCUMENTS)
        .filter("shard > 0")
        .select("lon", "lat", "shard")
    )
    shard_ids = [shard for _, _, shard in sorted(set(collect_rows(sharded_df)))]
    assert shard_ids == sorted(shard_ids) and len(shard_ids) == len(position_counts)


def test_incremental_import_adds_only_new_files_and_can_be_rebalanced(
    spark, tmp_path, store
):
    west = make_positions_file("w", [(-5, 0), (9, 0), (10, 0)])
    east = make_positions_file("e", [(n, 0) for n in range(20, 26)])
    for run, files in enumerate(([west], [west], [west, east])):
        documents.stage_documents_import(
            spark, write_sources(tmp_path / str(run), stage_csv=files), store.root
        )
    store = Store(spark, store.root)
    assert_rows(
        stages.get_shard_status(store).select("shard", "documents"),
        [(0, 0), (1, 1), (2, 1), (3, 7)],
    )
    stages.rebalance(store)
    assert_rows(
        stages.get_shard_status(store).select("shard", "documents"),
        [(0, 0), (1, 3), (2, 3), (3, 3)],
    )


def test_import_is_not_published_on_row_count_mismatch(
    spark, meridian_dir, store, monkeypatch
):
    original_in_shards = stages.in_shards
    monkeypatch.setattr(
        stages, "in_shards", lambda *args: original_in_shards(*args).filter("lat != 0")
    )
    with pytest.raises(ConstraintViolation, match="900 records were read, but 899"):
        documents.stage_documents_import(spark, meridian_dir, store.root)
    assert Store(spark, store.root).version == 0


def test_search_by_arbitrary_header_field_and_bounding_box(spark, tmp_path, store):
    text = '\ufeff"stage_id",colour,longitude,latitude\na,red,179.5,1\nb,Red,-1.795e2,2\nc,red,0,1\nd,red,180,2.1'
    source_dir = write_sources(tmp_path, stage_csv=[("stages.csv", text)])
    lookup_df = documents.stage_documents_lookup(
        spark, source_dir, store.root, {"colour": "red", "latitude": "1"}
    )
    assert_rows(lookup_df.select("stage_id"), [("a",), ("c",)])
    bbox_df = documents.stage_documents_in_box(
        spark, "unused", store.root, west=179.5, east=-179, south=1, north=2
    )
    assert_rows(
        bbox_df.select("stage_id", "longitude"), [("a", "179.5"), ("b", "-1.795e2")]
    )


def test_hotspot_spans_antimeridian(spark, tmp_path):
    cells = [(179.99, 0), (180, 0.02), (-179.98, 0.04), (-179.9, 0)]
    hotspots_df = documents.stage_hotspots(
        spark, write_sources(tmp_path, stage_csv=[make_positions_file("a", cells * 5)])
    )
    assert_rows(
        hotspots_df.select("hotspot_x", "hotspot_y", "hotspot_stages"),
        [(-11_520, 1, 15)] * 3 + [(-11_514, 0, 5)],
    )


def test_treasure_is_exported_as_single_line_of_nested_json(spark, tmp_path, store):
    tables = make_minimal_tables(
        treasure_stages=[(binary_id(1), binary_id(n)) for n in (0, 1, 1, 9)]
    )
    tables["stage"].append((binary_id(0), None, None, None, "two\nlines"))
    source_dir = write_sources(tmp_path, **tables)
    for _ in range(2):
        documents.treasure_documents_export(spark, source_dir, store.root)
    (output_dir,) = Store(spark, store.root).folders(TREASURE_DOCUMENTS)
    (line,) = (
        line
        for path in Path(output_dir).glob("*.json")
        for line in path.read_text().splitlines()
    )
    first_stage = {
        "sequence_number": 0,
        "container_size": 3,
        "visibility": 1,
        "description": "under the bench",
    }
    assert json.loads(line) == {
        "id": hex_id(1),
        "difficulty": 1,
        "terrain": 2,
        "city": {"name": "A", "country_code": "XA", "latitude": 1.0, "longitude": 1.0},
        "stages": [
            {"id": hex_id(1), **first_stage},
            {"id": hex_id(0), "description": "two\nlines"},
        ],
    }
