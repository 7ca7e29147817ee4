"""Test that data skipping limits queries to a small fraction of the stored documents."""

from __future__ import annotations

import math
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import write_sources
from tests.support.work import work_done
from trovemart.documents import stages
from trovemart.functions.geo import EARTH_RADIUS_KM, hilbert_index
from trovemart.sources.operational import Sources
from trovemart.sources.store import Store

RNG = Random(3)
# IDs and names are uncorrelated with the coordinates.
DOCUMENTS = [
    (
        f"{RNG.getrandbits(64):016x}",
        f"town {RNG.getrandbits(30)}",
        RNG.uniform(-180, 180),
        RNG.uniform(-90, 90),
    )
    for _ in range(24_000)
]


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    """Build a store with one row group per 200 documents."""
    lines = [",".join(map(str, document)) for document in DOCUMENTS]
    files = [
        (str(n), "\n".join(["stage_id,city_name,longitude,latitude", *lines[n::8]]))
        for n in range(8)
    ]
    session = spark.newSession()
    source_dir = write_sources(tmp_path_factory.mktemp("world"), stage_csv=files)
    session.conf.set("spark.sql.files.maxRecordsPerFile", "200")
    stages.import_files(
        store := Store(session), Sources.parquet(session, source_dir).stage_csv
    )
    return Store(spark, store.root)


def measure_scan_fraction(result_df, expected: list[tuple]) -> float:
    with work_done(result_df.sparkSession) as metrics:
        actual = result_df.select("stage_id", "city_name", "lon", "lat").toArrow()
    assert_rows(actual, expected)
    return metrics.rows_read / len(DOCUMENTS)


@pytest.mark.parametrize(("place", "field"), [(0, "stage_id"), (1, "city_name")])
def test_bloom_filters_skip_most_row_groups_on_lookup(collection, place, field):
    single_doc = DOCUMENTS[:1]
    multiple_docs = DOCUMENTS[:12]
    assert (
        measure_scan_fraction(
            stages.find_documents(collection, {field: single_doc[0][place]}), single_doc
        )
        < 0.05
    )
    assert (
        measure_scan_fraction(
            stages.find_documents(
                collection, {field: [row[place] for row in multiple_docs]}
            ),
            multiple_docs,
        )
        < 0.25
    )
    collection.spark.conf.set("parquet.filter.bloom.enabled", "false")
    try:
        assert (
            measure_scan_fraction(
                stages.find_documents(collection, {field: single_doc[0][place]}),
                single_doc,
            )
            > 0.8
        )
    finally:
        collection.spark.conf.unset("parquet.filter.bloom.enabled")


def test_consecutive_hilbert_curve_cells_are_adjacent(spark):
    grid_df = spark.range(128 * 128).selectExpr("id div 128 AS x", "id % 128 AS y")
    ordered_cells = collect_rows(
        grid_df.orderBy(
            hilbert_index(*((F.col(axis) + 0.5) * 360 / 128 - 180 for axis in "yx"))
        )
    )
    assert all(math.dist(*pair) == 1 for pair in pairwise(ordered_cells))


@pytest.mark.parametrize(
    "box", [(-180, 180, 30, 32), (20, 22, -90, 90), (100, -100, -50, -48)], ids=str
)
def test_bounding_box_query_skips_most_row_groups_in_any_orientation(collection, box):
    west, east, south, north = box
    width = (east - west) % 360 or 360
    expected = [
        row
        for row in DOCUMENTS
        if (row[2] - west) % 360 <= width and south <= row[3] <= north
    ]
    assert (
        measure_scan_fraction(stages.find_documents_in_box(collection, *box), expected)
        < 0.3
    )


@pytest.mark.parametrize(
    "centre", [(10, 20), (-60, 179), (88, -30)], ids=["plain", "date line", "pole"]
)
def test_radius_query_matches_brute_force_search(collection, centre):
    def to_cartesian(latitude: float, longitude: float) -> tuple:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    chords = (
        (row[0], math.dist(to_cartesian(*centre), to_cartesian(row[3], row[2])))
        for row in DOCUMENTS
    )
    distances = [
        (stage_id, 2 * EARTH_RADIUS_KM * math.asin(chord / 2))
        for stage_id, chord in chords
    ]
    actual = (
        stages.find_documents_within_radius(collection, *centre, 700)
        .select("stage_id", "distance_km")
        .toArrow()
    )
    assert collect_rows(actual)
    assert_rows(actual, [row for row in distances if row[1] <= 700])
