"""Stage documents, imported from CSV as raw strings and range-partitioned by longitude and latitude.

Shards 1 and up hold ascending coordinate ranges, and shard 0 holds documents without valid coordinates. Each
shard is a partition directory with any number of files. Within a shard, documents are clustered by Hilbert index,
so each row group covers a compact area and spatial queries skip most row groups on both longitude and latitude.
Each row group also has Bloom filters on the lookup fields, which spatial clustering does not help to prune.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.functions.csv_text import split_csv_fields, split_csv_records, csv_value
from trovemart.functions.geo import (
    bounding_box,
    great_circle_km,
    hilbert_index,
    is_valid_position,
)
from trovemart.functions.text import parse_number, without_byte_order_mark
from trovemart.operators.constraints import ConstraintViolation
from trovemart.operators.frames import with_pushdown_barrier
from trovemart.operators.sizes import ensure_parallelism
from trovemart.sources.files import CHUNK_MARKER
from trovemart.sources.scratch import materialize_with_metrics
from trovemart.sources.store import Store, Table

FIELDS = (
    "treasure_id",
    "stage_id",
    "sequence_number",
    "container_size",
    "description",
    "city_name",
    "country_code",
    "latitude",
    "longitude",
)
SHARDS = 3
# Store metadata key for the (longitude, latitude) upper bound of every shard except the last.
SHARD_BOUNDARIES = "shard_borders"
INDEXED_FIELDS = ("doc_id", "treasure_id", "stage_id", "city_name")
# Parquet sizes each Bloom filter to its row group and omits it if the column chunk is fully dictionary-encoded.
_INDEX_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(512 << 10),
    **{f"parquet.bloom.filter.enabled#{name}": "true" for name in INDEXED_FIELDS},
}
_PERCENTILES = [step / 100 for step in range(101)]

# other_fields holds any extra CSV columns. lon and lat are the parsed coordinates, or null if invalid.
STAGE_DOCUMENTS = Table(
    "stage_documents",
    f"doc_id string, file_name string, {', '.join(f'{name} string' for name in FIELDS)}, "
    "other_fields map<string,string>, lon double, lat double, cell bigint, shard int",
    partition_by=("shard",),
    cluster_by=("cell", "doc_id"),
    options=_INDEX_OPTIONS,
)
IMPORTED_FILES = Table("imported_files", "file_name string", key=("file_name",))


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse ``file_name, file_text`` rows into one document per CSV record, using each file's own header.

    Values are preserved verbatim. Fields missing from the header or the record are null. If a header has
    duplicate column names, the last occurrence is used.
    """
    text = without_byte_order_mark(F.col("file_text"))
    with_records = with_pushdown_barrier(
        ensure_parallelism(files, "file_name"), "records", split_csv_records(text)
    )
    with_header = with_pushdown_barrier(
        with_records,
        "header",
        F.transform(split_csv_fields(F.get("records", 0)), csv_value),
    )

    def get_field_index(name: Column) -> Column:
        return (
            F.size("header")
            - F.nullif(F.array_position(F.reverse("header"), name), F.lit(0))
        ).cast("int")

    def get_field_value(index: Column) -> Column:
        return csv_value(F.get("fields", index))

    extra_fields = F.array_except("header", F.lit(list(FIELDS)))
    with_indexes = with_header.select(
        "file_name",
        "records",
        F.transform(F.lit(list(FIELDS)), get_field_index).alias("indexes"),
        F.map_from_arrays(
            extra_fields, F.transform(extra_fields, get_field_index)
        ).alias("other_indexes"),
    )
    records = with_indexes.selectExpr(
        "file_name",
        "indexes",
        "other_indexes",
        "posexplode(records) AS (number, record)",
    )
    # Splitting a file into records runs in one task. Parse the fields in parallel, even if one file has most records.
    records = ensure_parallelism(records.filter("number > 0"), "file_name", "number")
    documents = with_pushdown_barrier(
        records, "fields", split_csv_fields(F.col("record"))
    ).select(
        F.concat_ws("#", "file_name", "number").alias("doc_id"),
        F.regexp_replace("file_name", rf"{CHUNK_MARKER}\d+\z", "").alias("file_name"),
        *(
            get_field_value(F.get("indexes", index)).alias(name)
            for index, name in enumerate(FIELDS)
        ),
        F.transform_values(
            "other_indexes", lambda _, index: get_field_value(index)
        ).alias("other_fields"),
    )
    return with_position(documents)


def with_position(documents: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat``. Both are null unless both coordinates are numeric and in range."""
    coords = F.struct(
        parse_number(F.trim("longitude")).alias("lon"),
        parse_number(F.trim("latitude")).alias("lat"),
    )
    valid_coords = F.when(
        is_valid_position(F.col("numbers.lat"), F.col("numbers.lon")), F.col("numbers")
    )
    return with_pushdown_barrier(documents, "numbers", coords).select(
        *documents.columns,
        valid_coords["lon"].alias("lon"),
        valid_coords["lat"].alias("lat"),
    )


def shard_borders(documents: DataFrame, shards: int) -> list[list[float]]:
    """The positions that cut the documents into equal ranges of (longitude, latitude).

    Quantile sketches find the longitudes first, and then the latitudes at which to divide the documents that
    lie on exactly those longitudes.
    """
    geolocated = documents.filter("lon IS NOT NULL")
    quantiles = [shard / shards for shard in range(1, shards)]
    longitudes = geolocated.approxQuantile("lon", quantiles, 0.001) if quantiles else []
    if not longitudes:
        return []
    agg_exprs = [
        F.struct(
            F.count_if(F.col("lon") < longitude),
            F.count_if(F.col("lon") == longitude),
            F.percentile_approx(
                F.when(F.col("lon") == longitude, F.col("lat")), _PERCENTILES, 1_000
            ),
        )
        for longitude in longitudes
    ]
    total_count, *meridian_stats = geolocated.agg(F.count("*"), *agg_exprs).first()
    boundaries = []
    for quantile, longitude, (west_count, meridian_count, latitudes) in zip(
        quantiles, longitudes, meridian_stats
    ):
        lat_quantile = min(
            max((quantile * total_count - west_count) / meridian_count, 0), 1
        )
        boundaries.append(
            [longitude, latitudes[round(lat_quantile * (len(latitudes) - 1))]]
        )
    return boundaries


def in_shards(documents: DataFrame, borders: Sequence[Sequence[float]]) -> DataFrame:
    """Assign each document a ``shard`` and a Hilbert index (``cell``), then cluster the documents for writing."""
    lon, lat = F.col("lon"), F.col("lat")
    above_boundary_flags = (
        ((lon > x) | ((lon == x) & (lat > y))).cast("int") for x, y in borders
    )
    sharded = documents.withColumn(
        "shard", F.when(lon.isNull(), 0).otherwise(sum(above_boundary_flags, F.lit(1)))
    )
    return STAGE_DOCUMENTS.clustered(
        sharded.withColumn("cell", hilbert_index(lat, lon))
    )


def import_files(store: Store, files: DataFrame, shards: int = SHARDS) -> None:
    """Import files that have not been imported yet. The first batch with valid coordinates sets the shard boundaries."""
    new_files = store.unseen(IMPORTED_FILES, files)
    documents, record_count = materialize_with_metrics(
        parse_documents(new_files), F.count("*")
    )
    boundaries = store.note(SHARD_BOUNDARIES) or shard_borders(documents, shards)
    expected_count = record_count + (
        count_documents(store) if store.has(STAGE_DOCUMENTS) else 0
    )

    def verify_row_count(staged_store: Store) -> None:
        if (stored_count := count_documents(staged_store)) != expected_count:
            raise ConstraintViolation(
                f"{expected_count} records were read, but {stored_count} documents are stored"
            )

    store.commit(
        STAGE_DOCUMENTS.append(in_shards(documents, boundaries)),
        IMPORTED_FILES.append(new_files),
        notes={SHARD_BOUNDARIES: boundaries},
        check=False,
        verify=verify_row_count,
    )


def rebalance(store: Store, shards: int = SHARDS) -> None:
    """Repartition the stored documents into evenly sized shards to correct skew from later imports."""
    documents = store.read(STAGE_DOCUMENTS)
    boundaries = shard_borders(documents, shards)
    store.commit(
        STAGE_DOCUMENTS.replace(in_shards(documents, boundaries)),
        notes={SHARD_BOUNDARIES: boundaries},
    )


def count_documents(store: Store) -> int:
    """Return the number of stored documents."""
    return store.read(STAGE_DOCUMENTS).count()


def find_documents(
    store: Store, equals: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Return the stored documents where each field in ``equals`` exactly matches the given value, or one of several."""
    documents = store.read(STAGE_DOCUMENTS)
    for name, value in equals.items():
        field = (
            F.col(name)
            if name in (*FIELDS, "doc_id", "file_name")
            else F.col("other_fields")[name]
        )
        documents = documents.filter(
            field == value if isinstance(value, str) else field.isin(list(value))
        )
    return documents


def find_documents_in_box(
    store: Store, west: float, east: float, south: float, north: float
) -> DataFrame:
    """Return the stored documents in an inclusive bounding box. If ``west > east``, it crosses the antimeridian."""
    lon = F.col("lon")
    in_lon_range = (
        lon.between(west, east) if west <= east else (lon >= west) | (lon <= east)
    )
    shard_ranges = enumerate(
        pairwise(
            [
                -180,
                *(longitude for longitude, _ in store.note(SHARD_BOUNDARIES, [])),
                180,
            ]
        ),
        1,
    )
    shards = [
        shard
        for shard, (low, high) in shard_ranges
        if (all if west <= east else any)([high >= west, low <= east])
    ]
    return store.read(STAGE_DOCUMENTS).filter(
        F.col("shard").isin(shards) & in_lon_range & F.col("lat").between(south, north)
    )


def find_documents_within_radius(
    store: Store, latitude: float, longitude: float, radius_km: float
) -> DataFrame:
    """Return the stored documents within ``radius_km`` of a point, with their ``distance_km``."""
    candidates = find_documents_in_box(
        store, *bounding_box(latitude, longitude, radius_km)
    )
    distance = great_circle_km(
        F.lit(latitude), F.lit(longitude), F.col("lat"), F.col("lon")
    )
    return candidates.withColumn("distance_km", distance).filter(
        F.col("distance_km") <= radius_km
    )


def get_shard_status(store: Store) -> DataFrame:
    """Return each shard's document count, longitude range and size in bytes, plus the total document count."""
    file_stats = (
        store.read(STAGE_DOCUMENTS)
        .groupBy("shard", "_metadata.file_path", "_metadata.file_size")
        .agg(
            F.count("*").alias("documents"),
            F.min("lon").alias("west"),
            F.max("lon").alias("east"),
        )
    )
    boundaries = store.note(SHARD_BOUNDARIES)
    shard_ids = store.spark.range(
        (len(boundaries) + 1 if boundaries else SHARDS) + 1
    ).selectExpr("int(id) AS shard")
    by_shard = shard_ids.join(file_stats, "shard", "left").groupBy("shard")
    status = by_shard.agg(
        F.sum("documents").alias("documents"),
        F.min("west").alias("min_longitude"),
        F.max("east").alias("max_longitude"),
        F.sum("file_size").alias("stored_bytes"),
    ).fillna({"documents": 0, "stored_bytes": 0})
    return status.withColumn(
        "total_documents", F.lit(count_documents(store)).cast("long")
    )
