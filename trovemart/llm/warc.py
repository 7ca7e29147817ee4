"""Write web pages to WARC archives with deduplicated payloads, and read archives of any size in parallel.

Tasks open files directly, so the directory must also be accessible to PyArrow: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trovemart.llm.batches import ROW_KEY, flat_map, iter_batch_slices
from trovemart.llm.key_filter import split_by_keys
from trovemart.llm.warc_boundaries import SPLIT_BYTES, find_boundaries
from trovemart.llm.warc_format import (
    Split,
    decode_record,
    compute_warc_digest,
    encode_record,
    resolve_filesystem,
)
from trovemart.operators.frames import top_n_per_group
from trovemart.operators.keys import with_unique_id
from trovemart.operators.skew import lookup_join
from trovemart.session import shuffle_partitions
from trovemart.sources import filesystem
from trovemart.sources.scratch import materialize, scratch_scope
from trovemart.sources.shipping import ship_library

# File rollover size recommended by the WARC standard.
FILE_BYTES = 1_000_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DEFAULT_URL = "about:blank"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = (
    "file string, offset long, stored_bytes long, record_id string, record_type string, page_id long, url string, "
    "date string, refers_to_record string, payload binary, payload_bytes long, payload_digest string, "
    "declared_digest string"
)


class CorruptArchiveError(ValueError):
    """Raised when a file is not a contiguous sequence of valid records from start to end."""


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    file_bytes: int = FILE_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id, url, html`` row to the new directory ``path``, then a ``_SUCCESS`` marker.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first row by id (nulls last) and then URL becomes
    a response record, and the rest, including duplicate rows, become revisit records. Only candidate duplicate
    payloads are shuffled. Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Extra columns are ignored, and empty input produces no archive.
    Records are uncompressed if ``gzip_level`` is None.
    """
    spark = pages.sparkSession
    file_system, location = filesystem.get_filesystem_and_path(spark, path)
    if file_system.exists(location):
        raise FileExistsError(path)
    file_system.mkdirs(location)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    writer = _WarcWriter(
        filesystem.qualify_path(spark, path),
        date,
        min_revisit_bytes,
        gzip_level,
        file_bytes,
    )
    ship_library(spark)
    with scratch_scope(spark):
        # Spark keeps the output of one attempt per task, so only the files staged by those attempts are committed.
        staged_files = materialize(
            _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
                writer.write, "draft string, name string"
            )
        )
        flat_map(staged_files, writer.publish, "name string").count()
    filesystem.create_text(spark, f"{path}/_SUCCESS", "")


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the archives under ``path`` as one row per record of any type, ignoring records embedded in payloads.

    ``payload``, ``payload_bytes`` and ``payload_digest`` describe the bytes actually read, which are empty for a
    revisit, while ``declared_digest`` comes from the header. A truncated or corrupt file raises
    :class:`CorruptArchiveError`. If ``strict`` is false, the records before the corruption are returned instead.
    """
    boundaries = find_boundaries(spark, path, split_bytes)
    if strict and (
        corrupt := boundaries.per_file().filter("verified_bytes < size").first()
    ):
        raise CorruptArchiveError(
            f"{corrupt.file} has no valid record at byte {corrupt.verified_bytes}"
        )
    splits = boundaries.splits.filter("size(offsets) > 0").select(
        "file", "offsets", "successors"
    )
    return flat_map(
        splits.repartition(boundaries.n_tasks, "file", F.col("offsets")[0]),
        _read_split,
        _RECORD_SCHEMA,
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload_bytes", "payload_digest")
) -> DataFrame:
    """Return ``page_id, url, record_type, refers_to`` and ``columns`` for all response and revisit records.

    A revisit takes ``columns`` from the response it references, and ``refers_to`` is that response's page id. These
    are null if the response is not in ``records``.
    """
    base_columns = ("page_id", "url", "record_type")
    materialized = materialize(
        records.select(*base_columns, "record_id", "refers_to_record", *columns)
    )
    responses = materialized.filter("record_type = 'response'")
    revisits = materialized.filter("record_type = 'revisit'").selectExpr(
        *base_columns, "refers_to_record AS record_id"
    )
    referenced = responses.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    originals = referenced.selectExpr(
        "record_id", "page_id AS refers_to", *columns
    ).dropDuplicates(["record_id"])
    resolved = lookup_join(
        revisits, materialize(originals), "record_id", "left"
    ).select(*base_columns, "refers_to", *columns)
    return resolved.unionByName(
        responses.select(*base_columns, *columns), allowMissingColumns=True
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read ``page_id, url, html`` for all archived pages, resolving revisits to their original HTML."""
    return _decode_html(resolve_revisits(read_warc(spark, path), ["payload"]))


def index_pages(spark: SparkSession, path: str) -> DataFrame:
    """Build an index from each page to the verified ``file, offset, stored_bytes`` of the record with its payload.

    Revisits point to their response. Persist the index so :func:`fetch_pages` can read pages without a full scan.
    """
    return resolve_revisits(
        read_warc(spark, path), ["payload_digest", "file", "offset", "stored_bytes"]
    )


def fetch_pages(entries: DataFrame) -> DataFrame:
    """Fetch ``page_id, url, html`` for the given index entries, reading only the required byte ranges.

    Each record is read once, even if several entries reference it. A revisit whose response is missing has null
    HTML. Extra columns are ignored.
    """
    locations = entries.filter("file IS NOT NULL").selectExpr(
        "file", "offset", "offset + stored_bytes AS successor"
    )
    offset_aggs = (
        F.sort_array(F.collect_set(name)).alias(f"{name}s")
        for name in ("offset", "successor")
    )
    ranges = locations.groupBy(
        "file", F.expr(f"offset div {SPLIT_BYTES} AS split")
    ).agg(*offset_aggs)
    # These rows are tiny but each triggers a read, so repartition to keep Spark from coalescing them into few tasks.
    ranges = ranges.repartition(
        shuffle_partitions(entries.sparkSession), "file", "split"
    ).drop("split")
    payloads = materialize(
        flat_map(ranges, _read_split, _RECORD_SCHEMA).select(
            "file", "offset", "payload"
        )
    )
    requested_pages = entries.select("page_id", "url", "file", "offset")
    return _decode_html(
        lookup_join(requested_pages, payloads, ["file", "offset"], "left")
    )


def _decode_html(pages: DataFrame) -> DataFrame:
    return pages.select(
        "page_id",
        "url",
        F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id, url, size, payload`` per record.

    Revisits have an empty payload, along with a ``content`` hash and a reference to the ``original``.
    """
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    size = F.length("payload").cast("long")
    content_hash = F.expr("struct(sha1(payload) sha1, sha2(payload, 256) sha256)")
    rows = rows.withColumns(
        {"size": size, **dict(zip(ROW_KEY, (F.xxhash64("payload"), size)))}
    )
    is_large = F.col("size") >= min_revisit_bytes
    duplicate_keys = materialize(
        rows.filter(is_large).groupBy(*ROW_KEY).count().filter("count > 1")
    )
    if duplicate_keys.isEmpty():
        return rows.drop(*ROW_KEY)

    matched, unmatched = split_by_keys(rows, duplicate_keys)
    candidates = matched.filter(is_large).withColumn("content", content_hash)
    order = [F.isnull("page_id").alias("has_no_id"), F.col("page_id"), F.col("url")]
    responses = top_n_per_group(candidates, ["content"], order).unionByName(
        unmatched, allowMissingColumns=True
    )
    if min_revisit_bytes > 0:
        responses = responses.unionByName(
            matched.filter(~is_large), allowMissingColumns=True
        )

    with_ids = with_unique_id(candidates.drop("payload"), "number")
    originals = materialize(
        with_ids.groupBy("content").agg(
            F.min(F.struct(*order, "number")).alias("original")
        )
    )
    revisits = (
        lookup_join(with_ids, originals, "content")
        .filter("number != original.number")
        .drop("number")
    )
    return responses.unionByName(
        revisits.withColumn("payload", F.lit(b"")), allowMissingColumns=True
    ).drop(*ROW_KEY)


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    date: str
    min_revisit_bytes: int
    gzip_level: int | None
    file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one task's records to hidden staging files, yielding the staging and final name of each."""
        file_system, folder = resolve_filesystem(self.folder)
        records = (
            row
            for batch in batches
            for batch_slice in iter_batch_slices(batch["payload"])
            for row in batch[batch_slice].to_pylist()
        )
        partition_id = TaskContext.get().partitionId()
        suffix = "warc" if self.gzip_level is None else "warc.gz"
        for file_idx, first_record in enumerate(records):
            staging_name = f".{uuid.uuid4().hex}.draft"
            name = f"part-{partition_id:05d}-{file_idx:03d}.{suffix}"
            with file_system.open_output_stream(
                f"{folder}/{staging_name}", buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(self._record(f"{name}:{file.tell()}", **record))
                    if file.tell() >= self.file_bytes:
                        break
            yield pa.record_batch({"draft": [staging_name], "name": [name]})

    def publish(self, draft: str, name: str) -> Iterator[tuple]:
        """Rename the staging file ``draft`` to its final name, unless an earlier attempt already did."""
        file_system, folder = resolve_filesystem(self.folder)
        if not file_system.get_file_info(f"{folder}/{name}").is_file:
            file_system.move(f"{folder}/{draft}", f"{folder}/{name}")
        yield (name,)

    def _record(
        self,
        location: str,
        page_id: int | None,
        url: str | None,
        size: int,
        payload: bytes,
        content: dict | None = None,
        original: dict | None = None,
    ) -> bytes:
        digest = (
            compute_warc_digest(payload)
            if original is None
            else base64.b32encode(bytes.fromhex(content["sha1"])).decode()
        )
        # Revisits recompute their response's id, so only records that cannot be referenced use their location in it.
        can_be_revisited = original is None and size >= self.min_revisit_bytes
        headers = {
            "WARC-Type": "response" if original is None else "revisit",
            "WARC-Record-ID": self._record_id(
                page_id, digest, "" if can_be_revisited else location
            ),
            "WARC-Date": self.date,
            "WARC-Target-URI": _format_target_uri(url),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if original is not None:
            headers["WARC-Profile"] = REVISIT_PROFILE
            headers["WARC-Refers-To"] = self._record_id(original["page_id"], digest, "")
            headers["WARC-Refers-To-Target-URI"], headers["WARC-Refers-To-Date"] = (
                _format_target_uri(original["url"]),
                self.date,
            )
        return encode_record(headers, _HTTP_HEADER % size + payload, self.gzip_level)

    def _record_id(self, page_id: int | None, digest: str, location: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.date} {page_id} {digest} {location}').urn}>"


def _format_target_uri(url: str | None) -> str:
    return (
        _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else _DEFAULT_URL
    )


def _parse_page_id(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _read_split(
    file: str, offsets: list[int], successors: list[int]
) -> Iterator[tuple]:
    with Split.open(file, offsets[0], successors[-1]) as split:
        for offset, next_offset in zip(offsets, successors):
            headers, payload = decode_record(split.read(offset, next_offset - offset))
            id_fields = (
                headers.get("warc-record-id"),
                headers.get("warc-type"),
                _parse_page_id(headers.get("page-id", "")),
            )
            source_fields = (
                headers.get("warc-target-uri"),
                headers.get("warc-date"),
                headers.get("warc-refers-to"),
            )
            payload_fields = (
                payload,
                len(payload),
                compute_warc_digest(payload),
                headers.get("warc-payload-digest"),
            )
            yield file, offset, next_offset - offset, *id_fields, *source_fields, *payload_fields
