"""Test WARC reading and writing against a sequential reference reader. All pages and corruption are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest

from tests.llm.support import EDGE_CASE_ROWS, column
from tests.support.compare import assert_rows, collect_rows
from trovemart.llm import queries, warc
from trovemart.llm.warc_boundaries import find_boundaries, resolve_chains
from trovemart.operators.frames import create_small_df

SCHEMA = "page_id long, url string, html string"


def record(block: bytes, claimed: int | None = None) -> bytes:
    content_length = len(block) if claimed is None else claimed
    return (
        b"WARC/1.0\r\nWARC-Type:\r\n resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (content_length, block)
    )


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_warc_records(archive_dir: Path) -> list[tuple[dict, bytes]]:
    records = []
    for path in archive_dir.glob("*.warc*"):
        stream = io.BytesIO(
            gzip.decompress(path.read_bytes())
            if path.suffix == ".gz"
            else path.read_bytes()
        )
        while version := stream.readline():
            headers = dict(
                line[:-2].decode().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            records.append(
                (
                    headers,
                    stream.read(int(headers["Content-Length"])).partition(b"\r\n\r\n")[
                        2
                    ],
                )
            )
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    return records


def expected_pages(rows: list[tuple], min_revisit_bytes: int) -> list[tuple]:
    first_id_by_payload, pages = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        pages.append((page_id, *type_and_ref, len(payload), sha1_base32(payload)))
        first_id_by_payload.setdefault(payload, page_id)
    return pages


EMBEDDED_WARC_PAYLOADS = [
    record(b"inner").decode() * 40,
    record(b"merges with the true chain").decode()[:-4],
    "WARC/1.1\r\n",
]
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in [*EDGE_CASE_ROWS, *enumerate(EMBEDDED_WARC_PAYLOADS, 200)]
    ),
    *((page_id, None, "<p>Not found</p>") for page_id in range(400, 300, -1)),
    (-(2**63), "https://example.org/a b\r\n\r\nWARC/1.1\r\nContent-Length: 0", "one"),
]


@pytest.mark.parametrize(("gzip_level", "min_revisit_bytes"), [(None, 0), (1, 4)])
def test_read_warc_matches_sequential_reader(
    spark, as_if_large, tmp_path, gzip_level, min_revisit_bytes
):
    pages_df = (
        create_small_df(spark, PAGES, SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 payload", "2 size", "3 `a.b`")
    )
    archive_dir = tmp_path / "my 100% archives"
    warc.write_warc(
        pages_df, str(archive_dir), min_revisit_bytes, gzip_level, file_bytes=20_000
    )
    records_df = warc.read_warc(spark, str(archive_dir), split_bytes=9_000)
    reference_records = read_warc_records(archive_dir)

    assert_rows(
        records_df.select("record_id", "payload"),
        [(headers["WARC-Record-ID"], body) for headers, body in reference_records],
    )
    assert len({headers["WARC-Record-ID"] for headers, _ in reference_records}) == len(
        PAGES
    )
    expected = expected_pages(PAGES, min_revisit_bytes)
    assert_rows(warc.resolve_revisits(records_df).drop("url"), expected)
    assert sorted(
        headers["WARC-Payload-Digest"] for headers, _ in reference_records
    ) == sorted(f"sha1:{row[4]}" for row in expected)


def test_restores_html_for_revisit_records(spark, tmp_path):
    rows = [
        (3, "https://example.org/é x", "same"),
        (1, None, "same"),
        (2, "https://example.org/", None),
    ]
    warc.write_warc(create_small_df(spark, rows, SCHEMA), str(tmp_path / "out"))
    (tmp_path / "out" / ".left-by-a-lost-task.draft").write_bytes(record(b"again"))
    expected = [
        (3, "https://example.org/é%20x", "same"),
        (1, "about:blank", "same"),
        (2, "https://example.org/", ""),
    ]
    assert_rows(warc.read_pages(spark, str(tmp_path / "out")), expected)
    with pytest.raises(FileExistsError):
        warc.write_warc(create_small_df(spark, rows, SCHEMA), str(tmp_path / "out"))


def test_index_lookup_skips_unrelated_archives(spark, tmp_path):
    rows = [
        (1, "https://a.example/", "same"),
        (2, "https://a.example/x", "not asked for"),
    ]
    rows += [
        (page_id, f"https://b.example/{page_id}", html)
        for page_id, html in enumerate(["same"] * 3 + EMBEDDED_WARC_PAYLOADS, 3)
    ]
    archive_dir = tmp_path / "archives"
    index_path = str(tmp_path / "index")
    warc.write_warc(
        create_small_df(spark, [rows[0], *rows[2:]], SCHEMA),
        str(archive_dir / "wanted"),
    )
    warc.write_warc(
        create_small_df(spark, rows[1:2], SCHEMA), str(archive_dir / "other")
    )
    queries.archive_index(spark, str(archive_dir)).write.parquet(index_path)
    (unrelated_archive,) = (archive_dir / "other").glob("*.warc.gz")
    unrelated_archive.write_bytes(b"damaged since")
    assert_rows(
        queries.archive_lookup(spark, index_path, "https://b.example/"), rows[2:]
    )

    orphan_df = spark.sql(
        "SELECT 9L page_id, 'about:blank' url, string(NULL) file, 0L offset, 0L stored_bytes, 1 payload"
    )
    assert_rows(warc.fetch_pages(orphan_df), [(9, "about:blank", None)])


@pytest.mark.parametrize("split_bytes", [37, 500, 1 << 20])
def test_records_inside_payloads_are_rejected(spark, tmp_path, split_bytes):
    def gzip_without_compression(content: bytes) -> bytes:
        return gzip.compress(content, compresslevel=0)

    header_spanning_next_record = record(b"", claimed=len(record(b"skipped")))[:-4]
    plain_blocks = [
        record(b"a") * 20,
        b"",
        header_spanning_next_record,
        b"skipped",
        record(b"tail")[:-4],
        record(b"", claimed=10**15),
    ]
    gzip_blocks = [
        gzip_without_compression(record(b"b")) * 10,
        b"\x1f\x8b\x08 no member",
        gzip_without_compression(b"no record"),
        b"last",
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, plain_blocks)))
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join(gzip_without_compression(record(block)) for block in gzip_blocks)
    )
    (tmp_path / "empty.warc").touch()

    records_df = warc.read_warc(spark, str(tmp_path), split_bytes).orderBy(
        "file", "offset"
    )
    assert collect_rows(records_df.select("record_type", "payload")) == [
        ("resource", block) for block in plain_blocks + gzip_blocks
    ]
    file_stats_df = find_boundaries(spark, str(tmp_path), split_bytes).per_file()
    assert_rows(file_stats_df.select("n_records", "n_rejected"), [(6, 22), (4, 10)])


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_corruption_raises_in_strict_mode_and_truncates_read_otherwise(
    spark, tmp_path, pack
):
    valid_record = pack(record(b"good"))
    (tmp_path / "cut.warc").write_bytes(
        valid_record + pack(record(record(b"quoted") * 9))[:-9]
    )
    (tmp_path / "garbled.warc").write_bytes(
        valid_record + b"noise\r\n\r\n" + pack(record(b"beyond"))
    )
    with pytest.raises(warc.CorruptArchiveError, match=f"at byte {len(valid_record)}"):
        warc.read_warc(spark, str(tmp_path))
    assert (
        collect_rows(
            warc.read_warc(spark, str(tmp_path), 200, strict=False).select("payload")
        )
        == [(b"good",)] * 2
    )


def test_pointer_jumping_follows_chains_of_any_length():
    for length in range(1, 40):
        offsets = list(range(2 * length))
        chain_tails, is_reachable = resolve_chains(
            offsets, [offset + 2 for offset in offsets], origin=1
        )
        assert (
            chain_tails.tolist() == offsets[-2:] * length
            and is_reachable.tolist() == [False, True] * length
        )


def test_empty_table_produces_no_records(spark, tmp_path):
    warc.write_warc(create_small_df(spark, [], SCHEMA), str(tmp_path / "out"))
    assert collect_rows(warc.read_pages(spark, str(tmp_path / "out"))) == []


def test_sample_round_trips_through_warc(spark, sample_dir):
    rows = [
        (page_id, None, html)
        for page_id, html in column(sample_dir, "pages", "html").items()
    ]
    expected = [
        (page_id, size, digest, *type_and_ref)
        for page_id, *type_and_ref, size, digest in expected_pages(rows, 0)
    ]
    assert_rows(queries.archived_pages(spark, sample_dir), expected)
