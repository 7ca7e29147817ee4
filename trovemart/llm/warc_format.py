"""Encoding, decoding and byte-range reads for WARC records (ISO 28500), uncompressed or one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

BLANK_LINE = b"\r\n\r\n"
# The magic bytes of a deflate-compressed gzip member, and the zlib wbits value that selects the gzip format.
GZIP_MAGIC, _GZIP = b"\x1f\x8b\x08", 31
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length[ \t]*:\s*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_CHUNK_BYTES = 1 << 14


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting ``None`` fields. The result is a gzip member unless ``gzip_level`` is ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )
    return record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP)


def decode_record(encoded: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its header fields, keyed by lowercase name, and its payload without any HTTP header."""
    record = (
        zlib.decompress(encoded, _GZIP) if encoded.startswith(GZIP_MAGIC) else encoded
    )
    header, _, body = record.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\r\n")[1:]
    )
    fields = {name.strip().lower(): value.strip(" \t") for name, _, value in lines}
    block = body[: -len(BLANK_LINE)]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return fields, block.partition(BLANK_LINE)[2] if is_http else block


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and a path within it, for use in tasks."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )


class Split:
    """A byte range of a WARC file. Data outside the range is read only when a record extends beyond it."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file, self.start, self.end = file, start, end
        self.first = max(start - len(BLANK_LINE), 0)
        self.data = file.read_at(end + _CHUNK_BYTES - self.first, self.first)

    @classmethod
    @contextmanager
    def open(cls, location: str, start: int, end: int) -> Iterator[Split]:
        """Open the byte range ``[start, end)`` of a file."""
        file_system, path = resolve_filesystem(location)
        with file_system.open_input_file(path) as file:
            yield cls(file, start, end)

    def read(self, offset: int, size: int = _CHUNK_BYTES) -> bytes:
        """Read ``size`` bytes at a file offset, or fewer at the end of the file."""
        buffered = self.data[offset - self.first : offset - self.first + size]
        return buffered if len(buffered) == size else self.file.read_at(size, offset)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start offset and unverified end offset of each candidate record that starts in this split."""
        is_gzip = self.file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        magic, find_end = (
            (re.compile(GZIP_MAGIC), self._member_end)
            if is_gzip
            else (_VERSION_LINE, self._record_end)
        )
        for match in magic.finditer(self.data):
            offset = self.first + match.start()
            if self.start <= offset < self.end and (successor := find_end(offset)):
                yield offset, successor

    def _record_end(self, offset: int) -> int | None:
        if offset and not self.data.endswith(BLANK_LINE, 0, offset - self.first):
            return None
        parser = _HeaderParser()
        while parser.record_bytes is None and (
            chunk := self.read(offset + len(parser.text))
        ):
            parser.feed(chunk)
        return parser.record_bytes and offset + parser.record_bytes

    def _member_end(self, offset: int) -> int | None:
        """Return the end offset of a gzip member if it is intact and contains exactly one record, else ``None``."""
        decompressor = zlib.decompressobj(_GZIP)
        parser = _HeaderParser()
        decompressed_size = 0
        while (
            not decompressor.eof
            and parser.record_bytes != 0
            and (chunk := self.read(offset))
        ):
            try:
                content = decompressor.decompress(chunk)
            except zlib.error:
                return None
            parser.feed(content)
            offset = offset + len(chunk)
            decompressed_size = decompressed_size + len(content)
        is_record = decompressor.eof and 0 < decompressed_size == parser.record_bytes
        return offset - len(decompressor.unused_data) if is_record else None


class _HeaderParser:
    """Incremental header parser. Once the header is complete, ``record_bytes`` is the record length (0 if invalid)."""

    def __init__(self):
        self.text, self.record_bytes = bytearray(), None

    def feed(self, chunk: bytes) -> None:
        if self.record_bytes is None:
            self.text += chunk
            if (
                header_end := self.text.find(
                    BLANK_LINE, max(len(self.text) - len(chunk) - len(BLANK_LINE), 0)
                )
            ) >= 0:
                length_match = _VERSION_LINE.match(
                    self.text
                ) and _CONTENT_LENGTH.search(self.text, 0, header_end + 2)
                self.record_bytes = (
                    header_end + int(length_match[1]) + 2 * len(BLANK_LINE)
                    if length_match
                    else 0
                )
