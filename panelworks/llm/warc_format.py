"""Read and write the WARC file format (ISO 28500). Record headers are parsed eagerly and content lazily."""

import io
import struct
import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from functools import cached_property

_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS

# A gzip header whose "sl" extra field holds the member's compressed and uncompressed sizes, so readers can skip it.
_SIZED_HEADER_FORMAT = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER_FORMAT)
_WITH_EXTRA_FIELD = _GZIP_MAGIC + b"\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"

_MAX_LINE_BYTES = 1 << 24
_HEAD_STEP_BYTES, _STEP_BYTES = 1 << 9, 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding its Content-Length. Header fields must not contain line breaks."""
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _END_OF_RECORD


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a standard gzip member, with size metadata that lets our reader skip it."""
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    sizes = (_SIZED_HEADER_BYTES + len(compressed), len(record))
    return (
        struct.pack(_SIZED_HEADER_FORMAT, _WITH_EXTRA_FIELD, _SKIP_LENGTHS, *sizes)
        + compressed
    )


class Record:
    """A WARC record with parsed `headers`, keyed by lowercase name. Valid only until the next record is read."""

    def __init__(self, stream: "_PlainStream | _GzipStream"):
        self._stream = stream
        self.headers = _parse_header_fields(
            iter(lambda: stream.readline(_MAX_LINE_BYTES), b"")
        )
        length = self.headers.get("content-length", "")
        if not length.isdecimal():
            raise CorruptArchiveError("A record has no Content-Length")
        self.length = self.unread = int(length)

    @cached_property
    def http(self) -> tuple[int | None, dict[str, str]]:
        """The status code and headers of the HTTP message in the content block, where present."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, {}
        lines = iter(self._readline, b"")
        protocol, status, *_ = *next(lines, b"").split(), b"", b""
        has_status = (
            protocol.startswith(b"HTTP/") and status.isdigit() and len(status) == 3
        )
        return int(status) if has_status else None, _parse_header_fields(lines)

    @cached_property
    def payload(self) -> bytes:
        """The content block or, for an HTTP message, its body with chunked and gzip encodings decoded."""
        _, http_headers = self.http
        body, self.unread = self._stream.take(self.unread), 0
        if http_headers.get("transfer-encoding", "").lower() == "chunked":
            body = _decode_chunked(body)
        return (
            _decompress_body(body)
            if http_headers.get("content-encoding", "").lower() == "gzip"
            else body
        )

    def _readline(self) -> bytes:
        line = self._stream.readline(min(self.unread, _MAX_LINE_BYTES))
        self.unread -= len(line)
        return line


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzipped file, skipping any content the caller does not access."""
    stream = (
        _GzipStream(file)
        if file.peek(2).startswith(_GZIP_MAGIC)
        else _PlainStream(file)
    )
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            record = Record(stream)
            yield record
            stream.skip(record.unread)
        elif line.strip():
            raise CorruptArchiveError("A record does not start with a WARC version")


class _PlainStream:
    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self.readline = file.readline
        file.seek(0)

    def take(self, num_bytes: int) -> bytes:
        return self._file.read(self._available(num_bytes))

    def skip(self, num_bytes: int) -> None:
        self._file.seek(self._available(num_bytes), io.SEEK_CUR)

    def _available(self, num_bytes: int) -> int:
        if self._file.tell() + num_bytes > self._size:
            raise CorruptArchiveError("The file ends inside a record")
        return num_bytes


class _GzipStream:
    """A stream over concatenated gzip members that decompresses on demand with minimal read-ahead."""

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._inflater = None
        self._pending = b""
        self._member_end = self._member_left = 0

    def readline(self, limit: int) -> bytes:
        chunks = []
        while limit and self._fill(_HEAD_STEP_BYTES):
            chunks.append(self._pop(min(self._pending.find(b"\n") + 1 or limit, limit)))
            limit = 0 if chunks[-1].endswith(b"\n") else limit - len(chunks[-1])
        return b"".join(chunks)

    def take(self, num_bytes: int) -> bytes:
        ends_member = self._ends_member(num_bytes)
        data = b"".join(self._parts(num_bytes))
        # Read to the end of the member to verify the checksum, which follows the record's trailing blank lines.
        while ends_member and self._inflater:
            self._inflate(_STEP_BYTES)
        return data

    def skip(self, num_bytes: int) -> None:
        if self._ends_member(num_bytes):
            self._jump_to_member_end()
        else:
            deque(self._parts(num_bytes), maxlen=0)

    def _ends_member(self, num_bytes: int) -> bool:
        """Return whether the member's size is known and only the record terminator remains after `num_bytes`."""
        return (
            bool(self._member_end)
            and num_bytes + len(_END_OF_RECORD)
            == len(self._pending) + self._member_left
        )

    def _jump_to_member_end(self) -> None:
        self._file.seek(self._member_end - 1)
        if not self._file.read(1):
            raise CorruptArchiveError("The file ends inside a record")
        self._inflater, self._pending, self._member_end = None, b"", 0

    def _parts(self, num_bytes: int) -> Iterator[bytes]:
        while num_bytes:
            if not self._fill(min(num_bytes, _MAX_LINE_BYTES)):
                raise CorruptArchiveError("The file ends inside a record")
            chunk = self._pop(num_bytes)
            num_bytes -= len(chunk)
            yield chunk

    def _pop(self, num_bytes: int) -> bytes:
        chunk, self._pending = self._pending[:num_bytes], self._pending[num_bytes:]
        return chunk

    def _fill(self, max_bytes: int) -> bool:
        """Decompress up to `max_bytes` if the buffer is empty. Return False at end of file."""
        while not self._pending:
            if self._inflater is None and not self._open_member():
                return False
            self._inflate(max_bytes)
        return True

    def _inflate(self, max_bytes: int) -> None:
        compressed = self._inflater.unconsumed_tail or self._file.read(_STEP_BYTES)
        try:
            self._pending = self._inflater.decompress(compressed, max_bytes)
        except zlib.error as error:
            raise CorruptArchiveError(f"A gzip member is corrupt: {error}") from error
        self._member_left -= len(self._pending)
        if self._inflater.eof:
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            self._inflater = None
        elif not compressed and not self._pending:
            raise CorruptArchiveError("The file ends inside a gzip member")

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_SIZED_HEADER_BYTES)
        self._file.seek(start)
        flags, extra_field, size, self._member_left = struct.unpack(
            _SIZED_HEADER_FORMAT, header.ljust(_SIZED_HEADER_BYTES)
        )
        self._member_end = (
            start + size
            if (flags, extra_field) == (_WITH_EXTRA_FIELD, _SKIP_LENGTHS) and size
            else 0
        )
        self._inflater = zlib.decompressobj(_GZIP_WBITS) if header else None
        return bool(header)


def _parse_header_fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse `name: value` lines up to the first blank line, unfolding continuations and joining repeated fields."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if not text.strip():
            break
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if the crawler already decoded it."""
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(min(size, len(body))))
            stream.readline()
    except ValueError:
        return body
    return b"".join(chunks)


def _decompress_body(body: bytes) -> bytes:
    """Decompress a gzipped body, or return it unchanged if the crawler already decompressed it."""
    try:
        return zlib.decompress(body, _GZIP_WBITS)
    except zlib.error:
        return body
