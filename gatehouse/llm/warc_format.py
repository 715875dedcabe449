"""Streaming reader and writer for WARC 1.1 records (ISO 28500) on any file system supported by PyArrow."""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

from pyarrow import fs

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
COMPRESSION_LEVEL = 3

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_BUFFER_BYTES = 2**20


class Record(NamedTuple):
    """A WARC record: ordered (name, value) header fields and a content block."""

    fields: list[tuple[str, str]]
    block: bytes

    def get(self, name: str) -> str | None:
        """Return the first value of a header field (case-insensitive), or None if it is missing."""
        name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )

    def with_fields(self, updates: dict[str, str | None]) -> "Record":
        """Return a copy with the given header fields set. A value of None removes the field."""
        updated_names = {name.lower() for name in updates}
        unchanged = [
            (name, value)
            for name, value in self.fields
            if name.lower() not in updated_names
        ]
        return Record(
            unchanged
            + [(name, value) for name, value in updates.items() if value is not None],
            self.block,
        )

    def split(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers and payload. The headers are empty for non-HTTP blocks."""
        if not (self.get("Content-Type") or "").startswith("application/http"):
            return b"", self.block
        http_headers, separator, payload = self.block.partition(_BLANK_LINE)
        return http_headers + separator, payload

    def serialized(self) -> bytes:
        """Serialize the record to WARC format, recomputing the content length and block digest."""
        digest = f"sha256:{hashlib.sha256(self.block).hexdigest()}"
        fields, block = self.with_fields(
            {"WARC-Block-Digest": digest, "Content-Length": str(len(self.block))}
        )
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields)]
        )
        return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def new_record_id() -> str:
    """Generate a unique WARC record id."""
    return f"<urn:uuid:{uuid4()}>"


def read_archive(path: str) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzipped archive. Raises if the archive is corrupt or truncated."""
    file_system, file_path = _resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_file(file_path), _BUFFER_BYTES
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2).startswith(_GZIP_MAGIC)
            else raw
        )
        while version := stream.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(
                    f"{path}: expected a WARC record, found {version[:40]!r}"
                )
            header = Record(_read_fields(stream), b"")
            length = header.get("Content-Length") or ""
            if not length.isdigit() or len(block := stream.read(int(length))) < int(
                length
            ):
                raise ValueError(
                    f"{path}: record {header.get('WARC-Record-ID')} is incomplete"
                )
            yield Record(header.fields, block)


def write_archive(
    folder: str, records: Iterable[Record], date: str, max_bytes: float
) -> dict:
    """Write a ``warcinfo`` record and then ``records``, each as a gzip member, until the file reaches ``max_bytes``.

    The file name is unique, so two attempts of a task never write to the same file. Returns the file's manifest entry.
    """
    filename = f"{uuid4().hex}.warc.gz"
    file_system, directory = _resolve_filesystem(folder)
    file_system.create_dir(directory)
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": new_record_id(),
        "WARC-Date": date,
        "WARC-Filename": filename,
    }
    warcinfo = Record(
        [*fields.items(), ("Content-Type", "application/warc-fields")],
        b"software: gatehouse\r\n",
    )
    n_records = 0
    with file_system.open_output_stream(
        f"{directory}/{filename}", compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        n_bytes = stream.write(_to_gzip_member(warcinfo))
        for n_records, record in enumerate(records, 1):
            n_bytes += stream.write(
                _to_gzip_member(
                    record.with_fields({"WARC-Warcinfo-ID": fields["WARC-Record-ID"]})
                )
            )
            if n_bytes >= max_bytes:
                break
    return {"path": f"{folder}/{filename}", "n_records": n_records, "n_bytes": n_bytes}


def _to_gzip_member(record: Record) -> bytes:
    return zlib.compress(record.serialized(), COMPRESSION_LEVEL, _GZIP_WBITS)


def _read_fields(stream: io.BufferedIOBase) -> list[tuple[str, str]]:
    fields = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name, value.strip()))
    return fields


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        (fs.LocalFileSystem(), path)
        if path.startswith("/")
        else fs.FileSystem.from_uri(path)
    )
