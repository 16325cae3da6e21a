"""Read and write WARC 1.1 records in the Zstandard-compressed file format.

A `.warc.zst` file may begin with a skippable frame that holds a dictionary. Each record is a
separate frame compressed with that dictionary, which allows random access by offset.
"""

import base64
import hashlib
import io
import math
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import zstandard

# Constants defined by the WARC standard and its Zstandard annex.
_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

# Zstandard's trainer rejects fewer than seven samples, so small sample sets are repeated.
_MIN_SAMPLES = 8


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The body of the HTTP message in the block."""
        return self.block.partition(_BLANK_LINE)[2]

    @property
    def announced_length(self) -> int:
        """The full payload length from the HTTP Content-Length header, also set on revisits."""
        headers = self.block.partition(_BLANK_LINE)[0].lower()
        return int(headers.partition(b"\r\ncontent-length:")[2].split(b"\r\n")[0])

    def to_bytes(self) -> bytes:
        """Serialize the record to uncompressed WARC bytes."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = "\r\n".join(f"{name}: {value}" for name, value in fields.items())
        return b"".join(
            [_VERSION, lines.encode(), _BLANK_LINE, self.block, _BLANK_LINE]
        )


@dataclass(frozen=True)
class Capture:
    """A page captured at a specific time."""

    page_id: int
    url: str | None
    date: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded for use in a header, or a URN if the URL is missing."""
        return (
            quote(self.url, _URI_SAFE_CHARS) if self.url else f"urn:page:{self.page_id}"
        )

    @property
    def record_id(self) -> str:
        """A deterministic record id, so other tasks can recompute it when writing revisits."""
        return _record_id(f"{self.date} {self.page_id} {self.uri}")

    def response(self, payload: bytes) -> Record:
        """Build a response record containing the payload."""
        block = _http_headers(len(payload)) + payload
        return Record(self._fields("response", payload, block), block)

    def revisit(self, original: "Capture", payload: bytes) -> Record:
        """Build a revisit record referencing `original`, which has an identical payload."""
        block = _http_headers(len(payload))
        reference = {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": original.date,
            "Refers-To-Page-ID": str(original.page_id),
        }
        return Record(self._fields("revisit", payload, block) | reference, block)

    def _fields(self, record_type: str, payload: bytes, block: bytes) -> dict[str, str]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": self.record_id,
            "WARC-Date": self.date,
            "WARC-Target-URI": self.uri,
            "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
            "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": str(self.page_id),
        }


class ArchiveWriter:
    """Writes the dictionary, a `warcinfo` record and then the given records to a stream."""

    def __init__(
        self, stream: BinaryIO, name: str, date: str, dictionary: bytes, level: int
    ) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(
            level, _load_dictionary(dictionary), write_checksum=True, write_dict_id=True
        )
        if dictionary:
            compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
                dictionary
            )
            stream.write(
                _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed
            )
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(f"{date} {name}"),
            "WARC-Date": date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        self.write(
            Record(fields, b"software: gridshade\r\nformat: WARC File Format 1.1\r\n")
        )

    def write(self, record: Record) -> tuple[int, int]:
        """Append a record and return its frame's offset and length."""
        offset = self._stream.tell()
        return offset, self._stream.write(self._compressor.compress(record.to_bytes()))


def read_records(stream: BinaryIO, offset: int | None = None) -> Iterator[Record]:
    """Stream a file's records from the beginning, or from the frame at `offset`.

    Raises:
        ValueError: a record is truncated or doesn't match its digest.
        zstandard.ZstdError: a frame is corrupt.
    """
    magic, size = _FRAME_HEADER.unpack(
        stream.read(_FRAME_HEADER.size).ljust(_FRAME_HEADER.size)
    )
    dictionary = stream.read(size) if magic == _DICTIONARY_MAGIC else b""
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    if offset is not None or not dictionary:
        stream.seek(offset or 0)
    frames = zstandard.ZstdDecompressor(_load_dictionary(dictionary)).stream_reader(
        stream, read_across_frames=True, closefd=False
    )
    reader = io.BufferedReader(frames)
    while version := reader.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a WARC record doesn't begin with its version")
        lines = iter(lambda: reader.readline().decode().rstrip("\r\n"), "")
        fields = {
            name: value.strip() for name, _, value in (x.partition(":") for x in lines)
        }
        block = reader.read(int(fields.get("Content-Length", 0)))
        if reader.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError("a WARC record is cut short")
        if fields.get("WARC-Block-Digest") not in (None, f"sha1:{sha1_base32(block)}"):
            raise ValueError(f"{fields['WARC-Record-ID']} doesn't match its digest")
        yield Record(fields, block)


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a dictionary of at most `size` bytes. Return empty bytes if there are no samples."""
    if not samples:
        return b""
    repeats = math.ceil(_MIN_SAMPLES / len(samples))
    return zstandard.train_dictionary(size, samples * repeats, k=1024, d=8).as_bytes()


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _http_headers(length: int) -> bytes:
    fields = f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {length}"
    return b"HTTP/1.1 200 OK\r\n" + fields.encode() + _BLANK_LINE
