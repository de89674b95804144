"""Serialize and parse WARC 1.1 records and Zstandard archives with one record per frame.

An archive may start with a skippable frame that contains the dictionary for all its records, either
raw or compressed. Other skippable frames are extension frames and are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping

import zstandard

# Magic numbers for a Zstandard frame, a skippable frame (the first of 16 values), and the
# skippable frame that contains a dictionary.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D

EMPTY_EXTENSION_FRAME = struct.pack("<II", _SKIPPABLE_MAGIC, 0)

_MAX_FRAME_HEADER_BYTES = 18
_RLE_BLOCK_TYPE = 1
_HEADER_TERMINATOR = b"\r\n\r\n"
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's leading dictionary frame, or empty bytes if ``dictionary`` is empty."""
    return (
        dictionary
        and struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary)) + dictionary
    )


def to_zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    """Wrap ``dictionary`` for the compressor and decompressor, or return None if it is empty."""
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


class ArchiveReader:
    """Read an archive's frames, limiting each to ``max_record_bytes`` when decompressed."""

    def __init__(self, content: bytes | memoryview, max_record_bytes: int):
        self._content = memoryview(content)
        self._max_record_bytes = max_record_bytes
        self._decompressor = zstandard.ZstdDecompressor()
        self.offset = 0

    def frames(self) -> Iterator[memoryview]:
        """Yield each record's frame, with ``offset`` set to the start of that frame."""
        while self.offset < len(self._content):
            magic = self._number(self.offset, 4)
            if magic == _FRAME_MAGIC:
                end = self._frame_end()
                yield self._bytes(self.offset, end)
            elif magic & ~0xF == _SKIPPABLE_MAGIC:
                end = self.offset + 8 + self._number(self.offset + 4, 4)
                payload = self._bytes(self.offset + 8, end)
                if magic == _DICTIONARY_MAGIC:
                    self._load_dictionary(payload)
            else:
                raise WarcError("no Zstandard frame starts here")
            self.offset = end

    def unpack(self, frame: memoryview) -> bytes:
        """Decompress ``frame``, validating its declared size and checksum."""
        limit = self._max_record_bytes
        try:
            if zstandard.frame_content_size(frame) > limit:
                raise WarcError(f"the frame holds more than {limit} bytes")
            return self._decompressor.decompress(frame, max_output_size=limit)
        except zstandard.ZstdError as error:
            raise WarcError(f"the frame cannot be decoded: {error}") from error

    def _load_dictionary(self, payload: memoryview) -> None:
        if self.offset:
            raise WarcError("a dictionary may only open the archive")
        is_compressed = int.from_bytes(payload[:4], "little") == _FRAME_MAGIC
        dictionary = to_zstd_dictionary(
            self.unpack(payload) if is_compressed else bytes(payload)
        )
        try:
            self._decompressor = zstandard.ZstdDecompressor(dictionary)
        except zstandard.ZstdError as error:
            raise WarcError(f"the dictionary cannot be loaded: {error}") from error

    def _bytes(self, start: int, end: int) -> memoryview:
        if end > len(self._content):
            raise WarcError("the archive ends inside a frame")
        return self._content[start:end]

    def _number(self, start: int, n_bytes: int) -> int:
        return int.from_bytes(self._bytes(start, start + n_bytes), "little")

    def _frame_end(self) -> int:
        """Find the frame's end offset from its block headers, even if the block data is corrupt."""
        header = self._content[self.offset : self.offset + _MAX_FRAME_HEADER_BYTES]
        try:
            end = self.offset + zstandard.frame_header_size(header)
            checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
        except zstandard.ZstdError as error:
            raise WarcError(f"the frame header is unreadable: {error}") from error
        while True:
            block_header = self._number(end, 3)
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            block_size = block_header >> 3
            end += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
            if is_last:
                return end + checksum_bytes


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_sha1_digest(field: str | None) -> str | None:
    """Convert a base32 or hex SHA-1 digest field to lowercase hex; None for other algorithms."""
    algorithm, _, value = (field or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return (
            bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value, True)
        ).hex()
    except ValueError as error:
        raise WarcError(f"the digest {field} is unreadable") from error


def format_message(
    start_line: str, fields: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialize a WARC or HTTP header followed by ``body``."""
    lines = [start_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR + body


def parse_message(content: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its start line, fields (by lowercase name) and body."""
    header, terminator, body = content.partition(_HEADER_TERMINATOR)
    if not terminator:
        raise WarcError("the header does not end")
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    fields = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in fields):
        raise WarcError("a header line has no colon")
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        body,
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the length and digest of ``block`` to its header."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    return format_message(_SUPPORTED_VERSIONS[-1], fields, block + _HEADER_TERMINATOR)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its fields and block, validating header, length and digest."""
    version, fields, body = parse_message(record)
    if version not in _SUPPORTED_VERSIONS:
        raise WarcError(f"{version[:20]!r} is no known WARC version")
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcError(f"the header lacks {', '.join(missing)}")
    if not body.endswith(_HEADER_TERMINATOR):
        raise WarcError("the record does not end with a blank line")
    block = body.removesuffix(_HEADER_TERMINATOR)
    if not re.fullmatch(f"0*{len(block)}", fields["content-length"]):
        raise WarcError(
            f"Content-Length is {fields['content-length']}, not {len(block)}"
        )
    if parse_sha1_digest(fields.get("warc-block-digest")) not in (
        None,
        hashlib.sha1(block).hexdigest(),
    ):
        raise WarcError("the block does not match its digest")
    return fields, block
