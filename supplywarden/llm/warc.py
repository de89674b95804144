"""Write web pages to ``.warc.zst`` archives and read them back.

All I/O goes through Spark's built-in file sources, so any storage that Spark supports works, and a
failed or retried task leaves no partial archive behind.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_extract,
    sha2,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from supplywarden.distributed.joins import join_lookup
from supplywarden.llm import warc_format
from supplywarden.llm.staging import shuffle_hash_lookup, checkpoint_and_cleanup
from supplywarden.llm.texts import BLOCK_BYTES, iter_text_blocks
from supplywarden.llm.warc_format import ArchiveReader, WarcError
from supplywarden.settings import MIB
from supplywarden.sources import files
from supplywarden.sources.scratch import scratch_scope

RESPONSE, REVISIT = "response", "revisit"

_ARCHIVE_SUFFIX = ".warc.zst"
_RECORD_ID_TEMPLATE = "<urn:page:{}>"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MAX_CONCURRENT_RENAMES = 32
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

# The dictionary only affects the compression ratio. It is trained on a sample of page prefixes.
_DICTIONARY_BYTES = 64 * 1024
_DICTIONARY_PAGES = 1000
_DICTIONARY_PAGE_BYTES = 8 * 1024

_RECORD_SCHEMA = (
    "archive string, offset long, record_type string, record_id string, date string, "
    "target_uri string, refers_to string, payload binary, payload_bytes long, "
    "payload_digest string, error string"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 16 * MIB,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is stored as a response record, and the others as revisit records that refer to it.
    ``captured`` is the ISO 8601 capture date of all records.

    A null ``html`` becomes an empty payload, and a null URL becomes ``about:blank``. Characters
    that are invalid in a URI are percent-encoded. A page with a null id is always a response and is
    never referenced. Duplicate rows produce duplicate records. Other columns are ignored, and empty
    input produces no archives.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select("page_id", "url", payload.alias("text"))
    dictionary = _train_dictionary(pages)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for block in iter_text_blocks(batches) for row in block.to_pylist())
        for archive in _pack_archives(
            (_build_record(row, captured) for row in rows), dictionary, archive_bytes
        ):
            yield pa.record_batch([pa.array([archive], pa.binary())], ["content"])

    with scratch_scope(spark):
        archives = _with_original_page_id(pages, min_revisit_bytes).mapInArrow(
            encode_partition, "content binary"
        )
        # The text source writes raw bytes but requires a line separator, so use an empty frame.
        writer = archives.select(col("content").cast("string")).write
        line_separator = warc_format.EMPTY_EXTENSION_FRAME.decode()
        writer.option("maxRecordsPerFile", 1).text(
            output_dir, compression="none", lineSep=line_separator
        )
    _rename_archive_files(spark, output_dir)


def read_archives(
    spark: SparkSession,
    input_dir: str,
    strict: bool = True,
    max_record_bytes: int = 512 * MIB,
) -> DataFrame:
    """Read the ``.warc.zst`` files in ``input_dir`` into one row per record.

    Each row includes the record's archive path, offset and header fields. ``payload`` is the HTTP
    body, the raw block for non-HTTP records, or null for revisit records. ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1) always describe the full payload. Archives are not splittable:
    a task loads an entire compressed archive into memory.

    A corrupt frame, header, length or digest fails the read if ``strict`` is true. Otherwise it
    produces a row with only ``archive``, ``offset`` and ``error``, and reading resumes at the next
    frame if one can be located.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for row in _iter_records(
                    ArchiveReader(content.as_buffer(), max_record_bytes)
                ):
                    if strict and "error" in row:
                        raise WarcError(
                            f"{path} at byte {row['offset']}: {row['error']}"
                        )
                    rows.append({"archive": path, **row})
                    buffered_bytes += len(row.get("payload") or b"") + len(path)
                    if buffered_bytes >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_ARCHIVE_SUFFIX}")
        .load(input_dir)
    )
    return archives.select("path", "content").mapInArrow(decode_partition, schema)


def extract_page_id(record_id: str) -> Column:
    """Extract the ``page_id`` from a :func:`write_archives` record id; null for any other id."""
    return regexp_extract(record_id, _RECORD_ID_TEMPLATE.format("(.*)"), 1).try_cast(
        "long"
    )


def _train_dictionary(pages: DataFrame) -> bytes:
    """Train a Zstandard dictionary, returning empty bytes if there are too few pages."""
    prefixes = pages.select(substring("text", 1, _DICTIONARY_PAGE_BYTES)).take(
        _DICTIONARY_PAGES
    )
    null_metadata = {"page_id": None, "url": None, "original": None}
    samples = [
        _build_record({**null_metadata, "text": prefix}, captured="")
        for (prefix,) in prefixes
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _with_original_page_id(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: the id of the page that a revisit refers to, or null for a response."""
    pages = pages.withColumn("digest", sha2("text", 256))
    candidates = pages.where((length("text") >= min_bytes) & col("page_id").isNotNull())
    digests = checkpoint_and_cleanup(
        candidates.select("page_id", "digest"), "payload-digests"
    )
    id_ranges = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.min("page_id").alias("smallest")
    )
    originals = checkpoint_and_cleanup(
        id_ranges.where("smallest < original").drop("smallest"), "originals"
    )
    revisits = shuffle_hash_lookup(digests, originals, "digest", ["page_id"]).where(
        "page_id < original"
    )
    revisits = checkpoint_and_cleanup(revisits.distinct(), "revisits")
    return join_lookup(pages, revisits, ["page_id", "digest"], ["url"], "left").drop(
        "digest"
    )


def _build_record(page: dict, captured: str) -> bytes:
    payload = bytes(page["text"])
    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _format_record_id(page["page_id"]),
        "WARC-Date": captured,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": warc_format.format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Refers-To"] = _format_record_id(page["original"])
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.format_message(
        "HTTP/1.1 200 OK", http_fields, b"" if is_revisit else payload
    )
    return warc_format.format_record(fields, block)


def _format_record_id(page_id: object) -> str:
    return _RECORD_ID_TEMPLATE.format("" if page_id is None else quote(str(page_id)))


def _pack_archives(
    records: Iterable[bytes], dictionary: bytes, archive_bytes: int
) -> Iterator[bytes]:
    compressor = zstandard.ZstdCompressor(
        dict_data=warc_format.to_zstd_dictionary(dictionary), write_checksum=True
    )
    dictionary_frame = warc_format.build_dictionary_frame(dictionary)
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= archive_bytes:
            yield dictionary_frame + frames
            frames.clear()
    if frames:
        yield dictionary_frame + frames


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the non-empty ``.txt`` files committed by the text source to ``.warc.zst``."""

    def rename_file(name: str) -> None:
        new_name = name.removesuffix(".txt") + _ARCHIVE_SUFFIX
        files.rename(
            spark,
            files.join_path(output_dir, name),
            files.join_path(output_dir, new_name),
        )

    non_empty_files = (
        name for name, size in files.list_file_sizes(spark, output_dir).items() if size
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename_file, (name for name in non_empty_files if name.endswith(".txt"))
            )
        )


def _iter_records(reader: ArchiveReader) -> Iterator[dict]:
    try:
        for frame in reader.frames():
            try:
                row = _record_to_row(*warc_format.parse_record(reader.unpack(frame)))
            except WarcError as error:
                row = {"error": str(error)}
            yield {"offset": reader.offset, **row}
    except WarcError as error:
        yield {"offset": reader.offset, "error": str(error)}


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    http_fields, payload = {}, block
    if block and fields.get("content-type", "").startswith("application/http"):
        _, http_fields, payload = warc_format.parse_message(block)
    declared_digest = warc_format.parse_sha1_digest(fields.get("warc-payload-digest"))
    if fields["warc-type"] == REVISIT:
        length_match = re.fullmatch(
            "[0-9]{1,18}", http_fields.get("content-length", "")
        )
        payload = None
        n_bytes = length_match and int(length_match[0])
        digest = declared_digest
    else:
        n_bytes = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if declared_digest not in (None, digest):
            raise WarcError("the payload does not match its digest")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": n_bytes,
        "payload_digest": digest,
    }
