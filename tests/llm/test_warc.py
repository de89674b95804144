"""WARC read/write tests. The pages, URLs and deliberately corrupted archives are synthetic."""

import hashlib
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from supplywarden.llm import warc_format
from supplywarden.llm.warc import extract_page_id, read_archives, write_archives
from supplywarden.llm.warc_format import WarcError
from tests.builders import make_df, values
from tests.llm.corpora import make_prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIMESTAMP = "2024-01-01T00:00:00Z"


def _round_trip(spark, output_dir: Path, rows: list, **options):
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, rows), "text", "digest", "original"
    )
    write_archives(pages_df, str(output_dir), CAPTURE_TIMESTAMP, **options)
    id_columns = {
        "page_id": extract_page_id("record_id"),
        "original": extract_page_id("refers_to"),
    }
    return read_archives(spark, str(output_dir)).withColumns(id_columns)


def _make_warc_record(body: bytes = b"hello", length: int | None = None) -> bytes:
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:1>\r\n"
        f"WARC-Date: {CAPTURE_TIMESTAMP}\r\nContent-Length: {length or len(body)}\r\n\r\n"
    )
    return header.encode() + body + b"\r\n\r\n"


def test_round_trip_preserves_payload_bytes(spark, tmp_path):
    payloads = [
        None,
        "",
        "größe 😀\x00",
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        make_prose(1, 400_000),
    ]
    urls = [
        None,
        "",
        "http://example.com/ä b",
        "http://example.com/\r\nWARC-Type: x",
        "x",
    ]
    rows = [
        (page_id, *page)
        for page_id, page in enumerate(zip(urls, payloads, strict=True))
    ]
    records_df = _round_trip(spark, tmp_path / "out", rows)
    encoded_payloads = [(payload or "").encode() for payload in payloads]
    expected = [
        (payload, len(payload), hashlib.sha1(payload).hexdigest(), "response")
        for payload in encoded_payloads
    ]
    columns = ("payload", "payload_bytes", "payload_digest", "record_type")
    assert values(records_df, *columns, by="page_id") == expected
    assert (
        values(records_df, "target_uri", by="page_id")[2]
        == "http://example.com/%C3%A4%20b"
    )


def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, cluster_plans
):
    large_payload = "ä" * 500
    small_payload = "x" * 999
    rows = [(page_id, "u", large_payload) for page_id in (*range(100), 5, None)]
    rows += [(200, "u", small_payload), (201, "u", small_payload)]
    records_df = _round_trip(spark, tmp_path / "out", rows)
    assert values(
        records_df, "record_type", "original", "payload_bytes", by="page_id"
    ) == [
        ("response", None, 1000),
        *[("revisit", 99, 1000)] * 100,
        ("response", None, 1000),
        *[("response", None, 999)] * 2,
    ]
    revisits_df = records_df.filter("record_type = 'revisit'")
    digest = hashlib.sha1(large_payload.encode()).hexdigest()
    assert set(values(revisits_df, "payload_digest", "payload")) == {(digest, None)}


def test_archives_start_with_dictionary_and_have_one_frame_per_record(spark, tmp_path):
    rows = [
        (n, f"http://example.com/{n}", f"<html><p>{make_prose(n, 200)}</p>")
        for n in range(600)
    ]
    assert (
        _round_trip(spark, tmp_path / "out", rows, archive_bytes=50_000).count() == 600
    )
    archives = list((tmp_path / "out").glob("*.warc.zst"))
    n_records = 0
    assert len(archives) > 3
    for content in map(Path.read_bytes, archives):
        assert content[:4] == bytes.fromhex("5D2A4D18")
        dictionary_end = 8 + int.from_bytes(content[4:8], "little")
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content[8:dictionary_end])
        )
        remaining = content[dictionary_end:].removesuffix(
            warc_format.EMPTY_EXTENSION_FRAME
        )
        while remaining:
            frame_decompressor = decompressor.decompressobj()
            assert frame_decompressor.decompress(remaining).count(b"WARC/1.1\r\n") == 1
            remaining = frame_decompressor.unused_data
            n_records = n_records + 1
    assert n_records == 600


def test_reads_third_party_archive_with_compressed_dictionary(spark, tmp_path):
    records = [_make_warc_record(make_prose(seed, 50).encode()) for seed in range(300)]
    dictionary = zstandard.train_dictionary(2000, records)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = warc_format.EMPTY_EXTENSION_FRAME.join(
        map(compressor.compress, records[:3])
    )
    dictionary_frame = warc_format.build_dictionary_frame(
        zstandard.compress(dictionary.as_bytes())
    )
    (tmp_path / "a.warc.zst").write_bytes(dictionary_frame + frames)
    actual = values(
        read_archives(spark, str(tmp_path)), "record_id", "payload", by="offset"
    )
    assert actual == [
        ("<urn:test:1>", make_prose(seed, 50).encode()) for seed in range(3)
    ]


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (_make_warc_record(length=4), "Content-Length is 4, not 5"),
        (_make_warc_record() + _make_warc_record(), "Content-Length is 5"),
        (_make_warc_record()[:-1], "does not end with a blank line"),
        (_make_warc_record().replace(b"WARC/1.0", b"WARC/9"), "no known WARC version"),
        (_make_warc_record().replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (_make_warc_record().replace(b"warc-type:", b"warc-type"), "no colon"),
        (_make_warc_record()[:30], "header does not end"),
    ],
)
def test_malformed_record_raises_warc_error(record, complaint):
    with pytest.raises(WarcError, match=complaint):
        warc_format.parse_record(record)


def test_corrupt_frames_raise_in_strict_mode_and_are_reported_otherwise(
    spark, tmp_path
):
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(
        _make_warc_record()
    )
    bad_checksum_frame = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    bad_length_frame = zstandard.compress(_make_warc_record(length=9))
    (tmp_path / "a.warc.zst").write_bytes(
        valid_frame
        + bad_checksum_frame
        + bad_length_frame
        + valid_frame
        + valid_frame[:-5]
    )
    errors = values(
        read_archives(spark, str(tmp_path), strict=False), "error", by="offset"
    )
    assert [error is None for error in errors] == [True, False, False, True, False]
    with pytest.raises(PythonException, match=f"at byte {len(valid_frame)}"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert _round_trip(spark, tmp_path / "out", []).collect() == []
