import gzip
from base64 import b32encode
from collections import Counter
from datetime import datetime, timezone
from hashlib import sha1

import pytest

from tests.llm.support import PAGES, make_df, prose, read_rows
from tests.support import rows
from waxledger.llm import queries
from waxledger.llm.warc import (
    RecordLocation,
    coalesce_reads,
    read_index,
    read_pages,
    read_records,
    write_archive,
)
from waxledger.llm.warc_records import CorruptRecordError, Record

LONG_TEXT = prose(1, 1_000_000)
# Synthetic edge cases: a payload that resembles a WARC record, and a URL attempting header injection.
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
CRAWLED_PAGES = [
    (7, "https://example.com/a", "<p>same</p>"),
    (0, "https://example.com/b", "<p>same</p>"),
    (9, "https://example.com/c", "<p>same</p>"),
    (9, "https://example.com/c", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "https://example.com/ü\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (5, "https://example.com/long", LONG_TEXT),
    (None, "https://example.com/d", "<p>same</p>"),
]


def digest(html):
    return b32encode(sha1(html.encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("crawl") / "an archive"
    captured_at = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    write_archive(
        make_df(spark, CRAWLED_PAGES, PAGES),
        str(archive_dir),
        file_bytes=500,
        captured_at=captured_at,
    )
    return archive_dir


def test_pages_round_trip_as_response_or_revisit_records(spark, archive):
    size_and_digest = 11, digest("<p>same</p>")
    escaped_url = "https://example.com/%C3%BC%0D%0AWARC-Type:%20revisit"
    assert rows(read_records(read_index(spark, str(archive)))) == [
        (
            None,
            "https://example.com/d",
            "response",
            None,
            *size_and_digest,
            b"<p>same</p>",
        ),
        (
            0,
            "https://example.com/b",
            "response",
            None,
            *size_and_digest,
            b"<p>same</p>",
        ),
        (2, None, "response", None, 0, digest(""), b""),
        (3, None, "revisit", 2, 0, digest(""), None),
        (
            4,
            escaped_url,
            "response",
            None,
            len(WARC_LIKE_PAYLOAD) + 1,
            digest(WARC_LIKE_PAYLOAD),
            WARC_LIKE_PAYLOAD.encode(),
        ),
        (
            5,
            "https://example.com/long",
            "response",
            None,
            len(LONG_TEXT),
            digest(LONG_TEXT),
            LONG_TEXT.encode(),
        ),
        (7, "https://example.com/a", "revisit", 0, *size_and_digest, None),
        (9, "https://example.com/c", "revisit", 0, *size_and_digest, None),
        (9, "https://example.com/c", "revisit", 0, *size_and_digest, None),
    ]


def test_filtered_index_reads_only_matching_records(spark, archive):
    filtered_index = read_index(spark, str(archive)).where(
        "url LIKE '%/a' OR page_id = 2"
    )
    assert rows(read_records(filtered_index), "page_id") == [(2,), (7,)]


def test_read_pages_restores_all_payloads(spark, archive, as_if_large):
    index = read_index(spark, str(archive))
    expected = [
        (page_id, url, (html or "").encode()) for page_id, url, html in CRAWLED_PAGES
    ]
    assert Counter(rows(read_pages(index, index))) == Counter(expected)


def test_revisit_resolves_to_response_outside_filtered_index(spark, archive):
    index = read_index(spark, str(archive))
    pages_df = read_pages(index.where("page_id = 7"), index)
    assert rows(pages_df) == [(7, "https://example.com/a", b"<p>same</p>")]
    assert rows(read_pages(index.where("page_id < 0"), index)) == []


def test_files_are_valid_warc_readable_without_index(archive):
    headers = []
    for file in (archive / "warc").iterdir():
        with gzip.open(file) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                lines = iter(lambda: stream.readline().decode().rstrip(), "")
                headers.append(dict(line.split(": ", 1) for line in lines))
                assert stream.read(int(headers[-1]["Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert stream.read(4) == b"\r\n\r\n"
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    referenced_ids = [
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    ]
    assert len(headers) == len(CRAWLED_PAGES)
    assert len(referenced_ids) == 4 and set(referenced_ids) <= response_ids
    assert {header["WARC-Date"] for header in headers} == {"2025-01-02T03:04:05Z"}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, tmp_path, as_if_large
):
    write_archive(
        make_df(spark, CRAWLED_PAGES[:6], PAGES), str(tmp_path), min_revisit_bytes=11
    )
    revisits_df = read_index(spark, str(tmp_path)).where("record_type = 'revisit'")
    assert rows(revisits_df, "page_id") == [(7,), (9,), (9,)]


def test_coalesces_nearby_reads_within_gap_and_size_limits():
    starts = [("a", 0), ("a", 10), ("a", 25), ("a", 35), ("a", 51), ("b", 61)]
    batches = coalesce_reads(
        (RecordLocation(*start, 10) for start in starts), max_gap=5, max_read=40
    )
    assert [[location.offset for location in batch] for batch in batches] == [
        [0, 10, 25],
        [35],
        [51],
        [61],
    ]


def test_detects_corrupted_payload():
    gzip_member = Record.of(1, None, b"payload", None).serialize(
        "archive", "2025-01-01T00:00:00Z"
    )
    # Deliberately corrupt one byte of the payload.
    corrupted = gzip.compress(
        gzip.decompress(gzip_member).replace(b"payload", b"pay1oad")
    )
    with pytest.raises(CorruptRecordError):
        Record.parse(corrupted)


def test_sample_corpus_round_trips(spark, sample_corpus):
    expected = sorted(
        (page["page_id"], len(page["html"].encode()), digest(page["html"]))
        for page in read_rows(sample_corpus, "pages")
    )
    archived_df = queries.archived_pages(spark, sample_corpus)
    assert rows(archived_df, "page_id", "payload_bytes", "payload_digest") == expected
