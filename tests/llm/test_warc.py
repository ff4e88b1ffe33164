"""Tests that pages round-trip through WARC archives byte for byte and that corruption is reported."""

import gzip
import itertools
import random
import zlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import queries, warc, warc_format
from playmart.llm.warc import ArchiveConfig, read_pages, read_records, write_archives
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from tests.support.compare import to_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS
    + b"5;note=x\r\nhello\r\nB\r\n wide world\r\n0\r\nExpires: never\r\n\r\n"
)


def record(block, **fields):
    headers = {
        f"WARC-{name.replace('_', '-')}": value for name, value in fields.items()
    }
    return warc_format.serialize_record(headers, block)


def segments(name, message=CHUNKED_RESPONSE, total=len(CHUNKED_RESPONSE)):
    continuation_fields = {
        "Type": "continuation",
        "Target_URI": name,
        "Segment_Origin_ID": name,
    }
    return [
        record(
            message[:20],
            Type="response",
            Record_ID=name,
            Target_URI=name,
            Segment_Number=1,
        ),
        record(
            message[20:60],
            Record_ID=f"{name}2",
            Segment_Number=2,
            **continuation_fields,
        ),
        record(
            message[60:],
            Record_ID=f"{name}3",
            Segment_Number=3,
            Segment_Total_Length=total,
            **continuation_fields,
        ),
    ]


def round_trip(spark, base_dir, rows, **options):
    write_archives(
        table(spark, PAGE_SCHEMA, rows), str(base_dir / "out"), ArchiveConfig(**options)
    )
    return read_pages(spark, str(base_dir / "out"))


@settings(deadline=None, database=None)
@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        warc_format.extract_http_payload(
            HTTP_HEADERS + warc_format.encode_chunked(payload, chunk_bytes)
        )
        == payload
    )


def test_edge_case_pages_round_trip_across_segments_and_files(spark, tmp_path):
    warc_like_html = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [
        (n, f"http://example.org/{n}", html)
        for n, html in enumerate([*EDGE_CASE_TEXTS[1:], warc_like_html, "音" * 999], -1)
    ]
    rows += [rows[3], (None, "http://example.org/", "no id")]
    pages_df = round_trip(
        spark, tmp_path, rows, chunk_bytes=100, segment_bytes=1001, records_per_file=500
    )
    expected = [
        (page_id, url, html.encode(), "response", None) for page_id, url, html in rows
    ]
    assert to_multiset(
        pages_df, "page_id", "url", "payload", "record_type", "problem"
    ) == to_multiset(expected)


def test_duplicate_payloads_become_revisit_records_of_max_page_id(
    spark, at_scale, tmp_path
):
    rows = [
        (n, "http://example.org/", prose(0, 30) if n % 3 else "tiny")
        for n in range(600)
    ]
    pages_df = round_trip(
        spark, tmp_path, rows, least_revisit_bytes=5, segment_bytes=100
    )
    types_and_refs = [
        ("revisit", 599) if n % 3 and n < 599 else ("response", None)
        for n in range(600)
    ]
    expected = [(n, html.encode(), *types_and_refs[n]) for n, _, html in rows]
    assert to_multiset(
        pages_df, "page_id", "payload", "record_type", "refers_to"
    ) == to_multiset(expected)


def test_segments_of_a_repeated_page_are_deduplicated(spark, at_scale, tmp_path):
    pages_df = round_trip(
        spark,
        tmp_path,
        [(1, None, prose(0, 50))] * 500,
        segment_bytes=100,
        records_per_file=77,
    )
    assert to_multiset(pages_df, "payload", "problem") == to_multiset(
        [(prose(0, 50).encode(), None)]
    )


def test_null_html_is_empty_and_url_cannot_inject_headers(spark, tmp_path):
    pages_df = round_trip(
        spark, tmp_path, [(1, None, None), (2, "a\r\nPage-ID: 9", "")]
    )
    expected = [(1, "about:blank", 0, 2), (2, "a%0D%0APage-ID:%209", 0, None)]
    assert to_multiset(
        pages_df, "page_id", "url", "payload_bytes", "refers_to"
    ) == to_multiset(expected)


def test_each_record_is_a_gzip_member(spark, tmp_path):
    round_trip(
        spark, tmp_path, [(1, "http://example.org/", "x" * 300)], segment_bytes=150
    )
    remaining = b"".join(file.read_bytes() for file in tmp_path.glob("out/*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    record_types = [
        member.split(b"\r\n")[1].removeprefix(b"WARC-Type: ") for member in members
    ]
    assert record_types == [b"response", b"continuation", b"continuation"]


def test_segments_are_reassembled_in_order_and_corruption_is_reported(spark, tmp_path):
    # These archives are synthetic, and most of their records are deliberately corrupt.
    valid, missing_middle, missing_last, missing_first = map(
        segments, ("good", "gap", "open", "headless")
    )
    plain_response = b"HTTP/1.0 200 OK\r\n\r\nplain"
    other_records = [
        *(
            missing_middle[0],
            missing_middle[2],
            *missing_last[:2],
            *missing_first[1:],
            *segments("short", total=999),
        ),
        record(b"software: test", Type="warcinfo"),
        record(plain_response, Type="response", Record_ID="p", Target_URI="plain"),
        record(
            plain_response,
            Type="response",
            Target_URI="forged",
            Payload_Digest=f"sha1:{'A' * 32}",
        ),
        record(
            HTTP_HEADERS + b"9\r\nhello\r\n0\r\n\r\n",
            Type="response",
            Target_URI="framing",
        ),
        record(b"", Type="revisit", Target_URI="again", Refers_To="good"),
        record(b"", Type="revisit", Target_URI="orphan", Refers_To="gap"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([valid[2], valid[1], *other_records, valid[0][:-10]])
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(valid[1] + valid[0]))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(valid[1])[:-20])
    assert to_multiset(
        read_pages(spark, str(tmp_path)), "url", "payload", "problem"
    ) == to_multiset(
        [
            *((url, b"hello wide world", None) for url in ("good", "again")),
            *((url, None, "missing segments") for url in ("gap", "open", "headless")),
            ("plain", b"plain", None),
            ("short", None, "wrong total length"),
            ("forged", None, "wrong payload digest"),
            ("framing", None, "broken chunk framing"),
            ("orphan", None, "no sound response"),
            (None, None, "cut-off record"),
            (None, None, "broken compression"),
        ]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.binary()), st.integers(1, 60))
def test_records_are_parsed_from_chunks_of_any_size(blocks, chunk_bytes):
    chunks = warc_format.split_bytes(b"".join(map(record, blocks)), chunk_bytes)
    assert [block for _, block in warc_format.parse_records(chunks)] == blocks


def test_records_are_parsed_lazily():
    assert (
        next(warc_format.parse_records(itertools.repeat(record(b"again"))))[1]
        == b"again"
    )


def test_blocks_resembling_record_headers_are_streamed_unchanged(
    spark, at_scale, tmp_path
):
    rng = random.Random(0)
    fragments = [
        b"W",
        b"A",
        b"AR",
        b"ARC",
        b"ARC/",
        b"WARC/1.1\r\n",
        b"\r\n",
        b"\xff\0",
    ]
    blocks = [b"".join(rng.choices(fragments, k=n)) for n in range(300)]
    members = warc_format.split_bytes(b"".join(map(record, blocks)), 101)
    (tmp_path / "odd name%.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    assert to_multiset(
        read_records(spark, str(tmp_path)), "block", "problem"
    ) == to_multiset((block, None) for block in blocks)


def test_archive_truncated_at_any_byte_is_reported(spark, tmp_path):
    # These archives are synthetic and deliberately truncated.
    first_member, second_member = (
        gzip.compress(record(block))
        for block in (b"first", b"a WARC/ in a MARC/ block")
    )
    truncation_offsets = range(1, len(second_member))
    for offset in truncation_offsets:
        (tmp_path / f"{offset}.warc.gz").write_bytes(
            2 * first_member + second_member[:offset]
        )
    (tmp_path / "no-gzip.warc.gz").write_bytes(b"not compressed at all")
    rows = read_records(spark, str(tmp_path)).collect()
    corrupt_files = [row.file for row in rows if row.problem]
    assert len(corrupt_files) == len(set(corrupt_files)) == len(truncation_offsets) + 1
    assert len({row.file for row in rows if row.block == b"first"}) == len(
        truncation_offsets
    )
    assert {row.block for row in rows} == {b"first", None}


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nhello\r\n", b"-5\r\nhello\r\n0\r\n\r\n", b"5\nhello\n0\n\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(warc_format.MalformedRecordError):
        warc_format.extract_http_payload(HTTP_HEADERS + body)


@pytest.mark.parametrize(
    "in_stream, error", [(True, "FAILED_READ_FILE"), (False, "cut-off record")]
)
def test_round_trip_raises_on_corrupt_archive(
    spark, sample, monkeypatch, in_stream, error
):
    def write_with_corrupt_archive(pages_df, path):
        write_archives(pages_df.limit(5), path)
        # This archive is synthetic and deliberately truncated.
        full_record = record(CHUNKED_RESPONSE, Type="response")
        truncated_archive = (
            gzip.compress(full_record)[:-20]
            if in_stream
            else gzip.compress(full_record[:-20])
        )
        Path(path.removeprefix("file:"), "last.warc.gz").write_bytes(truncated_archive)

    monkeypatch.setattr(warc, "write_archives", write_with_corrupt_archive)
    with pytest.raises(Exception, match=error):
        queries.archived_pages(spark, sample).collect()


def test_empty_input(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).isEmpty()
