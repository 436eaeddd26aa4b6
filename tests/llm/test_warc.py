"""Tests for lossless WARC round trips and corruption handling, using synthetic pages and records."""

import base64
import gzip
import hashlib

from sondeline.llm import queries, warc_format
from sondeline.llm.warc import Layout, read_archives, resolve_revisits, write_archives
from tests.builders import values
from tests.llm.corpus import prose, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS
    + b"5;note=1\r\nHello\r\nA\r\n, 0\r\n\r\nall\r\n0\r\nTrailer: x\r\n\r\n"
)


def _make_segments(
    name: str,
    block: bytes = CHUNKED_RESPONSE,
    total: int | None = None,
    **extra_headers,
) -> list[bytes]:
    """Build a three-segment record, split inside the HTTP headers and inside a chunk."""
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    continuation_headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": name}
    last_headers = continuation_headers | {
        "WARC-Segment-Total-Length": total or len(block)
    }
    segments = zip(
        [first_headers | extra_headers, continuation_headers, last_headers],
        [block[:20], block[20:60], block[60:]],
    )
    return [
        warc_format.format_record(
            headers | {"WARC-Segment-Number": segment_no}, content
        )
        for segment_no, (headers, content) in enumerate(segments, 1)
    ]


def test_query_returns_record_metadata_for_every_page(spark, medium_dir):
    pages = values(
        queries.read_corpus_table(spark, medium_dir, "pages"), "page_id", "html"
    )
    response_ids = {html: page_id for page_id, html in pages}
    result_df = queries.warc_round_trip(spark, medium_dir)
    assert values(result_df, *result_df.columns[:5]) == [
        (
            page_id,
            len(html.encode()),
            base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
            *(
                ("response", None)
                if response_ids[html] == page_id
                else ("revisit", response_ids[html])
            ),
        )
        for page_id, html in pages
    ]


def test_edge_case_pages_round_trip_across_segments_and_files(spark, tmp_path):
    tricky_html = "é🌊\0\r\n0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 9
    long_html = prose(0, 20_000)
    rows = [
        (1, "a\r\nb: c", None),
        (2, None, ""),
        (3, "u", tricky_html),
        (4, "u", tricky_html),
    ]
    rows += [
        (5, "u", long_html),
        (6, "u", "twice"),
        (6, "u", "twice"),
        (None, "u", "no id"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "payload", "content", "original"
    )
    write_archives(
        pages_df, str(tmp_path), Layout(200, chunk_bytes=37, records_per_file=100)
    )

    records_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert values(
        records_df, "string(payload)", "refers_to", "url", "problem", by="page_id"
    ) == [
        ("no id", None, "u", None),
        ("", 2, "a%0D%0Ab:%20c", None),
        ("", None, "about:blank", None),
        (tricky_html, 4, "u", None),
        (tricky_html, None, "u", None),
        (long_html, None, "u", None),
        *[("twice", None, "u", None)] * 2,
    ]
    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    ]
    assert len(archives) > 7 and all(
        archive.startswith(b"WARC/1.1\r\n") for archive in archives
    )


def test_reader_orders_segments_and_reports_each_corruption_type(spark, tmp_path):
    first, second, third = _make_segments("sound")
    records = [
        third,
        first,
        *_make_segments("gap")[::2],
        *_make_segments("no start")[1:],
    ]
    records += [*_make_segments("no end")[:2], *_make_segments("length", total=3)]
    records += [
        *_make_segments("conflict"),
        _make_segments("conflict", CHUNKED_RESPONSE.upper())[1],
    ]
    records += _make_segments("framing", CHUNKED_RESPONSE.replace(b"A\r\n", b"9\r\n"))
    records += _make_segments("digest", **{"WARC-Payload-Digest": "sha1:" + "A" * 32})
    orphan_headers = {
        "WARC-Type": "revisit",
        "WARC-Record-ID": "orphan",
        "WARC-Refers-To": "gap",
    }
    records.append(warc_format.format_record(orphan_headers, b""))
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(second + second + first[:-9]))

    rows = resolve_revisits(read_archives(spark, str(tmp_path))).collect()
    assert {row.record_id: row.problem or row.payload for row in rows} == {
        "sound": b"Hello, 0\r\n\r\nall",
        **dict.fromkeys(["gap", "no start", "no end"], "missing_segment"),
        "length": "wrong_total_length",
        "conflict": "conflicting_segments",
        "framing": "broken_framing",
        "digest": "wrong_digest",
        "orphan": "missing_original",
        None: "unreadable_file",
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, "u", "long one" if page_id > 2 else "short")
        for page_id in range(1, 5)
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA)
    write_archives(pages_df, str(tmp_path), Layout(min_revisit_bytes=8))
    record_types = values(
        read_archives(spark, str(tmp_path)), "record_type", by="page_id"
    )
    assert record_types == ["response", "response", "revisit", "response"]


def test_empty_table_produces_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []
