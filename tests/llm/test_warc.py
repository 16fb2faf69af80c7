from __future__ import annotations

import gzip
import re
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256
from io import BytesIO
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from innpick.llm.warc import read_captures, read_manifest, with_payloads, write_archives
from innpick.llm.warc_records import iter_gzip_members, parse_capture
from tests.helpers import make_dataframe
from tests.llm.corpora import (
    PAGES_SCHEMA,
    collect_multiset,
    id_sort_key,
    generate_text,
    with_conflicting_columns,
)

SHARED_HTML = "é" * 50
# Synthetic URLs and pages, some of which deliberately mimic WARC record syntax.
ROWS = [
    (5, "http://example.org/b", SHARED_HTML),
    (3, "http://example.org/a", SHARED_HTML),
    (3, "http://example.org/a", SHARED_HTML),
    (None, "http://example.org/c", SHARED_HTML),
    (6, "http://example.org/short", "s" * 99),
    (7, "http://example.org/short", "s" * 99),
    (8, None, None),
    (9, "", ""),
    (
        10,
        "http://example.org/ä b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n\x00",
    ),
    (11, "http://example.org/long", generate_text(11, 9000)),
    (12, "http://example.org/http", "HTTP/1.1 404 Not Found\r\n\r\n"),
]


def build_expected_records(rows) -> Counter:
    response_ids, records = {}, Counter()
    for page_id, _, html in sorted(rows, key=lambda row: id_sort_key(row[0])):
        payload = (html or "").encode()
        is_revisit = len(payload) >= 100 and payload in response_ids
        type_and_ref = (
            ("revisit", response_ids[payload]) if is_revisit else ("response", None)
        )
        records[page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref] += 1
        response_ids.setdefault(payload, page_id)
    return records


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("warc") / "crawl")
    pages_df = with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, *ROWS), "payload", "digest", "page"
    )
    write_archives(pages_df, path, archive_bytes=1000)
    return path


def test_records_match_brute_force_reference(spark, folder):
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert collect_multiset(
        read_captures(read_manifest(spark, folder)), *columns
    ) == build_expected_records(ROWS)


def test_stored_payloads_can_be_fetched_by_offset(spark, folder):
    captures = with_payloads(read_captures(read_manifest(spark, folder))).collect()
    payloads_by_id = {page_id: (html or "").encode() for page_id, _, html in ROWS}
    for row in captures:
        assert row.payload == (
            payloads_by_id[row.page_id] if row.record_type == "response" else None
        )


def test_archives_are_valid_gzip_and_revisits_reference_responses(spark, folder):
    manifest = read_manifest(spark, folder).collect()
    assert len(manifest) > 2
    assert [Path(entry.path).stat().st_size for entry in manifest] == [
        x.n_bytes for x in manifest
    ]
    text = b"".join(
        gzip.decompress(Path(entry.path).read_bytes()) for entry in manifest
    ).decode()
    types_by_id = {
        record_id: record_type
        for record_type, record_id in re.findall(
            r"Type: (\w+)\r\nWARC-Record-ID: (\S+)", text
        )
    }
    assert len(types_by_id) == sum(entry.n_records for entry in manifest) == len(ROWS)
    assert [
        types_by_id[record_id]
        for record_id in re.findall(r"WARC-Refers-To: (\S+)", text)
    ] == ["response"] * 3
    assert text.count(SHARED_HTML) == 1


def test_ignores_orphaned_files_and_rejects_overwrite(spark, folder):
    Path(folder, "left-by-a-lost-task.warc.gz").write_bytes(b"\x1f\x8b")
    assert read_captures(read_manifest(spark, folder)).count() == len(ROWS)
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(make_dataframe(spark, PAGES_SCHEMA), folder)


def test_parses_third_party_records_and_rejects_truncated_input():
    # Both records are synthetic.
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    response = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: <dns:example.org>\r\n"
        b"WARC-Date: 2020-01-02T03:04:05Z\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    archive = gzip.compress(warcinfo) + gzip.compress(response)
    skipped, capture = (
        parse_capture(record) for _, _, record in iter_gzip_members(BytesIO(archive))
    )
    assert (skipped, capture.url, capture.payload) == (None, "dns:example.org", b"abc")
    assert capture.captured_at == datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC)
    with pytest.raises(ValueError, match="ends inside the record"):
        list(iter_gzip_members(BytesIO(archive[:-5])))
    with pytest.raises(ValueError, match="one whole WARC record"):
        parse_capture(response[:-1])


def test_empty_input_produces_no_captures(spark, tmp_path):
    assert (
        read_captures(
            write_archives(make_dataframe(spark, PAGES_SCHEMA), str(tmp_path))
        ).collect()
        == []
    )
