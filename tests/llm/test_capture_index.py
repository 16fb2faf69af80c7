from __future__ import annotations

from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import chain

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from innpick.llm.capture_index import build_capture_index, loser_tree_merge
from innpick.llm.urls import extract_domain, extract_host, extract_tld, url_key
from innpick.llm.warc import read_captures, write_archives
from tests.helpers import make_dataframe
from tests.llm.corpora import PAGES_SCHEMA, id_sort_key, with_conflicting_columns


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(chain(*runs))


def test_loser_tree_merge_is_stable():
    assert list(map(type, loser_tree_merge([[1.0], [True], [1]]))) == [float, bool, int]


def test_normalizes_and_parses_url_variants(spark):
    # The credentials in the first URL are fake.
    expected = {
        "HTTP://me:pw@www.A.example:80/b?y&x#top": (
            "example,a)/b?x&y",
            "a.example",
            "example",
        ),
        "https://shop.example.co.uk.:8443": (
            "uk,co,example,shop:8443)/",
            "example.co.uk",
            "uk",
        ),
        "http://192.0.2.1/x": ("1,2,0,192)/x", "192.0.2.1", ""),
        "not an address": ("not an address)/", "not an address", ""),
        None: (")/", "", ""),
    }
    url = F.col("url")
    parts = (
        url_key(url),
        extract_domain(extract_host(url)),
        extract_tld(extract_host(url)),
    )
    result = (
        make_dataframe(spark, "url string", *zip(expected))
        .select(url, *parts)
        .collect()
    )
    assert {row[0]: row[1:] for row in result} == expected


def test_merges_crawls_and_numbers_captures_across_ranges(spark, tmp_path, as_if_large):
    def make_page(n: int) -> tuple:
        url = (
            "http://www.hot.example/" if n % 3 else f"https://example.org/{n % 40}#{n}"
        )
        fetched_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=n * 7 % 50)
        return (
            None if n % 97 == 0 else n,
            url,
            f"page {n}",
            None if n == 5 else fetched_at,
        )

    first, second = (
        write_archives(
            make_dataframe(
                spark,
                f"{PAGES_SCHEMA}, fetched timestamp",
                *map(make_page, range(crawl, 300, 2)),
            ),
            f"{tmp_path}/{crawl}",
            time_column="fetched",
            archive_bytes=10_000,
        )
        for crawl in range(2)
    )
    captures = with_conflicting_columns(
        read_captures(first.union(second)), "index_no", "run"
    )
    index = (
        build_capture_index(captures, range_captures=25).orderBy("index_no").collect()
    )
    assert [row.index_no for row in index] == list(range(1, 301))
    sort_keys = [
        (row.url_key, row.captured_at, id_sort_key(row.page_id)) for row in index
    ]
    assert sort_keys == sorted(sort_keys)
    capture_counts = Counter()
    for row in index:
        capture_counts[row.url_key] += 1
        assert row.capture_no == capture_counts[row.url_key]
    assert (capture_counts["example,hot)/"], len(capture_counts)) == (200, 41)


def test_empty_input(spark, tmp_path):
    captures = read_captures(
        write_archives(make_dataframe(spark, PAGES_SCHEMA), str(tmp_path))
    )
    assert build_capture_index(captures).collect() == []
