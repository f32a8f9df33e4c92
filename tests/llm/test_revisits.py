"""Tests for WARC parsing and revisit resolution.

All crawl records are synthetic, and some are deliberately corrupted.
"""

import random
from datetime import datetime, timedelta

from cardsieve.llm.revisits import resolve_revisits
from cardsieve.llm.warc import canonical_url, parse_records
from cardsieve.sources.tables import create_small_dataframe
from tests.llm.corpora import index_by_id

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"


def record(
    record_id,
    url,
    offset_seconds,
    status,
    headers=(),
    body=b"",
    profile="server-not-modified",
):
    response = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    block = response if status else b""
    date = (
        offset_seconds is not None
        and (datetime(2024, 3, 10) + timedelta(seconds=offset_seconds)).isoformat()
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status in (304, None) else 'response'}",
        f"WARC-Profile: {REVISIT_PROFILE_PREFIX}/{profile}",
        f"warc-record-id: <{record_id}>",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}Z",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block + b"\r\n\r\n"


def parse_warc_records(spark, records):
    rows = [{"record": raw_record, "status": "clashes"} for raw_record in records]
    return parse_records(
        create_small_dataframe(spark, rows, {"record": "binary", "status": "string"})
    )


def resolved(spark, records):
    parsed_df = parse_warc_records(spark, records).selectExpr(
        "*", "0 AS count", "0 AS outcome"
    )
    return index_by_id(resolve_revisits(parsed_df), "record_id")


def test_parsing_preserves_binary_payloads_and_handles_malformed_records(spark):
    body = b"\xff\x00\r\n\r\nWARC/1.1" * 100_000
    valid_record = record(
        "a", "http://é.example/", 0, 200, ["X-Long: é", "\tb", "x-long:c: d"], body
    )
    valid_row, *malformed_rows = parse_warc_records(
        spark, [valid_record, None, b"", b"\xfe rubbish"]
    ).collect()
    assert (valid_row.url, valid_row.status, valid_row.payload) == (
        "http://é.example/",
        200,
        body,
    )
    assert valid_row.headers == [("X-Long", "é b"), ("x-long", "c: d")]
    assert [(row.warc_type, row.status) for row in malformed_rows] == [(None, None)] * 3


def test_canonical_urls(spark):
    expected = {
        "HTTP://user@Site.Example:80?b=2&utm_source=x&&a=1#top": "http://site.example/?a=1&b=2",
        " https://site.example:443/Path?gclid=1": "https://site.example/Path",
        "https://site.example:80/a/?q=why?": "https://site.example:80/a/?q=why?",
        "dns:site.example": "dns:site.example",
        " ": None,
        None: None,
    }
    urls_df = create_small_dataframe(
        spark, [{"url": url} for url in expected], {"url": "string"}
    )
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == expected


def test_resolve_revisits_assigns_outcomes_and_merges_headers(spark):
    etag = 'ETag: "1"'
    last_modified = "Last-Modified: Monday"
    url = "http://a.example/"
    stored_headers = [
        "Content-Length: 3",
        etag,
        "Set-Cookie: old",
        "X-Hop: stored",
        last_modified,
    ]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "Set-Cookie: a",
        "Set-Cookie: b",
    ]
    revisit_headers += ["Connection: close, X-Hop", "X-Hop: new"]
    records = [
        record("full", url, 10, 200, stored_headers, b"one"),
        record("error", url, 11, 500, [etag], b"oops"),
        record("later", url, 30, 200, ['ETag: "2"'], b"two"),
        record("merged", "HTTP://A.example#x", 20, 304, revisit_headers),
        record("by time", url, 20, 304, [last_modified]),
        record("other tag", url, 20, 304, ['ETag: "9"', last_modified]),
        record("bare", url, 20, None),
        record("same second", url, 10, 304, [etag]),
        record("stale", url, 40, 304, [etag]),
        record("no date", url, None, 304, [etag]),
        record("by digest", url, 20, None, profile="identical-payload-digest"),
        record("nameless full", "", 1, 200),
        record("no url", "", 20, 304),
        record("tie a", "http://b.example/", 1, 200, body=b"a"),
        record("tie b", "http://b.example/", 1, 200, body=b"b"),
        record("no validators", "http://b.example/", 2, None),
    ]
    actual = resolved(spark, [*records, *records, None, b"rubbish"])
    assert {
        record_id: (row.outcome, row.original_id, row.payload)
        for record_id, row in actual.items()
    } == {
        "merged": ("resolved", "full", b"one"),
        "by time": ("resolved", "full", b"one"),
        "other tag": ("changed", "full", None),
        "bare": ("unverified", "full", None),
        "same second": ("no_original", None, None),
        "stale": ("changed", "later", None),
        "no date": ("no_original", None, None),
        "no url": ("no_original", None, None),
        "no validators": ("resolved", "tie b", b"b"),
    }
    assert (actual["merged"].status, actual["stale"].status) == (200, 304)
    assert [f"{name}: {value}" for name, value in actual["merged"].headers] == [
        *["Content-Length: 3", "X-Hop: stored", last_modified],
        *['etag: W/"1"', "Set-Cookie: a", "Set-Cookie: b"],
    ]


def test_skewed_url_join_across_slices_matches_brute_force(spark):
    rng = random.Random(0)
    fetches = [
        (
            f"http://{max(rng.randint(-9, 9), 0)}.test/",
            rng.randrange(500),
            f"r{n}",
            n % 900 == 0,
        )
        for n in range(25_000)
    ]
    records = [
        record(record_id, url, ts, 200 if is_response else 304)
        for url, ts, record_id, is_response in fetches
    ]
    actual = resolved(spark, records)
    responses = [fetch for fetch in fetches if fetch[3]]
    assert {record_id: row.original_id for record_id, row in actual.items()} == {
        record_id: max(
            (r for r in responses if r[0] == url and r[1] < ts), default=[None] * 3
        )[2]
        for url, ts, record_id, is_response in fetches
        if not is_response
    }


def test_empty_crawl_returns_no_rows(spark):
    assert resolved(spark, []) == {}
