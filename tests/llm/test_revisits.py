"""Tests for WARC parsing and revisit resolution. All archives, including the corrupt ones, are synthetic."""

import gzip
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from millpond.functions.times import utc
from millpond.llm.revisits import canonicalize_url, resolve_revisits
from millpond.llm.warc import read_warc, parse_warc_records
from millpond.operators.frames import create_frame
from tests.support.tables import assert_same_rows, rows_of

START = utc(2024, 1, 1)
URL = "http://site.example/a"
NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(record_type, name, url, minute, block, *more):
    date = (
        "never"
        if minute is None
        else f"{START + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    lines = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {name}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        *more,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(name, minute, *headers, url=URL, status=200, body=None, more=()):
    http_head = "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode()
    return record(
        "response",
        name,
        url,
        minute,
        http_head + (name.encode() if body is None else body),
        *more,
    )


def revisit(name, minute, *headers, url=URL, more=(NOT_MODIFIED,)):
    return record(
        "revisit",
        name,
        url,
        minute,
        "\r\n".join(["HTTP/1.1 304", *headers, "", ""]).encode(),
        *more,
    )


def create_warc_records_df(spark, *archives):
    return parse_warc_records(create_frame(spark, zip(archives), "content binary"))


def test_reads_uncompressed_gzipped_and_corrupt_files(spark, tmp_path):
    body = b"\xff\r\n\r\nWARC/1.1\r\n" * 400_000
    records = [
        record("warcinfo", "i", "", 0, b"x: y"),
        response("r", 5, "A: 1", "\tfolded", body=body),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-50])
    (tmp_path / "other.txt").write_bytes(b"no archive")
    records_df = read_warc(spark, str(tmp_path)).select(
        "record_type", "url", "date", "status", "http_head", "payload"
    )
    response_row = (
        "response",
        URL,
        START + timedelta(minutes=5),
        200,
        "HTTP/1.1 200 Any\r\nA: 1 folded",
        body,
    )
    info_row = ("warcinfo", None, START, None, None, b"x: y")
    corrupt_row = ("damaged", *[None] * 5)
    assert_same_rows(
        records_df, [info_row] * 3 + [response_row] * 2 + [corrupt_row] * 2
    )


def test_canonicalizes_urls(spark):
    cases = {
        " HTTP://Site.Example:80#top": "http://site.example/",
        "https://site.example:443/A/b/?z=1&utm_source=x&&a=2#c?d": "https://site.example/A/b/?a=2&z=1",
        "http://site.example:443?gclid=1": "http://site.example:443/",
        "http://site.example/?next=http://other.example/?q": "http://site.example/?next=http://other.example/?q",
        "site.example/a": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            create_frame(spark, zip(cases), "url string")
            .select("url", canonicalize_url("url"))
            .collect()
        )
        == cases
    )


@pytest.mark.usefixtures("many_tasks")
def test_as_of_join_matches_brute_force_with_skewed_urls(spark, rng):
    pages = rng.choices(["hot"] * 30 + [f"cold{n}" for n in range(15)], k=900)
    events = [
        (f"e{n:03d}", page, rng.randrange(300), rng.random() < 0.03)
        for n, page in enumerate(pages)
    ]
    archives = [
        (response if is_response else revisit)(
            name, minute, url=f"http://{rng.choice('xX')}.example/{page}#{name}"
        )
        for name, page, minute, is_response in events
    ]

    def find_original_id(page, minute):
        prior_responses = [
            (ts, name)
            for name, event_page, ts, is_response in events
            if is_response and event_page == page and ts < minute
        ]
        return max(prior_responses, default=(0, None))[1]

    resolved_df = resolve_revisits(create_warc_records_df(spark, *archives)).selectExpr(
        "record_id", "original_id", "string(payload)"
    )
    assert_same_rows(
        resolved_df,
        [
            (name, *[find_original_id(page, ts)] * 2)
            for name, page, ts, is_response in events
            if not is_response
        ],
    )


def test_cache_validators_determine_outcome(spark):
    etag = 'ETag: "1"'
    other_etag = 'ETag: "2"'
    monday = "Last-Modified: Monday"
    friday = "Last-Modified: Friday"
    cases = [
        ([etag, monday], ['etag: W/"1"', friday], "resolved"),
        ([etag, monday], [other_etag, monday], "validator_mismatch"),
        ([etag, monday], [monday], "resolved"),
        ([monday], [friday], "validator_mismatch"),
        ([etag], [monday], "unverifiable"),
        ([], [], "resolved"),
    ]
    archives = [
        response("r", 0, *original_headers, url=f"{URL}{n}")
        + revisit(str(n), 1, *revisit_headers, url=f"{URL}{n}")
        for n, (original_headers, revisit_headers, _) in enumerate(cases)
    ]
    archives.append(response("r", 0, etag, more=["WARC-Payload-Digest: sha1:AA"]))
    archives.append(
        revisit("digest", 1, etag, more=[NOT_MODIFIED, "WARC-Payload-Digest: sha1:BB"])
    )
    expected = [
        (str(n), outcome, b"r" if outcome == "resolved" else None)
        for n, (*_, outcome) in enumerate(cases)
    ]
    resolved_df = resolve_revisits(create_warc_records_df(spark, *archives)).select(
        "record_id", "outcome", "payload"
    )
    assert_same_rows(resolved_df, [*expected, ("digest", "validator_mismatch", None)])


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        "Content-Length: 1",
        "Content-Type: text/html",
        "Link: a",
        "Link: b",
        "Server: old",
        "Age: 5",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "LINK: c",
        "link: d",
        "Connection: close, Server",
        "Server: new",
        "Expires: 12:00",
    ]
    merged_headers = (
        resolve_revisits(
            create_warc_records_df(
                spark,
                response("r", 0, *original_headers),
                revisit("v", 1, *revisit_headers),
            )
        )
        .first()
        .headers
    )
    assert [": ".join(header) for header in merged_headers] == [
        *("content-length: 1", "content-type: text/html", "server: old", "age: 5"),
        *("link: c", "link: d", "expires: 12:00"),
    ]


def test_handles_edge_case_records_and_column_name_collisions(spark):
    archives = [
        None,
        b"",
        *[response("empty", 0, body=b"")] * 2,
        response("error", 1, status=500),
    ]
    archives += [
        response("cut", 2, more=["WARC-Truncated: length"]),
        response("same_moment", 3),
    ]
    archives += [revisit("v", 3)] * 2
    archives += [
        revisit("undated", None),
        revisit("nowhere", 9, url=""),
        revisit("other_profile", 9, more=()),
    ]
    records_df = create_warc_records_df(spark, *archives).withColumns(
        dict.fromkeys(["row", "match", "outcome"], F.lit("x"))
    )
    all_null_df = spark.range(1).select(
        [F.lit(None).cast(dtype).alias(name) for name, dtype in records_df.dtypes]
    )
    assert_same_rows(
        resolve_revisits(records_df.union(all_null_df)).select(
            "record_id", "outcome", "original_id", "payload"
        ),
        [("v", "resolved", "empty", b"")] * 2
        + [(name, "no_original", None, None) for name in ("undated", "nowhere")],
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(resolve_revisits(create_warc_records_df(spark))) == []
