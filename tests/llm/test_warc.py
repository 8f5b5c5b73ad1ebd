"""WARC parsing and revisit resolution tests. All records, hosts and headers are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from tests.llm.corpus import make_df, with_conflicting_columns
from waybill.llm import warc
from waybill.llm.urls import canonical_url

PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
RECORDS_SCHEMA = """record_id string, record_type string, target_uri string, captured_at timestamp, profile string,
    payload_digest string, truncated boolean, status int, headers array<struct<name: string, value: string>>,
    payload binary"""
FRIDAY = "Fri, 01 Dec 2023 00:00:00 GMT"
SATURDAY = "Sat, 02 Dec 2023 00:00:00 GMT"


def make_record(
    name,
    kind,
    path,
    hour,
    headers,
    status,
    payload=None,
    profile=None,
    digest=None,
    truncated=False,
):
    captured_at = (
        None
        if hour is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    )
    headers = list(headers.items()) if isinstance(headers, dict) else headers
    return (
        name,
        kind,
        path and f"http://example.org/{path}",
        captured_at,
        profile,
        digest,
        truncated,
        status,
        headers,
        payload,
    )


def make_response(name, path, hour, headers=None, status=200, **overrides):
    return make_record(
        name,
        "response",
        path,
        hour,
        headers,
        status,
        **{"payload": str(name).encode(), **overrides},
    )


def make_revisit(name, path, hour, headers=None, **overrides):
    return make_record(
        name, "revisit", path, hour, headers, 304, **{"profile": PROFILE, **overrides}
    )


def resolve_by_id(*records):
    rows = warc.resolve_revisits(
        with_conflicting_columns(
            make_df(records, RECORDS_SCHEMA), "url", "key", "outcome"
        )
    ).collect()
    assert len({row.record_id for row in rows}) == len(rows)
    return {row.record_id: row for row in rows}


def test_urls_are_canonicalized():
    expected = {
        "HTTP://user@Example.ORG.:80": "http://example.org/",
        " https://example.org:443/a/./b/../C/?utm_source=x&z=1&a=2#top": "https://example.org/a/C/?a=2&z=1",
        "https://example.org:80/%7euser%2f%zz/x/..?": "https://example.org:80/~user%2F%zz/",
        "http://[::1]:8080/../a//b": "http://[::1]:8080/a//b",
        "example.org/a": None,
        "http:///a": None,
        "": None,
        None: None,
    }
    urls = make_df([(url,) for url in expected], "url string")
    assert dict(urls.select("url", canonical_url(F.col("url"))).collect()) == expected


def test_as_of_join_matches_brute_force_with_skewed_url(many_partitions):
    rng = random.Random(5)
    captures = [
        (f"{i:03d}", rng.choice("aaabcdefg"), rng.randrange(60), rng.random() < 0.1)
        for i in range(300)
    ]
    results = resolve_by_id(
        *(
            make_response(*c) if is_response else make_revisit(c[0], f"{c[1]}#x", c[2])
            for *c, is_response in captures
        )
    )
    for name, path, hour, is_response in captures:
        earlier_responses = [
            (other_hour, other_name)
            for other_name, other_path, other_hour, other_is_response in captures
            if other_is_response and other_path == path and other_hour < hour
        ]
        original_id = max(earlier_responses, default=(None, None))[1]
        assert is_response or (results[name].original_id, results[name].payload) == (
            original_id,
            original_id and original_id.encode(),
        )


def test_revisit_resolution_checks_cache_validators_and_digest():
    cases = {
        "weak tag": ({"etag": 'W/"1"'}, None, True),
        "other tag": ({"ETag": '"2"', "Last-Modified": FRIDAY}, None, False),
        "tag before date": ({"ETag": '"1"', "Last-Modified": SATURDAY}, None, True),
        "same date": ({"Last-Modified": FRIDAY.replace("01", "1")}, None, True),
        "other date": ({"Last-Modified": SATURDAY}, None, False),
        "unreadable date": (
            {"Last-Modified": "Fri, 99 Dec 2023 00:00:00 GMT"},
            None,
            False,
        ),
        "other digest": ({"ETag": '"1"'}, "sha1:B", False),
        "none": (None, None, True),
    }
    results = resolve_by_id(
        make_response("old", "a", 0, {"ETag": '"2"'}),
        make_response(
            "new", "a", 1, {"ETag": '"1"', "Last-Modified": FRIDAY}, digest="sha1:A"
        ),
        *(
            make_revisit(name, "a", 2, headers, digest=digest)
            for name, (headers, digest, _) in cases.items()
        ),
        make_response("bare", "b", 0),
        make_revisit("nothing to compare", "b", 1, {"ETag": '"1"'}),
    )
    for name, (_, _, should_resolve) in cases.items():
        assert (results[name].outcome, results[name].payload) == (
            ("resolved", b"new") if should_resolve else ("validator_mismatch", None)
        ), name
    assert results["nothing to compare"].outcome == "validator_mismatch"


def test_revisit_updates_only_permitted_headers():
    stored_headers = [
        ("Content-Length", "3"),
        ("Date", FRIDAY),
        ("Link", "a"),
        ("link", "b"),
        ("Server", "old"),
    ]
    revisit_headers = [
        ("content-length", "0"),
        ("DATE", SATURDAY),
        ("Link", "c"),
        ("Link", "d"),
        ("Expires", "0"),
    ]
    revisit_headers += [
        ("Connection", "close, Server"),
        ("Server", "new"),
        ("Transfer-Encoding", "chunked"),
    ]
    merged = resolve_by_id(
        make_response("full", "a", 0, stored_headers),
        make_revisit("again", "a", 1, revisit_headers),
    )["again"].headers
    assert list(map(tuple, merged)) == [
        ("Content-Length", "3"),
        ("Server", "old"),
        *revisit_headers[1:5],
    ]


def test_revisit_resolution_handles_edge_case_records():
    large_payload = b"\xff\x00" * 2_000_000
    results = resolve_by_id(
        *[
            make_response(None, "a", 0, payload=large_payload),
            make_revisit("twice", "a", 5),
        ]
        * 2,
        make_response("cut", "a", 1, truncated=True),
        make_response("error", "a", 2, status=503),
        make_response("no status", "a", 3, status=None),
        make_response("undated", "a", None),
        make_response("hollow", "b", 0, payload=None, truncated=None),
        make_revisit("of nothing", "b", 1, [(None, None)]),
        make_revisit("same instant", "b", 0),
        make_revisit("no time", "a", None),
        make_revisit("no url", None, 5),
        make_revisit("other profile", "a", 5, profile="identical-payload-digest"),
        (None,) * 10,
    )
    assert {name: (row.outcome, row.payload) for name, row in results.items()} == {
        "twice": ("resolved", large_payload),
        "of nothing": ("resolved", None),
        "same instant": ("no_original", None),
        "no time": ("invalid", None),
        "no url": ("invalid", None),
    }
    assert resolve_by_id() == {}


def test_records_are_parsed():
    block = b'HTTP/1.1 200 OK\r\nETag: "a:b"\r\nX-Note: one\r\n\ttwo \xe9\r\n\r\n\xff\r\n\r\nbody'
    warc_header = (
        "WARC/1.0\r\nwarc-type: Response\r\nWARC-Target-URI: <http://example.org/é>\r\n"
    )
    record = (
        f"{warc_header}WARC-Date: 2024-01-01T05:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
    )
    raw_df = make_df(
        [(record + b"\r\n\r\n",), (record[:-2],), (b"\xff junk",), (b"",), (None,)],
        "record binary",
    )
    valid, truncated, *malformed = (
        warc.parse_records(raw_df).withColumn("hour", F.hour("captured_at")).collect()
    )
    assert (valid.record_type, valid.target_uri, valid.hour) == (
        "response",
        "http://example.org/é",
        5,
    )
    assert (valid.status, valid.payload, valid.truncated, truncated.truncated) == (
        200,
        b"\xff\r\n\r\nbody",
        False,
        True,
    )
    assert dict(valid.headers) == {"ETag": '"a:b"', "X-Note": "one two é"}
    assert [(row.record_type, row.status) for row in malformed] == [(None, None)] * 3
