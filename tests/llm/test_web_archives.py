"""Test WARC parsing and revisit resolution on synthetic records, some of them deliberately corrupted."""

import gzip
import io
import random

from pyspark.sql import functions as F

from lapsewatch.llm.revisits import resolve_revisits
from lapsewatch.llm.urls import with_canonical_url
from lapsewatch.llm.warc import parse_archives, read_archives, read_records
from tests.llm.corpora import sort_rows, collect_sorted, with_conflicting_columns

REVISIT_PROFILE_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def make_warc_record(record_id, warc_type, url, minute, block, more=""):
    date = (
        "never"
        if minute is None
        else f"2026-01-01T{minute // 60:02d}:{minute % 60:02d}:00Z"
    )
    header = f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: {url}\r\n"
    return f"{header}WARC-Date: {date}\r\n{more}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


def response(record_id, url, minute, *headers, status=200, more="", body=None):
    block = "\r\n".join(
        [f"HTTP/1.1 {status} Fine", *headers, "", record_id if body is None else body]
    )
    return make_warc_record(record_id, "response", url, minute, block, more)


def revisit(
    record_id,
    url,
    minute,
    *headers,
    more=f"{REVISIT_PROFILE_PREFIX}server-not-modified\r\n",
):
    return make_warc_record(
        record_id,
        "revisit",
        url,
        minute,
        "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]),
        more,
    )


def resolve(spark, records):
    archives = spark.createDataFrame(
        [("made-up", content) for content in records], "path string, content binary"
    )
    return resolve_revisits(with_conflicting_columns(parse_archives(archives)))


def test_plain_and_gzipped_files_return_same_records(spark, tmp_path):
    body = "WARC/1.1\r\n\r\n" + "long " * 1_000_000
    records = [
        response("a", "<http://x.example/>", 1, "Folded: one", "\ttwo", body=body),
        response("b", "u", 2),
    ]
    (tmp_path / "plain one.warc").write_bytes(b"".join(records))
    (tmp_path / "zipped.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = collect_sorted(
        read_archives(spark, str(tmp_path)),
        "record_id",
        "url",
        "status",
        "headers",
        "payload",
    )
    expected_first = (
        "a",
        "http://x.example/",
        200,
        [{"name": "Folded", "value": "one two"}],
        body.encode(),
    )
    assert rows == [expected_first] * 2 + [("b", "u", 200, [], b"b")] * 2


def test_reports_corruption_without_losing_other_records():
    def read(content):
        return [
            (row.get("record_id", "damage"), row.get("truncated"))
            for row in read_records(io.BytesIO(content))
        ]

    first = response("one", "u", 1)
    second = response("two", "u", 2)
    assert read(first + b"noise\nWARC/1.1\r\n\r\nmore\n" + second) == [
        ("one", False),
        ("damage", None),
        ("two", False),
    ]
    assert read(first + second[:-6]) == [("one", False), ("two", True)]
    assert read(gzip.compress(first) + gzip.compress(second)[:40]) == [
        ("one", False),
        ("damage", None),
    ]


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://User@Site.Example:80": "http://site.example/",
        " https://site.example:443/Path?b=2&utm_source=x&a=1#top": "https://site.example/Path?a=1&b=2",
        "https://www.site.example:80/?": "https://www.site.example:80/",
        "http://site.example#a?b": "http://site.example/",
        "no url": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(collect_sorted(with_canonical_url(urls))) == expected


def test_validators_determine_revisit_outcome(spark):
    url_a = "http://a.example/"
    url_b = "http://b.example/"
    etag = 'ETag: "1"'
    last_modified = "Last-Modified: Monday"
    records = [
        *[response("a1", url_a, 10, etag, last_modified)] * 2,
        response("error", url_a, 11, etag, status=500),
        response("cut", url_a, 12, etag, more="WARC-Truncated: length\r\n"),
        response("a2", url_a, 30, 'ETag: "2"'),
        response("undated", url_b, None, etag),
        response("nowhere", "bad", 1, etag),
        response("b1", url_b, 10, etag, more="WARC-Payload-Digest: sha1:AAA\r\n"),
        *[
            revisit(
                "weak",
                "HTTP://A.example:80#x",
                20,
                'etag: W/"1"',
                "Last-Modified: Friday",
            )
        ]
        * 2,
        revisit("by date", url_a, 20, last_modified),
        revisit("other tag", url_a, 20, 'ETag: "9"', last_modified),
        revisit("silent", url_a, 20),
        revisit("same instant", url_a, 10, etag),
        revisit("stale", url_a, 40, etag),
        revisit("no time", url_a, None, etag),
        revisit("no url", "bad", 20, etag),
        revisit("early", url_b, 5, etag),
        revisit(
            "other digest", url_b, 20, etag, more="WARC-Payload-Digest: sha1:BBB\r\n"
        ),
        revisit(
            "other profile",
            url_b,
            20,
            etag,
            more=f"{REVISIT_PROFILE_PREFIX}identical-payload-digest\r\n",
        ),
        *[None, b""],
    ]
    assert collect_sorted(
        resolve(spark, records), "record_id", "outcome", "original_record_id", "payload"
    ) == [
        ("by date", "resolved", "a1", b"a1"),
        ("early", "no_original", None, None),
        ("no time", "no_original", None, None),
        ("no url", "no_original", None, None),
        ("other digest", "validator_mismatch", "b1", None),
        ("other tag", "validator_mismatch", "a1", None),
        ("same instant", "no_original", None, None),
        ("silent", "unvalidated", "a1", None),
        ("stale", "validator_mismatch", "a2", None),
        *[("weak", "resolved", "a1", b"a1")] * 2,
    ]


def test_only_permitted_headers_are_updated(spark):
    url, etag = "http://a.example/", "ETag: 1"
    old = response(
        "old",
        url,
        1,
        etag,
        "Content-Length: 3",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Private: kept",
        "Age: 1",
    )
    new = revisit(
        "new",
        url,
        2,
        etag,
        "content-length: 0",
        "set-cookie: c",
        "Connection: close, Private",
        "Private: no",
    )
    ((headers,),) = collect_sorted(resolve(spark, [old, new]), "headers")
    merged = [f"{header['name']}: {header['value']}" for header in headers]
    assert merged == [
        "Content-Length: 3",
        "Private: kept",
        "Age: 1",
        "ETag: 1",
        "set-cookie: c",
    ]


def test_hot_url_revisits_resolve_across_partitions(at_scale):
    rng = random.Random(1)
    urls = ["http://hot.example/"] * 12 + ["http://a.example/", "http://z.example/"]
    captures = {(rng.choice(urls), rng.randrange(300)) for _ in range(12)}
    revisits = [(rng.choice(urls), rng.randrange(1200)) for _ in range(600)]
    records = [
        response(f"{url}{minute}", url, minute, "ETag: 1") for url, minute in captures
    ]
    records += [
        revisit(str(i), url, minute, "ETag: 1")
        for i, (url, minute) in enumerate(revisits)
    ]
    latest = [
        max((m for u, m in captures if u == url and m < minute), default=None)
        for url, minute in revisits
    ]
    expected = [
        (str(i), None if m is None else f"{revisits[i][0]}{m}".encode())
        for i, m in enumerate(latest)
    ]
    assert collect_sorted(
        resolve(at_scale, records), "record_id", "payload"
    ) == sort_rows(expected)


def test_null_in_any_column_has_defined_outcome(spark):
    """Each response/revisit pair has one null column, whose name is used in the pair's URL and record ids."""
    expected = dict.fromkeys(
        ["archive", "profile", "payload_digest", "truncated", "payload"], "resolved"
    )
    expected |= {
        "headers": "unvalidated",
        **dict.fromkeys(["url", "fetched_at", "status"], "no_original"),
    }
    archives = [
        (
            name,
            response(name, f"http://{name}/", 1, "ETag: 1")
            + revisit(name, f"http://{name}/", 2, "ETag: 1"),
        )
        for name in (*expected, "record_id", "warc_type")
    ]
    records = parse_archives(
        spark.createDataFrame(archives, "path string, content binary")
    )
    with_nulls = records.select(
        [
            F.when(records.archive != name, records[name]).alias(name)
            for name in records.columns
        ]
    )
    assert dict(
        collect_sorted(resolve_revisits(with_nulls), "record_id", "outcome")
    ) == expected | {None: "resolved"}


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(resolve(spark, [])) == []
