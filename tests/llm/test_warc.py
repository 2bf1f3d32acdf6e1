"""Archives against the pages they were written from.  All pages here are made up."""

from __future__ import annotations

import gzip
import json
import zlib
from base64 import b32encode
from hashlib import sha1
from io import BytesIO

import pytest

from courtflow.llm import warc
from courtflow.session import work_path

SCHEMA = "page_id long, url string, html string, payload string, digest int, archive string"
HTML = ["<p>one</p>", "", None, "", "<p>one</p>", "é\r\n\r\nWARC/1.1\r\n" * 3, "x" * 3_000_000, "<p>one</p>", "\0", "é"]
ROWS = [(i, f"http://h{i}.test/a b\r\nWARC-Type: x" if i % 3 else None, html, "own", 5, "a") for i, html in enumerate(HTML)]


def expected(rows, least_bytes=0):
    payloads = [(row[0], (row[2] or "").encode()) for row in rows]
    out = []
    for page_id, payload in payloads:
        same = [i for i, other in payloads if other == payload and i is not None]
        copy = page_id is not None and len(payload) >= least_bytes and page_id < max(same)
        out.append((page_id, len(payload), b32encode(sha1(payload).digest()).decode(),
                    "revisit" if copy else "response", max(same) if copy else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_round_trip(spark, least_bytes):
    rows = [*ROWS, ROWS[7], ROWS[4], (None, None, "<p>one</p>", None, None, None), (None, None, None, None, None, None)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    archives = warc.write_archives(pages, work_path(spark, "archives"), least_bytes)
    for row in archives.collect():                  # one gzip stream an archive: nothing is left after the first
        data = open(row.archive.removeprefix("file:"), "rb").read()
        whole = zlib.decompressobj(31)
        whole.decompress(data)
        assert whole.eof and not whole.unused_data
    seekable = warc.normalise_archives(archives, work_path(spark, "seekable"))
    assert all(row.complete for row in seekable.collect())
    index = warc.archive_index(seekable)
    records = warc.read_records(index).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records),
                  key=str) == expected(rows, least_bytes)
    texts = {row[0]: (row[2] or "").encode() for row in rows if row[0] is not None}
    assert all(r.payload == texts[r.page_id] for r in records if r.record_type == "response" and r.page_id is not None)
    chosen = warc.read_records(index.where("record_id = '<urn:page:6>'")).collect()
    assert [len(r.payload) for r in chosen] == [3_000_000]


def test_no_pages(spark):
    archives = warc.write_archives(spark.createDataFrame([], SCHEMA), work_path(spark, "archives"))
    assert warc.read_records(warc.archive_index(warc.normalise_archives(archives, work_path(spark, "s")))).count() == 0


def records(n):
    return [warc.page_record(i, f"http://a.test/{i}", b"page %d " % i * (i * 50 + 1), None, "2024-01-01T00:00:00Z")
            for i in range(n)]


def split(data):
    target, index = BytesIO(), BytesIO()
    found = warc.split_members(BytesIO(data), target, index)
    lines = [json.loads(line) for line in index.getvalue().splitlines()]
    return found, [gzip.decompress(target.getvalue()[r["offset"]:r["offset"] + r["length"]]) for r in lines]


def test_members_of_one_stream_of_many_and_padded():
    own = records(6)
    for data in (gzip.compress(b"".join(own)), b"".join(map(gzip.compress, own)), gzip.compress(b"".join(own)) + b"\0" * 512):
        found, members = split(data)
        assert members == own and found[::2] == (6, True)


def test_damaged_archive_keeps_what_came_before():
    own = records(6)
    plain = b"".join(own)
    cases = ((gzip.compress(plain)[:-9], 0), (gzip.compress(plain[:-60]), 5),     # cut off
             (gzip.compress(own[0] + b"noise" + own[1]), 1))
    for data, at_least in cases:
        (n, _, complete), members = split(data)
        assert not complete and n >= at_least and members == own[:n]
