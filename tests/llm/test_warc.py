"""WARC archives read back whole; the pages are made up, some to look like parts of an archive."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from repairlens.llm.warc import page_id, read_archives, read_records, write_archives

SCHEMA = "id long, url string, html string, digest string"
TRICKY = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n0\r\n\r\nWARC/1.WARC/1." * 4
LONG = "Straße €\n" * 3000


def read(spark, folder):
    rows = read_archives(spark, folder).withColumns({"page": page_id(F.col("record_id")), "other": page_id(F.col("refers_to"))}).collect()
    return sorted(((r.page, r.record_type, r.other, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload)) for r in rows), key=str)


def test_pages_come_back_whole(spark, scratch):
    pages = [
        (5, "http://a.example/WARC/1.x y", TRICKY, None), (2, None, TRICKY, None), (9, "u", TRICKY, None), (None, "n", TRICKY, None),
        (3, "v", LONG, "clash"), (3, "v", LONG, "clash"), (4, "v", LONG, None), (6, "s", "short", None), (7, "s", "short", None), (8, "e", None, None), (1, "e", "", None),
    ]
    write_archives(spark.createDataFrame(pages, SCHEMA), f"{scratch}/archives", segment_bytes=1000)
    holder = {TRICKY: 2, LONG: 3}
    expected = []
    for page, _, html, _ in pages:
        data = (html or "").encode()
        other = None if holder.get(html, page) == page else holder[html]
        about = (len(data), hashlib.sha256(data).hexdigest())
        expected.append((page, "revisit" if other else "response", other, *about, None if other else data))
    assert read(spark, f"{scratch}/archives") == sorted(((*e[:5], e[5] or e[5]) for e in expected), key=str)
    kinds = {r.record_type for r in read_records(spark, f"{scratch}/archives").collect()}
    assert kinds == {"response", "revisit", "continuation"}


def test_no_pages_give_no_records(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/archives")
    assert read(spark, f"{scratch}/archives") == []


def record(kind: str, name: str, block: bytes, **fields: object) -> bytes:
    more = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\n{more}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def segments(total: int) -> list[bytes]:
    """A message in three segments, as another program might write it."""
    digest = "sha256:" + hashlib.sha256(b"hello world").hexdigest()
    return [
        record("response", "<a>", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n5;x=1\r\nhel", WARC_Segment_Number=1, WARC_Payload_Digest=digest),
        record("continuation", "<b>", b"lo\r\n6\r\n wor", WARC_Segment_Number=2, WARC_Segment_Origin_ID="<a>"),
        record("continuation", "<c>", b"ld\r\n0\r\n\r\n", WARC_Segment_Number=3, WARC_Segment_Origin_ID="<a>", WARC_Segment_Total_Length=total),
    ]


def test_segments_of_several_files_are_joined_and_verified(spark, scratch):
    first, second, third = segments(77)
    whole = Path(scratch, "whole")
    whole.mkdir()
    # Each record is a compressed member of its own, and the last segment lies in the first file.
    Path(whole, "1.warc.gz").write_bytes(gzip.compress(record("warcinfo", "<i>", b"software: x")) + gzip.compress(third))
    Path(whole, "2.warc.gz").write_bytes(gzip.compress(second) + gzip.compress(first))
    (page,) = read_archives(spark, str(whole)).collect()
    assert (bytes(page.payload), page.payload_bytes) == (b"hello world", 11)

    broken = {"length": segments(76), "missing": segments(77)[::2], "cut": [b"".join(segments(77))[:-9]]}
    for name, records in broken.items():
        Path(scratch, name).mkdir()
        Path(scratch, name, "1.warc.gz").write_bytes(gzip.compress(b"".join(records)))
        with pytest.raises(Exception, match="bytes instead of|segments are missing|inside a record"):
            read_archives(spark, f"{scratch}/{name}").collect()
