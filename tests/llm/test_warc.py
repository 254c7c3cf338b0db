import base64
import hashlib
import struct

import pytest
import zstandard

from tablewright.llm import jobs, warc
from tablewright.session import fresh_dir


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_pages_come_back_from_the_archives(spark, request, folder):
    base = request.getfixturevalue(folder)
    pages = jobs.read(spark, base, "pages").collect()
    latest: dict = {}
    for p in pages:
        payload = (p["html"] or "").encode()
        latest[payload] = max(latest.get(payload, -1), p["page_id"])
    want = []
    for p in pages:
        payload = (p["html"] or "").encode()
        own = latest[payload] == p["page_id"]
        want.append((p["page_id"], len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     "response" if own else "revisit", None if own else latest[payload], None))
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem"]
    got = [tuple(r) for r in jobs.archived_pages(spark, base).select(names).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def archived(spark, rows, **options) -> str:
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"{fresh_dir(spark, 'archive-test')}/warc"
    warc.write_archives(warc.mark_revisits(pages, **options), folder, jobs.CRAWL_DATE)
    return folder


def test_odd_pages_and_short_copies(spark):
    rows = [(1, None, None), (2, "http://a/\r\nX: y", ""), (None, "http://b", "same"), (4, "é", "same"), (5, "c", "s\r\n\r\n\0")]
    rows += [(100 + n, "http://d", f"page {n}") for n in range(2500)]
    got = {r["page_id"]: r for r in warc.read_archives(spark, archived(spark, rows, least=1)).collect()}
    assert len(got) == len(rows) and not any(r["problem"] for r in got.values())
    assert all(r["record_type"] == "response" for r in got.values())
    assert got[2]["url"] == "http://a/%0D%0AX: y" and bytes(got[5]["payload"]) == b"s\r\n\r\n\0" and got[1]["url"] is None
    assert warc.read_archives(spark, archived(spark, [])).count() == 0


def test_archives_are_plain_zstandard_with_a_leading_dictionary(spark):
    folder = archived(spark, [(n, "http://a", f"text {n} " * 50) for n in range(200)])
    for row in spark.read.format("binaryFile").load(folder).collect():
        data = bytes(row["content"])
        magic, length = struct.unpack("<II", data[:8])
        assert magic == warc.DICTIONARY_MAGIC
        known = zstandard.ZstdCompressionDict(data[8:8 + length]) if length else None
        first = data[8 + length:].removeprefix(warc.BETWEEN.encode())
        frame = zstandard.ZstdDecompressor(dict_data=known).decompressobj().decompress(first)
        assert frame.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and frame.endswith(b"\r\n\r\n")


def test_broken_records_are_reported():
    good = warc.record(7, "http://a", b"payload", None, jobs.CRAWL_DATE)
    assert warc.parse(good)[0] == 7
    # Deliberately corrupted for the test.
    for bad in (good.replace(b"payload", b"pay1oad"), good[:-1], good.replace(b"WARC/1.1", b"WARC/9"), b"", good + b"x"):
        with pytest.raises((ValueError, KeyError)):
            warc.parse(bad)


def test_archives_of_other_programs(spark):
    """Made-up records with headers in another order and case, other types, no HTTP length, and a packed dictionary."""
    def framed(version, lines, block):
        return "\r\n".join([version, *lines, f"content-length:{len(block)}", "", ""]).encode() + block + b"\r\n\r\n"

    def sha1(data):
        return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()

    page = b"<p>caf\xc3\xa9</p>\r\n\r\n."
    http = b"HTTP/1.1 200 OK\r\ncontent-length: %d\r\nServer: x\r\n no header\r\nSet-Cookie: a: 5\r\n\r\n" % len(page)
    chunked = b"HTTP/1.1 200 OK\nTransfer-Encoding: chunked\nContent-Length: 3\n\n5\r\nhello\r\n0\r\n\r\n"
    answer = "Content-Type: application/http; msgtype=response"
    records = [
        framed("WARC/1.0", ["WARC-Record-ID: <urn:uuid:0>", "WARC-Type: warcinfo", "WARC-Date: 2020-01-01T00:00:00Z"], b"software: x"),
        framed("WARC/1.0", [answer, f"WARC-Payload-Digest: {sha1(page)}", "WARC-Target-URI: <http://a/>", "WARC-TYPE:response",
                            f"WARC-Block-Digest: {sha1(http + page)}", "WARC-Record-ID: <urn:uuid:1>"], http + page),
        framed("WARC/1.1", ["WARC-Type: request", "WARC-Record-ID: <urn:uuid:2>", "Content-Type: application/http"], b"GET / HTTP/1.1\r\n\r\n"),
        framed("WARC/1.1", ["WARC-Type: response", answer, "WARC-Record-ID: <urn:uuid:3>", "WARC-Payload-Digest: sha1:of-the-text"], chunked),
        framed("WARC/1.1", ["WARC-Type: revisit", "WARC-Record-ID: <urn:uuid:4>", "WARC-Refers-To: <urn:uuid:1>",
                            f"WARC-Payload-Digest: {sha1(page)}"], b""),
        framed("WARC/1.1", ["WARC-Type: resource", "WARC-Record-ID: <urn:uuid:5>", f"WARC-Block-Digest: {sha1(b'other')}"], b"text"),
    ]
    known = zstandard.train_dictionary(2000, [b"made up %d for the test %d" % (n, n * n) for n in range(2000)])
    stored = zstandard.compress(known.as_bytes())
    packer = zstandard.ZstdCompressor(dict_data=known)
    folder = fresh_dir(spark, "other-archives").removeprefix("file:")
    with open(f"{folder}/a.warc.zst", "wb") as f:
        f.write(struct.pack("<II", warc.DICTIONARY_MAGIC, len(stored)) + stored + b"".join(map(packer.compress, records)))
    *sound, broken = warc.read_archives(spark, folder).collect()
    assert [r["record_type"] for r in sound] == ["warcinfo", "response", "request", "response", "revisit"]
    assert [r["record_id"] for r in sound] == [f"<urn:uuid:{n}>" for n in range(5)]
    assert sound[1]["url"] == "http://a/" and bytes(sound[1]["payload"]) == page and sound[1]["page_id"] is None
    assert bytes(sound[0]["payload"]) == b"software: x" and sound[0]["date"] == "2020-01-01T00:00:00Z"
    assert bytes(sound[3]["payload"]).startswith(b"5\r\nhello")
    assert sound[4]["payload"] is None and sound[4]["refers_to_record"] == "<urn:uuid:1>"
    assert f"sha1:{sound[4]['payload_digest']}" == sha1(page)
    assert broken["problem"] == "record: wrong block digest"


def test_archives_are_cut_by_size(spark):
    pages = spark.createDataFrame([(n, "http://a", f"{n} " * 2000) for n in range(300)], "page_id long, url string, html string")
    folder = f"{fresh_dir(spark, 'archive-test')}/warc"
    warc.write_archives(warc.mark_revisits(pages.coalesce(1)), folder, jobs.CRAWL_DATE, size=4000)
    files = spark.read.format("binaryFile").load(folder).select("length").collect()
    assert len(files) > 2
    got = warc.read_archives(spark, folder)
    assert got.filter("problem is null").select("page_id").distinct().count() == got.count() == 300
