"""Web archives: one Zstandard frame per record, with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; every
record is a frame of its own, so records can be read one by one.  Spark's text
writer stores each archive as a row and a file: it keeps bytes as they are, commits whole files only
and reaches any storage.  What it puts after the row is an empty skippable frame here.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import sampled, small_batches, written

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame.
BETWEEN = struct.pack("<II", SKIPPABLE[0], 0).decode("ascii")
#: An archive ends with the record that takes it over this size; a task holds one archive at a time.
ARCHIVE_BYTES = 32 << 20
#: Payloads, and characters of each, that the dictionary is trained on at most.
SAMPLE, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 20_000, 64 << 10
VERSION, VERSIONS = "WARC/1.1", re.compile(r"WARC/(0\.\d+|1\.[01])")
#: Record ids of pages that this module wrote.
PAGE = re.compile(r"<urn:page:(-?\d+)>")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "payload binary, problem string, record_id string, refers_to_record string, date string")


def mark_revisits(pages: DataFrame, least: int = 0, key: str = "page_id", payload: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to`` of every page.

    Of pages with equal payloads of at least ``least`` bytes, all but the one with the
    largest id refer to it.
    """
    rows = pages.select(F.col(key).cast("long").alias("page_id"), "url",
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    digest = F.sha1("payload").alias("digest")
    copied = (
        rows.filter(F.length("payload") >= least).groupBy(digest)
        .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1").drop("copies")
    )
    marked = rows.withColumn("digest", digest).join(written(copied, "copied-payloads"), "digest", "left")
    earlier = (F.length("payload") >= least) & (F.col("page_id") != F.col("latest"))
    return marked.select("page_id", "url", "payload", F.when(earlier, F.col("latest")).alias("refers_to"))


def train(payloads: DataFrame) -> bytes:
    """A compression dictionary from a bounded sample of ``payload``; empty if there is too little to learn from."""
    start = F.substring("payload", 1, SAMPLE_CHARS).alias("start")
    rows = sampled(payloads.select("page_id", start), "page_id", SAMPLE, payloads.count()).collect()
    samples = [bytes(r["start"]) for r in rows if r["start"]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit without payload if it refers to another page."""
    head = f"{HTTP}{len(payload)}\r\n\r\n".encode("ascii")
    block = head + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    lines = [VERSION, *(f"{k}: {v}" for k, v in fields.items()), "", ""]
    return "\r\n".join(lines).encode("utf-8") + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, level: int = 3, size: int = ARCHIVE_BYTES) -> None:
    """Write pages (as from ``mark_revisits``) to a new ``folder``, as archives that end once they exceed ``size`` bytes."""
    dictionary = train(pages)
    leading = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary

    def archives(batches):
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=known)

        def ended(frames: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], names=["archive"])

        frames, held = [leading], 0
        for batch in batches:
            for page, url, payload, refers_to in zip(*(batch.column(n) for n in range(4))):
                frames.append(packer.compress(record(page.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date)))
                held += len(frames[-1])
                if held > size:
                    yield ended(frames)
                    frames, held = [leading], 0
        if held:
            yield ended(frames)

    small_batches(pages.sparkSession)
    pages.select("page_id", "url", "payload", "refers_to").mapInArrow(archives, "archive binary").select(
        F.col("archive").cast("string")
    ).write.option("lineSep", BETWEEN).option("maxRecordsPerFile", 1).text(folder)


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary of a leading frame, which may itself be compressed."""
    if data.startswith(zstandard.FRAME_HEADER):
        data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
    return zstandard.ZstdCompressionDict(data)


def _frames(archive: memoryview) -> Iterator[bytes]:
    """The decoded frames of an archive, one at a time."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(archive):
        magic, length = struct.unpack("<II", archive[at:at + 8])
        if magic in SKIPPABLE:
            if magic == DICTIONARY_MAGIC and at == 0 and length:
                reader = zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(archive[8:8 + length])))
            at += 8 + length
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            part = archive[at:at + (1 << 16)]
            parts.append(frame.decompress(part))
            at += len(part)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _number(urn: str | None) -> int | None:
    found = PAGE.fullmatch(urn or "")
    return int(found[1]) if found else None


def _fields(lines: list[str]) -> dict[str, str]:
    """Header fields by lower-case name; the first of a name counts, and indented lines go on with the one before."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\n[ \t]+", " ", "\n".join(lines)).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), value.removeprefix(" "))
    return fields


def _matches(digest: str | None, data: bytes) -> bool:
    """Whether ``data`` has this labelled digest; other algorithms than SHA-1 are not checked."""
    name, _, value = (digest or "").strip().partition(":")
    if name.lower() != "sha1":
        return True
    sha1 = hashlib.sha1(data)
    return value.upper() in (base64.b32encode(sha1.digest()).decode(), sha1.hexdigest().upper())


def parse(data: bytes) -> tuple:
    """The fields of a record as in ``RECORD``; a record that breaks its own headers, lengths or digests is refused.

    The payload of an HTTP response is what follows the HTTP header, that of any other record its whole
    block; a revisit has none.  HTTP length and payload digest are not checked where they need not
    describe the stored bytes: in truncated records and under a transfer encoding.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = _fields(lines)
    length, kind = int(fields["content-length"]), fields["warc-type"].strip().lower()
    block, end = rest[:length], rest[length:]
    payload, size, whole = block, None, "warc-truncated" not in fields
    if fields.get("content-type", "").strip().lower().startswith("application/http") and kind in ("response", "revisit"):
        http, *after = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        answer = _fields(http.decode("latin-1").splitlines())
        payload = after[0] if after else b""
        whole = whole and "transfer-encoding" not in answer
        stated = answer.get("content-length", "").strip()
        size = int(stated) if stated.isdecimal() else None
    own = fields.get("warc-payload-digest")
    sound = {
        "version": VERSIONS.fullmatch(version) is not None,
        "length": bool(gap) and len(block) == length and end == b"\r\n\r\n",
        "block digest": _matches(fields.get("warc-block-digest"), block),
        "payload length": kind == "revisit" or not whole or size in (None, len(payload)),
        "payload digest": kind == "revisit" or not whole or _matches(own, payload),
    }
    if wrong := [name for name, right in sound.items() if not right]:
        raise ValueError(f"wrong {', '.join(wrong)}")
    if kind == "revisit":
        payload, digest = None, own and own.strip().rpartition(":")[2]
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")
    url = fields.get("warc-target-uri")
    if url and version != VERSION:
        url = url.strip().removeprefix("<").removesuffix(">")  # earlier versions put it in brackets
    name, earlier = (fields[f].strip() if f in fields else None for f in ("warc-record-id", "warc-refers-to"))
    return (_number(name), url, kind, _number(earlier), size, digest, payload, None, name, earlier,
            fields.get("warc-date", "").strip() or None)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``.

    Archives of other programs are read too, with records of all types.  Columns: page_id and refers_to
    (null unless ``write_archives`` named the records), url, record_type, payload_bytes and payload_digest
    (both of the full payload, also in a revisit), payload (null for a revisit), problem, record_id,
    refers_to_record and date.  A record that fails the checks gives a row with ``problem`` only; so does an
    archive whose frames cannot be decoded, which ends there.
    """
    names = [f.split()[0] for f in RECORD.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), *[pa.string()] * 4]

    def records(archive: memoryview) -> Iterator[tuple]:
        try:
            for frame in _frames(archive):
                try:
                    yield parse(frame)
                except (ValueError, KeyError) as wrong:
                    yield (*[None] * 7, f"record: {wrong}", *[None] * 3)
        except (ValueError, struct.error, zstandard.ZstdError) as wrong:
            yield (*[None] * 7, f"archive: {wrong}", *[None] * 3)

    def read(batches):
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for content in batch.column(0):
                rows: list[tuple] = []
                held = 0
                for row in records(memoryview(content.as_buffer())):
                    rows.append(row)
                    held += len(row[6] or b"")
                    if len(rows) == 100 or held > ARCHIVE_BYTES:
                        yield packed(rows)
                        rows, held = [], 0
                if rows:
                    yield packed(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORD)
