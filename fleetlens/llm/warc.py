"""Storing web pages in WARC archives and reading them back.

Every page becomes a record. Of pages with equal payloads only the first is
stored as a response, the others are revisit records that refer to it. A
response is an HTTP message in chunked transfer framing; when its block is
long it is split into segments, a first record and continuation records, which
may lie in different archives. Reading groups the segments of a record, orders
them, checks their total length and decodes the framing.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import blocks
from fleetlens.session import scratch_path

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
# An archive closes after this many records, so that it has at most about 128 MB and can be read at once.
ARCHIVE_RECORDS = 7_500

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_PAGE = "page_id long, record_type string, refers_to long"
RECORD = f"record string, {_PAGE}, digest string, segment int, total_length long, block binary"


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; ValueError if the framing is broken."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        out.append(body[end + 2 : at])
        at += 2


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return b32encode(sha1(payload).digest()).decode()


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """One record without the line end that the writer of the archive adds."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n" % (head.encode(), len(block), block)


def page_records(row: int, page: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    name = f"<urn:page-record:{row}>"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name,
        "WARC-Target-URI": url and re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Page-ID": page,
    }
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "Refers-To-Page-ID": refers_to}
        yield _record(fields, HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(parts) > 1:
        fields["WARC-Segment-Number"] = 1
    yield _record(fields, parts[0])
    for number, part in enumerate(parts[1:], 2):
        total = len(block) if number == len(parts) else None
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page-record:{row}:{number}>", "WARC-Segment-Origin-ID": name}
        yield _record(more | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, part)


def write_archives(pages: DataFrame, path: str, dedup_from_bytes: int = 0) -> None:
    """Writes a record per row of ``pages`` (page_id, url, html) to archives at ``path``.

    Payloads of ``dedup_from_bytes`` or more are stored once, with the
    smallest page_id that has them. A null html is an empty payload. Rows that
    repeat that page_id are responses too. Other columns are ignored. Spark
    writes the archives, so ``path`` may be in any store it can write to.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("text"))
    rows = rows.withColumns({"key": F.sha1("text"), "size": F.octet_length("text")})
    firsts = rows.groupBy("key").agg(F.min("page_id").alias("first"))
    revisit = (F.col("size") >= dedup_from_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    known = rows.join(firsts, "key").select("row", "page_id", "url", "text", "first", revisit.alias("revisit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            names = ("row", "page_id", "url", "first", "revisit")
            values = zip(*(part.column(n).to_pylist() for n in names))
            made = [r for text, (row, page, url, first, again) in zip(texts, values) for r in page_records(row, page, url, text, first, again)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    records = known.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    # The text writer adds the second line end that closes a record.
    records.write.options(lineSep="\r\n", compression="gzip", maxRecordsPerFile=ARCHIVE_RECORDS).text(path)


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and blocks of an archive's records; it may be gzip-compressed."""
    while archive[:2] == b"\x1f\x8b":
        plain, rest = [], archive
        while rest[:2] == b"\x1f\x8b":
            member = zlib.decompressobj(31)
            plain.append(member.decompress(rest))
            rest = member.unused_data
        archive = b"".join(plain)
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split("\r\n")[1:]
        fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, archive[end + 4 : at]
        at += 4


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives at ``path``; segments carry the id of their first one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(value: str | None) -> int | None:
            return None if value is None else int(value)

        for batch in batches:
            for i in range(batch.num_rows):
                rows = [
                    {
                        "record": f.get("warc-segment-origin-id", f["warc-record-id"]),
                        "page_id": number(f.get("page-id")),
                        "record_type": f["warc-type"],
                        "refers_to": number(f.get("refers-to-page-id")),
                        "digest": f.get("warc-payload-digest", "").removeprefix("sha1:"),
                        "segment": number(f.get("warc-segment-number")),
                        "total_length": number(f.get("warc-segment-total-length")),
                        "block": block,
                    }
                    for f, block in parse(batch.column(0)[i].as_py())
                ]
                kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
                names = ["record", "page_id", "record_type", "refers_to", "digest", "segment", "total_length", "block"]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds))))

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


def reassembled(records: DataFrame) -> DataFrame:
    """One row per page record, its segments put together in order.

    ``complete`` is false if a segment is missing or the total length is wrong.
    Only segmented records are grouped, each by itself.
    """
    kept = ["page_id", "record_type", "refers_to", "digest"]
    whole = records.where("segment IS NULL").select(*kept, "block", F.lit(True).alias("complete"))
    first = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in kept]
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    split = records.where("segment IS NOT NULL").groupBy("record").agg(*first, parts.alias("parts"), F.max("total_length").alias("total"))
    # Joined at once as text of digits: adding one part after the other would copy all earlier ones each time.
    joined = split.withColumn("block", F.unhex(F.array_join(F.transform("parts", lambda part: F.hex(part["block"])), "")))
    complete = F.coalesce((F.col("parts")[F.size("parts") - 1]["segment"] == F.size("parts")) & (F.octet_length("block") == F.col("total")), F.lit(False))
    return whole.union(joined.select(*kept, "block", complete))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """page_id, record_type, refers_to, payload, payload_bytes and payload_digest of every page record.

    ``problem`` says why a record cannot be decoded, and is null otherwise. A
    revisit has no payload; its length and digest are those it was stored with.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                block, digest, complete = row.pop("block"), row.pop("digest"), row.pop("complete")
                head, _, body = block.partition(b"\r\n\r\n")
                row |= {"payload": None, "payload_bytes": None, "payload_digest": digest, "problem": None}
                try:
                    if not complete:
                        raise ValueError("segments are missing")
                    if row["record_type"] == "revisit":
                        row["payload_bytes"] = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    else:
                        row["payload"] = unchunked(body) if b"Transfer-Encoding: chunked" in head else body
                        row |= {"payload_bytes": len(row["payload"]), "payload_digest": digest_of(row["payload"])}
                        if row["payload_digest"] != digest:
                            raise ValueError("the payload does not have its digest")
                except ValueError as error:
                    row["problem"] = str(error)
                rows.append(row)
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string()]
            names = ["page_id", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest", "problem"]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds))))

    return reassembled(read_records(spark, path)).mapInArrow(run, f"{_PAGE}, payload binary, payload_bytes long, payload_digest string, problem string")


def archived(pages: DataFrame) -> DataFrame:
    """The pages as read back from archives written to the shared scratch folder."""
    path = scratch_path(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_pages(pages.sparkSession, path)
