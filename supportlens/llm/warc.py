"""Writes web pages as WARC archives and reads archives back, damaged ones included."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from supportlens import session

#: Payloads from this size on are stored once.
LEAST_SHARED_BYTES = 100
FILE_BYTES = 32 << 20
_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_STEP = 1 << 16


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes one record per (page_id, url, html) row into WARC files of about 32 MB.

    Of equal payloads of at least 100 bytes, those with the smallest page_id are
    ``response`` records; the others are ``revisit`` records that refer to it.
    A null page is an empty payload; a null page_id comes after all others.
    """
    payload = F.coalesce(pages["html"].cast("string"), F.lit(""))
    pages = pages.select(pages["page_id"].cast("long"), pages["url"].cast("string"), payload.alias("payload"))
    pages = pages.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    shared = (
        pages.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1 and first_id is not null")
        .select("digest", "first_id")
    )
    # Written, so that Spark knows its size when it plans the join with the payloads.
    work = session.fresh_dir(pages.sparkSession, "shared-payloads")
    shared.write.parquet(work)
    total, count = pages.select(F.sum("size"), F.count("*")).first()
    joined = pages.join(pages.sparkSession.read.parquet(work), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    body = F.when(revisit, "").otherwise(F.col("payload"))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"), body)
    joined = joined.select("*", revisit.alias("revisit"), block.alias("block"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"\r\n{name}: "), value)

    def urn(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", urn("page_id")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")), F.lit("")),
        F.when(F.col("revisit"), field("WARC-Refers-To", urn("first_id"))).otherwise(""),
        F.when(F.col("revisit"), field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2("block", 256))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n\r\n"),
        "block",
    )
    per_file = max(1, FILE_BYTES * count // max(1, (total or 0) + 500 * count))
    joined.select(record).write.option("lineSep", _END.decode()).option("maxRecordsPerFile", per_file).text(folder)


class Record(NamedTuple):
    """A record, or with ``problem`` a stretch of bytes that holds none."""

    offset: int
    n_bytes: int
    headers: dict[str, str]
    block: bytes
    problem: str | None = None


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _http(record: Record) -> tuple[dict[str, str], bytes]:
    """HTTP headers and payload of a record's block; other blocks are all payload."""
    if not record.headers.get("content-type", "").startswith("application/http"):
        return {}, record.block
    head, _, payload = record.block.partition(_END)
    return _headers(head), payload


def _parsed(data: bytes, at: int) -> tuple[Record | None, str]:
    """The record that starts at ``at``, or why there is none."""
    if not _VERSION.match(data, at):
        return None, "no version line"
    end = data.find(_END, at)
    if end < 0 or _VERSION.search(data, at + 1, end):
        return None, "unfinished headers"
    headers = _headers(data[at:end])
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None, "no length"
    start, stop = end + 4, end + 4 + int(length)
    if data[stop : stop + 4] != _END:
        return None, "wrong length"
    block = data[start:stop]
    kind, _, digest = headers.get("warc-block-digest", "").partition(":")
    if kind == "sha256" and hashlib.sha256(block).hexdigest() != digest:
        return None, "wrong digest"
    return Record(at, stop + 4 - at, headers, block), ""


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content and end of the gzip member at ``at``, if its checks hold."""
    stream, parts = zlib.decompressobj(31), []
    while not stream.eof and at < len(data):
        try:
            parts.append(stream.decompress(data[at : at + _STEP]))
        except zlib.error:
            return None
        at = min(at + _STEP, len(data))
    return (b"".join(parts), at - len(stream.unused_data)) if stream.eof else None


def salvage(data: bytes) -> Iterator[Record]:
    """All whole records of an archive, plain or with gzip members, and the gaps between them.

    After a record that fails its checks, reading goes on at the next version line
    or gzip member that starts a valid record.
    """
    at, gap, problem = 0, None, ""
    line_at = member_at = 0
    while at < len(data):
        found: list[Record] = []
        if data.startswith(_MEMBER, at):
            member = _member(data, at)
            why = "broken member"
            if member:
                inner = list(salvage(member[0]))
                if not inner or any(r.problem is None for r in inner):
                    found = [r._replace(offset=at, n_bytes=member[1] - at) for r in inner] or [Record(at, member[1] - at, {}, b"", "empty member")]
        else:
            record, why = _parsed(data, at)
            found = [record] if record else []
        if found:
            if gap is not None:
                yield Record(gap, at - gap, {}, b"", problem)
                gap = None
            yield from found
            at += found[0].n_bytes
            continue
        if gap is None:
            gap, problem = at, why
        if line_at <= at:
            line = _VERSION.search(data, at + 1)
            line_at = line.start() if line else len(data)
        if member_at <= at:
            member_at = data.find(_MEMBER, at + 1) % (len(data) + 1)
        at = min(line_at, member_at)
    if gap is not None:
        yield Record(gap, len(data) - gap, {}, b"", problem)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records and quarantined gaps of all archives in a folder.

    Returns path, offset, n_bytes, headers and http (the record's and the response's
    headers, names in lower case), payload and problem; rows with a problem are
    stretches of bytes without a valid record. An archive is read whole by one task.
    """
    schema = (
        "path string, offset long, n_bytes long, headers map<string,string>, http map<string,string>, payload binary, problem string"
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                some: list[Record] = []
                size = 0
                for record in salvage(content.as_py()):
                    some.append(record)
                    size += len(record.block)
                    if size > 4 << 20:
                        yield _batch(path.as_py(), some)
                        some, size = [], 0
                yield _batch(path.as_py(), some)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(records, schema)


def _batch(path: str, records: list[Record]) -> pa.RecordBatch:
    http = [_http(r) for r in records]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([path] * len(records), pa.string()),
            pa.array([r.offset for r in records], pa.int64()),
            pa.array([r.n_bytes for r in records], pa.int64()),
            pa.array([list(r.headers.items()) for r in records], pa.map_(pa.string(), pa.string())),
            pa.array([list(headers.items()) for headers, _ in http], pa.map_(pa.string(), pa.string())),
            pa.array([payload for _, payload in http], pa.binary()),
            pa.array([r.problem for r in records], pa.string()),
        ],
        ["path", "offset", "n_bytes", "headers", "http", "payload", "problem"],
    )
