"""Web pages as WARC 1.1 archives, with long records cut into segments, and back.

Writing: every page becomes a response record whose HTTP body uses chunked transfer
framing; a page with the payload of another becomes a revisit record that refers to it.
Records longer than a segment continue in continuation records, wherever those land.

Reading: continuation records are grouped by the record they come from and put in order,
their total length is checked, the chunked framing is taken off, and the payload is
checked against its digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.session import scratch_path
from aerolag.sources.tables import read_table

# Bytes of a record's block above which it continues in another record, records of an
# archive (together they bound an archive's size), and bytes of an HTTP chunk.
SEGMENT_BYTES = 65_536
ARCHIVE_RECORDS = 4_096
CHUNK_BYTES = 16_384
BATCH_BYTES = 32_000_000

GAP = "\r\n\r\n"
RECORDS = "uri string, type string, refers_to string, digest string, origin string, number int, total long, block binary"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    The payload is the HTML in UTF-8, empty for null. Of pages with equal payloads of at
    least ``min_revisit_bytes``, the one with the smallest id keeps the payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captured = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    first = captured.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first_id"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[bytes] = []
            size = 0
            for page in batch.itertuples(index=False):
                new = _page_records(page)
                out += new
                size += sum(map(len, new))
                if size > BATCH_BYTES:
                    yield pd.DataFrame({"record": out})
                    out, size = [], 0
            yield pd.DataFrame({"record": out}, dtype=object)

    joined = captured.join(first, "sha1", "left").select("page_id", "url", "payload", "sha1", F.coalesce("first_id", "page_id").alias("first_id"))
    # A WARC record ends with two line breaks, so a text file with them as its line
    # separator is an archive.
    written = joined.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
    written.write.option("lineSep", GAP).option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return ("\r\n".join(lines) + GAP).encode() + block


def _page_records(page) -> list[bytes]:
    digest = base64.b32encode(bytes.fromhex(page.sha1)).decode()
    uri = f"<urn:page:{page.page_id}:{digest}>"
    revisit = page.page_id != page.first_id
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": uri,
        "WARC-Target-URI": "".join(c if c.isprintable() else "%%%02X" % ord(c) for c in page.url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{page.first_id}:{digest}>"
        return [_record(fields, head + f"Content-Length: {len(page.payload)}{GAP}".encode())]
    chunks = [page.payload[at : at + CHUNK_BYTES] for at in range(0, len(page.payload), CHUNK_BYTES)]
    body = b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in [*chunks, b""])
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + body
    if len(block) <= SEGMENT_BYTES:
        return [_record(fields, block)]
    parts = [block[at : at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    out = [_record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"{uri[:-1]}:{number}>", "WARC-Segment-Origin-ID": uri, "WARC-Segment-Number": number}
        if number == len(parts):
            more["WARC-Segment-Total-Length"] = len(block)
        out.append(_record(more, part))
    return out


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive as tuples of ``RECORDS``; compressed content is unpacked."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        field = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
        start, length = end + 4, int(field["content-length"])
        block = content[start : start + length]
        if len(block) < length:
            raise ValueError(f"the WARC record at byte {at} is cut short")
        yield (
            field["warc-record-id"],
            field["warc-type"],
            field.get("warc-refers-to"),
            field.get("warc-payload-digest"),
            field.get("warc-segment-origin-id", field["warc-record-id"]),
            int(field.get("warc-segment-number", 0)),
            int(field.get("warc-segment-total-length", 0)),
            block,
        )
        at = start + length + 4


def http_payload(block: bytes) -> bytes:
    """Body of an HTTP response, without chunked transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"\r\ntransfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        if body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("an HTTP chunk does not have the length it states")
        at = end + 4 + size


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives below ``path``: ``uri``, ``type``, ``refers_to``,
    ``digest``, ``payload_bytes`` and ``payload`` (null for revisits).

    A record that is cut short, lacks a segment or fails its digest raises an error.
    Segments of repeated rows are told apart by their number and give as many captures.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for content in batch.content:
                out, size = [], 0
                for record in parse_archive(content):
                    out.append(record)
                    size += len(record[-1])
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(out, columns=names)
                        out, size = [], 0
                if out:
                    yield pd.DataFrame(out, columns=names)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    parsed = archives.mapInPandas(records, RECORDS)
    whole = parsed.where("number = 0").select("uri", "type", "refers_to", "digest", "block")
    segments = (
        parsed.where("number > 0")
        .groupBy(F.col("origin").alias("uri"))
        .agg(
            F.max(F.when(F.col("number") == 1, F.col("type"))).alias("type"),
            F.max("refers_to").alias("refers_to"),
            F.max("digest").alias("digest"),
            F.max("total").alias("total"),
            F.count(F.when(F.col("number") == 1, 1)).alias("copies"),
            F.array_sort(F.collect_set(F.struct("number", "block"))).alias("parts"),
        )
        .withColumn("block", F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["block"])))
        .withColumn("block", F.when(F.octet_length("block") == F.col("total"), F.col("block")).otherwise(F.raise_error(F.concat(F.lit("segments are missing of "), "uri"))))
        .select("uri", "type", "refers_to", "digest", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .drop("copy")
    )
    return whole.union(segments).mapInPandas(_captures, "uri string, type string, refers_to string, digest string, payload_bytes long, payload binary")


def _captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        payloads, sizes = [], []
        for kind, digest, block in zip(batch.type, batch.digest, batch.block):
            if kind == "revisit":
                payloads.append(None)
                sizes.append(int(block.lower().partition(b"content-length: ")[2].partition(b"\r")[0]))
                continue
            payload = http_payload(block)
            if f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}" != digest:
                raise ValueError("a payload does not match its digest")
            payloads.append(payload)
            sizes.append(len(payload))
        yield batch.drop(columns="block").assign(payload_bytes=sizes, payload=pd.Series(payloads, index=batch.index, dtype=object))


def pages_archived_and_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each capture."""
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda uri: F.split_part(F.col(uri), F.lit(":"), F.lit(3)).cast("long")
    return read_archives(spark, path).select(
        page("uri").alias("page_id"),
        "payload_bytes",
        F.substring("digest", 6, 32).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
