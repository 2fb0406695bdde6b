"""Web archives: write pages as compressed WARC records and read archives in pieces.

An archive is one gzip member per record, so a reader can start anywhere: it
looks for the gzip magic number, decodes the start of each candidate member, and
takes it for a record if the plain text begins with a WARC header. The task whose
byte range holds a record's first byte owns the record.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waivra.llm import store
from waivra.session import new_work_path, read_written

MAGIC = b"\x1f\x8b\x08"
PAGE_URN = "urn:page:"
FILES = "path string, length long, records long"
RECORDS = ("record_type string, record_id string, target_uri string, refers_to string, "
           "payload_digest string, payload_length long, payload binary")


def _member(record: dict) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers but no payload."""
    payload = b"" if record["refers_to"] is not None else (record["payload"] or "").encode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {record['payload_length']}\r\n\r\n").encode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if record['refers_to'] is None else 'revisit'}",
        f"WARC-Record-ID: <{record['record_id']}>",
        f"WARC-Target-URI: {' '.join((record['target_uri'] or '').split())}",
        f"WARC-Payload-Digest: sha256:{record['payload_digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if record["refers_to"] is not None:
        head += [f"WARC-Refers-To: <{record['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n") + pack.flush()


def write_archives(records: DataFrame, path: str) -> DataFrame:
    """Write one archive per partition below ``path``; return path, length and record count.

    ``records`` has the columns record_id, target_uri, refers_to, payload_digest,
    payload_length and payload (text). The list of archives is itself a written
    table that holds committed tasks only: what a lost task left behind is in no list.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, length, count = f"{path}/archives/{uuid.uuid4().hex}.warc.gz", None, 0, 0
        for batch in batches:
            for record in batch.to_pylist():
                out = out or store.create(name)
                member = _member(record)
                out.write(member)
                length, count = length + len(member), count + 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "length": [length], "records": [count]})

    records.mapInArrow(write, FILES).write.parquet(f"{path}/files")
    return read_written(records.sparkSession, f"{path}/files", FILES)


def _inflate(data: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The plain bytes of the record whose member starts at ``at`` and where it ends, if one does."""
    unpack, plain, step = zlib.decompressobj(31), bytearray(), 4096
    data.seek(at)
    try:
        while not unpack.eof:
            chunk = data.read(step)
            if not chunk:
                return None
            at += len(chunk)
            plain += unpack.decompress(chunk)
            if not plain[:5] == b"WARC/"[:len(plain[:5])]:
                return None
            step = min(2 * step, 1 << 20)
    except zlib.error:
        return None
    return (bytes(plain), at - len(unpack.unused_data)) if plain else None


def records_between(data: pa.NativeFile, start: int, end: int, window: int = 1 << 20) -> Iterator[bytes]:
    """The records whose members start in [start, end), in file order."""
    while start < end:
        data.seek(start)
        seen = data.read(min(window, end - start) + len(MAGIC) - 1)
        found = seen.find(MAGIC)
        if found < 0:
            start += max(1, len(seen) - len(MAGIC) + 1)
            continue
        record = _inflate(data, start + found)
        if record is None:
            start += found + 1
            continue
        yield record[0]
        start = record[1]
        while start < end:  # members follow one another without a gap
            record = _inflate(data, start)
            if record is None:
                break
            yield record[0]
            start = record[1]


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _parse(record: bytes) -> dict:
    """One row of a record. Only HTTP messages have headers before the payload; other blocks are payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    warc, http = _headers(head), b""
    payload = block[:int(warc.get("content-length") or len(block))]
    if warc.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    revisit = warc.get("warc-type") == "revisit"
    original = _headers(http).get("content-length", "")
    address = warc.get("warc-target-uri")
    return {
        "record_type": warc.get("warc-type"), "record_id": warc.get("warc-record-id", "").strip("<>") or None,
        "target_uri": None if address is None else address.strip("<>"),
        "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha256:") or None,
        "payload_length": (int(original) if original.isdecimal() else None) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, range_bytes: int = 4 << 20) -> DataFrame:
    """All records of the archives in ``files`` (path, length), read in byte ranges.

    A revisit has no payload; its payload_length is that of the page it repeats, null if
    its headers don't tell. Archives of other writers may hold any type of record and
    lack any header: its column is then null. Digests keep the name of their method
    unless it is SHA-256.
    """
    ranges = files.where("length > 0").select(
        "path", "length", F.explode(F.expr(f"sequence(0L, length - 1, {range_bytes}L)")).alias("start"))
    tasks = max(1, files.agg(F.sum(F.ceil(F.col("length") / range_bytes))).first()[0] or 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"binary": pa.binary(), "long": pa.int64()}.get(t, pa.string()))
                            for n, t in (c.split() for c in RECORDS.split(", "))])
        for batch in batches:
            for part in batch.to_pylist():
                rows, held = [], 0
                with store.open_file(part["path"]) as data:
                    end = min(part["start"] + range_bytes, part["length"])
                    for record in records_between(data, part["start"], end):
                        rows.append(_parse(record))
                        held += len(record)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(tasks).mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 100) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives below ``path``; return their list.

    Of pages with equal html of at least ``least_bytes`` UTF-8 bytes, the one with
    the smallest page_id is stored whole and the others are revisits of it. A null
    html is an empty payload, a null url an empty address. Repeated rows of the
    first page are stored whole again. Other columns are not written.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha2(payload.cast("binary"), 256).alias("digest"),
                        F.octet_length(payload).cast("long").alias("bytes"))
    (rows.where(F.col("bytes") >= least_bytes)
     .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
     .where("copies > 1").select("digest", "first_id").write.parquet(f"{path}/repeated"))
    repeated = pages.sparkSession.read.parquet(f"{path}/repeated")
    urn = lambda column: F.concat(F.lit(PAGE_URN), F.coalesce(F.col(column).cast("string"), F.lit("")))
    records = rows.join(repeated, "digest", "left").select(
        urn("page_id").alias("record_id"), F.col("url").alias("target_uri"),
        F.when(F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")),
               urn("first_id")).alias("refers_to"),
        F.col("digest").alias("payload_digest"), F.col("bytes").alias("payload_length"),
        F.col("html").alias("payload"))
    return write_archives(records, path)


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read the archives back: one row per page."""
    files = archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), new_work_path(spark, "warc"))
    page = lambda column: F.expr(f"try_cast(substring({column}, {len(PAGE_URN) + 1}) as long)")
    return read_archives(files).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
