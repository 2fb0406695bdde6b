"""Shards hold every row once in even sizes; archives give back what was written."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter

from waivra.llm import store, warc
from waivra.llm.sharding import shuffle_into_shards


def test_every_row_lies_in_one_place(make_docs, odd_texts, tmp_path):
    docs = make_docs(odd_texts).unionAll(make_docs(odd_texts[:9]))
    rows = shuffle_into_shards(docs, f"{tmp_path}/shards", 7, bucket_bytes=50_000).collect()
    assert Counter((r.record.doc_id, r.record.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    order = [r.record.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert order != sorted(order)


def test_no_rows_give_no_shards(make_docs, tmp_path):
    assert shuffle_into_shards(make_docs([]), f"{tmp_path}/shards", 3).count() == 0


def test_archives_return_pages(spark, tmp_path):
    long = "<p>" + "été " * 90
    html = [None, "", "short", "short", long, long, long, "<p>other" * 20, "a\r\n\r\nb" * 30]
    pages = spark.createDataFrame([(10 - i, None if i == 3 else f"http://x/{i}", h, 1) for i, h in enumerate(html)],
                                  "page_id long, url string, html string, digest int")
    files = warc.archive_pages(pages, f"{tmp_path}/warc")
    rows = {r.record_id.removeprefix(warc.PAGE_URN): r for r in warc.read_archives(files, range_bytes=97).collect()}
    assert len(rows) == len(html)
    for i, h in enumerate(html):
        row, data = rows[str(10 - i)], (h or "").encode()
        assert row.payload_length == len(data) and row.payload_digest == hashlib.sha256(data).hexdigest()
        assert row.refers_to == (f"{warc.PAGE_URN}4" if h == long and i != 6 else None)
        assert row.payload == (None if row.refers_to else data)


def test_false_magic_is_no_record(tmp_path):
    name = f"{tmp_path}/odd.warc.gz"
    record = {"payload": "p", "payload_length": 1, "record_id": "urn:1", "target_uri": None,
              "payload_digest": "00", "refers_to": None}
    member = warc._member(record)
    with store.create(name) as out:
        out.write(b"junk" + warc.MAGIC + b"junk" + member + member)
    with store.open_file(name) as data:
        size = data.size()
        for cut in range(size + 1):
            found = [*warc.records_between(data, 0, cut), *warc.records_between(data, cut, size)]
            assert len(found) == 2


def test_records_of_other_writers(spark, tmp_path):
    """Made-up records as other tools write them: no page address, other digests, no HTTP message."""
    def member(*head, block=b""):
        lines = ["WARC/1.0", *head, f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    name = f"{tmp_path}/other.warc.gz"
    with store.create(name) as out:
        out.write(member("WARC-Type: warcinfo", "WARC-Record-ID: <urn:1>", "Content-Type: application/warc-fields",
                         block=b"software: x\r\n\r\nformat: WARC"))
        out.write(member("WARC-Type: response", "WARC-Record-ID: <urn:2>", "WARC-Target-URI: <http://x/>",
                         "WARC-Payload-Digest: sha1:ABC", "Content-Type: application/http; msgtype=response",
                         block=b"HTTP/1.1 200 OK\r\nServer: y\r\n\r\n<p>page"))
        out.write(member("WARC-Type: revisit", "WARC-Record-ID: <urn:3>", "WARC-Refers-To: <urn:2>"))
    with store.open_file(name) as data:
        files = spark.createDataFrame([(name, data.size())], "path string, length long")
    rows = {r.record_id: r for r in warc.read_archives(files).collect()}
    assert rows["urn:1"].payload == b"software: x\r\n\r\nformat: WARC" and rows["urn:1"].target_uri is None
    assert (rows["urn:2"].payload, rows["urn:2"].payload_digest, rows["urn:2"].target_uri) == (b"<p>page", "sha1:ABC", "http://x/")
    assert (rows["urn:3"].payload, rows["urn:3"].payload_length, rows["urn:3"].refers_to) == (None, None, "urn:2")
