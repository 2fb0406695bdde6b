"""Token ids of a corpus as compact binary files, in document order.

Each file holds a run of documents: their ids as word-aligned packed integers
(:mod:`waivra.llm.simple8b`), in sections that can be decoded on their own, and
behind them an index. Layout, all numbers little-endian and 64 bits wide:

    section*   words, first word of each block, escaped values
    index      one row per section: byte position, words, blocks, escapes, ids
    documents  one row per document: doc_id, 1 if doc_id is known else 0, ids
    footer     rows of the index, rows of documents, magic number
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waivra.llm import simple8b, store
from waivra.llm.tokenization import encoder, portions
from waivra.session import new_work_path, read_written

MAGIC = int.from_bytes(b"IDS-S8B1", "little")
SECTION_IDS = 1024 * simple8b.BLOCK
FILES = "part int, path string, documents long, ids long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class IdFileWriter:
    """Writes documents' ids to one file, a section at a time."""

    def __init__(self, path: str):
        self.path, self._out = path, store.create(path)
        self._index: list[tuple[int, ...]] = []
        self._documents: list[tuple[int, int, int]] = []
        self._waiting: list[np.ndarray] = []
        self._waiting_ids = self._at = self.ids = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._documents.append((doc_id or 0, int(doc_id is not None), len(ids)))
        self._waiting.append(ids)
        self._waiting_ids += len(ids)
        self.ids += len(ids)
        if self._waiting_ids >= SECTION_IDS:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.zeros(0, "<u2")
        whole = len(ids) if last else len(ids) // SECTION_IDS * SECTION_IDS
        for start in range(0, whole, SECTION_IDS):
            section = ids[start:min(whole, start + SECTION_IDS)]
            parts = simple8b.encode(section)
            self._index.append((self._at, *map(len, parts), len(section)))
            for part in parts:
                data = part.astype("<u8").tobytes()
                self._out.write(data)
                self._at += len(data)
        self._waiting, self._waiting_ids = [ids[whole:]], len(ids) - whole

    def close(self) -> int:
        """Finish the file; return the number of documents in it."""
        self._flush(last=True)
        for table in (self._index, self._documents, [(len(self._index), len(self._documents), MAGIC)]):
            self._out.write(np.array(table, "<i8").tobytes())
        self._out.close()
        return len(self._documents)


def read_id_file(path: str) -> Iterator[tuple[int | None, Iterator[np.ndarray]]]:
    """The documents of a file in order: each doc_id with its ids in pieces, to be used up in turn."""
    with store.open_file(path) as data:
        size = data.size()
        sections, documents, magic = np.frombuffer(data.read_at(24, size - 24), "<i8")
        if magic != MAGIC:
            raise ValueError(f"{path} is no token id file")
        tail = np.frombuffer(data.read_at(int(40 * sections + 24 * documents),
                                          int(size - 24 - 24 * documents - 40 * sections)), "<i8")
        index, rows = tail[:5 * sections].reshape(-1, 5), tail[5 * sections:].reshape(-1, 3)

        def section(at: int, words: int, blocks: int, escapes: int, ids: int) -> np.ndarray:
            raw = np.frombuffer(data.read_at(8 * (words + blocks + escapes), at), "<u8")
            return simple8b.decode(raw[:words], raw[words:words + blocks].astype(np.int64),
                                   raw[words + blocks:], ids)

        sections_left = (section(*map(int, row)) for row in index)
        held = np.zeros(0, np.uint64)

        def pieces(count: int) -> Iterator[np.ndarray]:
            nonlocal held
            while count:
                if not len(held):
                    held = next(sections_left)
                piece, held = held[:count], held[count:]
                count -= len(piece)
                yield piece

        for doc_id, known, count in rows.tolist():
            yield (doc_id if known else None), pieces(count)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write the ids of all ``docs`` (doc_id, text) below ``path`` in ascending doc_id order.

    ``end_id`` closes each document, so a null or empty text is that id alone.
    Documents without a doc_id come first; repeated rows are all kept, equal ids
    in the order of their texts. Returns one row per file: part (its place in the
    order), path, documents and ids. That list holds committed tasks only.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, out = encoder(tokenizer_path), None
        end = np.array([end_id], words.dtype).tobytes()
        for batch in batches:
            out = out or IdFileWriter(f"{path}/ids/{uuid.uuid4().hex}.ids")
            for part in portions(batch):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), words.encode(part.column("text"))):
                    out.add(doc_id, np.frombuffer(ids + end, words.dtype))
        if out:
            documents = out.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [out.path],
                "documents": [documents], "ids": [out.ids]})

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, FILES).write.parquet(f"{path}/files"))
    return read_written(docs.sparkSession, f"{path}/files", FILES)


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of ``files``: its place among all ids, its length and a checksum.

    ids_crc32 is the CRC-32 of the ids as little-endian unsigned 32-bit numbers.
    The running total over files is a window over one row per file.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                at, rows = file["start"], []
                for doc_id, pieces in read_id_file(file["path"]):
                    count = crc = 0
                    for ids in pieces:
                        count += len(ids)
                        crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                    rows.append((doc_id, at, count, crc))
                    at += count
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(max(1, files.count())).mapInArrow(read, DOCUMENTS)


def token_files_job(spark: SparkSession, folder: str, tokenizers: str | None = None,
                    end_id: int = 1) -> DataFrame:
    """Write all documents' ids to files and read them back; ``tokenizers`` is a folder of tokenizer files."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return read_token_files(write_token_files(docs, new_work_path(spark, "token-files"), tokenizer, end_id))
