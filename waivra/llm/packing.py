"""Pack documents into training sequences so that each holds related text.

Every document gets a few coordinates from its token ids, and with them a place on
a Hilbert curve, on which near places are near in all coordinates. The documents are
laid end to end along the curve and cut into sequences of equal length, so nothing
but the end of the last sequence is padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waivra.llm.tokenization import encoder, portions
from waivra.session import new_work_path, read_written

DIMENSIONS, BITS = 4, 12
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


@lru_cache(maxsize=2)
def _directions(ids: int, seed: int = 11) -> np.ndarray:
    """A fixed random direction for each token id, one row per dimension."""
    return np.random.default_rng(seed).standard_normal((DIMENSIONS, ids)).astype(np.float32)


def coordinates(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Grid coordinates of documents, given all their ids in a row and where each ends.

    The mean direction of a document's ids, squashed to whole numbers below 2^BITS.
    """
    starts = np.concatenate(([0], ends[:-1]))
    ids = (ids & 0xFFFF).astype(np.intp)
    sums = np.stack([np.add.reduceat(row.take(ids), starts) for row in _directions(1 << 16)], 1)
    mean = sums / np.maximum(ends - starts, 1)[:, None]
    squashed = 0.5 + 0.5 * mean / (0.2 + np.abs(mean))
    return np.minimum(squashed * (1 << BITS), (1 << BITS) - 1).astype(np.uint64)


def hilbert_key(points: np.ndarray) -> np.ndarray:
    """The place on the Hilbert curve of each row of grid coordinates.

    Per bit, from the highest: a coordinate with the bit set mirrors the lower bits
    of the first coordinate, one without it swaps them with the first's. What is
    left is a Gray code of the key, one bit of each coordinate after the other.
    """
    x = points.T.astype(np.uint64)
    one = np.uint64(1)
    for bit in range(BITS - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for d in range(len(x)):
            high = (x[d] >> np.uint64(bit) & one).astype(bool)
            swap = np.where(high, np.uint64(0), (x[0] ^ x[d]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[d] ^= swap if d else np.uint64(0)
    gray = np.zeros(x.shape[1], np.uint64)
    for bit in range(BITS - 1, -1, -1):
        for row in x:
            gray = gray << one | (row >> np.uint64(bit) & one)
    shift = 1
    while shift < BITS * len(x):
        gray ^= gray >> np.uint64(shift)
        shift *= 2
    return gray.astype(np.int64)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): a row number, its place on the curve and its ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row = encoder(tokenizer_path), TaskContext.get().partitionId() << 33
        end = np.array([end_id], words.dtype).tobytes()
        for batch in batches:
            for part in portions(batch):
                packed = [ids + end for ids in words.encode(part.column("text"))]
                counts = np.array([len(ids) for ids in packed]) // words.dtype.itemsize
                keys = hilbert_key(coordinates(np.frombuffer(b"".join(packed), words.dtype), np.cumsum(counts)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(packed))), part.column("doc_id"), pa.array(keys),
                     pa.array(counts), pa.array([words.dtype.itemsize] * len(packed), pa.int32()),
                     pa.array(packed, pa.binary())],
                    ["row", "doc_id", "key", "tokens", "id_bytes", "ids"])
                row += len(packed)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "row long, doc_id long, key long, tokens long, id_bytes int, ids binary")


def place_on_curve(documents: DataFrame, path: str) -> DataFrame:
    """The first position of each row of ``documents`` when all lie end to end along the curve.

    Range partitions are sorted and summed on their own; the totals of the partitions,
    one row each, give where each partition begins. Equal keys are split by row number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            tokens = batch.column("tokens").to_numpy()
            ends = at + np.cumsum(tokens)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(tokens), part, np.int32)), batch.column("row"), pa.array(ends - tokens),
                 pa.array(ends)], ["part", "row", "inside", "end"])
            at = int(ends[-1]) if len(ends) else at

    schema = "part int, row long, inside long, end long"
    (documents.select("key", "row", "tokens").repartitionByRange("key", "row")
     .sortWithinPartitions("key", "row").mapInArrow(run, schema).write.parquet(path))
    placed = read_written(documents.sparkSession, path, schema)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy("part").agg(F.max("end").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("begin"))
    # One row per partition of the sort, whatever the number of documents.
    return placed.join(F.broadcast(begins), "part").select("row", (F.col("begin") + F.col("inside")).alias("position"))


def pack(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, length: int = 1024) -> DataFrame:
    """Cut all ``docs`` (doc_id, text) into pieces that fill sequences of ``length`` ids.

    One row per piece: doc_id, start and length in its document, doc_tokens (the
    document's ids, ``end_id`` behind it included), sequence_id and offset there, and
    ids (little-endian unsigned 32-bit). Each id lies in exactly one piece. A null or
    empty text is the end id alone; repeated rows are packed as often as they occur;
    an empty table gives no pieces. Other columns are not read. Intermediate tables
    are written below ``path``.
    """
    tokenized = tokenize(docs, tokenizer_path, end_id)
    tokenized.write.parquet(f"{path}/tokenized")
    documents = read_written(docs.sparkSession, f"{path}/tokenized", tokenized.schema)
    positions = place_on_curve(documents, f"{path}/positions")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens",
                                                            "sequence_id", "offset")] + [("ids", pa.binary())])
        for batch in batches:
            rows, held = [], 0
            for doc in batch.select(["doc_id", "position", "tokens", "id_bytes", "ids"]).to_pylist():
                ids = np.frombuffer(doc["ids"], f"<u{doc['id_bytes']}").astype("<u4")
                start, position = 0, doc["position"]
                while start < len(ids):
                    sequence, offset = divmod(position + start, length)
                    size = min(length - offset, len(ids) - start)
                    rows.append((doc["doc_id"], start, size, len(ids), sequence, offset,
                                 ids[start:start + size].tobytes()))
                    start += size
                held += len(ids)
                if held > 1 << 21:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return documents.join(positions, "row").select(
        "doc_id", "position", "tokens", "id_bytes", "ids").mapInArrow(cut, PIECES)


def pack_documents_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 ids; ``tokenizers`` is a folder of tokenizer files."""
    return pack_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), tokenizers)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """The pieces of ``docs`` in sequences of 1024 ids, with a checksum of each piece's ids."""
    tokenizer = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    pieces = pack(docs, new_work_path(spark, "packing"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
