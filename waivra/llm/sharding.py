"""A random order over a corpus too large for one machine, dealt into shards.

Two passes. The first scatters the records over buckets by a seeded hash, so
that each bucket is a uniform sample small enough for one task's memory. The
second draws a random order within each bucket (``shuffle`` is a Fisher-Yates
shuffle) and writes the buckets one after another into the shards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waivra.session import new_work_path, read_written

RECORD_OVERHEAD = 16


def record_size(text) -> F.Column:
    """UTF-8 bytes of the text (none for a null) plus a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD


def shuffle_into_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 17,
    id_column: str = "doc_id", text_column: str = "text", bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write ``docs`` in random order as ``shards`` folders below ``path``; return them.

    Rows: shard, slot (position in the shard, gapless from 0) and record (the
    input row, whatever its columns are called). Shard sizes differ by one row
    at most. Every row is written once, repeated rows and rows with nulls too;
    an empty table gives an empty result. The written files fix the order.
    ``bucket_bytes`` bounds the text that one bucket holds in memory.
    """
    spark = docs.sparkSession
    key, text = F.col(id_column), F.col(text_column)
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(record_size(text))).first()
    buckets = max(shards, math.ceil((size or 0) / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(buckets))

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (docs.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
               .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    shuffled = (docs.select(bucket.alias("bucket"), F.struct("*").alias("record"))
                .repartition("bucket")
                .groupBy("bucket").agg(F.collect_list("record").alias("records"))
                .join(offsets, "bucket")
                .select("first", F.posexplode(F.shuffle("records", F.lit(seed))).alias("at", "record")))

    rank = F.col("first") + F.col("at")
    shard_start = F.expr(f"(shard * {rows}L + {shards - 1}L) div {shards}L")
    placed = (shuffled.withColumn("rank", rank)
              .withColumn("shard", F.expr(f"cast(rank * {shards}L div {max(rows, 1)}L as int)"))
              .select("shard", (F.col("rank") - shard_start).alias("slot"), "record"))
    placed.write.partitionBy("shard").parquet(path)
    return read_written(spark, path, placed.schema)


def shard_documents_job(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Deal all documents into 40 shards of equal row counts, in random order."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    placed = shuffle_into_shards(docs, new_work_path(spark, "shards"), shards)
    text = F.col("record.text")
    return placed.select(
        F.col("record.doc_id").alias("doc_id"),
        record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
