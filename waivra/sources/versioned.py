"""Append-only versioned tables: upserts and deletes without rewriting files.

Every write appends rows tagged with a version (a sortable run sequence) and
a delete flag; the current table keeps, per key, the row of the highest
version and drops it when that row is a delete. Replaying a write appends
identical rows under a new version and leaves the current view unchanged, so
jobs can be retried after any failure. Writers never remove files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import has_data_files, path_exists

VERSION = "_version"
DELETED = "_deleted"


def new_version() -> str:
    """A version tag that sorts after every earlier one (nanoseconds, then a nonce)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def append_versioned(rows: DataFrame, path: str, version: str, deleted: bool = False,
                     partition_by: list[str] | None = None) -> None:
    """Append ``rows`` to the log at ``path`` under ``version``."""
    tagged = rows.withColumns({VERSION: F.lit(version), DELETED: F.lit(deleted)})
    w = tagged.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The log at ``path``, or None when nothing has been written to it yet."""
    if not path_exists(spark, path) or not has_data_files(spark, path):
        return None
    return spark.read.parquet(path)


def current_view(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the latest version's row, without deleted keys.

    One aggregate keyed by ``keys``; partial aggregation keeps one candidate
    per key and task before the shuffle.
    """
    values = [c for c in log.columns if c not in keys and c not in (VERSION, DELETED)]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values, F.col(DELETED)), F.col(VERSION)).alias("_row"))
    return latest.filter(~F.col(f"_row.{DELETED}")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def upsert(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], version: str | None = None,
           partition_by: list[str] | None = None) -> str:
    """Insert or replace ``rows`` by ``keys``."""
    version = version or new_version()
    append_versioned(rows, path, version, partition_by=partition_by)
    return version


def replace_scope(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], scope: DataFrame,
                  version: str | None = None, partition_by: list[str] | None = None) -> str:
    """Make the current rows within ``scope`` exactly ``rows``.

    ``scope`` holds values of a prefix of ``keys`` (for example one month):
    keys in scope that ``rows`` no longer holds are deleted, the others are
    inserted or updated, and keys outside scope are untouched.
    """
    version = version or new_version()
    scope_cols = scope.columns
    log = read_log(spark, path)
    if log is not None:
        existing = current_view(log, keys).join(scope, scope_cols, "left_semi")
        gone = existing.join(rows.select(*keys), keys, "left_anti")
        append_versioned(gone, path, version, deleted=True, partition_by=partition_by)
    append_versioned(rows, path, version, partition_by=partition_by)
    return version
