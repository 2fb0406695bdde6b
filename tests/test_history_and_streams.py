"""Extract history and streaming jobs against brute-force pandas versions.

They run over the tables with nulls, repeated rows and repeated keys when
that folder is present, and over the smallest scale otherwise.
"""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pandas as pd
import pytest
from waivra.sources.extracts import ALL_TABLES
from waivra.streaming import reserve_refresh


@pytest.fixture(scope="module")
def folder(data_root, sf001):
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else sf001


def _table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _work(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def test_reserves_follow_arriving_rows(spark, sf001):
    """In two batches, then started again: the same reserves, and nothing stored for policies never valued."""
    def reserves(*args, **kwargs):
        rows = reserve_refresh.reserve_stream_refresh(spark, *args, **kwargs).collect()
        return {(r["valuation_month"], r["policy_number"]): pytest.approx(r["reserve_amount_idr"]) for r in rows}

    work = _work("reserves")
    whole = reserves(sf001, f"{work}/whole")
    assert whole
    assert spark.read.parquet(f"{work}/whole/table/reserves").where("_deleted").isEmpty()
    for name in ALL_TABLES:
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        rows.repartition(2).write.parquet(f"{work}/in/{name}.parquet")
    for _ in range(2):
        assert reserves(f"{work}/in", f"{work}/parts", max_files_per_trigger=1) == whole


def _stretches(table: pd.DataFrame, tracked: list[str]) -> set:
    """Runs of consecutive months with equal values, found policy by policy."""
    months = sorted(table["extract_month"].unique())
    distinct = table.drop_duplicates()
    keys = ["policy_number", "extract_month"]
    latest = distinct[distinct["loaded_at"] == distinct.groupby(keys)["loaded_at"].transform("max")]
    latest = latest.drop_duplicates(keys, keep=False)
    by_policy = defaultdict(dict)
    for pol, month, *values in latest[[*keys, *tracked]].itertuples(index=False):
        by_policy[pol][month] = tuple(None if pd.isna(v) else v for v in values)
    found = set()
    for pol, rows in by_policy.items():
        start = None
        for i, month in enumerate(months):
            if month not in rows:
                continue
            if i == 0 or rows.get(months[i - 1]) != rows[month]:
                start = month
            if i + 1 == len(months) or rows.get(months[i + 1]) != rows[month]:
                found.add((pol, start, month, *rows[month], i + 1 == len(months)))
    return found
