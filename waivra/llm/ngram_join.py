"""Similarity join of documents on their sets of word n-grams.

Two documents are linked when their sets overlap by a given share. The overlaps are
a matrix product: the incidence matrix of documents and n-grams times its transpose.
Most of it is zero or too small, so it is computed in blocks that can hold links:

* Linked sets of about n n-grams differ in at most n / 9 of them (for a share of 0.9).
  If the n-grams are dealt into one more column block than that, linked documents agree
  entirely in one column block at least. Documents that agree in none never meet.
* For lower shares such blocks would hold so few n-grams that common phrases fill them.
  There every column is an n-gram, and a document takes part in a fixed share of its own,
  rare ones before common ones: linked documents still meet in one (see ``candidates``).
* Documents that agree somewhere, directly or through others, form a family. Families
  are cut into row blocks, and a task multiplies two row blocks: it adds up overlaps
  over the shared columns and keeps pairs that reach the bound their sizes set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waivra.llm.columns import put_back, set_aside
from waivra.llm.components import connected_components
from waivra.session import new_work_path, read_written

#: Linked when the overlap is at least so many hundredths of the union, if not said otherwise.
SHARE = 90
#: From this share on, column blocks hold enough n-grams to tell documents apart.
BLOCK_SHARE = 90
#: Of n n-grams, n // SPARE are compared beyond those that linked documents can differ in.
SPARE = 8
#: Documents looked at to find widespread n-grams, and how many of these are told apart (8 bytes each).
SAMPLE, COMMON = 5_000, 1 << 17
ROWS, COLUMNS = 256, 4096
#: N-grams of all documents for each group in which they are compared, and compared ones that a task packs at once.
GROUP, PACKED = 1 << 21, 1 << 21
#: Bits of the largest filter that keeps texts without a counterpart out of joins (24 bytes for each 64).
MOST_BITS = 1 << 25
_SETS = "doc_id long, n_shingles long, set_a long, set_b long"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that sums and high bits are as good as random."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ x >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams.

    Letters A-Z count as lower case; words are what ASCII white space separates. Fewer
    than ``size`` words are one n-gram together, and no words none.
    """
    split = [(t or "").encode("utf-8").lower().split() for t in texts]
    words = [w for own in split for w in own]
    if not words:
        yield from (np.zeros(0, np.uint64) for _ in split)
        return
    hashed = _mix(pd.util.hash_array(np.array(words, dtype=object), categorize=False))
    joined = np.zeros(len(hashed), np.uint64)
    # Factors of which no two groups have equal sums: else "a b b a" would count as "b a a b".
    factors = _mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(size):
        joined[:len(hashed) - k] += hashed[k:] * factors[k]
    joined, start = _mix(joined), 0
    for own in split:
        end = start + len(own)
        if 0 < len(own) < size:
            yield _mix((hashed[start:end] * factors[:len(own)]).sum(keepdims=True))
        else:
            yield np.unique(joined[start:max(start, end - size + 1)])
        start = end


@lru_cache(maxsize=None)
def _bands(least: int, share: int) -> tuple[int, int, int]:
    """The band of set sizes that starts at or below ``least``: its number, start and end.

    Linked sets lie in the same band or in neighbouring ones.
    """
    number, start = 0, 1
    while (end := max(start + 1, -(-100 * start // share))) <= least:
        number, start = number + 1, end
    return number, start, end


def column_blocks(own: np.ndarray, share: int = SHARE) -> np.ndarray:
    """A hash of what the set ``own`` has in each column block, for both bands it can link in.

    A set in band b can be the smaller of a linked pair (blocks for sizes of band b) or
    the larger (blocks for band b - 1). There are three more blocks than possible
    differences where sets are large, so an empty block counts only in sets with as many.
    """
    number, start, _ = _bands(len(own), share)
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mix(own + np.uint64(1)), dtype=np.uint64)))
    found = []
    for band, least in ((number, start), (number - 1, start - 1)):
        if least < 1:
            continue
        largest = _bands(least, share)[2] - 1
        differences = largest * (100 - share) // share
        spare = 3 if differences >= 8 else 1
        blocks = differences + spare
        edges = np.searchsorted(own, np.arange(1, blocks, dtype=np.uint64) * np.uint64((2**64 - 1) // blocks))
        edges = np.concatenate(([0], edges, [len(own)]))
        content = running[edges[1:]] - running[edges[:-1]]
        content = _mix(content + _mix(np.arange(blocks, dtype=np.uint64) + np.uint64(band << 32)))
        empty = edges[1:] == edges[:-1]
        found.append(content if empty.sum() >= spare else content[~empty])
    return np.concatenate(found)


def candidates(own: np.ndarray, share: int, common: np.ndarray) -> np.ndarray:
    """The first hashes of ``own``, enough that linked sets have some in common.

    The order is one for all sets: by hash, with those in ``common`` (sorted) after all
    others. Any such order is right; this one keeps widespread phrases from being compared.

    A set of n lacks at most (100 - share) n / 100 of its n-grams in a linked one. Of two
    linked sets, the candidates of the one whose last candidate comes first are, where
    they are in the other set, candidates there too. So both share more than a // SPARE
    of them, if a is the smaller size. Each set can leave out that many, the most common
    ones, and the rarest shared one is still in both.
    """
    widespread = np.searchsorted(common, own, "right") > np.searchsorted(common, own)
    ordered = np.concatenate((own[~widespread], own[widespread]))
    return ordered[:len(own) * (100 - share) // 100 + 1 + len(own) // SPARE]


def common_ngrams(docs: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of up to ``COMMON`` n-grams that stand in several of about ``SAMPLE`` documents.

    They only set the order in which n-grams are compared, so a sample is enough.
    """
    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                own = np.concatenate(list(shingle_sets(batch.column("text").slice(at, 500).to_pylist(), size)))
                values, counts = np.unique(own, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), pa.array(counts)], ["part", "times"])

    sample = docs.select("text").sample(min(1.0, SAMPLE / max(1, docs.count())), seed=1)
    found = (sample.mapInArrow(ngrams, "part long, times long").groupBy("part").agg(F.sum("times").alias("times"))
             .where("times > 2").orderBy(F.desc("times"), "part").limit(COMMON).select("part").toPandas())
    return np.sort(found["part"].to_numpy(np.int64).astype(np.uint64))


def _describe(docs: DataFrame, size: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for own in shingle_sets(part.column("text").to_pylist(), size):
                    sums = (own.sum(dtype=np.uint64), _mix(own).sum(dtype=np.uint64))
                    rows.append((len(own), *(int(s.astype(np.int64)) for s in sums)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(column, pa.int64()) for column in zip(*rows))],
                    ["doc_id", "n_shingles", "set_a", "set_b"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, _SETS)


def _packed(keys: np.ndarray, groups: int, ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each group that ``keys`` are dealt to, with the ids and other numbers that belong to them.

    The first bytes of all numbers stand together, then the second ones and so on, and of
    sorted ids only the steps are kept: so most bytes are zero, which shuffles compress.
    """
    group = (_mix(keys.astype(np.uint64)) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
    order = np.lexsort((ids, group))
    found, starts = np.unique(group[order], return_index=True)
    rows = [[], *([] for _ in columns)]
    for own in np.split(order, starts[1:]) if len(order) else []:
        for row, numbers in zip(rows, (np.diff(ids[own], prepend=0), *(c[own] for c in columns))):
            row.append(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes())
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *(pa.array(r, pa.binary()) for r in rows)],
                                      ["group", *(f"c{i}" for i in range(len(rows)))])


def _unpacked(rows: pa.Table) -> list[np.ndarray]:
    """Ids and other numbers of all ``rows`` that :func:`_packed` made."""
    read = [[np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(8, -1).T).view(np.int64).ravel()
             for x in rows.column(f"c{i}").to_pylist()] for i in range(rows.num_columns - 1)]
    return [np.concatenate([np.cumsum(x) for x in read[0]]), *map(np.concatenate, read[1:])]


def _edges(a: np.ndarray, b: np.ndarray) -> pa.Table:
    pairs = np.unique(np.stack((a, b), axis=1)[a != b], axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _meetings(docs: DataFrame, size: int, share: int, groups: int) -> DataFrame:
    """Pairs (a, b) of doc_ids through which all documents that agree somewhere are connected.

    N-grams (or column blocks) travel packed, many in a row, and each only once. What they
    lead to is then gathered by document: a pair that agrees in many of them is one row.
    """
    blocks = share >= BLOCK_SHARE
    columns = column_blocks if blocks else partial(candidates, common=common_ngrams(docs, size))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, spare, waiting = [], [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                for doc, own in zip(some.column("doc_id").to_pylist(), shingle_sets(some.column("text").to_pylist(), size)):
                    if len(own):
                        ids.append(doc)
                        parts.append(columns(own, share))
                        # The smallest set that can link with this one has share * n / 100 n-grams, rounded up.
                        spare.append(0 if blocks else -(-share * len(own) // 100) // SPARE)
                        waiting += len(parts[-1])
                if waiting >= PACKED:
                    yield packed(ids, parts, spare)
                    ids, parts, spare, waiting = [], [], [], 0
        if waiting:
            yield packed(ids, parts, spare)

    def packed(ids: list[int], parts: list[np.ndarray], spare: list[int]) -> pa.RecordBatch:
        lengths, hashes = [len(p) for p in parts], np.concatenate(parts)
        # With the group, 48 bits tell n-grams apart.
        return _packed(hashes, groups, np.repeat(np.array(ids, np.int64), lengths),
                       _mix(hashes) & np.uint64((1 << 48) - 1), np.repeat(np.array(spare, np.int64), lengths))

    def shared(key: tuple, rows: pa.Table) -> pa.Table:
        ids, hashes, spare = _unpacked(rows)
        order = np.lexsort((ids, hashes))
        ids, spare = ids[order], spare[order]
        _, starts, times = np.unique(hashes[order], return_index=True, return_counts=True)
        several, lead = np.repeat(times > 1, times), np.repeat(ids[starts], times)
        # The most common come first. Places in all groups are put in one order, the same for all documents.
        place = np.empty(len(times), np.int64)
        place[np.argsort(-times, kind="stable")] = np.arange(len(times)) * groups + key[0].as_py()
        place = np.repeat(place, times)
        return pa.Table.from_batches([_packed(ids[several], groups, *(c[several] for c in (ids, place, lead, spare)))])

    def rarest(rows: pa.Table) -> pa.Table:
        ids, place, lead, spare = _unpacked(rows)
        order = np.lexsort((place, ids))
        ids, lead, spare = ids[order], lead[order], spare[order]
        _, starts, counts = np.unique(ids, return_index=True, return_counts=True)
        kept = np.arange(len(ids)) - np.repeat(starts, counts) >= spare
        return _edges(lead[kept], ids[kept])

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(deal, "group long, c0 binary, c1 binary, c2 binary")
            .groupBy("group").applyInArrow(shared, "group long, c0 binary, c1 binary, c2 binary, c3 binary")
            .groupBy("group").applyInArrow(rarest, "a long, b long"))


def _split(rows: DataFrame, column: str, ids: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` may be in ``ids`` (one column), and those where it surely isn't.

    Joins that need few of many texts then shuffle little more than those. A filter of
    bounded size, written to ``path``, tells them apart: one bit for each hash of an id.
    """
    bits = min(MOST_BITS, 1 << max(10, (16 * ids.count()).bit_length()))
    place = lambda c: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(bits))
    (ids.select(place(ids.columns[0]).alias("place")).groupBy(F.expr("place div 64").alias("word"))
     .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("mask")).write.parquet(path))
    words = F.broadcast(rows.sparkSession.read.parquet(path))
    own = rows.select(F.struct(*rows.columns).alias("row"), place(column).alias("place"))
    marked = own.join(words, F.expr("place div 64") == F.col("word"), "left")
    hit = F.coalesce(F.expr("shiftright(mask, int(place % 64)) & 1") == 1, F.lit(False))
    return marked.where(hit).select("row.*"), marked.where(~hit).select("row.*")


def linked(first: list[np.ndarray], second: list[np.ndarray], share: int = SHARE) -> np.ndarray:
    """Which sets of ``first`` and ``second`` are linked: a blocked product of their incidence matrices."""
    sizes = [np.array([len(s) for s in side]) for side in (first, second)]
    small, large = np.minimum.outer(*sizes), np.maximum.outer(*sizes)
    possible = 100 * small >= share * large
    if not possible.any():
        return possible
    columns, counts = np.unique(np.concatenate([*first, *second]), return_counts=True)
    columns = columns[counts > 1]
    entries = []
    for side, lengths in zip((first, second), sizes):
        values, rows = np.concatenate(side), np.repeat(np.arange(len(side)), lengths)
        places = np.searchsorted(columns, values)
        shared = places < len(columns)
        shared[shared] = columns[places[shared]] == values[shared]
        order = np.argsort(places[shared], kind="stable")
        entries.append((rows[shared][order], places[shared][order]))
    overlap = np.zeros(possible.shape, np.float32)
    for start in range(0, len(columns), COLUMNS):
        blocks = []
        for side, (rows, places) in zip((first, second), entries):
            part = slice(*np.searchsorted(places, [start, start + COLUMNS]))
            block = np.zeros((len(side), COLUMNS), np.float32)
            block[rows[part], places[part] - start] = 1
            blocks.append(block)
        overlap += blocks[0] @ blocks[1].T
    overlap = overlap.astype(np.int64)
    return possible & (100 * overlap >= share * (small + large - overlap))


def _forest(links: np.ndarray, first: np.ndarray, second: np.ndarray) -> dict[int, int]:
    """For each document its smallest one in the graph of these ``links``."""
    parent = {int(d): int(d) for d in (*first, *second)}

    def root(d: int) -> int:
        while parent[d] != d:
            parent[d] = d = parent[parent[d]]
        return d

    for i, j in zip(*np.nonzero(links)):
        a, b = sorted((root(int(first[i])), root(int(second[j]))))
        parent[b] = a
    return {d: root(d) for d in parent}


def _multiply(size: int, share: int):
    """Multiply two row blocks of a family; per document its links and the smallest document it leads to."""
    def multiply(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iat[0], rows["high"].iat[0]
        sides = [rows[rows["block"] == b] for b in (low, high)]
        sets = [list(shingle_sets(side["text"].tolist(), size)) for side in (sides if low != high else sides[:1])]
        links = linked(sets[0], sets[-1], share) if all(map(len, sides)) else np.zeros(tuple(map(len, sides)), bool)
        if low == high:
            np.fill_diagonal(links, False)
        ids, copies = ([side[c].to_numpy() for side in sides] for c in ("doc_id", "copies"))
        found = [(ids[0], links @ copies[1])] + ([(ids[1], links.T @ copies[0])] if low != high else [])
        leads = _forest(links, *ids)
        return pd.DataFrame({"doc_id": np.concatenate([d for d, _ in found]),
                             "leads_to": [leads[int(d)] for own, _ in found for d in own],
                             "links": np.concatenate([n for _, n in found]).astype(np.int64)})
    return multiply


def similarity_classes(docs: DataFrame, path: str, size: int = 3, share: int = SHARE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_shingles, component_id and n_links.

    Documents are linked when their sets of ``size``-word n-grams overlap by at least
    ``share`` hundredths of their union; ``share`` is 50 or more.
    component_id is the smallest doc_id that links lead to, the document's own if there
    are none; n_links counts the documents linked directly. Equal sets are compared once
    for all their documents. A text without words links with nothing. Rows that share a
    doc_id are taken for one document; a row without one has no component. Other columns
    are not read. Intermediate tables are written below ``path``.
    """
    spark = docs.sparkSession
    _describe(docs, size).write.parquet(f"{path}/sets")
    sets = read_written(spark, f"{path}/sets", _SETS)
    key = ["n_shingles", "set_a", "set_b"]

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    classes = kept(sets.where("n_shingles > 0 and doc_id is not null").groupBy(key)
                   .agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("copies")), "classes")

    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    families = connected_components(_meetings(docs, size, share, total // GROUP + 1), f"{path}/families")

    members = classes.join(families, classes["head"] == families["node"]).select(
        F.col("head").alias("doc_id"), "copies", F.col("component").alias("family"))
    members = kept(members, "members")
    sized = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / ROWS).cast("int").alias("blocks"),
                                          F.count(F.lit(1)).alias("heads")).where("heads > 1").drop("heads")
    members = kept(members.join(kept(sized, "sized"), "family").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")), "blocked")
    # A document goes to every pair of row blocks that has its own.
    texts, _ = _split(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", members.select("doc_id"), f"{path}/compared")
    pairs = (texts.join(members, "doc_id")
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("doc_id", "text", "copies", "family", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    found = kept(pairs.groupBy("family", "low", "high").applyInPandas(
        _multiply(size, share), "doc_id long, leads_to long, links long"), "links")
    joined = connected_components(found.select(F.col("leads_to").alias("a"), F.col("doc_id").alias("b")), f"{path}/joined")

    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    labels = kept(classes.join(joined, classes["head"] == joined["node"], "left")
                  .join(links, classes["head"] == links["doc_id"], "left")
                  .select(*key, F.coalesce("component", "head").alias("component_id"),
                          (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
                  .where("n_links > 0"), "labels")
    return sets.select("doc_id", *key).join(labels, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def join_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Link all documents that share nine tenths of their three-word shingles."""
    return similarity_classes(spark.read.parquet(f"{folder}/documents.parquet"), new_work_path(spark, "ngram-join"))


def _without(rows: DataFrame, column: str, found: DataFrame, path: str) -> DataFrame:
    """``rows`` but those whose ``column`` is a doc_id in ``found`` that has a smaller one in its component."""
    found.where("component_id < doc_id").select(F.col("doc_id").alias("copy")).write.parquet(f"{path}/copies")
    copies = rows.sparkSession.read.parquet(f"{path}/copies")
    maybe, others = _split(rows, column, copies, f"{path}/dropped")
    return others.unionByName(maybe.join(copies, maybe[column] == copies["copy"], "left_anti"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without near copies of one with a smaller doc_id, directly or through others.

    Near copies share four fifths of their five-word n-grams. Rows that share a doc_id or
    have none are documents of their own: of equal ones the first stays, and one without
    a doc_id comes after all others. Texts without words are copies of nothing and stay.
    """
    path, used = new_work_path(spark, "ngram-join"), ("doc_id", "text")
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return _without(docs, "doc_id", similarity_classes(docs, path, size=5, share=80), path)
    # Numbered in the order of doc_id, and written so that the numbers stay.
    rows = set_aside(docs, *used).orderBy(F.col("doc_id").asc_nulls_last()).withColumn("row", F.monotonically_increasing_id())
    rows.write.parquet(f"{path}/numbered")
    rows = read_written(spark, f"{path}/numbered", rows.schema)
    found = similarity_classes(rows.select(F.col("row").alias("doc_id"), "text"), f"{path}/classes", size=5, share=80)
    return put_back(_without(rows, "row", found, path), docs.columns, *used)
