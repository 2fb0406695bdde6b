"""Byte-level BPE: texts to token ids and back, as folds over byte arrays.

A text is split into words by a pattern. A word starts as its bytes; of all
neighbouring tokens the pair of the lowest rank is merged, again and again, until no
pair has a rank. Words recur, so a block of documents is first brought into a list of
distinct words and places in it, each word with the tokens whose bytes stand in it: no
others can arise there. Only the distinct words are folded, over these tokens in order
of rank, all in Spark's own functions, with the merges as a literal.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waivra.llm.columns import computed

#: Splits a text into words, each encoded by itself; the rank files were made with it.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(WORD_PATTERN)
#: White space as the pattern knows it.
_SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A space beside another white space or at the end, where it may not begin a word.
_ODD_SPACE = rf" {_SPACE}|{_SPACE} | \z"
#: Characters of text whose distinct words are listed together. A longer text is a block of its own.
BLOCK = 8_000_000
#: In a word that is being merged, a token is one character: this one and as many further as its id.
FIRST = 0x10000
_BLOCKS = ("words array<struct<spelled: string, tokens: array<int>>>, "
           "docs array<struct<doc_id: bigint, places: array<int>>>")


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file with lines of base64 and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """The two tokens that ``token`` is merged from in the end."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        first = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[first:first + 2] = [parts[first] + parts[first + 1]]
    return ranks[parts[0]], ranks[parts[1]]


@lru_cache(maxsize=2)
def _merges(path: str) -> str:
    """For every id the two characters that are merged into it, or nothing for a byte, and its own."""
    ranks = read_ranks(path)
    merges = [("", "")] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        parts = last_merge(token, ranks) if len(token) > 1 else ()
        merges[rank] = "".join(chr(FIRST + part) for part in parts), chr(FIRST + rank)
    return json.dumps([{"parts": parts, "whole": whole} for parts, whole in merges], separators=(",", ":"))


@lru_cache(maxsize=2)
def _openings(path: str) -> tuple[pa.Array, np.ndarray]:
    """What tokens begin with, from two bytes on, by length, and the id of each that is a token, or else -1.

    An opening is written as the number of the opening without its last byte, times 256,
    plus that byte. Numbers below 256 are the single bytes; the openings follow in order.
    """
    ranks = read_ranks(path)
    openings = sorted({token[:stop] for token in ranks for stop in range(2, len(token) + 1)}, key=lambda o: (len(o), o))
    numbers = {bytes([b]): b for b in range(256)} | {o: 256 + i for i, o in enumerate(openings)}
    return (pa.array([numbers[o[:-1]] * 256 + o[-1] for o in openings], pa.int64()),
            np.array([ranks.get(o, -1) for o in openings], np.int64))


def tokens_within(data: np.ndarray, bounds: np.ndarray, path: str) -> pa.ListArray:
    """Ids of all tokens of two bytes and more that stand anywhere in each word, the lowest first.

    ``data`` has the bytes of all words and ``bounds`` where each begins, and the end.
    """
    openings, ids = _openings(path)
    word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    last, number, found = np.arange(len(data)), data.astype(np.int64), [np.zeros(0, np.int64)]
    while len(last):
        longer = last + 1 < bounds[word[last] + 1]
        last, number = last[longer] + 1, number[longer]
        place = pc.fill_null(pc.index_in(pa.array(number * 256 + data[last]), openings), -1).to_numpy()
        last, place = last[place >= 0], place[place >= 0]
        number, token = place.astype(np.int64) + 256, ids[place]
        found.append((word[last] << 32 | token)[token >= 0])
    pairs = np.sort(np.concatenate(found))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return _lists(pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(len(bounds))))


def _lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values).cast(pa.int32()))


def merged(word: Column, path: str) -> Column:
    """The ids of a word (spelled, tokens), by the ranks in the file ``path``.

    Each token in turn is put in all places of its two parts, from the left. That equals
    merging the lowest pair again and again, as a trained token never ranks below its own
    parts: once its turn is over, no new place for it comes up.
    """
    merges = F.from_json(F.lit(_merges(path)), "array<struct<parts: string, whole: string>>")
    return F.aggregate(
        F.transform(word["tokens"], lambda t: merges[t]), word["spelled"],
        lambda now, merge: F.replace(now, merge["parts"], merge["whole"]),
        lambda end: F.transform(F.split(end, ""), lambda token: F.ascii(token) - FIRST))


def _list_places(texts: pa.Array) -> tuple[pa.StringArray, pa.ListArray]:
    """The distinct words of all ``texts``, and for each text the places of its words among them."""
    # A single space between other characters always begins a word.
    odd = pc.match_substring_regex(texts, _ODD_SPACE)
    split = pc.split_pattern(pc.if_else(odd, "", texts), " ")
    bounds, pieces = split.offsets.to_numpy(), split.flatten().dictionary_encode()
    firsts = pc.if_else(odd, texts, pc.list_element(split, 0)).to_pylist()
    at = pieces.indices.to_numpy().copy()
    at[bounds[:-1]] = np.arange(len(firsts)) + len(pieces.dictionary)
    later = (f" {piece}" for piece in pieces.dictionary.to_numpy(zero_copy_only=False))
    words = [_SPLIT.findall(piece) for piece in chain(later, firsts)]
    distinct = pa.array(chain.from_iterable(words), pa.string()).dictionary_encode()
    places = _lists(distinct.indices, np.cumsum([0, *map(len, words)])).take(pa.array(at))
    return distinct.dictionary, _lists(places.flatten(), places.offsets.to_numpy()[bounds])


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of documents, in blocks of about ``BLOCK`` characters."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= BLOCK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _list_words(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(path)
        # Each of these characters has four bytes in UTF-8.
        of_byte = np.frombuffer("".join(chr(FIRST + ranks[bytes([b])]) for b in range(256)).encode(), np.uint32)
        for ids, texts in _in_blocks(batches):
            words, places = _list_places(pa.array(texts, pa.string()))
            bounds = np.cumsum(np.append(0, pc.binary_length(words)))
            data = np.frombuffer("".join(words.to_numpy(zero_copy_only=False)).encode(), np.uint8)
            spelled = pa.StringArray.from_buffers(
                len(words), pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(of_byte[data]))
            words = pa.StructArray.from_arrays([spelled, tokens_within(data, bounds, path)], ["spelled", "tokens"])
            docs = pa.StructArray.from_arrays([pa.array(ids, pa.int64()), places], ["doc_id", "places"])
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in (words, docs)], ["words", "docs"])
    return listed


def encode(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and ids (array of int) of every row of ``docs`` (doc_id, text).

    ``path`` is a file of tokens and ranks in which every byte is a token. Special tokens
    in a text are ordinary text. A null or empty text has no ids; repeated rows give
    repeated rows; a null doc_id stays null; other columns are not read.
    """
    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_list_words(path), _BLOCKS)
    blocks = computed(blocks, words=F.transform("words", lambda w: merged(w, path)))
    return blocks.select(F.inline(F.transform("docs", lambda d: F.struct(
        d["doc_id"].alias("doc_id"), F.flatten(F.transform(d["places"], lambda p: F.col("words")[p])).alias("ids")))))


def decode(ids: Column, path: str) -> Column:
    """The bytes that ``ids`` stand for; an id that no token has fails."""
    tokens = {rank: token.hex() for token, rank in read_ranks(path).items()}
    pieces = F.split(F.lit(",".join(tokens.get(i, "") for i in range(max(tokens) + 1))), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: pieces[i]), ""))


def encode_documents_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of all documents and the texts they decode to, as digests; ``tokenizers`` holds the rank file."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    return encode(spark.read.parquet(f"{folder}/documents.parquet"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"))
