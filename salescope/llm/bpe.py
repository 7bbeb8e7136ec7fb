"""Byte-level BPE: every distinct word of the corpus is encoded once.

Texts are cut at the white space that a split pattern never crosses. Each block of
documents keeps its texts as positions in a list of distinct words; the words alone are
shuffled to one place per word, encoded there, and their ids return to the blocks, where
each text is put together by position. Decoding looks up every id's bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern that the public rank files are used with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS_AT_ONCE = 500  # texts whose ids are decoded and digested together
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # what \s matches in it
WORD = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token and id per line)."""
    lines = spark.read.text(path if "://" in path else f"file://{path}").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (line[0].split() for line in lines if line[0])}


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers byte place by byte place, which compresses small ones well."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _block(batch: pa.RecordBatch, nth: int, buckets: int) -> tuple[dict, np.ndarray, list[int], list[list[str]]]:
    """A block's name, its texts as word numbers, their sizes, and its words per bucket.

    Word number n is the (n // buckets)th of bucket n % buckets; frequent words come first.
    """
    numbering = defaultdict(count().__next__)
    parts, content = [np.zeros(0, np.uint32)], xxhash.xxh3_64()
    for text in batch["text"]:
        own = WORD.findall(text.as_py() or "")
        parts.append(np.fromiter(map(numbering.__getitem__, own), np.uint32, len(own)))
        content.update(parts[-1][-3:].tobytes())
    seen, words = np.concatenate(parts), list(numbering)
    bucket = np.fromiter((xxhash.xxh3_64_intdigest(w) % buckets for w in words), np.int64, len(words))
    order = np.lexsort((-np.bincount(seen, minlength=len(words)), bucket))
    sizes = np.bincount(bucket, minlength=buckets)
    starts = np.cumsum(sizes) - sizes
    number = np.zeros(len(words), np.uint32)
    number[order] = (np.arange(len(words)) - starts[bucket[order]]) * buckets + bucket[order]
    own = [[words[i] for i in order[at:at + n]] for at, n in zip(starts, sizes)]
    name = {"block": TaskContext.get().partitionId() << 32 | nth, "content": content.intdigest() >> 1}
    return name, number[seen], list(map(len, parts[1:])), own


def _word_lists(docs: DataFrame, buckets: int) -> DataFrame:
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nth, batch in enumerate(batches):
            name, _, _, own = _block(batch, nth, buckets)
            rows = [name | {"bucket": i, "words": words} for i, words in enumerate(own) if words]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("block", pa.int64()), ("content", pa.int64()), ("bucket", pa.int32()), ("words", pa.list_(pa.string()))]))

    return docs.mapInArrow(lists, "block long, content long, bucket int, words array<string>")


def _positions(docs: DataFrame, buckets: int) -> DataFrame:
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nth, batch in enumerate(batches):
            name, numbers, sizes, _ = _block(batch, nth, buckets)
            row = name | {"doc_ids": batch["doc_id"].to_pylist(), "sizes": sizes, "positions": _packed(numbers)}
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("block", pa.int64()), ("content", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("sizes", pa.list_(pa.int32())), ("positions", pa.binary())]))

    return docs.mapInArrow(numbered, "block long, content long, doc_ids array<long>, sizes array<int>, positions binary")


def _reassembled(texts: pa.Table, words: pa.Table, buckets: int) -> pa.Table:
    """The ids of a block's documents from their word positions and the words' ids."""
    if len(texts) != 1 or set(words["content"].to_pylist()) - set(texts["content"].to_pylist()):
        raise RuntimeError("the documents changed between two reads; store them before encoding")
    row = texts.to_pylist()[0]
    ids, lengths, first = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], np.zeros(buckets, np.int64)
    for own in words.to_pylist():
        first[own["bucket"]] = sum(map(len, lengths))
        ids.append(_unpacked(own["ids"]).astype(np.int32))
        lengths.append(_unpacked(own["lengths"]).astype(np.int64))
    flat, length = np.concatenate(ids), np.concatenate(lengths)
    starts = np.cumsum(length) - length
    numbers, at, out = _unpacked(row["positions"]), 0, []
    for size in row["sizes"]:
        own = numbers[at:at + size].astype(np.int64)
        own = first[own % buckets] + own // buckets
        ends = np.cumsum(length[own])
        out.append(flat[np.repeat(starts[own] - ends + length[own], length[own]) + np.arange(ends[-1] if size else 0)])
        at += size
    offsets = np.append(0, np.cumsum(list(map(len, out)))).astype(np.int32)
    return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "ids": pa.ListArray.from_arrays(
        pa.array(offsets), pa.array(np.concatenate([*out, np.zeros(0, np.int32)])))})


def encode(docs: DataFrame, ranks: dict[bytes, int], buckets: int | None = None,
           then: Callable[[pa.Table], pa.Table] | None = None, schema: str = "doc_id long, ids array<int>") -> DataFrame:
    """(doc_id, ids) per row of ``docs`` (doc_id, text): the text's token ids in order.

    Special tokens are ordinary text. Null and empty texts have no ids; repeated rows and
    null doc_ids stay; an empty table gives an empty one. ``docs`` is read twice and must
    be a stored table. ``buckets`` (by default the number of shuffle partitions) says over
    how many tasks the distinct words are spread. ``then`` turns each table of doc_id and
    ids into one of ``schema`` right where it is made, for results smaller than the ids.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(ranks)

    def encoded(table: pa.Table) -> pa.Table:
        encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        lists = table["words"].combine_chunks()
        words = lists.flatten().dictionary_encode()
        ids = pa.array([encoding.encode_ordinary(word) for word in words.dictionary.to_pylist()], pa.list_(pa.int32()))
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)).tolist()
        own = [ids.take(words.indices[i:j]) for i, j in zip([0, *ends], ends)]
        return table.drop_columns("words") \
            .append_column("ids", pa.array([_packed(part.flatten().to_numpy()) for part in own], pa.binary())) \
            .append_column("lengths", pa.array([_packed(part.value_lengths().to_numpy()) for part in own], pa.binary()))

    def put_together(texts: pa.Table, words: pa.Table) -> pa.Table:
        table = _reassembled(texts, words, buckets)
        return then(table) if then else table

    words = _word_lists(docs, buckets).groupBy("bucket") \
        .applyInArrow(encoded, "block long, content long, bucket int, ids binary, lengths binary")
    return _positions(docs, buckets).groupBy("block").cogroup(words.groupBy("block")).applyInArrow(put_together, schema)


def _token_bytes(ranks: dict[bytes, int]) -> list[bytes | None]:
    """The bytes of each token, by id."""
    by_id = {rank: token for token, rank in ranks.items()}
    return [by_id.get(i) for i in range(max(by_id, default=-1) + 1)]


def decode(lists: pa.ListArray, table: pa.Array) -> pa.Array:
    """The bytes that each list of token ids stands for, from the ``table`` of token bytes."""
    tokens = table.take(lists.flatten())  # one after another in memory, so texts are slices
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    edges = np.frombuffer(tokens.buffers()[1], np.int32)[np.append(0, ends).astype(np.int64)] \
        if len(tokens) else np.zeros(len(lists) + 1, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(edges.tobytes()),
                                                           tokens.buffers()[2] or pa.py_buffer(b"")])


def decoded(ids: Column, ranks: dict[bytes, int], spark: SparkSession) -> Column:
    """The bytes that a column of token ids stands for (null ids: no bytes)."""
    shared = spark.sparkContext.broadcast(_token_bytes(ranks))

    @F.arrow_udf("binary")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array(shared.value, pa.binary())
        for lists in batches:
            yield decode(lists, table)

    return of(ids)


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of ids and of what they decode to.

    Ids are digested as decimal numbers joined by commas.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_token_bytes(ranks))

    def sha256(values: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(v.as_buffer() or b"").hexdigest() for v in values], pa.string())

    def digests(encoded: pa.Table) -> pa.Table:
        table, parts = pa.array(shared.value, pa.binary()), []
        for at in range(0, max(1, len(encoded)), TEXTS_AT_ONCE):
            part = encoded.slice(at, TEXTS_AT_ONCE)
            lists = part["ids"].combine_chunks()
            sizes = lists.value_lengths()
            edges = pa.array(np.append(0, np.cumsum(sizes.to_numpy())), pa.int32())
            numbers = pc.binary_join(pa.ListArray.from_arrays(edges, lists.flatten().cast(pa.string())), ",")
            parts.append(pa.table({"doc_id": part["doc_id"], "n_tokens": sizes.cast(pa.int64()),
                                   "ids_sha256": sha256(numbers), "decoded_sha256": sha256(decode(lists, table))}))
        return pa.concat_tables(parts)

    return encode(docs, ranks, then=digests,
                  schema="doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
