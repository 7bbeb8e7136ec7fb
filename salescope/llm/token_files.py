"""Token files: documents' token ids, entropy-coded in blocks that decode independently.

The files at a path are Parquet tables: ``frequencies`` holds one table of id frequencies
for all blocks, ``blocks`` a row per block of whole documents in ascending doc_id order.
Ids are coded by a range asymmetric numeral system with ``LANES`` interleaved 64-bit
states. Every ``STRETCH`` ids a checkpoint starts anew: it holds the states, the place of
its first 32-bit word and a checksum of its ids, so stretches are decoded side by side.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.session import stage

SCALE_BITS = 20  # frequencies add up to 2 ** SCALE_BITS
LANES = 64
STRETCH = LANES * 256
BLOCK_IDS = 32 * STRETCH  # a block ends with the document that reaches this many ids
LOWEST = np.uint64(1 << 31)  # states stay in [2 ** 31, 2 ** 63)
HALF = np.uint64(32)
BLOCK = pa.schema([
    ("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
    ("checkpoints", pa.list_(pa.struct([("at", pa.int32()), ("states", pa.binary()), ("checksum", pa.int64())]))),
    ("words", pa.binary())])
BLOCK_DDL = ("part int, first long, doc_ids array<long>, sizes array<int>, "
             "checkpoints array<struct<at: int, states: binary, checksum: long>>, words binary")

TEXTS_AT_ONCE = 5000
WORDS_AT_ONCE = 200
REMEMBERED = 300_000  # pieces whose ids a Python worker keeps; all others are encoded again
BYTE_PLACES = np.arange(0, 32, 8, dtype=np.uint32)[:, None]
# What a byte of UTF-8 text may be, as flags. MAY_BE_SPACE: white space or what may begin it.
# LATIN_1 followed by LATIN_2 is a letter from \u00c0 to \u00ff.
SPACE, BREAK, LETTER, ENDS_WORD, PRINTED, MAY_BE_SPACE, LATIN_1, LATIN_2 = (1 << i for i in range(8))
LETTERS = {*range(65, 91), *range(97, 123)}
MEMBERS = {SPACE: {32}, BREAK: {10}, LETTER: LETTERS, ENDS_WORD: {*range(128)} - LETTERS, PRINTED: {*range(33, 127)},
           MAY_BE_SPACE: {*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3},
           LATIN_1: {0xC3}, LATIN_2: {*range(0x80, 0xC0)} - {0x97, 0xB7}}
KINDS = bytes(sum(flag for flag, members in MEMBERS.items() if byte in members) for byte in range(256))
WORD = "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+$"  # not split before merging


def _byte_letters() -> np.ndarray:
    """The character that stands for each byte in byte-level vocabularies; a line break stays itself."""
    letters = np.arange(256, dtype="<u4")
    unprinted = np.flatnonzero(~np.isin(letters, [*range(33, 127), *range(161, 173), *range(174, 256)]))
    letters[unprinted] = 256 + np.arange(len(unprinted))
    letters[10] = 10
    return letters


class _Encoder:
    """A tokenizer, and the ids that it gave to pieces of text before."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # Words are merged many at a time. No merge has the line break between them, which gets an id of its own.
        parts = json.loads(definition)
        model = parts["model"]
        self.between = model["vocab"]["\n"] = max(model["vocab"].values(), default=-1) + 1
        alone = {"type": "Split", "pattern": {"String": "\n"}, "behavior": "Isolated", "invert": False}
        self.merger = Tokenizer.from_str(json.dumps({
            "version": parts["version"], "added_tokens": [], "model": model,
            "pre_tokenizer": alone if model.get("ignore_merges") else None}))  # whole words may be looked up first
        self.byte_letters = _byte_letters()
        self.known: dict[str, int] = {}  # the place of a piece in ``sizes``
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _ids(self, tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has."""
        texts = ["\n".join([*words[i:i + WORDS_AT_ONCE], ""]).encode() for i in range(0, len(words), WORDS_AT_ONCE)]
        texts = [self.byte_letters[np.frombuffer(t, np.uint8)].tobytes().decode("utf-32-le") for t in texts]
        ids = np.concatenate([np.zeros(0, np.uint32), *self._ids(self.merger, texts)])
        last = ids == self.between
        return ids[~last], np.diff(np.flatnonzero(last), prepend=-1) - 1

    def encode(self, pieces: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of distinct pieces."""
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        places = np.fromiter(map(self.known.get, texts, itertools.repeat(-1)), np.int64, len(texts))
        new = places < 0
        word = pc.match_substring_regex(pieces, WORD).to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(new & word), np.flatnonzero(new & ~word)])
        places[order] = len(self.known) + np.arange(len(order))
        unknown, n_words = [texts[i] for i in order.tolist()], np.count_nonzero(new & word)
        ids, sizes = self._merged(unknown[:n_words])
        others = self._ids(self.tokenizer, unknown[n_words:])
        ids = np.concatenate([self.ids, ids, *others])
        sizes = np.concatenate([self.sizes, sizes, np.array([*map(len, others)], np.int64)])
        if len(self.known) < REMEMBERED:
            self.known.update(zip(unknown, range(len(self.known), len(sizes))))
            self.ids, self.sizes = ids, sizes
        return _binary(ids, sizes).take(pa.array(places))


@functools.lru_cache(1)
def _encoder(definition: str) -> _Encoder:
    """The encoder that a Python worker keeps."""
    return _Encoder(definition)


def _binary(ids: np.ndarray, sizes: np.ndarray) -> pa.LargeBinaryArray:
    """``ids`` as one value for each of ``sizes``."""
    edges = np.append(0, 4 * np.cumsum(sizes, dtype=np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(edges), pa.py_buffer(ids)])


def _pieces(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All texts cut where words begin and end, and where each text's pieces begin.

    Byte-level tokenizers split before the space that begins a word, after a word, and after
    a single line break, so no token crosses a cut. Only letters up to \u00ff are known as such
    here; other words stay with what is beside them.
    """
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    text = memoryview(texts.buffers()[2] or b"")[edges[0]:edges[-1]]
    kinds = np.frombuffer(bytes(text).translate(KINDS), np.uint8)

    def are(kind: int) -> np.ndarray:
        return kinds & kind != 0

    letter, latin = are(LETTER), are(LATIN_1)[:-1] & are(LATIN_2)[1:]
    letter[:-1] |= latin
    letter[1:] |= latin
    cut = np.zeros(len(kinds) + 1, bool)
    cut[:-2] = are(SPACE)[:-1] & ~are(MAY_BE_SPACE)[1:]
    cut[1:-1] |= letter[:-1] & are(ENDS_WORD)[1:]
    cut[2:-1] |= are(PRINTED)[:-2] & are(BREAK)[1:-1] & letter[2:]
    cut[edges - edges[0]] = True
    at = (np.flatnonzero(cut) + edges[0]).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.string(), len(at) - 1, [None, pa.py_buffer(at), texts.buffers()[2]])
    return pieces, np.searchsorted(at, edges)


def _encoded(texts: pa.StringArray, definition: str) -> list[np.ndarray]:
    """Token ids of each text; every distinct piece is encoded once."""
    pieces, edges = _pieces(texts)
    numbered = pieces.dictionary_encode()
    found = _encoder(definition).encode(numbered.dictionary).take(numbered.indices)
    ends = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1] // 4
    return np.split(np.frombuffer(found.buffers()[2] or b"", np.uint32)[:ends[-1]], ends[edges[1:-1]])


@functools.lru_cache(1)
def _compression() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(1), zstandard.ZstdDecompressor()


def packed(ids: np.ndarray) -> bytes:
    """Ids as compressed 32-bit numbers, byte place by byte place."""
    return _compression()[0].compress((ids.astype(np.uint32) >> BYTE_PLACES).astype(np.uint8).tobytes())


def unpacked(ids: bytes) -> np.ndarray:
    return np.frombuffer(_compression()[1].decompress(ids), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def token_ids(text: Column, definition: str, end: int | None = None) -> Column:
    """The :func:`packed` token ids of a text column, each followed by id ``end`` if given.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Strings of special tokens
    are ordinary text; null and empty texts have no ids but the end.
    """
    last = [] if end is None else [end]

    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.array([packed(np.append(ids, np.array(last, np.uint32)))
                         for i in range(0, len(texts), TEXTS_AT_ONCE)
                         for ids in _encoded(texts.slice(i, TEXTS_AT_ONCE), definition)], pa.binary())

    return of(text)


def scaled(counts: dict[int, int]) -> dict[int, int]:
    """Frequencies of at least 1 in proportion to ``counts``, adding up to 2 ** SCALE_BITS."""
    free = (1 << SCALE_BITS) - len(counts)
    if free < 0:
        raise ValueError(f"at most {1 << SCALE_BITS} different ids can be coded")
    total = sum(counts.values())
    shares = {i: 1 + n * free // total for i, n in counts.items()}
    if shares:
        shares[max(counts, key=lambda i: (counts[i], i))] += (1 << SCALE_BITS) - sum(shares.values())
    return shares


class Coder:
    """Codes stretches of ids by shared frequencies, as many side by side as are given."""

    def __init__(self, frequencies: dict[int, int]) -> None:
        self.ids = np.array(sorted(frequencies), np.int64)
        self.sizes = np.array([frequencies[i] for i in self.ids.tolist()], np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.filler = int(np.argmax(self.sizes)) if len(self.ids) else 0

    @functools.cached_property
    def ranks(self) -> np.ndarray:
        """The place of each id in ``ids``."""
        ranks = np.zeros(int(self.ids.max(initial=-1)) + 1, np.int32)
        ranks[self.ids] = np.arange(len(self.ids))
        return ranks

    @functools.cached_property
    def at_slot(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """States and words of each stretch of ``ids`` (stretches x steps x lanes of ranks in the table)."""
        ids = ids.transpose(1, 0, 2)
        sizes, starts = self.sizes[ids], self.starts[ids]
        state = np.full(ids.shape[1:], LOWEST)
        given, words = np.zeros(ids.shape, bool), np.zeros(ids.shape, np.uint32)
        for step in range(len(ids) - 1, -1, -1):
            size = sizes[step]
            words[step] = state  # the low half
            full = np.greater_equal(state, size << np.uint64(63 - SCALE_BITS), out=given[step])
            np.right_shift(state, HALF, out=state, where=full)
            times = state // size
            state = (times << np.uint64(SCALE_BITS)) + (state - times * size) + starts[step]
        words, given = words.transpose(1, 0, 2), given.transpose(1, 0, 2)
        return [s.astype("<u8").tobytes() for s in state], [w[g].astype("<u4").tobytes() for w, g in zip(words, given)]

    def decode(self, states: np.ndarray, at: np.ndarray, words: np.ndarray, steps: int) -> np.ndarray:
        """Stretches x ``steps`` x lanes of ids, from each stretch's states and the place of its first word."""
        ranks = np.zeros((steps, len(states), LANES), np.int32)
        mask, words = np.uint64((1 << SCALE_BITS) - 1), np.append(words, np.uint32(0)).astype(np.uint64)
        last = at[:, None] - 1  # the word that each stretch took last
        for step in range(steps):
            slot = states & mask
            rank = ranks[step] = self.at_slot.take(slot.view(np.int64))
            states = self.sizes.take(rank) * (states >> np.uint64(SCALE_BITS)) + slot - self.starts.take(rank)
            low = states < LOWEST
            taken = last + np.cumsum(low, axis=1)
            states = np.where(low, states << HALF | words.take(taken), states)
            last = taken[:, -1:]
        return self.ids[ranks.transpose(1, 0, 2)]


def _cut(ids: np.ndarray, filler: int) -> list[np.ndarray]:
    """``ids`` as full stretches and a shorter last one, whose last step is filled up."""
    whole = len(ids) // STRETCH * STRETCH
    rest = ids[whole:]
    rest = np.append(rest, np.full(-len(rest) % LANES, filler, ids.dtype))
    return [part.reshape(-1, steps, LANES) for part, steps in ((ids[:whole], STRETCH // LANES), (rest, len(rest) // LANES))
            if len(part)]


def encode_block(ids: np.ndarray, coder: Coder) -> dict:
    """``checkpoints`` and ``words`` of a block of ids."""
    states, words = [], []
    for part in _cut(coder.ranks[ids], coder.filler):
        for kept, made in zip((states, words), coder.encode(part)):
            kept.extend(made)
    at = np.cumsum([0, *map(len, words)]) // 4
    sums = [zlib.crc32(ids[i:i + STRETCH].astype("<u4").tobytes()) for i in range(0, len(ids), STRETCH)]
    return {"checkpoints": [{"at": int(a), "states": s, "checksum": c} for a, s, c in zip(at, states, sums)],
            "words": b"".join(words)}


def decode_block(block: dict, size: int, coder: Coder) -> np.ndarray:
    """The ``size`` ids of a block; raises if a stretch does not match its checksum."""
    marks, words = block["checkpoints"], np.frombuffer(block["words"], "<u4")
    states = np.frombuffer(b"".join(m["states"] for m in marks), "<u8").reshape(-1, LANES)
    at, whole = np.array([m["at"] for m in marks], np.int64), size // STRETCH
    parts = [coder.decode(states[i:j], at[i:j], words, steps).ravel()
             for i, j, steps in ((0, whole, STRETCH // LANES), (whole, len(marks), -(-(size % STRETCH) // LANES))) if i < j]
    ids = np.concatenate([*parts, np.zeros(0, np.int32)])[:size].astype("<u4")
    for i, mark in enumerate(marks):
        if zlib.crc32(ids[i * STRETCH:(i + 1) * STRETCH].tobytes()) != mark["checksum"]:
            raise ValueError(f"damaged token block: stretch {i} does not match its checksum")
    return ids


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in a batch of packed ids."""
    for batch in batches:
        sizes = np.bincount(np.concatenate([unpacked(i.as_py()) for i in batch["ids"]]))
        ids = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(sizes[ids])], ["id", "n"])


def write(tokens: DataFrame, path: str) -> None:
    """Write ``tokens`` (doc_id, packed ids) to token files at ``path``, in doc_id order.

    ``tokens`` is read several times and must be a stored table without null ids. Null doc_ids
    come first; repeated ones stay, ordered by their packed ids.
    """
    spark = tokens.sparkSession
    counts = tokens.select("ids").mapInArrow(_counts, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    frequencies = scaled({row["id"]: row["n"] for row in counts.collect()})  # at most the vocabulary
    spark.createDataFrame(list(frequencies.items()), "id int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, first = Coder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def block() -> pa.RecordBatch:
            row = {"part": part, "first": first, "doc_ids": doc_ids, "sizes": list(map(len, held))}
            return pa.RecordBatch.from_pylist([row | encode_block(np.concatenate(held), coder)], BLOCK)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"]):
                doc_ids.append(doc_id.as_py())
                held.append(unpacked(ids.as_py()))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    first, doc_ids, held, size = first + size, [], [], 0
        if held:
            yield block()

    tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids") \
        .mapInArrow(blocks, BLOCK_DDL).write.parquet(f"{path}/blocks")


def read(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the token files at ``path``.

    ``ids`` are little-endian 32-bit numbers, ``start`` counts the ids of all documents before.
    """
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    stored = spark.read.schema(BLOCK_DDL).parquet(f"{path}/blocks")
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before, total = {}, 0  # a number per file
    for part, size in sizes.orderBy("part").collect():
        before[part], total = total, total + size
    shared = spark.sparkContext.broadcast(({row["id"]: row["frequency"] for row in rows}, before))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies, before = shared.value
        coder = Coder(frequencies)
        for batch in batches:
            for block in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                ends = np.cumsum(block["sizes"], dtype=np.int64)
                ids = decode_block(block, int(ends[-1]), coder)
                edges = pa.array(np.append(0, 4 * ends), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()), pa.array(before[block["part"]] + block["first"] + ends - block["sizes"]),
                    pa.Array.from_buffers(pa.binary(), len(ends), [None, edges.buffers()[1], pa.py_buffer(ids.tobytes())])],
                    ["doc_id", "start", "ids"])

    return stored.mapInArrow(documents, "doc_id long, start long, ids binary")


def write_texts(docs: DataFrame, definition: str, path: str, end: int | None = None) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to token files at ``path``.

    See :func:`token_ids` for ``definition`` and ``end``. Other columns are ignored, null
    texts are empty, and an empty table gives files without documents.
    """
    write(stage(docs.select("doc_id", token_ids(F.col("text"), definition, end).alias("ids")), "token-ids"), path)
