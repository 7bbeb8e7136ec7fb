"""Passages that repeat across documents, cut word by word.

A passage repeats if a window of MIN_WORDS successive words or more stands earlier as well.
Every window is known by its anchor, the lowest hash among the short word groups in it, so
equal windows have equal anchors wherever they stand. Neighbouring windows with one anchor
form a run. Runs are compared as a whole; only where runs of an anchor differ, as at the
ends of a passage, are their windows compared one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.session import stage

MIN_WORDS = 20   # words that a repeated passage must have to be removed
# Scripts without spaces, whose characters count as words: Chinese, Japanese and Yi; Thai, Lao, Tibetan, Burmese and Khmer.
SIGNS = "\u2e80-\u2fff\u3001-\u312f\u3190-\ua4cf\uf900-\ufaff\uff01-\uff9f\U0001b000-\U0001b2ff\U00020000-\U0003ffff"
LETTERS = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff"
WORD = re.compile(f"[^\\s{SIGNS}{LETTERS}]+|[{SIGNS}{LETTERS}]")
SHORT = [(re.compile(f"[{SIGNS}]"), 2), (re.compile(f"[{LETTERS}]"), 4)]  # characters that are as long as one word
ODD = np.uint64(0x9E3779B97F4A7C15)
RUN = pa.struct([("anchor", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])
WINDOW = pa.struct([("window", pa.int64()), ("start", pa.int32())])


def _over(values: np.ndarray, size: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``join`` over every ``size`` successive values, by joining ever wider stretches."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = join(values[:-step], values[step:])
        width += step
    return values


def _in_order(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ^ (a >> np.uint64(29))) * ODD + b


def word_hashes(text: str | None) -> np.ndarray:
    words = WORD.findall(text or "")
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _stretches(marked: np.ndarray) -> np.ndarray:
    """(start, stop) of each stretch of true values."""
    return np.flatnonzero(np.diff(marked, prepend=False, append=False)).reshape(-1, 2)


def own_repeats(windows: np.ndarray, min_words: int) -> np.ndarray:
    """(start, stop) words of passages that stand earlier in the same text, without overlap."""
    ordered = np.sort(windows)
    if not (ordered[1:] == ordered[:-1]).any():
        return np.empty((0, 2), np.int64)
    _, first, which = np.unique(windows, return_index=True, return_inverse=True)
    return _stretches(np.arange(len(windows)) - first[which] >= min_words) + [0, min_words - 1]


def window_runs(text: str | None, min_words: int = MIN_WORDS) -> np.ndarray:
    """(anchor, content, start, stop) of each run of windows; start and stop count words.

    Passages that repeat within the text follow, with 0 as anchor and content.
    """
    words = word_hashes(text)
    if len(words) < min_words:
        return np.empty((0, 4), np.int64)
    windows = _over(words, min_words, _in_order)
    group = max(1, min_words * 2 // 5)
    anchors = _over(_over(words, group, _in_order), min_words - group + 1, np.minimum)
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    content = np.add.reduceat(windows, starts)
    runs = np.column_stack([anchors[starts].view(np.int64), content.view(np.int64), starts,
                            np.append(starts[1:], len(windows)) + min_words - 1])
    own = own_repeats(windows, min_words)
    return np.vstack([runs, np.column_stack([np.zeros((len(own), 2), np.int64), own])]) if len(own) else runs


def length_in_words(passage: str) -> float:
    """Number of words; in scripts without spaces, that of an equally long text."""
    found = len(WORD.findall(passage))
    return found - sum(len(short.findall(passage)) * (1 - 1 / size) for short, size in SHORT)


def without_words(text: str | None, passages: list[tuple[int, int]] | None, min_words: int = MIN_WORDS) -> str | None:
    """``text`` without ``passages``, (start, stop) words each, and the white space after them.

    Passages that touch count as one, and those shorter than ``min_words`` stay.
    """
    if not text or not passages:
        return text
    starts = [word.start() for word in WORD.finditer(text)] + [len(text)]
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, [start for start, _ in passages], 1)
    np.add.at(edges, [stop for _, stop in passages], -1)
    kept, at = [], 0
    for start, stop in _stretches(np.cumsum(edges) > 0).tolist():
        if length_in_words(text[starts[start]:starts[stop]]) >= min_words:
            kept.append(text[at:starts[start]])
            at = starts[stop]
    return "".join([*kept, text[at:]])


def _lists(tables: list[np.ndarray], kind: pa.StructType) -> pa.Array:
    """One list of structs per table, its columns as fields."""
    rows = np.vstack([np.empty((0, kind.num_fields), np.int64), *tables])
    fields = [pa.array(rows[:, i]).cast(kind.field(i).type) for i in range(kind.num_fields)]
    ends = np.cumsum([0, *map(len, tables)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(kind)))


def _run_column(text: Column, min_words: int) -> Column:
    @F.arrow_udf("array<struct<anchor:bigint,content:bigint,start:int,stop:int>>")
    def of(texts: pa.Array) -> pa.Array:
        return _lists([window_runs(t.as_py(), min_words) for t in texts], RUN)

    return of(text)


def _window_column(text: Column, starts: Column, stops: Column, min_words: int) -> Column:
    """Hash and first word of every window in the runs from ``starts`` to ``stops``."""

    @F.arrow_udf("array<struct<window:bigint,start:int>>")
    def of(texts: pa.Array, begin: pa.Array, end: pa.Array) -> pa.Array:
        found = []
        for text, first, last in zip(texts, begin, end):
            windows = _over(word_hashes(text.as_py()), min_words, _in_order).view(np.int64)
            at = np.concatenate([np.arange(i, j - min_words + 1) for i, j in zip(first.as_py(), last.as_py())])
            found.append(np.column_stack([windows[at], at]))
        return _lists(found, WINDOW)

    return of(text, starts, stops)


def _cut_column(text: Column, starts: Column, stops: Column, min_words: int) -> Column:
    @F.arrow_udf("string")
    def of(texts: pa.Array, begin: pa.Array, end: pa.Array) -> pa.Array:
        return pa.array([without_words(t.as_py(), i.is_valid and [*zip(i.as_py(), j.as_py())], min_words)
                         for t, i, j in zip(texts, begin, end)], pa.string())

    return of(text, starts, stops)


def _repeated(places: DataFrame, by: str, *more: Column) -> DataFrame:
    """The values of ``by`` that stand in several places, with the ``first`` document of each."""
    return places.groupBy(by).agg(F.min(F.struct("doc", "_key")).alias("first"), F.count("*").alias("n"), *more) \
        .where("n > 1").drop("n")


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; other columns and all rows stay.

    Passages of ``min_words`` words or more are found wherever they stand and cut to their
    last word. The first document by doc_id keeps a passage (rows without one come last),
    and within a document its first occurrence stays. Rows equal in doc_id and text are
    treated alike. Null and empty texts stay as they are; a text that only repeats others
    becomes empty.
    """
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), F.coalesce("text", F.lit("")))
    texts = docs.select(key.alias("_key"), F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("doc"), "text")
    later = F.struct("doc", "_key") != F.col("first")
    runs = stage(texts.select("_key", "doc", _run_column(F.col("text"), min_words).alias("runs")), "runs") \
        .select("_key", "doc", F.inline("runs"))
    own = runs.where("anchor = 0 and content = 0").select("_key", "start", "stop")
    runs = runs.where("anchor != 0 or content != 0")
    # What repeats is stored first, so that the joins can split a passage that very many documents hold.
    shared = stage(_repeated(runs, "anchor", (F.min("content") != F.max("content")).alias("differ")), "anchors")
    met = stage(runs.join(shared, "anchor").where(F.col("differ") | later).select("_key", "start", "stop", "differ"), "met")
    unsure = met.where("differ").groupBy("_key").agg(F.collect_list(F.struct("start", "stop")).alias("at"))
    windows = stage(texts.join(unsure, "_key").select(
        "_key", "doc", _window_column(F.col("text"), F.col("at.start"), F.col("at.stop"), min_words).alias("windows")),
        "windows").select("_key", "doc", F.inline("windows"))
    passages = windows.join(stage(_repeated(windows, "window"), "repeated"), "window").where(later) \
        .select("_key", "start", (F.col("start") + min_words).alias("stop")) \
        .union(met.where("not differ").select("_key", "start", "stop")).union(own) \
        .groupBy("_key").agg(F.collect_list(F.struct("start", "stop")).alias("_cut"))
    cut = _cut_column(F.col("text"), F.col("_cut.start"), F.col("_cut.stop"), min_words)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select(key.alias("_key"), "text", others.alias("_row")).join(passages, "_key", "left") \
        .select("_row", cut.alias("text")).select(*["text" if c == "text" else F.col("_row").getField(c).alias(c)
                                                    for c in docs.columns])
