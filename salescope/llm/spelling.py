"""Spelling variants: rare words one edit away from a much more frequent one.

Letters are reduced to a few symbols, so that many words share one reduced form. All
reduced words within one edit of each distinct form are generated and joined with the
forms that occur; the words behind both are then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.session import stage

LETTERS = r"A-Za-zÀ-ÿ"
SYMBOLS = 7  # a letter's symbol is its code point modulo this
# Reduced words are numbers: symbols 1 to SYMBOLS times rising powers of BASE, modulo 2 ** 64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
LETTERS_AT_ONCE = 1 << 16
LEAST_LENGTH = 7
LEAST_COUNT = 2
RATIO = 10


def words(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(doc_id, word) for every run of Latin letters in ``docs`` (doc_id, text), repeats included.

    A-Z become a-z, other letters stay. Shorter runs are left out; null texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    word = F.col("word")
    plain = F.octet_length(word) == F.length(word)
    return docs.select("doc_id", F.explode(runs).alias("word")) \
        .withColumn("word", F.when(plain, F.lower(word)).otherwise(F.translate(word, upper, upper.lower())))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of equal length, some at a time, and their symbols in a row each."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        step = LETTERS_AT_ONCE // length + 1
        for at in range(0, len(places), step):
            own = places[at:at + step]
            letters = np.frombuffer("".join(words.take(pa.array(own)).to_pylist()).encode("utf-32-le"), "<u4")
            yield own, letters.reshape(-1, length).astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)


def _sums(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and the reduced number of each row's first 0, 1, 2, ... symbols."""
    powers = BASE ** np.arange(symbols.shape[1] + 1, dtype=np.uint64)
    before = np.zeros((len(symbols), symbols.shape[1] + 1), np.uint64)
    np.cumsum(symbols * powers[:-1], axis=1, out=before[:, 1:])
    return powers, before


def reduced(word: Column) -> Column:
    """The reduced form of a column of words, as a signed 64-bit number."""

    @F.arrow_udf("long")
    def of(words: pa.Array) -> pa.Array:
        out = np.zeros(len(words), np.uint64)
        for own, symbols in _by_length(words):
            out[own] = _sums(symbols)[1][:, -1]
        return pa.array(out.view(np.int64))

    return of(word)


def _within_one_edit(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct reduced words within one edit of each row (itself included), and how many."""
    powers, before = _sums(symbols)
    after = before[:, -1:] - before
    every = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    rows = len(symbols)
    without = before[:, :-1] + after[:, 1:]
    found = np.sort(np.concatenate([
        before[:, :-1] + after[:, 1:] * INVERSE,
        (without[:, :, None] + powers[:-1, None] * every).reshape(rows, -1),
        ((before + after * BASE)[:, :, None] + powers[:, None] * every).reshape(rows, -1)], axis=1), axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    return found[new], new.sum(axis=1)


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(reduced, near) for every distinct reduced word ``near`` within one edit of ``word``'s."""
    for batch in batches:
        forms = batch["reduced"].to_numpy()
        for own, symbols in _by_length(batch["word"]):
            near, sizes = _within_one_edit(symbols)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(forms[own], sizes)), pa.array(near.view(np.int64))],
                                             ["reduced", "near"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every ordered pair of words that are one edit apart.

    ``vocabulary`` holds distinct words with ``n`` and their :func:`reduced` form.
    """
    forms = vocabulary.groupBy("reduced").agg(F.min("word").alias("word"))
    others = vocabulary.select(F.col("reduced").alias("near"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    candidates = forms.mapInArrow(_neighbourhoods, "reduced long, near long").join(others, "near").drop("near")
    return vocabulary.join(candidates, "reduced").where(F.levenshtein("word", "other", 1) == 1).drop("reduced")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following forms ends."""
    roots = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stage(roots.join(onward, "root", "left"), "spelling-roots")
        if longer.where("next is not null").isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))


def variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
             ratio: int = RATIO) -> DataFrame:
    """Each distinct ``word`` of ``words`` with the more usual spelling that it stands for.

    Words shorter or rarer than asked are left out. ``n`` counts a word; ``n_near`` the words
    one inserted, deleted or replaced character away. ``form`` is the most frequent of these
    (the first in code-point order on ties) if it is ``ratio`` times as frequent as the word,
    else null, and ``form_n`` its count. ``root`` is where following forms ends, the word
    itself if it has none. Null words and other columns are ignored.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= least_count)
    vocabulary = stage(counted.withColumn("reduced", reduced(F.col("word"))), "spelling-words")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    found = stage(vocabulary.drop("reduced").join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.other")).alias("form"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "spelling-forms")
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                    "n", "n_near", "form_n")
