"""Language identification by known words, then by ever shorter character n-grams.

Each known word adds its log frequency per language. A word never seen in training is
cut into n-grams of the longest length of which any is known, and adds their mean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.sampling import sample_per_label

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
GRAMS = (4, 3, 2, 1)
TRAIN_DOCS = 1_000      # labelled documents per language that a model is fitted on
KNOWN_FROM = 2          # occurrences in those documents that make a word known; rarer ones count as n-grams
MEMO_WORDS = 1_000_000  # unseen words whose scores a task remembers before it starts anew


def grams(word: str, n: int) -> list[str]:
    """The n-grams of a word with its ends marked."""
    marked = f"^{word}$"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)] if n > 1 else list(word)


@dataclass
class LanguageModel:
    """Log frequencies per language: ``words`` and ``grams`` give the row of a table."""

    languages: list[str]
    words: dict[str, int]
    word_logs: np.ndarray
    grams: dict[str, int]
    gram_logs: np.ndarray

    def unseen_scores(self, words: list[str]) -> np.ndarray:
        """One row per unknown word: the mean of its known n-grams of the longest length."""
        rows: list[int] = []
        sizes = []
        known = self.grams.get
        for word in words:
            found: list[int] = []
            for n in GRAMS:
                found = [row for gram in grams(word, n) if (row := known(gram)) is not None]
                if found:
                    break
            rows += found
            sizes.append(len(found))
        counts = np.array(sizes, np.int64)
        sums = np.zeros((len(words), len(self.languages)))
        if rows:
            some = counts > 0
            starts = (np.cumsum(counts) - counts)[some]
            sums[some] = np.add.reduceat(self.gram_logs[rows], starts, axis=0) / counts[some, None]
        return sums

    def scorer(self):
        """A function from a text to (language, probability), which remembers unseen words."""
        places = dict(self.words)
        table = self.word_logs

        def score(text: str | None) -> tuple[str, float]:
            nonlocal places, table
            found = WORD.findall((text or "").lower())
            if not self.languages or not any(letter.isalpha() for word in found for letter in word):
                return UNKNOWN, 0.0
            if len(places) > MEMO_WORDS:
                places, table = dict(self.words), self.word_logs
            unseen = sorted(set(found).difference(places))
            if unseen:
                at = len(places)
                places.update(zip(unseen, range(at, at + len(unseen))))
                if at + len(unseen) > len(table):
                    table = np.concatenate([table, np.zeros((len(table) // 2 + len(unseen), len(self.languages)))])
                table[at:at + len(unseen)] = self.unseen_scores(unseen)
            total = table[np.fromiter(map(places.__getitem__, found), np.int64, len(found))].sum(axis=0)
            odds = np.exp(total - total.max())
            best = int(total.argmax())
            return self.languages[best], float(odds[best] / odds.sum())

        return score


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts.setdefault(lang, Counter()).update(WORD.findall((text or "").lower()))
        rows = [(lang, True, w, n) for lang, own in counts.items() for w, n in own.items()]
        for lang, own in counts.items():
            pieces: Counter = Counter()
            for word, n in own.items():
                for size in GRAMS:
                    for gram in grams(word, size):
                        pieces[gram] += n
            rows += [(lang, False, g, n) for g, n in pieces.items()]
        columns = list(zip(*rows)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.bool_(), pa.string(), pa.int64()))], ["lang", "whole", "piece", "n"])


def fit(labelled: DataFrame, train_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Fit on (doc_id, text, lang) rows; rows without text or lang teach nothing.

    At most about ``train_docs`` documents per language are read, which bounds the model. It
    keeps all their n-grams, and every word that occurs twice or more.
    """
    sample = sample_per_label(labelled.select("doc_id", "text", "lang").where(F.col("text").isNotNull()),
                              "lang", train_docs)
    counts = sample.select("lang", "text").mapInArrow(_counts, "lang string, whole boolean, piece string, n long") \
        .groupBy("whole", "piece", "lang").agg(F.sum("n").alias("n"))
    pieces = counts.groupBy("whole", "piece").agg(F.sum("n").alias("total"),
                                                  F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    tables = [pieces.where(kind).orderBy("piece").collect() for kind in (f"whole and total >= {KNOWN_FROM}", "not whole")]
    languages = sorted({lang for rows in tables for r in rows for lang in r["by"]})

    def logs(rows: list) -> tuple[dict[str, int], np.ndarray]:
        table = np.array([[r["by"].get(lang, 0) for lang in languages] for r in rows], float).reshape(-1, len(languages))
        places = {r["piece"]: i for i, r in enumerate(rows)}
        return places, np.log((table + 0.1) / (table.sum(axis=0) + 0.1 * max(1, len(rows))))

    return LanguageModel(languages, *logs(tables[0]), *logs(tables[1]))


def identify(docs: DataFrame, model: LanguageModel, text: Column | None = None) -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``score`` (probability) for column ``text``.

    A null text, one without letters, or a model without languages gives ``und`` and 0.
    Columns of ``docs`` with these two names are replaced; everything else is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = shared.value.scorer()
        for texts in batches:
            names, odds = zip(*[score(t.as_py()) for t in texts]) if len(texts) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(odds, pa.float64())],
                                             ["lang_pred", "score"])

    found = of(F.col("text") if text is None else text)
    return docs.withColumn("_found", found).withColumns(
        {"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def keep_known(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without documents whose language can't be told; columns stay as they are."""
    names = [F.col(f"`{c}`") for c in docs.columns]
    marked = docs.select(F.struct(*names).alias("row"), "text")
    return identify(marked, model).where(F.col("lang_pred") != UNKNOWN).select("row.*")
