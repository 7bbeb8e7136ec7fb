"""Toxicity by a support vector machine with a gapped subsequence kernel over sentences.

Two phrases are alike if they share letter triples in order, each gap inside a triple
costing weight, so that inserted characters ("id*iot", "id iot") and spelled-out words
("i d i o t") stay close to the insult they hide. Landmark phrases span the kernel's
features (Nyström); the fitted machine folds into one weight per triple.

Labels mark whole texts, though a toxic text is mostly clean. So the machine learns from
the phrase (one or more neighbouring words of a sentence) that speaks most for toxicity in
each labelled text, found anew after each fit, and a text scores as its worst phrase does.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.sampling import sample_per_label
from salescope.session import stage

TRAIN_TEXTS = 3_000      # labelled texts per class that a model is fitted on
PHRASE = 2               # words in the longest phrase that is judged as one
LANDMARKS = 160
FITS = 5                 # fits, each on the worst phrases that the one before found
SPAN = 6                 # characters from the first to the last of a triple, gaps included
DECAY = 0.5              # weight of each character in a gap
TABLE_BITS = 18          # triples are hashed to 2^TABLE_BITS weights
RIDGE = 0.1              # how strongly the machine's coefficients are held small
CLEAN_WEIGHT = 3.0       # how much more a phrase of a clean text counts than one of a toxic text
ROWS_AT_ONCE = 1_000     # phrases whose kernel features are computed together
CHARS_AT_ONCE = 1 << 18  # characters of texts that are judged together

SPELLED = re.compile(r"(?<!\S)\S(?:\s+\S(?!\S)){2,}")
SENTENCE_ENDS = ".!?\u3002\uff01\uff1f\u0964"
BETWEEN = "\0" * SPAN  # keeps triples within one phrase


@cache
def _letters() -> np.ndarray:
    """By code point: the code point for letters, 1 for a space and 0 for all other characters."""
    codes = np.arange(0x110000, dtype=np.uint32)
    codes[~np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)] = 0
    codes[ord(" ")] = 1
    return codes


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def plain(text: str | None) -> str:
    """Lower-case words with one space around each, runs of single characters joined."""
    text = SPELLED.sub(lambda run: "".join(run[0].split()), (text or "").lower())
    return f" {' '.join(text.split())} "


def blocks(text: str) -> Iterator[str]:
    """A :func:`plain` text in pieces of bounded size that overlap by the words of a phrase."""
    start = 0
    while len(text) - start > CHARS_AT_ONCE:
        end = text.find(" ", start + CHARS_AT_ONCE)
        yield text[start:end + 1]
        start = end
        for _ in range(PHRASE - 1):
            start = text.rfind(" ", 0, start)
    yield text[start:]


def triples(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each kind of gap: the last letter's distance, and by first letter the hashed triple and if it is whole."""
    padded = np.append(letters, np.zeros(SPAN, np.uint32))
    at = [padded[gap:gap + len(letters)] for gap in range(SPAN)]
    for end in range(2, SPAN):
        for middle in range(1, end):
            mixed = at[0] * np.uint32(0x9E3779B1) + at[middle] * np.uint32(0x85EBCA6B) + at[end] * np.uint32(0xC2B2AE35)
            mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - TABLE_BITS)
            yield end, mixed, (at[0] > 0) & (at[middle] > 0) & (at[end] > 0)


class Phrases:
    """All phrases of up to ``PHRASE`` words inside the sentences of some :func:`plain` texts."""

    def __init__(self, texts: list[str]):
        self.text = "".join(texts)
        points = _points(self.text)
        self.letters = _letters()[points]
        spaces = np.flatnonzero(points == ord(" "))
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[spaces]
        ended = np.cumsum(np.isin(points[spaces - 1], [ord(c) for c in SENTENCE_ENDS]))
        found = []
        for words in range(1, PHRASE + 1):
            first, last = spaces[:-words], spaces[words:]
            whole = (owner[:-words] == owner[words:]) & (last - first > words) & (ended[words - 1:-1] == ended[:-words])
            found.append((owner[:-words][whole], first[whole], last[whole] + 1))
        self.owner, self.start, self.end = map(np.concatenate, zip(*found))

    def __getitem__(self, i: int) -> str:
        return self.text[self.start[i]:self.end[i]]

    def weigh(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the ``weights`` of the triples inside each phrase, by the phrase's norm."""
        sums = np.zeros((SPAN, len(self.letters) + 1))
        counts = np.zeros((SPAN, len(self.letters) + 1), np.int64)
        for end, triple, whole in triples(self.letters):
            sums[end, 1:] += weights[triple] * whole
            counts[end, 1:] += whole
        total, squares = np.zeros(len(self.start)), np.zeros(len(self.start))
        for end in range(2, SPAN):
            stop = np.maximum(self.start, self.end - end)
            for into, values, decay in ((total, sums[end], DECAY), (squares, counts[end], DECAY ** 2)):
                run = np.cumsum(values)
                into += decay ** (end - 2) * (run[stop] - run[self.start])
        return total / np.sqrt(np.maximum(squares, 1.0))

    def worst(self, weights: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's highest phrase value and that phrase's number (0 and -1 without phrases)."""
        values = self.weigh(weights)
        order = np.lexsort((values, self.owner))
        last = order[np.flatnonzero(np.diff(self.owner[order], append=-1))]
        best, which = np.zeros(texts), np.full(texts, -1)
        best[self.owner[last]], which[self.owner[last]] = values[last], last
        return best, which


class Landmarks:
    """The kernel's features as spanned by landmark phrases."""

    def __init__(self, phrases: list[str]):
        owner, triple, weight, norms = self._listed(phrases)
        self.known, row = np.unique(triple, return_inverse=True)
        self.table = np.zeros((len(self.known) + 1, len(phrases)))  # last row: triples of no landmark
        np.add.at(self.table, (row, owner), weight)
        self.table /= norms
        self.row = np.full(1 << TABLE_BITS, len(self.known))
        self.row[self.known] = np.arange(len(self.known))
        values, vectors = np.linalg.eigh(self.table.T @ self.table)
        self.whiten = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])

    @staticmethod
    def _listed(phrases: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Phrase number, hashed triple and weight of all triples, and each phrase's norm."""
        letters = _letters()[_points("".join([p + BETWEEN for p in phrases]))]
        owner = np.repeat(np.arange(len(phrases)), [len(p) + SPAN for p in phrases])
        found = [(owner[whole], triple[whole], np.full(whole.sum(), DECAY ** (end - 2)))
                 for end, triple, whole in triples(letters)]
        owners, hashed, weights = map(np.concatenate, zip(*found))
        return owners, hashed, weights, np.sqrt(np.maximum(np.bincount(owners, weights ** 2, len(phrases)), 1.0))

    def features(self, phrases: list[str]) -> np.ndarray:
        found = np.zeros((len(phrases), self.table.shape[1]))
        for at in range(0, len(phrases), ROWS_AT_ONCE):
            owner, triple, weight, norms = self._listed(phrases[at:at + ROWS_AT_ONCE])
            shared = self.row[triple] < len(self.known)
            order = np.flatnonzero(shared)[np.argsort(owner[shared], kind="stable")]
            if len(order):
                starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
                rows = self.table[self.row[triple[order]]] * weight[order, None]
                found[at + owner[order][starts]] = np.add.reduceat(rows, starts, axis=0) / norms[owner[order][starts], None]
        return found @ self.whiten

    def weights(self, coef: np.ndarray) -> np.ndarray:
        """The machine's coefficients as one weight per hashed triple."""
        return (self.table @ (self.whiten @ coef))[self.row]


def fit_svm(x: np.ndarray, bad: np.ndarray, good: np.ndarray, ridge: float, rounds: int = 30) -> np.ndarray:
    """Linear machine (last coefficient: bias) with squared hinge loss, by Newton steps.

    Each row of ``x`` stands for examples of both classes, of weight ``bad`` and ``good``.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    coef = np.zeros(x.shape[1])
    for _ in range(rounds):
        square, slope = ridge * np.eye(x.shape[1]), np.zeros(x.shape[1])
        for at in range(0, len(x), ROWS_AT_ONCE):
            rows = x[at:at + ROWS_AT_ONCE].astype(float)
            margin = rows @ coef
            above, below = bad[at:at + len(rows)] * (margin < 1), good[at:at + len(rows)] * (margin > -1)
            square += (rows * (above + below)[:, None]).T @ rows
            slope += rows.T @ (above - below)
        new = np.linalg.solve(square, slope)
        if np.allclose(new, coef, atol=1e-6):
            break
        coef = new
    return coef


def fit_odds(margin: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into log odds of y = 1 (weighted, lightly damped)."""
    x = np.column_stack([margin, np.ones(len(margin))])
    coef = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ coef, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.01 * coef
        coef = coef + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(coef[0]), float(coef[1])


@dataclass
class ToxicityModel:
    """Weights per hashed letter triple, the machine's bias, and the odds of its margins."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def judge(self, texts: list[str | None]) -> list[tuple[float, str]]:
        """Margin and worst phrase of each text."""
        found = [(0.0, "")] * len(texts)
        waiting: list[tuple[int, str]] = []

        def settle() -> None:
            phrases = Phrases([piece for _, piece in waiting])
            for (i, _), value, which in zip(waiting, *phrases.worst(self.weights, len(waiting))):
                if which >= 0 and (not found[i][1] or value > found[i][0]):
                    found[i] = (float(value), phrases[which])
            waiting.clear()

        for i, text in enumerate(texts):
            for piece in blocks(plain(text)):
                waiting.append((i, piece))
                if sum(len(p) for _, p in waiting) >= CHARS_AT_ONCE:
                    settle()
        if waiting:
            settle()
        return [(value + self.bias, phrase) for value, phrase in found]


def _judged(texts: Column, model: ToxicityModel, df: DataFrame) -> Column:
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("margin double, phrase string")
    def of(batch: pa.Array) -> pa.Array:
        found = [judged for at in range(0, len(batch), 100) for judged in shared.value.judge(batch.slice(at, 100).to_pylist())]
        return pa.StructArray.from_arrays([pa.array([m for m, _ in found], pa.float64()),
                                           pa.array([p for _, p in found], pa.string())], ["margin", "phrase"])

    return of(texts)


def _phrases(texts: Column) -> Column:
    @F.arrow_udf("array<string>")
    def of(batch: pa.Array) -> pa.Array:
        return pa.array([sorted({phrases[i] for piece in blocks(plain(text)) for phrases in [Phrases([piece])]
                                 for i in range(len(phrases.start))}) for text in batch.to_pylist()], pa.list_(pa.string()))

    return of(texts)


def _telling(sample: DataFrame, sizes: dict[int, int], most: int) -> list[tuple[str, int, int]]:
    """The ``most`` phrases that set toxic texts apart best, with their numbers of toxic and clean texts."""
    bad, good = F.col("bad"), F.col("good")
    pooled = (bad + good) / (sizes[0] + sizes[1])
    return [tuple(r) for r in sample.select("toxic", F.explode(_phrases(F.col("text"))).alias("phrase")).groupBy("phrase")
            .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).where(bad > 1)
            .orderBy(F.desc((bad / sizes[1] - good / sizes[0]) / F.sqrt(pooled * (1 - pooled) + 1e-9)), "phrase")
            .limit(most).collect()]


def fit(docs: DataFrame, labels: DataFrame, train_texts: int = TRAIN_TEXTS, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 1 or 0.

    About ``train_texts`` labels per class are drawn and only their texts are read; four
    fifths fit the machine, the others turn its margins into probabilities. Without both
    classes every text gets the share of toxic ones.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    totals = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    nothing = ToxicityModel(np.zeros(1 << TABLE_BITS), 0.0, 0.0,
                            float(np.log((totals.get(1, 0) + 0.5) / (totals.get(0, 0) + 0.5))))
    drawn = sample_per_label(labels, "toxic", train_texts)  # of bounded size, so it may be sent to every task
    sample = stage(docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(drawn), "doc_id")
                   .withColumn("fits", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(5)) > 0), "labelled_texts")
    sample = sample.repartition(sample.sparkSession.sparkContext.defaultParallelism)
    fitting, held = sample.where("fits"), sample.where("not fits")
    sizes = {r[0]: r[1] for r in fitting.groupBy("toxic").count().collect()}
    telling = _telling(fitting, sizes, landmarks * 3 // 4) if len(sizes) == 2 else []
    if not telling:
        return nothing
    bad, good = Counter({p: b for p, b, _ in telling}), Counter({p: g for p, _, g in telling})
    clean: Counter = Counter()
    for fitted in range(FITS):
        basis = Landmarks(list(dict.fromkeys([*(p for p, _, _ in telling), *(p for p, _ in clean.most_common(landmarks // 4))])))
        seen = sorted(bad | good)
        balance = CLEAN_WEIGHT * sizes[1] / sizes[0]
        coef = fit_svm(basis.features(seen), np.array([bad[p] for p in seen], float),
                       balance * np.array([good[p] for p in seen], float), RIDGE)
        model = ToxicityModel(basis.weights(coef[:-1]), float(coef[-1]))
        if fitted < FITS - 1:
            worst = fitting.select("toxic", _judged(F.col("text"), model, sample)["phrase"]).collect()
            clean.update(p for toxic, p in worst if not toxic and p)
            bad = Counter({p: b for p, b, _ in telling}) + Counter(p for toxic, p in worst if toxic and p)
            good = Counter({p: g for p, _, g in telling}) + clean
    margins = held.select("toxic", _judged(F.col("text"), model, sample)["margin"].alias("margin")).toPandas()
    if margins["toxic"].nunique() < 2:
        return nothing
    y = margins["toxic"].to_numpy().astype(float)
    share = np.where(y == 1, totals[1] / (y == 1).sum(), totals[0] / (y == 0).sum())
    model.slope, model.offset = fit_odds(margins["margin"].to_numpy(), y, share * len(y) / share.sum())
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability from 0 to 1 that column ``text`` is toxic.

    Null and empty texts score as a text without any known letter. A column of that name
    is replaced; all others, and repeated rows, stay.
    """
    odds = F.lit(model.slope) * _judged(F.col("text"), model, docs)["margin"] + F.lit(model.offset)
    return docs.withColumn("toxicity", 1 / (1 + F.exp(-odds)))
