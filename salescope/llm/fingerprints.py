"""Document fingerprints that add up: a homomorphic hash of a text's set of paragraphs.

Every paragraph is hashed to a wide vector of +1 and -1, and a text's fingerprint is their
sum modulo 2^32 in each place. Paragraph order doesn't matter, and paragraphs can be added
to or taken from a fingerprint without reading the rest of the text. Sums of such vectors
also tell how much two texts share. Paragraphs are taken sentence by sentence, and long
sentences in pieces that end where the letters before the cut hash to a chosen value, so
that an edit changes only the pieces it touches.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACES = 256
STOPS = "\n.!?\u3002\uff01\uff1f\u0964\u061f\u06d4"  # line break and full stops of several scripts
IS_STOP = np.isin(np.arange(1 << 16), [ord(c) for c in STOPS])  # by code; the last also stands for all above
CONTEXT = 12       # characters that decide on a cut inside a sentence
BASE = 0x01000193  # of the hash of these characters
PIECE_BITS = 6     # such a cut comes about every 2^PIECE_BITS characters
AT_ONCE = 1 << 14  # paragraphs that are summed together, in 16 bits


def _rolling_hash(codes: np.ndarray) -> np.ndarray:
    """Hash of the ``CONTEXT`` characters from each place on, except the last such place.

    A polynomial in ``BASE`` modulo 2^32: hashes of one, two and four characters are put
    together to those of twelve.
    """
    two = codes[:-1] * np.uint32(BASE) + codes[1:]
    four = two[:-2] * np.uint32(pow(BASE, 2, 1 << 32)) + two[2:]
    shift = np.uint32(pow(BASE, 4, 1 << 32))
    return (four[:-9] * shift + four[4:-5]) * shift + four[8:-1]


def parts_of(text: str) -> list[str]:
    """Sentences of ``text`` without outer white space, cut further where their letters say so."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return []
    stops = IS_STOP.take(codes, mode="clip")
    ends = stops.copy()
    ends[:-1] &= ~stops[1:]
    if len(codes) > CONTEXT:
        chosen = np.flatnonzero(_rolling_hash(codes) * np.uint32(0x9E3779B1) >> np.uint32(32 - PIECE_BITS) == 0)
        places = np.flatnonzero(stops)
        within = np.searchsorted(places, chosen) == np.searchsorted(places, chosen + CONTEXT)  # no stop between
        ends[chosen[within] + CONTEXT - 1] = True
    cuts = [0, *(np.flatnonzero(ends) + 1).tolist(), len(codes)]
    return [part for start, end in zip(cuts, cuts[1:]) if (part := text[start:end].strip())]


def vector(text: str | None) -> np.ndarray:
    """Sum of the vectors of a text's paragraphs, as 32-bit numbers that wrap around.

    No text is long enough to repeat a paragraph so often that a sum comes round to another.
    """
    parts = parts_of(text or "")
    total = np.zeros(PLACES, np.int64)
    for at in range(0, len(parts), AT_ONCE):
        own = [part.encode("utf-8", "surrogatepass") for part in parts[at:at + AT_ONCE]]
        hashes = b"".join([xxhash.xxh3_128_digest(part, seed) for part in own for seed in (1, 2)])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(len(own), -1), axis=1)
        total += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(own)
    return total.astype(np.uint32)


def written(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.astype("<u4").tobytes()).decode()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def with_added(fingerprint: str, text: str) -> str:
    """The fingerprint after the paragraphs of ``text`` are put in anywhere."""
    return written(read(fingerprint) + vector(text))


def with_removed(fingerprint: str, text: str) -> str:
    """The fingerprint after the paragraphs of ``text`` are taken out."""
    return written(read(fingerprint) - vector(text))


def likeness(a: str, b: str) -> float:
    """Estimated share of their paragraphs that two texts have in common, 1 for equal fingerprints.

    Two texts of equal length that agree in half their paragraphs come out near one half.
    """
    if a == b:
        return 1.0
    x, y = (read(f).view(np.int32).astype(float) for f in (a, b))
    return float(min(1.0, max(0.0, 2 * (x @ y) / (x @ x + y @ y))))


def fingerprint_column(text: Column) -> Column:
    """The fingerprint of a text column, written as text; null counts as empty."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([written(vector(t.as_py())) for t in texts], pa.string())

    return of(text)


def likeness_column(a: Column, b: Column) -> Column:
    """:func:`likeness` of two columns of fingerprints, null if either is."""

    @F.arrow_udf("double")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else likeness(x, y)
                         for x, y in zip(left.to_pylist(), right.to_pylist())], pa.float64())

    return of(a, b)


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text); next by descending doc_id, after the last document the first.

    Documents are sorted in ranges of doc_id; the first document of each range also visits
    the range before it, so that texts are shuffled once.
    """
    spark = docs.sparkSession
    order = F.coalesce("doc_id", F.lit(-2 ** 63))
    rows = docs.select(order.alias("at"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.percentile_approx("at", [i / ranges for i in range(1, ranges)], 10_000)).first()[0] or []
    cuts = F.array(*[F.lit(c) for c in sorted(set(found))]).cast("array<bigint>")
    ranged = rows.withColumn("range", F.size(F.filter(cuts, lambda c: c < F.col("at"))))
    tops = [tuple(r) for r in ranged.groupBy("range").agg(F.max("at")).orderBy(F.desc("range")).collect()]
    visits = [(top, r) for (r, _), (_, top) in zip(tops, [*tops[1:], *tops[:1]])]
    guests = rows.join(F.broadcast(spark.createDataFrame(visits, "at long, range int")), "at")
    both = ranged.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    following = Window.partitionBy("range").orderBy("guest", F.desc("at"), "text")
    return both.select("doc_id", "text", "guest", F.lead("text").over(following).alias("next_text")) \
        .where("not guest").drop("guest")
