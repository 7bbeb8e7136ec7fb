"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are cut into so few segments that two near ones agree, in at least one
segment, in all but at most one bit. Each fingerprint is indexed under every such
segment with one bit masked; near fingerprints then share an index key, which an
equality join finds and a bit count verifies.

Every table here grows with the documents, so all joins are told to merge sorted rows: a
broadcast would collect one side in the driver's memory.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.session import stage

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCK = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit number.

    A-Z count as a-z; words end at ASCII white space. A bit is set if more than half of
    the shingles' XXH64 values (seed 42, repeats included) have it. A text with fewer
    words than a shingle is one shingle; one without words (or null) gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[first:] for first in range(size))))
    digests = map(xxhash.xxh64_digest, shingles, repeat(42))
    ones = np.zeros(64, np.int64)
    while hashes := b"".join(islice(digests, BLOCK)):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(words) - size + 1).view(">i8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column, in Arrow batches."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return of(text)


def segment_masks(max_bits: int) -> list[int]:
    """For each of the 64 bits, the mask of its segment without that bit (signed).

    With max_bits // 2 + 1 segments, ``max_bits`` differing bits leave one segment with
    at most one of them.
    """
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        whole = (1 << high) - (1 << low)
        masks += [whole & ~(1 << bit) for bit in range(low, high)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def _index_members(prints: DataFrame, max_bits: int) -> DataFrame:
    """(bit, rest, fingerprint, first) for every index key, bit and rest, that fingerprints share.

    ``first`` is the smallest fingerprint under the key. Size estimates miss that the
    index has 64 rows a fingerprint, so the join is told to merge: Spark would otherwise
    send the whole index through the driver.
    """
    masks = F.array(*[F.lit(m) for m in segment_masks(max_bits)])
    index = prints.select("fingerprint", F.posexplode(F.transform(masks, lambda m: m.bitwiseAND(F.col("fingerprint"))))
                          .alias("bit", "rest"))
    shared = index.groupBy("bit", "rest").agg(F.min("fingerprint").alias("first"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    return index.join(shared.hint("merge"), ["bit", "rest"])


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, root) for every fingerprint linked to another one: ``root`` names its group.

    ``prints`` holds distinct fingerprints in column ``fingerprint``. Fingerprints with
    one index key are first compared with the smallest among them only, so a large group
    of near copies costs one comparison each. What this leaves in different groups under
    one key is then compared exactly: the members outside the smallest one's group with
    all members of other groups. No link is lost, and no group is expanded into pairs.
    """
    members = stage(_index_members(prints, max_bits), "simhash-members")
    groups = connected_components(members.where(_near("fingerprint", "first", max_bits))
                                  .select(F.col("fingerprint").alias("a"), F.col("first").alias("b")))
    groups = stage(groups, "simhash-groups")

    def grouped(df: DataFrame, column: str, name: str) -> DataFrame:
        of = groups.select(F.col("node").alias(column), F.col("root").alias(name))
        return df.join(of.hint("merge"), column, "left").withColumn(name, F.coalesce(name, column))

    placed = grouped(grouped(members, "fingerprint", "group"), "first", "first_group")
    mixed = placed.where(F.col("group") != F.col("first_group")).select("bit", "rest").distinct()
    open_keys = stage(placed.join(mixed.hint("merge"), ["bit", "rest"]), "simhash-open")
    outside = open_keys.where(F.col("group") != F.col("first_group")) \
        .select("bit", "rest", F.col("fingerprint").alias("other"), F.col("group").alias("other_group"))
    bridges = outside.join(open_keys.hint("merge"), ["bit", "rest"]) \
        .where((F.col("group") != F.col("other_group")) & _near("fingerprint", "other", max_bits)) \
        .select(F.col("group").alias("a"), F.col("other_group").alias("b"))
    merged = connected_components(bridges).select(F.col("node").alias("group"), F.col("root").alias("merged"))
    nodes = groups.select("node", F.col("root").alias("group")) \
        .union(merged.select(F.col("group").alias("node"), "group")).distinct()
    return nodes.join(merged.hint("merge"), "group", "left").select("node", F.coalesce("merged", "group").alias("root"))


def _row_key() -> Column:
    """Tells rows apart by doc_id and whole text (nulls allowed)."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), F.coalesce("text", F.lit("")))


def _placed(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """(doc_id, row_key, fingerprint, root, component_id) per row of ``docs``."""
    prints = stage(docs.select("doc_id", _row_key().alias("row_key"),
                               fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")),
                   "simhash-prints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "simhash-distinct")
    groups = stage(link_fingerprints(distinct.select("fingerprint"), max_bits), "simhash-links") \
        .withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups.hint("merge"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    placed = grouped.join(smallest.hint("merge"), "root").drop("first_doc")
    return prints.join(placed.hint("merge"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs`` (doc_id, text).

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links reach, the document's own
    included (null if no document of the group has one). Null and empty texts have
    fingerprint 0 and link like any other. Repeated rows stay, an empty table gives an
    empty one, and other columns are ignored.
    """
    return _placed(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of smallest doc_id.

    Groups are those of :func:`near_duplicates`. Documents without a doc_id stay only
    where nobody in their group has one; of rows that repeat doc_id and text one stays.
    All columns are kept.
    """
    placed = _placed(docs, shingle_words, max_bits)
    kept = placed.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")) \
        .select(F.col("first.row_key").alias("_row_key"))
    same = Window.partitionBy("_row_key").orderBy("_row_key")
    rows = docs.select(_row_key().alias("_row_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(kept.hint("merge"), "_row_key", "left_semi").withColumn("_nth", F.row_number().over(same)) \
        .where("_nth = 1").select("row.*")
