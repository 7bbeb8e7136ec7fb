"""Quality rules as a ledger: every rule is judged once, policies choose among them later.

A document's ledger row holds its measurements and one bit per failed rule. A policy is a
named set of rules, so applying another version, or asking what a single rule costs,
reads the ledger and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Each rule's name and when it fails, in terms of the measurements; its place is its bit.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}

# Versions of the policy: the rules that a kept document must pass.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines"),
    "v2": tuple(RULES),
}


def _repeat_starts(sorted_windows: str) -> Column:
    """Starts of windows whose neighbour in hash order has the same hash, ascending."""
    windows = F.col(sorted_windows)

    def repeated(window: Column, at: Column) -> Column:
        same = [F.coalesce(F.get(windows, at + step)["hash"] == window["hash"], F.lit(False)) for step in (-1, 1)]
        return same[0] | same[1]

    return F.array_sort(F.transform(F.filter(windows, repeated), lambda w: w["start"]))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words) per row.

    Words end at ASCII white space. Lines count if they hold a word; a line equal to an
    earlier one is a duplicate. ``n_repeat_words`` counts the words inside any window of
    five words that the text holds twice or more. A null text measures as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.translate(text, SPACES, "")
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    first = docs.select("doc_id", F.length(bare).cast("long").alias("word_chars"),
                        (F.length(bare) - F.length(F.translate(bare, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                        lines.alias("_lines"), F.transform(words, lambda w: F.xxhash64(w)).alias("_words"))
    own = F.col("_words")
    windows = F.transform(F.slice(own, 1, F.greatest(F.size(own) - (WINDOW_WORDS - 1), F.lit(0))),
                          lambda w, at: F.xxhash64(w, *[F.get(own, at + i) for i in range(1, WINDOW_WORDS)]))
    second = first.select("doc_id", "word_chars", "n_symbols", F.size("_words").cast("long").alias("n_words"),
                          F.size("_lines").cast("long").alias("n_lines"),
                          (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                          windows.alias("_windows"))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.transform("_windows", lambda h, at: F.struct(h.alias("hash"), at.alias("start")))
    third = second.withColumn("_sorted", F.when(repeats, F.array_sort(placed))).drop("_windows") \
        .withColumn("_starts", _repeat_starts("_sorted"))

    def cover(state: Column, start: Column) -> Column:
        end = start + WINDOW_WORDS
        return F.struct((state["words"] + end - F.greatest(start, state["end"])).alias("words"), end.alias("end"))

    covered = F.aggregate("_starts", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), cover, lambda s: s["words"])
    measured = F.struct("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
                        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    # A generator: filters on measurements then read its output instead of measuring again.
    return third.select("doc_id", F.inline(F.array(measured)))


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of each row of ``docs`` (doc_id, text) and ``failed``, its failure bits.

    Repeated rows stay, an empty table gives an empty ledger, other columns are ignored.
    """
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0).cast("long") for bit, fails in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed)


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(name) for name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """(rule, failed, only) per rule of ``policy``: documents that fail it, and fail nothing else.

    ``only`` is what dropping the rule would bring back. Documents are first counted per
    combination of bits, at most one row for each.
    """
    chosen = F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")
    counts = ledger_rows.groupBy(chosen).count()
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << list(RULES).index(name)).cast("long").alias("bit"))
                      for name in POLICIES[policy]])
    return counts.select("bits", "count", F.inline(rules)).groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("only"))
