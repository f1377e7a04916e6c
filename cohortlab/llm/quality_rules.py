"""Quality rules for documents: every rule is evaluated once, policies are applied to the stored outcome.

The ledger keeps, for each document, its measurements and one integer whose bits
say which rules it fails. A policy is a named set of rules. Applying a policy, or
asking what a rule changes, reads only that integer. All of it is built from
Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8

# Rules by bit; each compares measurements of one document.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 20,
    "repeated_passages": lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
    "many_symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.col("n_lines"),
    "odd_word_length": lambda: ~F.col("word_chars").between(3 * F.col("n_words"), 10 * F.col("n_words")),
    "capitals_only": lambda: F.col("capitals_only"),
}

# A changed policy gets a new name, so that a kept verdict can be traced.
POLICIES = {
    "base-1": ("few_words", "repeated_passages"),
    "standard-1": tuple(RULES),
}


def mask(rules) -> int:
    """The bits of the named rules."""
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of ``WINDOW`` words found twice or more in the text."""
    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(starts, first, lambda done, p: F.struct(
            (done["total"] + p + WINDOW - F.greatest(done["end"], p)).alias("total"),
            (p + WINDOW).alias("end")), lambda done: done["total"])

    def in_pairs(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, i: (F.get(ordered, i - 1)["key"] == w["key"])
                         | (F.get(ordered, i + 1)["key"] == w["key"]))
        return covered(F.sort_array(F.transform(twice, lambda w: w["at"])))

    def count(keys: Column) -> Column:
        numbered = F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at")))
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(bound(F.sort_array(numbered), in_pairs))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
                           lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(bound(bound(hashes, windows), count))


def quality_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measurements and rule outcomes of every document: one row per row of ``docs``.

    Words are runs of characters other than ASCII white space. A null or empty
    text has no words and fails ``few_words``. Bit i of ``failures`` is set when
    the document fails the i-th of ``RULES``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    space = " \t-\r"

    def measure(words: Column) -> Column:
        def counts(joined: Column) -> Column:
            return F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                F.length(joined).cast("bigint").alias("word_chars"),
                (F.length(joined) - F.length(F.regexp_replace(joined, "[#*$%&|<>]", ""))).cast("bigint").alias("n_symbols"),
                repeated_words(words).cast("bigint").alias("n_repeat_words"),
                (joined.rlike(r"\p{Lu}") & ~joined.rlike(r"\p{Ll}")).alias("capitals_only"))
        return bound(F.array_join(words, ""), counts)

    words = F.array_remove(F.split(whole, f"[{space}]+"), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{space}]"))
    lines = bound(lines, lambda kept: F.struct(
        F.size(kept).cast("bigint").alias("n_lines"),
        (F.size(kept) - F.size(F.array_distinct(kept))).cast("bigint").alias("n_dup_lines")))
    measured = docs.select(F.col(doc_id).alias("doc_id"), bound(words, measure).alias("of_words"), lines.alias("of_lines"))
    measured = measured.select("doc_id", "of_words.*", "of_lines.*")
    failures = sum((F.when(rule(), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failures", failures)


def passes(policy: str, failures: str = "failures") -> Column:
    """Does a document of the ledger pass every rule of the named policy?"""
    return F.col(failures).bitwiseAND(mask(POLICIES[policy])) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and documents that only it rejects.

    Documents are first counted by their bits, so the work after that does not
    grow with the ledger.
    """
    bits = ledger.groupBy(F.col("failures").bitwiseAND(mask(POLICIES[policy])).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask([name])).alias("bit")) for name in POLICIES[policy]])
    each = bits.select("bits", "n", F.inline(rules))
    failed = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("failed"),
                                    F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("only"))
