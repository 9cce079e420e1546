"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document and its failure stored as one bit beside
the measurements. A policy is a versioned set of rules; applying another version, or
asking what a policy would keep without one rule, only needs the stored bits.
All expressions are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
LEAST_WORDS = 50

#: Rules in bit order: a document fails a rule where its condition holds. Only ever append.
RULES = {
    "too_short": "n_words < 50",
    "mostly_repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "odd_word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 16 * n_words)",
    "many_repeated_lines": "n_dup_lines > 3 and 100 * n_dup_lines > 30 * n_lines",
}
BASE_RULES = ("too_short", "mostly_repeated_words")

#: The rules that reject a document, by policy version.
POLICIES = {
    "length-and-repetition": BASE_RULES,
    "standard": tuple(RULES),
}


def rule_mask(rules: tuple[str, ...] | list[str]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def _repeated_words() -> Column:
    """Words inside three-word windows that occur again in the text, from words and windows.

    Windows are sorted by hash with their position, so equal ones are neighbours.
    """
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.transform(
        F.array(placed),
        lambda p: F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])),
                        lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2),
                    )
                )
            )
        ),
    )[0]


def _computed_once(rows: DataFrame) -> DataFrame:
    """The same rows behind a one-row generator, so that no later filter or lambda repeats their expressions."""
    return rows.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in rows.columns]))))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements that the rules use, over the whole text; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols (any of #*$%&|<>), n_lines
    and n_dup_lines (lines with a word; those equal to an earlier one) and
    n_repeat_words (words in three-word windows found twice or more, first included).
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counted = texts.select(
        "doc_id",
        F.array_remove(F.split("text", SPACE + "+"), "").alias("words"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    windowed = _computed_once(counted).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(
            F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
        ).alias("windows"),
    )
    repeated = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words()).otherwise(0)
    return _computed_once(_computed_once(windowed).withColumn("n_repeat_words", repeated.cast("long")).drop("windows"))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """measure(docs) plus failure_bits, where bit k is set if the document fails rule k of RULES."""
    bits = sum((F.when(F.expr(rule), F.lit(1 << k).cast("long")).otherwise(F.lit(0).cast("long")) for k, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return measure(docs).withColumn("failure_bits", bits)


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failure_bits").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def apply_policy(ledger: DataFrame, policy: str = "standard") -> DataFrame:
    """Add base_failed (too short or mostly repeated) and kept (passes the policy) to a ledger."""
    base = F.col("failure_bits").bitwiseAND(F.lit(rule_mask(BASE_RULES))) != 0
    return ledger.withColumn("base_failed", base).withColumn("kept", ~base & passes(policy))


def rule_ablation(ledger: DataFrame, policy: str = "standard") -> DataFrame:
    """For each rule of a policy: documents that fail it, and documents kept again if it were dropped.

    Rows are first summed per distinct bitmask, of which there are at most 2 ** len(RULES).
    """
    mask = rule_mask(POLICIES[policy])
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(rule_mask([rule])).alias("bit")) for rule in POLICIES[policy]])
    failed = F.col("failure_bits").bitwiseAND(F.lit(mask))
    return (
        ledger.groupBy(failed.alias("failed")).count()
        .withColumn("rule", F.explode(rules))
        .groupBy("rule.rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("rule.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("rule.bit"), F.col("count")).otherwise(0)).alias("n_only_this_rule"),
        )
    )


def acceptable_documents(docs: DataFrame, policy: str = "standard") -> DataFrame:
    """Keep the documents that pass a policy, with all columns of docs.

    The verdict is made beside each row, so nothing is shuffled; a null or empty text is too short and goes.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id")
    judged = apply_policy(quality_ledger(docs.select(row, F.col("text"))), policy)
    return judged.where("kept").select("doc_id.*")
