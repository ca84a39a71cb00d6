"""Quality rules: measure once, keep every verdict as a bit, decide later.

``ledger`` measures each text and evaluates every rule once. Failed rules are bits of one
number, stored next to the measurements. A policy is a named, versioned set of rules;
applying one, or asking what a rule alone would change, is arithmetic on the stored bits
and never reads a text again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

#: Rule -> when a measured text fails it. The position is the rule's bit: only append.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "4 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
#: Rules whose failure rejects a text, whatever the policy.
BASE = ("few_words", "repeated_phrases")
#: Policy version -> its rules. Stored ledgers can be judged by any of them.
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "symbols", "repeated_lines", "short_words", "long_words"),
}


def bits(rules: tuple[str, ...]) -> int:
    """The mask of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of ``text`` to every row; columns of the same names are replaced.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_lines`` with a word
    and ``n_dup_lines``, those equal to an earlier one; ``n_repeat_words``, the words that lie in
    a three-word window found more than once. A null or empty text measures 0 throughout.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    line = F.transform(F.filter(F.split(value, "\n", -1), lambda x: x.rlike(WORD)), lambda x: F.xxhash64(x))
    first = documents.withColumns(
        {"_words": F.regexp_extract_all(value, F.lit(WORD), F.lit(0)), "_lines": line, "n_symbols": F.regexp_count(value, F.lit("[#*$%&|<>]")).cast("long")}
    )
    words = F.col("_words")
    window = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    second = first.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.concat_ws("", words)).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": F.when(F.size(words) > 3, window),
        }
    )
    # Only texts that repeat a window sort their windows to find where the repeats lie.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    third = second.withColumn(
        "_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    )
    at = F.col("_sorted")
    same = lambda x, k: F.coalesce(F.get(at, k)["w"] == x["w"], F.lit(False))
    fourth = third.withColumn(
        "_places", F.sort_array(F.array_compact(F.transform(at, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"]))))
    )
    places = F.col("_places")
    gaps = F.transform(places, lambda p, k: F.least(F.coalesce(F.get(places, k + 1) - p, F.lit(3)), F.lit(3)))
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x)
    return fourth.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_words", "_lines", "_windows", "_sorted", "_places")


def ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """The measurements and ``failures``, one bit for each rule of RULES that the text fails."""
    failed = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    # Spark copies deterministic columns into filters on them, and would measure every text again
    # for each rule. The partition number keeps the measurements where they are.
    here = F.spark_partition_id() * 0
    return measure(documents, text).withColumn("failures", (reduce(lambda a, b: a.bitwiseOR(b), failed) + here).cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of a ledger has no failure that the policy looks at."""
    return F.col("failures").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: how many rows fail it, and how many only it rejects.

    ``rows`` is a ledger. One pass; the result has one row per rule.
    """
    seen = F.col("failures").bitwiseAND(F.lit(bits(POLICIES[policy])))
    counts = rows.groupBy(seen.alias("failures")).agg(F.count(F.lit(1)).alias("n"))
    rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bits((r,))).cast("long").alias("bit")) for r in POLICIES[policy]]))
    return (
        counts.select("failures", "n", rule.alias("r")).groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_by_it_alone"),
        )
    )
