"""Quality rules whose cutoffs keep the share of wrongly rejected good documents low.

Each document gets counts (words, symbols, repeated lines and passages and so
on) and, from them, a share per rule. Two base rules are fixed. The other
cutoffs are learned from labelled documents, apart for short, medium and long
texts: a cutoff is tightened step by step as long as an exact binomial test
shows that it rejects fewer good documents than allowed. The steps of one rule
form a fixed sequence that ends at the first failure; the error level is divided
by the number of rules and strata. Without enough labels a rule stays unused.

Odd input: a NULL or empty text has no words, all counts are 0 and it fails the
base rules; labels that are NULL or belong to no document are ignored.
"""

from __future__ import annotations

import math
import string

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import keep_stage, map_texts, quoted, read_table

SYMBOLS = b"#*$%&|<>"
PASSAGE_WORDS = 8

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: Share of good documents that all learned rules together may reject in a stratum, and the error level of that claim.
FALSE_REJECTIONS = 0.03
ERROR_LEVEL = 0.05

#: First word count of each stratum.
STRATA = (0, 100, 400)

#: Each rule's count and what it is divided by; shares are held in thousandths.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_punctuation", "n_capitals"]
PUNCTUATION = string.punctuation.encode()
CAPITALS = string.ascii_uppercase.encode()
SPACES = b" \t\n\x0b\x0c\r"


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of eight words that occur twice or more in the text."""
    if len(words) <= PASSAGE_WORDS:
        return 0
    key = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    factor = 0x9E3779B97F4A7C15
    for width in (1, 2, 4):
        key = key[:-width] * np.uint64(pow(factor, width, 1 << 64)) + key[width:]
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    if not same.any():
        return 0
    found = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    found[starts] += 1
    np.subtract.at(found, starts + PASSAGE_WORDS, 1)
    return int((np.cumsum(found) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    size = len(data)
    without = lambda chars: size - len(data.translate(None, chars))
    return (len(words), len(text) - without(SPACES), without(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
            len(lines), without(PUNCTUATION), without(CAPITALS))


def measure_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, the counts, the verdict of the base rules, and the stratum."""
    def prepare():
        return lambda texts: list(zip(*map(text_counts, texts))) or [[] for _ in COUNTS]

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    stratum = sum((F.col("n_words") >= least).cast("int") for least in STRATA[1:])
    return map_texts(docs, prepare, [(c, "long") for c in COUNTS], id_col, text_col).withColumn("base_failed", failed).withColumn("stratum", stratum)


def share(rule: str):
    """A rule's share of a document, in thousandths."""
    count, base = RULES[rule]
    return F.floor(1000 * F.col(count) / F.greatest(F.col(base), F.lit(1))).cast("int")


def tail(found: int, tried: int, rate: float) -> float:
    """Probability of at most ``found`` cases in ``tried`` at the given rate.

    Summed from the largest term down; ``found`` lies below the expected number.
    """
    log = (math.lgamma(tried + 1) - math.lgamma(found + 1) - math.lgamma(tried - found + 1)
           + found * math.log(rate) + (tried - found) * math.log1p(-rate))
    term = total = math.exp(log)
    for i in range(found, 0, -1):
        term *= i / (tried - i + 1) * (1 - rate) / rate
        total += term
        if term < 1e-17 * total:
            break
    return total


def certified_cutoff(good: dict[int, int], allowed: float, level: float) -> int | None:
    """The lowest share that may be rejected from, or None.

    ``good`` counts the good documents at each share. Cutoffs are tried from the
    highest share down; each must be shown to reject less than ``allowed``.
    """
    tried, rejected, best = sum(good.values()), 0, None
    if not tried or tail(0, tried, allowed) > level:
        return None
    for value in sorted(good, reverse=True):
        best = value + 1
        rejected += good[value]
        if rejected >= allowed * tried or tail(rejected, tried, allowed) > level:
            return best
    return best


def fit_cutoffs(measured: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", label_col: str = "quality") -> dict[tuple[int, str], int]:
    """Cutoff of each stratum and rule, from all labelled documents.

    Only how many good documents have each share reaches the driver: at most a
    thousand counts per rule and stratum.
    """
    good = labels.where(F.col(label_col) == 1).select(quoted(id_col).alias(id_col)).distinct()
    shares = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), share(rule).alias("share")) for rule in RULES]))
    rows = (measured.where(~F.col("base_failed")).join(good, id_col, "left_semi").select("stratum", shares.alias("s"))
            .groupBy("stratum", "s.rule", "s.share").count().collect())
    tests = len(RULES) * len(STRATA)
    cutoffs = {}
    for stratum in range(len(STRATA)):
        for rule in RULES:
            found = {r["share"]: r["count"] for r in rows if r["stratum"] == stratum and r["rule"] == rule}
            cutoff = certified_cutoff(found, FALSE_REJECTIONS / len(RULES), ERROR_LEVEL / tests)
            if cutoff is not None:
                cutoffs[stratum, rule] = cutoff
    return cutoffs


def apply_cutoffs(measured: DataFrame, cutoffs: dict[tuple[int, str], int]) -> DataFrame:
    """Add ``failed_rules`` and ``kept``."""
    broken = [F.when((F.col("stratum") == stratum) & (share(rule) >= cutoff), F.lit(rule)) for (stratum, rule), cutoff in cutoffs.items()]
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return measured.withColumn("failed_rules", failed).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, the base verdict, the learned rules it breaks, and whether it is kept."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    # Labels meet the counts, not the texts, which therefore are not shuffled.
    measured = keep_stage(measure_texts(docs))
    return apply_cutoffs(measured, fit_cutoffs(measured, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")
