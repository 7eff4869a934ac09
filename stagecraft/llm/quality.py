"""Quality rules whose cutoffs carry a proven limit on false rejections.

Every text gets a few counts.  Fixed rules turn the counts into ratios, and a
ratio into a severity: 0 at the strictest cutoff anyone would want for it, 1 at
the laxest.  One number per language, the cutoff on the largest severity, then
decides.  It is chosen on labelled documents: going from lax to strict, a
cutoff is certified while the exact binomial test rejects "more than
``max_false_rejection`` of the good documents fall to it".  Testing in a fixed
order needs no correction inside a language; the error ``delta`` is shared out
among the languages (Bonferroni).  A language with too few labels to certify
anything rejects nothing beyond the base rules.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.texts import kept, map_texts

WINDOW = 5
LEVELS = 50

# ratio: (strictest cutoff, laxest cutoff)
RULES = {
    "symbols_per_word": (0.02, 1.0),
    "exclamations_per_word": (0.10, 1.5),
    "upper_share": (0.20, 0.95),
    "dup_line_share": (0.30, 0.95),
    "repeat_share": (0.10, 0.90),
}

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower",
           "n_exclamations"]
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                   0x85EBCA77C2B2AE63], dtype=np.uint64)


def _scrambled(codes: np.ndarray) -> np.ndarray:
    x = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def repeated_words(words: list[bytes]) -> int:
    """Words lying in five-word windows that occur at least twice, the first occurrence included."""
    n = len(words)
    if n <= WINDOW:
        return 0
    seen: dict[bytes, int] = {}
    codes = _scrambled(np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, n))
    windows = np.zeros(n - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        windows += codes[i:n - WINDOW + 1 + i] * _STEPS[i]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    covered = np.zeros(n, bool)
    for i in range(WINDOW):
        covered[starts + i] = True
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts of one text, in the order of ``_COUNTS``."""
    words = text.split()
    seen: set[bytes] = set()
    dup = n_lines = 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            n_lines += 1
            if line in seen:
                dup += 1
            else:
                seen.add(line)
    n = len(text)
    return (len(words), len(b"".join(words).decode("utf-8", "replace")), n - len(text.translate(None, b"#*$%&|<>")),
            dup, repeated_words(words), n_lines, n - len(text.translate(None, _UPPER)),
            n - len(text.translate(None, _LOWER)), text.count(b"!"))


def measure_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """One row per document: ``doc_id``, ``stratum``, the counts, ``base_failed`` and ``severity``.

    A null or empty text has no words and fails the base rules.  Repeated rows
    are measured one by one.
    """
    def work(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        columns = zip(*map(text_counts, texts)) if texts else [[]] * len(_COUNTS)
        return {"doc_id": rows.column(0), "stratum": rows.column(1)} | dict(zip(_COUNTS, map(list, columns)))

    keys = [F.col(doc_id).cast("long").alias("doc_id"), F.col(stratum).cast("string").alias("stratum")]
    counted = map_texts(
        docs, keys, work, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in _COUNTS),
        pa.schema([("doc_id", pa.int64()), ("stratum", pa.string()), *((c, pa.int64()) for c in _COUNTS)]), text)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("severity", severity())


def severity() -> Column:
    """Largest severity over all rules; 0 for a text that no rule could ever reject."""
    def share(a: str, b: Column) -> Column:
        return F.when(b > 0, F.col(a) / b).otherwise(0.0)

    ratios = {
        "symbols_per_word": share("n_symbols", F.col("n_words")),
        "exclamations_per_word": share("n_exclamations", F.col("n_words")),
        "upper_share": share("n_upper", F.col("n_upper") + F.col("n_lower")),
        "dup_line_share": share("n_dup_lines", F.col("n_lines")),
        "repeat_share": share("n_repeat_words", F.col("n_words")),
    }
    return F.greatest(F.lit(0.0), *[(ratios[k] - strict) / (lax - strict) for k, (strict, lax) in RULES.items()])


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly from its terms."""
    if k >= n:
        return 1.0
    top = math.lgamma(n + 1)
    terms = [top - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
             for i in range(k + 1)]
    most = max(terms)
    return min(1.0, math.exp(most) * math.fsum(math.exp(t - most) for t in terms))


def strictest_cutoff(rejected_at: np.ndarray, good: int, max_false_rejection: float, delta: float) -> float | None:
    """The strictest certified cutoff.

    ``rejected_at[j]`` counts the good documents whose severity lies above
    ``j / LEVELS`` but not above the next level.  Levels are tested from the laxest.
    """
    best, lost = None, 0
    for level in range(LEVELS, -1, -1):
        lost += int(rejected_at[level])
        if binomial_tail(lost, good, max_false_rejection) > delta:
            break
        best = level / LEVELS
    return best


def certified_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.02,
                      delta: float = 0.05) -> DataFrame:
    """``stratum``, ``cutoff``, ``n_good``: the certified cutoff of every stratum with good labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  Documents that fail
    the base rules take no part, since the cutoffs never decide on them.  Only
    counts by stratum and level leave the partial aggregation.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    level = F.when(F.col("severity") > 0, F.least(F.lit(LEVELS), F.ceil(F.col("severity") * LEVELS) - 1)).otherwise(-1)
    counts = kept(measured.where(~F.col("base_failed")).join(good, "doc_id")
                  .groupBy("stratum", level.cast("int").alias("level")).agg(F.count(F.lit(1)).alias("n")))
    share = delta / max(1, counts.select("stratum").distinct().count())

    def choose(levels: pd.DataFrame) -> pd.DataFrame:
        at = np.zeros(LEVELS + 1, np.int64)
        reached = levels[levels.level >= 0]
        at[reached.level.to_numpy()] = reached.n.to_numpy()
        n_good = int(levels.n.sum())
        best = strictest_cutoff(at, n_good, max_false_rejection, share)
        return pd.DataFrame({"stratum": levels.stratum.iloc[:1], "cutoff": [best], "n_good": [n_good]})

    return counts.groupBy("stratum").applyInPandas(choose, "stratum string, cutoff double, n_good long")


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``cutoff`` (null: none certified) and ``kept``."""
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), "cutoff")
    return (measured.join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left").drop("_stratum")
            .withColumn("kept", ~F.col("base_failed") & (F.col("cutoff").isNull() | (F.col("severity") <= F.col("cutoff")))))


def judge_documents(docs: DataFrame, labels: DataFrame, **limits) -> DataFrame:
    """Measure all ``docs``, certify cutoffs on ``labels`` and judge every document."""
    measured = kept(measure_texts(docs))
    return judge(measured, certified_cutoffs(measured, labels, **limits))
