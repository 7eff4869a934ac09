"""Language identification: naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.texts import map_texts, slices
from stagecraft.session import ship_library

BUCKETS = 1 << 15
ORDERS = (2, 3, 4)
SMOOTHING = 0.5
UNDETERMINED = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
# Between texts, so that no n-gram sees two of them.
_GAP = "\n" * (max(ORDERS) - 1)


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """First character of every text, and for each order the bucket of the n-gram at every character."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + len(_GAP)
    starts = np.cumsum(sizes) - sizes
    codes = np.frombuffer((_GAP.join(texts) + 2 * _GAP).encode("utf-32-le", "replace"), np.uint32)
    n = int(sizes.sum())
    mixed, grams = np.zeros(n, np.uint32), []
    for i in range(max(ORDERS)):
        mixed = mixed + codes[i:i + n] * _FACTORS[i]
        if i + 1 in ORDERS:
            spread = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            grams.append(spread >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return starts, grams


def _strings(texts: list[bytes]) -> list[str]:
    return [t.decode("utf-8", "replace").lower() for t in texts]


class LanguageModel:
    """Log-probabilities, one row for each language and one column for each n-gram bucket."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        order = np.argsort(np.array(languages, object)) if languages else []
        self.languages = [languages[i] for i in order]
        smoothed = counts[order] + SMOOTHING if len(languages) else np.zeros((0, BUCKETS))
        self.log = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """Most probable language and its posterior probability (equal priors; ties to the smaller name)."""
        strings = _strings(texts)
        if not self.languages or not texts:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        starts, grams = gram_buckets(strings)
        scores = np.array([sum(np.add.reduceat(row[g], starts, dtype=np.float64) for g in grams) for row in self.log])
        best = scores.argmax(axis=0)
        posterior = 1.0 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        known = [any(map(str.isalpha, s)) for s in strings]
        return ([self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)],
                [float(p) if k else 0.0 for p, k in zip(posterior, known)])


def train(labelled: DataFrame) -> LanguageModel:
    """Fit on every row of ``labelled`` (``text``, ``lang``); rows without a language are left out.

    Each task adds up its own counts, Spark adds up the tasks'.  The driver
    receives one count for each language and bucket.
    """
    ship_library(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                langs = np.array(part.column(0).to_pylist(), object)
                texts = np.array([t or b"" for t in part.column(1).to_pylist()] + [None], object)[:-1]
                for lang in set(langs):
                    _, grams = gram_buckets(_strings(texts[langs == lang].tolist()))
                    own = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    for g in grams:
                        own += np.bincount(g, minlength=BUCKETS)
        for lang, own in totals.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                              pa.array(own[used])], ["lang", "bucket", "n"])

    counted = (labelled.where("lang IS NOT NULL").select(F.col("lang").cast("string"), F.col("text").cast("binary").alias("text"))
               .mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    rows = counted.toArrow()
    names = rows.column("lang").to_numpy(zero_copy_only=False)
    languages = sorted(set(names))
    counts = np.zeros((len(languages), BUCKETS))
    if languages:
        counts[np.searchsorted(np.array(languages, object), names), rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return LanguageModel(languages, counts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` of every row.

    A null text or one without a letter is undetermined, with score 0, and so
    is everything when the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        languages, scores = shared.value.predict(texts)
        return {"doc_id": rows.column(0), "lang_pred": languages, "score": scores}

    return map_texts(docs, [F.col("doc_id").cast("long").alias("doc_id")], work,
                     "doc_id long, lang_pred string, score double",
                     pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())]))


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, chosen by id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
