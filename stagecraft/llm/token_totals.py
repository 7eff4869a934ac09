"""Token counts by source, language and tokenizer version, kept up to date by signed changes.

Every change to the corpus is a batch of signed counts: an inserted document
adds, a deleted one subtracts, a recounted one does both.  The totals are a
stored table; a batch is added to it by the next version of the table, which
also lists the batch.  Committing a batch again therefore changes nothing, a
job may be repeated after any failure, and reading the totals costs the same
however many batches came before.
"""

from __future__ import annotations

import base64
import hashlib
import os

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm.texts import kept, map_texts
from stagecraft.sinks.versioned import PREFIX, newest_complete, write_version

KEYS = ["source", "lang", "tokenizer"]
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_ENCODINGS: dict[str, tiktoken.Encoding] = {}


def _encoding(version: str, ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, built once in each Python process."""
    if version not in _ENCODINGS:
        pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _ENCODINGS[version] = tiktoken.Encoding(version, pat_str=SPLIT, mergeable_ranks=pairs, special_tokens={})
    return _ENCODINGS[version]


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_tokens`` of every row; a null text has no tokens.

    ``ranks_file`` is a vocabulary of the driver's machine (at most a few MB);
    its content travels to the executors, its name and hash are the version.
    """
    with open(ranks_file, "rb") as f:
        ranks = f.read()
    version = f"{os.path.splitext(os.path.basename(ranks_file))[0]}@{hashlib.sha256(ranks).hexdigest()[:8]}"
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        encode = _encoding(version, shared.value).encode_ordinary
        return {"doc_id": rows.column(0), "source": rows.column(1), "lang": rows.column(2), "tokenizer": [version] * len(texts),
                "n_tokens": [len(encode(t.decode("utf-8", "replace"))) for t in texts]}

    keys = [F.col("doc_id").cast("long").alias("doc_id"), *(F.col(c).cast("string").alias(c) for c in ("source", "lang"))]
    return map_texts(docs, keys, work, "doc_id long, source string, lang string, tokenizer string, n_tokens long",
                     pa.schema([("doc_id", pa.int64()), *((k, pa.string()) for k in KEYS), ("n_tokens", pa.int64())]))


def changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Signed totals by ``KEYS`` of counted documents that come and go; a revised document is in both."""
    signed = None
    for counted, sign in ((inserted, 1), (deleted, -1)):
        if counted is not None:
            part = counted.select(*KEYS, F.lit(sign).cast("long").alias("n_docs"), (sign * F.col("n_tokens")).alias("n_tokens"))
            signed = part if signed is None else signed.unionByName(part)
    if signed is None:
        raise ValueError("a batch needs inserted or deleted documents")
    return signed.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))


class TokenTotals:
    """Totals stored under ``folder``: a row for each group, and one for each committed batch."""

    SCHEMA = ", ".join([*(f"{k} string" for k in KEYS), "n_docs long", "n_tokens long", "batch string"])

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _read(self, number: int) -> DataFrame:
        read = self.spark.read.schema(self.SCHEMA)
        return read.parquet(f"{self.folder}/{PREFIX}{number}") if number else self.spark.createDataFrame([], self.SCHEMA)

    def commit(self, batch: str, changed: DataFrame) -> bool:
        """Add the changes of ``batch``; False, and nothing is computed, if the totals already hold them.

        A batch that another writer committed in between is kept: the changes are added to the newer totals.
        """
        counted = None
        while True:
            number = newest_complete(self.spark, self.folder) or 0
            before = self._read(number)
            if not before.where(F.col("batch") == batch).isEmpty():
                return False
            if counted is None:
                counted = kept(changed.select(*KEYS, "n_docs", "n_tokens"))
            totals = (before.where("batch IS NULL").drop("batch").unionByName(counted)
                      .groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
                      .where("n_docs <> 0 OR n_tokens <> 0").withColumn("batch", F.lit(None).cast("string")))
            mark = self.spark.range(1).select(*(F.lit(None).cast("string").alias(k) for k in KEYS),
                                              *(F.lit(None).cast("long").alias(c) for c in ("n_docs", "n_tokens")), F.lit(batch).alias("batch"))
            listed = before.where("batch IS NOT NULL").unionByName(mark)
            if write_version(totals.unionByName(listed), self.folder, after=number):
                return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``n_docs``, ``n_tokens`` of what is left of the corpus."""
        return self._read(newest_complete(self.spark, self.folder) or 0).where("batch IS NULL").drop("batch")
