"""Reversible line deduplication over a growing and shrinking corpus.

The index has two parts, both cut into shards by the hash of a line's key:

* ``references``: exactly which document holds which line key (one row for
  each pair), the source of all counts;
* ``filters``: per shard a cuckoo filter of the keys held by two or more
  documents, a few bytes a key.

Documents are cleaned against the index: their keys probe the filters, and
only keys that a filter reports are looked up in the reference counts, which
correct the filter's rare errors.  Deleting documents removes their references
and takes keys that lost their second holder out of the filters, so lines come
back in the documents that remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm.cuckoo import CuckooFilter
from stagecraft.llm.texts import kept, map_texts
from stagecraft.session import ship_library

MIN_CHARS = 10
# Copies of a shard's filter, so that the references to one very common line are probed by many tasks.
SPREAD = 16

_REFERENCES = "key binary, doc_id long"
_FILTERS = "shard int, filter binary"


def line_key(line: bytes) -> bytes:
    """128-bit key of a line without its outer white space and A-Z lower-cased; empty for a short line."""
    line = line.strip().lower()
    if len(line) < MIN_CHARS or len(line) < 4 * MIN_CHARS and len(line.decode("utf-8", "replace")) < MIN_CHARS:
        return b""
    return xxhash.xxh3_128_digest(line)


def line_references(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id``: one row for every line key of every document.

    Rows without an id hold no lines; rows that share an id count as one document.
    """
    def work(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        keys, counts = [], []
        for text in texts:
            own = {line_key(line) for line in text.split(b"\n")} - {b""}
            keys += own
            counts.append(len(own))
        return {"key": keys, "doc_id": np.repeat(rows.column(0).to_numpy(zero_copy_only=False), counts)}

    return map_texts(docs.where("doc_id IS NOT NULL"), [F.col("doc_id").cast("long").alias("doc_id")], work,
                     _REFERENCES, pa.schema([("key", pa.binary()), ("doc_id", pa.int64())]))


def shared_keys(references: DataFrame) -> DataFrame:
    """``key``, ``owner`` of the keys that two or more documents hold; the smallest id owns."""
    return (references.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("_last"))
            .where("owner < _last").drop("_last"))


@dataclass
class LineIndex:
    """State of the deduplication; ``references`` and ``filters`` can be stored and read as tables."""

    references: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, shards: int | None = None) -> LineIndex:
        """``shards`` is fixed for an index's life; choose it so that a shard's keys fit one task."""
        ship_library(spark)
        shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(spark.createDataFrame([], _REFERENCES), spark.createDataFrame([], _FILTERS), shards)

    def _shard(self):
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int")

    def update(self, inserts: DataFrame | None = None, deletes: DataFrame | None = None) -> LineIndex:
        """The index after deleting the documents in ``deletes`` (``doc_id``) and inserting ``inserts`` (whole
        documents; an id already present must be deleted in the same call to be revised)."""
        references = self.references
        if deletes is not None:
            references = references.join(deletes.select("doc_id").distinct(), "doc_id", "left_anti").select("key", "doc_id")
        if inserts is not None:
            references = references.unionByName(line_references(inserts))
        references = kept(references)
        before = shared_keys(self.references).select("key", F.lit(-1).alias("change"))
        after = shared_keys(references).select("key", F.lit(1).alias("change"))
        changes = (before.unionByName(after).groupBy("key").agg(F.sum("change").alias("change")).where("change <> 0")
                   .select(self._shard().alias("shard"), F.xxhash64("key").alias("hash"), "change"))

        def apply(changed: pa.Table, stored: pa.Table) -> pa.Table:
            hashes = changed.column("hash").to_numpy()
            entering = changed.column("change").to_numpy() > 0
            layers = [CuckooFilter.from_bytes(b) for b in stored.column("filter").to_pylist()]
            # The filter that holds a key always reports it.  If another one does too, by mistake, the key stays in:
            # the exact counts correct that, while a key taken out of the wrong filter would be lost.
            leaving = hashes[~entering]
            reported = [layer.contains(leaving) for layer in layers]
            certain = np.sum(reported, axis=0) == 1
            for layer, held in zip(layers, reported):
                layer.remove(leaving[held & certain])
            entering = hashes[entering]
            if len(entering) and not (layers and layers[-1].add(entering)):
                size = len(entering)
                while not (layer := CuckooFilter.sized(size)).add(entering):
                    size *= 2
                layers.append(layer)
            shard = (changed if changed.num_rows else stored).column("shard")[0]
            return pa.table({"shard": pa.array([shard.as_py()] * len(layers), pa.int32()),
                             "filter": pa.array([x.to_bytes() for x in layers], pa.binary())})

        filters = (changes.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(apply, _FILTERS))
        return LineIndex(references, kept(filters), self.shards)

    def repeated_lines(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``keys``: the line keys that each of ``docs`` loses to a smaller id.

        ``docs`` (``doc_id``) are documents of the index.
        """
        ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        held = self.references.join(ids, "doc_id", "left_semi")
        return self._losses(held)

    def all_repeated_lines(self) -> DataFrame:
        """As ``repeated_lines``, for all documents of the index."""
        return self._losses(self.references)

    def _losses(self, held: DataFrame) -> DataFrame:
        part = F.pmod("doc_id", F.lit(SPREAD)).cast("int").alias("part")
        probes = held.select("key", "doc_id", self._shard().alias("shard"), F.xxhash64("key").alias("hash"), part)
        filters = self.filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))

        def probe(rows: pa.Table, stored: pa.Table) -> pa.Table:
            hashes = rows.column("hash").to_numpy()
            found = np.zeros(len(hashes), bool)
            for data in stored.column("filter").to_pylist():
                found |= CuckooFilter.from_bytes(data).contains(hashes)
            return rows.select(["key", "doc_id"]).filter(pa.array(found))

        reported = (probes.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part"))
                    .applyInArrow(probe, _REFERENCES))
        return (reported.join(shared_keys(self.references), "key").where("doc_id <> owner")
                .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def drop_lines(docs: DataFrame, losses: DataFrame, n_lines: str = "n_lines", n_dropped: str = "n_dropped") -> DataFrame:
    """``docs`` with ``text`` freed of the lines whose keys ``losses`` names, plus the numbers of lines before and lost.

    ``n_lines`` and ``n_dropped`` name the two new columns; columns of these
    names are replaced, all others pass through.  A null text counts as one
    empty line and stays null.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("struct<text: binary, n_lines: bigint, n_dropped: bigint>")
    def clean(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in parts:
            out, before, dropped = [], [], []
            for text, lost in zip(texts, keys):
                text, lost = text.as_py(), lost.as_py()
                lines = (text or b"").split(b"\n")
                before.append(len(lines))
                if lost:
                    lost = set(lost)
                    lines = [line for line in lines if line_key(line) not in lost]
                    text = b"\n".join(lines)
                out.append(text)
                dropped.append(before[-1] - len(lines))
            yield pa.StructArray.from_arrays([pa.array(out, pa.binary()), pa.array(before, pa.int64()),
                                              pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    lost = losses.select(F.col("doc_id").alias("_id"), F.col("keys").alias("_lost"))
    cleaned = (docs.join(lost, F.col("doc_id") == F.col("_id"), "left")
               .withColumn("_clean", clean(F.col("text").cast("binary"), F.col("_lost"))))
    return (cleaned.withColumn("text", F.col("_clean.text").cast("string")).withColumn(n_lines, F.col("_clean.n_lines"))
            .withColumn(n_dropped, F.col("_clean.n_dropped")).drop("_id", "_lost", "_clean"))
