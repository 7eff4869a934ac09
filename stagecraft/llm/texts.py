"""Whole document texts inside Arrow tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecraft.session import ensure_checkpoint_dir, scratch_path, ship_library

# Texts handled at once inside a task; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

# A word, in the sense of every operator that counts words: a run of
# characters other than ASCII white space.  ``bytes.split()`` cuts the same way.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"


def slices(batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch whose last column holds texts into parts of about ``max_bytes``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(docs: DataFrame, keys: list[str | Column], work: Callable[[pa.RecordBatch, list[bytes]], dict],
              schema: str, arrow_schema: pa.Schema, text: str = "text") -> DataFrame:
    """Run ``work(rows, texts)`` over every document, a slice at a time.

    ``rows`` holds the ``keys`` columns, ``texts`` the UTF-8 bytes of the whole
    texts (a missing text is empty).  ``work`` returns the output columns.
    Other columns of ``docs`` never reach Python.
    """
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [t or b"" for t in part.column(part.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_pydict(work(part, texts), schema=arrow_schema)

    return docs.select(*keys, F.col(text).cast("binary").alias("_text")).mapInArrow(run, schema)


def map_text_groups(docs: DataFrame, keys: list[Column], work: Callable[[tuple, list[bytes]], dict], schema: str,
                    arrow_schema: pa.Schema, max_bytes: int = 8 * SLICE_BYTES) -> DataFrame:
    """Run ``work(key, texts)`` over the documents of a task that share their ``keys``, about ``max_bytes`` at a time.

    For counts by group: the more texts are counted together, the fewer rows
    go on.  ``work`` returns the output columns besides the keys, which come first.
    """
    ship_library(docs.sparkSession)
    names = arrow_schema.names[:len(keys)]

    def counted(groups: dict[tuple, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for key, texts in groups.items():
            columns = work(key, texts)
            rows = len(next(iter(columns.values())))
            held = {name: pa.repeat(pa.scalar(k, arrow_schema.field(name).type), rows) for name, k in zip(names, key)}
            yield pa.RecordBatch.from_pydict(held | columns, schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, list[bytes]] = {}
        size = 0
        for batch in batches:
            for part in slices(batch):
                *held, texts = (column.to_pylist() for column in part.columns)
                for text, *key in zip(texts, *held):
                    groups.setdefault(tuple(key), []).append(text or b"")
                    size += len(text or b"")
                if size >= max_bytes:
                    yield from counted(groups)
                    groups, size = {}, 0
        yield from counted(groups)

    return docs.select(*(k.alias(n) for k, n in zip(keys, names)), F.col("text").cast("binary").alias("_text")).mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """As ``kept``, but as a Parquet table, which takes far less room when the rows are sorted."""
    path = scratch_path(df.sparkSession, f"stored-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder,
    so that later steps neither repeat it nor depend on any one executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
