"""Remove every byte that lies in a passage occurring elsewhere, across the whole corpus.

Every window of ``PASSAGE`` bytes is named by the smallest hash of the shorter
grams inside it, so equal windows have equal names wherever they stand.
Neighbouring windows named by one gram form a run; runs whose name occurs once are
settled.  The texts of the others, each distinct one once, are dealt out by
name into shards.  A shard's texts get a suffix array by induced sorting and
common prefixes in text order; a window repeats exactly if its suffix shares
``PASSAGE`` bytes with a neighbour in the array, or its run's text has copies.

A passage quoted everywhere between ever different words gives one name more
distinct texts than a shard can hold.  The windows of such common names are
counted by their own hashes instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.suffix_array import common_prefixes, suffix_array
from stagecraft.llm.texts import kept, map_texts
from stagecraft.session import ship_library

PASSAGE = 200
GRAM = 64  # a power of two
SHARD_BYTES = 2_000_000
# Runs of one name whose texts may share a shard; each has at most 2 * PASSAGE bytes.
CROWD = 5_000
END = 0xFF  # occurs in no UTF-8 text


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place on, built up from halves."""
    h = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    factor, n = 0x9E3779B97F4A7C15, 1
    while n < GRAM:
        h = h[:-n] * np.uint64(factor) + h[n:]
        factor, n = factor * factor % (1 << 64), 2 * n
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def window_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, name) of the runs of equally named windows of a text."""
    if len(text) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = gram_hashes(np.frombuffer(text, np.uint8))
    least, n, width = grams, 1, PASSAGE - GRAM + 1
    while 2 * n <= width:
        least, n = np.minimum(least[:-n], least[n:]), 2 * n
    if n < width:
        least = np.minimum(least[:n - width], least[width - n:])
    # A run also ends where its naming gram drops out, so equal windows of a periodic text lie in separate runs.
    starts = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1])))
    return starts, np.diff(np.append(starts, len(least))), least[starts].view(np.int64)


def _content(text: bytes, start: int, windows: int) -> int:
    return xxhash.xxh3_64_intdigest(text[start:start + windows + PASSAGE - 1])


def named_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``windows``, ``name``, ``content`` (hash of the run's text) of all runs."""
    def work(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        runs = [window_runs(t) for t in texts]
        starts, windows, names = (np.concatenate([np.zeros(0, np.int64), *(r[i] for r in runs)]) for i in range(3))
        counts = [len(r[0]) for r in runs]
        content = np.fromiter((_content(t, a, n) for t, r in zip(texts, runs) for a, n in zip(r[0].tolist(), r[1].tolist())),
                              np.uint64, len(starts))
        return {"doc_id": np.repeat(rows.column(0).to_numpy(zero_copy_only=False), counts),
                "start": starts.astype(np.int32), "windows": windows.astype(np.int32), "name": names,
                "content": content.view(np.int64)}

    return map_texts(docs.where("doc_id IS NOT NULL"), [F.col("doc_id").cast("long").alias("doc_id")], work,
                     "doc_id long, start int, windows int, name long, content long",
                     pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()),
                                ("name", pa.int64()), ("content", pa.int64())]))


def shared_names(docs: DataFrame) -> DataFrame:
    """``name`` and number ``n`` of the runs that occur at least twice."""
    def work(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        return {"name": np.concatenate([np.zeros(0, np.int64), *(window_runs(t)[2] for t in texts)])}

    names = map_texts(docs, [], work, "name long", pa.schema([("name", pa.int64())]))
    return names.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def repeated_windows(texts: list[bytes], windows: np.ndarray, copied: np.ndarray) -> list[np.ndarray]:
    """For each run's text, which of its windows occur again in ``texts`` or in a copy of the text."""
    joined = bytes([END]).join(texts)
    text = np.frombuffer(joined + bytes([END]) * 9, np.uint8)
    n = len(joined) + 1
    array = suffix_array(np.append(text[:n - 1].astype(np.int16) + 1, 0), 257)
    previous, common = common_prefixes(text, array)
    alike = np.flatnonzero(common >= PASSAGE)
    repeated = np.zeros(n, bool)
    repeated[alike] = True
    repeated[previous[alike]] = True
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return [np.ones(w, bool) if c else repeated[a:a + w] for a, w, c in zip(starts, windows.tolist(), copied.tolist())]


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def repeated_spans(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``spans``: per document the byte ranges (first, past) covered by repeated passages, unmerged."""
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    names = shared_names(docs).select("name", (F.col("n") > crowd).alias("common"))
    held = kept(named_runs(docs).join(names, "name"))
    found = kept(searched_runs(docs, held))
    repeats = found.where("hash IS NULL").select("name", "content", "first", "past").unionByName(
        counted_repeats(found.where("hash IS NOT NULL")))
    return (held.join(repeats, ["name", "content"])
            .groupBy("doc_id").agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("first"),
                                                           (F.col("start") + F.col("past") + (PASSAGE - 1)).alias("past"))).alias("spans")))


def searched_runs(docs: DataFrame, held: DataFrame) -> DataFrame:
    """``name``, ``content``, ``first``, ``past``, ``hash``: the repeated windows of every distinct text of ``held``.

    Texts of a common name are only cut into their windows, one row each with its ``hash``, for ``counted_repeats``.
    """
    distinct = held.groupBy("name", "content", "common").agg(F.min(F.struct("doc_id", "start", "windows")).alias("at"),
                                                             F.count(F.lit(1)).alias("n"))
    wanted = distinct.groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("at.start", "at.windows", "name", "content", "common", (F.col("n") > 1).alias("copied"))).alias("runs"))
    run_schema = "name long, content long, windows int, copied boolean, common boolean, text binary"
    run_arrow = pa.schema([("name", pa.int64()), ("content", pa.int64()), ("windows", pa.int32()),
                           ("copied", pa.bool_()), ("common", pa.bool_()), ("text", pa.binary())])

    def cut_out(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        out = [(r["name"], r["content"], r["windows"], r["copied"], r["common"], t[r["start"]:r["start"] + r["windows"] + PASSAGE - 1])
               for t, own in zip(texts, rows.column(0).to_pylist()) for r in own]
        return dict(zip(run_arrow.names, map(list, zip(*out)))) if out else {k: [] for k in run_arrow.names}

    # The texts of one name meet in one task, unless the name is common.
    shards = (map_texts(docs.join(wanted, "doc_id"), ["runs"], cut_out, run_schema, run_arrow)
              .repartition("name", F.when(F.col("common"), F.col("content"))).sortWithinPartitions("common", "name"))
    schema = pa.schema([("name", pa.int64()), ("content", pa.int64()), ("first", pa.int32()), ("past", pa.int32()), ("hash", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 5, schema)], schema=schema)

        def found(rows: list[tuple]) -> pa.RecordBatch:
            name, content, windows, copied, _, texts = zip(*rows)
            flags = repeated_windows(list(texts), np.array(windows), np.array(copied))
            return table([(*key, a, b, None) for key, own in zip(zip(name, content), flags) for a, b in zip(*(x.tolist() for x in _spans(own)))])

        def cut(name: int, content: int, windows: int, copied: bool, _: bool, text: bytes) -> list[tuple]:
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(text[k:k + PASSAGE]) for k in range(windows)), np.uint64, windows)
            own = [(name, content, k, k + 1, h) for k, h in enumerate(hashes.view(np.int64).tolist())]
            return own * (1 + copied)  # a text with copies counts twice

        shard, size, pieces = [], 0, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[4]:
                    pieces += cut(*row)
                    if len(pieces) >= 50_000:
                        yield table(pieces)
                        pieces = []
                    continue
                if size >= SHARD_BYTES and row[0] != shard[-1][0]:  # never between runs of one name
                    yield found(shard)
                    shard, size = [], 0
                shard.append(row)
                size += len(row[5]) + 1
        if shard:
            yield found(shard)
        if pieces:
            yield table(pieces)

    return shards.mapInArrow(search, "name long, content long, first int, past int, hash long")


def counted_repeats(windows: DataFrame) -> DataFrame:
    """``name``, ``content``, ``first``, ``past``: the windows of common names whose hash occurs at least twice."""
    repeated = windows.groupBy("name", "hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    # A text has at most PASSAGE windows, so these lists are short.
    places = windows.join(repeated, ["name", "hash"]).groupBy("name", "content").agg(F.array_sort(F.collect_set("first")).alias("at"))
    first = F.filter("at", lambda k: ~F.array_contains("at", k - 1)).alias("first")
    last = F.filter("at", lambda k: ~F.array_contains("at", k + 1)).alias("last")
    return (places.select("name", "content", F.explode(F.arrays_zip(first, last)).alias("span"))
            .select("name", "content", "span.first", (F.col("span.last") + 1).alias("past")))


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[list[int]] = []
    for first, past in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], past)
        else:
            out.append([first, past])
    return out


def remove_repeated_passages(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``kept`` (remaining bytes), ``n_bytes``, ``n_removed``, ``spans`` (removed byte ranges) of every row.

    A null text is empty.  Rows without an id are returned whole and compared
    with nothing.  Rows that share an id must be copies of one another.  Names
    with more than ``crowd`` runs are settled by window hashes.
    """
    ship_library(docs.sparkSession)
    schema = "doc_id long, kept binary, n_bytes long, n_removed long, spans array<struct<first: int, past: int>>"
    span = pa.list_(pa.struct([("first", pa.int32()), ("past", pa.int32())]))
    arrow = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                       ("spans", span)])

    def cut(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        left, gone = [], []
        for text, spans in zip(texts, rows.column(1).to_pylist()):
            spans = merged([(s["first"], s["past"]) for s in spans or ()])
            ends = [0, *(b for _, b in spans)]
            starts = [*(a for a, _ in spans), len(text)]
            left.append(b"".join(text[a:b] for a, b in zip(ends, starts)))
            gone.append([{"first": a, "past": b} for a, b in spans])
        sizes = list(map(len, texts))
        return {"doc_id": rows.column(0), "kept": left, "n_bytes": sizes,
                "n_removed": [n - len(t) for n, t in zip(sizes, left)], "spans": gone}

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(repeated_spans(docs, crowd), "doc_id", "left")
    return map_texts(rows, ["doc_id", "spans"], cut, schema, arrow)
