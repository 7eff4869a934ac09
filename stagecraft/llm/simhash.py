"""SimHash fingerprints and the links between those that differ in few bits.

Linking works on distinct fingerprints.  The 64 bits are cut into four blocks;
fingerprints at most two bits apart agree on at least two blocks, so each is
sent to the six groups that its pairs of blocks name.  Inside a task the
fingerprints are sorted by Gray rank, which puts similar ones side by side, and
a hierarchy is built over them: a node keeps the bits on which everything below
it agrees.  Two nodes that differ in too many of the bits both have fixed
cannot contain a link, so whole groups are discarded at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.components import connected_components
from stagecraft.llm.texts import kept, map_texts
from stagecraft.session import ship_library

SEED = 42
FAN_OUT = 16
# Node pairs expanded at once, and fingerprints indexed at once inside a task.
CHUNK = 1 << 12
INDEXED = 1 << 20
BLOCKS = list(combinations(range(4), 2))


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles (A-Z lower-cased, repeats counted); 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        digests = xxhash.xxh64_digest(joined, SEED)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[:-shingle].tolist()]
        digest = xxhash.xxh64_digest
        digests = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())])
    n = len(digests) // 8
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(n, 8), axis=1)
    whole = n - n % 255
    ones = (bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
            + bits[whole:].sum(axis=0, dtype=np.int64))
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64-bit) of every row; a null text has no words."""
    def work(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        return {"doc_id": rows.column(0), "fingerprint": [fingerprint(t, shingle) for t in texts]}

    return map_texts(docs, [F.col("doc_id").cast("long").alias("doc_id")], work, "doc_id long, fingerprint long",
                     pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())]))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _hierarchy(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(fixed bits, their values) of the nodes of every level, leaves first."""
    levels = [(np.full(len(codes), ~np.uint64(0)), codes)]
    ones = zeros = codes
    while len(ones) > FAN_OUT:
        starts = np.arange(0, len(ones), FAN_OUT)
        ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(zeros, starts)
        levels.append((~(ones ^ zeros), ones))
    return levels


def near_pairs(codes: np.ndarray, max_bits: int, same: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of Gray-sorted ``codes`` that differ in at most ``max_bits`` bits, in none of the mask ``same``."""
    levels = _hierarchy(codes)
    top = len(levels[-1][0])
    first, second = np.triu_indices(top)
    todo = [(len(levels) - 1, first, second)]
    children = np.arange(FAN_OUT)
    while todo:
        level, a, b = todo.pop()
        if len(a) > CHUNK * FAN_OUT:
            half = len(a) // 2
            todo += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        fixed, values = levels[level]
        apart = (values[a] ^ values[b]) & fixed[a] & fixed[b]
        near = (np.bitwise_count(apart) <= max_bits) & ((apart & np.uint64(same)) == 0)
        a, b = a[near], b[near]
        if level == 0:
            proper = a < b
            if proper.any():
                yield a[proper], b[proper]
            continue
        below = len(levels[level - 1][0])
        for i in range(0, len(a), CHUNK):
            x = np.broadcast_to((a[i:i + CHUNK, None] * FAN_OUT + children)[:, :, None], (len(a[i:i + CHUNK]), FAN_OUT, FAN_OUT))
            y = np.broadcast_to((b[i:i + CHUNK, None] * FAN_OUT + children)[:, None, :], x.shape)
            inside = (x <= y) & (y < below)
            todo.append((level - 1, x[inside], y[inside]))


def local_roots(codes: np.ndarray, max_bits: int, same: int = 0) -> np.ndarray:
    """For Gray-sorted ``codes``, the index of the first code that each is linked to through near pairs."""
    root = np.arange(len(codes))
    for a, b in near_pairs(codes, max_bits, same):
        while True:
            x, y = root[a], root[b]
            if (x == y).all():
                break
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """``a``, ``b``: links that join exactly the fingerprints that near pairs connect.

    Each task links its fingerprints to one root of their group, so a crowded
    group gives as many rows as it has members, never all its pairs.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("two agreeing blocks of four are certain only up to two differing bits")
    ship_library(distinct.sparkSession)
    block = [F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF) for i in range(4)]
    groups = F.explode(F.array(*[F.struct(F.lit(k).alias("pair"), (F.shiftleft(block[i], 16) + block[j]).alias("bits"))
                                 for k, (i, j) in enumerate(BLOCKS)]))
    dealt = (distinct.select("fingerprint", groups.alias("g")).select("fingerprint", "g.pair", "g.bits")
             .repartition("pair", "bits").sortWithinPartitions("pair", "bits"))

    def linked(codes: np.ndarray, pair: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        first = BLOCKS[pair]
        order = [*first, *(i for i in range(4) if i not in first)]
        moved = np.zeros(len(codes), np.uint64)
        for i in order:  # the shared blocks lead, so each group is one run of the Gray order
            moved = (moved << np.uint64(16)) | ((codes >> np.uint64(16 * i)) & np.uint64(0xFFFF))
        by_rank = np.argsort(gray_rank(moved))
        root = local_roots(moved[by_rank], max_bits, same=0xFFFFFFFF << 32)
        joined = root != np.arange(len(root))
        return codes[by_rank[joined]], codes[by_rank[root[joined]]]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush(rows: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
            codes, pairs = (np.concatenate([r[i] for r in rows]) for i in (0, 1))
            for pair in np.unique(pairs):
                a, b = linked(codes[pairs == pair].view(np.uint64), int(pair))
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            rows = tuple(batch.column(i).to_numpy() for i in range(3))
            if held and sum(len(r[0]) for r in held) >= INDEXED:  # cut only between groups
                last = (held[-1][1][-1], held[-1][2][-1])
                new = np.flatnonzero((rows[1] != last[0]) | (rows[2] != last[1]))
                if len(new):
                    held.append(tuple(r[:new[0]] for r in rows))
                    yield from flush(held)
                    held, rows = [], tuple(r[new[0]:] for r in rows)
            if len(rows[0]):
                held.append(rows)
        if held:
            yield from flush(held)

    return dealt.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``: the smallest id reachable over links.

    Every row of ``docs`` gets one row.  Texts without words share the zero
    fingerprint and are linked like any other.  A component of rows without
    ids only has a null ``component_id``.
    """
    printed = kept(fingerprints(docs, shingle))
    holders = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(holders.select("fingerprint"), max_bits))
    placed = holders.join(roots, holders.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    components = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(components, "root").select("fingerprint", "component_id")
    return (printed.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
