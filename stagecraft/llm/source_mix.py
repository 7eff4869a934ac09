"""Mix sources to target weights by dependent rounding of copy numbers.

A source's target over its size says how often each of its documents should
be taken on average.  The whole part is taken for certain.  The fractional
parts are rounded in pairs: two sides pass expected words to each other at
random until one of them is settled at 0 or 1.  In a block of documents with
equal chances, the largest one meets all smaller ones together, then the next
largest meets the rest.  Every document's chance and every pair's expected
words are kept, so only the last, smallest document moves the total.  It meets
those of other blocks, pair by pair, on the next level of a reduction tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.llm.texts import WORD_PATTERN, kept
from stagecraft.operators.ranking import with_global_index
from stagecraft.session import ship_library

BLOCK_ROWS = 20_000
FAN_IN = 1_000
MAX_COPIES = 3


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words of every row; a null text has none."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       size.alias("size"))


def source_targets(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source``, ``source_size``, ``n_docs``, ``target`` of every source.

    Sources in code point order, null last, get the weights of ``cycle`` in
    turn and share the size of everything by weight.  No target exceeds
    ``MAX_COPIES`` times its source's size; what a source cannot take goes to
    the others by weight, again and again until all targets fit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    placed = with_global_index(totals, [F.col("source").isNull(), F.col("source")], "place")
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.col("place") % len(cycle) + 1).cast("int"))
    weighed = kept(placed.select("source", "source_size", "n_docs", weight.cast("double").alias("weight"),
                                 (MAX_COPIES * F.col("source_size")).cast("double").alias("most")))
    total = float(weighed.agg(F.sum("source_size")).first()[0] or 0)
    share, full = 0.0, -1
    while True:
        over = F.col("most") <= F.col("weight") * share
        at_most, free, n = weighed.agg(F.sum(F.when(over, F.col("most"))), F.sum(F.when(~over, F.col("weight"))),
                                       F.sum(over.cast("long"))).first()
        if n == full or not free:
            break
        share, full = (total - (at_most or 0.0)) / free, n
    return weighed.select("source", "source_size", "n_docs", F.least("most", F.col("weight") * share).alias("target"))


def _fraction(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def _whole(chance: float) -> float:
    return float(round(chance)) if min(chance, 1.0 - chance) < 1e-9 else chance


def _pooled(chance: float, sizes: list[int], draws: list[float]) -> list[float]:
    """Settle all but at most one of several documents of equal ``chance``, largest first."""
    out: list[float] = []
    rest = sum(sizes)
    for size, draw in zip(sizes, draws):
        rest -= size
        if not rest or not 0.0 < chance < 1.0:
            break
        rise = min(size * (1.0 - chance), rest * chance)  # words that can pass to this document, and from it
        fall = min(size * chance, rest * (1.0 - chance))
        moved = rise if draw * (rise + fall) < fall else -fall
        out.append(_whole(chance + moved / size))
        chance = _whole(chance - moved / rest)
    return out + [chance] * (len(sizes) - len(out))


def _paired(chances: list[float], sizes: list[int], draws: list[float]) -> list[float]:
    """Settle all but at most one of ``chances`` (each between 0 and 1)."""
    out = chances[:]
    held = -1
    for i, size in enumerate(sizes):
        if held < 0:
            held = i
            continue
        a, b, large = out[held], out[i], sizes[held]
        rise = min(large * (1.0 - a), size * b)  # words that can pass to the held one, and from it
        fall = min(large * a, size * (1.0 - b))
        moved = rise if draws[i] * (rise + fall) < fall else -fall
        out[held], out[i] = _whole(a + moved / large), _whole(b - moved / size)
        held = next((k for k in (held, i) if 0.0 < out[k] < 1.0), -1)
    return out


def settle(docs: pd.DataFrame) -> pd.DataFrame:
    """Round the ``chance`` of the documents of one block, largest first; at most one stays between 0 and 1."""
    docs = docs.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True], ignore_index=True)
    chance = docs.chance.to_numpy(copy=True)
    free = np.flatnonzero((chance > 0) & (chance < 1))
    if len(free):
        sizes = np.maximum(docs["size"].to_numpy()[free], 1)
        draws = np.random.default_rng([int(d * (1 << 53)) for d in docs.draw.to_numpy()[free][:4]])  # a rerun agrees
        before, sizes, draws = chance[free].tolist(), sizes.tolist(), draws.random(len(free)).tolist()
        chance[free] = _pooled(before[0], sizes, draws) if min(before) == max(before) else _paired(before, sizes, draws)
    return docs.assign(chance=chance)


def mix_sources(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` of every row.

    The draws depend on ``seed`` and the rows alone, so a rerun agrees.  Equal
    rows are interchangeable.  A source without words has target 0 and no copies.
    """
    ship_library(docs.sparkSession)
    sizes = kept(document_sizes(docs))
    targets = source_targets(sizes)
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(MAX_COPIES)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    blocks = F.ceil(F.col("n_docs") / BLOCK_ROWS)
    limits = targets.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("rate"),
                            blocks.alias("blocks"))
    twin = F.row_number().over(Window.partitionBy("doc_id", "source", "size").orderBy(F.lit(0)))
    key = F.xxhash64(F.lit(seed), "doc_id", "size", "twin")
    rows = (sizes.withColumn("twin", twin).join(limits, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("whole", F.floor(F.col("rate") + 1e-9).cast("long"))
            .withColumn("chance", F.greatest(F.lit(0.0), F.col("rate") - F.col("whole")))
            .withColumn("draw", _fraction(key))
            .withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")))
            .drop("rate", "twin"))
    schema = rows.schema
    levels, widest = 1, int(targets.agg(F.max("n_docs")).first()[0] or 0) // BLOCK_ROWS + 1
    while widest > 1:
        levels, widest = levels + 1, -(-widest // FAN_IN)
    settled, is_open = [], (F.col("chance") > 0) & (F.col("chance") < 1)
    for _ in range(levels):
        rows = kept(rows.groupBy("source", "block").applyInPandas(settle, schema))
        settled.append(rows.where(~is_open))
        rows = (rows.where(is_open).withColumn("block", F.floor(F.col("block") / FAN_IN))
                .withColumn("draw", _fraction(F.xxhash64("draw"))))
    done = rows.withColumn("chance", F.when(F.col("draw") < F.col("chance"), 1.0).otherwise(0.0))
    for part in settled:
        done = done.unionByName(part)
    copies = (F.col("whole") + F.round("chance").cast("long")).alias("copies")
    return done.select("doc_id", "source", "size", "source_size", "target", copies)
