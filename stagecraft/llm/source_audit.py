"""How far the sources of a language differ in their vocabulary, and which terms set each source apart.

A language's vocabulary are the terms that enough of its documents hold.  They
are sorted and built into minimal acyclic transducers, each for a bounded
stretch of the list.  A second reading of the texts streams through them: what
a term puts out is its ordinal, so counts travel as numbers, and equal values
are ranked by ordinal.

All figures are whole numbers.  A term's share in a source is counted in parts
of 1e9, with two occurrences added to every term; two shares p and q differ by
``(p - q)^2 / (p + q)``, rounded down.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.llm.texts import kept, map_text_groups, stored
from stagecraft.llm.transducer import Transducer
from stagecraft.operators.ranking import with_global_index
from stagecraft.session import ship_library

MIN_DOCS = 10
TOP_TERMS = 10
# Terms of one transducer, and bytes of transducers that executors hold at once; a larger vocabulary takes several readings.
TERMS_PER_PART, MAX_BYTES = 200_000, 256 << 20
# Sources and terms compared in one task.
SOURCES_PER_BLOCK, TERMS_PER_BLOCK = 256, 4096

_TERM_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters (lower-cased) and characters outside ASCII."""
    return text.translate(_TERM_BYTES).split()


def vocabulary(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang``, ``term``, ``ordinal``, ``n_terms`` of the terms that at least ``min_docs`` documents of a language hold."""
    def count(key: tuple, texts: list[bytes]) -> dict:
        found: Counter[bytes] = Counter()
        for text in texts:
            found.update(set(terms(text)))
        return {"term": list(found), "n": list(found.values())}

    counted = map_text_groups(docs, [F.col("lang")], count, "lang string, term binary, n long",
                              pa.schema([("lang", pa.string()), ("term", pa.binary()), ("n", pa.int64())]))
    held = counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs).select("lang", "term")
    placed = with_global_index(held, [F.col("lang"), F.col("term")], "place")
    sizes = placed.groupBy("lang").agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("n_terms"))
    return placed.join(sizes, "lang").select("lang", "term", (F.col("place") - F.col("_first")).alias("ordinal"), "n_terms")


def _transducers(words: DataFrame) -> DataFrame:
    """One row for each stretch of a language's sorted terms: its first ordinal and its transducer's arrays."""
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("ordinal")
        t = Transducer.build(rows.column("term").to_pylist())
        return pa.table({"lang": rows.column("lang")[:1].cast(pa.string()), "first": rows.column("ordinal")[:1],
                         "start": pa.array([t.start], pa.int64()),
                         **{name: pa.array([getattr(t, name).tobytes()], pa.binary()) for name in ("arrows", "targets", "steps", "ends")}})

    ship_library(words.sparkSession)
    part = F.floor(F.col("ordinal") / TERMS_PER_PART)
    return (words.select("lang", "term", "ordinal", part.alias("part")).groupBy("lang", "part")
            .applyInArrow(build, "lang string, first long, start long, arrows binary, targets binary, steps binary, ends binary"))


def recount(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``ordinal``, ``n``: occurrences of every vocabulary term in every source that has it."""
    spark = docs.sparkSession
    built = stored(_transducers(words))
    size = sum((F.length(c) for c in ("arrows", "targets", "steps", "ends")), F.lit(0))
    turns, room = [], 0
    for lang, first, n_bytes in sorted(built.select("lang", "first", size).collect()):  # one small row for each part
        if not turns or room + n_bytes > MAX_BYTES:
            turns.append([])
            room = 0
        turns[-1].append((lang, first))
        room += n_bytes
    schema = "lang string, source string, ordinal long, n long"
    result = spark.createDataFrame([], schema)
    for turn in turns:
        wanted = F.col("lang").isin(sorted({lang for lang, _ in turn}))
        chosen = built.join(spark.createDataFrame(turn, "lang string, first long"), ["lang", "first"], "left_semi")
        parts: dict[str, list[tuple[int, Transducer]]] = {}
        for r in chosen.toArrow().to_pylist():
            arrays = [np.frombuffer(r[c], np.int64) for c in ("arrows", "targets", "steps")]
            parts.setdefault(r["lang"], []).append((r["first"], Transducer(*arrays, np.frombuffer(r["ends"], bool), r["start"])))
        shared = spark.sparkContext.broadcast(parts)

        def count(key: tuple, texts: list[bytes], shared=shared) -> dict:
            found = Counter(terms(b" ".join(texts)))
            words, counts = list(found), np.fromiter(found.values(), np.int64, len(found))
            ordinals, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for first, transducer in shared.value[key[0]]:
                own = transducer.ordinals(words)
                ordinals.append(own[own >= 0] + first)
                n.append(counts[own >= 0])
            return {"ordinal": np.concatenate(ordinals), "n": np.concatenate(n)}

        result = result.unionByName(map_text_groups(
            docs.where(wanted), [F.col("lang"), F.col("source")], count, schema,
            pa.schema([("lang", pa.string()), ("source", pa.string()), ("ordinal", pa.int64()), ("n", pa.int64())])))
    return result.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def _share(n: str, total: str) -> Column:
    """``n`` of ``total`` occurrences in parts of 1e9, smoothed; decimals keep large counts exact."""
    return F.expr(f"1 + (cast(1000000000 AS decimal(10, 0)) * ({n} + 2)) div ({total} + 2 * n_terms)")


def _pair_values(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value`` of all pairs of sources of a language.

    ``cells``: ``lang``, ``number``, ``ordinal``, ``p``; ``sources``: ``lang``,
    ``source``, ``number``, ``n_sources``, ``n_terms`` and ``p0``, the share of
    an absent term.  A task compares two blocks of sources over one block of terms.
    """
    def blocked(df: DataFrame) -> DataFrame:
        own = F.floor(F.col("number") / SOURCES_PER_BLOCK)
        last = F.floor((F.col("n_sources") - 1) / SOURCES_PER_BLOCK)
        return (df.withColumn("_other", F.explode(F.sequence(F.lit(0), last)))
                .withColumn("low", F.least(own, "_other")).withColumn("high", F.greatest(own, "_other")).drop("_other", "n_sources"))

    def compare(own: pa.Table, sources: pa.Table) -> pa.Table:
        sources = sources.sort_by("number")
        number = sources.column("number").to_numpy()
        block = sources.column("block")[0].as_py()
        width = min(TERMS_PER_BLOCK, sources.column("n_terms")[0].as_py() - block * TERMS_PER_BLOCK)
        shares = np.repeat(sources.column("p0").to_numpy()[:, None], width, axis=1)
        if own.num_rows:
            row = np.searchsorted(number, own.column("number").to_numpy())
            shares[row, own.column("ordinal").to_numpy() - block * TERMS_PER_BLOCK] = own.column("p").to_numpy()
        low, high = (sources.column(c)[0].as_py() for c in ("low", "high"))
        mine = np.flatnonzero(number // SOURCES_PER_BLOCK == low)
        theirs = np.flatnonzero(number // SOURCES_PER_BLOCK == high)
        a, b, values = [], [], []
        for i in mine:
            others = theirs[theirs > i]
            apart = shares[others] - shares[i]
            found = (apart * apart // np.maximum(shares[others] + shares[i], 1)).sum(axis=1)
            a += [np.full(len(others), i), others]
            b += [others, np.full(len(others), i)]
            values += [found, found]
        names = sources.column("source")
        a, b, values = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b, values))
        return pa.table({"lang": pa.repeat(sources.column("lang")[0], len(a)), "source": names.take(pa.array(a)),
                         "item": names.take(pa.array(b)), "value": pa.array(values, pa.int64())})

    last_block = F.greatest(F.lit(0), F.floor((F.col("n_terms") - 1) / TERMS_PER_BLOCK))
    keys = ["lang", "block", "low", "high"]
    all_sources = blocked(sources.withColumn("block", F.explode(F.sequence(F.lit(0), last_block))))
    own = blocked(cells.toDF(*cells.columns).withColumn("block", F.floor(F.col("ordinal") / TERMS_PER_BLOCK)))
    parts = own.groupBy(*keys).cogroup(all_sources.groupBy(*keys)).applyInArrow(
        compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value``, ``rank`` for every source of every language.

    Part ``pair``: how far the vocabulary is from that of each other source
    (``item``), farthest first.  Part ``term``: the terms that are commoner
    than in the language as a whole, the ten most telling ones.  A null text,
    language or source counts as an empty one; a source without terms has
    pairs only, and a language without a vocabulary has values of 0.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    words = kept(vocabulary(docs, min_docs))
    counts = stored(recount(docs, words))
    sizes = words.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
               .na.fill(0, ["total", "n_terms"])
               .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
               .withColumn("n_sources", F.count(F.lit(1)).over(Window.partitionBy("lang")))
               .withColumn("p0", F.when(F.col("n_terms") > 0, _share("0", "total")).otherwise(0)))
    sources = kept(sources)
    cells = counts.join(sources, ["lang", "source"]).withColumn("p", _share("n", "total"))
    pairs = _pair_values(cells.select("lang", "number", "n_sources", "ordinal", "p"),
                         sources.select("lang", "source", "number", "n_sources", "n_terms", "p0"))

    whole = sources.groupBy("lang").agg(F.sum("total").alias("_whole"))
    common = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("_n")).join(whole, "lang").join(sizes, "lang")
    common = common.select("lang", "ordinal", _share("_n", "_whole").alias("q"))
    value = F.expr("((p - q) * (p - q)) div (p + q)")
    telling = (cells.select("lang", "source", "ordinal", "p").join(common, ["lang", "ordinal"]).where("p > q")
               .select("lang", "source", "ordinal", value.alias("value"))
               .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")))
               .where(F.col("rank") <= TOP_TERMS))
    named = telling.join(words, ["lang", "ordinal"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value", "rank")
    by_distance = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", by_distance.alias("rank")).unionByName(named)
