"""Phrases whose words occur together far more often than apart, mined with joins of occurrence relations.

Texts are cut into pieces at punctuation and line ends.  An occurrence
relation says which frequent phrase of k words stands at which place; the end
of a piece takes up a place, so no phrase reaches over it.  The relation is
stored sorted by place, the places of some megabytes of text in one row.  A
merge join finds where two phrases stand one place apart, which makes a phrase
of k + 1 words.  Places never leave the row they are in: only counts are
shuffled.

Most of these longer phrases are rare.  So they are first counted by hash
value, in numbers only; a phrase is no more frequent than its hash value.  Those
with a frequent one go into the next relation, where they are counted exactly.

Which phrases may be frequent is known to all tasks by a bitmap of fixed size.
It lets a few others into a relation; exact counts then leave them out.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagecraft.llm.texts import map_text_groups, stored

MIN_COUNT = 100
MAX_WORDS = 5
TOP_PHRASES = 2000
BITMAP_BITS = 26
SECTION_BITS = 20  # hash values whose counts are added up together
COUNTED_ROWS = 1 << 20  # counts that a task holds before it adds up those of the same phrase

_END = b"\xff"  # in no UTF-8 text
_BYTES = bytes(10 if chr(c) in ".,;:!?\n\x0b\f\r" else ord(chr(c).lower()) if c < 128 else c for c in range(256))


def words_and_ends(texts: list[bytes]) -> list[bytes]:
    """The lower-cased words of the texts, with a mark at the end of every piece."""
    return b"\n".join(texts).translate(_BYTES).replace(b"\n", b" " + _END + b" ").split()


class Bitmap:
    """Which of 2^26 hash values some phrase has."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, phrases: DataFrame) -> Bitmap:
        """``phrases``: ``lang``, ``phrase``.  At most 2^20 numbers reach the driver, however many phrases there are."""
        hashed = F.crc32(F.concat_ws("\n", "lang", "phrase").cast("binary")).bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
        bits = (phrases.select(hashed.alias("h")).groupBy(F.shiftright("h", 6).alias("word"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(h & 63 AS int)))").alias("bits"))).toArrow()
        words = np.zeros(1 << BITMAP_BITS - 6, np.int64)
        words[bits.column("word").to_numpy()] = bits.column("bits").to_numpy()
        return cls(words)

    def holds(self, lang: str, phrases: list[bytes]) -> np.ndarray:
        hashed = _hashed(lang, phrases)
        return (self.words[hashed >> 6] >> (hashed & 63) & 1).astype(bool)


def _hashed(lang: str, phrases: list[bytes]) -> np.ndarray:
    seed = zlib.crc32(lang.encode() + b"\n")
    return np.fromiter((zlib.crc32(p, seed) for p in phrases), np.int64, len(phrases)) & ((1 << BITMAP_BITS) - 1)


def _pairs(tokens: list[bytes], lang: str, frequent: Bitmap) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Where two frequent words are neighbours: places, the pair at each, and the pairs' texts."""
    words = list(dict.fromkeys(tokens))
    held = frequent.holds(lang, words)
    codes = {word: code if good else -1 for code, (word, good) in enumerate(zip(words, held.tolist()))} | {_END: -1}
    row = np.fromiter(map(codes.__getitem__, tokens), np.int64, len(tokens))
    at = np.flatnonzero((row[:-1] >= 0) & (row[1:] >= 0))
    distinct, pair = np.unique(row[at] * len(words) + row[at + 1], return_inverse=True)
    texts = [words[a] + b" " + words[b] for a, b in zip((distinct // max(1, len(words))).tolist(), (distinct % max(1, len(words))).tolist())]
    return at, pair, texts


_COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("n", pa.int64())])


def _summed(counted: DataFrame) -> DataFrame:
    return counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``n`` of every word."""
    def count(key: tuple, texts: list[bytes]) -> dict:
        found = Counter(words_and_ends(texts))
        del found[_END]
        return {"phrase": list(found), "n": list(found.values())}

    return _summed(map_text_groups(docs, [F.col("lang")], count, "lang string, phrase binary, n long", _COUNTED))


def count_pairs(docs: DataFrame, frequent: Bitmap) -> DataFrame:
    """``lang``, ``phrase``, ``n`` of all pairs of neighbouring frequent words."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(key: tuple, texts: list[bytes]) -> dict:
        _, pair, phrases = _pairs(words_and_ends(texts), key[0], shared.value)
        return {"phrase": phrases, "n": np.bincount(pair, minlength=len(phrases))}

    return _summed(map_text_groups(docs, [F.col("lang")], count, "lang string, phrase binary, n long", _COUNTED))


_RELATION = "lang string, phrases binary, places binary, ids binary"
_RELATION_ARROW = pa.schema([("lang", pa.string()), ("phrases", pa.binary()), ("places", pa.binary()), ("ids", pa.binary())])

Occurrences = tuple[np.ndarray, np.ndarray, list[bytes]]


def _frequent(found: Occurrences, lang: str, bitmap: Bitmap) -> dict:
    """A relation's columns with the frequent ones of the places, phrase ids and phrases in ``found``."""
    places, ids, phrases = found
    held = bitmap.holds(lang, phrases)
    number = np.cumsum(held) - 1
    good = held[ids] if len(ids) else np.zeros(0, bool)
    return {"phrases": [b"\n".join(p for p, h in zip(phrases, held.tolist()) if h)], "places": [places[good].astype(np.int32).tobytes()],
            "ids": [number[ids[good]].astype(np.int32).tobytes()]}


def _joined(places: bytes, ids: bytes, phrases: bytes) -> Occurrences:
    """Merge join of a relation with itself, one place on."""
    at, held = np.frombuffer(places, np.int32), np.frombuffer(ids, np.int32).astype(np.int64)
    texts = phrases.split(b"\n")
    here = np.flatnonzero(at[1:] == at[:-1] + 1)
    distinct, pair = np.unique(held[here] * len(texts) + held[here + 1], return_inverse=True)
    longer = [texts[a] + b" " + texts[b].rsplit(b" ", 1)[1] for a, b in zip((distinct // len(texts)).tolist(), (distinct % len(texts)).tolist())]
    return at[here], pair, longer


def pair_relation(docs: DataFrame, words: Bitmap, pairs: Bitmap) -> DataFrame:
    """The occurrence relation of frequent pairs."""
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def find(key: tuple, texts: list[bytes]) -> dict:
        words, pairs = shared.value
        return _frequent(_pairs(words_and_ends(texts), key[0], words), key[0], pairs)

    return map_text_groups(docs, [F.col("lang")], find, _RELATION, _RELATION_ARROW)


_SECTIONS = pa.schema([("section", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])
_BITS = pa.schema([("section", pa.int32()), ("bits", pa.binary())])


def longer_candidates(relation: DataFrame, min_count: int) -> Bitmap:
    """The hash values that occur ``min_count`` times among phrases one word longer than those of ``relation``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, ids, phrases = _joined(row["places"], row["ids"], row["phrases"])
                hashes, same = np.unique(_hashed(row["lang"], phrases), return_inverse=True)
                counts = np.bincount(same[ids], minlength=len(hashes)).astype(np.int32)
                sections, starts = np.unique(hashes >> SECTION_BITS, return_index=True)
                within = (hashes & ((1 << SECTION_BITS) - 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"section": sections, "hashes": [h.tobytes() for h in np.split(within, starts[1:])][:len(sections)],
                                                  "counts": [c.tobytes() for c in np.split(counts, starts[1:])][:len(sections)]}, schema=_SECTIONS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                total = totals.setdefault(row["section"], np.zeros(1 << SECTION_BITS, np.int32))
                hashes = np.frombuffer(row["hashes"], np.int32)
                total[hashes] = np.minimum(total[hashes].astype(np.int64) + np.frombuffer(row["counts"], np.int32), min_count)
        for section, total in totals.items():
            yield pa.RecordBatch.from_pydict({"section": [section], "bits": [np.packbits(total >= min_count, bitorder="little").tobytes()]}, schema=_BITS)

    counted = relation.mapInArrow(count, "section int, hashes binary, counts binary").repartition("section")
    words = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    for row in counted.mapInArrow(add, "section int, bits binary").toArrow().to_pylist():  # 2^26 bits in all
        words.reshape(-1, 1 << SECTION_BITS - 6)[row["section"]] = np.frombuffer(row["bits"], np.int64)
    return Bitmap(words)


def count_phrases(relation: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``n`` of the phrases of ``relation``."""
    def summed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = pa.Table.from_batches(held, _COUNTED).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
        yield from sums.select(["lang", "phrase", "n_sum"]).rename_columns(_COUNTED.names).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for row in batch.to_pylist():
                phrases = row["phrases"].split(b"\n")
                held.append(pa.RecordBatch.from_pydict({"lang": pa.repeat(row["lang"], len(phrases)), "phrase": phrases,
                                                        "n": np.bincount(np.frombuffer(row["ids"], np.int32), minlength=len(phrases))}, schema=_COUNTED))
                if sum(map(len, held)) >= COUNTED_ROWS:
                    yield from summed(held)
                    held = []
        yield from summed(held)

    return _summed(relation.mapInArrow(count, "lang string, phrase binary, n long"))


def longer_relation(relation: DataFrame, frequent: Bitmap) -> DataFrame:
    """The occurrence relation of those phrases one word longer that ``frequent`` holds."""
    shared = relation.sparkSession.sparkContext.broadcast(frequent)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _joined(row["places"], row["ids"], row["phrases"])
                yield pa.RecordBatch.from_pydict({"lang": [row["lang"]], **_frequent(found, row["lang"], shared.value)}, schema=_RELATION_ARROW)

    return relation.mapInArrow(extend, _RELATION)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words that occur ``min_count`` times, and every language's number of words.

    The phrases are ``lang``, ``phrase``, ``n_words``, ``n``, and ``head`` and
    ``tail``, the phrase without its last and without its first word.
    """
    def level(counted: DataFrame, n_words: int) -> DataFrame:
        head, tail = (F.substring_index("phrase", " ", n) if n_words > 1 else F.lit(None).cast("string") for n in (n_words - 1, 1 - n_words))
        return counted.where(F.col("n") >= min_count).select("lang", "phrase", F.lit(n_words).alias("n_words"), "n", head.alias("head"), tail.alias("tail"))

    words = stored(count_words(docs))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    found = level(words, 1)
    in_words = Bitmap.of(found)
    longest = stored(level(count_pairs(docs, in_words), 2))
    relation = stored(pair_relation(docs, in_words, Bitmap.of(longest)))
    for n_words in range(3, max_words + 1):
        found = found.unionByName(longest)
        relation = longer_relation(relation, longer_candidates(relation, min_count))
        if n_words < max_words:
            relation = stored(relation)
        longest = stored(level(count_phrases(relation), n_words))
    return found.unionByName(longest), totals


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase occurs ``a`` times; cut in two where its parts (``l`` and ``r``
    times) are most independent, it scores ``1000 a n / (l r)``, ``n`` being
    the language's words.  A phrase that only occurs inside one longer phrase
    is left out.  Documents without a language are ``und``; a null text is empty.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    phrases, totals = frequent_phrases(docs, min_count)
    # Counts never grow with a phrase, so one that a longer phrase covers is covered by one of a single word more.
    inside = phrases.select("lang", "n", F.explode(F.array("head", "tail")).alias("phrase")).where("phrase IS NOT NULL").distinct()
    whole = phrases.where("n_words > 1").join(inside, ["lang", "phrase", "n"], "left_anti")
    cuts = (whole.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, n_words - 1)")).alias("cut"), "n_words")
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - n_words)")))
    counts = phrases.select("lang", "phrase", "n")
    scored = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
              .join(totals.withColumnRenamed("total", "n"), "lang")
              .withColumn("score", F.expr("(cast(1000 AS decimal(4, 0)) * a * n) div (cast(l AS decimal(19, 0)) * r)")))
    best = (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_"))
            .select("lang", "phrase", "a", "_.l", "_.r", "n", "_.score"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return best.withColumn("rank", place.cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
