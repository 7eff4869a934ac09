"""Find benchmark items inside training documents.

The items form a BM25 index; every passage of every document is a query
against it.  A posting's weight is the term's BM25 score divided by the score
that the item's own text would reach, so one threshold fits long and short
items.  Passages are discarded in three steps, each on an upper bound that no
item can exceed: the best weight of every term over the whole index, then over
each block of items, then the items themselves.  Every item above the
threshold is checked against the passage: the question's and the answer's word
shingles must both be there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.texts import kept, map_texts

K1, B = 1.2, 0.75
SHINGLE = 5
MIN_OVERLAP = 0.8
MIN_SCORE = 0.6
ITEMS_PER_BLOCK = 32
# Items indexed, and their texts sent to the executors, at once; more items are taken in turns.
ITEMS_PER_INDEX = 20_000

_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_ANSWER = re.compile(r"(?s)(.*[.?!:\n])\s*(\S.*)")


def normal_words(text: bytes) -> list[bytes]:
    """Words of letters and digits, A-Z lower-cased."""
    return text.lower().translate(_WORDS).split()


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; an item of one sentence has none."""
    found = _ANSWER.fullmatch(text.strip())
    return (found[1], found[2]) if found else (text, "")


def shingles(codes: list[int]) -> set[tuple[int, ...]]:
    """Five-word shingles; the whole sequence when it is shorter."""
    if not codes:
        return set()
    return {tuple(codes[i:i + SHINGLE]) for i in range(max(1, len(codes) - SHINGLE + 1))}


@dataclass
class ItemIndex:
    """Inverted index of a bounded number of items, its weights also held per block of items."""

    ids: list
    words: dict[bytes, int]
    questions: list[set]
    answers: list[set]
    longest: int
    items: np.ndarray       # postings by term, then item
    weights: np.ndarray
    block_starts: np.ndarray  # term t's entries, one for each block of items that has it: block_starts[t] to block_starts[t + 1]
    blocks: np.ndarray
    block_most: np.ndarray
    block_postings: np.ndarray  # where each of these entries' postings start, and the last ones end
    most: np.ndarray        # a term's largest weight anywhere

    @classmethod
    def build(cls, items: list[tuple[object, str, str]], frequency: dict[bytes, int], n_items: int,
              mean_words: float) -> ItemIndex:
        """``items``: (id, question, answer).  The statistics cover all items, also those of other indexes."""
        words: dict[bytes, int] = {}
        texts = [[[words.setdefault(w, len(words)) for w in normal_words(part.encode())] for part in item[1:]]
                 for item in items]
        idf = np.array([np.log1p((n_items - frequency[w] + 0.5) / (frequency[w] + 0.5)) for w in words])
        terms, owners, weights = [], [], []
        for i, (question, answer) in enumerate(texts):
            own, count = np.unique(np.array(question + answer, np.int64), return_counts=True)
            score = idf[own] * count * (K1 + 1) / (count + K1 * (1 - B + B * count.sum() / mean_words))
            terms.append(own)
            owners.append(np.full(len(own), i))
            weights.append(score / score.sum() if len(own) else score)
        term, item, weight = (np.concatenate([np.zeros(0, np.int64 if x is not weights else float), *x]) for x in (terms, owners, weights))
        order = np.lexsort((item, term))
        term, item, weight = term[order], item[order], weight[order]
        starts = np.searchsorted(term, np.arange(len(words) + 1))
        n_blocks = len(items) // ITEMS_PER_BLOCK + 1
        pairs, first = np.unique(term * n_blocks + item // ITEMS_PER_BLOCK, return_index=True)
        block_most = np.maximum.reduceat(weight, first) if len(first) else weight
        block_starts = np.searchsorted(pairs // n_blocks, np.arange(len(words) + 1))
        most = np.maximum.reduceat(weight, starts[:-1]) if len(words) else weight
        longest = max((len(q) + len(a) for q, a in texts), default=1)
        return cls([i[0] for i in items], words, [shingles(q) for q, _ in texts], [shingles(a) for _, a in texts],
                   max(longest, SHINGLE), item, weight, block_starts, pairs % n_blocks, block_most,
                   np.append(first, len(item)), most)

    def search(self, texts: list[bytes], min_score: float) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) of every verified item of every text."""
        codes, sizes = [], []
        for text in texts:
            own = normal_words(text)
            codes.append(np.fromiter(map(self.words.get, own, repeat(-1)), np.int64, len(own)))
            sizes.append(len(own))
        # Passages overlap by half and are twice as long as the longest item, so each item lies whole in one.
        # Stretches are numbered so that no passage spans two texts.
        stretch = self.longest
        first = np.cumsum([0, *(n // stretch + 2 for n in sizes)])
        code = np.concatenate([np.zeros(0, np.int64), *codes])
        at = np.concatenate([np.zeros(0, np.int64), *(f + 1 + np.arange(n) // stretch for f, n in zip(first, sizes))])
        known = code >= 0
        code, at = code[known], at[known]
        v = max(1, len(self.words))
        pairs = np.unique(np.concatenate([(at - 1) * v + code, at * v + code]))
        passage, term = pairs // v, pairs % v
        bound = np.bincount(passage, self.most[term], minlength=int(first[-1]) + 1) if len(pairs) else np.zeros(1)
        near = bound[passage] >= min_score - 1e-9
        passage, term = passage[near], term[near]
        if not len(passage):
            return
        n_blocks = len(self.ids) // ITEMS_PER_BLOCK + 1
        rows, entries = _spread(self.block_starts, term)
        _, where = np.unique(passage[rows] * n_blocks + self.blocks[entries], return_inverse=True)
        open_blocks = (np.bincount(where, self.block_most[entries]) >= min_score - 1e-9)[where]
        rows, entries = rows[open_blocks], entries[open_blocks]
        # Only postings of blocks that can reach the threshold are read.
        places, entries = _spread(self.block_postings, entries)
        rows, n = rows[places], len(self.ids)
        hits, where = np.unique(passage[rows] * n + self.items[entries], return_inverse=True)
        scores = np.bincount(where, self.weights[entries], minlength=len(hits))
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        held: tuple[int, set] = (-1, set())
        for hit, score in zip(hits[scores >= min_score - 1e-9].tolist(), scores[scores >= min_score - 1e-9].tolist()):
            passage_no, item = divmod(hit, n)
            text = int(np.searchsorted(first, passage_no, side="right")) - 1
            if passage_no != held[0]:
                start = (passage_no - int(first[text]) - 1) * stretch
                held = passage_no, shingles_of_all(codes[text][max(0, start):start + 2 * stretch].tolist(), self.short_lengths())
            question, answer = (len(part & held[1]) / len(part) if part else 1.0
                                for part in (self.questions[item], self.answers[item]))
            if min(question, answer) >= MIN_OVERLAP and (self.questions[item] or self.answers[item]):
                best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (min(score, 1.0), question, answer))
        for (text, item), found in best.items():
            yield text, item, *found

    def short_lengths(self) -> set[int]:
        """Lengths of the parts' shingles: five words, or fewer for shorter parts."""
        if not hasattr(self, "_lengths"):
            self._lengths = {len(next(iter(p))) for p in [*self.questions, *self.answers] if p}
        return self._lengths


def shingles_of_all(codes: list[int], lengths: set[int]) -> set[tuple[int, ...]]:
    return {tuple(codes[i:i + n]) for n in lengths for i in range(len(codes) - n + 1)}


def _spread(starts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every posting of every given term: the place in ``terms``, and the posting."""
    counts = starts[terms + 1] - starts[terms]
    rows = np.repeat(np.arange(len(terms)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[terms][rows]


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``question_overlap``, ``answer_overlap``: items present in documents.

    ``items`` has ``item_id`` and either ``question`` and ``answer`` or ``text``,
    whose last sentence is then the answer.  Null and empty texts hold nothing,
    items without a word are in no document, and a document row that occurs
    twice is reported twice.
    """
    spark = docs.sparkSession
    divided = {"question", "answer"} <= set(items.columns)
    parts = ["question", "answer"] if divided else ["text"]
    items = kept(items.select("item_id", *(F.coalesce(p, F.lit("")).alias(p) for p in parts))
                 .withColumn("turn", F.pmod(F.xxhash64("item_id", *parts), F.lit(_turns(items))).cast("int")))
    whole = F.lower(F.concat_ws(" ", *parts))
    words = F.filter(F.split(whole, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), lambda w: w != "")
    stats = items.agg(F.count(F.lit(1)), F.avg(F.size(words))).first()
    listed = items.select("turn", F.explode(F.array_distinct(words)).alias("word"))
    frequency = kept(listed.groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    result = None
    for turn in range(_turns(items)):
        rows = items.where(F.col("turn") == turn).orderBy("item_id", *parts).toArrow().to_pylist()
        counts = frequency.join(listed.where(F.col("turn") == turn).select("word").distinct(), "word", "left_semi")
        held = {r["word"].encode(): r["n"] for r in counts.toArrow().to_pylist()}
        divide = (lambda r: (r["question"], r["answer"])) if divided else (lambda r: question_and_answer(r["text"]))
        triples = [(r["item_id"], *divide(r)) for r in rows]
        for question_answer in triples:  # letters that only Unicode rules lower-case keep their own count
            for word in normal_words(" ".join(question_answer[1:]).encode()):
                held.setdefault(word, 1)
        index = spark.sparkContext.broadcast(ItemIndex.build(triples, held, stats[0], stats[1] or 1.0))
        found = _search(docs, index, min_score, items.schema["item_id"].dataType.simpleString())
        result = found if result is None else result.unionByName(found)
    return result


def _turns(items: DataFrame) -> int:
    return max(1, -(-items.count() // ITEMS_PER_INDEX))


def _search(docs: DataFrame, index, min_score: float, id_type: str) -> DataFrame:
    id_arrow = pa.int64() if id_type in ("bigint", "int") else pa.string()

    def work(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        held = index.value
        found = list(held.search(texts, min_score))
        ids = rows.column(0).take(pa.array([f[0] for f in found], pa.int64()))
        ids_of_items = [held.ids[f[1]] if id_arrow == pa.int64() else str(held.ids[f[1]]) for f in found]
        return {"doc_id": ids, "item_id": ids_of_items, "score": [f[2] for f in found],
                "question_overlap": [f[3] for f in found], "answer_overlap": [f[4] for f in found]}

    spark_id = "long" if id_arrow == pa.int64() else "string"
    return map_texts(docs, [F.col("doc_id").cast("long").alias("doc_id")], work,
                     f"doc_id long, item_id {spark_id}, score double, question_overlap double, answer_overlap double",
                     pa.schema([("doc_id", pa.int64()), ("item_id", id_arrow), ("score", pa.float64()),
                                ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))
