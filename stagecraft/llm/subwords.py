"""Encode documents with a merge-type SentencePiece vocabulary, and decode them again.

A text starts as single characters.  An agenda holds every pair of neighbours
that the vocabulary joins, best score first and leftmost first among equals.
The pair on top is joined and its new neighbourhood enters the agenda, until
nothing can be joined.  Characters outside the vocabulary become byte pieces.
The agendas of many words are the rows of one array, and a step joins the top
pair of each; long words and odd characters have an agenda of their own.

No piece reaches from one word into the next, so each new word is encoded once
and remembered.  The ``sentencepiece`` library encodes the new words of every
Arrow batch as well; ids that differ from its own end the job.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain, filterfalse, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.texts import map_texts

SPACE = "▁"
# Words remembered by a worker process, and the length up to which one is.
REMEMBERED, REMEMBERED_CHARS = 800_000, 48
# Words of up to so many characters share an array of agendas.
ROW_CHARS = (4, 8, 12, 16, 24, 32)


class MergeVocabulary:
    """A vocabulary of scored pieces that grow by joining neighbours."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        for i in range(self.library.get_piece_size()):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)):
                self.ids[piece] = i
        # The place of a piece's score among all scores, best first; equal scores share one.
        scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.places = {piece: places[score] for piece, score in scores.items() if len(piece) > 1}
        # Words can be encoded one by one if no piece joins them, and be checked one by one behind a line end.
        self.by_word = (bool(self.bytes) and self.library.normalize("\n").endswith("\n")
                        and not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.places))
        # A sign starts a new word too, but behind the few letters and digits that some piece joins to a sign.
        joined = "".join({re.escape(c) for piece in self.places for c in re.findall(rf"\w(?=[^\w{SPACE}])", piece)} | {"_"})
        self.words = re.compile(rf"{SPACE}*\w++(?<![{joined}])|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
        self.line_end = self.library.encode("\n")
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[int]:
        """Ids of a normalised text."""
        n = len(text)
        place, bits = self.places.get, n.bit_length()
        parts = list(text)
        pairs = [place(text[i:i + 2], -1) for i in range(n - 1)] + [-1]  # what a symbol and the next one make, by place
        before, after = list(range(-1, n)), list(range(1, n + 1))
        # An entry is one number: the place, then the left symbol.
        agenda = [at << bits | i for i, at in enumerate(pairs) if at >= 0]
        heapify(agenda)
        while agenda:
            top = heappop(agenda)
            left = top & ((1 << bits) - 1)
            if pairs[left] != top >> bits:
                continue  # one of the two has been joined with another neighbour since
            right = after[left]
            parts[left] = joined = parts[left] + parts[right]
            parts[right], pairs[left], pairs[right] = "", -1, -1
            follower = after[left] = after[right]
            if follower < n:
                before[follower] = left
                pairs[left] = at = place(joined + parts[follower], -1)
                if at >= 0:
                    heappush(agenda, at << bits | left)
            leader = before[left]
            if leader >= 0:
                pairs[leader] = at = place(parts[leader] + joined, -1)
                if at >= 0:
                    heappush(agenda, at << bits | leader)
        ids: list[int] = []
        for part in filter(None, parts):
            if part in self.ids:
                ids.append(self.ids[part])
            elif self.bytes:
                ids += [self.bytes[b] for b in part.encode()]
            elif ids[-1:] != [self.library.unk_id()]:  # unknown neighbours count as one
                ids.append(self.library.unk_id())
        return ids

    @cached_property
    def joins(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted pairs of ids as single numbers, the id each makes, and by id its place and by character its id.

        The number after the last id stands for nothing: it joins with nothing and has the last place.
        """
        none = self.library.get_piece_size()
        made = {self.ids[a] * (none + 1) + self.ids[b]: self.ids[piece] for piece in self.places
                for a, b in ((piece[:cut], piece[cut:]) for cut in range(1, len(piece))) if a in self.ids and b in self.ids}
        pairs = np.array([*sorted(made), np.iinfo(np.int64).max])
        place = np.full(none + 1, np.iinfo(np.int32).max, np.int32)
        for piece, at in self.places.items():
            place[self.ids[piece]] = at
        characters = np.full(0x110000, none, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                characters[ord(piece)] = i
        return pairs, np.array([*(made[pair] for pair in pairs[:-1].tolist()), none], np.int32), place, characters

    def merge_words(self, words: list[str]) -> list[list[int]]:
        """As ``merge`` for each of many words, none of them empty."""
        pairs, made, place, characters = self.joins
        none = len(place) - 1

        def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair = left.astype(np.int64) * (none + 1) + right
            at = np.searchsorted(pairs, pair)
            return np.where(pairs[at] == pair, made[at], none)

        symbols = characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        entries = np.append(joined(symbols[:-1], symbols[1:]), none)  # what a symbol and the next one make
        entries[ends - 1] = none
        shared = sizes <= ROW_CHARS[-1]
        shared[np.searchsorted(ends, np.flatnonzero(symbols == none), side="right")] = False
        out = [None if own else self.merge(word) for word, own in zip(words, shared.tolist())]
        for least, width in pairwise((0, *ROW_CHARS)):
            rows = np.flatnonzero(shared & (sizes > least) & (sizes <= width))
            column = np.arange(width + 1)  # the last one stays free
            inside = column < sizes[rows, None]
            places = np.where(inside, (ends - sizes)[rows, None] + column, 0)
            parts, agenda = (np.where(inside, of[places], none) for of in (symbols, entries))
            while len(rows):
                every = np.arange(len(rows))
                top = place[agenda].argmin(axis=1)  # the leftmost among equals
                new = agenda[every, top]
                done = new == none
                if done.any():
                    found = parts[done]
                    ids, cuts = found[found != none].tolist(), np.cumsum((found != none).sum(axis=1)).tolist()
                    for i, a, b in zip(rows[done].tolist(), [0, *cuts], cuts):
                        out[i] = ids[a:b]
                    rows, parts, agenda, top, new = (x[~done] for x in (rows, parts, agenda, top, new))
                    every = every[:len(rows)]
                behind = column[:-1] > top[:, None]
                for row in (parts, agenda):
                    np.copyto(row[:, :-1], row[:, 1:].copy(), where=behind)
                parts[every, top] = new
                agenda[every, top] = joined(new, parts[every, top + 1])
                agenda[every, top - 1] = joined(parts[every, top - 1], new)  # before the first symbol is the free column
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, the end id last; raises ``ValueError`` where the library has others."""
        end = np.array([self.library.eos_id()], np.int32).tobytes()
        normal = [self.library.normalize(t) for t in texts]
        if not self.by_word:
            ids = [self.merge(t) for t in normal]
            self._agree(texts, ids, self.library.encode(texts, num_threads=1))
            return [np.array([*i, self.library.eos_id()], np.int32) for i in ids]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = [self.words.findall(t) for t in normal]
        new = list(set(filterfalse(self.known.__contains__, chain.from_iterable(words))))
        ids = self.merge_words(new)
        skip = len(self.line_end)
        self._agree(new, ids, [found[skip:] for found in self.library.encode(["\n" + word for word in new], num_threads=1)])
        packed = [array("i", i).tobytes() for i in ids]
        self.known.update(zip(new, packed))
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, own)) + end, np.int32) for own in words]
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del self.known[word]
        return out

    @staticmethod
    def _agree(texts: list[str], own: list[list[int]], library: list[list[int]]) -> None:
        for text, a, b in zip(texts, own, library):
            if a != b:
                raise ValueError(f"the sentencepiece library encodes {text[:80]!r} otherwise; is this a merge-type vocabulary?")

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.library.decode([i.tolist() for i in ids], num_threads=1) if ids else []


_VOCABULARIES: dict[str, MergeVocabulary] = {}


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (the end id last), ``decoded`` of every row; a null text is empty.

    ``model_file`` is a vocabulary on the driver's machine (at most a few MB);
    its content travels to the executors.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        if version not in _VOCABULARIES:  # built once in each Python process
            _VOCABULARIES[version] = MergeVocabulary(shared.value)
        vocabulary = _VOCABULARIES[version]
        ids = vocabulary.encode([t.decode("utf-8", "replace") for t in texts])
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return {"doc_id": rows.column(0), "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                "decoded": vocabulary.decode(ids)}

    return map_texts(docs, [F.col("doc_id").cast("long").alias("doc_id")], work, "doc_id long, ids array<int>, decoded string",
                     pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())]))
