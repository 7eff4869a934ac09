"""Find personal identifiers, also disguised ones, and say where they stand in the source text.

Plain identifiers are matched in the text as it is.  For disguised ones the
text runs through a chain of transducers: look-alike characters become ASCII,
spelled-out "at" and "dot" become signs, and number words become digits.  Each
transducer carries along which source characters every character of its output
comes from, so a match in the final tape maps back to the exact source span.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")

# Cyrillic, then Greek letters drawn like Latin ones.
LOOK_ALIKES = (dict(zip("аеорсухіјѕԁһԛԝь", "aeopcyxijsdhqwb")) | dict(zip("АВЕКМНОРСТУХІЈЅ", "ABEKMHOPCTYXIJS"))
               | dict(zip("οανιρτυκ", "oaviptuk")) | dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")))
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
DIGITS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9",
}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Patterns of words are written in lower case and read the lower-cased text.
_NUMBER = "|".join(sorted(DIGITS, key=len, reverse=True))
_AT, _DOT = r"(?:at|arroba|arobase|ät)", r"(?:dot|punto|punkt|point)"
_LABEL = r"[a-z0-9-]+"
_ENDING = rf"{_LABEL}(?:\.{_LABEL})*\.[a-z]{{2,}}\b"
_KNOWN_ENDING = rf"{_LABEL}(?:\.{_LABEL})*\.(?:com|org|net|edu|gov|info|io|eu|de|fr|es|uk|ch|at)\b"
_BRACKETED_AT = re.compile(rf"[(\[{{<]\s*(?:{_AT}|@)\s*[)\]}}>]")
_BRACKETED_DOT = re.compile(rf"[(\[{{<]\s*(?:{_DOT}|\.)\s*[)\]}}>]")
_BARE_DOT = re.compile(rf"(?<=[a-z0-9])(?:\s+|_){_DOT}(?:\s+|_)(?=[a-z0-9])")
# "at" is an ordinary word: it counts before a spelled dot or a well-known ending. "at this point in" is no address,
# so "point" and "punto" count as that dot only in brackets.
_SPELLED_DOT = rf"(?:(?:\s+|_)(?:dot|punkt)(?:\s+|_)|\s*{_BRACKETED_DOT.pattern}\s*)"
_SPELLED_DOMAIN = rf"(?!the\s){_LABEL}(?:\.{_LABEL})*{_SPELLED_DOT}(?:{_LABEL}(?:\.|{_SPELLED_DOT}))*[a-z]{{2,}}\b"
_AT_SPELLED = re.compile(rf"(?<=[a-z0-9_%+-])(?:\s+|_){_AT}(?:\s+|_)(?={_SPELLED_DOMAIN})")
_BARE_AT = re.compile(rf"(?<=[a-z0-9_%+-])(?:\s+|_)(?:{_AT}(?:\s+|_)(?={_KNOWN_ENDING})|(?:arroba|arobase)(?:\s+|_)(?={_ENDING}))")
_SPACED_AT = re.compile(rf"(?<=[a-z0-9_%+-])(?:\s+@\s*|@\s+)(?={_ENDING})")
_PLUS = re.compile(r"\bplus\s+(?=[0-9])")
_NUMBER_WORD = re.compile(rf"\b(?:{_NUMBER})\b")
_NUMBER_WORDS = re.compile(rf"\b(?:{_NUMBER})\b(?:[\s,-]+(?:{_NUMBER})\b)*(?:[\s,-]+(?=[0-9]\b))?")
_NUMBER_BEFORE = re.compile(rf"(?:[0-9+]|\bplus|\b(?:{_NUMBER}))[\s().,-]*\Z")
_NUMBER_AFTER = re.compile(rf"[\s().,-]*(?:[0-9]|(?:{_NUMBER})\b)")
_DIGIT_LETTERS = re.compile(r"(?:(?<=[0-9])[OolI|]+|(?<=[0-9][ -])(?:[lI|][OolI|]*|[Oo][OolI|]*(?=[0-9])))(?=[0-9 .-]*[0-9])")

# Each group of disguises is undone wherever one of its own signs stands.
_ODD = re.compile("[" + "".join(LOOK_ALIKES) + INVISIBLE + "\uff01-\uff5e\u2460-\u2468\U0001d400-\U0001d7ff]")
_ADDRESS_SIGNS = re.compile(rf"[(\[{{<]\s*(?:{_AT}|{_DOT}|@|\.)\s*[)\]}}>]|[\s_]{_DOT}[\s_]"
                            rf"|[\s_]{_AT}[\s_]+{_KNOWN_ENDING}|[\s_](?:arroba|arobase)[\s_]|\s@|@\s")
_DIGIT_SIGNS = re.compile(r"[0-9][ -]?[OolI|]")

Span = tuple[int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end = 0
    for domain in _DOMAIN.finditer(text):  # the part before @ is read backwards, so long words cost no retries
        start = at = domain.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Identifiers of every kind in the text as it stands: (first character, past the last)."""
    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    return {
        "email": list(_emails(text)) if "@" in text else [],
        "ip": [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and _luhn(d)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15] if "+" in text else [],
    }


class Tape:
    """A text whose characters know the source characters they come from."""

    def __init__(self, text: str):
        self.text = text
        self.first = np.arange(len(text))
        self.past = self.first + 1
        self.changed = np.zeros(len(text), bool)

    def lower(self) -> str:
        """The text in lower case, every character in its place."""
        low = self.text.lower()
        return low if len(low) == len(self.text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in self.text)

    def rewrite(self, pattern: re.Pattern, replace: Callable[[re.Match], str | None], lower: bool = True, wide: bool = False) -> None:
        """Replace every match, unless by None; the new characters stand for the whole match.

        With ``wide`` the white space beside a match goes too.  Where a match
        leaves nothing behind, the characters around it count as rewritten.
        """
        texts, parts, at, size, gaps = [], [], 0, 0, []
        for m in pattern.finditer(self.lower() if lower else self.text):
            new = replace(m)
            if new is None:
                continue
            a, b = m.span()
            while wide and a > at and self.text[a - 1].isspace():
                a -= 1
            while wide and b < len(self.text) and self.text[b].isspace():
                b += 1
            size += a - at + len(new)
            if not new:
                gaps += [size - 1, size]
            texts += [self.text[at:a], new]
            parts += [(self.first[at:a], self.past[at:a], self.changed[at:a]),
                      (np.full(len(new), self.first[a]), np.full(len(new), self.past[b - 1]), np.ones(len(new), bool))]
            at = b
        if parts:
            texts.append(self.text[at:])
            parts.append((self.first[at:], self.past[at:], self.changed[at:]))
            self.text = "".join(texts)
            self.first, self.past, self.changed = map(np.concatenate, zip(*parts))
            self.changed[[gap for gap in gaps if 0 <= gap < len(self.text)]] = True

    def spans(self) -> dict[str, list[Span]]:
        """Source spans of the identifiers that hold a rewritten character."""
        if not self.changed.any():
            return {kind: [] for kind in KINDS}
        return {kind: [(int(self.first[a]), int(self.past[b - 1])) for a, b in spans if self.changed[a:b].any()]
                for kind, spans in plain_spans(self.text).items()}


def _plain_character(m: re.Match) -> str:
    c = m[0]
    if c in INVISIBLE:
        return ""
    folded = LOOK_ALIKES.get(c) or unicodedata.normalize("NFKC", c)
    return folded if len(folded) == 1 else c


def _undo_digits(tape: Tape, sure: bool) -> bool:
    """Turn number words and look-alike letters into digits; True if doubtful ones were left.

    A single number word with a number on one side only, or a stroke between
    spaces, may be ordinary text next to a number: with ``sure`` it stays.
    """
    doubtful = False

    def word(m: re.Match) -> str | None:
        nonlocal doubtful
        words = _NUMBER_WORD.findall(m[0])
        if len(words) == 1:
            start = m.start()
            sides = bool(_NUMBER_BEFORE.search(m.string[max(0, start - 12):start])) + bool(_NUMBER_AFTER.match(m.string, m.end()))
            if sides < 1 + sure:
                doubtful |= sides == 1
                return None
        return "".join(DIGITS[w] for w in words)

    def letters(m: re.Match) -> str | None:
        nonlocal doubtful
        a, b = m.span()
        if sure and " " in (m.string[a - 1], m.string[b]) and (m[0] == "|" or m.string[a - 1] == m.string[b]):
            doubtful = True
            return None
        return "".join("0" if c in "Oo" else "1" for c in m[0])

    tape.rewrite(_NUMBER_WORDS, word)
    if "plus" in tape.lower():
        tape.rewrite(_PLUS, lambda m: "+")
    if _DIGIT_SIGNS.search(tape.text):
        tape.rewrite(_DIGIT_LETTERS, letters, lower=False)
    return doubtful


def disguised_spans(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Source spans of identifiers that only appear once the disguises are undone, without those that a
    ``plain`` one of their kind covers."""
    tape = Tape(text)
    if not text.isascii() and _ODD.search(text):
        tape.rewrite(_ODD, _plain_character, lower=False)
    if _ADDRESS_SIGNS.search(tape.lower()):
        tape.rewrite(_AT_SPELLED, lambda m: "@")
        tape.rewrite(_BRACKETED_AT, lambda m: "@", wide=True)
        tape.rewrite(_BRACKETED_DOT, lambda m: ".", wide=True)
        tape.rewrite(_BARE_DOT, lambda m: ".")
        tape.rewrite(_BARE_AT, lambda m: "@")
        tape.rewrite(_SPACED_AT, lambda m: "@")
    doubtful = _undo_digits(tape, sure=True)
    found = {kind: [(a, b) for a, b in spans if not any(c <= a and b <= d for c, d in plain[kind])]
             for kind, spans in tape.spans().items()}
    if doubtful:
        _undo_digits(tape, sure=False)
        for kind, spans in tape.spans().items():
            known = plain[kind] + found[kind]
            found[kind] += [(a, b) for a, b in spans if not any(a < d and c < b for c, d in known)]
    return found


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans[kind]))


def all_spans(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """The plain spans, and those together with the disguised ones that no plain one of their kind covers."""
    plain = plain_spans(text)
    hidden = disguised_spans(text, plain)
    return plain, {kind: plain[kind] + hidden[kind] for kind in KINDS}


def find_private_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, plain identifiers by kind (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), ``plain_spans`` and ``spans`` (with the disguised ones).

    Spans are ``kind:start:end`` in characters of the source text, end
    exclusive, by kind and start, joined by commas.  A null text is empty.
    """
    def work(rows: pa.RecordBatch, texts: list[bytes]) -> dict:
        found = [all_spans(t.decode("utf-8", "replace")) for t in texts]
        return ({"doc_id": rows.column(0)} | {f"n_{k}": [len(p[k]) for p, _ in found] for k in KINDS}
                | {"plain_spans": [_listed(p) for p, _ in found], "spans": [_listed(a) for _, a in found]})

    counts = [f"n_{k}" for k in KINDS]
    return map_texts(docs, [F.col("doc_id").cast("long").alias("doc_id")], work,
                     f"doc_id long, {', '.join(f'{c} long' for c in counts)}, plain_spans string, spans string",
                     pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in counts), ("plain_spans", pa.string()),
                                ("spans", pa.string())]))
