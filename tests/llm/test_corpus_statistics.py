"""Vocabulary audit, collocations and subword encoding against plain versions, on small rows made up for the test."""

from __future__ import annotations

import os
import random
import re
import sys
from collections import Counter, defaultdict

import pytest
import sentencepiece

from stagecraft.llm import collocations, source_audit, subwords
from stagecraft.llm.transducer import Transducer

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, phrase string, rank int"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def rows(texts):
    return [(i if i % 11 else None, t, (None, "x", "y")[i % 3], f"s{i * i % 7}" if i % 5 else None, 1, "t", "p", 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    vocabulary = ["".join(draw.choices("abEé", k=draw.randint(1, 3))) for _ in range(40)]
    fixed = ["one Two three four five six", "red as a rose", "a b.c d\te\x0bf"]
    made = [" ".join(draw.choices([*vocabulary, *fixed, "end.", "so, ", "\n", "x9y!"], k=draw.randint(1, 60))) for _ in range(150)]
    return [*made, made[0], made[0], None, "", " \n.", "42 + 1", "long " * 4000, "a" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows(texts), SCHEMA).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_transducer_numbers_its_terms():
    draw = random.Random(4)
    for _ in range(300):
        held = sorted({bytes(draw.choices(b"ab\xc3", k=draw.randint(1, 5))) for _ in range(draw.randint(0, 30))})
        built = Transducer.build(held)
        asked = held + [bytes(draw.choices(b"abc\xc3", k=draw.randint(0, 6))) for _ in range(40)]
        assert built.ordinals(asked).tolist() == [held.index(t) if t in held else -1 for t in asked]


def test_transducer_is_minimal():
    built = Transducer.build(sorted(a + b + c for a in (b"a", b"b", b"cc") for b in (b"x", b"y") for c in (b"", b"s", b"st")))
    assert len(built.ends) == 6  # start, after "c", after the first part, after x or y, after s, after t


def plain_audit(table, min_docs):
    occurrences, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in table:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        occurrences[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = []
    for lang, counts in holders.items():
        kept = [t for t, n in counts.items() if n >= min_docs]
        groups = {s: c for (g, s), c in occurrences.items() if g == lang}

        def shares(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counter[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            telling = [(-apart(own[s][t], whole[t]), t.encode()) for t in kept if groups[s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(telling)[:10])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(256, 4096, 200_000, 1 << 28), (2, 5, 7, 1000)])
def test_source_audit_against_a_plain_version(docs, texts, monkeypatch, blocks):
    for name, value in zip(("SOURCES_PER_BLOCK", "TERMS_PER_BLOCK", "TERMS_PER_PART", "MAX_BYTES"), blocks):
        monkeypatch.setattr(source_audit, name, value)
    got = sorted(map(tuple, source_audit.audit_sources(docs).collect()))
    assert got == plain_audit([r[1:4] for r in rows(texts)], 10)


def test_source_audit_without_a_vocabulary(spark):
    few = spark.createDataFrame(rows(["one two", None, "", "three"] * 4), SCHEMA)
    got = sorted(map(tuple, source_audit.audit_sources(few).collect()))
    assert got == plain_audit([r[1:4] for r in rows(["one two", None, "", "three"] * 4)], 10) and {r[4] for r in got} == {0}
    assert source_audit.audit_sources(few.where("false")).count() == 0


def plain_collocations(table, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in table:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        held = {p: n for p, n in f.items() if n >= min_count and len(p) > 1}
        found = []
        for p, a in held.items():
            if any(len(o) > len(p) and n >= a and any(o[i:i + len(p)] == p for i in range(len(o))) for o, n in held.items()):
                continue
            score, _, left, right = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("min_count, top", [(100, 2000), (12, 2000), (12, 25)])
def test_collocations_against_a_plain_version(docs, texts, min_count, top):
    got = sorted(map(tuple, collocations.collocations(docs, min_count, top).collect()))
    assert got == plain_collocations([r[1:3] for r in rows(texts)], min_count, top)
    assert got


def test_collocations_with_a_crowded_bitmap(docs, texts, monkeypatch):
    """A bitmap that lets everything through costs rows, not results."""
    monkeypatch.setattr(collocations.Bitmap, "holds", lambda self, lang, phrases: collocations.np.ones(len(phrases), bool))
    got = sorted(map(tuple, collocations.collocations(docs, 30).collect()))
    assert got == plain_collocations([r[1:3] for r in rows(texts)], 30, 2000)


def test_collocations_count_few_rare_phrases(spark, monkeypatch):
    """Of 8000 phrases of three words, all made of frequent pairs, only the frequent one is counted by name."""
    draw = random.Random(2)
    texts = [" ".join([*draw.choices([f"w{i}" for i in range(20)], k=400), ".", "w1 w2 w3 ." * 3]) for _ in range(40)]
    summed, counted = collocations._summed, []
    monkeypatch.setattr(collocations, "_summed", lambda rows: counted.append(rows.where("cast(phrase AS string) LIKE '% % %'").count()) or summed(rows))
    table = [(text, "x") for text in texts]
    got = sorted(map(tuple, collocations.collocations(spark.createDataFrame(table, "text string, lang string").repartition(2), 30).collect()))
    assert got == plain_collocations(table, 30, 2000)
    assert any(r[2] == "w1 w2 w3" for r in got) and 0 < sum(counted) < 100


def test_collocations_of_nothing(docs):
    assert collocations.collocations(docs.where("false")).count() == 0
    assert collocations.collocations(docs.where("text IS NULL")).count() == 0


def test_subwords_equal_the_library(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in subwords.encode_documents(docs, MODEL).collect())
    want = Counter()
    for doc_id, text, *_ in rows(texts):
        ids = library.encode(text or "", add_eos=True)
        want[doc_id, tuple(ids), library.decode(ids)] += 1
    assert got == want
    assert subwords.encode_documents(docs.where("false"), MODEL).count() == 0


def test_agenda_equals_the_library_on_odd_text():
    draw = random.Random(3)
    with open(MODEL, "rb") as f:
        vocabulary = subwords.MergeVocabulary(f.read())
    signs = " ▁\n\t\r\x00abcdeinrst_²   .,'<0x0A></s><unk>éüß１ﬁ漢\U0001f600‍́"
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(4000)]
    want = vocabulary.library.encode(texts, add_eos=True)
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == want
    vocabulary.by_word = False
    assert [ids.tolist() for ids in vocabulary.encode(texts)] == want


def test_new_words_are_merged_together():
    """A step joins pairs of many words, so there are fewer steps than characters."""
    draw = random.Random(5)
    with open(MODEL, "rb") as f:
        vocabulary = subwords.MergeVocabulary(f.read())
    words = ["▁" + "".join(draw.choices("abcdeinorstu", k=draw.randint(0, 31))) for _ in range(5000)]
    want = [vocabulary.merge(word) for word in words]
    vocabulary.merge_words(words[:1])  # lays out the pairs
    steps = 0

    def step(*_):
        nonlocal steps
        steps += 1
        return step

    before = sys.gettrace()
    sys.settrace(step)
    try:
        got = vocabulary.merge_words(words)
    finally:
        sys.settrace(before)
    assert got == want
    assert steps < sum(map(len, words))
    odd = ["▁漢字", "a" * 33, "\x00", "▁the", "e\U0001f600e", "▁"]
    assert vocabulary.merge_words(odd) == [vocabulary.merge(word) for word in odd]
    assert vocabulary.merge_words([]) == []


def test_subwords_that_the_library_has_otherwise_end_the_job():
    with open(MODEL, "rb") as f:
        vocabulary = subwords.MergeVocabulary(f.read())
    del vocabulary.places["▁the"]
    with pytest.raises(ValueError, match="otherwise"):
        vocabulary.encode(["in the end"])
