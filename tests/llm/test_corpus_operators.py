"""Each corpus operator against a plain version, on small rows made up for the test.

The rows include nulls, empty and very long texts, repeated rows, rows without
an id, and extra columns with names that the operators use themselves.
"""

from __future__ import annotations

import base64
import os
import random
import re
import sys
import time
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from stagecraft.llm import (benchmark_leaks, cuckoo, language, licenses, line_dedup, private_data, quality, repeated_passages,
                            simhash, source_mix, suffix_array, token_totals)
from stagecraft.llm.cuckoo import CuckooFilter
import numpy as np

SCHEMA = "doc_id long, text string, lang string, source string, kept string, name string, size int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdéñ", k=draw.randint(1, 7))) for _ in range(300)]
    lines = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 40))) for _ in range(40)]
    texts = ["\n".join(draw.choices(lines, k=draw.randint(1, 8))) for _ in range(60)]
    return [*texts, texts[0], texts[1] + " once more", None, "", " \n\t", "a", "!" * 900, "word " * 3000, lines[3].upper()]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xy"[i % 2] if i % 7 else None, f"s{i % 3}" if i % 5 else None, "k", "n", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def odd_docs(spark):
    """A repeated row and rows without an id."""
    return spark.createDataFrame([(1, "one line of text", "x", "s", "k", "n", 1)] * 2 + [(None, "one line of text", None, None, None, None, None)] * 2, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_suffix_array_and_common_prefixes():
    draw = random.Random(2)
    for _ in range(400):
        text = bytes(draw.choices(b"ab\xff" if draw.random() < 0.5 else b"abcdefgh", k=draw.randint(0, 80)))
        array = suffix_array.suffix_array(np.append(np.frombuffer(text, np.uint8).astype(np.int16) + 1, 0), 257)
        assert array.tolist() == sorted(range(len(text) + 1), key=lambda i: text[i:])
        previous, common = suffix_array.common_prefixes(np.frombuffer(text + b"\xff" * 9, np.uint8), array)
        for i in range(len(text)):
            a, b = (text[k:].split(b"\xff")[0] for k in (i, previous[i]))
            assert common[i] == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_suffix_array_takes_few_steps():
    """A step may sort many suffixes, but there is none for each of them."""
    text = np.random.default_rng(3).integers(1, 9, 50_000)
    text = np.append(np.tile(text, 2), 0).astype(np.int16)
    steps = 0

    def step(*_):
        nonlocal steps
        steps += 1
        return step

    before = sys.gettrace()
    sys.settrace(step)
    try:
        array = suffix_array.suffix_array(text, 257)
    finally:
        sys.settrace(before)
    assert steps < len(text) // 2
    raw = text.astype(np.uint8).tobytes()
    assert all(raw[a:a + 100] <= raw[b:b + 100] for a, b in zip(array.tolist(), array[1:].tolist()))
    assert len(set(array.tolist())) == len(text)


def test_cuckoo_filter_adds_and_removes():
    hashes = np.random.default_rng(1).integers(0, 2 ** 63, 20_000)
    held = CuckooFilter.sized(len(hashes))
    assert held.add(hashes[:10_000]) and held.add(hashes[10_000:15_000])
    held = CuckooFilter.from_bytes(held.to_bytes())
    held.remove(hashes[:5_000])
    assert held.contains(hashes[5_000:15_000]).all()
    assert held.contains(hashes[:5_000]).mean() < 0.01 and held.contains(hashes[15_000:]).mean() < 0.01


def test_cuckoo_filter_keeps_keys_placed_in_the_last_pass(monkeypatch):
    monkeypatch.setattr(cuckoo, "MAX_KICKS", 1)
    held, key = CuckooFilter.sized(10), np.array([12345 << 20])
    assert held.add(key) and held.contains(key).all()


def test_cuckoo_filter_uses_all_buckets_for_one_shard():
    hashes = np.random.default_rng(2).integers(0, 2 ** 60, 2_000) * 8 + 3
    held = CuckooFilter.sized(len(hashes))
    assert len(np.unique(held._prints(hashes)[1])) > 0.7 * len(held.table)


def kept_lines(texts: dict[int, str | None]) -> dict[int, str]:
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    return {i: "\n".join(line for line in (t or "").split("\n") if len(key(line)) < 10 or min(holders[key(line)]) == i)
            for i, t in texts.items()}


def test_deleted_documents_leave_shared_lines_shared(spark, monkeypatch):
    """A key that two filters report, one of them by mistake, is not taken out of the wrong one."""
    monkeypatch.setattr(CuckooFilter, "_prints", lambda self, h: (np.full(len(h), 7, np.uint16), np.zeros(len(h), np.int64)))
    first = spark.createDataFrame([(i, "a line shared by all") for i in (1, 2)], "doc_id long, text string")
    second = spark.createDataFrame([(i, f"another line {i // 2} shared by two") for i in range(10, 30)], "doc_id long, text string")
    index = line_dedup.LineIndex.empty(spark, 1).update(inserts=first).update(inserts=second)
    index = index.update(deletes=second.where("doc_id > 11"))
    assert {r["doc_id"] for r in index.all_repeated_lines().collect()} == {2, 11}


def test_line_dedup_is_reversible(spark, docs, texts):
    def cleaned(index, rows):
        return {i: r["text"] or "" for i, r in by_id(line_dedup.drop_lines(rows, index.all_repeated_lines())).items()}

    first, second = docs.where("doc_id < 40"), docs.where("doc_id >= 40")
    index = line_dedup.LineIndex.empty(spark, shards=3).update(inserts=first).update(inserts=second)
    assert cleaned(index, docs) == kept_lines(dict(enumerate(texts)))
    assert set(docs.columns) <= set(line_dedup.drop_lines(docs, index.all_repeated_lines()).columns)
    gone = docs.where("doc_id % 3 = 0")
    left = docs.where("doc_id % 3 <> 0")
    index = index.update(deletes=gone)
    assert cleaned(index, left) == kept_lines({i: t for i, t in enumerate(texts) if i % 3})


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 2])
def test_repeated_passages_against_all_windows(spark, texts, crowd):
    draw = random.Random(8)
    passage = "".join(draw.choices("abc de", k=260))
    # One passage quoted between ever different words, as well as the shared texts.
    quotes = [f"{draw.random()} {'x' * draw.randint(0, 90)} {passage} {draw.random()}{draw.random()}" * draw.randint(1, 2) for _ in range(12)]
    texts = [*texts, *quotes]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + 200] for t in raw for k in range(len(t) - 199))
    rows = by_id(repeated_passages.remove_repeated_passages(docs))
    for i, t in enumerate(raw):
        gone = set()
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone.update(range(k, k + 200))
        assert rows[i]["kept"] == bytes(b for k, b in enumerate(t) if k not in gone), i
        assert rows[i]["n_removed"] == len(gone)


def plain_fingerprint(text: str | None) -> int:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_against_all_pairs(docs, texts):
    prints = [plain_fingerprint(t) for t in texts]
    smallest = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            smallest[i] = min(smallest[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    rows = by_id(simhash.near_duplicates(docs))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in rows.items()} == {
        i: (f"{p:016x}", smallest[i]) for i, p in enumerate(prints)}


def test_crowded_fingerprints_are_linked_like_all_pairs(spark):
    draw = random.Random(9)
    centres = [draw.getrandbits(64) for _ in range(40)]
    codes = sorted({c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for c in centres for _ in range(60)})
    root = {c: c for c in codes}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    for i, a in enumerate(codes):
        for b in codes[:i]:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"))
    found = simhash.connected_components(links).collect()
    groups = {s: s for (s,) in signed} | {r["node"]: r["root"] for r in found}
    pairs = {(find(c), groups[s]) for c, (s,) in zip(codes, signed)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_quality_counts_and_cutoffs(spark, docs, texts):
    rows = by_id(quality.measure_texts(docs))
    for i, t in enumerate(texts):
        words = WORDS.findall(t or "")
        seen = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {j for k in range(len(words) - 4) if seen[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [line for line in (t or "").split("\n") if WORDS.search(line)]
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id long, quality int")
    assert by_id(quality.judge_documents(docs, labels))[0]["cutoff"] is None  # 30 labels certify nothing at 2 %


def test_cutoffs_keep_the_promised_share():
    assert quality.binomial_tail(3, 50, 0.1) == pytest.approx(0.25029, abs=1e-5)
    at = np.zeros(quality.LEVELS + 1, np.int64)
    at[10], at[2] = 3, 40
    assert quality.strictest_cutoff(at, 2_000, 0.02, 0.01) == 3 / quality.LEVELS
    assert quality.strictest_cutoff(at, 20, 0.02, 0.01) is None


def test_mix_reaches_targets(spark):
    draw = random.Random(3)
    rows = [(i, "w " * int(draw.paretovariate(1.2) * 5 % 900), "abc"[i % 3] if i % 4 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs).collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(3000))
    sizes = {s: sum(r["size"] for r in mixed if r["source"] == s) for s in ("a", "b", "c", None)}
    for s, weight in zip(("a", "b", "c", None), (1, 2, 3, 1)):
        own = [r for r in mixed if r["source"] == s]
        assert own[0]["target"] == pytest.approx(min(3 * sizes[s], sum(sizes.values()) * weight / 7), rel=0.3)
        assert sum(r["copies"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
        assert len({r["copies"] for r in own}) <= 2 and max(r["copies"] for r in own) <= 3
    again = source_mix.mix_sources(docs.repartition(7)).collect()
    assert {(r["doc_id"], r["copies"]) for r in mixed} == {(r["doc_id"], r["copies"]) for r in again}


@pytest.mark.parametrize("smallest", [0.3, 0.30001])  # equal chances meet in a pool, others in pairs
def test_mix_keeps_the_chance_of_a_large_document(smallest):
    """Over many draws a document far larger than the rest is taken as often as the others."""
    rows = source_mix.pd.DataFrame({"doc_id": range(41), "size": [1000] + [10] * 40, "chance": [0.3] * 40 + [smallest]})
    draw = np.random.default_rng(8)
    taken = np.zeros(41)
    for _ in range(3000):
        settled = source_mix.settle(rows.assign(draw=draw.random(41))).set_index("doc_id").chance
        assert ((settled > 0) & (settled < 1)).sum() <= 1
        taken += settled
    assert taken[0] / 3000 == pytest.approx(0.3, abs=0.02)
    assert taken[1:].mean() / 3000 == pytest.approx(0.3, abs=0.02)


def test_leaks_need_question_and_answer(spark):
    item = "Which river crosses the old town of Lorme before it meets the sea. The answer is the quiet Yonne river."
    filler = "some other words about nothing in particular " * 60
    texts = [filler + item + filler, filler, item.split(". ")[0], item.upper().replace(".", " ;"), None, "", item + " " + item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "Another question entirely? Yes, quite another."), (9, None), (10, "")], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 7), (3, 7), (6, 7)]
    assert benchmark_leaks.find_leaks(docs, items.limit(0)).count() == 0


def test_index_finds_what_reading_every_posting_finds():
    draw = random.Random(12)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(5, 14))) + ".", " ".join(draw.choices(vocabulary, k=3))) for i in range(150)]
    held = Counter(w for item in items for w in set(benchmark_leaks.normal_words(" ".join(item[1:]).encode())))
    index = benchmark_leaks.ItemIndex.build(items, held, len(items), 12.0)
    texts = []
    for _ in range(80):
        parts = draw.choices(vocabulary, k=draw.randint(0, 60))
        for item in draw.sample(items, draw.randint(0, 2)):
            parts.insert(draw.randint(0, len(parts)), " ".join(item[1:]))
        texts.append(" ".join(parts).encode())
    weights = {(int(t), int(i)): w for t in range(len(index.words)) for i, w in zip(*postings_of(index, t))}
    expected = set()
    for number, text in enumerate(texts):
        words = benchmark_leaks.normal_words(text)
        for start in range(-index.longest, len(words), index.longest):
            codes = [index.words.get(w, -1) for w in words[max(0, start):start + 2 * index.longest]]
            there = benchmark_leaks.shingles_of_all(codes, index.short_lengths())
            for i in range(len(items)):
                score = sum(weights.get((t, i), 0.0) for t in set(codes))
                shares = [len(part & there) / len(part) for part in (index.questions[i], index.answers[i])]
                if score >= 0.6 - 1e-9 and min(shares) >= 0.8:
                    expected.add((number, i))
    assert {found[:2] for found in index.search(texts, 0.6)} == expected and len(expected) > 60


def postings_of(index, term):
    """Items and weights of a term, from all its blocks."""
    first, last = index.block_starts[term], index.block_starts[term + 1]
    span = slice(index.block_postings[first], index.block_postings[last])
    return index.items[span], index.weights[span]


def test_disguised_identifiers_map_to_their_source():
    # Addresses and numbers are made up for the test.
    cases = {
        "write john (at) example (dot) com now": "john (at) example (dot) com",
        "mail jоhn@exаmple.com": "jоhn@exаmple.com",  # Cyrillic letters
        "call plus one five five five two three four five six seven eight now": "plus one five five five two three four five six seven eight",
        "host 192[.]0[.]2[.]7 is up": "192[.]0[.]2[.]7",
    }
    for text, want in cases.items():
        assert want in [text[a:b] for spans in private_data.all_spans(text)[1].values() for a, b in spans]
    for text in ("we met at noon. It was fine", "one, two or three cats", "on the dot of ten", "a" * 50_000 + "@"):
        assert not any(private_data.all_spans(text)[1].values())


def found_private(text: str) -> list[str]:
    return [text[a:b] for spans in private_data.all_spans(text)[1].values() for a, b in spans]


@pytest.mark.parametrize("disguised", [
    # Numbers and addresses are made up for the test; each disguise stands alone in its text.
    "plus 49 151 23456789", "+1 41O 555 0123", "+1 4l5 555 0123", "+49 151 two three 456789", "+1 555 0123 nine",
    "john (at) example.com", "john@example (dot) com", "john at example.com", "john@example dot com", "192 dot 0 dot 2 dot 7",
    "anna @ firma.it", "anna @firma.museum", "anna at firma dot nl", "anna at mail.firma (dot) nl", "anna arroba firma punto nl",
    "+1 8OO 555 0123", "+1 8Ol 555 OI23", "anna@\u200bfirma.it", "anna\u00ad@firma.it", "192.0\u2060.2.7", "+49\u200b151 234\u200c56789"])
def test_each_disguise_is_undone_by_itself(disguised):
    assert found_private(f"so {disguised}") == [disguised]


def test_long_white_space_takes_no_longer_than_other_text():
    started = time.process_time()
    assert found_private("anna (at) firma.it" + " " * 400_000 + "(dot)" + "\n" * 400_000) == ["anna (at) firma.it"]
    assert time.process_time() - started < 20


def plain_identifiers(text: str) -> str:
    """The plain patterns, word for word."""
    def number_of_digits(found):
        return len(re.sub("[^0-9]", "", found))

    def luhn(found):
        digits = [int(d) for d in re.sub("[^0-9]", "", found)][::-1]
        return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda f: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda f: all(int(p) <= 255 for p in f.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda f: 13 <= number_of_digits(f) <= 19 and luhn(f)),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda f: 9 <= number_of_digits(f) <= 15)]
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern, holds in kinds for m in re.finditer(pattern, text) if holds(m[0]))


def test_plain_identifiers_against_their_patterns(spark):
    draw = random.Random(6)
    pieces = ["a", "b.c", "@", "@x.y", ".", "-", " ", "+4", "12", "255", "1.2.3.4", "4111 1111 1111 1111", "(0)", "é", "\n", "%"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 25))) for _ in range(4000)] + [None, "", "7" * 3000, "a@b." * 3000]
    found = private_data.find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["plain_spans"] for r in found.collect()} == {i: plain_identifiers(t or "") for i, t in enumerate(texts)}


def test_ordinary_words_are_no_addresses():
    for text in ("look at this point in time", "look at the dot on it", "we met at home.Then we left", "5 o 6 veces"):
        assert not found_private(text)


def test_number_words_beside_a_number_are_no_part_of_it():
    # Numbers are made up for the test.
    assert found_private("appelez +33 612345678 un ami") == ["+33 612345678"]
    assert found_private("| +33 1 23 45 67 89 | 12 |") == ["+33 1 23 45 67 89"]
    assert found_private("call +1 41O 555 0123 one day") == ["+1 41O 555 0123"]


def test_language_of_held_out_texts(spark):
    draw = random.Random(4)
    words = {"aa": ["thing", "the", "with", "other"], "bb": ["éçole", "avec", "autre", "été"]}
    rows = [(i, " ".join(draw.choices(words[k], k=8)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", None)], "doc_id long, text string, lang string")
    model = language.train(docs.where(~language.is_held_out(F.col("doc_id"))))
    got = by_id(language.identify(docs, model))
    assert all(got[i]["lang_pred"] == k for i, _, k in rows) and all(0 <= r["score"] <= 1 for r in got.values())
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und"
    assert language.train(docs.limit(0)).predict([b"text"]) == (["und"], [0.0])


def test_license_phrases_and_notices(spark):
    notice = next(iter(licenses.NOTICES)).title()
    texts = ["Released under the MIT License. mit-license!", notice.replace("It And", "It And Also"), "apache\nlicensed", None, ""]
    found = by_id(licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    places = {i: sorted((p["label"], p["exact"], p["first_word"]) for p in r["places"]) for i, r in found.items()}
    assert places[0] == [("mit", True, 3), ("mit", True, 5)]
    assert ("gpl", False, 0) in places[1] and [p[0] for p in places[1] if p[1]] == ["gpl"]
    assert places[2] == places[3] == places[4] == [] and found[3]["n_words"] == 0


def test_token_totals_follow_signed_batches(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, n_tokens long"
    first = spark.createDataFrame([("a", "x", "t1", 10), ("a", "x", "t1", 5), (None, "x", "t1", 7)], schema)
    totals = token_totals.TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.totals().count() == 0
    assert totals.commit("first", token_totals.changes(inserted=first))
    assert not totals.commit("first", token_totals.changes(inserted=first))
    revised = spark.createDataFrame([("a", "x", "t1", 6)], schema)
    assert totals.commit("second", token_totals.changes(revised, first.where("n_tokens IN (5, 7)")))
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "x", "t1", 2, 16)]
    assert not totals.commit("first", token_totals.changes(inserted=revised))  # also once later batches came
    assert totals.commit("third", token_totals.changes(inserted=first.limit(0)))
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "x", "t1", 2, 16)]


def test_token_counts_match_the_tokenizer(spark):
    ranks = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
    if not os.path.exists(ranks):
        pytest.skip("no vocabulary file")
    texts = ["One two, three's 42!", "", None, "é\u2009ß \n\n x", "word " * 30000, "One two, three's 42!"]
    docs = spark.createDataFrame([(i, t, "en", None, 5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_tokens long")
    with open(ranks, "rb") as f:
        pairs = {base64.b64decode(line.split()[0]): int(line.split()[1]) for line in f if line.strip()}
    plain = tiktoken.Encoding("plain", pat_str=token_totals.SPLIT, mergeable_ranks=pairs, special_tokens={})
    counted = {r["doc_id"]: r["n_tokens"] for r in token_totals.count_tokens(docs, ranks).collect()}
    assert counted == {i: len(plain.encode_ordinary(t or "")) for i, t in enumerate(texts)}
    assert token_totals.count_tokens(docs.limit(0), ranks).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(4000)]

    def prose(n=120):
        return " ".join(draw.choices(vocabulary, k=n))

    item = "Which river crosses the old town of Lorme before it meets the sea. The answer is the quiet Yonne river."
    shared = prose(20)
    texts = [prose() for _ in range(30)]
    texts[3] += "\n" + shared
    texts[4] += "\n" + shared
    texts += [texts[0], f"{prose()} {item} {prose()}", "too short", None, ""]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), "extra") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, copies string"
    tables = {"documents": spark.createDataFrame(rows, schema), "labels": spark.createDataFrame([(1, 1)], "doc_id long, quality int"),
              "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    docs, left = tables["documents"], []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == tables["documents"].columns
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    clean = set(range(30))
    assert set(left[0]) == clean | {30, 31}
    assert shared in left[1][3] and shared not in left[1][4] and set(left[1]) == set(left[0])
    assert left[1][30] == ""  # its only line stays in document 0
    assert {i for i, t in left[3].items() if t} == clean
    mixed = corpus_pipeline.run(spark, str(tmp_path)).where("text <> ''")
    assert {r["doc_id"] for r in mixed.collect()} <= clean and mixed.count() > 0
    tables["documents"].limit(0).write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, "one line")], "item_id long, text string")
    for docs, n in ((odd_docs, 4), (no_docs, 0)):
        index = line_dedup.LineIndex.empty(spark, 2).update(inserts=docs)
        assert line_dedup.drop_lines(docs, index.all_repeated_lines()).count() == n
        assert quality.judge_documents(docs, labels).count() == n
        assert simhash.near_duplicates(docs).count() == n
        assert source_mix.mix_sources(docs).count() == n
        assert repeated_passages.remove_repeated_passages(docs).count() == n
        assert licenses.find_licenses(docs).count() == n
        assert private_data.find_private_data(docs).count() == n
        assert benchmark_leaks.find_leaks(docs, items).count() == n
