"""Exact, near, substring and phrase duplicates against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from itemflow.llm import exact_dedup, ngram_join, phrase_dedup, suffix_dedup
from itemflow.llm.common import likely_among

SCHEMA = "doc_id long, text string, lang string, n long, gram string, row long"


def sentence(r: random.Random, n: int) -> str:
    return " ".join(r.choice("the of Oak elm ash fir yew tea sea bay sky sun".split()) + str(r.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made up for the tests: copies, near copies, shared passages, periodic, empty and null texts."""
    r = random.Random(5)
    passage = sentence(r, 60)
    own = [sentence(r, r.choice([3, 20, 90, 200])) for _ in range(30)]
    near = [own[2] + " " + sentence(r, 200) for _ in range(2)]
    near += [re.sub(r"\b(?:yew|bay)1\d\b", "zzz", t) for t in near]
    shared = [sentence(r, 30) + "\n" + passage + "  " + sentence(r, 30) for _ in range(12)]
    odd = [None, "", "", " \t\n", "ab " * 700, "é" * 900, "x", "X", "one two three", "One two  THREE", passage[:399], passage]
    all_ = own + own[:6] + own[:3] + near + shared + odd + [passage + " " + passage]
    return {i * 3 + 1: t for i, t in enumerate(all_)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, 1, "g", 0) for i, t in texts.items()], SCHEMA).repartition(3)


def test_exact_duplicates(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == expected
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def removed(units: dict[int, list], length: int) -> dict[int, list[bool]]:
    seen = Counter(tuple(u[k : k + length]) for u in units.values() for k in range(len(u) - length + 1))
    out = {}
    for i, u in units.items():
        gone = [False] * len(u)
        for k in range(len(u) - length + 1):
            if seen[tuple(u[k : k + length])] > 1:
                gone[k : k + length] = [True] * length
        out[i] = gone
    return out


@pytest.mark.parametrize("length", [60, 400])
def test_repeated_substrings(docs, texts, length):
    units = {i: list((t or "").encode()) for i, t in texts.items()}
    gone = removed(units, length)
    left = {i: bytes(b for b, g in zip(u, gone[i]) if not g) for i, u in units.items()}
    expected = {i: (len(u), sum(gone[i]), hashlib.sha256(left[i]).hexdigest()) for i, u in units.items()}
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in suffix_dedup.repeated_substrings(docs, length).collect()} == expected


@pytest.mark.parametrize("length", [5, 35])
def test_repeated_phrases(docs, texts, length):
    units = {i: (t or "").encode().split() for i, t in texts.items()}
    gone = removed(units, length)
    left = {i: b" ".join(w for w, g in zip(u, gone[i]) if not g) for i, u in units.items()}
    expected = {i: (len(u), sum(gone[i]), hashlib.sha256(left[i]).hexdigest()) for i, u in units.items()}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in phrase_dedup.repeated_phrases(docs, length, shard_bytes=5000).collect()} == expected


def test_repeats_in_rows_without_or_with_repeated_ids(spark):
    r = random.Random(8)
    passages = [sentence(r, 40) for _ in range(3)]
    rows = [(None, passages[0]), (1, passages[0]), (None, passages[1]), (2, passages[1]), (2, passages[2]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(((i, 0 if t in (None, passages[2]) else len(t)) for i, t in rows), key=repr)
    found = suffix_dedup.repeated_substrings(docs, 60).collect()
    assert sorted(((x.doc_id, x.n_removed) for x in found), key=repr) == expected
    found = phrase_dedup.repeated_phrases(docs).collect()
    assert sorted(((x.doc_id, x.n_removed) for x in found), key=repr) == sorted(((i, 40 if n else 0) for i, n in expected), key=repr)


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().encode().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert sum(i != c for i, c in root.items()) > 9
    assert {r.doc_id for r in ngram_join.drop_near_duplicates(docs).collect()} == {i for i, c in root.items() if i == c}


def test_empty_tables(docs):
    none = docs.limit(0)
    for found in (exact_dedup.exact_duplicates, suffix_dedup.repeated_substrings, phrase_dedup.repeated_phrases, ngram_join.near_duplicates):
        assert found(none).count() == 0


def test_words_that_share_a_character_are_told_apart(spark):
    # w269 and w1763 are made-up words that stand as the same character in the automaton.
    codes = [phrase_dedup._word_codes(pa.array([w]))[0] for w in ("w269", "w1763")]
    assert phrase_dedup._as_characters(codes[0]) == phrase_dedup._as_characters(codes[1]) and codes[0] != codes[1]
    line = [f"word{i}" for i in range(70)]
    texts = [" ".join(line), " ".join(line[:35]), " ".join(line[:17] + ["w269"] + line[18:35]), " ".join(line[:17] + ["w1763"] + line[18:35])]
    texts.append(texts[2])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in phrase_dedup.repeated_phrases(docs).collect()}
    assert got == {0: 35, 1: 35, 2: 35, 3: 0, 4: 35}


def test_edited_copies_of_a_text_without_the_smallest_id(spark):
    """Copies are each like their original, and few are like each other."""
    r = random.Random(5)
    words = [f"t{i}" for i in range(300)]
    texts = {500: words}
    for i in range(120):
        copy = list(words)
        for at in r.sample(range(300), 4):
            copy[at] = f"x{r.random()}"
        texts[i] = copy
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    got = {row.component_id for row in ngram_join.near_duplicates(docs).collect()}
    assert got == {0}


def test_rows_that_no_join_needs_are_found_without_moving_them(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) as doc_id", "'t' as text")
    ids = spark.createDataFrame([(i,) for i in range(0, 2000, 10)] + [(None,)], "doc_id int")
    likely = likely_among(rows, ids, "doc_id")
    among, others = ({r.doc_id for r in x.collect()} for x in (likely, likely_among(rows, ids, "doc_id", "left_anti")))
    assert among >= set(range(0, 2000, 10)) and len(among) < 200 + 20_000 / 8
    assert None in others and among | others == {r.doc_id for r in rows.collect()} and not among & others
    assert "hashpartitioning(doc_id" not in likely._jdf.queryExecution().toString()
