"""Interval search and token alignment against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
from tests.support import assert_same

from itemflow.llm import alignment, queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranking(docs, items, k):
    """The k best documents of each item, scored one by one."""
    words = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in TERM.findall(t or "")]
    counts = [(i, Counter(words(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in counts:
            m = 25 + (75 * c.total() * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 8 * m)) for w in words(text) if w in c)
            if i is not None and score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def test_ranking_equals_brute_force(spark):
    r = random.Random(4)
    text = lambda: " ".join(f"{r.choice('wWü')}{int(r.paretovariate(0.6)) % 200}" for _ in range(r.choice([0, 3, 20, 90])))
    docs = [(i, text() or r.choice([None, "", " .,; "])) for i in range(900)]
    docs += [(i + 2000, docs[7 * i % 50][1]) for i in range(60)] + [(None, "w1 w2 w3"), (5, docs[5][1]), (9000, "w1 " * 50_000)]
    items = [(i, text()) for i in range(12)] + [(3, "w1 w2 w2"), (3, "w1 w2 w2"), (None, "w7 w8"), (50, None), (51, "nowhere")]
    got = ranked_search.rank_documents(
        spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, score int, item long"),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, rank int"),
        k=7, run_bytes=9_000, block_bytes=900,
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == ranking(docs, items, 7)


def test_ranking_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_benchmark_matches_equal_sql(spark, small_dir):
    assert_same(queries.benchmark_matches(spark, small_dir), small_dir, ranked_search.BENCHMARK_MATCHES_SQL)


def test_common_cuts():
    r = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(np.append(r.integers(1, 60, r.integers(0, 40)), [20, 60])) for _ in range(2))
        at = [np.searchsorted(x, [20, 60], "right") for x in (a, b)]
        assert alignment.common_cuts(a, b, *at).tolist() == np.intersect1d(a, b).tolist()


def groups_one_by_one(text, a, b):
    """Groups and links of a whole text encoded at once, or None if its bytes don't come back."""
    if not text:
        return None
    ids = a.encode([" " + text])[0], b.encode([" " + text])[0]
    if any(b"".join(t.tokens[i] for i in x) != (" " + text).encode() for t, x in zip((a, b), ids)):
        return None
    ends = [np.cumsum([len(t.tokens[i]) for i in x]) for t, x in zip((a, b), ids)]
    groups, links, at = [], [], [0, 0]
    for cut in sorted({*ends[0].tolist()} & {*ends[1].tolist()}):
        to = [int(np.searchsorted(e, cut, "right")) for e in ends]
        groups.append([x[i:j] for x, i, j in zip(ids, at, to)])
        at = to
    for i, (x, end) in enumerate(zip(ids[0], ends[0].tolist())):
        for y, end_b, size in zip(ids[1], ends[1].tolist(), (len(b.tokens[y]) for y in ids[1])):
            if end_b - size < end and end - len(a.tokens[x]) < end_b:
                links.append((x, y))
    return ids, groups, links


def test_alignment_equals_whole_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = alignment.ByteLevelTokenizer(paths[0]), alignment.PieceTokenizer(paths[1])
    r = random.Random(1)
    # Made-up scraps with odd white space, control characters, special tokens' names and other scripts.
    scraps = ["a", "the", "river", "unbelievable", " ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "　", "é", "漢字", "😀", "'s", "12", "{", "<|endoftext|>", "</s>", "▁", "\0", "́"]
    texts = ["".join(r.choices(scraps, r.choices([1, 9], k=23), k=r.randint(0, 25))) for _ in range(400)] + [None, "", " ", "a ", "same text"] + ["same text"] * 3
    docs = spark.createDataFrame([(i, t, 0, 1) for i, t in enumerate(texts)], "doc_id long, text string, run int, a int")
    got = {x.doc_id: x for x in alignment.align_tokens(docs, *paths, run_bytes=1500).collect()}
    plain = [groups_one_by_one(t, a, b) for t in texts]
    counts = Counter(p for x in plain if x for p in x[2])
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    assert len(got) == len(texts)
    for i, x in enumerate(plain):
        if x is None:
            assert tuple(got[i]) == (i, 0, 0, 0, 0, 0, 0, "")
            continue
        ids, groups, links = x
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        best = sum(counts[p] == most[p[1]] for p in links)
        assert tuple(got[i]) == (i, len(ids[0]), len(ids[1]), len(groups), len(links), best, sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest()), texts[i]
    assert alignment.align_tokens(docs.limit(0), *paths).count() == 0
