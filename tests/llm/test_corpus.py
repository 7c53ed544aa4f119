"""Mixing, packing, toxicity, search, licences and url templates on made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import textwrap
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from itemflow.llm import license_texts, mixing, packing, search, toxicity, url_templates
from itemflow.llm.common import kept
from itemflow.llm.license_library import MIT

WORDS = "river stone cloud maple tiger lemon piano coral amber delta ember frost".split()


def some_docs(spark, n=300, seed=3):
    """Made-up documents of three sources, one of them null, with null and empty texts."""
    r = random.Random(seed)
    rows = [(i, " ".join(r.choices(WORDS, k=r.choice([0, 5, 60, 400]))) if i % 50 else None, [None, "a", "b"][i % 7 % 3], 0) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def test_share_by_weight():
    assert mixing.share_by_weight([100, 100, 100], [5, 2, 1], 3) == [187.5, 75.0, 37.5]
    assert mixing.share_by_weight([10, 100, 0], [5, 2, 1], 3) == [30.0, 80.0, 0.0]


def test_permutation_is_one_to_one():
    for n in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 9).tolist()) == list(range(n))


def test_mix(spark):
    docs = some_docs(spark)
    got = mixing.mix_sources(docs, block_words=16)
    rows = got.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, got.collect())) and len(rows) == 300
    assert all(r.taken <= 3 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert sum(r.taken for r in rows if r.target == target) == pytest.approx(target, rel=0.03)
    mixed = mixing.mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_keeps_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "a b"), (None, "c d"), (None, "c d"), (1, "e f g"), (1, "e f g"), (1, "h"), (2, "i j"), (None, None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    # A single source is taken once and whole.
    mixed = mixing.mixed_documents(docs, block_words=1000).select("doc_id", "text").collect()
    assert sorted(map(tuple, mixed), key=repr) == sorted(rows[:-1], key=repr)


def test_packing_holds_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    odd = [None, "", "TÜRKİYE TARİHİ. EVİ, İ.", "It's İstanbul ... a\x1cb <|endoftext|> \x85 x", "word, " * 3000]
    docs = some_docs(spark).unionByName(spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"), True).coalesce(1)
    pieces = packing.pack_documents(docs, path, run_tokens=20_000).toPandas()
    plain = Tokenizer.from_file(path)
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        mine = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert mine.start.tolist() == [0, *mine.length.cumsum().tolist()[:-1]] and mine.length.sum() == len(ids)
        assert mine.ids_crc32.tolist() == [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(mine.start, mine.length)]
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum().tolist()[:-1]] and s.length.sum() <= 2048
    lengths = pieces.groupby("sequence_id").agg({"length": "sum", "sequence_length": "first"}).sum()
    assert lengths["length"] > 0.9 * lengths["sequence_length"]


def test_toxicity_passes_few_rows_on_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1800)), "text": [f"made up {i}" for i in range(1799)] + [None]})
    net = toxicity.fit(["made up"], np.zeros(1))
    kept = list(toxicity._keep_clean(net, "text")(iter([batch])))
    assert max(b.num_rows for b in kept) <= toxicity.ROWS_AT_ONCE < 1800
    assert pa.Table.from_batches(kept).to_pydict() == batch.to_pydict()


def test_toxicity_is_scored_without_what_earlier_steps_keep():
    assert kept("words", lambda: 1) == kept("words", lambda: 2) == 1
    assert list(toxicity._score(toxicity.Network())(iter([]))) == []
    assert kept("words", lambda: 2) == 2


def test_toxicity_on_held_out_texts(spark):
    """Made-up texts; the made-up word families grumf* and blarg* stand for insults."""
    r = random.Random(1)
    rows = []
    for i in range(900):
        words, toxic = r.choices(WORDS, k=r.choice([8, 40, 150])), i % 3 == 0
        if toxic:
            words.insert(r.randrange(len(words)), r.choice(["grumf", "blarg"]) + r.choice(["", "er", "ing", "s"]))
        rows.append((i, " ".join(words), int(toxic)))
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(5, None), (99999, 1)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(i, t, "en") for i, t, _ in rows] + [(2000, None, "en"), (2001, "", None)], "doc_id long, text string, lang string")
    got = {x.doc_id: x for x in toxicity.score_toxicity(docs, labels).collect()}
    assert len(got) == 902 and got[2000].score == got[2001].score == 0
    held = [i for i, *_ in rows if got[i].held_out]
    assert held == [i for i, *_ in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([got[i].predicted == rows[i][2] for i in held]) > 0.95

    net = toxicity.fit([t for _, t, _ in rows], np.array([x for *_, x in rows]))
    score = lambda *texts: net.score(*toxicity.text_bytes(pa.array(texts)))
    # The made-up insult in the middle of a long word, and in a text without spaces.
    inside = " ".join(WORDS[:9]) + " superblarghood"
    assert (score(inside, "".join(WORDS * 9) + "grumfing" + "".join(WORDS * 9)) > 0.5).all()
    assert score(inside.replace("blarg", "amber"))[0] < 0.5


def test_long_texts_are_scored_in_stretches(monkeypatch):
    """Made-up texts; the score of a text doesn't depend on how much of it is read at once."""
    r = random.Random(5)
    net = toxicity.fit([" ".join(r.choices(WORDS, k=20) + ["blarg"] * (i % 2)) for i in range(300)], np.arange(300) % 2)
    texts = [" ".join(r.choices(WORDS, k=k) + ["blarg"] * (k % 2)) for k in (2000, 2001, 2008, 2015, 3333)]
    at_once = net.score(*toxicity.text_bytes(pa.array(texts)))
    monkeypatch.setattr(toxicity, "STRETCH", 5000)
    assert net.score(*toxicity.text_bytes(pa.array(texts))) == pytest.approx(at_once, abs=1e-5)
    assert net.score(*toxicity.text_bytes(pa.array([" " * 9000, "x" * 9000])))[0] == 0


def test_search_equals_brute_force(spark):
    r = random.Random(2)
    texts = {i: " ".join(f"w{int(r.paretovariate(0.7)) % 300}" for _ in range(r.choice([0, 4, 30, 90]))) for i in range(700)}
    docs = spark.createDataFrame([(i, t or None) for i, t in texts.items()], "doc_id long, text string")
    queries = docs.filter("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text")
    found = search.top_documents(docs, queries, k=5, shard_bytes=20_000).collect()
    counts = {i: Counter(re.findall(r"\w+", t)) for i, t in texts.items()}
    length = {i: sum(c.values()) for i, c in counts.items()}
    mean, df = sum(length.values()) / len(length), Counter(w for c in counts.values() for w in c)
    for q in range(0, 700, 50):
        scores = {
            i: sum(n * math.log(1 + (700 - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * length[i] / mean)) for w, n in counts[q].items() if w in c)
            for i, c in counts.items()
        }
        best = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-round(scores[i], 9), i))[:5]
        assert [x.doc_id for x in sorted((x for x in found if x.query_id == q), key=lambda x: x["rank"])] == best


def test_queries_stream_past_the_documents(spark, monkeypatch):
    r = random.Random(3)
    texts = [(i, " ".join(f"{'ab'[i % 2]}{int(r.paretovariate(0.5)) % 200}" for _ in range(i % 40))) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {}
    for common in (0, 512):
        monkeypatch.setattr(search, "COMMON", common)
        top = search.top_documents(docs, docs.select(F.col("doc_id").alias("query_id"), "text"), k=3, shard_bytes=10_000)
        # No task gathers all queries.
        assert "CoGroup" not in top._jdf.queryExecution().executedPlan().toString()
        found[common] = sorted((x.query_id, x["rank"], x.doc_id, round(x.score, 6)) for x in top.collect())
    assert found[0] == found[512] and len({x[0] for x in found[0]}) == 390


def test_licenses(spark):
    rows = [
        (1, "Copyright (c) 2020 Example Authors\n\n" + MIT.upper().replace("LICENSE", "Licence").replace(",", " ")),
        (2, "Prose.\n  released under the MIT licence!\nMore prose."),
        (3, "Released under the MIT License. And more in this line."),
        (4, None),
        (5, ""),
    ]
    got = {r.doc_id: (r.license_id, r.notice_ids) for r in license_texts.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1][0] == "MIT" and got[2] == (None, ["MIT"])
    assert got[3] == got[4] == got[5] == (None, [])


def test_long_licenses(spark):
    texts = {f.stem: f.read_text("utf-8") for f in (Path(license_texts.__file__).parent / "licenses").glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(texts)
    apache = texts["Apache-2.0"]
    copies = [
        *texts.items(),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Example Authors")),
        ("Apache-2.0", apache[: apache.index("APPENDIX")]),
        ("GPL-3.0-only", texts["GPL-3.0-only"].replace("https:", "http:")),
        (None, apache.replace("perpetual", "temporary")),
        # A clause that begins with (c) is no copyright line.
        (None, apache.replace("(c) You must retain", "(c) You need not retain")),
        *[(name, "\n\n".join(textwrap.fill(p, 100) for p in texts[name].split("\n\n"))) for name in ("Apache-2.0", "MPL-2.0", "GPL-3.0-only")],
    ]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(copies)], "doc_id long, text string")
    got = {r.doc_id: r.license_id for r in license_texts.find_licenses(docs).collect()}
    assert [got[i] for i in range(len(copies))] == [name for name, _ in copies]


def test_url_rules_and_templates(spark):
    rule = url_templates.Rule
    rules = [rule("org", "/", "allow"), rule("a.org", "/x/", "block"), rule("shop.com", "/ads/", "block"), rule("shop.com", "/ads/ok", "allow")]
    urls = ["HTTP://B.A.org/x/1?q#f", "http://a.org/y", "http://ba.org/x/1", "http://a.org", "http://u.shop.com/ads/7", "http://u.shop.com/ads/ok1", None, "a.org/x/", ""]
    learned = [f"http://www.shop.com/ads/{i}" for i in range(60)] + [f"http://other.net/ads/{i}" for i in range(5)] + [f"http://other.net/news/{i}" for i in range(5)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls + learned)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_templates.judge_urls(pages, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [
        ("b.a.org", "/x/1", "a.org/x/"), ("a.org", "/y", "org/"), ("ba.org", "/x/1", "org/"), ("a.org", "", None),
        ("u.shop.com", "/ads/7", "shop.com/ads/"), ("u.shop.com", "/ads/ok1", "shop.com/ads/ok"), ("", "", None), ("", "", None), ("", "", None),
    ]
    assert {got[i].verdict for i in (0, 4)} == {"block"} and {got[i].verdict for i in (1, 2, 5)} == {"allow"}
    assert len(got) == len(urls + learned) and all(r.verdict in ("allow", "block") for r in got.values())


def test_labels_do_not_decide_for_unlabelled_sections(spark):
    rules = [url_templates.Rule("com", "/fr/", "allow"), url_templates.Rule("com", "/de/", "block"), url_templates.Rule("c.com", "/s/1", "block"), url_templates.Rule("d.com", "/1/2/3/4/x/", "block")]
    sections = [("a.com", "de", 400), ("a.com", "en", 600), ("b.com", "de", 40), ("b.com", "fr", 20), ("b.com", "en", 3940), ("c.com", "s", 300), ("c.com", "t", 300), ("d.com", "1/2/3/4/x", 90), ("d.com", "1/2/3/4/y", 30)]
    pages = spark.createDataFrame([(f"{h}/{s}", f"http://{h}/{s}/{i}") for h, s, n in sections for i in range(n)], "page_id string, url string")
    judged = url_templates.judge_urls(pages, rules)
    blocked = {r.page_id: r.n for r in judged.filter("verdict = 'block'").groupBy("page_id").agg(F.count("*").alias("n")).collect()}
    # Ids alike share their labels: /s/1... decides for all of /s/, but not for /t/.
    assert blocked == {"a.com/de": 400, "b.com/de": 40, "c.com/s": 300, "d.com/1/2/3/4/x": 90}
    assert judged.groupBy("host", "template").agg(F.count_distinct("template_verdict").alias("n")).filter("n > 1").count() == 0
    templates = {(r.page_id, r.template) for r in judged.select("page_id", "template").distinct().collect()}
    assert {("b.com/de", "/de/*"), ("b.com/fr", "/fr/*")} <= templates and len(templates) == len(sections)


def test_template_shares_equal_a_count_by_host(spark):
    """Made-up hosts; what a template holds is counted again from the result's own rows."""
    r = random.Random(4)
    rules = [url_templates.Rule("com", "/ads/", "block"), url_templates.Rule("com", "/news/", "allow"), url_templates.Rule("com", "/a/b/c/d/e/f/x", "block")]
    urls = [f"http://h{r.randrange(4)}.{r.choice(['com', 'net'])}/{r.choice(['ads', 'news', 'es', 'a/b/c/d/e/f', 'a/b/c/d/e/g'])}/{r.choice('xy')}/{i}" for i in range(900)]
    judged = url_templates.judge_urls(spark.createDataFrame(list(enumerate([None, *urls])), "page_id long, url string"), rules).collect()
    count = Counter((x.host, x.template, x.verdict) for x in judged if x.rule)
    for x in judged:
        block, allow = (count[x.host, x.template, v] for v in ("block", "allow"))
        mine = [sum(n for (h, _, v), n in count.items() if h == x.host and v == w) for w in ("block", "allow")]
        share = (block + 20 * mine[0] / sum(mine)) / (block + allow + 20) if block + allow else 0
        assert x.blocked_share == pytest.approx(share) and x.template_verdict == ("block" if share >= 0.5 else "allow")
        if x.rule is None:
            assert x.verdict == x.template_verdict
    assert {x.verdict for x in judged if x.host.endswith("net") or "/es/" in x.path or "/e/g/" in x.path} == {"allow"}
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert license_texts.find_licenses(docs).count() == 0
    assert toxicity.score_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
    assert packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert mixing.mixed_documents(docs).count() == 0
