"""Ranked search against scoring every document.  All texts are made up for the test."""

import math
import random
import re
from collections import Counter

from campaign_lens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), term) for term in TERM.findall(text or "")]


def plain(docs, items, top):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    rows = []
    for item, text in items:
        scores = []
        wanted = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in terms(text)}
        for i, c in counts:
            m = 100 - 50 + 50 * c.total() * n // total
            scores.append((-sum(w * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in wanted.items() if t in c), i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1) if s < 0]
    return sorted(rows)


def sample(seed=3):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["The", "É", "naïve,", "x-y"] * 20
    docs = [(i, " ".join(draw.choices(words, k=int(draw.paretovariate(0.7)) % 3_000))) for i in range(1_500)]
    docs += [(i + 1_500, docs[i % 4][1]) for i in range(200)] + [(1_700, None), (1_701, ""), (1_702, "?!"), (3, docs[3][1])]
    items = [(i, " ".join(draw.choices(words, k=20))) for i in range(30)] + [(30, docs[2][1]), (31, None), (32, "unseen"), (33, "the THE the")]
    return docs, items


def test_results_equal_scores_of_all_documents(spark, monkeypatch):
    docs, items = sample()
    stored = spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "'x' as score", "'y' as item_id").repartition(3)
    queries = spark.createDataFrame(items, "item_id int, text string")
    assert sorted(map(tuple, search.ranked_search(stored, queries, 12).collect())) == plain(docs, items, 12)
    monkeypatch.setattr(search, "TERMS_A_PASS", 300)
    assert sorted(map(tuple, search.ranked_search(stored, queries, 12).collect())) == plain(docs, items, 12)


def test_most_documents_are_ruled_out_by_their_bounds(monkeypatch):
    import pyarrow as pa

    docs, items = sample()
    corpus = search.Corpus(len(docs), 40_000, {})
    scored = []
    monkeypatch.setattr(search, "score", lambda w, c, f, exact=search.score: scored.append(1) or exact(w, c, f))
    batch = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in docs], "text": [t for _, t in docs]})
    queries = [{t.encode(): 1_000 for t in terms(text)} for _, text in items]
    search.best_documents(iter([batch]), queries, corpus, 12)
    assert len(scored) < len(docs) * len(items) / 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a word"), (None, "no id")], "item_id bigint, text string")
    assert search.ranked_search(none, items).isEmpty()
    assert search.ranked_search(items.toDF("doc_id", "text"), none.toDF("item_id", "text")).isEmpty()
