"""Importance resampling against a plain version.  All texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from campaign_lens.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, buckets, longest, seed, percent, least):
    def bucket(gram):
        return zlib.crc32(gram.encode()) % buckets

    s = Counter(bucket(g) for _, text in docs for g in features(text, longest)[1])
    t = Counter(bucket(g) for text in target for g in features(text, longest)[1])
    rows = []
    for doc_id, text in docs:
        words, grams = features(text, longest)
        gains = [
            math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in map(bucket, grams)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(words), len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    fit = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(fit[: len(fit) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("longest, buckets", [(1, 50), (3, 1000)])
def test_scores_and_ranks_equal_a_plain_version(spark, longest, buckets):
    draw = random.Random(longest)
    words = ["alpha", "Beta", "gamma,", "dé", "É", "x9", "--", "the", "THE", "naïve\n"]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(600)]
    docs += [(600, None), (601, ""), (602, "!!!"), (603, "alpha " * 50_000), (7, docs[7][1])]
    target = ["alpha the dé", None, "", "the x9 the"]
    found = importance.importance_scores(
        spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "1 as score", "2 as rank").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"), buckets, longest, 7,
    )
    ranked = importance.drawn_documents(found, 25, 20)
    assert sorted(map(tuple, ranked.collect()), key=str) == plain(docs, target, buckets, longest, 7, 25, 20)


def test_equal_hashes_do_not_join_different_ngrams(monkeypatch):
    monkeypatch.setattr(importance, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"aa", b"bb", b"aa", b"cc", b"d", b"bb", b"aa"]
    table = importance.Interned(grams, 1 << 31)
    assert len(set(table.slot.tolist())) == 4
    assert table.count[table.slot].tolist() == [3, 2, 3, 1, 1, 2, 3]
    assert table.bucket[table.slot].tolist() == [zlib.crc32(g) % (1 << 31) for g in grams]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    one = spark.createDataFrame([(1, "a word")], "doc_id bigint, text string")
    assert importance.drawn_documents(importance.importance_scores(none, one)).isEmpty()
    assert [r["rank"] for r in importance.drawn_documents(importance.importance_scores(one, none)).collect()] == [None]
