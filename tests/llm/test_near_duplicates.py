"""Near duplicates against a brute-force comparison of all pairs."""

import random
import re

import pytest

from campaign_lens.llm import near_duplicates as nd

SCHEMA = "doc_id bigint, text string, lang string, component string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = {i: shingles(t, size) for i, t, *_ in rows}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {k: new if v == old else v for k, v in part.items()}
    return {(i, len(s), part[i], part[i] == i) for i, s in sets.items()}


def invented_rows():
    """Groups whose members differ from their base by a few words, so many pairs lie close to the limit."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    texts = []
    for copies, length in ((40, 60), (12, 200), (2, 9), (3, 25), (1, 3000)):
        base = [word() for _ in range(length)]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, max(1, length // 25))):
                text[rng.randrange(length)] = word()
            texts.append(" ".join(text))
    texts += ["", None, " \n\t", "One", "one", "one two", "ONE\ttwo", "one two three", "Ünder é", "ünder é", texts[0], texts[0].upper()]
    rng.shuffle(texts)
    return [(7 * i + 3, t, None, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("size,percent,block", [(3, 85, 1 << 20), (5, 80, 1 << 20), (3, 85, 400)])
def test_components_equal_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    rows = invented_rows()
    found = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA), size, percent)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, size, percent)


def test_empty_table_null_ids_and_repeated_ids(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "a b c d e f", None, None), (None, "a b c d e f", None, None), (4, "a b c d e f", None, None), (4, "q r s t u v", None, None), (9, "q r s t u v", None, None)]
    found = sorted(map(tuple, nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == sorted([(None, 2, None, True)] * 2 + [(4, 2, 4, True)] * 2 + [(9, 2, 4, False)], key=str)


def test_one_document_of_each_group_stays_with_all_its_columns(spark):
    docs = spark.createDataFrame(invented_rows(), SCHEMA)
    kept = nd.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    want = {i for i, _, _, keep in brute_force(invented_rows(), 5, 80) if keep}
    assert {r.doc_id for r in kept.collect()} == want
