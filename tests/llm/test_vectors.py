"""Near-equal vectors and nearest codes against brute force."""

import math

import numpy as np
import pytest

from campaign_lens.llm import hamming, vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string"


def invented_vectors():
    rng = np.random.default_rng(2)
    rows = []
    for size, spread in ((60, 0.13), (5, 0.05), (1, 0), (1, 0), (2, 0.2)):
        centre = rng.standard_normal(16)
        rows += [[float(np.float32(x)) for x in centre + spread * rng.standard_normal(16)] for _ in range(size)]
    rows += [rows[0], rows[0], [2 * x for x in rows[0]], [0.0] * 16, None, [], [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0], [2.0]]
    return [(5 * i + 1, v, None if i % 17 == 5 else i % 2, None) for i, v in enumerate(rows)]


def usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)


@pytest.mark.parametrize("block", [2048, 9])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rows = invented_vectors()
    part, links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    for a, v, x, _ in rows:
        for b, w, y, _ in rows:
            if a != b and x is not None and x == y and usable(v) and usable(w) and len(v) == len(w):
                v2, w2 = np.array(v), np.array(w)
                if v2 @ w2 / math.sqrt(v2 @ v2) / math.sqrt(w2 @ w2) >= 0.98:
                    links[a] += 1
                    old, new = max(part[a], part[b]), min(part[a], part[b])
                    part = {k: new if p == old else p for k, p in part.items()}
    found = {tuple(r) for r in vectors.near_equal_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(i, links[i], part[i], part[i] == i) for i in part}


def test_no_vectors(spark):
    assert vectors.near_equal_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    assert hamming.nearest_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(-(2**63), 2**63, 12)
    codes = [int(c) for c in base] + [int(base[0])] * 15 + [int(base[i % 12] ^ np.int64(1 << int(rng.integers(0, 62)))) for i in range(150)]
    rows = list(enumerate(codes))
    k = 6
    want = set()
    for q, code in rows[::20]:
        near = sorted((bin((code ^ c) & (2**64 - 1)).count("1"), i) for i, c in rows if i != q)[:k]
        want |= {(q, rank, i, d) for rank, (d, i) in enumerate(near, 1)}
    frame = spark.createDataFrame(rows, "id bigint, code bigint")
    assert {tuple(r) for r in hamming.nearest_codes(frame, frame.where("id % 20 = 0"), k).collect()} == want
    few = frame.where("id < 3")
    assert len(hamming.nearest_codes(few, few, k).collect()) == 6
