"""Packing: pieces, their ids and their places, against the tokenizer itself."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from campaign_lens.llm.packing import pack_documents
from campaign_lens.llm.queries import ranks_file

CAPACITY = 64


def test_pieces_fill_sequences_without_gaps(spark):
    words = ["alpha", "Beta,", "gämma", "δ", "42", "\n", "  ", "it's", "<|endoftext|>"]
    rng = np.random.default_rng(3)
    texts = [None, "", " ", *[" ".join(rng.choice(words, n)) for n in (1, 5, 40, 63, 64, 400, 5000, *rng.integers(1, 60, 300))]]
    rows = [(i // 2 if i > 300 else i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", None)]
    found = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, piece string"), ranks_file(), CAPACITY, 2, keep_ids=True).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc_id, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        cuts = [0, *range(len(ids) % CAPACITY or CAPACITY, len(ids) + 1, CAPACITY)]
        want += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()), ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted([tuple(r[:6]) for r in found], key=str) == sorted(want, key=str)

    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == list(np.cumsum([0, *[n for _, n in places]])[:-1])
        assert sum(n for _, n in places) <= CAPACITY
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / CAPACITY + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), ranks_file()).collect() == []
