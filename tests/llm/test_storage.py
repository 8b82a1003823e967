"""Shards, training order and web archives: nothing is lost and every record is where it should be."""

import base64
import glob
import hashlib
import zlib

import numpy as np
import pytest

from campaign_lens.llm import captures, ordering, shards
from campaign_lens.llm.queries import ranks_file
from campaign_lens.llm.tokens import encoder
from campaign_lens.session import new_work_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shards_are_contiguous_and_near_equal(table, folder):
    docs = table(folder, "documents")
    sizes = shards.document_sizes(docs)
    found = shards.byte_balanced_shards(sizes, 24).collect()
    want = sorted((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == want
    found.sort(key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in found] == [w[0] for w in want]
    target, largest = sum(w[1] for w in want) / 24, max(w[1] for w in want)
    for shard in range(24):
        own = [r for r in found if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - target) <= largest


def test_shards_of_no_rows_and_of_null_ids(spark):
    schema = "doc_id bigint, text string, shard string"
    assert shards.byte_balanced_shards(shards.document_sizes(spark.createDataFrame([], schema)), 3).collect() == []
    rows = shards.document_sizes(spark.createDataFrame([(None, "a", None)] * 9, schema))
    assert sorted((r.shard, r.slot) for r in shards.byte_balanced_shards(rows, 3).collect()) == [(s, i) for s in range(3) for i in range(3)]


@pytest.mark.parametrize("total", [1, 2, 5, 16, 17, 1000])
def test_slots_are_a_permutation(total):
    slots = ordering.shuffled_slots(np.arange(total), total, key=9)
    assert sorted(slots) == list(range(total))
    assert total < 16 or list(slots) != list(range(total))


def test_stored_sequences_hold_every_token(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SEQUENCES_A_SHARD", 7)
    monkeypatch.setattr(ordering, "BLOCK", 3)
    texts = [None, "", "one two", "ünder " * 50, "x y z " * 400] * 6
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, shard string")
    path = new_work_dir(spark, "test-order") + "/shards"
    total = ordering.write_in_training_order(docs, path, ranks_file(), length=16)
    rows = sorted(ordering.stored_sequences(spark, path, length=16).collect())
    assert [r.slot for r in rows] == list(range(total))
    encode = encoder(ranks_file())
    want = np.sort(np.concatenate([np.append(np.frombuffer(encode(t or ""), np.uint32), 2) for t in texts]))
    ids = np.concatenate([np.frombuffer(r.ids, "<u2") for r in rows])
    found = np.sort(ids)
    assert list(found[found != 2]) == list(want[want != 2])
    for r in rows:
        (file,) = glob.glob(f"{path}/shard={r.slot // 7}/part-*")
        with open(file, "rb") as shard:
            shard.seek(r.slot % 7 * 33)
            assert shard.read(32) == r.ids
    empty = new_work_dir(spark, "test-order") + "/shards"
    assert ordering.write_in_training_order(docs.limit(0), empty, ranks_file()) == 0


@pytest.mark.parametrize("folder,least", [("odd", 0), ("made", 0), ("made", 3)])
def test_archives_give_back_every_page(spark, table, folder, least):
    if folder == "odd":
        pages = table(folder, "pages")
    else:
        hard = "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
        rows = [(3, "u\r\nx", hard), (2, None, hard), (9, "u", hard), (4, "é", None), (5, "", ""), (1, "u", "ab"), (8, "u", "ab"), (8, "u", "ab"), (None, "u", "ü")]
        pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string")
    path = new_work_dir(spark, "test-archives") + "/warc"
    captures.write_archives(pages, path, least)
    found = captures.archived_pages(captures.assembled_captures(captures.read_records(spark, path))).collect()
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    want = []
    for page_id, data in rows:
        first = min((i for i, d in rows if d == data and i is not None), default=None)
        again = page_id is not None and page_id != first and len(data) >= least
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((page_id, len(data), digest, "revisit" if again else "response", first if again else None))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert captures.archive_round_trip(pages, new_work_dir(spark, "test-archives") + "/warc").collect() == []
