"""Encoding and decoding against the tokenizers library.  All texts are made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

from campaign_lens.llm.bpe import decoded_texts, encoded_texts

ODD_TEXTS = [
    None, "", " ", "\n\t ", "aaaaaaaaaaaaaaaaaaaaaaaaaaa", "Don't they're I'll", "a<|endoftext|>b <|startoftext|>", "</w> w</w>",
    "Σίσυφος ΟΔΥΣΣΕΥΣ", "İstanbul ıi", "é ́a", "中文 日本語のテキスト", "👍🏽 ‍", "\x1c\x85\xa0x", "١٢٣ 123", "xy" * 30_000,
]


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_texts_are_those_of_the_library(spark, vocabulary_file):
    draw = random.Random(5)
    letters = ["abc", "the", "in", "ing ", "ß", "É", "12", "'s", "!?", "\n", "é", "ahaha"]
    texts = ODD_TEXTS + ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(1_000)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(0, None, "again")], "doc_id int, text string, ids string")
    rows = decoded_texts(encoded_texts(docs, vocabulary_file), vocabulary_file).collect()
    assert len(rows) == len(texts) + 1
    library = Tokenizer.from_file(vocabulary_file)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_ids_outside_the_vocabulary_and_empty_tables(spark, vocabulary_file):
    rows = spark.createDataFrame([(1, [320, -1, 10**6]), (2, None), (3, [])], "doc_id bigint, ids array<int>")
    assert {r.doc_id: r.text for r in decoded_texts(rows, vocabulary_file).collect()} == {
        1: Tokenizer.from_file(vocabulary_file).decode([320]), 2: "", 3: "",
    }
    assert encoded_texts(spark.createDataFrame([], "doc_id bigint, text string"), vocabulary_file).isEmpty()
