"""Exact BPE encoding in linear time, and decoding by table, for vocabularies in the JSON form of the tokenizers library.

A sequence of tokens is what the merges make of a text exactly if every two neighbours are
compatible, that is, if no merge ever joins them across their border.  So a word is encoded
from left to right with the longest token that is compatible with the one before; where none
fits, the last token gives way to the next shorter one.  Every match of the vocabulary in the
word is tried once at most.  Most words need no second choice.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lens.llm.common import text_slices

#: Added to the last character of a word, so that tokens that end words match nowhere else.
WORD_END = 0x10000
#: Encoded runs, words and compared pairs that a task keeps for repeated use, and the longest run.
KNOWN_RUNS, KNOWN_WORDS, KNOWN_PAIRS, LONGEST_KNOWN = 400_000, 200_000, 200_000, 64


class Known(dict):
    """Values of a function by argument; long arguments are not kept, and all are forgotten when there are too many."""

    def __init__(self, function: Callable[[str], bytes]):
        self.function = function

    def __missing__(self, argument: str) -> bytes:
        value = self.function(argument)
        if len(self) >= KNOWN_RUNS:
            self.clear()
        if len(argument) <= LONGEST_KNOWN:
            self[argument] = value
        return value
#: Token ids that are decoded at once.
IDS_AT_ONCE = 1 << 20


class Encoder:
    """A vocabulary file as a function from texts to ids."""

    def __init__(self, path: str):
        import ahocorasick
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        tokenizer = Tokenizer.from_file(path)
        self.normalised = tokenizer.normalizer.normalize_str
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        steps = [stored["normalizer"], *stored["normalizer"].get("normalizers", [])]
        self.lowers = any(step["type"] == "Lowercase" for step in steps)
        self.ascii_words = regex.compile(stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.added = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.added_pattern = re.compile("|".join(f"({re.escape(token)})" for token in self.added) or "(?!)")

        # what a token matches, and the merge that made it: -1 for single characters
        self.symbols = {i: token for token, i in ids.items() if len(token) == 1}
        if suffix:
            ends = {i: token[0] for token, i in ids.items() if len(token) == 1 + len(suffix) and token.endswith(suffix)}
            self.symbols |= {i: chr(ord(token) + WORD_END) for i, token in ends.items()}
        self.ends_words = bool(suffix)
        self.made = dict.fromkeys(self.symbols, -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = ids[left], ids[right]
            token = ids[left + right]
            self.merges[pair] = rank
            self.made[token], self.halves[token] = rank, pair
            self.symbols[token] = self.symbols[pair[0]] + self.symbols[pair[1]]
        self.length = {i: len(symbols) for i, symbols in self.symbols.items()}
        self.compatible = lru_cache(maxsize=KNOWN_PAIRS)(self.stay_apart)
        self.known_word_ids = lru_cache(maxsize=KNOWN_WORDS)(self.word_ids)

        self.matches = ahocorasick.Automaton()
        whole = set()  # tokens that the merges make of their own characters; the others occur in no text
        for token, symbols in self.symbols.items():
            pair = self.halves.get(token)
            if pair is None or whole.issuperset(pair) and self.stay_apart(*pair, self.made[token]):
                whole.add(token)
                self.matches.add_word(symbols, token)
        self.matches.make_automaton()
        self.known_run_ids = Known(self.run_ids)

    def stay_apart(self, left: int, right: int, limit: int | None = None) -> bool:
        """Whether no merge ranked before ``limit`` joins two neighbouring tokens while they are built.

        The two are taken apart again, latest merge first.  Whatever faces each other across
        the border would have been joined if its own merge came before the one just undone;
        of equal merges the one further left comes first.
        """
        limit = len(self.merges) if limit is None else limit
        while self.merges.get((left, right), limit) >= limit:
            if self.made[left] > self.made[right]:
                limit, left = self.made[left], self.halves[left][1]
            elif self.made[right] >= 0:
                limit, right = self.made[right] + 1, self.halves[right][0]
            else:
                return True
        return False

    def words(self, part: str) -> list[str]:
        """The normalised words of a part of a text, in the characters that stand for their bytes."""
        if part.isascii() and part.isprintable() and " " not in part:  # normal already, and its bytes stand for themselves
            return self.ascii_words.findall(part.lower() if self.lowers else part)
        return [word for word, _ in self.pieces(self.normalised(part))]

    def word_ids(self, word: str) -> list[int]:
        """The tokens that the merges make of a word."""
        if self.ends_words:
            word = word[:-1] + chr(ord(word[-1]) + WORD_END)
        longest = [token for _, token in self.matches.iter_long(word)]
        if all(map(self.compatible, longest, longest[1:])) and sum(map(self.length.__getitem__, longest)) == len(word):
            return longest
        starting = defaultdict(list)  # by place, shortest first
        for end, token in self.matches.iter(word):
            starting[end + 1 - self.length[token]].append(token)
        found: list[int] = []
        at = 0
        while at < len(word):
            choices = starting[at]
            while choices:
                token = choices.pop()
                if not found or self.compatible(found[-1], token):
                    found.append(token)
                    at += self.length[token]
                    break
            else:
                at -= self.length[found.pop()]
        return found

    def run_ids(self, run: str) -> bytes:
        """The ids of a run of text, as 32-bit numbers; added tokens written out in it count as such."""
        found: list[int] = []
        at = 0
        for added in [*self.added_pattern.finditer(run), None]:
            part = run[at : added.start() if added else len(run)]
            for word in self.words(part):
                found += self.known_word_ids(word) if len(word) <= LONGEST_KNOWN else self.word_ids(word)
            if added:
                found.append(self.added[added.group()])
                at = added.end()
        return np.array(found, dtype=np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers.  No token reaches over a space, so runs between spaces are encoded once."""
        return b"".join(map(self.known_run_ids.__getitem__, text.replace("\n", " ").split(" ")))


class Decoder:
    """A vocabulary file as a table of all tokens' texts, one behind the other, and where each begins."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        texts = {i: token for token, i in stored["model"]["vocab"].items()}
        texts |= {token["id"]: token["content"] for token in stored["added_tokens"]}
        spaced = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.token_bytes = np.frombuffer(b"".join(spaced), dtype=np.uint8)
        self.token_starts = np.concatenate([[0], np.cumsum([len(token) for token in spaced])])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens of ``ids`` joined by single spaces, as UTF-8; ids that the vocabulary lacks are left out."""
        ids = ids[(ids >= 0) & (ids < len(self.token_starts) - 1)]
        parts = []
        for first in range(0, len(ids), IDS_AT_ONCE):
            some = ids[first : first + IDS_AT_ONCE]
            starts = self.token_starts[some]
            sizes = self.token_starts[some + 1] - starts
            places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            places += np.arange(len(places))
            parts.append(self.token_bytes[places].tobytes())
        return b"".join(parts)[:-1]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(path)


@lru_cache(maxsize=1)
def decoder(path: str) -> Decoder:
    return Decoder(path)


def encoded_texts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every whole text; null and empty texts have no ids, repeated rows stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding = encoder(vocabulary_file)
        for batch in text_slices(batches):
            coded = [coding.encode(text or "") for text in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, coded)]) // 4
            ids = pa.array(np.frombuffer(b"".join(coded), dtype=np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], names=["doc_id", "ids"])

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return source.mapInArrow(run, "doc_id bigint, ids array<int>")


def decoded_texts(rows: DataFrame, vocabulary_file: str) -> DataFrame:
    """``rows`` (doc_id, ids) with the column ``text`` that their ids stand for; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding = decoder(vocabulary_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [coding.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else b"" for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["ids"], pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "ids", "text"]
                )

    source = rows.select(F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>"))
    return source.mapInArrow(run, "doc_id bigint, ids array<int>, text string")
