"""Ranked lexical search of many documents for a set of queries, with bit-sliced Bloom signatures.

The terms of a block of documents are kept as bitmaps: one row a hash value, one bit a document,
and one set of rows for each level of how often a term occurs.  The bits of a term's rows, taken
together, show every document that holds it, and some that do not.  Summed with the terms' weights
they bound every score from above, so only documents whose bound reaches the best scores found so
far are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.llm.common import text_slices
from campaign_lens.llm.terms import terms

#: Rows of a signature, a power of two, and how many of them a term sets.
ROWS, HASHES = 1 << 13, 2
#: A term is entered once for each of these that its occurrences reach.
LEVELS = (1, 2, 3, 5, 9)
#: Terms of the queries that are searched in one pass over the documents.
TERMS_A_PASS = 200_000
#: Text whose signatures are held at once.
BLOCK_BYTES = 8 << 20
UNIT = 1_000_000


@dataclass(frozen=True)
class Corpus:
    """What scores need to know of all documents: those with terms, all terms, and documents by query term."""

    documents: int
    terms: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        """Thousandths of the logarithm of how rare a term is."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def length_factor(self, count: int) -> int:
        """Hundredths by which a document of ``count`` terms damps them: 100 at the mean length, 50 at least."""
        return 50 + 50 * count * self.documents // max(self.terms, 1)


def part_of_weight(occurrences, factor):
    """Millionths of a term's weight that so many occurrences earn; the arguments are integers or arrays of them."""
    return 1000 * UNIT * occurrences // (1000 * occurrences + 20 * factor)


def corpus_statistics(docs: DataFrame, wanted: frozenset[bytes]) -> Corpus:
    """Counts over all documents; only the terms of the queries are counted one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter[bytes] = Counter()
        documents = total = 0
        for batch in text_slices(batches):
            for text in batch["text"].to_pylist():
                found = terms(text)
                documents += bool(found)
                total += len(found)
                holding.update(wanted.intersection(found))
        names = [None, None, *holding]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.binary()), pa.array([0, 1, *[2] * len(holding)], pa.int32()), pa.array([documents, total, *holding.values()], pa.int64())],
            names=["term", "kind", "n"],
        )

    counts = docs.select(F.col("text").cast("string")).mapInArrow(run, "term binary, kind int, n bigint")
    rows = counts.groupBy("term", "kind").agg(F.sum("n").alias("n")).collect()
    sums = {row.kind: row.n for row in rows if row.term is None}
    return Corpus(sums.get(0, 0), sums.get(1, 0), {bytes(row.term): row.n for row in rows if row.term is not None})


class Signatures:
    """Bit-sliced Bloom signatures of a block of documents, given as counts of their terms."""

    def __init__(self, counts: list[Counter[bytes]]):
        self.documents = len(counts)
        sizes = np.array([len(own) for own in counts])
        owner = np.repeat(np.arange(self.documents), sizes)
        total = int(sizes.sum())
        hashes = np.fromiter((hash(term) for own in counts for term in own), dtype=np.int64, count=total)
        often = np.fromiter((n for own in counts for n in own.values()), dtype=np.int64, count=total)
        self.slices = []
        for level in LEVELS:
            set_bits = np.zeros((ROWS, self.documents), dtype=bool)
            reached = often >= level
            for row in rows_of(hashes[reached]):
                set_bits[row, owner[reached]] = True
            self.slices.append(np.packbits(set_bits, axis=1))

    def weighted(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """By level and document, the weights of the terms that seem to reach the level."""
        rows = rows_of(hashes)
        out = np.empty((len(LEVELS), self.documents), dtype=np.float64)
        for level, bitmaps in enumerate(self.slices):
            seen = bitmaps[rows[0]]
            for row in rows[1:]:
                seen = seen & bitmaps[row]
            out[level] = weights @ np.unpackbits(seen, axis=1, count=self.documents).astype(np.float32)
        return out


def rows_of(hashes: np.ndarray) -> list[np.ndarray]:
    """The signature rows of terms, from different bits of their hashes."""
    return [(hashes >> (i * 20)) & (ROWS - 1) for i in range(HASHES)]


def score(weights: dict[bytes, int], counts: Counter[bytes], factor: int) -> int:
    return sum(weights[term] * part_of_weight(counts[term], factor) for term in weights.keys() & counts.keys())


def best_documents(
    batches: Iterator[pa.RecordBatch], queries: list[dict[bytes, int]], corpus: Corpus, top: int
) -> list[list[tuple[int, int]]]:
    """For each query, given as weights of terms, the ``top`` best (score, -doc_id) with a score above 0."""
    hashes = [np.fromiter(map(hash, weights), dtype=np.int64, count=len(weights)) for weights in queries]
    values = [np.fromiter(weights.values(), dtype=np.float32, count=len(weights)) for weights in queries]
    best: list[list[tuple[int, int]]] = [[] for _ in queries]
    for batch in text_slices(batches, size=BLOCK_BYTES):
        ids = batch["doc_id"].to_pylist()
        counts = [Counter(terms(text)) for text in batch["text"].to_pylist()]
        factors = [corpus.length_factor(own.total()) for own in counts]
        signatures = Signatures(counts)
        # what reaching each level adds at most: up to the occurrences below the next level
        ceilings = np.array([*(part_of_weight(n - 1, np.array(factors)) for n in LEVELS[1:]), np.full(len(factors), UNIT)])
        steps = np.diff(ceilings, axis=0, prepend=0)
        for query, weights in enumerate(queries):
            # the sums are of 32-bit numbers, so the bounds are raised by more than these can be off
            bounds = (signatures.weighted(hashes[query], values[query]) * steps).sum(axis=0) * 1.0001
            found = best[query]
            possible = np.flatnonzero(bounds >= (found[0][0] if len(found) == top else 1))
            for at in possible[np.argsort(-bounds[possible])]:
                if len(found) == top and bounds[at] < found[0][0]:
                    break
                entry = score(weights, counts[at], factors[at]), -ids[at]
                if entry[0] <= 0:
                    continue
                if len(found) < top:
                    heapq.heappush(found, entry)
                elif entry > found[0]:
                    heapq.heapreplace(found, entry)
    return best


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` best documents for every item.

    A score adds, for each term of the item, its weight (rarer terms weigh more) times a part that
    grows with its occurrences and shrinks with the document's length.  Equal scores rank by doc_id,
    documents with score 0 are not listed, and a document stored twice is listed twice.  Rows of one
    item_id are one query.  Items without terms, and documents without terms, are in no result;
    rows without an id are left out from the start.  The items are a stated set of queries: they go
    to the tasks in groups of about ``TERMS_A_PASS`` terms, with a pass over all documents for each.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    query_terms: dict[int, set[bytes]] = {}
    results = []
    rows = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("item_id is not null").orderBy("item_id")
    for row in rows.toLocalIterator():
        if row.item_id not in query_terms and sum(map(len, query_terms.values())) >= TERMS_A_PASS:
            results.append(_one_pass(docs, query_terms, top))
            query_terms = {}
        query_terms.setdefault(row.item_id, set()).update(terms(row.text))
    results.append(_one_pass(docs, query_terms, top))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _one_pass(docs: DataFrame, query_terms: dict[int, set[bytes]], top: int) -> DataFrame:
    corpus = corpus_statistics(docs, frozenset().union(*query_terms.values()))
    items = sorted(query_terms)
    queries = [{term: corpus.weight(term) for term in sorted(query_terms[item])} for item in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item, found in zip(items, best_documents(batches, queries, corpus, top)):
            if found:
                scores, ids = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(found)), pa.array([-i for i in ids], pa.int64()), pa.array(scores, pa.int64())],
                    names=["item_id", "doc_id", "score"],
                )

    return docs.mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")
