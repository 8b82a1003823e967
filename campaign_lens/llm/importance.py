"""Importance resampling: documents drawn by how much their n-grams look like those of target texts.

N-grams are counted in hashed buckets, once over all documents and once over the target texts.
The gain of a bucket is the logarithm of how much more common it is in the target; a document's
weight is the mean gain of its n-grams.  Weights plus Gumbel noise, drawn from the document's id,
rank the documents, so that taking the best samples without replacement by the weights.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from campaign_lens.llm.common import staged, text_slices
from campaign_lens.llm.terms import terms


def ngrams(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by spaces."""
    grams = list(words)
    for n in range(2, longest + 1):
        grams += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return grams


class Interned:
    """The distinct n-grams of a batch in an open-addressed table.

    ``slot`` is the table slot of every occurrence, ``bucket`` and ``count`` belong to the slots.
    A slot is shared only if the bytes are equal, not just their 64-bit hashes.
    """

    def __init__(self, grams: list[bytes], buckets: int):
        n = len(grams)
        texts = np.empty(n, dtype=object)
        texts[:] = grams
        keys = np.fromiter(map(xxh64_intdigest, grams), dtype=np.uint64, count=n)
        size = 1 << max(4, (2 * n).bit_length())
        owner = np.full(size, -1)  # an occurrence of the n-gram that holds the slot
        self.slot = (keys & np.uint64(size - 1)).astype(np.int64)
        pending = np.arange(n)
        while len(pending):
            # equal n-grams move on together, so they end in one slot
            at = self.slot[pending]
            free = owner[at] < 0
            owner[at[free]] = pending[free]
            held = owner[at]
            placed = keys[held] == keys[pending]
            placed[placed] = texts[held[placed]] == texts[pending[placed]]
            pending = pending[~placed]
            self.slot[pending] = (self.slot[pending] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(size, dtype=np.int64)
        self.bucket[used] = np.fromiter(map(crc32, texts[owner[used]]), dtype=np.int64, count=len(used)) % buckets
        self.count = np.bincount(self.slot, minlength=size)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket.  Every task sends one sum a bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in text_slices(batches):
            table = Interned([gram for text in batch["text"].to_pylist() for gram in ngrams(terms(text), longest)], buckets)
            np.add.at(total, table.bucket, table.count)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    sums = texts.select(F.col("text").cast("string")).mapInArrow(run, "bucket bigint, n bigint")
    found = sums.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of every bucket's share in the target to that in the documents, each count plus one."""
    s_all, t_all, buckets = int(documents.sum()), int(target.sum()), len(documents)
    ratios = (((t + 1) * (s_all + buckets)) / ((s + 1) * (t_all + buckets)) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a standard Gumbel variable that follows from the id."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def importance_scores(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 1, seed: int = 2024) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document.

    The weight is the mean gain of the document's n-grams, rounded down; one without words
    (a null or empty text) has weight 0.  Repeated rows all count and get equal scores.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = [terms(text) for text in batch["text"].to_pylist()]
            grams = [ngrams(own, longest) for own in words]
            table = Interned([gram for own in grams for gram in own], buckets)
            sums = np.concatenate([[0], np.cumsum(gains[table.bucket][table.slot])])
            ends = np.cumsum([0, *map(len, grams)])
            features = np.diff(ends)
            weights = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(features, 1)
            noise = np.array([gumbel_noise(i, seed) for i in batch["doc_id"].to_pylist()])
            columns = [np.array(list(map(len, words))), features, weights, weights + noise]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight", "score"]
            )

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return source.mapInArrow(run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint")


def drawn_documents(scored: DataFrame, percent: int = 10, least_words: int = 20) -> DataFrame:
    """``scored`` with the ``rank`` of the drawn documents, from 1; null for all others.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn,
    rounded down: the highest scores, and of equal ones the smaller id (null first).  Scores are
    whole numbers of a narrow range, whatever the number of documents, so their counts are
    gathered to find how many documents rank before each score; the noise in them spreads the
    documents, so that ranking those of one score stays a small job.
    """
    scored = staged(scored, "importance-scores")
    fit = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    counts = scored.where(fit).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    wanted = int(counts["count"].sum()) * percent // 100
    counts["before"] = counts["count"].cumsum() - counts["count"]
    counts = counts[counts["before"] < wanted]
    lowest = int(counts["score"].min()) if len(counts) else None
    reached = fit & (F.col("score") >= lowest) if lowest is not None else F.lit(False)
    offsets = scored.sparkSession.createDataFrame(list(counts[["score", "before"]].itertuples(index=False, name=None)), "score bigint, before bigint")
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id")) + F.col("before")
    best = scored.where(reached).join(F.broadcast(offsets), "score").withColumn("rank", place.cast("bigint"))
    best = best.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    columns = [*scored.columns, "rank"]
    return best.select(columns).unionByName(scored.where(~reached).withColumn("rank", F.lit(None).cast("bigint")).select(columns))
