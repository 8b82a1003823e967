"""Exact nearest binary codes by multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_lens.llm.common import changes, staged
from campaign_lens.llm.vectors import hyperplanes, usable_vectors

SEGMENTS, SEGMENT_BITS = 4, 16
#: Distinct codes that one task indexes.
BLOCK_CODES = 1 << 20


def sign_codes(embeddings: DataFrame, planes: int = SEGMENTS * SEGMENT_BITS) -> DataFrame:
    """(id, code): on which side of 64 random hyperplanes each vector lies, as one long.

    Vectors that are null or zero or hold a null or non-finite component have no code and are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in usable_vectors(batch["embedding"]):
                signs = vectors @ hyperplanes(vectors.shape[1], planes) > 0
                codes = np.packbits(signs, axis=1, bitorder="little").view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows)), pa.array(codes)], names=["id", "code"])

    source = embeddings.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>"))
    return source.where("id is not null").mapInArrow(run, "id bigint, code bigint")


@lru_cache(maxsize=SEGMENT_BITS + 1)
def _flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    values = np.arange(1 << SEGMENT_BITS, dtype=np.uint64)
    return values[np.bitwise_count(values) == radius]


class SegmentIndex:
    """Distinct codes, found by the value of any of their four segments."""

    def __init__(self, codes: np.ndarray, first: np.ndarray, n: np.ndarray):
        self.codes, self.first, self.n = codes.view(np.uint64), first, n
        self.orders, self.starts = [], []
        for segment in range(SEGMENTS):
            values = self._value(self.codes, segment)
            self.orders.append(np.argsort(values, kind="stable"))
            self.starts.append(np.searchsorted(values[self.orders[-1]], np.arange((1 << SEGMENT_BITS) + 1)))

    @staticmethod
    def _value(codes, segment: int):
        return (codes >> np.uint64(SEGMENT_BITS * segment)) & np.uint64((1 << SEGMENT_BITS) - 1)

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(places, distances) of the first codes that hold ``k`` ids, by distance and smallest id; at most ``k`` codes.

        Codes within 4r+3 of each other agree to r bits in some segment.  So radius r grows
        until the codes verified within 4r+3 hold ``k`` ids; no other can be nearer.
        """
        known = np.empty(0, dtype=np.int64)
        for radius in range(SEGMENT_BITS + 1):
            found = [known]
            for segment in range(SEGMENTS):
                values = (self._value(query, segment) ^ _flips(radius)).astype(np.int64)
                low, high = self.starts[segment][values], self.starts[segment][values + 1]
                size = high - low
                within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                found.append(self.orders[segment][np.repeat(low, size) + within])
            known = np.unique(np.concatenate(found))
            distances = np.bitwise_count(self.codes[known] ^ query).astype(np.int64)
            if len(known) == len(self.codes) or self.n[known[distances <= SEGMENTS * (radius + 1) - 1]].sum() >= k:
                break
        order = np.lexsort((self.first[known], distances))[:k]
        return known[order], distances[order]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes nearest to each query by Hamming distance: query_id, rank, neighbour_id, distance.

    ``codes`` and ``queries`` hold (id, code); a query is no neighbour of its own id.  Ties go
    to the smaller id, and a query with fewer than ``k`` others gets them all.  Equal codes are
    searched once, with their ``k + 1`` smallest ids.  Codes are dealt into blocks, each with
    an index of its own, and every query asks each block for its nearest; a task holds one
    block and reads the queries as a stream.
    """
    by_code = Window.partitionBy("code").orderBy("id")
    members = staged(codes.distinct().withColumn("place", F.row_number().over(by_code)).where(F.col("place") <= k + 1), "code-members")
    known = members.groupBy("code").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    blocks = max(codes.sparkSession.sparkContext.defaultParallelism, -(-members.count() // BLOCK_CODES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        index, current = None, None
        for batch in batches:
            block, asks = batch["block"].to_numpy(), batch["n"].to_numpy() == 0
            bounds = [*np.flatnonzero(changes([block, asks])), batch.num_rows]
            for a, b in zip(bounds[:-1], bounds[1:]):
                part = batch.slice(a, b - a)
                if block[a] != current:
                    waiting, index, current = [], None, block[a]
                if not asks[a]:
                    waiting.append(part)
                    continue
                if index is None and waiting:
                    index = SegmentIndex(*[pa.Table.from_batches(waiting)[c].to_numpy() for c in ("code", "first", "n")])
                    waiting = []
                if index is not None:
                    for query in part["code"].to_numpy().view(np.uint64):
                        places, distances = index.nearest(query, k + 1)
                        columns = [np.full(len(places), query).view(np.int64), index.codes[places].view(np.int64), index.first[places], distances]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "code", "first", "distance"])

    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asked = queries.select("code").distinct().select("code", F.lit(0).cast("bigint").alias("first"), F.lit(0).cast("bigint").alias("n"), every)
    answers = (
        known.withColumn("block", F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int"))
        .unionByName(asked)
        .repartition(blocks, "block")
        .sortWithinPartitions("block", F.desc("n"))
        .mapInArrow(run, "query bigint, code bigint, first bigint, distance bigint")
    )
    nearest = Window.partitionBy("query").orderBy("distance", "first")
    best = answers.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    pairs = (
        queries.select(F.col("id").alias("query_id"), F.col("code").alias("query"))
        .join(best.select("query", "code", "distance"), "query")
        .join(members.select("code", F.col("id").alias("neighbour_id")), "code")
        .where("neighbour_id <> query_id")
    )
    ranked = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (
        pairs.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "neighbour_id", F.col("distance").cast("int").alias("distance"))
    )


def nearest_vectors(embeddings: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """Search all vectors' sign codes for the ``k`` nearest of each vector whose id is divisible by ``every``."""
    codes = staged(sign_codes(embeddings), "codes")
    return nearest_codes(codes, codes.where(F.col("id") % every == 0).distinct(), k)
