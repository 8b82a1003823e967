"""Token sequences stored in a keyed random order, in shards of fixed-stride records."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_lens.llm.common import changes, staged, whole_groups
from campaign_lens.llm.tokens import encoder
from campaign_lens.llm.words import mixed

SEQUENCES_A_SHARD = 8192
#: Sequences that are compressed together on their way, and how many such blocks a task deals out to the shards at once.
BLOCK, BLOCKS_AT_ONCE = 512, 16
_ID = np.dtype("<u2")


def shuffled_slots(index: np.ndarray, total: int, key: int, rounds: int = 6) -> np.ndarray:
    """A keyed permutation of 0 to total - 1.

    A Feistel network permutes the next power of four; a value that lands outside is sent
    through it again until it falls inside.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for number in range(rounds):
            salt = np.uint64((key * 0x9E3779B97F4A7C15 + number) % (1 << 64))
            left, right = right, left ^ (mixed(right + mixed(np.array([salt]))) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, ranks_file: str, length: int, end_id: int) -> DataFrame:
    """The token stream of each input partition cut into sequences of ``length`` 16-bit ids.

    Every document ends with ``end_id``, and a null text counts as empty; the last sequence of a
    partition is filled up with it.  A row holds up to ``BLOCK`` sequences, compressed together,
    and says how many (``n``) and where in its partition they begin (``place``).
    """
    end = np.array([end_id], dtype=_ID).tobytes()
    size = length * _ID.itemsize

    def block(place: int, ids: bytes) -> pa.RecordBatch:
        columns = [pa.array([place], pa.int64()), pa.array([len(ids) // size], pa.int64()), pa.array([zstandard.compress(ids, 3)], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["place", "n", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, stream, at = encoder(ranks_file), bytearray(), 0
        for batch in batches:
            for text in batch["text"]:
                ids = np.frombuffer(encode(text.as_py() or ""), dtype=np.uint32)
                if len(ids) and ids.max() > 0xFFFF:
                    raise ValueError("ids above 65535 do not fit the 16-bit records")
                stream += ids.astype(_ID).tobytes() + end
                full = len(stream) // (BLOCK * size)
                for first in range(0, full * BLOCK * size, BLOCK * size):
                    yield block(at, bytes(stream[first : first + BLOCK * size]))
                    at += BLOCK
                if full:
                    del stream[: full * BLOCK * size]
        if stream:
            yield block(at, bytes(stream) + end * (-len(stream) % size // _ID.itemsize))

    cut = docs.select(F.col("text").cast("string")).mapInArrow(run, "place bigint, n bigint, ids binary")
    return cut.withColumn("part", F.spark_partition_id())


def _by_shard(total: int, key: int, size: int):
    """Sequences at their slots: a row per shard for every ``BLOCKS_AT_ONCE`` blocks, again compressed together."""

    def placed(blocks: list[tuple[int, bytes]]) -> pa.RecordBatch:
        ids = [np.frombuffer(zstandard.decompress(squeezed), np.uint8).reshape(-1, size) for _, squeezed in blocks]
        index = np.concatenate([first + np.arange(len(rows)) for (first, _), rows in zip(blocks, ids)])
        rows, slots = np.concatenate(ids), shuffled_slots(index, total, key)
        order = np.argsort(slots)
        slots = slots[order]
        bounds = [*np.flatnonzero(changes([slots // SEQUENCES_A_SHARD])), len(slots)]
        parts = list(zip(bounds[:-1], bounds[1:]))
        columns = [
            pa.array([slots[a] // SEQUENCES_A_SHARD for a, _ in parts], pa.int32()),
            pa.array([slots[a:b] % SEQUENCES_A_SHARD for a, b in parts], pa.list_(pa.int32())),
            pa.array([zstandard.compress(rows[order[a:b]].tobytes(), 3) for a, b in parts], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["shard", "places", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, bytes]] = []
        for batch in batches:
            for first, squeezed in zip(batch["first"], batch["ids"]):
                waiting.append((first.as_py(), squeezed.as_py()))
                if len(waiting) == BLOCKS_AT_ONCE:
                    yield placed(waiting)
                    waiting = []
        if waiting:
            yield placed(waiting)

    return run


def _whole_shards(size: int):
    """Each shard's records in order, ``BLOCK`` of them a row with a line feed between them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["shard"], rows=1):
            bounds = [*np.flatnonzero(changes([table["shard"].to_numpy()])), table.num_rows]
            for a, b in zip(bounds[:-1], bounds[1:]):
                part = table.slice(a, b - a)
                places = part["places"].combine_chunks().flatten().to_numpy()
                records = np.full((len(places), size + 1), ord("\n"), np.uint8)
                at = 0
                for squeezed in part["ids"]:
                    rows = np.frombuffer(zstandard.decompress(squeezed.as_py()), np.uint8).reshape(-1, size)
                    records[places[at : at + len(rows)], :size] = rows
                    at += len(rows)
                for at in range(0, len(records), BLOCK):
                    value = pa.array([records[at : at + BLOCK].tobytes()[:-1]], pa.binary())  # the writer ends the last record
                    yield pa.RecordBatch.from_arrays([part["shard"][:1].combine_chunks(), pa.array([at], pa.int32()), value], names=["shard", "at", "value"])

    return run


def write_in_training_order(docs: DataFrame, path: str, ranks_file: str, key: int = 1, length: int = 1024, end_id: int = 2) -> int:
    """Write all documents as shuffled token sequences under ``path``; return their number.

    Sequence ``slot`` lies in folder ``shard=slot // 8192`` at byte ``(slot % 8192) * (2 * length + 1)``
    of the only file there: ``length`` little-endian 16-bit ids and a line feed.  A reader can
    so go on from any slot.  Spark's own writer commits the files, so a task that is run again
    leaves no part of itself.

    A null or empty text is stored as its end mark alone, repeated rows are stored as often as
    they come, and a table without rows gives no shard.  A vocabulary with ids above 65535 is refused.
    """
    rows = staged(token_sequences(docs, ranks_file, length, end_id), "training-sequences")
    sizes = staged(rows.groupBy("part").agg(F.sum("n").alias("n")), "training-sizes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))  # one row per partition
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    size = length * _ID.itemsize
    (
        rows.join(F.broadcast(starts), "part")
        .select((F.col("start") + F.col("place")).alias("first"), "ids")
        .mapInArrow(_by_shard(total, key, size), "shard int, places array<int>, ids binary")
        .repartitionByRange(max(1, -(-total // SEQUENCES_A_SHARD)), "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_whole_shards(size), "shard int, at int, value binary")
        .sortWithinPartitions("shard", "at")
        .select("shard", F.col("value").cast("string").alias("value"))  # the bytes as they are
        .write.partitionBy("shard")
        .text(path)
    )
    return total


def stored_sequences(spark: SparkSession, path: str, length: int = 1024) -> DataFrame:
    """Every record under ``path``: slot, shard, offset (its first byte in the file), ids_crc32 and ids."""
    size = length * _ID.itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                data = content.as_py()
                for at in range(0, len(data), 1024 * (size + 1)):
                    starts = range(at, min(len(data), at + 1024 * (size + 1)), size + 1)
                    ids = [data[i : i + size] for i in starts]
                    columns = [[shard * SEQUENCES_A_SHARD + i // (size + 1) for i in starts], [shard] * len(ids), list(starts), list(map(zlib.crc32, ids))]
                    yield pa.RecordBatch.from_arrays(
                        [*[pa.array(c, pa.int64()) for c in columns], pa.array(ids, pa.binary())], names=["slot", "shard", "offset", "ids_crc32", "ids"]
                    )

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
    shard = F.regexp_extract("path", r"shard=(\d+)", 1).cast("int")
    return files.select(shard.alias("shard"), "content").mapInArrow(run, "slot bigint, shard bigint, offset bigint, ids_crc32 bigint, ids binary")
