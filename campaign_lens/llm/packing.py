"""Packing of token pieces into training sequences by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from campaign_lens.llm.tokens import token_pieces

#: Documents packed together by one task: so many that the sequences left open at its end hardly count.
DOCUMENTS_A_TASK = 25_000


class SumOfSquares:
    """Open sequences by the room left in them.

    A piece goes to the open sequence after which the squared numbers of open sequences per
    gap add up to least.  That keeps gaps of every size at hand, so later pieces find one
    they fill.  A new sequence is opened only when the piece fits into none.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open = np.zeros(capacity, dtype=np.int64)
        self.ids: list[list[int]] = [[] for _ in range(capacity)]
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of ``length`` ids."""
        fitting = length + np.flatnonzero(self.open[length:])
        if len(fitting):
            after = np.where(fitting > length, 2 * self.open[fitting - length] + 1, 0)  # a full one is no longer open
            gap = int(fitting[np.argmin(after - 2 * self.open[fitting])])
            sequence = self.ids[gap].pop()
            self.open[gap] -= 1
        else:
            gap, sequence = self.capacity, self.sequences
            self.sequences += 1
        if gap > length:
            self.ids[gap - length].append(sequence)
            self.open[gap - length] += 1
        return sequence, self.capacity - gap


def packed(pieces: DataFrame, capacity: int, tasks: int) -> DataFrame:
    """``pieces`` with sequence_id and offset; pieces of one sequence follow one another without a gap.

    Pieces are dealt over ``tasks`` tasks, and each packs its share from the longest to the
    shortest.  A task keeps only its open sequences in memory.
    """
    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rule = SumOfSquares(capacity)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            places = np.array([rule.place(n) for n in batch["length"].to_pylist()], dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(base + places[:, 0]), pa.array(places[:, 1])], names=schema.names
            )

    return (
        pieces.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32", F.spark_partition_id()))
        .sortWithinPartitions(F.desc("length"), "ids_crc32", "doc_id", "piece")
        .mapInArrow(run, schema)
    )


def pack_documents(
    docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False
) -> DataFrame:
    """All documents as pieces of training sequences of at most ``capacity`` ids.

    Per piece: doc_id, piece, start, length, ids_crc32, (with ``keep_ids``) ids, sequence_id
    and offset.  An empty or null text is its end id alone, repeated rows are packed each, an
    empty table gives no rows, and other columns are ignored.
    """
    tasks = max(1, -(-docs.count() // DOCUMENTS_A_TASK))
    return packed(token_pieces(docs, ranks_file, capacity, end_id, keep_ids), capacity, tasks)
