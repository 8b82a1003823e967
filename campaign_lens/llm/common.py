"""What the corpus jobs share: results written once to the shared folder, and grouped streams of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from campaign_lens.session import new_work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Later steps start from the files: they neither repeat the work nor depend on an
    executor that may be lost, and every reader sees the same rows.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def changes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """True at every row that differs from the row before it in any column; True at the first."""
    first = np.zeros(len(columns[0]), dtype=bool)
    first[:1] = True
    for values in columns:
        first[1:] |= values[1:] != values[:-1]
    return first


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never cut a group, from batches sorted by the integer columns ``keys``."""
    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        held += batch.num_rows
        if held < rows:
            continue
        table = pa.Table.from_batches(waiting)
        starts = np.flatnonzero(changes([table[k].to_numpy() for k in keys]))
        if starts[-1]:
            yield table.slice(0, starts[-1])
        waiting = table.slice(starts[-1]).to_batches()
        held = table.num_rows - int(starts[-1])
    if waiting:
        yield pa.Table.from_batches(waiting)


def text_slices(batches: Iterable[pa.RecordBatch], size: int = 4 << 20, rows: int = 4_000) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows and ``size`` bytes in the column ``text``; a longer text is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, min(first + rows, int(np.searchsorted(ends, before + size, side="right"))))
            yield batch.slice(first, last - first)
            first = last
