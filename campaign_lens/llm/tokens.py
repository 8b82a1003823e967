"""Documents as token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import base64
import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_BYTES = 4
#: How byte-level BPE vocabularies of this kind part a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoder(ranks_file: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit numbers.

    ``ranks_file`` lists a byte-level BPE vocabulary, a base64 token and its rank a line.  The .json
    file of the same name beside it holds the added tokens; written out in a text, they get their own ids.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as tokenizer:
        added = {token["content"]: token["id"] for token in json.load(tokenizer)["added_tokens"]}
    coding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
    return lambda text: array("I", coding.encode(text, allowed_special="all")).tobytes()


PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``capacity`` ids; a null text counts as empty.

    Every document ends with ``end_id``.  Only a longer one is cut; all its pieces are full
    but for the first, which takes what is left over.  ``start`` counts the document's ids
    before the piece.  With ``keep_ids`` the ids follow as a binary column ``ids``.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    coded = encode(text or "") + end
                    total = len(coded) // ID_BYTES
                    start, stop = 0, total % capacity or capacity
                    for piece in range(-(-total // capacity)):
                        ids = coded[start * ID_BYTES : stop * ID_BYTES]
                        rows.append((doc_id, piece, start, len(ids) // ID_BYTES, zlib.crc32(ids), ids))
                        start, stop = stop, stop + capacity
                columns = list(zip(*rows))[: 5 + keep_ids]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)],
                )

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return source.mapInArrow(run, PIECES + ", ids binary" * keep_ids)
