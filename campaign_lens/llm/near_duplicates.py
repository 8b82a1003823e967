"""Near-duplicate documents by the Jaccard similarity of their word shingles.

One-permutation hashing gives each document a signature in a single pass over its
shingles; empty bins borrow from filled ones (optimal densification).  Bands of the
signature name buckets, and each member of a bucket is tied only to the bucket's smallest
document, so candidates grow with the documents and not with their pairs.  The groups
these ties make are then compared on full shingle sets, in blocks, and confirmed links
decide the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lens.llm.common import changes, staged, whole_groups
from campaign_lens.llm.components import connected_components
from campaign_lens.llm.words import mixed, shingle_sets, text_chunks

BANDS, ROWS = 32, 6
#: Shingles that one task compares with one another at most; larger groups are cut into blocks.
BLOCK_SHINGLES = 1 << 20


def signatures(sets: list[np.ndarray], bins: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``bins`` minimum hashes for each non-empty set of sorted hashes."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
    slot = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    least = changes([owner, slot])  # sets are sorted, so a bin's first hash is its smallest
    out = np.zeros((len(sets), bins), dtype=np.uint64)
    filled = np.zeros((len(sets), bins), dtype=bool)
    out[owner[least], slot[least]] = hashes[least]
    filled[owner[least], slot[least]] = True
    rows, empty = np.nonzero(~filled)
    for attempt in count(1):
        if not len(rows):
            return out
        lender = (mixed(empty.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(attempt)) % np.uint64(bins)).astype(np.int64)
        able = filled[rows, lender]
        out[rows[able], empty[able]] = out[rows[able], lender[able]]
        rows, empty = rows[~able], empty[~able]


def _bucket_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One key per band for each set."""
    bands = signatures(sets).reshape(len(sets), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        keys = mixed(keys + bands[:, :, row])
    return keys.view(np.int64)


SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, buckets array<bigint>"


def sketches(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit key of the whole set, and its buckets.

    A set too small to reach ``similarity`` with any other set than an equal one has no buckets.
    """
    alone = similarity / (1 - similarity) - 1e-9 if similarity < 1 else math.inf

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch["text"]):
                sets = list(shingle_sets(data, offsets, words))
                sizes = np.array([len(s) for s in sets])
                keys = np.array(
                    [(mixed(s).sum(dtype=np.uint64), mixed(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)) for s in sets],
                    dtype=np.uint64,
                ).view(np.int64)
                able = sizes >= alone
                buckets = _bucket_keys([s for s, x in zip(sets, able) if x])
                ends = np.concatenate([[0], np.cumsum(able * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(sets)),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys[:, 0]),
                        pa.array(keys[:, 1]),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.ravel())),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "buckets"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, SKETCH)


def _linked_in_group(nodes: np.ndarray, hubs: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between the hubs and all sets of one group, leaving out those that join nothing new."""
    full = [i for i, s in enumerate(sets) if len(s)]
    if not full:
        return
    nodes, hubs, sets = nodes[full], hubs[full], [sets[i] for i in full]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    flags = np.zeros(len(values), dtype=np.int32)
    part = np.arange(len(sets))
    for i in np.flatnonzero(hubs):
        own = codes[starts[i] : starts[i] + sizes[i]]
        flags[own] = 1
        shared = np.add.reduceat(flags[codes], starts)
        flags[own] = 0
        near = np.flatnonzero((100 * shared >= percent * (sizes + sizes[i] - shared)) & (part != part[i]))
        for other in np.unique(part[near]):
            yield int(nodes[i]), int(nodes[near[part[near] == other][0]])
        part[np.isin(part, part[near])] = part[i]


def confirmed_links(docs: DataFrame, tasks: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that hold on full shingle sets.

    ``tasks`` says where each document is compared: node, and an array of (task, hub).
    Within a task every hub is compared with every document.  Links are enough to know
    which documents hang together, not a list of all similar pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["task"], rows=500):
            task, node = table["task"].to_numpy(), table["node"].to_numpy()
            hub = table["hub"].to_numpy()
            sets: list[np.ndarray] = []
            for _, data, offsets in text_chunks(table["text"].combine_chunks()):
                sets.extend(shingle_sets(data, offsets, words))
            bounds = [*np.flatnonzero(changes([task])), len(task)]
            found: list[tuple[int, int]] = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                found.extend(_linked_in_group(node[a:b], hub[a:b], sets[a:b], percent))
            links = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), F.col("text").cast("string"))
    return (
        texts.join(tasks, "node")
        .select("node", "text", F.inline("tasks"))
        .repartition("task")
        .sortWithinPartitions("task", "node")
        .mapInArrow(run, "a bigint, b bigint")
    )


def _in_blocks(members: DataFrame) -> DataFrame:
    """``members`` (node, cluster, n_shingles) with the number of blocks of the cluster and the node's own."""
    totals = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    return members.join(totals, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))


def _task(block, hub_block, hub):
    return F.struct(F.xxhash64("cluster", block, hub_block).alias("task"), hub.alias("hub"))


def _links_in_clusters(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links that hold each cluster's truly similar documents together.

    A cluster of one block is compared whole.  In a larger one, block 0 is compared with
    every block first, which joins nearly all; whoever is then outside the cluster's
    largest group is compared with every member.  Two documents that are never compared
    are in one group already.
    """
    members = staged(_in_blocks(members), "near-duplicate-members")
    whole, zero = F.col("blocks") == 1, F.lit(0).cast("bigint")
    others = F.sequence(F.lit(1).cast("bigint"), F.col("blocks") - 1)
    first = F.when(whole, F.array(_task(zero, zero, F.lit(True)))).when(
        F.col("block") == 0, F.transform(others, lambda b: _task(b, zero, F.lit(True)))
    )
    links = staged(
        confirmed_links(
            docs, members.select("node", F.coalesce(first, F.array(_task(F.col("block"), zero, F.lit(False)))).alias("tasks")), words, percent
        ),
        "near-duplicate-links",
    )
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    groups = large.join(connected_components(links, "near-duplicate-blocks"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    sizes = groups.groupBy("cluster", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("weight"))
    rest = sizes.groupBy("cluster").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"),
        F.ceil((F.sum("weight") - F.max_by("weight", F.struct("n", "component"))) / BLOCK_SHINGLES).alias("hub_blocks"),
    )
    groups = groups.join(rest.where("hub_blocks > 0"), "cluster")
    hub_block = F.pmod(F.xxhash64("node"), "hub_blocks")
    as_member = F.transform(F.sequence(zero, F.col("hub_blocks") - 1), lambda h: _task(F.col("block"), h, F.lit(False)))
    as_hub = F.transform(F.sequence(zero, F.col("blocks") - 1), lambda b: _task(b, hub_block, F.lit(True)))
    tasks = F.when(F.col("component") == F.col("largest"), as_member).otherwise(F.concat(as_member, as_hub))
    later = confirmed_links(docs, groups.select("node", tasks.alias("tasks")), words, percent)
    return links.unionByName(staged(later, "near-duplicate-links"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept.

    Two documents are linked when ``100 * |A and B| >= percent * |A or B|`` for their sets
    of distinct ``words``-word shingles.  A text with fewer words is one shingle; an empty
    or null text has none and is linked with nothing.  Equal sets count as one until the
    end, so copies cost no comparisons.  Ties go to the smallest doc_id.  A row without
    doc_id is linked with nothing: its component_id is null and it is kept.  Rows that repeat
    a doc_id are versions of one document and share its component.  Other columns are ignored.
    """
    rows = staged(sketches(docs, words, percent / 100), "near-duplicate-sketches")
    some = rows.where("n_shingles > 0 and doc_id is not null")
    classes = staged(
        some.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("node")), "near-duplicate-classes"
    )
    single = some.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    tied = single.select(F.col("doc_id").alias("node"), F.explode("buckets").alias("bucket"))
    shared = tied.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    candidates = tied.join(shared, "bucket").select(F.col("node").alias("a"), F.col("first").alias("b"))
    clusters = connected_components(candidates, "near-duplicate-candidates").withColumnRenamed("component", "cluster")
    links = _links_in_clusters(docs, clusters.join(classes.select("node", "n_shingles"), "node"), words, percent)
    same = some.join(classes, ["set_a", "set_b", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links.unionByName(same), "near-duplicate-groups")
    return (
        rows.select("doc_id", "n_shingles")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one left of each group of near duplicates, that of the smallest doc_id."""
    dropped = near_duplicates(docs, words, percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
