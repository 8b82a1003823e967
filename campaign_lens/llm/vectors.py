"""Near-equal embeddings: random-hyperplane buckets, exact cosines, and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lens.llm.common import changes, staged, whole_groups
from campaign_lens.llm.components import connected_components
from campaign_lens.llm.words import mixed

#: Sixteen tables of ten signs find a pair of cosine 0.98 with probability 0.99999.
TABLES, BITS = 16, 10
#: Vectors of one bucket that a task compares at once; larger buckets are cut into blocks of this size.
BLOCK_ROWS = 2048


@lru_cache(maxsize=8)
def hyperplanes(dimensions: int, planes: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, planes))


def usable_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, vectors in double precision) for each length among the vectors that are finite and not zero."""
    column = column.cast(pa.list_(pa.float64()))
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)  # a null component becomes NaN
        vectors = flat.astype(np.float64).reshape(-1, length)
        with np.errstate(over="ignore"):
            good = np.isfinite(vectors).all(axis=1) & (np.abs(vectors).max(axis=1) > 0)
        yield rows[good], vectors[good]


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch["label"].to_numpy()
        for rows, vectors in usable_vectors(batch["embedding"]):
            length = vectors.shape[1]
            units = unit(vectors)
            words = np.ascontiguousarray(vectors + 0.0).view(np.uint64)
            salt = np.arange(1, length + 1, dtype=np.uint64)
            keys = [mixed(words + salt * np.uint64(odd)).sum(axis=1, dtype=np.uint64).view(np.int64) for odd in (3, 0x9E3779B97F4A7C15)]
            signs = (units @ hyperplanes(length, TABLES * BITS) > 0).reshape(-1, TABLES, BITS)
            codes = (signs * (1 << np.arange(BITS))).sum(axis=2).astype(np.uint64)
            place = np.arange(TABLES, dtype=np.uint64) + mixed(label[rows].astype(np.int64).view(np.uint64) + np.uint64(length << 40))[:, None]
            buckets = mixed(mixed(place) + codes).view(np.int64)
            ends = np.arange(len(rows) + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(rows)),
                    pa.array(label[rows].astype(np.int64)),
                    pa.array(keys[0]),
                    pa.array(keys[1]),
                    pa.ListArray.from_arrays(pa.array(ends * TABLES), pa.array(buckets.ravel())),
                    pa.ListArray.from_arrays(pa.array(ends * length), pa.array(units.ravel())),
                ],
                names=["vec_id", "label", "key_a", "key_b", "buckets", "units"],
            )


def _compare(least: float):
    """Count links and join groups between the hubs and all vectors of each task."""

    def group(node, copies, hub, table, buckets, units) -> Iterator[tuple[int, int | None, int]]:
        part = np.arange(len(node))
        across = not hub.all()  # hubs of two different blocks meet; each block's own pairs have a task of their own
        for at in range(0, len(node), 512):
            hubs = at + np.flatnonzero(hub[at : at + 512])
            near = units[hubs] @ units.T >= least
            near[node[hubs][:, None] == node] = False
            if across:
                near[:, hub] = False
            i, j = np.nonzero(near)
            # a pair that meets in several tables counts in the first of them
            new = np.argmax(buckets[hubs[i]] == buckets[j], axis=1) == table
            links = np.bincount(i[new], weights=copies[j[new]], minlength=len(hubs)).astype(np.int64)
            for k in np.flatnonzero(links):
                yield int(node[hubs[k]]), None, int(links[k])
            for k in np.unique(i):
                row = hubs[k]
                others = np.unique(part[near[k] & (part != part[row])])
                for other in others:
                    yield int(node[row]), int(node[other]), 0
                part[np.isin(part, others)] = part[row]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["task"], rows=4_000):
            task, node, copies, hub, table = (rows[c].to_numpy() for c in ("task", "node", "copies", "hub", "table"))
            buckets = rows["buckets"].combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
            units = rows["units"].combine_chunks()
            offsets, values = units.offsets.to_numpy(), units.values.to_numpy()
            bounds = [*np.flatnonzero(changes([task])), len(task)]
            found: list[tuple[int, int | None, int]] = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a > 1:
                    own = values[offsets[a] : offsets[b]].reshape(b - a, -1)
                    found.extend(group(node[a:b], copies[a:b], hub[a:b], table[a], buckets[a:b], own))
            a, b, n = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(n, pa.int64())], names=["a", "b", "n"])

    return run


def near_equal_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Per vector: vec_id, n_links, component_id (smallest vec_id reachable over links) and kept.

    Vectors are linked when they have the same label, the same length and a cosine of at
    least ``least`` in double precision.  A vector that is null, zero or holds a null or
    non-finite component, or whose label is null, is linked with nothing.  Equal vectors count
    as one until the end, with their number.  A row without vec_id is linked with nothing and
    kept; rows that repeat a vec_id with another vector share links and component.
    """
    source = embeddings.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>"))
    columns = "vec_id bigint, label bigint, key_a bigint, key_b bigint, buckets array<bigint>, units array<double>"
    usable = staged(source.where("vec_id is not null and label is not null").mapInArrow(_sketch, columns), "vector-sketches")
    same = ["label", "key_a", "key_b"]
    classes = staged(usable.groupBy(same).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-classes")
    single = usable.join(classes.withColumn("vec_id", F.col("node")), [*same, "vec_id"]).dropDuplicates([*same, "vec_id"])
    tied = single.select("node", "copies", "buckets", "units", F.posexplode("buckets").alias("table", "bucket"))
    sizes = tied.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    block = F.pmod(F.xxhash64("node"), "blocks")
    every = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)

    def task(hub_block, own_block, hub):
        return F.struct(F.xxhash64("bucket", hub_block, own_block).alias("task"), hub.alias("hub"))

    across = F.flatten(
        F.transform(every, lambda x: F.when(x == block, F.array(task(x, x, F.lit(True)))).otherwise(F.array(task(block, x, F.lit(True)), task(x, block, F.lit(False)))))
    )
    tasks = F.when(F.col("blocks") == 1, F.array(task(F.lit(0), F.lit(0), F.lit(True)))).otherwise(across)
    found = staged(
        tied.join(sizes, "bucket")
        .select("node", "copies", "table", "buckets", "units", F.inline(tasks))
        .repartition("task")
        .sortWithinPartitions("task", "node")
        .mapInArrow(_compare(least), "a bigint, b bigint, n bigint"),
        "vector-links",
    )
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    member = usable.join(classes, same).select("vec_id", "node", "copies")
    links = found.where("b is not null").select("a", "b").unionByName(member.select(F.col("vec_id").alias("a"), F.col("node").alias("b")))
    groups = connected_components(links, "vector-groups")
    linked = member.join(counts, "node", "left").groupBy("vec_id").agg(F.max(F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (
        source.select("vec_id")
        .join(linked, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
    )
