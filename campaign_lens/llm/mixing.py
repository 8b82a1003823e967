"""Sampling of documents so that sources, languages and topics reach target shares of the tokens."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lens.llm.common import staged
from campaign_lens.llm.tokens import ID_BYTES, encoder
from campaign_lens.llm.words import text_chunks, word_hashes

MARGINS = ("source", "lang", "topic")
#: Documents whose profiles one task holds when the clusters are fitted.
DOCUMENTS_A_TASK = 100_000
PROFILE = 64
#: Cells that are sent whole to every task; more are joined by a shuffle.
MOST_BROADCAST = 100_000
NONE = "(none)"


def _profiles(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    encode = encoder(ranks_file)
    for batch in batches:
        for at, data, offsets in text_chunks(batch["text"]):
            n = len(offsets) - 1
            words, first = word_hashes(data, offsets)
            owner = np.repeat(np.arange(n), np.diff(first))
            counts = np.bincount(owner * PROFILE + (words % np.uint64(PROFILE)).astype(np.int64), minlength=n * PROFILE)
            shares = np.sqrt(counts.reshape(n, PROFILE) / np.maximum(np.diff(first), 1)[:, None])
            ends = np.arange(n + 1, dtype=np.int32) * PROFILE
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(shares.astype(np.float32).ravel()))
            tokens = [len(encode(text or "")) // ID_BYTES for text in batch["text"].slice(at, n).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c].slice(at, n) for c in ("doc_id", "source", "lang")], pa.array(tokens, pa.int64()), lists],
                names=["doc_id", "source", "lang", "tokens", "profile"],
            )


def with_topics(docs: DataFrame, ranks_file: str, topics: int = 6, seed: int = 1) -> DataFrame:
    """doc_id, source, lang, tokens and topic; topics are clusters of the documents' word profiles.

    A profile counts all words of the whole text in 64 hashed classes, and the clusters are
    fitted on all documents.  The fit starts from a seeded draw that depends on where rows lie,
    so profiles are first put in a fixed order: the same documents get the same topics however
    they are stored.
    """
    source = docs.select(F.col("doc_id").cast("bigint"), *[F.col(c).cast("string") for c in ("source", "lang", "text")])
    profiles = source.mapInArrow(lambda batches: _profiles(batches, ranks_file), "doc_id bigint, source string, lang string, tokens bigint, profile array<float>")
    tasks = max(1, -(-docs.count() // DOCUMENTS_A_TASK))
    ordered = profiles.repartition(tasks, "doc_id", "tokens", "profile").sortWithinPartitions("doc_id", "tokens", "profile", "source", "lang")
    rows = staged(ordered, "mixing-profiles")
    vectors = rows.withColumn("vector", array_to_vector("profile"))
    if len(rows.head(topics)) < topics:
        return rows.drop("profile").withColumn("topic", F.lit("0"))
    model = KMeans(k=topics, seed=seed, maxIter=10, featuresCol="vector", predictionCol="topic").fit(vectors)
    return model.transform(vectors).select("doc_id", "source", "lang", "tokens", F.col("topic").cast("string"))


def raked(
    observed: np.ndarray, targets: list[np.ndarray], share: float, places: list[np.ndarray] | None = None,
    rounds: int = 1000, tolerance: float = 1e-9,
) -> np.ndarray:
    """Iterative proportional fitting of the tokens to take from each cell.

    The cells are scaled along each axis in turn until the margins are the target shares of
    ``share`` of all tokens, and never above what a cell holds.  Where empty or small cells put
    a target out of reach, the last round's result comes as near as they allow.  ``observed`` has
    an axis per margin, or is a list of the cells that exist, whose ``places`` on each axis are given.
    """
    places = np.indices(observed.shape) if places is None else places
    total = share * observed.sum()
    fitted = share * observed
    for _ in range(rounds):
        before = fitted
        for place, target in zip(places, targets):
            margin = np.bincount(place.ravel(), fitted.ravel(), minlength=len(target)).astype(float)  # whole numbers if there is no cell
            factor = np.divide(target * total, margin, out=np.ones_like(margin), where=margin > 0)
            fitted = np.minimum(fitted * factor[place], observed)
        if np.abs(fitted - before).max(initial=0) <= tolerance * max(total, 1):
            break
    return fitted


def mixture(
    rows: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, share: float = 0.6, evenness: float = 0.2, seed: int = 1
) -> DataFrame:
    """``rows`` (doc_id, source, lang, topic, tokens) with their classes, probability and ``kept``.

    ``targets`` gives shares of the tokens by margin and value; a margin that is not given aims at
    its own shares raised to ``1 - evenness``, which lifts small values over large ones.
    ``share`` of all tokens is taken.  A document's probability is the part of its cell that the
    fitted weights take, so no document is taken twice.  Whether it is taken follows from a hash
    of its id, classes and length alone: repeated rows share their fate.  Every value of a margin is
    a class of its own, null too, and documents without tokens are always taken.  Only the sums of
    the classes that occur together are gathered to fit the weights.
    """
    targets = targets or {}
    classed = rows.withColumns({m: F.coalesce(F.col(m), F.lit(NONE)) for m in MARGINS})
    cells = classed.groupBy(*MARGINS).agg(F.sum("tokens").alias("n")).where("n > 0").orderBy(*MARGINS).toArrow()
    observed = cells["n"].to_numpy().astype(float)
    places, aims = [], []
    for margin in MARGINS:
        classes = cells[margin].combine_chunks().dictionary_encode()
        place = classes.indices.to_numpy()
        own = np.bincount(place, observed, minlength=len(classes.dictionary))
        aim = np.array([targets[margin].get(v, 0.0) for v in classes.dictionary.to_pylist()]) if margin in targets else own ** (1 - evenness)
        places.append(place)
        aims.append(aim / max(aim.sum(), 1e-300))
    weights = pa.array(raked(observed, aims, share, places) / observed)
    table = rows.sparkSession.createDataFrame(
        cells.drop_columns("n").append_column("probability", weights), ", ".join(f"{m} string" for m in MARGINS) + ", probability double"
    )
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", "tokens", *MARGINS, F.lit(seed)), 11) / float(1 << 53)
    weighed = classed.join(F.broadcast(table) if len(observed) <= MOST_BROADCAST else table, list(MARGINS), "left").fillna({"probability": 1.0})  # only documents without tokens have no cell
    return weighed.select("doc_id", *MARGINS, "tokens", "probability", (drawn < F.col("probability")).alias("kept"))


def mixed_sources(docs: DataFrame, ranks_file: str) -> DataFrame:
    """The documents that the mixture takes; those without a doc_id stay."""
    left_out = mixture(with_topics(docs, ranks_file)).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(left_out, "doc_id", "left_anti").select(*docs.columns)
