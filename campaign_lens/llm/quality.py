"""Text quality by regularised quadratic discriminant analysis over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_lens.llm.common import staged
from campaign_lens.llm.words import mixed, text_chunks, word_hashes

STATISTICS = (
    "words", "word length", "upper case", "digits", "marks", "plain marks", "repeated word", "distinct words", "distinct triples", "line ends",
)
_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LOWER = (_CODES >= 97) & (_CODES <= 122)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_PLAIN = np.isin(_CODES, [ord(c) for c in ".,"])
_MARK = (_CODES > 32) & (_CODES < 127) & ~(_UPPER | _LOWER | _DIGIT | _PLAIN)


def _distinct(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many different values each text has."""
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    new = np.ones(len(v), dtype=bool)
    new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
    return np.bincount(o[new], minlength=texts)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Logarithms of counts and of smoothed ratios, one row per text of a chunk; they read every byte."""
    texts = len(offsets) - 1

    def counted(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]).astype(float)

    words, first = word_hashes(data, offsets)
    n = np.diff(first).astype(float)
    owner = np.repeat(np.arange(texts), np.diff(first))
    together = owner[1:] == owner[:-1]
    repeats = np.bincount(owner[1:][together & (words[1:] == words[:-1])], minlength=texts)
    triple = owner[2:] == owner[:-2]
    triples = mixed(mixed(words[:-2]) + mixed(words[1:-1] * np.uint64(3)) + words[2:] * np.uint64(5)) if len(words) > 2 else words[:0]
    upper, lower, digit, mark, plain = map(counted, (_UPPER, _LOWER, _DIGIT, _MARK, _PLAIN))
    ratios = [
        (np.diff(offsets), n),
        (upper, upper + lower),
        (digit, n),
        (mark, n),
        (plain, n),
        (repeats, n),
        (_distinct(words, owner, texts), n),
        (_distinct(triples[triple], owner[2:][triple], texts), np.maximum(n - 2, 0)),
        (counted(_CODES == 10), n),
    ]
    return np.column_stack([np.log1p(n), *[np.log((a + 1) / (b + 2)) for a, b in ratios]])


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the array ``statistics``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch["text"]):
                found = text_statistics(data, offsets)
                ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(found)), lists], names=["doc_id", "statistics"])

    source = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return source.mapInArrow(run, "doc_id bigint, statistics array<double>")


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class (0 and 1): the logarithm of its share, its mean and the inverse Cholesky factor of its covariance."""

    log_priors: np.ndarray
    means: np.ndarray
    inverse_factors: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1, from the difference of the two log densities."""
        logs = []
        for prior, mean, inverse in zip(self.log_priors, self.means, self.inverse_factors):
            distance = (((rows - mean) @ inverse.T) ** 2).sum(axis=1)
            logs.append(prior + np.log(np.diag(inverse)).sum() - distance / 2)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = 0.05) -> QuadraticDiscriminant:
    """Fit on all rows of ``labelled`` (label 0 or 1, statistics).

    Counts, sums and products are added up by Spark, so only one small matrix per class
    reaches the driver.  ``shrinkage`` is the part of each class covariance taken from the
    pooled one, and the part of that taken from its diagonal.  A class without rows gets
    the pooled mean and covariance.
    """
    d = len(STATISTICS)
    x = F.col("statistics")
    sums = [F.sum(x[i]) for i in range(d)] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d)]
    totals = {r[0]: np.array(r[1:], dtype=float) for r in labelled.groupBy("label").agg(F.count("*").cast("double"), *sums).collect() if r[0] in (0, 1)}
    total = sum(totals.values(), np.zeros(1 + d + d * (d + 1) // 2))

    def moments(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = row[1 : d + 1] / max(row[0], 1)
        products = np.zeros((d, d))
        products[np.triu_indices(d)] = row[d + 1 :] / max(row[0], 1)
        return mean, products + np.triu(products, 1).T - np.outer(mean, mean)

    pooled_mean, pooled = moments(total)
    pooled = (1 - shrinkage) * pooled + shrinkage * np.diag(np.diag(pooled)) + 1e-6 * np.eye(d)
    priors, means, factors = [], [], []
    for label in (0, 1):
        row = totals.get(label)
        mean, own = moments(row) if row is not None else (pooled_mean, pooled)
        priors.append(np.log(((row[0] if row is not None else 0) + 1) / (total[0] + 2)))
        means.append(mean)
        factors.append(np.linalg.inv(np.linalg.cholesky((1 - shrinkage) * own + shrinkage * pooled)))
    return QuadraticDiscriminant(np.array(priors), np.array(means), np.array(factors))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: crc32 of its id as text leaves 2 when divided by 4; never for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, accept: float = 0.7) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from ``accept`` on).

    The model learns ``labels.quality`` from the documents that are not held out and sees
    nothing but statistics of the whole text.  Empty and null texts are scored like others,
    repeated rows alike, and labels that are null or belong to no document are not used.
    """
    rows = staged(with_statistics(docs), "quality-statistics")
    known = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int").alias("label")).where("label in (0, 1)")
    model = fit(rows.where(~held_out()).join(known, "doc_id").select("label", "statistics"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(values))], names=["doc_id", "score"])

    scored = rows.mapInArrow(run, "doc_id bigint, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))


def without_low_quality(docs: DataFrame, labels: DataFrame, accept: float = 0.7) -> DataFrame:
    """The documents whose score reaches ``accept``; those without a doc_id stay."""
    rejected = quality_scores(docs, labels, accept).where("predicted = 0 and doc_id is not null").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
