"""The quality classifier on held-out documents, and the mixture's margins."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaign_lens.llm import mixing, quality
from campaign_lens.llm.queries import ranks_file


def test_held_out_accuracy(table):
    docs, labels = table("sf0.1", "documents"), table("sf0.1", "labels")
    rows = quality.quality_scores(docs, labels).where("held_out").join(labels, "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad).mean() > 0.995
    assert (good >= 0.7).mean() > 0.99 and (bad < 0.7).mean() > 0.95


def test_odd_documents_are_scored(spark, table):
    labels = table("odd", "labels")
    docs = table("odd", "documents").withColumn("score", F.lit("x")).withColumn("quality", F.lit(0))
    found = quality.quality_scores(docs, labels)
    assert found.count() == docs.count()
    assert found.where("score is null or score < 0 or score > 1 or predicted <> int(score >= 0.7)").isEmpty()
    assert quality.without_low_quality(docs, labels).columns == docs.columns
    assert quality.quality_scores(docs.limit(0), labels).isEmpty()
    assert quality.quality_scores(docs, labels.limit(0)).count() == docs.count()


def test_raking_reaches_the_margins():
    rng = np.random.default_rng(1)
    observed = rng.uniform(1, 9, (4, 3, 2)) * 1000
    targets = [np.array(t) for t in ([0.1, 0.2, 0.3, 0.4], [0.5, 0.3, 0.2], [0.45, 0.55])]
    fitted = mixing.raked(observed, targets, 0.2)
    for axis, target in enumerate(targets):
        margin = fitted.sum(axis=tuple(i for i in range(3) if i != axis))
        assert margin / observed.sum() == pytest.approx(0.2 * target, rel=1e-4)
    assert (fitted <= observed).all()


def test_mixture_takes_the_target_shares(spark):
    rows = spark.range(60_000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'a', if(id % 7 = 0, null, 'b')) as source", "if(id % 2 = 0, 'x', 'y') as lang", "string(id % 5) as topic", "10 + id % 11 as tokens"
    )
    found = mixing.mixture(rows, {"source": {"a": 0.6, "b": 0.3, mixing.NONE: 0.1}}, share=0.4)
    assert found.count() == 60_000
    taken = {r.source: r.n for r in found.where("kept").groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    total = sum(taken.values())
    assert {k: v / total for k, v in taken.items()} == pytest.approx({"a": 0.6, "b": 0.3, mixing.NONE: 0.1}, abs=0.02)
    assert total / rows.agg(F.sum("tokens")).first()[0] == pytest.approx(0.4, abs=0.02)


def test_each_of_many_sources_reaches_its_own_target(spark):
    rows = spark.range(60_000).selectExpr("id as doc_id", "concat('s', id % 200) as source", "'x' as lang", "'0' as topic", "10 + id % 200 as tokens")
    found = mixing.mixture(rows, {"source": {"s0": 0.02, "s1": 0.01, "s199": 0.97}}, share=0.004)
    odds = {r.source: (r.p, r.n) for r in found.groupBy("source").agg(F.max("probability").alias("p"), F.sum("tokens").alias("n")).collect()}
    total = rows.agg(F.sum("tokens")).first()[0] * 0.004
    assert len(odds) == 200
    for source, target in {"s0": 0.02, "s1": 0.01, "s199": 0.97, "s5": 0}.items():
        assert odds[source][0] * odds[source][1] == pytest.approx(target * total, abs=1e-6 * total)


def test_odd_documents_are_mixed(table):
    docs = table("odd", "documents").withColumn("topic", F.lit(1))
    assert mixing.mixture(mixing.with_topics(docs, ranks_file())).count() == docs.count()
    silent = docs.withColumn("text", F.lit(None).cast("string"))
    assert mixing.mixed_sources(silent, ranks_file()).count() == docs.count()
    assert mixing.mixed_sources(docs.limit(0), ranks_file()).isEmpty()


def test_mixture_does_not_depend_on_where_rows_lie(table):
    docs = table("sf0.01", "documents")

    def taken(rows):
        return {tuple(r) for r in mixing.mixture(mixing.with_topics(rows, ranks_file())).select("doc_id", "topic", "kept").collect()}

    assert taken(docs) == taken(docs.repartition(7, F.rand(3)))
