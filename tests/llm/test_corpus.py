"""Quality model, mixing and the whole pipeline."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import DOCUMENTS, ODD, documents, prose
from tidemark.llm.mixing import fit_topics, mix_documents, rake, with_share, word_counts


def test_topics_come_from_all_documents(spark):
    copies, rare = [prose(0, 60)] * 3000, [" ".join(f"rare{(k + j) % 40}" for j in range(30)) for k in range(5)]
    weights, centres = fit_topics(documents(spark, copies + [prose(k, 60) for k in range(1, 3000)] + rare), 8)
    assert len(np.unique(centres, axis=0)) == 8 and np.isclose(weights.max(), np.log(6005 / 1), atol=1e-3)
    counts, _ = word_counts(pa.array(rare))
    assert (weights[(counts > 0).all(axis=0)] < weights.max()).all()


def test_rake_meets_all_targets(spark):
    words = np.random.default_rng(0).integers(1000, 10000, (4, 3, 5))
    targets = {"source": [0.3, 0.3, 0.2, 0.2], "lang": [0.4, 0.3, 0.3], "topic": [0.2] * 5}
    cells = spark.createDataFrame([(*map(str, at), int(n)) for at, n in np.ndenumerate(words)],
                                  "source string, lang string, topic string, n long")
    for c, shares in targets.items():
        cells = with_share(cells, c, {str(k): x for k, x in enumerate(shares)}, 1.0)
    kept = rake(cells, 0.4, close=1e-7).withColumn("kept", F.col("n") * F.col("chance")).toPandas()
    assert np.isclose(kept.kept.sum(), 0.4 * words.sum()) and kept.chance.max() <= 1
    for c, shares in targets.items():
        assert np.allclose(kept.groupby(c).kept.sum() / kept.kept.sum(), shares, atol=1e-6)


def test_rare_categories_have_their_own_target(spark):
    texts = documents(spark, [prose(k, 40) for k in range(1500)]).withColumn("lang", F.lit(None).cast("string")).withColumn(
        "source", F.when(F.col("doc_id") < 1200, "large").otherwise(F.concat(F.lit("s"), F.col("doc_id") % 150)))
    kept = mix_documents(texts.withColumns({c: F.lit("own") for c in ("s", "l", "t", "n", "described", "now", "of")}), keep=0.3)
    chances = {r.source: r.p for r in kept.groupBy("source").agg(F.avg("probability").alias("p")).collect()}
    assert len(chances) > 100 and min(p for s, p in chances.items() if s != "large") > 2 * chances["large"]
    assert kept.where("s = 'own' AND described = 'own' AND n = 'own'").count() == kept.count()


def test_mix_moves_towards_targets(spark):
    texts = documents(spark, [prose(k, 60) for k in range(900)]).withColumn(
        "source", F.when(F.col("doc_id") % 3 == 0, "small").otherwise("large"))
    kept = mix_documents(texts, {"source": {"small": 0.5, "large": 0.5}}, keep=0.4)
    words = {r.source: r.n for r in kept.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    assert abs(words["small"] / sum(words.values()) - 0.5) < 0.08
    assert mix_documents(documents(spark, ODD)).count() <= len(ODD)
    assert mix_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_pipeline_runs_stage_by_stage(spark, data_root):
    docs, tables = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), f"{data_root}/sf0.001"
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    assert corpus_pipeline.run(spark, tables).agg(F.sum("length")).first()[0] > 0
