"""Stages of the corpus pipeline on documents with nulls, repeated texts and columns that operators use themselves."""

from __future__ import annotations

import corpus_pipeline
from telemark.llm import ngram_join, toxicity
from tests.conftest import data_dir


def test_stages_keep_columns_that_clash_with_their_own(spark):
    folder = str(data_dir() / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "doc_id * 2 AS target", "7.5D AS score", "'x' AS share")
    odd = docs.limit(3).selectExpr("doc_id + 100000 AS doc_id", "CAST(NULL AS STRING) AS text", "lang", "CAST(NULL AS STRING) AS source", "n_chars", "target", "score", "share")
    docs = docs.unionByName(odd).checkpoint()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() and kept.where("score != 7.5 or share != 'x'").count() == 0, name


def test_only_texts_go_to_python(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "y"), (3, "an idiot", "z")], "doc_id long, text string, source string").checkpoint()
    model = toxicity.ToxicityModel(["idiot"], [4.0] * (1 + len(toxicity.PHRASES)), -3.0)
    scored, named = model.score(docs), ngram_join.with_nodes(docs, docs.columns)
    assert [(r.doc_id, r.source) for r in scored.where("score > 0.5").collect()] == [(3, "z")]
    assert sorted((r.doc_id, r.source, r._shingles, r._node is None) for r in named.collect()) == [(1, "x", 1, False), (2, "y", 0, True), (3, "z", 1, False)]
    for rows in scored, named:
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "MapInArrow" not in plan and plan.count("ArrowEvalPython") == 1
