"""The whole pipeline over a small folder.  All texts are made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_text_operators import ITEM, SCHEMA


def folder(spark, tmp_path, texts):
    rows = [(i, t, "en", f"src{i % 3}", None, "x", "y") for i, t in enumerate(texts)]
    (spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'mine' epoch", "1 removed_lines")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    clean = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(6)]
    data = folder(spark, tmp_path, [*clean, clean[0], clean[1] + " end", "too short", None, "", f"{clean[2][:90]} {ITEM} {clean[3][:90]}"])
    docs, kept = spark.read.parquet(f"{data}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, data)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept[0] == {*range(8), 11} and kept[1] == {*range(6), 11} and kept[2] == set(range(6)) and kept[3] <= kept[2]
    result = corpus_pipeline.run(spark, data).collect()
    assert {r.doc_id for r in result} == kept[3] and all(r.n_tokens > 80 for r in result)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path, [])).count() == 0
