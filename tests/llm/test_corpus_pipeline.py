"""The whole pipeline on small made-up documents, stage by stage, and its filters on odd rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from tabfeed.llm import exact_dedup, jaccard_join, toxicity

RUDE = "vile scum rot filth"


@pytest.fixture(scope="module")
def labelled(spark):
    """Labels for made-up texts: those with rude words are toxic."""
    texts = [f"{RUDE if i % 4 == 0 else 'kind calm words today'} number {i} of many {'x' * (i % 9)}" for i in range(200)]
    docs = spark.createDataFrame([(1000 + i, t, "en", "forum") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(1000 + i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_filters_keep_one_of_each_and_all_columns(docs, texts):
    copies = exact_dedup.drop_copies(docs)
    near = jaccard_join.drop_near_copies(docs)
    assert copies.columns == near.columns == docs.columns
    kept = {r["doc_id"] for r in near.collect()}
    assert len(kept & set(range(60, 70))) == 1 and {83, 84, 85, 86} <= kept
    twice = docs.where("doc_id < 5").unionByName(docs.where("doc_id = 84"))
    assert jaccard_join.drop_near_copies(twice).count() == jaccard_join.drop_near_copies(twice.repartition(7)).count()


def test_toxic_documents_go_and_others_stay(spark, docs, labelled):
    own, labels = labelled
    found = toxicity.drop_toxic(own.unionByName(docs.select(own.columns)), labels)
    assert found.columns == own.columns
    kept = {r["doc_id"] for r in found.collect()}
    toxic = {1000 + i for i in range(0, 200, 4)}
    assert len(kept & toxic) < 5 and {83, 84, 85} <= kept
    assert len([i for i in range(1000, 1200) if i not in toxic and i not in kept]) < 5


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_packs_what_the_stages_keep(spark, docs, labelled, tmp_path, empty):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    own, labels = labelled
    table = own.unionByName(docs.select(own.columns))
    (table.where("false") if empty else table).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    if empty:
        assert rows == []
        return
    sequences = Counter()
    for r in rows:
        sequences[r["sequence_id"]] += r["length"]
    assert max(sequences.values()) <= 2048
    copies = {r["doc_id"] for r in rows}
    assert not copies >= {60, 61} and copies <= {r["doc_id"] for r in table.collect()}
