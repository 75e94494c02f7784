"""Stages of the corpus pipeline over made-up documents whose columns have awkward names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ("key", "row", "kept", "_key", "_row_key", "label", "removed", "doc_tokens", "Spans2")


@pytest.fixture()
def docs(spark, folder):
    """Without ``n_chars``; every further column tells which row it belongs to."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").drop("n_chars", *NAMES)
    own = F.concat_ws("|", F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), F.coalesce("text", F.lit("none")))
    return documents.select("*", *(own.alias(n) for n in NAMES))


def kept(stage, spark, docs, folder):
    """Ids and texts after a stage, which must leave all other columns as they were."""
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    before = {r["key"]: r.asDict() for r in docs.collect()}
    rows = [r.asDict() for r in out.collect()]
    for r in rows:
        assert {**r, "text": None} == {**before[r["key"]], "text": None}
    assert stage(spark, docs.where("false"), folder).count() == 0
    return {r["doc_id"]: r["text"] for r in rows}


def test_toxic_documents_go(spark, folder, docs, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.queries, "toxicity_scores", lambda texts, _: texts.withColumn("score", F.when(F.col("text").like("w%"), 0.7).otherwise(0.2)))
    left = kept(corpus_pipeline.drop_toxic, spark, docs, folder)
    assert left == {r["doc_id"]: r["text"] for r in docs.collect() if not (r["text"] or "").startswith("w")}


def test_one_of_several_near_copies_stays(spark, folder, docs):
    gone = {r["doc_id"] for r in docs.collect()} - set(kept(corpus_pipeline.drop_near_copies, spark, docs, folder))
    assert gone == {5, 19}


def test_repeats_are_cut(spark, folder, docs):
    left = kept(corpus_pipeline.cut_repeats, spark, docs, folder)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    changed = {k for k in texts if left.get(k) != texts[k]}
    # The near copy 5 repeats passages of 2, as 14 and 15 do within themselves.
    assert {5, 14, 15} <= changed and {None, 2, 11, 12, 13, 18} & changed == set()
    assert left[11] is None and left[12] == "" and left[14] == "ab"
    counted = corpus_pipeline.cut_repeats(spark, docs.withColumn("n_chars", F.length("text").cast("long")), folder)
    assert counted.where("not n_chars <=> length(text)").count() == 0 and dict(counted.dtypes)["n_chars"] == "bigint"


def test_contaminated_documents_go(spark, folder, docs):
    found = corpus_pipeline.queries.benchmark_contamination(spark, folder).where("contaminated").select("doc_id").collect()
    gone = {r["doc_id"] for r in docs.collect()} - set(kept(corpus_pipeline.drop_contaminated, spark, docs, folder))
    assert gone == {r["doc_id"] for r in found} and len(gone) == 4


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    ids = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    assert {None, 2, 11, 12} <= ids and not {5, 19} & ids
