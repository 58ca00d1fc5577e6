"""The stages of the corpus pipeline, each on what the one before it kept."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hearth.llm.token_shards import END
from hearth.session import scratch_path
from tests.llm.conftest import COPIED

# A made-up credential.
PASSWORD = "hunter2hunter2"
NOTE = f"Please write down that the new password: {PASSWORD} opens the store room behind the yellow door."


@pytest.fixture(scope="module")
def tables(spark, odd_docs):
    """Writes documents with a benchmark and no labels to a new folder and returns its path."""

    def write(docs):
        folder = scratch_path(spark, "stage-tables")
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        item = " ".join(f"Word{i} then{i}" for i in range(500, 506))
        spark.createDataFrame([("q1", item), ("q2", None), ("q3", "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
        return folder

    return write


def test_stages_take_effect(spark, odd_docs, tables):
    note = spark.createDataFrame([(20, NOTE)], "doc_id long, text string")
    folder = tables(odd_docs.unionByName(note, allowMissingColumns=True))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        ids = docs.select("doc_id") if "doc_id" in docs.columns else docs.select(F.explode("doc_ids").alias("doc_id"))
        kept.append(sorted((r["doc_id"] for r in ids.collect()), key=str))
        if name == "secret scans":
            texts = {r["doc_id"]: r["text"] for r in docs.collect()}
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert docs.columns == columns
    assert kept == [[20, 5, 6, 7, 7, 8, None], [20, 5, 6, None], [20, 6, None], [20, 6, None], [20, 6, None]]
    assert texts[6] == texts[None] == COPIED
    assert PASSWORD not in texts[20] and texts[20].startswith("Please write") and texts[20].endswith("yellow door.")
    packed = b"".join(bytes(r["tokens"][: r["n_tokens"]]) for r in docs.collect())
    assert sorted(packed.split(bytes([END]))[:-1]) == sorted(text.encode() for text in texts.values())


def test_no_documents(spark, no_docs, tables):
    assert corpus_pipeline.run(spark, tables(no_docs)).count() == 0
