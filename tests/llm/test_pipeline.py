"""All stages of the corpus pipeline on made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("an", "el", "or", "ish", "ung", "ée")]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(60, 200))) for _ in range(120)]
    item = " ".join(rng.choices(WORDS, k=30))
    return [*texts, texts[0], texts[0] + " end", item + " " + texts[1][::-1], texts[2][::-1] + " Paris", None, "", " \n"], item


def _write(spark, folder, texts, item):
    rows = [(i, t, None, [None, "a", "b"][i % 3], None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 10 != 0), 0) for i in range(0, len(texts), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "Paris"), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_work_on_what_is_left(spark, scratch, texts):
    texts, item = texts
    _write(spark, scratch, texts, item)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()}
    assert set(range(len(texts))) - kept == {120, 121}
    kept = {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()}
    assert set(range(len(texts))) - kept == {122}  # not the one that only names Paris
    out = corpus_pipeline.run(spark, scratch)
    assert set(docs.columns) < set(out.columns) and out.filter("shard is null").count() == 0
    left = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert len(left) > 40 and not left & {120, 121, 122}
    assert out.join(docs.select("doc_id", F.col("text").alias("whole")), "doc_id").filter("not contains(whole, substring(text, 1, 20))").count() == 0


def test_empty_table(spark, scratch):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
