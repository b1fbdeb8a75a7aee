"""The whole chain from documents to sampling rates on a small table with odd rows, and on an empty one."""

from __future__ import annotations

import shutil

import corpus_pipeline
from pyspark.sql import functions as F


def run_on(spark, docs, odd_dir: str, folder) -> tuple[list, object]:
    """The stages' outputs, each from the Parquet files of the one before."""
    data = str(folder)
    for table in ("labels", "benchmark"):
        shutil.copy(f"{odd_dir}/{table}.parquet", f"{data}/{table}.parquet")
    docs.write.parquet(f"{data}/documents.parquet")
    kept = [spark.read.parquet(f"{data}/documents.parquet")]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept[-1], data).write.parquet(f"{data}/stage-{number}")
        kept.append(spark.read.parquet(f"{data}/stage-{number}"))
    return kept, corpus_pipeline.run(spark, data)


def test_stages_on_odd_rows(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("score", F.lit("theirs"))
    odd = spark.createDataFrame([(10 ** 6, None), (10 ** 6 + 1, ""), (None, "no id")], "doc_id long, text string")
    docs = docs.unionByName(docs.limit(20)).unionByName(odd, allowMissingColumns=True)
    kept, result = run_on(spark, docs, odd_dir, tmp_path)
    sizes = [k.count() for k in kept]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == sizes[-2] == result.count() > 0.5 * sizes[0]
    assert all(k.columns == docs.columns for k in kept[:-1])
    texts = kept[2].select(F.coalesce("text", F.lit("")).alias("text"))
    assert texts.distinct().count() == texts.count()
    assert result.where("rate < 0 or rate is null").count() == 0


def test_empty_table(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    kept, result = run_on(spark, docs, odd_dir, tmp_path)
    assert [k.count() for k in kept] == [0] * 6 and result.count() == 0
