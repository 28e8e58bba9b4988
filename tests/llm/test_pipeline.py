"""All stages of the corpus pipeline over stored documents and a few made-up ones."""

from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir

STORED = "sf0.001"


def run(spark, scratch, docs):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{data_dir(STORED)}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    return corpus_pipeline.run(spark, scratch)


def test_each_stage_takes_effect(spark, scratch):
    stored = spark.read.parquet(f"{data_dir(STORED)}/documents.parquet")
    clean = stored.where("lang is not null").orderBy(F.desc("n_chars"), "doc_id").first()
    passage = max((r.text for r in spark.read.parquet(f"{data_dir(STORED)}/benchmark.parquet").collect() if r.text), key=len)
    own = clean.text.replace("\n", " ")
    made = [(9001, None), (9002, ""), (9003, "12 34 !"), (9004, own + " tail"), (9005, own + " tail"), (9006, f"{passage} {passage}")]
    made += [(9100 + i, f"{' '.join(own.split()[i * 9:i * 9 + 60])}\nRead more of it here") for i in range(12)]
    docs = stored.unionByName(spark.createDataFrame([(i, t, clean.lang, "made", len(t or "")) for i, t in made], stored.schema)).withColumn("pass", F.lit("x"))
    rows = run(spark, scratch, docs).collect()
    kept = {r.doc_id: r for r in rows}
    assert rows[0].__fields__ == [*docs.columns, "pass_", "place"] and {r["pass"] for r in rows} == {"x"}
    assert not {9001, 9002, 9003, 9005, 9006} & set(kept)
    assert len({9004, clean.doc_id} & set(kept)) <= 1
    lines = [r for i, r in kept.items() if i >= 9100]
    assert lines and not any("Read more" in r.text for r in lines) and all(r.n_chars == len(r.text) for r in lines)
    assert len({(r.doc_id, r.pass_) for r in rows}) == len(rows)
    assert len(kept) > stored.count() / 2


def test_no_documents_give_an_empty_mix(spark, scratch):
    assert run(spark, scratch, spark.read.parquet(f"{data_dir(STORED)}/documents.parquet").limit(0)).isEmpty()
