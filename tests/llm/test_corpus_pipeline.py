"""The whole pipeline over the smallest tables, and its stages on made-up documents."""

import corpus_pipeline
from lakeload.llm.storage import Workspace


def test_every_stage_works_on_what_the_one_before_kept(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, workspace = docs.columns, Workspace(spark)
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = workspace.save(stage(spark, docs, folder), name.replace(" ", "-"))
        counts.append(docs.select("doc_id").distinct().count())
        if name != "packing":
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4] > 0


def test_a_copy_with_one_more_paragraph_is_a_near_duplicate(spark):
    words = [f"word{k}" for k in range(200)]
    longer = [*words[:90], *(f"more{k}" for k in range(35)), *words[90:]]  # 192 of 235 5-word shingles in common
    scattered = [f"other{k}" for k in range(200)]
    changed = [w if k % 40 != 20 else "new" for k, w in enumerate(scattered)]  # 171 of 221, though 183 of 213 with 3 words
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate([words, longer, scattered, changed])], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()) == [0, 2, 3]
