"""All stages of the corpus pipeline on ordinary, odd and empty tables."""

import corpus_pipeline
from thermotill.sources.scratch import scratch_dir
from thermotill.sources.tables import read_table


def test_every_stage_reads_what_the_one_before_kept(spark, tables_small):
    docs = read_table(spark, tables_small, "documents")
    folder, kept = scratch_dir(spark, "test"), [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables_small).write.parquet(f"{folder}/{number}")
        after = spark.read.parquet(f"{folder}/{number}")
        if number < 4:
            assert after.columns == docs.columns
            assert after.join(docs, "doc_id", "left_anti").count() == 0
            kept.append(after.count())
            docs = after
    assert kept == sorted(kept, reverse=True) and kept[-1] > kept[0] // 2
    assert after.select("doc_id").distinct().count() == kept[-1]


def test_documents_without_id_are_judged_by_their_own_text(spark):
    # Made-up texts: two that differ, one of them twice, and one that holds a benchmark passage.
    clean, other, leak = (" ".join(f"{start}{n}" for n in range(60)) for start in ("apple", "brook", "cloud"))
    docs = spark.createDataFrame(
        [(None, clean), (None, clean), (None, other), (None, leak), (7, other), (8, None)], "doc_id long, text string"
    )
    folder = scratch_dir(spark, "null_ids")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    single = corpus_pipeline.one_of_each(spark, docs, folder)
    assert sorted(single.collect(), key=str) == sorted([(None, clean), (None, leak), (7, other), (8, None)], key=str)
    kept = corpus_pipeline.without_benchmark(spark, docs, folder).collect()
    assert len(kept) == 5 and leak not in {row.text for row in kept}


def test_odd_tables(spark, tables_odd):
    assert corpus_pipeline.run(spark, tables_odd).count() > 0


def test_empty_tables(spark, tables_small):
    folder = scratch_dir(spark, "empty")
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, tables_small, name).where("false").write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
