"""A training corpus from raw documents: filter, deduplicate, decontaminate and pack.

Every stage takes the documents that the one before it kept.  Stages are written
as Parquet under the session's checkpoint folder and read again, so a lost
executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotill.llm.decontamination import find_contamination
from thermotill.llm.language import keep_known_languages, train_languages
from thermotill.llm.neardup import near_duplicates
from thermotill.llm.packing import pack_documents
from thermotill.llm.textarrays import use_small_batches
from thermotill.llm.toxicity import drop_toxic, train_toxicity
from thermotill.sources.scratch import scratch_dir
from thermotill.sources.tables import read_table


def clean_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic; the classifier learns from the labelled documents."""
    use_small_batches(spark)
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, folder, "labels")))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit no language of the corpus."""
    use_small_batches(spark)
    return keep_known_languages(docs, train_languages(docs))


def _identified(docs: DataFrame) -> DataFrame:
    """Documents with a ``__row_key``: their id or, where that is null, a number from 2^62 up made from their text."""
    from_text = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    return docs.withColumn("__row_key", F.coalesce("doc_id", from_text))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates; of rows with equal id and text, one."""
    use_small_batches(spark)
    rows = _identified(docs)
    copies = near_duplicates(rows, key="__row_key").where("not kept").select("__row_key")
    return rows.join(copies, "__row_key", "left_anti").dropDuplicates(["__row_key", "text"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    use_small_batches(spark)
    rows = _identified(docs)
    leaks = find_contamination(rows, read_table(spark, folder, "benchmark"), key="__row_key").select("__row_key").distinct()
    return rows.join(leaks, "__row_key", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4,096 tokens."""
    use_small_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", clean_language),
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    target = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
