"""Corpus reports over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotill.llm.decontamination import find_contamination
from thermotill.llm.language import identify_languages, train_languages
from thermotill.llm.maintext import extract_main_text
from thermotill.llm.neardup import near_duplicates
from thermotill.llm.packing import pack_documents
from thermotill.llm.phrases import mine_phrases
from thermotill.llm.quality import score_quality
from thermotill.llm.repeats import remove_repeats
from thermotill.llm.sharding import shard_documents
from thermotill.llm.tokencounts import count_tokens
from thermotill.llm.textarrays import use_small_batches
from thermotill.llm.toxicity import score_toxicity, train_toxicity
from thermotill.llm.warc import archive_pages
from thermotill.sources.scratch import scratch_dir
from thermotill.sources.tables import read_table

SHARDS = 40


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return read_table(spark, folder, name)


def _fold(folds: int) -> Column:
    """A document's fold, from 0 to folds - 1, by the CRC-32 of its id in decimal digits."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third of the documents, marked ``held_out``, is kept from training."""
    documents = _table(spark, folder, "documents")
    models = train_languages(documents.where(_fold(3) != 1))
    found = identify_languages(documents, models)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return near_duplicates(_table(spark, folder, "documents"), size=2, percent=80)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives under the session's checkpoint folder and read back."""
    return archive_pages(_table(spark, folder, "pages"), scratch_dir(spark, "warc"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; the labels of a fifth of the documents, marked ``held_out``, are kept from training."""
    documents = _table(spark, folder, "documents")
    model = train_toxicity(documents, _table(spark, folder, "labels").where(_fold(5) != 0))
    scores = score_toxicity(documents, model)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the multilingual piece vocabulary."""
    return count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot among 40 equal shards, and its shard once there are 41."""
    return shard_documents(_table(spark, folder, "documents"), [1.0] * SHARDS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces packed into sequences of 4,096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return score_quality(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur elsewhere too."""
    documents = _table(spark, folder, "documents")
    left = remove_repeats(documents)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of every language."""
    return mine_phrases(_table(spark, folder, "documents"))
