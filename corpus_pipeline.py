"""The path from raw documents to training sequences: filter, clean, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, folder), where ``folder`` has the tables ``labels`` and ``benchmark``. What a stage
returns is written and read again before the next one starts, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.contamination import drop_contaminated
from halfstar.llm.jobs import GOOD_SCORE, documents, quality_model, tokenizer
from halfstar.llm.lines import drop_common_lines
from halfstar.llm.packing import cut_documents, pack
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text the quality classifier accepts."""
    return docs.where(quality_model(spark, folder, docs).score(F.col("text")) >= GOOD_SCORE)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    cleaned = drop_common_lines(docs, min_docs=10, min_chars=1)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item. Items of one or two words are ordinary speech, not leaks."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), min_words=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, with the training sequence and place of each piece."""
    return pack(cut_documents(docs, tokenizer("word_bpe_49k.json"), with_ids=True))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_first_copies),
    ("benchmark decontamination", drop_leaked),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
