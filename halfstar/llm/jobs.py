"""Corpus jobs over one folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.contamination import find_items
from halfstar.llm.frames import read_tokens, write_tokens
from halfstar.llm.language_model import score_texts
from halfstar.llm.lines import drop_common_lines
from halfstar.llm.nearest import nearest_vectors
from halfstar.llm.packing import cut_documents, pack
from halfstar.llm.passages import drop_repeated_passages
from halfstar.llm.private_data import replace_private_data
from halfstar.llm.quality import QualityModel, fit_quality
from halfstar.llm.simhash import near_duplicates
from halfstar.llm.tables import shared_folder
from halfstar.llm.text import BLANKS
from halfstar.session import path_exists, write_new

GOOD_SCORE = 0.3  # a text is kept from this quality score on


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` of ``folder``, or else of the folder in TOKENIZER_DIR; only the driver needs the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def sha256(text: Column | str) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def held_out(folds: int, fold: int) -> Column:
    """Rows that models don't learn from, drawn by a checksum of the document's id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as files of token ids and return what reading the files gives for each document."""
    files = write_tokens(documents(spark, folder), tokenizer("byte_bpe_50k.json"))
    return read_tokens(files, with_ids=False)


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with personal data replaced by pseudonyms, and the number of values replaced by kind.

    The key comes from the setting ``halfstar.pseudonym.key``, which whoever must link or undo pseudonyms keeps. Where it
    is unset, a random key is drawn once and kept in the shared folder.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    return replace_private_data(docs, spark.conf.get("halfstar.pseudonym.key", None) or kept_key(spark))


def kept_key(spark: SparkSession) -> str:
    path = f"{shared_folder(spark)}/pseudonym-key"
    if not path_exists(spark, path):
        write_new(spark.createDataFrame([(secrets.token_hex(32),)], "key string"), path)
    return spark.read.parquet(path).first()[0]


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place of each document, or of each piece of a long one."""
    return pack(cut_documents(documents(spark, folder), tokenizer("word_bpe_49k.json")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the passages of 50 words and more that an earlier document has."""
    out = drop_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    kept = F.regexp_replace(F.btrim("text", F.lit(BLANKS)), f"[{BLANKS}]+", " ")
    return out.select("doc_id", "n_words", "n_removed", sha256(kept).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near duplicates that it is in."""
    return near_duplicates(documents(spark, folder)).select("doc_id", "fingerprint", "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with each benchmark item that it contains, and how much of the item it contains."""
    return find_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the lines that ten or more documents share."""
    out = drop_common_lines(documents(spark, folder).select("doc_id", "text"), min_docs=10, min_chars=1)
    return out.select("doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256"))


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> QualityModel:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return fit_quality(docs, labels.where(~held_out(5, 0)), "quality")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document and whether it is good enough to keep."""
    docs = documents(spark, folder)
    score = quality_model(spark, folder, docs).score(F.col("text"))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each document under a word model that six sevenths of the corpus teach."""
    scored = score_texts(documents(spark, folder), ~held_out(7, 2))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
