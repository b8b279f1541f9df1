"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it lets
through, with all their columns; the last returns packed pieces with their ids.
The tokenizer is read from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revertscope.llm import language_id, near_copies, packing, personal_data, quality_rules
from revertscope.llm.frames import saved, small_or_shuffled


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules by themselves or by their host."""
    measured = quality_rules.measure(docs.select("text", "source")).drop("text").checkpoint()
    whole = docs.select(F.struct("*").alias("_document"), "text", "source")
    judged = quality_rules.judge(quality_rules.measure(whole), quality_rules.host_rates(measured))
    return judged.where("kept").select("_document.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the labelled ones are in.

    Without labelled documents nothing is known of any language, and all stay.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs
    whole = docs.select(F.struct("*").alias("_document"), "text")
    return language_id.identify_language(whole, model).where(~F.col("lang_rejected")).select("_document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near copies, repeated rows among them, keep the first row.

    Rows are told apart by a number of their own, so texts that share an id are judged each by itself.
    """
    row = "row_number"
    while row in docs.columns:
        row += "_"
    numbered = saved(docs.withColumn(row, F.monotonically_increasing_id()), "zstd")
    groups = near_copies.near_copy_groups(numbered, words=5, percent=80, doc_id=row)
    copies = groups.where(F.col("component_id") != F.col(row)).select(row).checkpoint()
    return numbered.join(small_or_shuffled(copies), row, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put the kind of data in place of personal data, and bring the length up to date."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table of documents.

    Each stage's result is written to a new folder in the checkpoint folder and read from there.
    """
    shared = spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{shared}/corpus-{uuid.uuid4().hex}/{name}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
