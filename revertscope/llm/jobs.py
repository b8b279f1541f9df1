"""One job per corpus operator: reads its tables from a folder, returns one row per result.

Every function takes ``(spark, base_dir)``. Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revertscope.llm import (
    best_fit,
    byte_bpe,
    byte_ppm,
    language_id,
    manifest,
    packing,
    personal_data,
    phrases,
    quality_model,
    quality_rules,
)
from revertscope.llm.frames import fold, saved
from revertscope.llm.near_copies import near_copy_groups

#: About how many labelled documents the quality model is fitted to.
QUALITY_SAMPLE = 20_000


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that each document is of good quality, learned from the labels outside fold 0 of 5."""
    documents = _documents(spark, base_dir)
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(
        F.col("quality").isNotNull() & (fold(F.col("doc_id"), 5) != 0)
    )
    share = int(1e6 * QUALITY_SAMPLE / max(labels.count(), 1))
    # At most about QUALITY_SAMPLE pairs of numbers, whatever the size of the labels.
    sample = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).select("doc_id", "quality"))
    model = quality_model.fit_quality_model(documents.select("doc_id", "text", "n_chars").join(sample, "doc_id"), metadata=["n_chars"])
    scored = quality_model.score_quality(documents, model, metadata=["n_chars"])
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from the documents outside fold 0 of 5."""
    documents = _documents(spark, base_dir).select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language_id.fit_language_model(documents.where(~held_out))
    return language_id.identify_language(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected")
    )


def document_language_model_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """log10 chance of each document under a byte model of the documents outside fold 2 of 7."""
    documents = _documents(spark, base_dir).select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 7) == 2
    counts = byte_ppm.count_tokens(documents.where(~held_out)).checkpoint()
    grams = saved(byte_ppm.count_grams(documents.where(~held_out)))
    scored = byte_ppm.score_texts(documents, counts, grams)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.pack_documents(_documents(spark, base_dir), file.read())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def byte_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document and their decoding, as digests."""
    return byte_bpe.round_trip_digests(_documents(spark, base_dir), byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken")))


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of each document and whether it is kept, by its own failures and its host's."""
    documents = _documents(spark, base_dir).select("doc_id", "source", "text")
    measured = quality_rules.measure(documents).drop("text").checkpoint()
    return quality_rules.judge(measured, quality_rules.host_rates(measured)).drop("source", "n_lines")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts, all spans as text, and a digest of those of the four main kinds."""
    found = personal_data.find_personal_data(_documents(spark, base_dir).select("doc_id", "text"), to="found").drop("text")
    main = [kind.name for kind in personal_data.KINDS[:4]]
    of = lambda kind: lambda x: x["kind"] == kind
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(F.filter("found", of(kind))).cast("long").alias(f"n_{kind}") for kind in main),
        F.sha2(listed(F.filter("found", lambda x: x["place"] < len(main))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % common four-word shingles."""
    return near_copy_groups(_documents(spark, base_dir).select("doc_id", "text"), words=4, percent=85)


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two to four words in each language."""
    return phrases.top_phrases(phrases.mine_phrases(_documents(spark, base_dir)))


def merkle_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's leaf, its proof's digest and the root that follows from it.

    As a trial of tampering, every fifth document by CRC-32 of its id is checked with the capitals A-Z of its text in lower case.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    kept = ["doc_id", "source", "lang", "n_chars"]
    leaf = lambda text: manifest.leaf_digest(*map(F.col, kept), text)
    altered = F.when(fold(F.col("doc_id"), 5) == 0, leaf(F.translate("text", letters, letters.lower())))
    rows = _documents(spark, base_dir).select("doc_id", "source", leaf(F.col("text")).alias("leaf"), altered.alias("altered"))
    proven = manifest.prove_rows(rows)
    folded = manifest.fold(F.coalesce("columns.altered", "leaf"), F.col("path"))
    checked = proven.select("columns.doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def best_fit_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed whole into as few sequences of 4096 tokens as possible, with a checksum of each piece's ids."""
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = best_fit.pack_whole_documents(_documents(spark, base_dir), file.read())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
