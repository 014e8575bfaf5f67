"""The corpus operators applied to a folder of landed tables.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns one
row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import decontamination, language_model, license_scan, packing, passages, personal_data, quality, simhash, token_alignment, toxicity, turn_repair


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(parts: int, part: int) -> Column:
    """Whether a document belongs to one of ``parts`` folds, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.FactorisationMachine:
    """Learns the quality labels from two of three folds."""
    return quality.train(documents, labels.where(~in_fold(3, 1)).selectExpr("doc_id", "quality as label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, and whether its label was held out from the model."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(documents, quality_model(documents, table(spark, tables_dir, "labels")))
    score = F.col("quality_score")
    return scored.select("doc_id", in_fold(3, 1).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document by models of six of seven folds."""
    documents = table(spark, tables_dir, "documents")
    scored = language_model.score_texts(documents, ~in_fold(7, 2))
    return scored.select("doc_id", in_fold(7, 2).alias("held_out"), *scored.columns[1:])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near copies."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = decontamination.find_windows(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages of 35 words or more that occur elsewhere too."""
    kept = passages.remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_scan.license_summary(license_scan.scan_licenses(table(spark, tables_dir, "documents")))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all spans."""
    return personal_data.personal_data_summary(personal_data.find_personal_data(table(spark, tables_dir, "documents")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096: one row per piece of a document."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, and whether its label was held out from the model."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~in_fold(3, 1)).selectExpr("doc_id", "toxic as label")
    scored = toxicity.score_toxicity(documents, toxicity.train(documents, labels))
    score = F.col("toxicity")
    return scored.select("doc_id", in_fold(3, 1).alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation, with a hash of what it leaves (none: of the empty text)."""
    found = turn_repair.repair_conversations(conversations)
    hashes = turn_repair.conversation_hashes(found.turns).withColumnRenamed("conv_id", "whose")
    summary = found.summary.join(hashes, F.col("conv_id").eqNullSafe(F.col("whose")), "left").drop("whose")
    return summary.withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256")


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of one of word pieces align in each document."""
    documents = table(spark, tables_dir, "documents")
    return token_alignment.score_alignments(documents, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
