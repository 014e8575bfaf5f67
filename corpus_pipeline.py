"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the
last return the documents' own columns.  ``run`` writes every stage's result to the
session's shared folder and reads it back for the next, so a failure costs one
stage at most.  Ids of documents must be unique and not null.

Null and empty texts are scored for quality like any others; those that stay count as
near copies of each other, and the one kept is packed as a mere end mark.  Texts of any
length are read whole.  Further columns are kept, whatever their names.  Without
documents, every stage returns its columns and no rows.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import decontamination, packing, personal_data, quality, queries, simhash
from cardledger.llm.components import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier takes for poor ones."""
    model = queries.quality_model(docs, queries.table(spark, tables_dir, "labels"))
    score = f"score_{uuid4().hex}"  # new beside any columns of the documents
    return quality.score_quality(docs, model, score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    first = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents that repeat ten words in a row of a benchmark item."""
    found = decontamination.find_windows(docs, queries.table(spark, tables_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts a label in the place of personal data, and brings ``n_chars`` up to date."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096, one row per piece."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
