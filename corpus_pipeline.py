"""Clean and pack a document table for training, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables ``labels`` and
``benchmark``, and returns a DataFrame; ``run`` writes each result to the shared folder
and reads it back as the next stage's documents.  All stages but the last keep the
columns ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import with_benchmark_matches
from millrace.llm.lines import drop_shared_lines
from millrace.llm.packing import pack_documents
from millrace.llm.similarity import similar_documents
from millrace.llm.toxicity import train, with_toxicity
from millrace.session import released_shuffles, scratch_path
from millrace.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones calls toxic."""
    model = train(docs, read_table(spark, folder, "labels"))
    return with_toxicity(docs, model, name="_toxicity").where("_toxicity < 0.5").select(COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines found in ten documents or more out of all texts; every document stays."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of least id of each near-duplicate component, and a repeated row once.

    Texts without words have no duplicates, and documents with a null id stay.
    """
    kept = (similar_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")) | F.col("doc_id").isNull())
            .select(F.col("doc_id").alias("_id")).distinct())
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
            .dropDuplicates(["doc_id", "text"]).select(COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    found = with_benchmark_matches(docs, read_table(spark, folder, "benchmark"), name="_matches")
    return found.where(F.size("_matches") == 0).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token sequences of power-of-two length."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; returns the packed sequences."""
    docs, work = read_table(spark, folder, "documents"), scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{work}/{i}.parquet"
        with released_shuffles(spark):
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
