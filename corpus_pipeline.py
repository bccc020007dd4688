"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the one
before it kept. ``run`` writes what a stage returns as Parquet in the shared folder
and reads it again for the next. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideframe.llm import decontaminate, line_dedup, near_dup, packing, quality
from strideframe.llm.shared import TEXTS_AT_A_TIME, written
from strideframe.sources.tables import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; cutoffs come from the labelled documents among them."""
    scores = written(quality.quality_scores(docs), "quality")
    return quality.judge_quality(scores, table(spark, tables_dir, "labels")).where("kept").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which less than a quarter is left.

    What little is left of a copy says nothing by itself and would pass for a document of its
    own in later stages. ``n_chars`` follows the text.
    """
    left = line_dedup.drop_repeated_lines(docs)
    whole = (F.col("n_dropped") == 0) | (4 * F.length(F.trim("text")) >= F.length("doc.text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return left.where(whole).select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    copies = near_dup.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_items(docs, table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    leaks = written(leaks, "leaks", TEXTS_AT_A_TIME)
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack what is left into sequences of at most 2048 tokens, a row for each piece with its ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed pieces."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"), TEXTS_AT_A_TIME)
    return docs
