"""Each text operator applied to a whole table of a folder: ``f(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideframe.llm import (
    chat_format,
    conversation_repair,
    decontaminate,
    html_text,
    line_dedup,
    near_dup,
    packing,
    phrases,
    pii,
    quality,
    repeated_text,
    url_filter,
)
from strideframe.llm.shared import written
from strideframe.sources.tables import table


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict on every document, with cutoffs certified for each language."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    scores = quality.quality_scores(docs).withColumn("doc", F.col("doc").dropFields("text"))
    judged = quality.judge_quality(written(scores, "quality"), table(spark, tables_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc.doc_id", *counts, "base_failed", "kept")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when lines of earlier documents are removed."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    return line_dedup.drop_repeated_lines(docs).select("doc.doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens in sequences of at most 2048, a row for each piece; ids by the 50k byte-level BPE."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(table(spark, tables_dir, "documents"), path, end_id=1).drop("token_ids")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates by five-word shingles and whether it is the one to keep."""
    return near_dup.near_duplicates(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontaminate.find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict for every page's URL."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages")).select("page_id", "judged.*")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract_text(table(spark, tables_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and all places of personal data in every document."""
    found = pii.find_personal_data(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, pii.PATTERNS),
        F.sha2(F.encode(pii.span_list(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
        pii.span_list(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that earlier documents hold."""
    left = repeated_text.drop_repeated_text(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("bytes", 256).alias("kept_sha256"))


def _digest(text: Column | str) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns and trained-on text back from the result, as digests and lengths."""
    done = chat_format.format_conversations(turns).withColumn("read", chat_format.read_turns(F.col("formatted")))
    said = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat_format.unescape(s["text"]))
    done = done.withColumn("loss_text", F.array_join(loss, ""))
    return done.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        _digest(F.array_join(said, "")).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        _digest("loss_text").alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def repaired_conversations(rows: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cost and audit of the repair of every conversation in ``conv_ids``, with a digest of what is left.

    An id without rows counts no faults and has an empty repair.
    """
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    found = conversation_repair.repair_conversations(rows).withColumn("repaired_sha256", _digest(F.array_join(turns, "\n"))).drop("turns")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (
        conv_ids.select(F.col("conv_id").alias("id"))
        .distinct()
        .join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
        .select(
            F.col("id").alias("conv_id"),
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", _digest(F.lit(""))).alias("repaired_sha256"),
        )
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language of the documents."""
    return phrases.collocations(table(spark, tables_dir, "documents"))
