"""Removal of subjects who withdraw their consent from every stored table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import csvline
from ..sources.tables import table
from ..workspace import new_dir

#: Tables that name the subject in ``user_id``.
SUBJECT_TABLES = ("readings", "reading_updates", "live_readings", "live_labels", "feature_rows")


def without_subjects(rows: DataFrame, user_ids: Iterable[int]) -> DataFrame:
    """All rows but those of the given subjects; rows without a subject stay."""
    return rows.filter(~F.coalesce(F.col("user_id").isin(*user_ids), F.lit(False)))


def lines_without_subjects(lines: DataFrame, user_ids: Iterable[int]) -> DataFrame:
    """Upload lines but those whose first field is one of the subjects, even if the rest is invalid.

    Where a file loses lines and names no other subject, the rest of it (headers, junk) goes
    too. Files are judged by one small row each, joined back only for those that lose lines.
    """
    subject = csvline.reading_columns(csvline.parsed_fields(csvline.stripped(F.col("line"))))[0]
    rows = lines.select(F.struct(*lines.columns).alias("_row"), "file_name", subject.alias("_subject"))
    rows = rows.withColumn("_gone", F.coalesce(F.col("_subject").isin(*user_ids), F.lit(False)))
    emptied = (
        rows.groupBy("file_name")
        .agg(F.max("_gone").alias("_loses"), F.max(F.col("_subject").isNotNull() & ~F.col("_gone")).alias("_names_others"))
        .filter(F.col("_loses") & ~F.col("_names_others"))
    )
    return rows.filter(~F.col("_gone")).join(emptied, "file_name", "left_anti").select("_row.*")


def erase_subjects(spark: SparkSession, tables_dir: str, user_ids: Iterable[int], out_dir: str | None = None) -> DataFrame:
    """Write every table that holds personal readings anew without the given subjects; count what went and stayed.

    The new tables lie in ``out_dir`` under their old names, as a folder that every other job
    can read. The source folder is left as it is, so that a stopped run can be repeated;
    delete it once the new one is in use. An existing target table is an error.
    """
    base, user_ids = (out_dir or new_dir(spark, "erased")).rstrip("/"), list(user_ids)
    found = []
    for name in (*SUBJECT_TABLES, "landing_lines"):
        rows = table(spark, tables_dir, name)
        kept = (lines_without_subjects if name == "landing_lines" else without_subjects)(rows, user_ids)
        kept.write.parquet(f"{base}/{name}.parquet")
        n_kept = table(spark, base, name).count()
        found.append((name, rows.count() - n_kept, n_kept))
    return spark.createDataFrame(found, "table_name string, n_erased long, n_kept long")
