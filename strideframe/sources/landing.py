"""Parsing raw CSV upload lines into typed readings, with a quarantine of the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import csvline

INGEST_COLUMNS = ("file_name", "line_no", "user_id", "activity", "timestamp", "acc_x", "acc_y", "acc_z")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every landing line with its typed fields and ``status``: blank, header, accepted or rejected.

    Rejected lines carry a ``reason``. Each line is classified on its own, so
    the job is a narrow map with no shuffle.
    """
    text = csvline.stripped(F.col("line"))
    d = lines.select("file_name", "line_no", "line", text.alias("_text"))
    d = d.withColumn("_p", csvline.parsed_fields(F.col("_text")))
    d = d.select("file_name", "line_no", "line", "_text", "_p", *csvline.reading_columns(F.col("_p")))
    named = {c: F.col(c) for c in ("user_id", "timestamp", "acc_x", "acc_y", "acc_z")}
    reason = csvline.reject_reason(F.col("_p"), named)
    status = (
        F.when(csvline.is_blank(F.col("_text")), F.lit("blank"))
        .when(csvline.is_header(F.col("_text"), F.col("line_no")), F.lit("header"))
        .when(reason.isNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    d = d.withColumn("status", status).withColumn(
        "reason", F.when(F.col("status") == "rejected", reason)
    )
    return d.drop("_text", "_p")


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed readings with their file name and line number."""
    return classify_lines(lines).filter(F.col("status") == "accepted").select(*INGEST_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank, a header nor a reading, with file, line number and reason."""
    return classify_lines(lines).filter(F.col("status") == "rejected").select(
        "file_name", "line_no", "line", "reason"
    )
