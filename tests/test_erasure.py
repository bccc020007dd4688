"""Erasing subjects from a folder of small tables made up for the test."""

from strideframe.__main__ import parameter
from strideframe.plans.erasure import SUBJECT_TABLES, erase_subjects

LINES = {
    "only-7": ["user_id,activity,timestamp,acc_x,acc_y,acc_z", "7,Walking,1,1,1,1", "junk", ""],
    "mixed": ["header", "+7 ;", "8,bad", "junk"],
    "others": ["77,Walking,1,1,1,1", "x7,Walking,1,1,1,1", " 7.0,Walking,1,1,1,1"],
    "odd": ["﻿ 007 ,Walking", "99999999999999999999,Walking", ",7"],
    "no-subject": ["junk"],
}


def test_a_subject_leaves_every_table(spark, tmp_path):
    source, first, second = (str(tmp_path / n) for n in ("source", "first", "second"))
    people = spark.createDataFrame([(7, "a"), (7, "a"), (8, None), (None, "b"), (77, "c")], "user_id long, other string")
    for name in SUBJECT_TABLES:
        people.write.parquet(f"{source}/{name}.parquet")
    lines = [(f, k + 1, x) for f, texts in LINES.items() for k, x in enumerate(texts)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{source}/landing_lines.parquet")
    counts = lambda df: {r["table_name"]: (r["n_erased"], r["n_kept"]) for r in df.collect()}
    found = counts(erase_subjects(spark, source, [7, 12345], first))
    # The whole files of subject 7 alone go, and one line of the mixed one.
    assert found == {**dict.fromkeys(SUBJECT_TABLES, (2, 3)), "landing_lines": (4 + 1 + 3, 3 + 3 + 1)}
    left = {(r["file_name"], r["line_no"]) for r in spark.read.parquet(f"{first}/landing_lines.parquet").collect()}
    assert left == {("mixed", 1), ("mixed", 3), ("mixed", 4), ("others", 1), ("others", 2), ("others", 3), ("no-subject", 1)}
    kept = spark.read.parquet(f"{first}/readings.parquet")
    assert kept.columns == people.columns and sorted(map(str, kept.collect())) == sorted(map(str, people.collect()[2:]))
    again = counts(erase_subjects(spark, first, {7}, second))
    assert all(v[0] == 0 for v in again.values()) and {k: v[1] for k, v in again.items()} == {k: v[1] for k, v in found.items()}


def test_job_parameters_from_the_command_line():
    given = ["gap=500", "user_ids=[7]", "activity=Walking", "since=2026-04-01 00:00:00", "source=a=b"]
    assert dict(map(parameter, given)) == {
        "gap": 500, "user_ids": [7], "activity": "Walking", "since": "2026-04-01 00:00:00", "source": "a=b",
    }
