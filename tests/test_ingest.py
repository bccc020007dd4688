"""Parsing uploaded CSV lines, CSV round trips and rerun safety of the ingest job."""

import pytest

from strideframe.plans.ingest import ingest_lines
from strideframe.sources import csv_files, landing

GOOD = "7,Walking,1772409776084695842,0.5,-1.25e1,9.81"


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


# The upload lines below are made up for the test; many are deliberately malformed.
@pytest.mark.parametrize(
    "line, expected",
    [
        (GOOD, (7, "Walking", 1772409776084695842, 0.5, -12.5, 9.81)),
        (GOOD + ";", (7, "Walking", 1772409776084695842, 0.5, -12.5, 9.81)),
        (GOOD + "\r", (7, "Walking", 1772409776084695842, 0.5, -12.5, 9.81)),
        (GOOD + ";\r", (7, "Walking", 1772409776084695842, 0.5, -12.5, 9.81)),
        ("7, Walking , 12 ,1, 2 ,3", (7, "Walking", 12, 1.0, 2.0, 3.0)),
        ('7,"Jogging",12,1,2,3', (7, "Jogging", 12, 1.0, 2.0, 3.0)),
        ("+7,walking\t,-12,.5,5.,+3E-2", (7, "walking\t", -12, 0.5, 5.0, 0.03)),
        ("7,Walking,1.2e18,1,2,3", None),
        ("7,Walking,12,NaN,2,3", None),
        ("7,Walking,12,Infinity,2,3", None),
        ("7,Walking,12,,2,3", None),
        ("7,Walking,12,1,2", None),
        ("7,Walking,12,1,2,3,4", None),
        ("7,Walking,12,1..0,2,3", None),
        ("x7,Walking,12,1,2,3", None),
        ("99999999999999999999,Walking,12,1,2,3", None),
        ("# " + "junk " * 300, None),
    ],
)
def test_line_parsing(spark, line, expected):
    df = lines(spark, [("f.csv", 2, line)])
    acc = [tuple(r)[2:] for r in landing.parse_landing_lines(df).collect()]
    rej = landing.rejected_lines(df).collect()
    if expected is None:
        assert acc == [] and len(rej) == 1 and rej[0].reason
    else:
        assert acc == [expected] and rej == []


def test_headers_bom_and_blank_lines(spark):
    df = lines(spark, [
        ("a.csv", 1, "\ufeffUSER_ID,Activity,timestamp,acc_x,acc_y,acc_z"),
        ("a.csv", 2, GOOD),
        ("a.csv", 3, ""),
        ("a.csv", 4, "\r"),
        ("a.csv", 5, "user_id,activity,timestamp,acc_x,acc_y,acc_z"),
        ("b.csv", 1, "\ufeff" + GOOD),
    ])
    status = {(r.file_name, r.line_no): r.status for r in landing.classify_lines(df).collect()}
    assert status == {("a.csv", 1): "header", ("a.csv", 2): "accepted", ("a.csv", 3): "blank",
                      ("a.csv", 4): "blank", ("a.csv", 5): "rejected", ("b.csv", 1): "accepted"}


def test_rerun_skips_ingested_files(spark, scratch):
    df = lines(spark, [("a.csv", 1, GOOD), ("a.csv", 2, "bad"), ("b.csv", 1, GOOD)])
    paths = (f"{scratch}/readings", f"{scratch}/quarantine", f"{scratch}/ledger")
    assert ingest_lines(df, *paths).count() == 2
    assert ingest_lines(df, *paths).count() == 0
    stored = spark.read.parquet(paths[0])
    assert stored.count() == 2
    assert spark.read.parquet(paths[1]).count() == 1


def test_readings_csv_round_trip(spark, scratch):
    # Labels with spaces, tabs, commas and quotes are made up to exercise quoting.
    rows = [(1, " Walking", 5, 0.1, -2.5e-7, 19.6), (2, "a,b", 6, 1.0, 2.0, 3.0), (3, 'say "hi"\t', 7, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, csv_files.READING_SCHEMA)
    csv_files.write_readings_csv(df, f"{scratch}/csv")
    back = csv_files.load_csv_readings(spark, f"{scratch}/csv", f"{scratch}/table")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_malformed_csv_fails_the_load(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as fh:
        fh.write("user_id,activity,timestamp,acc_x,acc_y,acc_z\n1,Walking,5,not-a-number,2,3\n")
    with pytest.raises(Exception):
        csv_files.load_csv_readings(spark, path, f"{scratch}/table").collect()


def test_delimited_layouts(spark, scratch):
    for name, text in (("xyz", "1.5,2,3\n"), ("ty", "10,2.5\n"), ("t", "10\n")):
        with open(f"{scratch}/{name}.csv", "w") as fh:
            fh.write(text)
    got = [tuple(csv_files.read_delimited(spark, f"{scratch}/{n}.csv", n).collect()[0]) for n in ("xyz", "ty", "t")]
    assert got == [("xyz", None, 1.5, 2.0, 3.0), ("ty", 10, None, 2.5, None), ("t", 10, None, None, None)]


def test_feature_archive_round_trip(spark, scratch):
    from strideframe.sources.tables import FEATURE_COLUMNS

    vals = [0.1 + 0.2, 1e-300, 123456789.123456789, 2.0 / 3.0] + [float(i) / 7 for i in range(7)]
    row = (1, "Walking", 0, 3, 1772409776084695842, *vals, 0.0)
    df = spark.createDataFrame([row], csv_files.FEATURE_SCHEMA)
    csv_files.write_feature_csv(df, f"{scratch}/arch")
    back = csv_files.read_feature_csv(spark, f"{scratch}/arch").collect()
    assert [tuple(r) for r in back] == [row]
    with pytest.raises(FileExistsError):
        csv_files.write_feature_csv(df, f"{scratch}/arch")
    assert len(FEATURE_COLUMNS) == 11
