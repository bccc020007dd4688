"""Current versions, validation, merging corrections and the raw-data reports."""

import datetime as dt
import math
import re

from strideframe import params
from strideframe.operators import cleaning, merge, reports
from strideframe.workspace import stored_bytes

NAN = float("nan")
INF = float("inf")
SCHEMA = ("user_id long, activity string, timestamp long, acc_x double, acc_y double, acc_z double, "
          "loaded_at timestamp")
T1 = dt.datetime(2026, 3, 2, 10, 0, 0)
T2 = dt.datetime(2026, 3, 2, 11, 0, 0)


def df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def as_map(frame):
    return {(r.user_id, r.activity, r.timestamp): r for r in frame.collect()}


# Rows in these tests are made up, with deliberate duplicates, NaN and bad labels.


def test_latest_version_wins_and_ties_prefer_larger_axes(spark):
    rows = [
        (1, "Walking", 5, 1.0, 1.0, 1.0, T1),
        (1, "Walking", 5, 2.0, 2.0, 2.0, T2),
        (1, "Walking", 5, 2.0, 2.0, 2.0, T2),
        (1, "Walking", 6, None, 1.0, 1.0, T1),
        (1, "Walking", 6, 0.5, 1.0, 1.0, T1),
        (1, "Walking", 7, NAN, 1.0, 1.0, T1),
        (1, "Walking", 7, 9.0, 1.0, 1.0, T1),
        (1, None, 7, 3.0, 1.0, 1.0, T1),
    ]
    m = as_map(cleaning.upsert_readings(df(spark, rows)))
    assert len(m) == 4
    assert m[(1, "Walking", 5)].acc_x == 2.0
    assert m[(1, "Walking", 6)].acc_x == 0.5
    assert math.isnan(m[(1, "Walking", 7)].acc_x)
    assert m[(1, None, 7)].acc_x == 3.0


def test_upsert_is_idempotent_and_order_free(spark):
    rows = [(1, "Jogging", t % 4, float(t), 0.0, 0.0, T1 if t % 2 else T2) for t in range(12)]
    once = cleaning.upsert_readings(df(spark, rows))
    twice = cleaning.upsert_readings(once)
    shuffled = cleaning.upsert_readings(df(spark, list(reversed(rows))).repartition(3))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())


def test_validation_rejects_labels_and_bad_axes(spark):
    rows = [
        (1, "Walking", 0, 1.0, 1.0, 1.0, T1),
        (1, "walking", 1, 1.0, 1.0, 1.0, T1),
        (1, "Walking ", 2, 1.0, 1.0, 1.0, T1),
        (1, None, 3, 1.0, 1.0, 1.0, T1),
        (1, "Walking", 4, None, 1.0, 1.0, T1),
        (1, "Walking", 5, 1.0, NAN, 1.0, T1),
        (1, "Walking", 6, 1.0, 1.0, -INF, T1),
        (1, "Cycling", 7, 1.0, 1.0, 1.0, T1),
        (1, "Walking", 8, 1.0, 1.0, 1.0, T1),
        (1, "Walking", 8, 1.0, None, 1.0, T2),
    ]
    clean = cleaning.validate_readings(df(spark, rows))
    assert sorted(r.timestamp for r in clean.collect()) == [0]
    assert clean.columns == ["user_id", "activity", "timestamp", "acc_x", "acc_y", "acc_z"]
    counts = {r.reason: r.n_rows for r in cleaning.rejection_counts(df(spark, rows)).collect()}
    assert counts == {"unknown_activity": 3, "null_activity": 1, "null_axis": 2, "nan_axis": 1,
                      "infinite_axis": 1}


def test_quarantine_writes_reasons(spark, scratch):
    rows = [(1, "Walking", 0, 1.0, 1.0, 1.0, T1), (1, "n/a", 1, 1.0, 1.0, 1.0, T1)]
    counts = cleaning.quarantine_rejected(df(spark, rows), f"{scratch}/q").collect()
    assert [(r.reason, r.n_rows) for r in counts] == [("unknown_activity", 1)]


UPD = ("batch_id long, op string, user_id long, activity string, timestamp long, acc_x double, "
       "acc_y double, acc_z double, loaded_at timestamp")


def test_merge_applies_latest_change_not_older_than_base(spark):
    base = df(spark, [
        (1, "Walking", 1, 1.0, 1.0, 1.0, T1),
        (1, "Walking", 2, 1.0, 1.0, 1.0, T2),
        (1, "Walking", 3, 1.0, 1.0, 1.0, T1),
    ])
    updates = spark.createDataFrame([
        (10, "upsert", 1, "Walking", 1, 5.0, 5.0, 5.0, T2),
        (10, " UPSERT", 1, "Walking", 2, 7.0, 7.0, 7.0, T1),
        (11, "delete", 1, "Walking", 3, None, None, None, T2),
        (11, "delete", 1, "Walking", 9, None, None, None, T2),
        (12, "upsert", 1, "Walking", 4, 4.0, 4.0, 4.0, T1),
        (13, "upsert", 1, "Walking", 4, 6.0, 6.0, 6.0, T1),
        (14, "rename", 1, "Walking", 1, 0.0, 0.0, 0.0, T2),
    ], UPD)
    merged = merge.apply_changes(cleaning.upsert_readings(base), updates)
    m = as_map(merged)
    assert sorted(m) == [(1, "Walking", 1), (1, "Walking", 2), (1, "Walking", 4)]
    assert m[(1, "Walking", 1)].acc_x == 5.0
    assert m[(1, "Walking", 2)].acc_x == 1.0
    assert m[(1, "Walking", 4)].acc_x == 6.0
    again = merge.apply_changes(merged, updates)
    assert sorted(again.collect()) == sorted(merged.collect())
    assert [r.op for r in merge.rejected_changes(updates).collect()] == ["rename"]


def test_a_large_batch_reads_the_stored_readings_once(spark, scratch):
    stored = [(1, "Walking", k, 1.0, 1.0, 1.0, T1) for k in range(50)]
    cleaning.upsert_readings(df(spark, [*stored, (1, None, 1, 1.0, 1.0, 1.0, T1)])).write.parquet(scratch + "/stored")
    updates = spark.createDataFrame([
        (10, "upsert", 1, "Walking", 1, 5.0, 5.0, 5.0, T2),
        (10, "delete", 1, "Walking", 2, None, None, None, T2),
        (10, "upsert", 1, None, 1, 7.0, 7.0, 7.0, T2),
    ], UPD)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for changes too large to send to every task
    try:
        merged = merge.apply_changes(spark.read.parquet(scratch + "/stored"), updates)
        values = sorted(r.acc_x for r in merged.collect())
        final = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert final.count("FileScan parquet") == 1
    # A change whose key has a null replaces nothing: it stands beside the stored row.
    assert values == [1.0] * 49 + [5.0, 7.0]


def test_duplicate_key_report_flags(spark):
    rows = [
        (1, "Walking", 1, 1.0, 1.0, 1.0, T1),
        (1, "Walking", 1, 1.0, 1.0, 1.0, T1),
        (1, "Walking", 2, 1.0, 1.0, 1.0, T1),
        (1, "Walking", 2, 2.0, 1.0, 1.0, T2),
        (1, "Walking", 3, 1.0, 1.0, 1.0, T2),
        (1, "Walking", 3, 2.0, 1.0, 1.0, T2),
        (1, "Walking", 4, NAN, None, 1.0, T2),
        (1, "Walking", 4, NAN, None, 1.0, T2),
        (1, "Walking", 5, 1.0, 1.0, 1.0, T2),
    ]
    m = as_map(reports.duplicate_key_report(df(spark, rows)))
    got = {k[2]: (r.n_rows, r.n_versions, r.conflicting, r.same_instant) for k, r in m.items()}
    assert got == {1: (2, 1, False, False), 2: (2, 2, True, False), 3: (2, 2, True, True),
                   4: (2, 1, False, False)}


def test_quality_report_counts(spark):
    late = dt.datetime(1970, 1, 3)
    rows = [
        (1, "Walking", 0, 1.0, 1.0, 1.0, late),
        (1, "Walking", 1, 1.0, 1.0, 1.0, late),
        (1, "Walking", 1, 1.0, 1.0, 1.0, late),
        (1, "Walking", 2, NAN, 1.0, 1.0, dt.datetime(1970, 1, 1)),
        (1, "Walking", 2, 2.0, 1.0, 1.0, dt.datetime(1970, 1, 1)),
    ]
    r = reports.reading_quality_report(df(spark, rows)).collect()[0]
    assert (r.n_rows, r.n_exact_dups, r.n_dup_keys, r.n_bad_axis, r.n_zero_ts, r.known_label, r.n_late) == \
        (5, 1, 2, 1, 1, True, 2)


def test_label_variants_fold_case_and_space(spark):
    rows = [(u, a, u, 1.0, 1.0, 1.0, T1) for u, a in
            [(1, " walking\t"), (2, " walking\t"), (3, "JOGGING"), (4, "Cycling"), (5, None), (6, "Walking")]]
    m = {r.activity: (r.n_rows, r.n_users, r.matches)
         for r in reports.label_variant_report(df(spark, rows)).collect()}
    assert m == {" walking\t": (2, 2, "Walking"), "JOGGING": (1, 1, "Jogging"), "Cycling": (1, 1, None),
                 None: (1, 1, None)}


def test_current_versions_are_partitioned_for_sessions(spark):
    rows = [(1, "Walking", t, 1.0, 1.0, 1.0, T1) for t in range(10)]
    plan = cleaning.clean_readings_chunked(df(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(user_id#\d+L?, activity#\d+, _chunk#", plan)


def test_large_inputs_are_cut_into_sessions_by_more_tasks(spark, tmp_path, monkeypatch):
    """The number of tasks follows the size of the files, so that a task's share stays the same."""
    rows = df(spark, [(u, "Walking", t, 1.0 * t, 1.0, 1.0, T1) for u in range(4) for t in range(300)])
    small, large = str(tmp_path / "small table"), str(tmp_path / "large")
    rows.coalesce(1).write.parquet(small)
    for user in range(0, 12, 4):
        rows.withColumn("user_id", rows.user_id + user).coalesce(1).write.mode("append").parquet(large)
    sizes = [stored_bytes(spark.read.parquet(p)) for p in (small, large)]
    assert 0 < sizes[0] and abs(sizes[1] - 3 * sizes[0]) < sizes[0] / 5 and stored_bytes(rows) == 0
    monkeypatch.setattr(params, "LARGE_INPUT_BYTES", sizes[0] // 2)
    monkeypatch.setattr(params, "TASK_INPUT_BYTES", sizes[0] // 10)
    tasks = [cleaning.clean_readings_chunked(spark.read.parquet(p)).rdd.getNumPartitions() for p in (small, large)]
    assert 10 <= tasks[0] <= 11 and 27 <= tasks[1] <= 33


def test_merge_job_reruns_apply_nothing_twice(spark, scratch):
    from strideframe.plans.readings import merge_updates

    base = df(spark, [(1, "Walking", 1, 1.0, 1.0, 1.0, T1), (1, "Walking", 2, 1.0, 1.0, 1.0, T1)])
    first = spark.createDataFrame([(1, "upsert", 1, "Walking", 1, 5.0, 5.0, 5.0, T2)], UPD)
    second = spark.createDataFrame([(2, "delete", 1, "Walking", 2, None, None, None, T2)], UPD)
    state = f"{scratch}/state"
    a = sorted(merge_updates(base, first, state).collect())
    assert [r.acc_x for r in a] == [5.0, 1.0]
    assert sorted(merge_updates(base, first, state).collect()) == a
    both = first.unionByName(second)
    b = sorted(merge_updates(base, both, state).collect())
    assert [(r.timestamp, r.acc_x) for r in b] == [(1, 5.0)]
    assert sorted(merge_updates(base, both, state).collect()) == b
    ledger = spark.read.parquet(f"{state}/applied").collect()
    assert sorted((r.batch_id, r.version) for r in ledger) == [(1, 1), (2, 2)]


def test_validation_sets_rejected_rows_aside_and_counts_them(spark, scratch):
    from strideframe.plans.readings import validate_readings

    rows = [(1, "Walking", 0, 1.0, 1.0, 1.0, T1), (1, "n/a", 1, 1.0, 1.0, 1.0, T1), (1, None, 1, 1.0, 1.0, 1.0, T1),
            (1, "Walking", 2, 1.0, 1.0, 1.0, T1), (1, "Walking", 2, NAN, 1.0, 1.0, T2)]
    df(spark, rows).write.parquet(f"{scratch}/t/readings.parquet")
    clean = validate_readings(spark, f"{scratch}/t", f"{scratch}/validated")
    assert [(r.activity, r.timestamp) for r in clean.collect()] == [("Walking", 0)]
    reasons = {"unknown_activity": 1, "null_activity": 1, "nan_axis": 1}
    aside = spark.read.parquet(f"{scratch}/validated/versions/rejected=true").collect()
    assert sorted(r.reason for r in aside) == sorted(reasons)
    counts = spark.read.parquet(f"{scratch}/validated/rejection_counts").collect()
    assert {r.reason: r.n_rows for r in counts} == reasons


def test_validate_job_writes_clean_and_quarantine(spark, scratch):
    from strideframe.plans.readings import validate_readings_job

    rows = [(1, "Walking", 0, 1.0, 1.0, 1.0, T1), (1, "n/a", 1, 1.0, 1.0, 1.0, T1),
            (1, "Walking", 2, NAN, 1.0, 1.0, T1), (1, "Walking", 2, NAN, 1.0, 1.0, T1)]
    tables = f"{scratch}/tables"
    df(spark, rows).write.parquet(f"{tables}/readings.parquet")
    counts = validate_readings_job(spark, tables, f"{scratch}/clean", f"{scratch}/quarantine")
    assert {r.reason: r.n_rows for r in counts.collect()} == {"unknown_activity": 1, "nan_axis": 1}
    clean = spark.read.parquet(f"{scratch}/clean")
    assert [(r.activity, r.timestamp) for r in clean.collect()] == [("Walking", 0)]
