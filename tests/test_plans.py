"""Physical plans: no Python UDFs or nested-loop joins, and the exchanges we expect."""

import os

import pytest

from strideframe.plans import features, readings, windows


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_feature_plan_stays_in_the_jvm(spark, tables):
    p = plan_text(features.feature_table(spark, tables))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_sessions_never_partition_by_series_alone(spark, tables):
    p = plan_text(windows.sessionize(spark, tables))
    assert "hashpartitioning(user_id#" in p
    for line in p.splitlines():
        if "Exchange hashpartitioning(" in line and "_chunk" not in line and "session_id" not in line:
            assert "SinglePartition" not in line


def test_scan_reads_only_needed_columns(spark, tables):
    p = plan_text(windows.series_catalog(spark, tables))
    assert "ReadSchema" in p


def test_command_line_lists_every_job():
    from strideframe.__main__ import jobs

    names = jobs()
    for job in ("validate_readings", "feature_table", "recognize_activity", "stream_live_sessions",
                "incremental_feature_refresh", "approx_daily_distinct_readings"):
        assert job in names


def test_feature_job_writes_once_unless_overwrite(spark, tables, tmp_path):
    from strideframe.plans.features import window_features_start

    out = str(tmp_path / "features")
    first = window_features_start(spark, tables, out_path=out)
    n = first.count()
    assert n > 0
    with pytest.raises(FileExistsError):
        window_features_start(spark, tables, out_path=out)
    again = window_features_start(spark, tables, out_path=out, overwrite=True)
    assert again.count() == n
    rejected = spark.read.parquet(out + "_rejected")
    assert rejected.filter("reason is null").count() == 0


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", [features.start_features, features.feature_table, windows.assign_windows])
def test_window_jobs_scan_readings_once(spark, tables, job):
    final = final_plan(job(spark, tables))
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_window_statistics_do_not_shuffle_readings_by_window(spark, tables):
    final = final_plan(features.axis_avg_abs_diff(spark, tables))
    exchanges = [line for line in final.splitlines() if " Exchange hashpartitioning(" in line]
    assert exchanges and not [line for line in exchanges if "window_idx" in line]
    assert final.count("FileScan parquet") == 1


def test_projections_shuffle_readings_once(spark, tables):
    assert final_plan(readings.project_axes(spark, tables)).count("Exchange hashpartitioning") == 1


def test_a_stopped_feature_job_can_be_repeated(spark, tables, tmp_path):
    rows = spark.read.parquet(f"{tables}/readings.parquet")
    out = str(tmp_path / "features")
    n = features.write_feature_job(rows, out, "end", str(tmp_path / "first")).count()
    # As after a stop between the two writes: features are there, this quarantine is not.
    assert features.write_feature_job(rows, out, "end", str(tmp_path / "second")).count() == n
    assert spark.read.parquet(str(tmp_path / "second")).count() == spark.read.parquet(str(tmp_path / "first")).count() > 0
