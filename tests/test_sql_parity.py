"""Jobs compared with their plain SQL statements, run by DuckDB over the same tables."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from strideframe.plans import features, ingest, readings, plain_sql as R, windows

CASES = [
    (readings.scan_readings, R.SCAN_READINGS_SQL),
    (readings.upsert_readings, R.UPSERT_READINGS_SQL),
    (readings.validate_readings, R.VALIDATE_READINGS_SQL),
    (readings.merge_reading_updates, R.MERGE_READING_UPDATES_SQL),
    (readings.duplicate_key_report, R.DUPLICATE_KEY_REPORT_SQL),
    (readings.reading_quality_report, R.READING_QUALITY_REPORT_SQL),
    (readings.label_variant_report, R.LABEL_VARIANT_REPORT_SQL),
    (readings.order_series, R.ORDER_SERIES_SQL),
    (readings.filter_min_samples, R.FILTER_MIN_SAMPLES_SQL),
    (readings.top_users_by_samples, R.TOP_USERS_BY_SAMPLES_SQL),
    (ingest.parse_landing, R.INGEST_LANDING_CSV_SQL),
    (windows.timestamp_deltas, R.TIMESTAMP_DELTAS_SQL),
    (windows.session_intervals, R.SESSION_INTERVALS_SQL),
    (windows.generate_windows, R.GENERATE_WINDOWS_SQL),
    (windows.assign_windows, R.ASSIGN_WINDOWS_SQL),
    (windows.session_summary, R.SESSION_SUMMARY_SQL),
    (windows.gap_length_histogram, R.GAP_LENGTH_HISTOGRAM_SQL),
    (windows.series_catalog, R.SERIES_CATALOG_SQL),
    (features.feature_table, R.FEATURE_TABLE_SQL),
    (features.detect_peaks, R.DETECT_PEAKS_SQL),
    (features.window_reuse_report, R.WINDOW_REUSE_REPORT_SQL),
    (features.anchor_mode_comparison, R.ANCHOR_MODE_COMPARISON_SQL),
    (features.user_activity_matrix, R.USER_ACTIVITY_MATRIX_SQL),
    (features.feature_stats_by_activity, R.FEATURE_STATS_BY_ACTIVITY_SQL),
    (features.export_feature_archive, R.EXPORT_FEATURE_ARCHIVE_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v + 1e-9, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v) + 1e-9, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(raw):
    return sorted(repr(tuple(norm(v) for v in r)) for r in raw)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {path}")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{path}/{f}'")
    return path, con


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path, con = folder
    assert rows(job(spark, path).collect()) == rows(con.execute(sql).fetchall())
