"""Plain SQL statements of what the readings jobs return, for checking them with DuckDB.

Each statement runs over views named after the tables (``readings``,
``feature_rows``, ...). They use the simple formulation, one window per whole
series, which is fine on one machine for test data and states the meaning
of a job without its distributed layout.
"""

from __future__ import annotations

from ..functions.labels import ACTIVITIES, ACTIVITY_CODES
from .. import params

_LABELS = ", ".join(f"'{a}'" for a in ACTIVITIES)
_CODE = "CAST(CASE " + " ".join(f"WHEN activity = '{a}' THEN {c}" for a, c in ACTIVITY_CODES.items()) + \
    " ELSE 0.0 END AS DOUBLE)"

# Current version per key, then valid rows only.
CLEAN_READINGS_CTE = f"""
dedup AS (
  SELECT DISTINCT user_id, activity, timestamp, acc_x, acc_y, acc_z, loaded_at FROM readings
), versions AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, activity, timestamp
     ORDER BY loaded_at DESC, acc_x DESC NULLS LAST, acc_y DESC NULLS LAST, acc_z DESC NULLS LAST) AS rn
  FROM dedup
), clean AS (
  SELECT user_id, activity, timestamp, acc_x, acc_y, acc_z FROM versions
  WHERE rn = 1 AND activity IN ({_LABELS})
    AND isfinite(acc_x) AND isfinite(acc_y) AND isfinite(acc_z)
)"""

# Sessions per series, their bounds, and series sizes.
SEGMENTS_CTE = CLEAN_READINGS_CTE + f""",
lagged AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY user_id, activity ORDER BY timestamp) AS prev_ts FROM clean
), seg AS (
  SELECT *, CAST(sum(CASE WHEN timestamp - prev_ts > {params.GAP_NS} THEN 1 ELSE 0 END)
     OVER (PARTITION BY user_id, activity ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_id
  FROM lagged
), sessions AS (
  SELECT user_id, activity, session_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts,
         count(*) AS n_readings,
         CAST((max(timestamp) - min(timestamp)) // {params.WINDOW_NS} AS INTEGER) AS n_windows
  FROM seg GROUP BY user_id, activity, session_id
), series_size AS (
  SELECT user_id, activity, count(*) AS series_readings FROM clean GROUP BY user_id, activity
)"""

# Readings in their windows under both anchorings.
ASSIGNED_CTE = SEGMENTS_CTE + f""",
start_assigned AS (
  SELECT 'start' AS anchor, s.user_id, s.activity, s.session_id,
         CAST((s.timestamp - b.start_ts) // {params.WINDOW_NS} AS INTEGER) AS window_idx,
         b.start_ts + ((s.timestamp - b.start_ts) // {params.WINDOW_NS}) * {params.WINDOW_NS} AS window_lo,
         s.timestamp, s.acc_x, s.acc_y, s.acc_z
  FROM seg s JOIN sessions b USING (user_id, activity, session_id)
  WHERE (s.timestamp - b.start_ts) // {params.WINDOW_NS} < b.n_windows
), end_windows AS (
  SELECT user_id, activity, session_id, CAST(j AS INTEGER) AS window_idx,
         end_ts + (j - 1) * {params.WINDOW_NS} AS window_lo, end_ts + j * {params.WINDOW_NS} AS window_hi
  FROM (SELECT *, unnest(range(n_windows)) AS j FROM sessions WHERE n_windows > 0)
), end_assigned AS (
  SELECT 'end' AS anchor, w.user_id, w.activity, w.session_id, w.window_idx, w.window_lo,
         c.timestamp, c.acc_x, c.acc_y, c.acc_z
  FROM end_windows w JOIN clean c ON c.user_id = w.user_id AND c.activity = w.activity
   AND c.timestamp > w.window_lo AND c.timestamp < w.window_hi
), assigned AS (
  SELECT * FROM start_assigned UNION ALL SELECT * FROM end_assigned
)"""

# The eleven features of every non-empty window.
FEATURES_CTE = ASSIGNED_CTE + f""",
stats AS (
  SELECT *, avg(acc_x) OVER w AS m_x, avg(acc_y) OVER w AS m_y, avg(acc_z) OVER w AS m_z,
         max(acc_y) OVER w AS y_max
  FROM assigned
  WINDOW w AS (PARTITION BY anchor, user_id, activity, session_id, window_idx)
), features AS (
  SELECT anchor, user_id, activity, session_id, window_idx, window_lo,
    avg(acc_x) AS mean_x, avg(acc_y) AS mean_y, avg(acc_z) AS mean_z,
    coalesce(var_samp(acc_x), 0.0) AS var_x, coalesce(var_samp(acc_y), 0.0) AS var_y,
    coalesce(var_samp(acc_z), 0.0) AS var_z,
    avg(abs(acc_x - m_x)) AS avg_abs_diff_x, avg(abs(acc_y - m_y)) AS avg_abs_diff_y,
    avg(abs(acc_z - m_z)) AS avg_abs_diff_z,
    avg(sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z)) AS resultant,
    max(acc_x) AS max_x, max(acc_y) AS max_y, max(acc_z) AS max_z,
    count(*) AS n_readings,
    count(CASE WHEN trunc(acc_y) > {params.PEAK_RATIO} * y_max THEN 1 END) AS n_peaks,
    CASE WHEN count(CASE WHEN trunc(acc_y) > {params.PEAK_RATIO} * y_max THEN 1 END) > 1
      THEN CAST(max(CASE WHEN trunc(acc_y) > {params.PEAK_RATIO} * y_max THEN timestamp END)
              - min(CASE WHEN trunc(acc_y) > {params.PEAK_RATIO} * y_max THEN timestamp END) AS DOUBLE)
           / (count(CASE WHEN trunc(acc_y) > {params.PEAK_RATIO} * y_max THEN 1 END) - 1)
      ELSE 0.0 END AS avg_peak_interval
  FROM stats GROUP BY anchor, user_id, activity, session_id, window_idx, window_lo
)"""

FEATURE_COLUMNS_SQL = ("mean_x, mean_y, mean_z, var_x, var_y, var_z, avg_abs_diff_x, avg_abs_diff_y, "
                       "avg_abs_diff_z, resultant, avg_peak_interval")

VALIDATE_READINGS_SQL = "WITH " + CLEAN_READINGS_CTE + "\nSELECT * FROM clean"

TIMESTAMP_DELTAS_SQL = "WITH " + SEGMENTS_CTE + """
SELECT user_id, activity, timestamp, prev_ts, timestamp - prev_ts AS delta FROM seg WHERE prev_ts IS NOT NULL"""

DETECT_GAPS_SQL = "WITH " + SEGMENTS_CTE + f"""
SELECT user_id, activity, prev_ts AS gap_start, timestamp AS gap_end FROM seg
WHERE timestamp - prev_ts > {params.GAP_NS}"""

SESSIONIZE_SQL = "WITH " + SEGMENTS_CTE + "\nSELECT user_id, activity, timestamp, session_id FROM seg"

SESSION_INTERVALS_SQL = "WITH " + SEGMENTS_CTE + """
SELECT user_id, activity, session_id, start_ts, end_ts, n_windows, n_readings FROM sessions"""

GENERATE_WINDOWS_SQL = "WITH " + ASSIGNED_CTE + f"""
SELECT 'end' AS anchor, user_id, activity, session_id, window_idx, window_lo, window_hi FROM end_windows
UNION ALL
SELECT 'start', user_id, activity, session_id, CAST(j AS INTEGER), start_ts + j * {params.WINDOW_NS},
       start_ts + (j + 1) * {params.WINDOW_NS}
FROM (SELECT *, unnest(range(n_windows)) AS j FROM sessions WHERE n_windows > 0)"""

ASSIGN_WINDOWS_SQL = "WITH " + ASSIGNED_CTE + """
SELECT anchor, user_id, activity, session_id, window_idx, timestamp, acc_x, acc_y, acc_z FROM assigned"""

WINDOW_COUNTS_SQL = "WITH " + ASSIGNED_CTE + """
SELECT anchor, user_id, activity, session_id, window_idx, count(*) AS n_readings FROM assigned
GROUP BY ALL"""

_WKEY = "anchor, user_id, activity, session_id, window_idx"
AXIS_MEAN_SQL = "WITH " + FEATURES_CTE + f"\nSELECT {_WKEY}, mean_x, mean_y, mean_z FROM features"
AXIS_VARIANCE_SQL = "WITH " + FEATURES_CTE + f"\nSELECT {_WKEY}, var_x, var_y, var_z FROM features"
AXIS_MAX_SQL = "WITH " + FEATURES_CTE + f"\nSELECT {_WKEY}, max_x, max_y, max_z FROM features"
AXIS_AVG_ABS_DIFF_SQL = "WITH " + FEATURES_CTE + \
    f"\nSELECT {_WKEY}, avg_abs_diff_x, avg_abs_diff_y, avg_abs_diff_z FROM features"
AVG_RESULTANT_SQL = "WITH " + FEATURES_CTE + f"\nSELECT {_WKEY}, resultant FROM features"
AVG_PEAK_INTERVAL_SQL = "WITH " + FEATURES_CTE + f"\nSELECT {_WKEY}, n_peaks, avg_peak_interval FROM features"
DETECT_PEAKS_SQL = "WITH " + FEATURES_CTE + f"""
SELECT {_WKEY}, timestamp, acc_y FROM stats WHERE trunc(acc_y) > {params.PEAK_RATIO} * y_max"""

FEATURE_TABLE_SQL = "WITH " + FEATURES_CTE + f"""
SELECT {_WKEY}, window_lo, {FEATURE_COLUMNS_SQL}, {_CODE} AS label
FROM features JOIN series_size USING (user_id, activity)
WHERE series_readings > {params.MIN_SAMPLES}"""

WINDOW_FEATURES_START_SQL = f"""
SELECT user_id, activity, session_id, window_idx, window_lo, {FEATURE_COLUMNS_SQL}, label
FROM ({FEATURE_TABLE_SQL}) WHERE anchor = 'start'"""

WINDOW_FEATURES_END_SQL = f"""
SELECT user_id, activity, session_id, window_idx, window_lo, {FEATURE_COLUMNS_SQL}, label
FROM ({FEATURE_TABLE_SQL}) WHERE anchor = 'end'"""

SCAN_READINGS_SQL = "SELECT user_id, activity, timestamp, acc_x, acc_y, acc_z FROM readings"

UPSERT_READINGS_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT user_id, activity, timestamp, acc_x, acc_y, acc_z, loaded_at FROM versions WHERE rn = 1"""

DUPLICATE_KEY_REPORT_SQL = """
WITH v AS (
  SELECT user_id, activity, timestamp, acc_x, acc_y, acc_z, loaded_at, count(*) AS n
  FROM readings GROUP BY ALL
), k AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY user_id, activity, timestamp) AS kmax FROM v
)
SELECT user_id, activity, timestamp, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions,
  count(DISTINCT (acc_x, acc_y, acc_z)) >= 2 AS conflicting,
  count(DISTINCT CASE WHEN loaded_at = kmax THEN (acc_x, acc_y, acc_z) END) >= 2 AS same_instant
FROM k GROUP BY user_id, activity, timestamp HAVING sum(n) >= 2"""

READING_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT * FROM readings),
d AS (SELECT DISTINCT * FROM r)
SELECT user_id, activity, count(*) AS n_rows,
  count(*) - (SELECT count(*) FROM d WHERE d.user_id = r.user_id AND d.activity IS NOT DISTINCT FROM r.activity)
     AS n_exact_dups,
  count(*) - count(DISTINCT timestamp) AS n_dup_keys,
  count(*) FILTER (WHERE NOT (coalesce(isfinite(acc_x), false) AND coalesce(isfinite(acc_y), false)
                              AND coalesce(isfinite(acc_z), false))) AS n_bad_axis,
  count(*) FILTER (WHERE timestamp = 0) AS n_zero_ts,
  coalesce(activity IN ({_LABELS}), false) AS known_label,
  count(*) FILTER (WHERE timestamp <> 0 AND epoch_us(loaded_at) * 1000 - timestamp > 86400000000000) AS n_late
FROM r GROUP BY user_id, activity"""

LABEL_VARIANT_REPORT_SQL = f"""
SELECT activity, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
  CASE lower(trim(activity, ' \t'))
    {" ".join(f"WHEN '{a.lower()}' THEN '{a}'" for a in ACTIVITIES)} END AS matches
FROM readings WHERE NOT coalesce(activity IN ({_LABELS}), false) GROUP BY activity"""

SELECT_COHORT_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT * FROM clean WHERE user_id BETWEEN 1000 AND 60000"""

SERIES_LOOKUP_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT timestamp, row_number() OVER (ORDER BY timestamp) AS pos FROM clean
WHERE user_id = 7 AND activity = 'Walking'"""

TIME_SLICE_SQL = "WITH " + CLEAN_READINGS_CTE + f""",
s AS (SELECT * FROM clean WHERE user_id = 7 AND activity = 'Walking')
SELECT * FROM s WHERE timestamp > (SELECT min(timestamp) FROM s)
  AND timestamp < (SELECT min(timestamp) FROM s) + {params.WINDOW_NS}"""

SERIES_HEAD_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT *, row_number() OVER (ORDER BY timestamp) AS pos FROM clean
WHERE user_id = 7 AND activity = 'Standing' ORDER BY timestamp LIMIT 10"""

PROJECT_AXES_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT user_id, activity, timestamp, [acc_x, acc_y, acc_z] AS axes FROM clean"""

PROJECT_TIMED_AXIS_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT user_id, activity, timestamp, CAST(trunc(acc_y) AS BIGINT) AS y_trunc FROM clean"""

ORDER_SERIES_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT *, row_number() OVER (PARTITION BY user_id, activity ORDER BY timestamp) AS pos FROM clean"""

SERIES_BOUNDS_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT user_id, activity, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS n_readings
FROM clean GROUP BY user_id, activity"""

FILTER_MIN_SAMPLES_SQL = "WITH " + CLEAN_READINGS_CTE + f"""
SELECT * FROM clean WHERE (user_id, activity) IN (
  SELECT (user_id, activity) FROM clean GROUP BY user_id, activity HAVING count(*) > {params.MIN_SAMPLES})"""

TOP_USERS_BY_SAMPLES_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_readings DESC, user_id) AS INTEGER) AS rank, * FROM (
  SELECT user_id, count(*) AS n_readings, count(DISTINCT activity) AS n_activities FROM clean
  GROUP BY user_id ORDER BY n_readings DESC, user_id LIMIT 10)"""

MERGE_READING_UPDATES_SQL = "WITH " + CLEAN_READINGS_CTE + """,
base AS (SELECT user_id, activity, timestamp, acc_x, acc_y, acc_z, loaded_at FROM versions WHERE rn = 1),
ch AS (
  SELECT *, lower(trim(op)) AS op_n, row_number() OVER (PARTITION BY user_id, activity, timestamp
    ORDER BY loaded_at DESC, batch_id DESC, acc_x DESC NULLS LAST, acc_y DESC NULLS LAST,
             acc_z DESC NULLS LAST) AS rn
  FROM reading_updates WHERE lower(trim(op)) IN ('upsert', 'delete')
), c AS (SELECT * FROM ch WHERE rn = 1),
j AS (
  SELECT coalesce(b.user_id, c.user_id) AS user_id, coalesce(b.activity, c.activity) AS activity,
         coalesce(b.timestamp, c.timestamp) AS timestamp,
         b.acc_x AS bx, b.acc_y AS by_, b.acc_z AS bz, b.loaded_at AS bl, b.user_id IS NOT NULL AS has_b,
         c.acc_x AS cx, c.acc_y AS cy, c.acc_z AS cz, c.loaded_at AS cl, c.op_n,
         c.loaded_at IS NOT NULL AND (b.user_id IS NULL OR c.loaded_at >= b.loaded_at) AS applies
  FROM base b FULL OUTER JOIN c
    ON b.user_id = c.user_id AND b.activity = c.activity AND b.timestamp = c.timestamp
)
SELECT user_id, activity, timestamp,
  CASE WHEN applies THEN cx ELSE bx END AS acc_x, CASE WHEN applies THEN cy ELSE by_ END AS acc_y,
  CASE WHEN applies THEN cz ELSE bz END AS acc_z, CASE WHEN applies THEN cl ELSE bl END AS loaded_at
FROM j WHERE (applies AND op_n = 'upsert') OR (NOT applies AND has_b)"""

ENCODE_LABEL_SQL = f"SELECT DISTINCT activity, {_CODE} AS label FROM readings"

INGEST_LANDING_CSV_SQL = r"""
WITH s AS (
  SELECT file_name, line_no,
    regexp_replace(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ';$', '') AS t
  FROM landing_lines
), f AS (
  SELECT file_name, line_no, t, string_split(t, ',') AS parts FROM s
  WHERE t <> '' AND NOT (line_no = 1 AND lower(t) = 'user_id,activity,timestamp,acc_x,acc_y,acc_z')
), g AS (
  SELECT file_name, line_no, len(parts) AS n,
    regexp_replace(parts[1], '^ +| +$', '', 'g') AS f0, regexp_replace(parts[2], '^ +| +$', '', 'g') AS f1,
    regexp_replace(parts[3], '^ +| +$', '', 'g') AS f2, regexp_replace(parts[4], '^ +| +$', '', 'g') AS f3,
    regexp_replace(parts[5], '^ +| +$', '', 'g') AS f4, regexp_replace(parts[6], '^ +| +$', '', 'g') AS f5
  FROM f
)
SELECT file_name, line_no, CAST(f0 AS BIGINT) AS user_id,
  CASE WHEN length(f1) >= 2 AND f1 LIKE '"%"' THEN f1[2:length(f1) - 1] ELSE f1 END AS activity,
  CAST(f2 AS BIGINT) AS timestamp, CAST(f3 AS DOUBLE) AS acc_x, CAST(f4 AS DOUBLE) AS acc_y,
  CAST(f5 AS DOUBLE) AS acc_z
FROM g
WHERE n = 6 AND regexp_full_match(f0, '[+-]?[0-9]+') AND try_cast(f0 AS BIGINT) IS NOT NULL
  AND regexp_full_match(f2, '[+-]?[0-9]+') AND try_cast(f2 AS BIGINT) IS NOT NULL
  AND regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f4, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f5, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(CAST(f3 AS DOUBLE)) AND isfinite(CAST(f4 AS DOUBLE)) AND isfinite(CAST(f5 AS DOUBLE))"""

LOAD_CSV_READINGS_SQL = f"""
SELECT user_id, activity, timestamp, acc_x, acc_y, acc_z FROM ({INGEST_LANDING_CSV_SQL})"""

READ_DELIMITED_SQL = f"""
WITH i AS ({INGEST_LANDING_CSV_SQL})
SELECT 'xyz' AS layout, CAST(NULL AS BIGINT) AS timestamp, acc_x, acc_y, acc_z FROM i
UNION ALL SELECT 'ty', timestamp, NULL, acc_y, NULL FROM i
UNION ALL SELECT 't', timestamp, NULL, NULL, NULL FROM i"""

SESSION_SUMMARY_SQL = "WITH " + SEGMENTS_CTE + f"""
SELECT user_id, activity, session_id, start_ts, end_ts, n_readings,
  CAST(end_ts - start_ts AS DOUBLE) / 1e9 AS duration_s,
  CASE WHEN n_readings > 1 THEN CAST(end_ts - start_ts AS DOUBLE) / (n_readings - 1) / 1e6 END
    AS mean_interval_ms,
  n_windows
FROM sessions"""

GAP_LENGTH_HISTOGRAM_SQL = "WITH " + SEGMENTS_CTE + f""",
g AS (
  SELECT user_id, activity, timestamp - prev_ts AS len FROM seg WHERE timestamp - prev_ts > {params.GAP_NS}
)
SELECT activity, CASE WHEN len <= 1000000000 THEN 'le_1s' WHEN len <= 60000000000 THEN 'le_1m'
  WHEN len <= 3600000000000 THEN 'le_1h' WHEN len <= 86400000000000 THEN 'le_1d' ELSE 'gt_1d' END AS bin,
  count(*) AS n_gaps, count(DISTINCT user_id) AS n_series
FROM g GROUP BY ALL"""

ACTIVITY_TIME_PER_USER_SQL = "WITH " + SEGMENTS_CTE + """
SELECT user_id, activity, count(*) AS n_sessions, sum(CAST(end_ts - start_ts AS DOUBLE) / 1e9) AS recorded_s,
  CAST(sum(n_windows) AS BIGINT) AS n_windows
FROM sessions GROUP BY user_id, activity"""

SERIES_CATALOG_SQL = "WITH " + SEGMENTS_CTE + f"""
SELECT user_id, activity, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS n_readings,
  CAST(1 + count(*) FILTER (WHERE timestamp - prev_ts > {params.GAP_NS}) AS BIGINT) AS n_sessions,
  count(*) > {params.MIN_SAMPLES} AS kept,
  CAST(max(timestamp) - min(timestamp) AS DOUBLE) / 1e9 AS span_s
FROM seg GROUP BY user_id, activity"""

WINDOW_REUSE_REPORT_SQL = "WITH " + ASSIGNED_CTE + f"""
SELECT user_id, activity, timestamp, count(*) AS n_windows, count(DISTINCT session_id) AS n_sessions
FROM end_assigned JOIN series_size USING (user_id, activity)
WHERE series_readings > {params.MIN_SAMPLES}
GROUP BY user_id, activity, timestamp HAVING count(*) >= 2"""

ANCHOR_MODE_COMPARISON_SQL = "WITH " + ASSIGNED_CTE + f"""
SELECT s.user_id, s.activity,
  (SELECT count(DISTINCT (session_id, window_idx)) FROM end_assigned a
     WHERE a.user_id = s.user_id AND a.activity = s.activity) AS windows_end,
  (SELECT count(DISTINCT (session_id, window_idx)) FROM start_assigned a
     WHERE a.user_id = s.user_id AND a.activity = s.activity) AS windows_start,
  (SELECT count(DISTINCT timestamp) FROM end_assigned a
     WHERE a.user_id = s.user_id AND a.activity = s.activity) AS readings_end,
  (SELECT count(DISTINCT timestamp) FROM start_assigned a
     WHERE a.user_id = s.user_id AND a.activity = s.activity) AS readings_start,
  s.series_readings AS n_readings
FROM series_size s WHERE s.series_readings > {params.MIN_SAMPLES}"""

CLASS_BALANCE_SQL = f"""
WITH f AS ({WINDOW_FEATURES_START_SQL})
SELECT activity, label, count(*) AS n_windows, count(*) / sum(count(*)) OVER () AS share,
  count(DISTINCT user_id) AS n_users
FROM f GROUP BY activity, label"""

USER_ACTIVITY_MATRIX_SQL = f"""
WITH f AS ({WINDOW_FEATURES_START_SQL})
SELECT user_id,
  {", ".join(f"count(*) FILTER (WHERE activity = '{a}') AS {a.lower()}" for a in ACTIVITIES)},
  count(*) AS total
FROM f GROUP BY user_id"""

FEATURE_STATS_BY_ACTIVITY_SQL = f"""
WITH f AS (SELECT * FROM feature_rows WHERE activity IN ({_LABELS})),
l AS (
  UNPIVOT f ON {FEATURE_COLUMNS_SQL} INTO NAME feature VALUE value
)
SELECT activity, feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
  min(value) AS min, max(value) AS max
FROM l GROUP BY activity, feature"""

EXPORT_FEATURE_ARCHIVE_SQL = WINDOW_FEATURES_START_SQL

TEST_ERROR_SQL = f"""
WITH s AS (
  SELECT CASE WHEN var_y > 25 THEN 1.0 WHEN avg_peak_interval > 0 THEN 0.0 ELSE 2.0 END AS prediction,
         {_CODE} AS label
  FROM feature_rows
)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE prediction <> label) AS n_wrong,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction <> label) / count(*) END AS test_error
FROM s"""

_LATE = params.LIVE_LATE_NS

STREAM_DEDUPE_LIVE_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, timestamp
     ORDER BY arrived_at, acc_x DESC NULLS LAST, acc_y DESC NULLS LAST, acc_z DESC NULLS LAST) AS rn
  FROM live_readings WHERE epoch_us(arrived_at) * 1000 - timestamp <= {_LATE}
)
SELECT user_id, timestamp, acc_x, acc_y, acc_z, arrived_at FROM t WHERE rn = 1"""

_LIVE_CLEAN_CTE = f"""
d AS ({STREAM_DEDUPE_LIVE_SQL}),
c AS (SELECT * FROM d WHERE isfinite(acc_x) AND isfinite(acc_y) AND isfinite(acc_z)),
l AS (SELECT *, lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS prev_ts FROM c),
s AS (
  SELECT *, sum(CASE WHEN timestamp - prev_ts > {params.GAP_NS} THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM l
)"""

STREAM_LIVE_SESSIONS_SQL = "WITH " + _LIVE_CLEAN_CTE + """
SELECT user_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS n_readings
FROM s GROUP BY user_id, sid"""

STREAM_LATE_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT *, min(arrived_at) OVER (PARTITION BY user_id, timestamp) AS first_at FROM live_readings
)
SELECT user_id, to_timestamp((epoch_us(arrived_at) // 3600000000) * 3600) AS hour, count(*) AS n_rows,
  count(*) FILTER (WHERE epoch_us(arrived_at) * 1000 - timestamp > {_LATE}) AS n_too_late,
  count(*) FILTER (WHERE first_at < arrived_at) AS n_retries,
  max(CAST(epoch_us(arrived_at) * 1000 - timestamp AS DOUBLE) / 1e9) AS max_delay_s
FROM r GROUP BY ALL"""

STREAM_LIVE_WINDOW_FEATURES_SQL = "WITH " + _LIVE_CLEAN_CTE + f""",
b AS (
  SELECT user_id, sid, min(timestamp) AS st, max(timestamp) AS en FROM s GROUP BY user_id, sid
), a AS (
  SELECT s.user_id, s.sid, (s.timestamp - b.st) // {params.WINDOW_NS} AS j,
    b.st + ((s.timestamp - b.st) // {params.WINDOW_NS}) * {params.WINDOW_NS} AS window_lo,
    s.timestamp, s.acc_x, s.acc_y, s.acc_z
  FROM s JOIN b USING (user_id, sid)
  WHERE (s.timestamp - b.st) // {params.WINDOW_NS} < (b.en - b.st) // {params.WINDOW_NS}
), st AS (
  SELECT *, avg(acc_x) OVER w AS m_x, avg(acc_y) OVER w AS m_y, avg(acc_z) OVER w AS m_z,
    max(acc_y) OVER w AS y_max
  FROM a WINDOW w AS (PARTITION BY user_id, sid, j)
)
SELECT user_id, window_lo, avg(acc_x) AS mean_x, avg(acc_y) AS mean_y, avg(acc_z) AS mean_z,
  coalesce(var_samp(acc_x), 0.0) AS var_x, coalesce(var_samp(acc_y), 0.0) AS var_y,
  coalesce(var_samp(acc_z), 0.0) AS var_z,
  avg(abs(acc_x - m_x)) AS avg_abs_diff_x, avg(abs(acc_y - m_y)) AS avg_abs_diff_y,
  avg(abs(acc_z - m_z)) AS avg_abs_diff_z,
  avg(sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z)) AS resultant,
  CASE WHEN count(CASE WHEN trunc(acc_y) > {params.PEAK_RATIO} * y_max THEN 1 END) > 1
    THEN CAST(max(CASE WHEN trunc(acc_y) > {params.PEAK_RATIO} * y_max THEN timestamp END)
            - min(CASE WHEN trunc(acc_y) > {params.PEAK_RATIO} * y_max THEN timestamp END) AS DOUBLE)
         / (count(CASE WHEN trunc(acc_y) > {params.PEAK_RATIO} * y_max THEN 1 END) - 1)
    ELSE 0.0 END AS avg_peak_interval
FROM st GROUP BY user_id, sid, j, window_lo"""

# The start-anchored feature table computed over the merged readings instead of the stored ones.
_CLEAN_HEAD = "dedup AS (\n  SELECT DISTINCT user_id, activity, timestamp, acc_x, acc_y, acc_z, loaded_at FROM readings\n)"
INCREMENTAL_FEATURE_REFRESH_SQL = WINDOW_FEATURES_START_SQL.replace(
    "WITH \n" + _CLEAN_HEAD,
    "WITH merged_src AS (" + MERGE_READING_UPDATES_SQL + "),\n"
    + _CLEAN_HEAD.replace("FROM readings", "FROM merged_src"),
)
assert "merged_src" in INCREMENTAL_FEATURE_REFRESH_SQL

DAILY_ACTIVITY_MINUTES_SQL = "WITH " + SEGMENTS_CTE + """
SELECT user_id, DATE '1970-01-01' + CAST(start_ts // 86400000000000 AS INTEGER) AS day, activity,
  count(*) AS n_sessions,
  sum(CAST(end_ts - start_ts AS DOUBLE) / 6e10) AS minutes
FROM sessions GROUP BY ALL"""

_PAIRS = [(a, b) for i, a in enumerate(FEATURE_COLUMNS_SQL.split(", "))
          for b in FEATURE_COLUMNS_SQL.split(", ")[i + 1:]]
FEATURE_CORRELATION_SQL = f"""
WITH f AS ({WINDOW_FEATURES_START_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, corr({a}, {b}) AS correlation, count(*) AS n_windows FROM f"
    for a, b in _PAIRS
)
