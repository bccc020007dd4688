"""The daily load: new upload lines into the stored readings, and features of what they touch.

State lives in one folder:

* ``uploads/``: typed readings, quarantine and file ledger of the ingest;
* ``readings/v=<n>/part=<p>``: the stored readings, dealt into parts by series;
* ``features/v=<n>/part=<p>``: the start-anchored features of each part;
* ``loads``: which version wrote which part, and which ingest runs are in it.

A load writes anew only the parts that hold uploaded series, and within them
computes only those series' features. It names its parts in ``loads`` last and
in one write, so a load that died is redone and never half visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning
from ..operators.cleaning import KEY, SERIES
from ..sources import landing
from ..sources.tables import FEATURE_COLUMNS, READING_COLUMNS, table
from ..workspace import new_dir, path_exists
from .features import compute_feature_table
from .ingest import ingest_lines

#: Parts that series are dealt into; the number is fixed when a state folder is first written.
PARTS = 64
_SOURCE = ("file_name", "line_no")
_SCHEMAS = {
    "readings": "user_id long, activity string, timestamp long, acc_x double, acc_y double, acc_z double, file_name string, line_no long",
    "features": "user_id long, activity string, session_id int, window_idx int, window_lo long, "
    + ", ".join(f"{c} double" for c in (*FEATURE_COLUMNS, "label")),
}


def _part(parts: int):
    return F.pmod(F.xxhash64(*SERIES), F.lit(parts)).cast("int")


def _current(spark: SparkSession, state_dir: str, kind: str, versions: dict[int, int]) -> DataFrame:
    """The given versions of parts of ``readings`` or ``features``. A part without rows has no folder."""
    paths = [f"{state_dir}/{kind}/v={v}/part={p}" for p, v in sorted(versions.items())]
    paths = [p for p in paths if path_exists(spark, p)]
    return spark.read.schema(_SCHEMAS[kind]).parquet(*paths) if paths else spark.createDataFrame([], _SCHEMAS[kind])


def _write(rows: DataFrame, parts: int, path: str) -> None:
    """Write rows by part. Rebalancing keeps files few, and splits the part of a very large series."""
    rows.withColumn("part", _part(parts)).hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(path)


def _latest(rows: DataFrame) -> DataFrame:
    """One row per reading key: an upload before what was stored, of uploads the last file's last line."""
    axes = [c for c in READING_COLUMNS if c not in KEY]
    return cleaning.latest_by(rows, KEY, _SOURCE, axes)


def _features(readings: DataFrame) -> DataFrame:
    # Keys are unique here, so any landing time will do to choose a version.
    stored = readings.select(*READING_COLUMNS, F.lit(None).cast("timestamp").alias("loaded_at"))
    return compute_feature_table(stored, ("start",)).drop("anchor")


def load_uploads(lines: DataFrame, stored: DataFrame, state_dir: str, parts: int = PARTS) -> DataFrame:
    """Take new upload files into the stored readings; return the feature table of all series.

    ``lines`` are upload lines ``(file_name, line_no, line)``; files loaded before are
    skipped and lines that are no readings quarantined. ``stored`` are readings as
    landed; they are taken over by the first load into ``state_dir`` only. An
    uploaded reading replaces the stored one with its key, also by values that
    fail validation later: then the key has no clean reading. The file name is an
    upload's version, so loading files at once or over several runs gives the same.
    """
    spark = stored.sparkSession
    uploads, loads = f"{state_dir}/uploads", f"{state_dir}/loads"
    ingest_lines(lines, f"{uploads}/readings", f"{uploads}/quarantine", f"{uploads}/files")
    types = {"user_id": "long", "line_no": "long", "timestamp": "long", "acc_x": "double", "acc_y": "double", "acc_z": "double"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in (*landing.INGEST_COLUMNS, "run", "activity_part"))
    arrived = spark.read.schema(schema).parquet(f"{uploads}/readings").filter(F.col("run").isNotNull())

    versions, version = {}, 0
    if path_exists(spark, loads):
        ledger = spark.read.parquet(loads)
        # One row for each part and one for each daily run.
        versions = {r["part"]: r["v"] for r in ledger.filter("part is not null").groupBy("part").agg(F.max("version").alias("v")).collect()}
        runs = [r["run"] for r in ledger.filter("run is not null").select("run").distinct().collect()]
        arrived = arrived.filter(~F.col("run").isin(runs)) if runs else arrived
        version, parts = max(versions.values()), len(versions)
    fresh = arrived.select(*READING_COLUMNS, *_SOURCE).withColumn("part", _part(parts))
    touched = fresh.select(*SERIES, "part").distinct().checkpoint()
    hit = range(parts) if not versions else sorted(r["part"] for r in touched.select("part").distinct().collect())
    new_runs = arrived.select("run").distinct()
    if versions and not hit:
        return _current(spark, state_dir, "features", versions)

    v = version + 1
    if versions:
        old = _current(spark, state_dir, "readings", {p: versions[p] for p in hit})
    else:
        nothing = {"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("long")}
        old = cleaning.upsert_readings(stored).select(*READING_COLUMNS).withColumns(nothing)
    _write(_latest(old.unionByName(fresh.drop("part"))), parts, f"{state_dir}/readings/v={v}")
    merged = _current(spark, state_dir, "readings", dict.fromkeys(hit, v))
    if versions:
        same = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in SERIES]
        features = _features(merged.alias("r").join(touched.alias("t"), same, "left_semi"))
        kept = _current(spark, state_dir, "features", {p: versions[p] for p in hit})
        features = features.unionByName(kept.join(touched, list(SERIES), "left_anti"))
    else:
        features = _features(merged)
    _write(features, parts, f"{state_dir}/features/v={v}")
    done = spark.createDataFrame([(v, p) for p in hit], "version int, part int").withColumn("run", F.lit(None).cast("string"))
    done = done.unionByName(new_runs.select(F.lit(v).alias("version"), F.lit(None).cast("int").alias("part"), "run"))
    done.coalesce(1).write.mode("append").parquet(loads)
    return _current(spark, state_dir, "features", {**versions, **dict.fromkeys(hit, v)})


def load_uploads_to_features(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load the ``landing_lines`` uploads into the ``readings`` and bring the start-anchored features up to date."""
    return load_uploads(
        table(spark, tables_dir, "landing_lines"), table(spark, tables_dir, "readings"), state_dir or new_dir(spark, "daily-load")
    )
