"""Jobs: functions of ``(spark, tables_dir, ...)`` that read named tables and run operators.

``tables_dir`` is a folder holding one Parquet table per name
(``readings.parquet``, ``live_readings.parquet``, ...). Jobs that write tables
take output paths as arguments; when none is given they write a fresh folder
below the cluster's shared checkpoint folder.
"""
