"""Structured Streaming jobs for raw uploads and live readings.

Each job reads files as they arrive in a folder, processes every micro-batch
with ``foreachBatch`` and writes its results under ``batch=<id>`` folders.
A retried micro-batch overwrites its own folder, and Spark's checkpoint
records which files each batch read, so a stop and restart neither loses nor
repeats rows. Derived results read earlier output as state, limited to the
partitions a batch can touch.
"""
