"""Step rates of short windows, from the strongest rhythm of the vertical axis."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Step rates that are tried, in tenths of a hertz: one to four steps a second.
RATES = range(10, 41)
#: A slower rate is preferred if its power comes this close to the greatest.
NEARLY = 0.999999


def step_rates(readings: DataFrame, window_key) -> DataFrame:
    """For each window its step rate in tenths of a hertz, ``rate_tenths``; 0 if the vertical axis never changes.

    ``readings`` have ``timestamp``, ``acc_y``, the window's ``window_lo`` and its ``mean_y``. The
    power of a rate is that of the Fourier term at its frequency. All rates are summed up in one
    aggregate, so readings are neither multiplied nor gathered.
    """
    seconds = (F.col("timestamp") - F.col("window_lo")).cast("double") / 1e9
    rows = readings.select(*window_key, "acc_y", (F.col("acc_y") - F.col("mean_y")).alias("_d"), seconds.alias("_t"))
    angle = lambda rate: F.col("_t") * (2 * math.pi * rate / 10)
    sums = [F.sum(F.col("_d") * wave(angle(r))).alias(f"_{name}{r}") for r in RATES for name, wave in (("cos", F.cos), ("sin", F.sin))]
    summed = rows.groupBy(*window_key).agg((F.min("acc_y") == F.max("acc_y")).alias("_still"), *sums)
    power = [F.col(f"_cos{r}") * F.col(f"_cos{r}") + F.col(f"_sin{r}") * F.col(f"_sin{r}") for r in RATES]
    found = summed.select(*window_key, "_still", F.array(*power).alias("_power"))
    strong = F.transform("_power", lambda p: p >= F.array_max("_power") * NEARLY)
    rate = F.array_position(strong, True) + (RATES.start - 1)
    return found.select(*window_key, F.when(F.col("_still"), F.lit(0)).otherwise(rate).cast("long").alias("rate_tenths"))
