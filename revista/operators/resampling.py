"""Intervals for differences between groups, by drawing the customers anew many times."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 1000
SUMS = ["rows_a", "sum_a", "rows_b", "sum_b"]


def difference_interval(rows: DataFrame, group: str, unit: str, value: str, side: str, draws: int = DRAWS) -> DataFrame:
    """Per ``group``, the mean ``value`` where ``side`` is true minus that where it is false.

    ``ci_low`` and ``ci_high`` hold 95% of the differences found when the units (customers)
    of a group are drawn anew with all their rows. Each unit's number of draws is a Poisson
    number, so no unit has to know of another. Units with the same rows and sums are drawn
    together: the work grows with the variety of customers, not with their number.
    """
    a, number = F.col(side), F.col(value).cast("long")
    sums = [F.count_if(a), F.coalesce(F.sum(F.when(a, number)), F.lit(0)), F.count_if(~a), F.coalesce(F.sum(F.when(~a, number)), F.lit(0))]
    units = rows.groupBy(group, unit).agg(*(column.alias(name) for column, name in zip(sums, SUMS, strict=True)))
    kinds = units.groupBy(group, *SUMS).agg(F.count(F.lit(1)).alias("units")).withColumn("seed", F.xxhash64(group, *SUMS))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            columns = np.array([batch[name].to_numpy() for name in SUMS])
            for k, (key, seed, count) in enumerate(zip(*(batch[name].to_pylist() for name in (group, "seed", "units")), strict=True)):
                # A kind of customer draws the same numbers in every run.
                times = np.random.default_rng(seed & 0xFFFFFFFFFFFFFFFF).poisson(count, draws)
                totals[key] = totals.get(key, 0) + columns[:, k : k + 1] * times
        for key, found in totals.items():
            arrays = [pa.array([key] * draws, pa.string()), pa.array(np.arange(draws)), *map(pa.array, found)]
            yield pa.RecordBatch.from_arrays(arrays, [group, "draw", *SUMS])

    schema = f"{group} string, draw long, " + ", ".join(f"{name} long" for name in SUMS)
    drawn = kinds.mapInArrow(draw, schema).groupBy(group, "draw").agg(*(F.sum(name).alias(name) for name in SUMS))
    difference = F.try_divide("sum_a", "rows_a") - F.try_divide("sum_b", "rows_b")  # null without rows on a side
    bounds = drawn.groupBy(group).agg(F.percentile(difference, F.array(F.lit(0.025), F.lit(0.975))).alias("ci"))
    whole = kinds.groupBy(group).agg(*(F.sum(F.col(name) * F.col("units")).alias(name) for name in SUMS)).withColumn("difference", difference)
    joined = whole.join(bounds.withColumnRenamed(group, "key"), F.col(group).eqNullSafe(F.col("key")))
    known = F.col("difference").isNotNull()
    return joined.select(group, "rows_a", "rows_b", "difference", F.when(known, F.col("ci")[0]).alias("ci_low"), F.when(known, F.col("ci")[1]).alias("ci_high"))
