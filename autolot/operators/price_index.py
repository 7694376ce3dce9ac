"""A price index for a changing mix of cars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KIND = ["make", "model", "year"]


def _month_effects(matrix: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Each month's effect less the first one's; NaN for months not linked to the first."""
    linked = np.zeros(len(totals), "?")
    linked[:1] = True
    while (more := linked | (matrix[linked] != 0).any(0)).sum() > linked.sum():
        linked = more
    effects = np.full(len(totals), np.nan)
    effects[:1] = 0
    rest = np.flatnonzero(linked)[1:]
    effects[rest] = np.linalg.solve(matrix[np.ix_(rest, rest)], totals[rest])
    return effects


def price_index(priced: DataFrame) -> DataFrame:
    """``month``, ``listings`` and ``price_index`` (100 in the first month) of priced listings.

    ``priced`` has make, model, year, ``month`` (a date) and price_tnd. Log prices are fitted by
    least squares as an effect of the kind of car plus one of the month. Taking the
    kinds' means out leaves equations for the months alone. Spark reduces prices to
    counts and sums per kind and month and adds the equations up; the driver solves a
    system of one row a month. Months that share no kind of car with the first, directly or
    through others, have no index.
    """
    spark = priced.sparkSession
    cells = priced.groupBy(*KIND, "month").agg(F.count(F.lit(1)).alias("n"), F.sum(F.log("price_tnd")).alias("total")).checkpoint()
    months = cells.groupBy("month").agg(F.sum("n").alias("n")).orderBy("month").collect()
    places = spark.createDataFrame([(row["month"], i) for i, row in enumerate(months)], "month date, place int")
    kinds = cells.join(F.broadcast(places), "month").groupBy(*KIND).agg(
        F.collect_list("place").alias("places"), F.collect_list("n").alias("n"), F.collect_list("total").alias("total"))
    size = len(months)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            spots = (np.repeat(np.arange(len(batch)), batch.column(0).value_lengths()), batch.column(0).flatten().to_numpy())
            counts, totals = np.zeros((2, len(batch), size))
            counts[spots], totals[spots] = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            shares = counts / counts.sum(1, keepdims=True)
            sums[:, :size] += np.diag(counts.sum(0)) - counts.T @ shares
            sums[:, size] += totals.sum(0) - shares.T @ totals.sum(1)
        row, column = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(sums[row, column])], names=["i", "j", "value"])

    equations = np.zeros((size, size + 1))
    found = kinds.select("places", "n", "total").mapInArrow(add_up, "i long, j long, value double")
    for i, j, value in found.groupBy("i", "j").agg(F.sum("value")).collect():
        equations[i, j] = value
    effects = _month_effects(equations[:, :size], equations[:, size])
    rows = [(row["month"], row["n"], None if np.isnan(e) else float(100 * np.exp(e))) for row, e in zip(months, effects, strict=True)]
    return spark.createDataFrame(rows, "month date, listings long, price_index double")
