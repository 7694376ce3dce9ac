"""Joins against dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``big`` to a dimension table.  Spark broadcasts the table if its bytes
    are within ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise."""
    return big.join(small, on, how)
