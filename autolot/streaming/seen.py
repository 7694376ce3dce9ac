"""What a stream has seen, kept as files beside its checkpoint.

Each micro-batch adds one chunk, split by run. Sixteen chunks are merged into a larger
one, sixteen of those into a still larger one, and so on. A batch therefore reads few
chunks however many came before it, and of these only its own runs: a run that is over
costs nothing more. Which chunks a batch reads and merges follows from its number
alone, so a batch replayed after a failure finds and writes the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MERGED = 16


def chunks_before(batch_id: int) -> list[tuple[int, int]]:
    """Level and number of the chunks that hold all batches before this one."""
    found, level = [], 0
    while batch_id:
        found += [(level, number) for number in range(batch_id - batch_id % MERGED, batch_id)]
        batch_id, level = batch_id // MERGED, level + 1
    return found


class SeenLog:
    """Rows of earlier micro-batches under ``folder``; they have a ``run_id``."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark, self.folder = spark, folder
        self.schema = spark.createDataFrame([], schema).schema

    def _path(self, level: int, number: int) -> str:
        return f"{self.folder}/level={level}/chunk={number}"

    def _read(self, chunks: list[tuple[int, int]]) -> DataFrame:
        if not chunks:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.folder).parquet(*[self._path(*c) for c in chunks])
        return rows.select(self.schema.names)

    def before(self, batch_id: int, runs: list[str]) -> DataFrame:
        """Rows of these runs from all batches before ``batch_id``."""
        level = 1
        while batch_id and batch_id % MERGED ** level == 0:
            number = batch_id // MERGED ** level - 1
            parts = self._read([(level - 1, n) for n in range(number * MERGED, (number + 1) * MERGED)])
            self._write(parts.repartition("run_id"), level, number)
            level += 1
        return self._read(chunks_before(batch_id)).filter(F.col("run_id").isin(runs))

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Remember the rows of a batch; returns them as written."""
        self._write(rows.select(self.schema.names), 0, batch_id)
        return self._read([(0, batch_id)])

    def _write(self, rows: DataFrame, level: int, number: int) -> None:
        rows.write.mode("overwrite").partitionBy("run_id").parquet(self._path(level, number))
