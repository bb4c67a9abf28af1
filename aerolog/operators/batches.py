"""A table kept as one Parquet folder for each batch that changed it.

Nothing stored is rewritten: a batch adds a folder, and readers combine the
folders (the newest version of a row, or the sum of counts). A batch that runs
again replaces its own folder only, and sees what was there before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog.tables import folder_names, path_exists


class Batches:
    """Rows of ``schema`` under ``path``; reading adds the number of their ``batch``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def numbers(self) -> list[int]:
        """The batches that are complete."""
        folders = [n for n in folder_names(self.spark, self.path) if n.startswith("batch=")]
        return sorted(int(n.removeprefix("batch=")) for n in folders if path_exists(self.spark, f"{self.path}/{n}/_SUCCESS"))

    def next(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def write(self, rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of all batches, or of those with a smaller number."""
        paths = [f"{self.path}/batch={n}" for n in self.numbers() if before is None or n < before]
        schema = f"{self.schema}, batch int"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
