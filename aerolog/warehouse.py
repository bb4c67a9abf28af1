"""Published tables: every run writes new folders, and readers move to them once the run is complete."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.operators.batches import Batches
from aerolog.tables import folder_names


class Warehouse:
    """Named Parquet tables (fact, marts, quarantine, ...) under one root.

    A table is written in full and read back, so downstream plans start from the
    stored rows. Tables written in one ``run`` are published together: a run
    that stops leaves the tables of the last complete one in place. With a
    ``database`` each table is also a view there, for users of SQL; it switches
    to the new files when the run is published. Earlier runs stay until the
    owner of the folder removes them.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database
        self.published = Batches(spark, f"{self.root}/published", "name string, path string")
        self.number: int | None = None
        self.written: dict[str, str] = {}

    @contextmanager
    def run(self) -> Iterator[None]:
        """Publish together what is written inside; a run within another is part of it."""
        if self.number is not None:
            yield
            return
        runs = [n for n in folder_names(self.spark, self.root) if n.startswith("run=")]
        self.number = max((int(n.removeprefix("run=")) for n in runs), default=0) + 1
        try:
            yield
            self.published.write(self.spark.createDataFrame(list(self.written.items()), self.published.schema), self.number)
            for name, path in self.written.items() if self.database else ():
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT * FROM parquet.`{path}`")
        finally:
            self.number, self.written = None, {}

    def path(self, name: str) -> str:
        """Where the published table is."""
        newest = self.published.read().where(F.col("name") == name).orderBy(F.desc("batch")).first()
        if newest is None:
            raise FileNotFoundError(f"{name} was never published in {self.root}")
        return newest["path"]

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Write the next version of a table and return the stored rows."""
        with self.run():
            path = f"{self.root}/run={self.number}/{name}"
            df.write.parquet(path)
            self.written[name] = path
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        """The published table."""
        return self.spark.read.parquet(self.path(name))
