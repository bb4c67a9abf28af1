"""Relational database source and sink for the landing log, over Spark JDBC.

Writing appends in committed batches (``batchsize`` rows per statement
batch, one transaction per partition) and skips keys the target already
holds, so a rerun adds nothing. Reading splits the table into ranges of a
partition column read in parallel; Spark leaves the first and last ranges
open, so rows outside the bounds and rows with a null partition value are
read too, each exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog.schemas import RAW

# Column types for a database that stores the landing log.
RAW_COLUMN_TYPES = ("ingested_at TIMESTAMP, source VARCHAR(50), record {text}, "
                    "record_hash VARCHAR(64), city VARCHAR(512), station VARCHAR(1024)")


def _table_exists(spark: SparkSession, url: str, table: str, properties: dict) -> bool:
    try:
        spark.read.jdbc(url, f"(SELECT 1 AS one FROM {table} WHERE 1 = 0) probe",
                        properties=properties).collect()
        return True
    except Exception:
        return False


def write_raw_log(df: DataFrame, url: str, table: str, properties: dict | None = None,
                  batch_size: int = 1000, text_type: str = "LONGTEXT") -> None:
    """Append landing-log rows to ``table``, skipping keys it already holds.

    The table is created with the log's columns if absent; ``text_type`` is the
    database's type for text of any length (CLOB or TEXT elsewhere).
    """
    spark = df.sparkSession
    props = dict(properties or {})
    rows = df.select(*RAW.fieldNames())
    if _table_exists(spark, url, table, props):
        existing = spark.read.jdbc(url, f"(SELECT record_hash, ingested_at FROM {table}) k",
                                   properties=props)
        rows = rows.join(existing, ["record_hash", "ingested_at"], "left_anti")
    (rows.dropDuplicates(["record_hash", "ingested_at"]).write
     .option("createTableColumnTypes", RAW_COLUMN_TYPES.format(text=text_type))
     .option("batchsize", str(batch_size))
     .option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, mode="append", properties=props))


def read_table_ranges(spark: SparkSession, url: str, table: str, column: str,
                      lower, upper, partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of ``column``."""
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "false")
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)
