"""Reading the input tables and the append-only raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.schemas import RAW, TABLE_SCHEMAS
from aerolog.session import configure


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _hadoop(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    files, place = _hadoop(spark, path)
    return files.exists(place)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none where it is missing."""
    files, place = _hadoop(spark, path)
    return [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []


# Tables large enough to be worth spreading over all cores when stored in
# fewer files or row groups than there are cores, with a well-spread key.
LARGE_TABLES = {"raw_observations": "record_hash", "api_pages": "page_id"}


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a scan with fewer splits than task slots, where the session asks for it.

    Off by default: scans keep their partitioning and nothing is shuffled. With
    ``spark.aerolog.spreadSmallScans`` set to true, a table stored as a single
    row group doesn't run every per-row expression in one task. Hashing on ``key`` spreads rows
    evenly without the sort a round-robin repartition needs for safe retries.
    """
    if df.sparkSession.conf.get("spark.aerolog.spreadSmallScans", "false") != "true":
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots, key) if key else df.repartition(slots)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named Parquet table, with its declared schema when known."""
    configure(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    df = reader.parquet(table_path(folder, name))
    if schema is not None:
        # Select by name in declared order; Parquet may store nullability differently.
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if name in LARGE_TABLES:
        df = spread(df, LARGE_TABLES[name])
    return df


class RawLog:
    """The append-only landing log: read-only base files plus appended batches.

    The base may be the full historical log (any number of Parquet paths);
    appended batches go to ``append_dir``, partitioned by ingest date so that
    a key check for one batch reads one partition. Reading the log is the
    union of both, so a refresh never copies history.
    """

    def __init__(self, spark: SparkSession, base_paths: list[str], append_dir: str | None = None):
        self.spark = spark
        self.base_paths = list(base_paths)
        self.append_dir = append_dir

    def _appended_with_date(self) -> DataFrame | None:
        if not self.append_dir:
            return None
        if not any(n.startswith("ingest_date=") for n in folder_names(self.spark, self.append_dir)):
            return None
        schema = T.StructType(RAW.fields + [T.StructField("ingest_date", T.DateType())])
        return self.spark.read.schema(schema).parquet(self.append_dir)

    def appended(self) -> DataFrame | None:
        """Rows appended to this log so far (None when there are none)."""
        df = self._appended_with_date()
        return None if df is None else df.select(*RAW.fieldNames())

    def _base(self) -> list[DataFrame]:
        return [
            spread(self.spark.read.parquet(p).select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW.fields]),
                "record_hash")
            for p in self.base_paths
        ]

    @staticmethod
    def _union(parts: list[DataFrame]) -> DataFrame:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read(self) -> DataFrame:
        """The whole log."""
        configure(self.spark)
        parts = self._base()
        appended = self.appended()
        if appended is not None:
            parts.append(appended)
        if not parts:
            return self.spark.createDataFrame([], RAW)
        return self._union(parts)

    def read_batch(self, batch_time) -> DataFrame:
        """Rows of one landing batch; appended data is pruned to one date partition."""
        configure(self.spark)
        ts = F.lit(batch_time).cast("timestamp")
        parts = [b.where(F.col("ingested_at") == ts) for b in self._base()]
        dated = self._appended_with_date()
        if dated is not None:
            parts.append(dated.where((F.col("ingest_date") == F.to_date(ts))
                                     & (F.col("ingested_at") == ts)).select(*RAW.fieldNames()))
        if not parts:
            return self.spark.createDataFrame([], RAW)
        return self._union(parts)

    def append(self, rows: DataFrame) -> None:
        """Append landed rows; the caller guarantees the key stays unique."""
        if not self.append_dir:
            raise ValueError("this raw log has no append folder")
        (rows.select(*RAW.fieldNames())
         .withColumn("ingest_date", F.to_date("ingested_at"))
         .write.mode("append").partitionBy("ingest_date").parquet(self.append_dir))
