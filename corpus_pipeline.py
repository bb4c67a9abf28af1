"""From raw documents to padded training batches, one operator a stage.

Each stage is a function of (spark, documents, folder) that returns the next
stage's documents; ``folder`` holds the side tables (labels, benchmark). Stages
are written as Parquet between each other, so a lost executor or a stopped run
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.decontamination import find_benchmark_passages
from aerolog.llm.packing import pack_documents
from aerolog.llm.quality import score_quality
from aerolog.llm.queries import table
from aerolog.llm.simhash import near_duplicate_groups
from aerolog.llm.surrogates import replace_personal_data
from aerolog.session import work_dir

# Texts the classifier gives at least an even chance stay: losing good text costs more than keeping some junk.
LEAST_QUALITY = 0.5


def by_place(documents: DataFrame) -> tuple[DataFrame, str, str]:
    """The documents with columns named by place, so that none is taken for one an operator adds; and id and text."""
    names = {name: f"c{i}" for i, name in enumerate(documents.columns)}
    return documents.toDF(*names.values()), names["doc_id"], names["text"]


def keep_good_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely junk than not."""
    rows, doc_id, text = by_place(documents)
    labels = table(spark, folder, "labels").withColumnRenamed("doc_id", doc_id)
    scored = score_quality(rows, labels, doc_id=doc_id, text=text, threshold=LEAST_QUALITY)
    return scored.where("predicted = 1").select(*rows.columns).toDF(*documents.columns)


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates keep the first stored row, whatever the documents' own ids."""
    # Stored, as numbers given anew in a second read could differ.
    path = f"{work_dir(spark, 'rows')}/numbered"
    named, _, text = by_place(documents)
    named.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    first = near_duplicate_groups(rows, doc_id="_row", text=text).where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*named.columns).toDF(*documents.columns)


def drop_benchmark_text(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows, _, text = by_place(documents)
    keyed = rows.withColumn("_content", F.xxhash64(text))
    found = find_benchmark_passages(keyed.select("_content", F.col(text).alias("text")), table(spark, folder, "benchmark"),
                                    doc_id="_content")
    leaked = found.where("n_hit > 0").select("_content").distinct()
    return keyed.join(leaked, "_content", "left_anti").select(*rows.columns).toDF(*documents.columns)


def hide_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates and bring the character count up to date."""
    return replace_personal_data(documents).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Give every token a place in a padded batch."""
    return pack_documents(documents)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    documents = table(spark, folder, "documents")
    out = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(f"{out}/{name}")
        documents = spark.read.parquet(f"{out}/{name}")
    return documents
