"""One function per corpus query: (spark, folder) -> DataFrame over the folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.context_trees import score_language
from aerolog.llm.decontamination import find_benchmark_passages
from aerolog.llm.language import identify_language
from aerolog.llm.packing import pack_documents
from aerolog.llm.quality import score_quality
from aerolog.llm.simhash import near_duplicate_groups
from aerolog.llm.substrings import remove_repeated_passages
from aerolog.llm.surrogates import replace_personal_data
from aerolog.llm.toxicity import score_toxicity
from aerolog.llm.vantage import nearest_neighbours
from aerolog.llm.warc import archive_pages, read_archives
from aerolog.session import work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One named Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def surrogate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    replaced = replace_personal_data(table(spark, folder, "documents"))
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels."""
    scored = score_quality(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that state one."""
    documents = table(spark, folder, "documents")
    found = identify_language(documents.select("doc_id", "text"), documents)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels."""
    scored = score_toxicity(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the long passages of earlier ones: word counts and a digest of what is kept."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and its group of near-duplicates."""
    found = near_duplicate_groups(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the padded training batches."""
    return pack_documents(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, with a digest of the items."""
    found = find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: what each record holds or refers to."""
    path = work_dir(spark, "archives")
    archive_pages(table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                             F.col("refers_to_page").alias("refers_to"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document by word shares and by context trees; a seventh of the ids is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_language(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
