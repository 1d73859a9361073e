"""Shared helpers for reading, normalizing and filtering document tables."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.joins import materialize_for_join
from ledgerloom.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and drop null ids, for results that reference other rows by id."""
    return select_texts(docs).filter(F.col("doc_id").isNotNull())


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster built-in ``lower`` for pure ASCII text."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in the given fold, assigned by hashing its ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, keeping all columns of ``docs``."""
    ids = materialize_for_join(excluded_docs.select("doc_id"), "unwanted-documents")
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id`` and all rows with a null id. Only duplicate rows are shuffled."""
    counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    ids = materialize_for_join(
        counts.filter("count > 1").select("doc_id"), "repeated-documents"
    )
    if ids.isEmpty():
        return docs
    is_duplicate = docs["doc_id"] == ids["doc_id"]
    deduplicated_docs = docs.join(ids, is_duplicate, "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return docs.join(ids, is_duplicate, "left_anti").union(deduplicated_docs)
