"""Training corpus pipeline: language filtering, deduplication, decontamination and packing.

Run it as ``python corpus_pipeline.py TABLES OUTPUT``, or submit it to a cluster. Each stage reads
the full output of the previous one. Stage outputs are materialized as Parquet in the cluster's
shared directory, so losing an executor only reruns that executor's tasks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import read_corpus_table
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.exact_dedup import drop_exact_duplicates
from ledgerloom.llm.jaccard_join import JoinSettings, drop_near_duplicates
from ledgerloom.llm.language_id import drop_unidentified, train_language_model
from ledgerloom.llm.packing import split_examples, pack_pieces
from ledgerloom.llm.queries import END_ID, SEQUENCE_LIMITS, TRAINING_TOKENIZER
from ledgerloom.llm.tokenizing import CachingEncoder, tokenize, tokenizer_path
from ledgerloom.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in ``lang``.

    Classification uses only the text, so a document's own ``lang`` may be null. If no document has
    a language label, only texts without letters are dropped. Duplicate rows are kept or dropped
    together.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id.

    Null text is treated as empty. Rows with a null id are always kept.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Texts
    without words and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs, JoinSettings(shingle_words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Rows with null or empty text or a null id are kept. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the tokens into sequences of length 4,096.

    Null or empty text yields only the end token. Each piece includes its token ``ids``, so
    `assemble_sequences` needs no other input.
    """
    tokens = tokenize(docs, CachingEncoder(tokenizer_path(TRAINING_TOKENIZER)), END_ID)
    return pack_pieces(split_examples(tokens, SEQUENCE_LIMITS), SEQUENCE_LIMITS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    session = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(session, arguments.tables).write.parquet(arguments.output)
