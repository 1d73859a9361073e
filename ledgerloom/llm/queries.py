"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

Each query processes a full table in ``data_dir``. Token ids and texts are reported as checksums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import (
    select_texts_with_id,
    in_fold,
    read_corpus_table,
    text_or_empty,
)
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.exact_dedup import find_exact_duplicates, text_digest
from ledgerloom.llm.jaccard_join import JoinSettings, find_similarity_groups
from ledgerloom.llm.language_id import identify_languages, train_language_model
from ledgerloom.llm.packing import SequenceLimits, split_examples, pack_pieces
from ledgerloom.llm.quality import score_quality, train_quality_model
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.token_counts import count_tokens
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.llm.tokenizing import CachingEncoder, tokenize, tokenizer_path
from ledgerloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from ledgerloom.sources.scratch import materialize, scratch_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=256, loss_tokens=4096)
MIN_QUALITY = 0.3
SHARDS = 16
TOKEN_LIMIT = 1024
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy after exact deduplication, and its text digest."""
    docs = read_corpus_table(spark, data_dir)
    digest = text_digest(F.col("text")).alias("text_sha256")
    digests = (
        select_texts_with_id(docs).select("doc_id", digest).dropDuplicates(["doc_id"])
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def vector_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in packed sequences of 4,096 tokens."""
    return build_packing_plan(read_corpus_table(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize, split and pack documents, shuffling a checksum instead of each piece's token ids."""
    tokens = tokenize(docs, CachingEncoder(tokenizer_path(TRAINING_TOKENIZER)), END_ID)
    pieces = split_examples(tokens, SEQUENCE_LIMITS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LIMITS).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of five folds from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by language, source and size."""
    doc_metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    shard_assignments = assign_shards(
        materialize(doc_metadata, "document-outlines"),
        dimensions=["lang", "source", "size"],
        shards=SHARDS,
        tie_break=["text_crc32", "doc_id"],
    )
    return shard_assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
        "lang",
        "source",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 1,024 tokens."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, as written or with other values put in."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    settings = JoinSettings(shingle_words=3, threshold=0.9)
    return find_similarity_groups(read_corpus_table(spark, data_dir), settings)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on URL rules or host reputation."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token files, then read them back and return checksums."""
    output_dir = scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir)
    write_token_files(docs, output_dir, tokenizer_path(TRAINING_TOKENIZER), END_ID)
    decoded = read_token_files(spark, output_dir)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
