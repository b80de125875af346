"""Run the corpus operators on the full tables in a data directory, with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.llm.digest_index import DigestIndex
from renewlens.llm.domains import DomainClassifier, fit_domains
from renewlens.llm.frames import text_hash
from renewlens.llm.language import fit_profiles, identify_languages
from renewlens.llm.licenses import scan_licenses
from renewlens.llm.mixing import compute_mixture
from renewlens.llm.near_duplicates import group_near_duplicates
from renewlens.llm.piece_model import PieceModel
from renewlens.llm.repeats import remove_repeated_substrings
from renewlens.llm.search import quantize, top_inner_products
from renewlens.llm.sharding import assign_shards
from renewlens.llm.token_counts import PieceAutomaton, count_tokens
from renewlens.llm.tokenizing import encode
from renewlens.session import new_scratch_path
from renewlens.sources.schemas import Table
from renewlens.sources.tables import read_table

DOCUMENTS = Table("documents")
EMBEDDINGS = Table("embeddings")
LABELS = Table("labels")

# Target fraction of tokens for each domain in the training mixture.
DOMAIN_WEIGHTS = {"clean": 0.93, "low_quality": 0.05, "toxic": 0.02}

MODEL_FILE = "piece_bpe_32k.model"
RECORD_OVERHEAD_BYTES = 16


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    is_held_out = F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(2))
    predictions = identify_languages(docs, fit_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    automaton = PieceAutomaton.load(vocabulary or default_model_path())
    return count_tokens(read_table(spark, data_dir, DOCUMENTS), automaton)


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates that meet the domain weights and preserve corpus size."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return compute_mixture(
        docs, fit_label_classifier(spark, data_dir), DOMAIN_WEIGHTS
    ).drop("text_hash")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, by language, source and length."""
    metadata = read_table(spark, data_dir, DOCUMENTS).select(
        "doc_id",
        (_byte_length("text") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        "lang",
        "source",
    )
    dimensions = {
        "lang": F.col("lang"),
        "source": F.col("source"),
        "length": F.log("size"),
    }
    return assign_shards(metadata, F.col("size"), dimensions, shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Identify which exact duplicate to keep, ignoring whitespace. Uses a new index by default."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return (
        DigestIndex(spark, index or new_scratch_path(spark)).add(docs).drop("text_hash")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return group_near_duplicates(docs, shingle_words=3, threshold=0.85).drop(
        "text_hash"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences named or quoted in each document, including line-wrapped notices."""
    return scan_licenses(read_table(spark, data_dir, DOCUMENTS), wrap_width=120).drop(
        "matches"
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_and_verify(read_table(spark, data_dir, DOCUMENTS), model)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and summarise the result for each document."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, DOCUMENTS), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - _byte_length("remaining")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def fit_label_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a toxic / low-quality / clean classifier on the labelled documents in `data_dir`."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 0, "low_quality")
        .when((F.col("toxic") == 0) & (F.col("quality") == 1), "clean")
    )
    labels = read_table(spark, data_dir, LABELS).select(
        "doc_id", domain.alias("domain")
    )
    return fit_domains(read_table(spark, data_dir, DOCUMENTS), labels)


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and a `round_trip` flag for lossless decoding."""
    model = PieceModel.load(model_path or default_model_path())
    hashed_docs = docs.select("doc_id", "text", text_hash())
    return encode(
        hashed_docs, model, keep=["doc_id", "text_hash"], with_decoded=True
    ).select(
        "doc_id",
        F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long").alias("n_tokens"),
        "token_ids",
        (F.xxhash64("decoded") == F.col("text_hash")).alias("round_trip"),
    )


def default_model_path() -> Path:
    """Return the path of the SentencePiece model under `TOKENIZER_DIR`."""
    return Path(os.environ["TOKENIZER_DIR"]) / MODEL_FILE


def _byte_length(column: str) -> Column:
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")
