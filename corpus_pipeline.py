"""Convert raw documents to token ids: filter by language, deduplicate, mix domains, and tokenize.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return input rows unchanged, including any extra columns, and each document appears at most once
after `exact_dedup`. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from renewlens.llm.digest_index import DigestIndex
from renewlens.llm.frames import select_kept_documents, stored_step
from renewlens.llm.language import fit_profiles, filter_by_language_score
from renewlens.llm.mixing import compute_mixture, resample
from renewlens.llm.near_duplicates import group_near_duplicates
from renewlens.llm.queries import (
    DOCUMENTS,
    DOMAIN_WEIGHTS,
    encode_and_verify,
    fit_label_classifier,
)
from renewlens.session import build_session, drop_materialized, new_scratch_path
from renewlens.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in `lang`."""
    return filter_by_language_score(docs, fit_profiles(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return select_kept_documents(
        docs, DigestIndex(spark, new_scratch_path(spark)).add(docs)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return select_kept_documents(
        docs, group_near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def domain_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains above their target weight. Upsampling the others would undo the dedup."""
    return resample(
        docs,
        compute_mixture(
            docs, fit_label_classifier(spark, sf_dir), DOMAIN_WEIGHTS, max_rate=1
        ),
    )


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode to its text."""
    return encode_and_verify(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("domain_mixing", domain_mixing),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in shared storage.

    A stage's tables are deleted once the next stage is materialized, so at most two stages are
    stored at a time.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        previous_docs = docs
        docs = stored_step(stage)(spark, docs, sf_dir)
        drop_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token ids."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.output_folder)
