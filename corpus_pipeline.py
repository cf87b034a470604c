"""Corpus pipeline: language ID, quality filtering, near-deduplication, decontamination and BPE.

Each stage takes the session, the remaining documents and the input table directory. The first four
filter rows and preserve all columns, including extra columns with any name. All columns are
nullable, null text is treated as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from bounceback.llm import bpe, decontamination, language_id, quality_model, simhash
from bounceback.llm.queries import WORD_TOKENIZER, read_corpus_table, add_token_digests
from bounceback.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages.

    The model is trained on rows that have a ``lang`` and applied to all rows.
    """
    return language_id.keep_identified(docs, language_id.fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. If none are labelled, keep them all."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = quality_model.fit_quality_model(
        quality_model.compute_document_statistics(docs), labels
    )
    return docs.where(quality_model.quality_score("text", model) >= 0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows and exact or near-duplicate texts, keeping the smallest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that hold half or more of a benchmark item, in whatever order."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids`` to each row, along with digests of the ids and the decoded text."""
    return add_token_digests(bpe.encode_and_decode(docs, bpe.Codec(WORD_TOKENIZER)))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
