"""Jobs that run the corpus operators on a directory of tables with production parameters.

The directory contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``), ``labels``
(``doc_id``, ``quality``) and ``benchmark`` (``item_id``, ``text``). Jobs that train a model hold
out one fold of the documents and flag it in the output, so generalization can be evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.llm import (
    bpe,
    decontamination,
    language_id,
    line_rules,
    quality_model,
    sharding,
    simhash,
    suffix_tree,
    token_store,
    warc,
    warc_derivatives,
)
from bounceback.sources import files
from bounceback.workspace import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
ROW_OVERHEAD_BYTES = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(files.join(data_dir, f"{table_name}.parquet"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether a row is in ``fold``, by CRC-32 of the ``doc_id`` string; null ids use fold 0."""
    return F.crc32(F.concat_ws("", "doc_id").cast("binary")) % n_folds == fold


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a probabilistic suffix tree trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(2, 7)
    tree = suffix_tree.fit_suffix_tree(docs.where(~is_held_out))
    return suffix_tree.score_documents(docs, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_depth",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on two of three folds."""
    is_held_out = in_fold(1, 3)
    doc_stats = quality_model.compute_document_statistics(
        read_corpus_table(spark, data_dir)
    )
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    model = quality_model.fit_quality_model(doc_stats, train_labels)
    predicted = (F.col("score") >= 0.5).cast("int")
    return quality_model.score_document_statistics(doc_stats, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards balanced by row count, co-locating duplicate texts.

    ``law`` is the balancing criterion. ``grown_shard`` is null because adding a shard requires
    a full reshard.
    """
    return sharding.shard_documents(read_corpus_table(spark, data_dir), shards).select(
        "doc_id",
        (F.col("text_bytes") + ROW_OVERHEAD_BYTES).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a neural network trained on three of four folds."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(2, 4)
    model = language_id.fit_language_model(docs.where(~is_held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str = BYTE_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to a token store, then read it back and summarize each document."""
    store_dir = resolve_output_folder(spark, output_dir, "tokens")
    docs = read_corpus_table(spark, data_dir)
    store = token_store.write_token_store(docs, store_dir, tokenizer_file, end_id)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return store.read().select("doc_id", "start", n_tokens, "ids_crc32")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say of every document whether it holds half or more of a benchmark item, and of which."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.build_contamination_report(
        read_corpus_table(spark, data_dir), benchmark
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line filtering."""
    return line_rules.clean_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_chars",
    )


def archive_derivatives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build metadata and plain-text archives from a WARC directory and return their index."""
    derivatives_dir = resolve_output_folder(spark, output_dir, "derivatives")
    return warc_derivatives.build_derivatives(
        warc.read_archives(spark, data_dir), derivatives_dir
    ).index()


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    tokenized = bpe.encode_and_decode(
        read_corpus_table(spark, data_dir), bpe.Codec(tokenizer_file)
    )
    return add_token_digests(tokenized).drop("ids")


def add_token_digests(tokenized: DataFrame) -> DataFrame:
    """Add the token count and SHA-256 of ``ids``, and replace ``decoded`` with its SHA-256."""
    decimal_ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


JOBS = (
    archive_derivatives,
    document_languages,
    line_rule_verdicts,
    quality_scores,
    suffix_tree_scores,
    simhash_groups,
    benchmark_contamination,
    balanced_shards,
    bpe_digests,
    stored_token_ids,
)
