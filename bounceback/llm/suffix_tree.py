"""Probabilistic suffix tree: a variable-order, word-level language model.

Based on Ron, Singer and Tishby, "The power of amnesia" (1996). Each pass over the corpus extends
the frequent phrases by one word. A context becomes a state of the tree if its next-token
distribution diverges enough from that of its suffix. Each token is predicted by the longest state
that is a suffix of its history.

The vocabulary, phrases and states grow with the corpus, so they remain DataFrames and are joined.
The most frequent words and phrases are broadcast in a bounded head cache and bypass the joins.
Entries that were rare in training can still be hot keys during scoring. To handle that skew, hot
words are looked up without a shuffle and hot phrases are spread across many tasks.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.llm.frames import materialize_with_row_keys
from bounceback.llm.phrases import (
    KeyBloomFilter,
    count_phrases,
    compute_phrase_keys,
    sum_weights,
    compute_word_keys,
)
from bounceback.llm.ragged import (
    to_list_array,
    to_struct_array,
    lookup_indices,
    row_sums,
)
from bounceback.llm.tasks import bounded_slices, map_texts, sanitize_text
from bounceback.operators.skew import skew_aware_join
from bounceback.workspace import materialize, create_literal_table

# End-of-text token, also used as the start-of-text context. No word is empty, so it cannot collide.
BOUNDARY = ""

_MAX_UNHASHED_WORD_LENGTH = 64
_SLICE_BYTES = 8 * 2**20
_PHRASE_SLICE_BYTES = 4 * 2**20
_PHRASES_PER_HEAD_WORD = 8
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WEIGHTS_SCHEMA = "key long, count long, lift double, depth byte"
_WALK_RESULT_SCHEMA = (
    "n_tokens long, n_frequent long, log_counts double, log_lift double, depth long, "
    "rare array<string>, rare_phrases array<long>"
)


class SuffixTree(NamedTuple):
    """A fitted model: the ``vocabulary`` table (``word``, ``count``) and the tree's ``weights``.

    ``weights`` maps each phrase ``key`` to its training ``count`` and to the ``lift`` and ``depth``
    that each occurrence adds to a text. Lift is the log10 ratio of a probability to the probability
    under the suffix context. Depth is 1 for a state and 0 otherwise.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    weights: DataFrame
    depth: int
    head_size: int


class _Level(NamedTuple):
    """One tree level: equal-length contexts with frequent continuations, and the resulting phrases."""

    contexts: DataFrame
    phrases: DataFrame


class _HeadCache(NamedTuple):
    """The most frequent words and phrase weights, plus a Bloom filter of all weight keys."""

    words: pa.Array
    word_counts: np.ndarray
    keys: pd.Index
    lifts: np.ndarray
    depths: np.ndarray
    weighted: KeyBloomFilter


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    head_size: int = 2_000_000,
    min_count: int = 4,
    min_divergence: float = 2.0,
    smoothing: float = 8.0,
) -> SuffixTree:
    """Fit a suffix tree from exact counts over the ``text`` column, including duplicate rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Null
    text is treated as empty. Contexts have up to ``max_depth`` tokens. A phrase is frequent if it
    occurs at least ``min_count`` times, regardless of corpus size. A context is retained if its
    count times its Kullback-Leibler divergence from its suffix reaches ``min_divergence`` nats per
    frequent continuation, or if it is the suffix of a retained context. Each state is smoothed with
    ``smoothing`` pseudocounts from its suffix's distribution; the root uses add-one smoothing.
    Phrases are identified by a 64-bit hash.

    Scoring broadcasts at most ``head_size`` phrases and one eighth as many words, and joins the
    rest. ``head_size`` only affects how the work is distributed, not the scores.
    """
    if smoothing <= 0:
        raise ValueError(
            "smoothing must be positive, or unseen continuations have no probability"
        )
    vocabulary = _materialize_with_shuffle_cleanup(
        _count_occurrences(docs, lambda texts: _tokenize(texts)[0], "word", "string")
    )
    n_tokens, vocab_size = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()

    prev_phrases = vocabulary.where(F.col("count") >= min_count).select(
        F.xxhash64("word").alias("key"),
        F.lit(None).cast("long").alias("suffix"),
        "count",
    )
    probabilities = prev_phrases.withColumn(
        "chance", (F.col("count") + 1) / (n_tokens + vocab_size + 1)
    )
    smoothed_prob = (F.col("count") + smoothing * F.col("expected")) / (
        F.col("total") + smoothing
    )
    levels = []
    for length in range(1, max_depth + 1):
        generate_candidates = partial(
            _generate_candidates,
            length=length,
            frequent=KeyBloomFilter.of(prev_phrases),
        )
        counts = _materialize_with_shuffle_cleanup(
            count_phrases(
                docs, generate_candidates, n_tokens, min_count, _PHRASE_SLICE_BYTES
            )
        )
        if counts.isEmpty():
            break
        suffix_probs = probabilities.selectExpr("key AS suffix", "chance AS expected")
        phrases = _materialize_with_shuffle_cleanup(
            skew_aware_join(counts, suffix_probs, "suffix")
        )
        contexts = _materialize_with_shuffle_cleanup(
            _estimate_context_distributions(
                phrases, prev_phrases, min_divergence, smoothing
            )
        )
        levels.append(_Level(contexts, phrases))
        totals = contexts.select("context", "total")
        probabilities = skew_aware_join(phrases, totals, "context").withColumn(
            "chance", smoothed_prob
        )
        prev_phrases = phrases

    weights = create_literal_table(docs.sparkSession, [], _WEIGHTS_SCHEMA)
    lift = F.log10(smoothed_prob / F.col("expected")) - F.col("other_lift")
    for states, phrases in _prune_levels(levels):
        # A state applies its backoff lift to every next token; frequent continuations correct it.
        continuations = skew_aware_join(
            phrases, states.select("context", "total", "other_lift"), "context"
        )
        weights = weights.union(
            states.select("context", "total", "other_lift", F.lit(1))
        )
        weights = weights.union(continuations.select("key", "count", lift, F.lit(0)))
    weights = weights.groupBy("key").agg(
        F.max("count").alias("count"),
        F.sum("lift").alias("lift"),
        F.max("depth").cast("byte").alias("depth"),
    )
    return SuffixTree(
        vocabulary,
        n_tokens,
        vocab_size,
        _materialize_with_shuffle_cleanup(weights),
        len(levels),
        head_size,
    )


def score_documents(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Compute the log10 probability of each document, including its end token.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``base_score`` (unigram model), ``score`` (full tree)
    and ``mean_depth`` (of the states used). Null or empty text is a single end token. All
    out-of-vocabulary words share one symbol, so a tree fitted on an empty corpus scores every
    text 0. Other input columns are ignored.
    """
    walk_batch = partial(
        _walk_tree, head=_build_head_cache(tree), longest=tree.depth + 1
    )
    walk_col = map_texts(
        "text", walk_batch, _WALK_RESULT_SCHEMA, _PHRASE_SLICE_BYTES
    ).alias("walk")
    partial_scores = materialize_with_row_keys(
        docs.select("doc_id", walk_col).select("doc_id", "walk.*")
    )
    rare_word_scores = (
        skew_aware_join(
            partial_scores.select("row", F.explode("rare").alias("word")),
            tree.vocabulary,
            "word",
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    rare_phrase_keys = partial_scores.selectExpr("row", "rare_phrases AS keys")
    rare_phrase_scores = sum_weights(rare_phrase_keys, tree.weights).toDF(
        "row", "rare_lift", "rare_depth"
    )
    log_total = math.log10(tree.train_tokens + tree.distinct_tokens + 1)
    base_score = (
        F.col("log_counts") + F.zeroifnull("log_rare") - F.col("n_tokens") * log_total
    )
    joined = partial_scores.join(rare_word_scores, "row", "left").join(
        rare_phrase_scores, "row", "left"
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("n_rare")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("log_lift") + F.zeroifnull("rare_lift")).alias("score"),
        ((F.col("depth") + F.zeroifnull("rare_depth")) / F.col("n_tokens")).alias(
            "mean_depth"
        ),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the count per text, replacing very long words with digests."""
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(texts)).cast(pa.string())
    separator = pc.if_else(pc.equal(normalized, ""), "", " ")
    token_lists = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(normalized, BOUNDARY, separator)
    )
    tokens = token_lists.flatten()
    is_long = pc.greater(pc.binary_length(tokens), _MAX_UNHASHED_WORD_LENGTH)
    if is_long.true_count:
        long_words = tokens.filter(is_long).to_pylist()
        digests = [
            " " + hashlib.sha256(word.encode()).hexdigest() for word in long_words
        ]
        tokens = pc.replace_with_mask(tokens, is_long, pa.array(digests))
    return tokens, pc.list_value_length(token_lists).to_numpy().astype(np.int64)


def _count_occurrences(
    docs: DataFrame,
    extract_values: Callable[[pa.Array], pa.Array],
    column_name: str,
    data_type: str,
) -> DataFrame:
    """Return the corpus-wide ``count`` of each value that ``extract_values`` finds in the texts."""

    def count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in bounded_slices(batch["text"], _SLICE_BYTES):
                value_counts = pc.value_counts(extract_values(texts))
                yield pa.record_batch(
                    value_counts.flatten(), names=[column_name, "count"]
                )

    return (
        docs.select(sanitize_text("text").alias("text"))
        .mapInArrow(count_slices, f"{column_name} {data_type}, count long")
        .groupBy(column_name)
        .agg(F.sum("count").alias("count"))
    )


def _materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with eager shuffle cleanup so that shuffle files do not accumulate."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def _iter_ngram_keys(
    tokens: pa.DictionaryArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the key of the n-gram ending at each token and whether it is in one text."""
    token_ids = tokens.indices.to_numpy()
    keys = compute_word_keys(tokens.dictionary)[token_ids]
    within_text = np.ones(len(token_ids), bool)
    yield keys, within_text
    # One text's end token is the next text's start token; contexts never extend past it.
    follows_word = np.roll(token_ids, 1) != tokens.dictionary.index(BOUNDARY).as_py()
    while True:
        keys = compute_phrase_keys(np.roll(keys, 1), keys)
        yield keys, within_text
        within_text = np.roll(within_text, 1) & follows_word


def _generate_candidates(
    texts: pa.Array, length: int, frequent: KeyBloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``length``-token context and suffix keys of each potentially frequent phrase."""
    ngram_keys = _iter_ngram_keys(_tokenize(texts)[0].dictionary_encode())
    (keys, _), (_, within_text) = islice(ngram_keys, length - 1, length + 1)
    is_frequent = frequent.may_hold(keys)
    positions = np.flatnonzero(within_text & is_frequent & np.roll(is_frequent, 1))
    return keys[positions - 1], keys[positions]


def _estimate_context_distributions(
    phrases: DataFrame, prev_phrases: DataFrame, min_divergence: float, smoothing: float
) -> DataFrame:
    """Estimate each context's distribution over frequent continuations and an "other" bucket."""
    count, total = F.col("count"), F.col("total")
    context_stats = phrases.groupBy("context").agg(
        F.count("*").alias("continuations"),
        F.sum(count).alias("listed"),
        F.sum("expected").alias("expected"),
        F.sum(count * F.log(count / F.col("expected"))).alias("surprise"),
    )
    other_count = total - F.col("listed")
    other_ratio = F.when(other_count > 0, other_count / (1 - F.col("expected")))
    log_ratio_sum = F.col("surprise") + F.zeroifnull(other_count * F.log(other_ratio))
    divergence = log_ratio_sum - total * F.log(total)
    totals = prev_phrases.selectExpr("key AS context", "suffix", "count AS total")
    return context_stats.join(totals, "context").select(
        *totals.columns,
        (divergence >= min_divergence * F.col("continuations")).alias("diverges"),
        F.log10((F.zeroifnull(other_ratio) + smoothing) / (total + smoothing)).alias(
            "other_lift"
        ),
    )


def _prune_levels(levels: list[_Level]) -> Iterator[_Level]:
    """Yield levels deepest first, keeping contexts that diverge or are a suffix of a longer state."""
    states = None
    for contexts, phrases in reversed(levels):
        if states is None:
            states = contexts.where("diverges")
        else:
            required_suffixes = states.selectExpr(
                "suffix AS context", "true AS needed"
            ).distinct()
            flagged_contexts = contexts.join(required_suffixes, "context", "left")
            states = _materialize_with_shuffle_cleanup(
                flagged_contexts.where("diverges OR needed").drop("needed")
            )
        yield _Level(states, phrases)


def _build_head_cache(tree: SuffixTree) -> _HeadCache:
    words = _select_most_frequent(
        tree.vocabulary, tree.head_size // _PHRASES_PER_HEAD_WORD
    ).toArrow()
    weights = (
        _select_most_frequent(tree.weights, tree.head_size).drop("count").toArrow()
    )
    return _HeadCache(
        words["word"].combine_chunks(),
        words["count"].to_numpy(),
        pd.Index(weights["key"].to_numpy()),
        weights["lift"].to_numpy(),
        weights["depth"].to_numpy(),
        KeyBloomFilter.of(tree.weights),
    )


def _select_most_frequent(df: DataFrame, max_rows: int) -> DataFrame:
    """Select up to ``max_rows`` rows by highest ``count``; ties are all kept or all dropped."""
    histogram = df.groupBy("count").agg(F.count("*").alias("rows")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["rows"].to_numpy()) > max_rows
    ]
    return df.where(F.col("count") > int(excluded_counts.max(initial=0)))


def _walk_tree(texts: pa.Array, head: _HeadCache, longest: int) -> pa.Array:
    """Compute each text's partial scores from the head cache and list uncached words and phrases.

    The lifts along the path to a token's longest matching state sum to that state's total lift.
    """
    tokens, lengths = _tokenize(texts)
    encoded = tokens.dictionary_encode()
    log_lift = np.zeros(len(tokens))
    depth = np.zeros(len(tokens), np.int16)
    rare_positions, rare_keys = [], []
    for keys, within_text in islice(_iter_ngram_keys(encoded), longest):
        positions = np.flatnonzero(within_text & head.weighted.may_hold(keys))
        cache_indices = head.keys.get_indexer(keys[positions])
        hits = positions[cache_indices >= 0]
        misses = positions[cache_indices < 0]
        cache_indices = cache_indices[cache_indices >= 0]
        log_lift[hits] += head.lifts[cache_indices]
        depth[hits] += head.depths[cache_indices]
        rare_positions.append(misses)
        rare_keys.append(keys[misses])
    rare_positions = np.concatenate(rare_positions)
    rare_phrases = np.concatenate(rare_keys)[np.argsort(rare_positions, kind="stable")]
    n_rare_phrases = row_sums(
        np.bincount(rare_positions, minlength=len(tokens)), lengths
    )

    word_indices = lookup_indices(encoded.dictionary, head.words)[
        encoded.indices.to_numpy()
    ]
    is_rare = word_indices < 0
    n_rare = row_sums(is_rare, lengths)
    log_counts = np.append(np.log10(head.word_counts + 1), 0.0)
    return to_struct_array(
        n_tokens=lengths,
        n_frequent=lengths - n_rare,
        log_counts=row_sums(log_counts[word_indices], lengths),
        log_lift=row_sums(log_lift, lengths),
        depth=row_sums(depth, lengths),
        rare=to_list_array(tokens.filter(is_rare), n_rare),
        rare_phrases=to_list_array(rare_phrases, n_rare_phrases),
    )
