"""Test the probabilistic suffix tree against SQL and a pure-Python reference model."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from bounceback.llm.queries import suffix_tree_scores
from bounceback.llm.queries_sql import UNIGRAM_SCORES
from bounceback.llm.suffix_tree import fit_suffix_tree, score_documents
from tests.llm.corpus import (
    NO_AUTOMATIC_BROADCASTS,
    make_dataframe,
    make_edge_case_rows,
    plan_of,
    generate_text,
    query_documents,
    read_stored_table,
    sort_rows,
    split_words,
)
from tests.support import assert_same_table, settings

END = None
DEPTH = 3
MIN_COUNT = 3
MIN_DIVERGENCE = 1.5
SMOOTHING = 5.0


class ReferenceSuffixTree:
    """Dict-based reference model that looks up distributions by the longest retained context."""

    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        self.frequent = {
            context: {
                token: count for token, count in counts.items() if count >= MIN_COUNT
            }
            for context, counts in self.after.items()
        }
        self.known = {}
        retained = [
            context for context in self.after if context and self.diverges(context)
        ]
        self.states = {
            context[start:] for context in retained for start in range(len(context))
        }

    @staticmethod
    def steps(text):
        tokens = [END, *split_words(text), END]
        return [
            (tuple(tokens[max(n - DEPTH, 0) : n]), tokens[n])
            for n in range(1, len(tokens))
        ]

    def others(self, context):
        """Return the total count and backoff probability of a context's infrequent next tokens."""
        if context not in self.known:
            frequent_counts = self.frequent[context]
            backoff_mass = 1 - sum(
                self.chance(context[1:], token) for token in frequent_counts
            )
            self.known[context] = (
                self.totals[context] - sum(frequent_counts.values()),
                backoff_mass,
            )
        return self.known[context]

    def chance(self, context, token):
        if not context:
            return (self.after[()][token] + 1) / (
                self.totals[()] + len(self.after[()]) + 1
            )
        backoff_prob = self.chance(context[1:], token)
        rare_count, backoff_mass = self.others(context)
        count = self.frequent[context].get(
            token, rare_count * backoff_prob / backoff_mass
        )
        return (count + SMOOTHING * backoff_prob) / (self.totals[context] + SMOOTHING)

    def diverges(self, context):
        frequent_counts = self.frequent[context]
        total = self.totals[context]
        bins = [
            (count, self.chance(context[1:], token))
            for token, count in frequent_counts.items()
        ]
        bins.append(self.others(context))
        gain = sum(
            count * math.log(count / total / prob) for count, prob in bins if count
        )
        return bool(frequent_counts) and gain >= MIN_DIVERGENCE * len(frequent_counts)

    def state(self, history):
        return (
            history
            if not history or history in self.states
            else self.state(history[1:])
        )

    def score(self, text):
        steps = [(self.state(history), token) for history, token in self.steps(text)]
        return (
            len(steps),
            sum(self.after[()][token] > 0 for _, token in steps),
            sum(math.log10(self.chance((), token)) for _, token in steps),
            sum(math.log10(self.chance(state, token)) for state, token in steps),
            sum(len(state) for state, _ in steps) / len(steps),
        )


def test_scores_match_reference_model(spark):
    rng = random.Random(1)
    phrases = ["to be or not", "not to BE so", "be or go", "x", "y", "z", "q" * 80]
    train_rows = [
        (n, " ".join(rng.choices(phrases, k=rng.randint(0, 30)))) for n in range(80)
    ]
    train_rows += make_edge_case_rows()
    unseen_rows = [(500, "to be or never seen"), (501, "q" * 80 + " " + "q" * 81)]

    train_df = make_dataframe(spark, train_rows)
    tree = fit_suffix_tree(train_df, DEPTH, 0, MIN_COUNT, MIN_DIVERGENCE, SMOOTHING)
    reference = ReferenceSuffixTree([text for _, text in train_rows])
    actual = sort_rows(
        score_documents(make_dataframe(spark, train_rows + unseen_rows), tree)
    )
    expected = sort_rows(
        (doc_id, *reference.score(text)) for doc_id, text in train_rows + unseen_rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]

    assert {len(state) for state in reference.states} == {1, 2, 3}
    assert ("x", "y") in reference.after and ("x", "y") not in reference.states
    symbols = [*reference.after[()], "unseen word"]
    for state in (("be",), ("to", "be"), ("not", "to", "be")):
        assert sum(
            reference.chance(state, symbol) for symbol in symbols
        ) == pytest.approx(1)


def test_base_scores_match_sql_and_tree_outperforms_them_on_holdout(spark, medium_dir):
    scores = suffix_tree_scores(spark, medium_dir).toArrow()
    documents = read_stored_table(medium_dir)
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in documents["doc_id"].to_pylist()
    ]
    expected = query_documents(
        documents.append_column("held_out", pa.array(is_held_out)), UNIGRAM_SCORES
    )
    assert_same_table(scores.select(expected.column_names), expected)

    held_out = scores.to_pandas().query("held_out")
    assert (held_out.score < 0).all() and (
        held_out.score > held_out.base_score
    ).mean() > 0.7


def test_rare_word_skewed_at_scoring_uses_broadcast_join(spark, tiny_slices):
    train_texts = ["to be or not to be"] * 5 + ["seldom said"]
    skewed_rows = [
        (n, "seldom unseen " * 50 + "to be" + " said" * (n == 0)) for n in range(20)
    ]
    train_df = make_dataframe(spark, list(enumerate(train_texts)))
    tree = fit_suffix_tree(train_df, DEPTH, 0, MIN_COUNT, MIN_DIVERGENCE, SMOOTHING)

    with settings(spark, NO_AUTOMATIC_BROADCASTS):
        scores_df = score_documents(make_dataframe(spark, skewed_rows), tree)
        assert "BroadcastHashJoin [word" in plan_of(scores_df)
        actual = sorted(map(tuple, scores_df.collect()))
    reference = ReferenceSuffixTree(train_texts)
    assert actual == [
        pytest.approx((doc_id, *reference.score(text)), rel=1e-9)
        for doc_id, text in skewed_rows
    ]


def test_skewed_rare_phrases_are_bucketed_without_explode(spark, monkeypatch):
    train_texts = ["to be or not to be"] * 5 + ["seldom said"]
    skewed_rows = [(n, "to be or not " * 50 * n) for n in range(20)]
    train_df = make_dataframe(spark, list(enumerate(train_texts)))
    tree = fit_suffix_tree(train_df, DEPTH, 0, MIN_COUNT, MIN_DIVERGENCE, SMOOTHING)
    monkeypatch.setattr("bounceback.llm.phrases._TOKENS_PER_BUCKET", 5000)

    scores_df = score_documents(make_dataframe(spark, skewed_rows), tree)
    assert "explode(rare_phrases" not in plan_of(scores_df)
    actual = sorted(map(tuple, scores_df.collect()))
    reference = ReferenceSuffixTree(train_texts)
    assert actual == [
        pytest.approx((doc_id, *reference.score(text)), rel=1e-9)
        for doc_id, text in skewed_rows
    ]


def test_retains_states_for_rare_phrase_in_large_corpus(spark):
    filler_rows = [(n, "a " * 100_000) for n in range(45)]
    rare_rows = [(100 + n, "seldom said passage") for n in range(4)]
    tree = fit_suffix_tree(make_dataframe(spark, filler_rows + rare_rows))
    actual = score_documents(make_dataframe(spark, rare_rows[:1]), tree).first()

    assert tree.train_tokens > 4_000_000
    assert actual.mean_depth >= 1 and actual.score > -3 > -20 > actual.base_score


@pytest.mark.parametrize("head_size, slot_bits", [(40, 22), (40, 1), (100_000, 22)])
def test_scores_are_independent_of_head_size_and_filter_saturation(
    spark, monkeypatch, head_size, slot_bits
):
    monkeypatch.setattr("bounceback.llm.phrases._MAX_SLOT_BITS", slot_bits)
    train_rows = [(n, generate_text(n % 25, 40)) for n in range(60)] + [
        (60, None),
        (61, ""),
        (62, " "),
    ]
    eval_rows = [*train_rows, (500, generate_text("unseen"))]
    train_df = make_dataframe(spark, train_rows)
    tree = fit_suffix_tree(
        train_df, DEPTH, head_size, MIN_COUNT, MIN_DIVERGENCE, SMOOTHING
    )
    reference = ReferenceSuffixTree([text for _, text in train_rows])

    assert tree.weights.where("depth = 1").count() == len(reference.states) > 40
    actual = sorted(
        map(tuple, score_documents(make_dataframe(spark, eval_rows), tree).collect())
    )
    assert actual == [
        pytest.approx((doc_id, *reference.score(text)), rel=1e-9)
        for doc_id, text in eval_rows
    ]


def test_rejects_zero_smoothing(spark):
    with pytest.raises(ValueError, match="smoothing must be positive"):
        fit_suffix_tree(make_dataframe(spark, []), smoothing=0)


def test_empty_training_set_gives_zero_scores(spark):
    tree = fit_suffix_tree(make_dataframe(spark, []))
    scores_df = score_documents(make_dataframe(spark, [(1, "any text")]), tree)
    assert sort_rows(scores_df) == [(1, 3, 0, 0.0, 0.0, 0.0)]


def test_empty_corpus_returns_no_scores(spark, empty_corpus):
    assert suffix_tree_scores(spark, empty_corpus).collect() == []
