"""Test line-level cleaning on handwritten examples and against the reference SQL."""

from bounceback.llm.line_rules import LineRules, clean_documents
from bounceback.llm.queries import line_rule_verdicts
from bounceback.llm.queries_sql import LINE_RULE_VERDICTS
from tests.llm.corpus import (
    make_dataframe,
    plan_of,
    generate_text,
    query_documents,
    read_stored_table,
    sort_rows,
)
from tests.support import assert_same_table, to_pandas


def test_each_rule_removes_only_matching_lines(spark):
    valid_lines = [
        "She said “it works.”",
        "",
        "Wow!",
        "It costs $5 & up, a 10% rise over last year.\r",
    ]
    navigation = ["Home | News | About us.", "Shop > Shoes > Boots", "  Read more » "]
    boilerplate = ["© Example. All Rights Reserved.", "This site uses cookies."]
    punctuation = ["a heading without an end", "BUY!! NOW!! CHEAP!!", "x### y$$$ z."]
    text = "\n".join(
        [
            navigation[0],
            *valid_lines[:2],
            *boilerplate,
            *navigation[1:],
            *valid_lines[2:],
        ]
    )
    row = clean_documents(
        make_dataframe(spark, [(1, "\n".join([text, *punctuation]))])
    ).first()

    assert row.clean_text == "\n".join(valid_lines)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (3, 2, 3)
    assert row.lost_chars == len("".join(navigation + boilerplate + punctuation))


def test_rejects_document_when_over_half_of_text_is_removed(spark):
    rows = [(1, "Fine words.\n" + "x" * 11), (2, "Fine words.\n" + "x" * 12)]
    cleaned = clean_documents(make_dataframe(spark, rows), LineRules(min_words=1))
    assert sort_rows(cleaned.select("doc_id", "kept")) == [(1, True), (2, False)]


def test_base_metrics_and_thresholds(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count)) + "."

    rows = [
        (1, "a b c d\na b c\n\na b c\n\né#|"),
        (2, "x x x x"),
        (3, make_distinct_words(49)),
        (4, make_distinct_words(50)),
        (5, "r " * 30 + make_distinct_words(30)),
        (6, "r " * 31 + make_distinct_words(30)),
        (7, None),
    ]
    results_by_id = {
        row.doc_id: row
        for row in clean_documents(make_dataframe(spark, rows)).collect()
    }
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [results_by_id[1][name] for name in metrics] == [11, 13, 2, 1, 9]
    assert [results_by_id[2][name] for name in metrics] == [4, 4, 0, 0, 4]
    assert [results_by_id[7][name] for name in metrics] == [0, 0, 0, 0, 0]
    assert sorted(
        doc_id for doc_id, row in results_by_id.items() if not row.base_failed
    ) == [4, 5]
    assert sorted(doc_id for doc_id, row in results_by_id.items() if row.kept) == [4, 5]


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct n-grams, 32-bit hash collisions are almost certain.
    text = " ".join(map(str, range(400_000)))
    assert (
        clean_documents(make_dataframe(spark, [(1, text)])).first().n_repeat_words == 0
    )


def test_line_rule_verdicts_match_reference_sql(
    spark, small_dir, odd_corpus, empty_corpus
):
    for data_dir in (small_dir, odd_corpus, empty_corpus):
        expected = query_documents(
            read_stored_table(data_dir).select(["doc_id", "text"]), LINE_RULE_VERDICTS
        )
        assert_same_table(line_rule_verdicts(spark, data_dir), expected)


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, medium_dir):
    verdicts = to_pandas(line_rule_verdicts(spark, medium_dir))
    labelled = verdicts.merge(read_stored_table(medium_dir, "labels").to_pandas())
    retention_rates = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.05


def test_plan_has_no_shuffle_or_python_udf_and_splits_words_once(spark, small_dir):
    verdicts = line_rule_verdicts(spark, small_dir)
    for plan in map(plan_of, (verdicts, verdicts.where("kept"))):
        assert "Exchange" not in plan and "Python" not in plan
        assert plan.count(r"regexp_extract_all(coalesce(text") == 2


def test_clean_text_is_unchanged(spark):
    row = clean_documents(make_dataframe(spark, [(1, generate_text(1))])).first()
    assert row.kept and row.clean_text == generate_text(1)
