"""Test that each pipeline stage removes exactly the documents it is expected to reject."""

import corpus_pipeline
from bounceback.llm.queries import WORD_TOKENIZER, read_corpus_table
from bounceback.workspace import materialize
from tests.llm.corpus import (
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    write_corpus,
)

BENCHMARK_ITEM = generate_text("benchmark item", 27)
CLEAN_DOCUMENTS = [
    (n, generate_text(n, 100 + 9 * n, lang), lang)
    for n, lang in enumerate(["aa", "bb"] * 30)
]
CLEAN_DOCUMENTS += [
    (None, generate_text("nameless", 300), None),
    (60, generate_text("long", 4000), "aa"),
]
REJECTED_DOCUMENTS_BY_STAGE = {
    "language_id": [(100, None, "aa"), (101, "", None), (102, "12 34 -- 56", "bb")],
    # Synthetic spam.
    "quality_classifier": [
        (n, generate_text(n).replace(" ", "$$$ "), "aa") for n in range(200, 220)
    ],
    "simhash_near_dedup": [
        CLEAN_DOCUMENTS[0],
        (300, CLEAN_DOCUMENTS[1][1], "bb"),
        (301, CLEAN_DOCUMENTS[-1][1] + " Ka.", "aa"),
    ],
    "benchmark_decontamination": [
        (400, f"{generate_text(400)}\n{BENCHMARK_ITEM}", "aa")
    ],
}
LABELS = [(n, 1) for n in range(10, 61)] + [(n, 0) for n in range(200, 215)]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = CLEAN_DOCUMENTS + [
        row
        for rejected_rows in REJECTED_DOCUMENTS_BY_STAGE.values()
        for row in rejected_rows
    ]
    data_dir = write_corpus(tmp_path, rows, LABELS, [(1, BENCHMARK_ITEM)])
    docs = read_corpus_table(spark, data_dir)
    *filters, (_, encode) = corpus_pipeline.STAGES

    assert [name for name, _ in filters] == list(REJECTED_DOCUMENTS_BY_STAGE)
    for name, stage in filters:
        filtered = materialize(stage(spark, docs, data_dir))
        for row in REJECTED_DOCUMENTS_BY_STAGE[name]:
            rows.remove(row)
        assert sort_rows(filtered.select("doc_id", "text", "lang")) == sort_rows(
            rows
        ), name
        assert filtered.dtypes == docs.dtypes and filtered.exceptAll(docs).isEmpty()
        docs = filtered

    tokenizer = load_reference_tokenizer(WORD_TOKENIZER)
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text, _ in CLEAN_DOCUMENTS
    ]
    assert sort_rows(
        encode(spark, docs, data_dir).select("doc_id", "ids")
    ) == sort_rows(expected)


def test_handles_edge_case_rows_without_labels_or_benchmark(spark, odd_corpus):
    rows_with_letters = {
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if any(map(str.isalpha, text or ""))
    }
    result = corpus_pipeline.run(spark, odd_corpus)
    assert sort_rows(result.select("doc_id")) == sort_rows(
        (doc_id,) for doc_id, _ in rows_with_letters
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
