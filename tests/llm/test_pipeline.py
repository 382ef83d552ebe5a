"""Corpus pipeline tests. All documents, insults and benchmark items are synthetic."""

import pytest

import corpus_pipeline
from starloom.llm.corpus import SCHEMAS, store
from starloom.llm.tokenization import decode
from starloom.sources.tables import write_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    CONFLICTING_SCHEMA,
    replace_random_words,
    in_order,
    generate_text,
    collect_results,
)
from tests.support import create_partitioned_df

BENCHMARK_ITEM = generate_text("item", 20)


@pytest.fixture
def side_tables(spark, data_dir):
    tables = {
        "labels": [(1, 1, 0), (2, None, 1)],
        "benchmark": [(1, BENCHMARK_ITEM)],
        "documents": [],
    }
    for name, rows in tables.items():
        write_table(create_partitioned_df(spark, rows, SCHEMAS[name]), data_dir, name)
    return data_dir


def test_each_stage_removes_expected_content(spark, side_tables):
    article = generate_text("article", 300)
    footer = generate_text("footer", 15)
    long_text = generate_text("other", 100_000)
    clean_rows = [
        (1, f"{article}\n{footer}"),
        (7, None),
        (8, ""),
        (8, ""),
        (None, "nameless"),
    ]
    toxic_row = (2, "you 1d10t, you stupid moron")
    duplicate_row = (3, clean_rows[0][1])
    near_duplicate_row = (4, replace_random_words(article, 1, 2))
    contaminated_row = (5, f"{generate_text('leak', 500)} {BENCHMARK_ITEM}")
    rows = [
        *clean_rows,
        toxic_row,
        duplicate_row,
        near_duplicate_row,
        contaminated_row,
        (6, f"{long_text}\n{footer}"),
    ]
    expected = {
        "toxicity": [row for row in rows if row != toxic_row],
        "line_dedup": [
            *clean_rows,
            near_duplicate_row,
            contaminated_row,
            (6, long_text),
        ],
        "jaccard_join": [*clean_rows, contaminated_row, (6, long_text)],
        "decontamination": [*clean_rows, (6, long_text)],
    }

    def make_full_row(doc_id, text):
        return (
            doc_id,
            text,
            None,
            "web",
            None if text is None else len(text),
            "mine",
            "mine",
        )

    schema = f"{SCHEMAS['documents']}, toxicity string, n_deleted string, {CONFLICTING_SCHEMA}"
    docs_df = create_partitioned_df(
        spark, [(*make_full_row(*row), *CONFLICTING_COLUMNS) for row in rows], schema
    )
    input_dtypes = docs_df.dtypes
    *filter_stages, (_, tokenize_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = store(stage(spark, docs_df, side_tables))
        assert docs_df.dtypes == input_dtypes
        assert collect_results(docs_df, *docs_df.columns[:7]) == in_order(
            make_full_row(*row) for row in expected[name]
        )
    decoded_df = tokenize_stage(spark, docs_df, side_tables).withColumn(
        "text", decode("token_ids")
    )
    assert collect_results(decoded_df, "doc_id", "text") == in_order(
        expected["decontamination"]
    )


def test_handles_empty_input(spark, side_tables):
    tokens_df = corpus_pipeline.run(spark, side_tables)
    assert "token_ids" in tokens_df.columns and tokens_df.collect() == []
