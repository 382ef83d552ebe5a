"""Test queries on the sample corpus against reference SQL or by accuracy on held-out documents."""

import os
from pathlib import Path

import pytest

from starloom.llm import queries
from starloom.llm.corpus import read_corpus
from tests.support import assert_same_rows, run_named_query


@pytest.fixture(scope="module")
def smallest_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.mark.parametrize(
    "query",
    [queries.jaccard_components, queries.repeated_substrings, queries.archived_pages],
)
def test_matches_reference_sql(spark, smallest_dir, query):
    expected = run_named_query(query.__name__, smallest_dir)
    assert_same_rows(query(spark, smallest_dir).select(*expected[0]), expected)


def test_held_out_language_accuracy(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).where("held_out")
    labelled_df = predictions_df.join(
        read_corpus(spark, sample_dir, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_held_out_toxicity_f1_score(spark, sample_dir):
    predictions_df = queries.document_toxicity(spark, sample_dir).where("held_out")
    labelled_df = predictions_df.join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        labelled_df.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        > 0.9
    )


def test_all_tokenized_documents_pass_parity_and_round_trip_checks(spark, smallest_dir):
    encoded_df = queries.tokenized_documents(spark, smallest_dir)
    assert encoded_df.selectExpr("every(parity AND round_trip)").first()[0]


def test_readme_example_runs(spark):
    readme = Path(queries.__file__).with_name("README.md").read_text(encoding="utf-8")
    namespace = {}
    exec(readme.partition("```python")[2].partition("```")[0], namespace)
    assert_same_rows(namespace["tokens"].select("doc_id", "round_trip"), [(1, True)])
