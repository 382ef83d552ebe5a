from statistics import mean

import pytest

from starloom.llm.fingerprints import MinHashConfig, with_fingerprints
from starloom.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    collect_results,
    shingle_set,
)
from tests.support import get_executed_plan, collect_tuples


def compute_similarities(spark, pairs, config=MinHashConfig()):
    pairs_df = create_small_dataframe(spark, pairs, "one string, other string")
    fingerprints_df = pairs_df.withColumns(
        {name: config.fingerprint(name) for name in pairs_df.columns}
    )
    return [
        value
        for (value,) in collect_tuples(
            fingerprints_df.select(config.likeness("one", "other"))
        )
    ]


@pytest.mark.parametrize(
    "shape", [MinHashConfig(), MinHashConfig(1024, bits=1), MinHashConfig(200, bits=8)]
)
def test_minhash_estimates_jaccard_similarity_without_bias(spark, shape):
    texts = [
        (generate_text(seed, num_words), num_words)
        for num_words in (30, 2000)
        for seed in range(100)
    ]
    pairs = [
        (text, replace_random_words(text, text, num_words // 15))
        for text, num_words in texts
    ]
    shingle_pairs = [
        (shingle_set(left, 5), shingle_set(right, 5)) for left, right in pairs
    ]
    expected = [len(left & right) / len(left | right) for left, right in shingle_pairs]
    errors = [
        estimate - exact
        for estimate, exact in zip(compute_similarities(spark, pairs, shape), expected)
    ]
    assert max(map(abs, errors)) < 0.15
    # Check the short texts separately because they leave most bins empty.
    assert abs(mean(errors[:100])) < 0.015 and abs(mean(errors[100:])) < 0.015


def test_similarity_is_one_for_equivalent_texts_and_low_for_unrelated_texts(spark):
    long_text = generate_text("long", 500_000)
    equivalent_pairs = [
        ("One two", "one\n two"),
        (None, ""),
        (" \t", ""),
        (long_text, long_text),
    ]
    unrelated_pairs = [(f"a{n}", f"b{n}") for n in range(200)] + [
        ("", "word"),
        (long_text, long_text[:1000]),
    ]
    similarities = compute_similarities(spark, equivalent_pairs + unrelated_pairs)
    assert similarities[:4] == [1, 1, 1, 1]
    assert 0 <= min(similarities[4:]) and max(similarities[4:]) < 0.1


def test_adds_packed_fingerprint_to_every_row(spark):
    rows = [(1, "a b"), (1, "a b"), (2, None), (None, "c")]
    actual = collect_results(
        with_fingerprints(documents(spark, rows)), "doc_id", "text", "fingerprint"
    )
    assert [
        (doc_id, text, len(fingerprint)) for doc_id, text, fingerprint in actual
    ] == [(*r, 128) for r in rows]
    assert collect_results(with_fingerprints(documents(spark, [])), "fingerprint") == []


def test_similarity_is_null_for_null_fingerprint(spark):
    fingerprints_df = with_fingerprints(
        create_small_dataframe(spark, [("a", None)], "text string, other binary")
    )
    assert "Exchange" not in get_executed_plan(fingerprints_df)
    assert collect_tuples(
        fingerprints_df.select(MinHashConfig().likeness("fingerprint", "other"))
    ) == [(None,)]


def test_bins_must_fill_whole_bytes():
    with pytest.raises(ValueError):
        MinHashConfig(bins=3, bits=4)
