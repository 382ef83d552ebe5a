import random
import string

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.language import identify_languages, fit_language_model
from tests.llm.corpora import documents, in_order, collect_results
from tests.support import create_partitioned_df

EXAMPLES_SCHEMA = "text string, lang string"


def generate_language_text(language, seed, num_words):
    """Generate text in a synthetic language built from twelve language-specific syllables."""
    letters = random.Random(language).choices(string.ascii_lowercase + "éßж", k=24)
    syllables = ["".join(pair) for pair in zip(letters[::2], letters[1::2])]
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def train_language_model(spark, languages):
    examples = [
        (generate_language_text(lang, seed, 30), lang)
        for lang in languages
        for seed in range(10)
    ]
    examples += [
        (generate_language_text(languages[0], seed, 300), languages[0])
        for seed in range(30)
    ]
    examples += [(None, "none"), ("123", "digits"), ("unlabelled", None)]
    return fit_language_model(create_partitioned_df(spark, examples, EXAMPLES_SCHEMA))


@pytest.mark.parametrize("count, distance", [(2, 1), (4, 4), (12, 12)])
def test_classifies_unseen_texts(spark, count, distance):
    languages = [f"l{i:02}" for i in range(count)]
    model = train_language_model(spark, languages)
    assert model.languages == tuple(languages)
    hamming_distances = (model.codewords[:, None] != model.codewords).sum(axis=2)
    assert hamming_distances[np.triu_indices(count, 1)].min() >= distance

    texts = pa.array(
        [
            generate_language_text(lang, -seed, 6)
            for lang in languages
            for seed in range(100, 130)
        ]
    )
    probabilities = model.probabilities(texts)
    assert (
        probabilities.argmax(axis=1) == np.repeat(np.arange(count), 30)
    ).mean() > 0.98
    assert np.allclose(probabilities[5:6], model.probabilities(texts[5:6]), atol=1e-6)


def test_handles_edge_case_rows(spark):
    model = train_language_model(spark, ["aa", "bb", "cc"])
    monolingual_text = generate_language_text("bb", 99, 20)
    mixed_text = (
        generate_language_text("aa", 99, 2) + " " + generate_language_text("bb", 99, 2)
    )
    language_switch_text = (
        generate_language_text("aa", 1, 20_000)
        + " "
        + generate_language_text("cc", 2, 200_000)
    )
    cases = [
        (1, monolingual_text, "bb", False),
        (1, monolingual_text, "bb", False),
        (None, f"{monolingual_text.upper()} 12345 !!!", "bb", False),
        (2, language_switch_text, "cc", False),
        (3, None, "und", True),
        (4, "", "und", True),
        (5, "12 + ½ € 😀", "und", True),
    ]
    predictions_df = identify_languages(
        documents(spark, [case[:2] for case in cases] + [(6, mixed_text)]), model
    )
    rows = collect_results(
        predictions_df, "doc_id", "text", "lang_pred", "ambiguous", "lang_score"
    )
    assert [row[:4] for row in rows if row[0] != 6] == in_order(cases)
    assert [row[3] for row in rows if row[0] == 6] == [True]
    assert all(
        (score == 0) == (lang == "und") and score <= 1 for _, _, lang, _, score in rows
    )


@pytest.mark.parametrize(
    "examples, expected", [([], ("und", 0.0)), ([("abc", "x")], ("x", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, examples, expected):
    model = fit_language_model(create_partitioned_df(spark, examples, EXAMPLES_SCHEMA))
    predictions_df = identify_languages(documents(spark, [(1, "word")]), model)
    assert collect_results(predictions_df, "lang_pred", "lang_score") == [expected]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError):
        fit_language_model(
            create_partitioned_df(spark, [("a", "x"), ("b", "y")], EXAMPLES_SCHEMA),
            max_languages=1,
        )
