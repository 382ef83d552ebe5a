"""Toxicity scoring tests. All insults and their obfuscated spellings are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.folding import TextNormalizer
from starloom.llm.toxicity import (
    PADDING_WORDS,
    SEED_LEXICON,
    Lexicon,
    LexiconMatcher,
    fit_lexicon,
    score_toxicity,
)
from tests.llm.corpora import documents, in_order, generate_text, collect_results
from tests.support import create_partitioned_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"snark": 1.0, "old snark": 2.0, "boojum": 0.5}, ("snark hunt",), threshold=0.1
)


@pytest.fixture(scope="module")
def fold():
    return TextNormalizer()


@pytest.fixture(scope="module")
def matcher():
    return LexiconMatcher(LEXICON)


def test_normalizes_obfuscated_spellings(fold):
    obfuscated = [
        "IDIOTS",
        "1d10t5",
        "іdіоtѕ",
        "i\u0336diots",
        "ｉｄｉｏｔｓ",
        "𝐢𝐝𝐢𝐨𝐭𝐬",
        "!d!ots!!",
    ]
    obfuscated.append("id\u200biot$")
    assert set(fold(obfuscated)) == {" idiots "}
    assert fold(["Año", "an\u0303o"]) == [" año "] * 2
    assert fold(["l0ser"]) == fold(["1oser"]) == fold(["Loser"])


def test_normalization_strips_standalone_numbers_and_punctuation(fold):
    assert fold([None, "", "455 $5", "a,b\n\n c!", "한국"]) == [
        " ",
        " ",
        " ",
        " a b c ",
        " 한국 ",
    ]


@settings(deadline=None)
@given(
    words=st.lists(st.sampled_from(["snark", "old", "hunt", "boojum", "snarky", "x"]))
)
def test_score_is_normalized_term_weight_excluding_exception_phrases(matcher, words):
    weight = 0.5 * words.count("boojum")
    for prev_word, word, next_word in zip(["", *words], words, [*words[1:], ""]):
        weight += (word == "snark") * ((next_word != "hunt") + 2 * (prev_word == "old"))
    density = weight / (len(words) + PADDING_WORDS) ** 0.5
    (result,) = matcher.assess(pa.array([", ".join(words)])).to_pylist()
    assert result["toxicity"] == pytest.approx(density / (density + LEXICON.threshold))


def test_stem_matches_longer_words_without_double_counting():
    matcher = LexiconMatcher(Lexicon({"snark*": 1.0, "snarky": 3.0}, ("snarks hunt",)))
    texts = ["snark", "snarks", "unsnarked", "snarky", "snarks hunt"]
    terms = matcher.assess(pa.array(texts)).field("toxic_terms").to_pylist()
    assert terms == [[], ["snark*"], [], ["snarky"], []]


def test_handles_edge_case_rows(spark):
    cases = [
        (1, "You 0ld SN4RK!", True, ["oid snark", "snark"]),
        (1, "You 0ld SN4RK!", True, ["oid snark", "snark"]),
        (None, "the snark hunt", False, []),
        (2, None, False, []),
        (3, "", False, []),
        (4, generate_text(1, 400_000) + " snark", False, ["snark"]),
        (5, generate_text(1, 50_000) + " snark" * 1000, True, ["snark"]),
    ]
    scored_df = score_toxicity(documents(spark, [case[:2] for case in cases]), LEXICON)
    assert collect_results(
        scored_df, "doc_id", "text", "is_toxic", "toxic_terms"
    ) == in_order(cases)
    assert score_toxicity(documents(spark, [])).collect() == []
    assert collect_results(
        score_toxicity(documents(spark, [(1, "x")]), Lexicon({})), "toxicity"
    ) == [(0,)]


def test_fitted_lexicon_classifies_unlabelled_documents(spark, as_if_large):
    toxic_terms = ["snark", "boojum", "jubjub", "frumious"]
    rows = []
    for doc_id in range(300):
        toxic_suffix = f" {toxic_terms[doc_id % 4]} {toxic_terms[doc_id % 3]}" * (
            doc_id % 5 == 0
        )
        rows.append(
            (doc_id, generate_text(doc_id, 40 + doc_id, vocabulary=300) + toxic_suffix)
        )
    duplicate_rows = [
        (doc_id, "snark boojum bystander") for doc_id in range(300, 320, 5)
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id in [*range(200), *range(300, 320)]
    ]
    inflected_rows = [
        (doc_id, f"w1 gyre{'abcdefg'[doc_id % 7]}") for doc_id in range(500, 535, 5)
    ]
    labels += [(doc_id, 1) for doc_id, _ in inflected_rows[1:]]
    labels += [(0, 0), (0, 1), (1, None), (None, 1), (999, 1)]
    docs_df = documents(
        spark,
        rows + duplicate_rows + inflected_rows + [(301, None), (401, "bystander " * 2)],
    )

    lexicon = fit_lexicon(docs_df, create_partitioned_df(spark, labels, LABELS_SCHEMA))
    assert set(lexicon.weights) - set(SEED_LEXICON.weights) == {*toxic_terms, "gyre*"}
    predictions = collect_results(
        score_toxicity(docs_df, lexicon), "doc_id", "is_toxic"
    )
    assert all(is_toxic == (doc_id % 5 == 0) for doc_id, is_toxic in predictions)


def train_lexicon_weights(spark, toxic_rows, **options):
    labels_df = create_partitioned_df(
        spark, [(doc_id, 1) for doc_id, _ in toxic_rows], LABELS_SCHEMA
    )
    lexicon = fit_lexicon(
        documents(spark, toxic_rows), labels_df, Lexicon({}), **options
    )
    return dict(lexicon.weights)


def test_duplicate_texts_and_rows_count_once_in_document_frequency(spark):
    rows = [(doc_id, f"snark {generate_text(doc_id, 1)}") for doc_id in (1, 1, 1, 2, 3)]
    rows += [(doc_id, "bystander") for doc_id in range(10, 30)]
    assert train_lexicon_weights(spark, rows) == {"snark": 0.5}


def test_spurious_terms_do_not_displace_required_terms(spark, monkeypatch):
    rows = [(n, f"boojum frumious passer stranger watcher {n}") for n in range(9)]
    rows += [(n, f"snark {n}") for n in range(10, 13)]
    expected = {"boojum": 0.75, "frumious": 0.75, "snark": 0.5}
    assert train_lexicon_weights(spark, rows, max_terms=3) == expected
    monkeypatch.setattr("starloom.llm.toxicity._TERMS_PER_PASS", 3)
    assert train_lexicon_weights(spark, rows, max_terms=3) == expected


def test_raises_when_max_terms_exceeded(spark):
    with pytest.raises(ValueError, match="max_terms"):
        train_lexicon_weights(
            spark, [(n, f"snark boojum {n}") for n in range(3)], max_terms=1
        )


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_returns_seed_lexicon_for_uninformative_labels(spark, labels):
    docs_df = documents(spark, [(1, "some words")])
    assert (
        fit_lexicon(docs_df, create_partitioned_df(spark, labels, LABELS_SCHEMA))
        == SEED_LEXICON
    )
