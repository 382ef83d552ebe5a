import pytest

from starloom.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    documents,
    replace_random_words,
    in_order,
    generate_text,
    collect_results,
    split_on_whitespace,
)


def brute_force(rows, width):
    def extract_ngrams(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in (
            extract_ngrams(split_on_whitespace(text)) if doc_id is not None else []
        ):
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    for doc_id, text in rows:
        words, removed_indices = split_on_whitespace(text), set()
        for start, ngram in enumerate(extract_ngrams(words)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_indices.update(range(start, start + width))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, len(words), len(removed_indices), remaining_words


@pytest.mark.parametrize("width", [3, 13])
def test_removes_exactly_the_ngrams_seen_in_earlier_documents(spark, width):
    long_text = generate_text("long", 300_000)
    passage = generate_text("passage", 200)
    words = generate_text("overlap", 30).split()
    texts = [
        None,
        "",
        " \t",
        "short",
        "short",
        passage,
        long_text,
        replace_random_words(long_text, 1, 5000),
    ]
    texts += [
        f"{generate_text(n, n)} {passage} {generate_text(-n, n)}" for n in range(30)
    ]
    texts += [
        passage.upper(),
        passage.replace(" ", "\r\n"),
        passage.replace(" ", "\xa0"),
    ]
    # Overlapping repeats: greedy factorization of the last text ends a factor inside another repeat.
    texts += [" ".join(part) for part in (words[:20], words[10:25], words[14:], words)]
    texts += [generate_text("edge", num_words) for num_words in (40, 12, 13, 14)]
    texts += [
        "é " * 500,
        "é " * 900,
        *(generate_text(seed, 200, vocabulary=2) for seed in range(20)),
    ]
    rows = list(enumerate(texts, -10))
    rows += [
        rows[5],
        rows[9],
        (rows[5][0], generate_text("own", 20)),
        (None, passage),
        (None, "é " * 20),
    ]

    result = remove_repeated_substrings(documents(spark, rows), width)
    result = collect_results(result, "doc_id", "n_words", "n_removed", "text")
    expected = in_order(brute_force(rows, width))
    assert (
        in_order((*row[:3], split_on_whitespace(row[3])) for row in result) == expected
    )


def test_preserves_whitespace_in_remaining_text(spark, as_if_large):
    rows = [(1, "a b c d"), (2, " x\ta b\nc  y\n\nb c d"), (3, None)]
    deduplicated_df = remove_repeated_substrings(documents(spark, rows), min_words=3)
    assert collect_results(deduplicated_df, "doc_id", "text", "duplicate_spans") == [
        (1, "a b c d", []),
        (2, " x\ty\n\n", [{"start": 1, "end": 4}, {"start": 5, "end": 8}]),
        (3, None, []),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_words(spark, rows):
    assert (
        collect_results(
            remove_repeated_substrings(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )
