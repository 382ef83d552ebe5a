import pytest

from starloom.llm.corpus import SCHEMAS
from starloom.llm.decontamination import flag_contamination
from tests.llm.corpora import (
    documents,
    replace_random_words,
    in_order,
    generate_text,
    collect_results,
    shingle_set,
)
from tests.support import create_partitioned_df

RESULT_COLUMNS = ("doc_id", "contaminated", "leaked_items", "containment")


def run_flag_leaks(spark, rows, items, **options):
    benchmark_df = create_partitioned_df(spark, items, SCHEMAS["benchmark"])
    return collect_results(
        flag_contamination(documents(spark, rows), benchmark_df, **options),
        *RESULT_COLUMNS,
    )


@pytest.mark.parametrize("item_bytes_per_pass", [10**6, 10_000])
def test_contamination_flags_match_brute_force(spark, item_bytes_per_pass):
    items = [
        (n, generate_text(f"item {n}", num_words))
        for n, num_words in enumerate([*range(5, 70, 2), 600])
    ]
    texts = [f"{generate_text(1, 400_000)} {items[3][1]} {items[4][1]}"]
    for item_id, item in items:
        for num_edits in range(5):
            texts.append(
                f"{generate_text(item_id, 50)} {replace_random_words(item, num_edits, num_edits)} {generate_text(num_edits, 300)}"
            )
            texts.append(item.split(" ", num_edits)[-1])
    rows = list(enumerate(texts))

    expected = []
    item_shingles = {item_id: shingle_set(item, 5) for item_id, item in items}
    for doc_id, text in rows:
        doc_shingles = shingle_set(text, 5)
        containment = {
            item_id: len(shingles & doc_shingles) / len(shingles)
            for item_id, shingles in item_shingles.items()
        }
        leaked_ids = [item_id for item_id in containment if containment[item_id] >= 0.8]
        expected.append(
            (
                doc_id,
                bool(leaked_ids),
                leaked_ids,
                max(containment.values()) * bool(leaked_ids),
            )
        )
    assert run_flag_leaks(
        spark, rows, items, item_bytes_per_pass=item_bytes_per_pass
    ) == in_order(expected)


def test_items_shorter_than_a_shingle_require_a_full_match(spark):
    items = [
        (num_words, generate_text(f"item {num_words}", num_words))
        for num_words in range(1, 7)
    ]
    rows = [
        (n, f"{generate_text(n, 30)} {item.upper()}, {generate_text('end', 30)}")
        for n, item in items
    ]
    non_matching_rows = [(-n, item.replace(" ", " gap ", 1)) for n, item in items[1:]]
    rows += [*non_matching_rows, (7, f"{items[1][1]} {items[5][1]}")]
    expected = [(n, True, [n], 1.0) for n, _ in items] + [(7, True, [2, 6], 1.0)]
    expected += [(doc_id, False, [], 0.0) for doc_id, _ in non_matching_rows]
    assert run_flag_leaks(spark, rows, [*items, (8, ""), (9, "?!")]) == in_order(
        expected
    )


def test_edge_case_rows(spark, as_if_large):
    question = "Où est le chat, mon ami?"
    items = [(1, question), (1, question), (2, question), (3, None), (4, "yes")]
    items.append((None, "a b c d e"))
    uppercase_text = "so ... OÙ EST\nLE CHAT!! MON AMI"
    rows = [
        (1, uppercase_text),
        (1, uppercase_text),
        (1, "yes"),
        (2, None),
        (3, ""),
        (None, "a b c d e"),
    ]
    question_match = (True, [1, 2], 1.0)
    short_match = (True, [4], 1.0)
    no_match = (False, [], 0.0)
    assert run_flag_leaks(spark, rows, items) == in_order(
        [
            (1, *question_match),
            (1, *question_match),
            (1, *short_match),
            (2, *no_match),
            (3, *no_match),
            (None, True, [], 1.0),
        ]
    )


def test_empty_tables(spark):
    assert run_flag_leaks(spark, [(1, generate_text(1, 9))], []) == [
        (1, False, [], 0.0)
    ]
    assert run_flag_leaks(spark, [], [(1, generate_text(1, 9))]) == []
