import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.divide_skip import InvertedLists, merge_skip
from starloom.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from starloom.llm.words import Lists, sizes_to_offsets
from tests.llm.corpora import (
    documents,
    replace_random_words,
    in_order,
    generate_text,
    collect_results,
    shingle_set,
)
from tests.support import collect_tuples

SETS = st.lists(
    st.sets(st.integers(0, 15), min_size=1).map(sorted), min_size=1, max_size=12
)


@given(SETS, st.integers(1, 8), st.integers(0, 5), st.integers(5, 16))
def test_merge_skip_returns_all_ids_meeting_min_weight(
    posting_lists, min_weight, start, stop
):
    weights = [1 + i % 3 for i in range(len(posting_lists))]
    totals = [
        (n, sum(w for w, postings in zip(weights, posting_lists) if n in postings))
        for n in range(start, stop)
    ]
    actual = merge_skip(posting_lists, weights, min_weight, range(start, stop))
    assert actual == [
        (set_id, total) for set_id, total in totals if total >= min_weight
    ]


@settings(deadline=None)
@given(SETS, st.integers(1, 16))
def test_search_returns_exactly_the_sets_meeting_min_overlap(sets, min_overlap):
    index = InvertedLists(
        Lists(np.concatenate(sets), sizes_to_offsets(list(map(len, sets))))
    )
    actual = list(zip(*index.search(0, min_overlap, range(len(sets)))))
    overlaps = [len(set(sets[0]) & set(candidate)) for candidate in sets]
    assert actual == [
        (set_id, count) for set_id, count in enumerate(overlaps) if count >= min_overlap
    ]


def make_edge_case_corpus():
    chain_words = generate_text("chain", 160).split()
    cluster_text = generate_text("crowd", 130)
    long_text = generate_text("long", 150_000)
    common_prefix = generate_text("common", 20)
    texts = [
        None,
        "",
        " \n",
        "two words",
        "TWO\twords",
        "two",
        "é a b",
        "É a b",
        "a " * 9,
        "a a a",
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 4)]
    # Prefixes of one text that fall on both sides of each threshold and size band boundary.
    texts += [
        generate_text("nested", num_words)
        for num_words in (11, 12, 14, 20, 22, 31, 33, 34, 37, 62, 66, 69)
    ]
    texts += [
        replace_random_words(cluster_text, seed, 1 + seed % 3) for seed in range(60)
    ] + [cluster_text] * 40
    texts += [
        long_text,
        replace_random_words(long_text, 1, 1500),
        replace_random_words(long_text, 2, 20_000),
    ]
    texts += [f"{common_prefix} {generate_text(seed, seed % 7)}" for seed in range(40)]
    texts += [generate_text(seed, 12, vocabulary=2) for seed in range(40)]
    rows = [(1000 - 7 * i, text) for i, text in enumerate(texts)]
    return rows + [
        rows[12],
        (rows[13][0], generate_text("other", 30)),
        (None, cluster_text),
        (None, "nameless"),
    ]


def brute_force(rows, width, threshold_pct):
    shingle_sets = [shingle_set(text, width) for _, text in rows]

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    nodes = range(len(rows))
    adjacency = [
        [b for b in nodes if a != b and is_similar(shingle_sets[a], shingle_sets[b])]
        for a in nodes
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in adjacency[node]
            }
            - visited
        ):
            visited |= frontier
        member_ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(member_ids, default=None), len(
            adjacency[i]
        )


def assert_matches_brute_force(spark, width, threshold_pct, **options):
    rows = make_edge_case_corpus()
    clusters_df = cluster_similar_documents(
        documents(spark, rows), width, threshold_pct / 100, **options
    )
    assert in_order(collect_tuples(clusters_df.drop("version"))) == in_order(
        brute_force(rows, width, threshold_pct)
    )


def test_components_and_edge_counts_match_brute_force(spark):
    assert_matches_brute_force(spark, 3, 90)


def test_splitting_large_blocks_does_not_drop_or_duplicate_edges(spark, as_if_large):
    assert_matches_brute_force(spark, 5, 80, sets_per_slice=8)


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 200)
    expected_rows = [
        (1, text),
        (1, text),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "its own"),
        (None, "nameless"),
    ]
    duplicate_rows = [
        (5, text.upper()),
        (6, replace_random_words(text, 1, 2)),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, expected_rows + duplicate_rows)
    )
    assert collect_results(deduplicated_df, "doc_id", "text") == in_order(expected_rows)


def test_handles_empty_input(spark):
    assert cluster_similar_documents(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        cluster_similar_documents(documents(spark, []), threshold=0)
