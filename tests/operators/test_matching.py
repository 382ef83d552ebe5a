"""Tests for text similarity joins (checked against brute force) and connected components."""

import random
from collections import defaultdict
from itertools import combinations, product

import pytest

from starloom.operators.components import connected_components
from starloom.operators.edit_distance import edit_distance_join
from starloom.operators.similar_texts import find_similar_texts
from starloom.storage.scratch import measure
from tests.brute_force import edit_distance, jaccard, trigrams
from tests.support import assert_same_rows, create_partitioned_df, collect_tuples


@pytest.mark.parametrize(("max_edits", "comparisons_per_text"), [(3, 1000), (2, 2)])
def test_splitting_an_oversized_block_preserves_all_pairs(
    spark, max_edits, comparisons_per_text
):
    rng = random.Random(max_edits)

    def generate_rows():
        stems = ["".join(rng.choices("abc𝔘", k=rng.randrange(9))) for _ in range(90)]
        return {(rng.choice([1, 1, 1, None]), f"st{stem}clinic") for stem in stems} | {
            (1, "a")
        }

    left, right = generate_rows(), generate_rows()
    expected = [
        (left_block, left_text, right_text, distance)
        for (left_block, left_text), (right_block, right_text) in product(left, right)
        if left_block == right_block
        and (distance := edit_distance(left_text, right_text)) <= max_edits
    ]
    input_dfs = [
        create_partitioned_df(spark, [*rows] * 2, "block int, text string")
        for rows in (left, right)
    ]
    assert_same_rows(
        edit_distance_join(*input_dfs, ["block"], max_edits, comparisons_per_text),
        expected,
    )


@pytest.mark.parametrize("crowded", [1000, 2])
def test_finds_similar_texts_with_exact_similarity_scores(spark, crowded):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abcdefgh𝔘", k=40)) for _ in range(15)]
    texts = sorted(
        {stem[rng.randrange(9) :] + "healthcentre" for stem in stems * 6} | {"aaa"}
    )
    true_pairs = {
        (left_id, right_id): similarity
        for left_id, right_id in combinations(range(len(texts)), 2)
        if (similarity := jaccard(trigrams(texts[left_id]), trigrams(texts[right_id])))
        >= 0.8
    }
    measured_texts = measure(
        create_partitioned_df(spark, enumerate(texts), "id int, text string")
    )
    matches = collect_tuples(find_similar_texts(measured_texts, 0.8, crowded))
    assert all(
        similarity == true_pairs[left_id, right_id]
        for left_id, right_id, similarity in matches
    )
    assert len(set(matches)) == len(matches) >= 0.98 * len(true_pairs) > 50


def test_connected_components_of_path_star_and_cycle_graphs(spark, at_both_sizes):
    path_edges = [(node, node + 1) for node in range(30)]
    star_edges = [(node, 100) for node in range(101, 160)]
    cycle_edges = [(200, 201), (201, 202), (202, 200), (201, 200)]
    edges_df = create_partitioned_df(
        spark, [*path_edges, *star_edges, *cycle_edges, (300, 300)], "a int, b int"
    )
    members = defaultdict(list)
    for node, component in collect_tuples(connected_components(edges_df)):
        members[component].append(node)
    expected = [list(range(31)), list(range(100, 160)), [200, 201, 202]]
    assert sorted(map(sorted, members.values())) == expected
