import random
from os.path import commonprefix

from starloom.llm.line_dedup import delete_repeated_lines
from starloom.llm.suffix_array import SuffixArray
from tests.llm.corpora import documents, in_order, generate_text, collect_results
from tests.support import create_partitioned_df, collect_tuples

LONG_LINE = generate_text("line", 12)


def test_suffix_array_sorts_suffixes_and_computes_common_prefix_lengths(spark):
    rng = random.Random(1)
    sequences = [rng.choices([-5, 3], k=rng.randint(1, 12)) for _ in range(20)] + [
        [3] * 15
    ]
    suffix_array = SuffixArray.build(
        create_partitioned_df(
            spark, enumerate(sequences), "sequence bigint, symbols array<bigint>"
        )
    )
    positions = collect_tuples(
        suffix_array.suffixes.orderBy("ranks").select("sequence", "offset")
    )
    suffixes = [sequences[sequence_id][offset:] for sequence_id, offset in positions]
    assert suffixes == sorted(
        sequence[offset:] for sequence in sequences for offset in range(len(sequence))
    )

    adjacent_pairs = [(*left, *right) for left, right in zip(positions, positions[1:])]
    schema = "sequence bigint, offset int, other_sequence bigint, other_offset int"
    lcp_df = suffix_array.common_prefixes(
        create_partitioned_df(spark, adjacent_pairs, schema)
    )
    expected_lengths = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert sorted(collect_tuples(lcp_df)) == sorted(
        (*pair, n) for pair, n in zip(adjacent_pairs, expected_lengths)
    )


def brute_force(rows, min_lines):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, deleted_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for width in {1, max(2, min_lines)}:
            for start in range(len(nonblank_indices) - width + 1):
                run = tuple(lines[i] for i in nonblank_indices[start : start + width])
                if run in seen and (width >= min_lines or len(run[0]) >= 50):
                    deleted_indices.update(
                        range(
                            nonblank_indices[start],
                            nonblank_indices[start + width - 1] + 1,
                        )
                    )
                seen.add(run)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in deleted_indices
        ]
        yield doc_id, "\n".join(remaining_lines), len(deleted_indices)


def assert_matches_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    shared_lines = ["a", "b", "c", "a\r", "", " ", LONG_LINE, LONG_LINE + "!"]
    texts = [
        "\n".join(rng.choices([*shared_lines, f"own {i}"], k=rng.randint(1, 12)))
        for i in range(60)
    ]
    texts += [*texts[:10], "\n".join(f"line {i}" for i in range(100_000))]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    deduplicated_df = delete_repeated_lines(documents(spark, rows), min_lines)
    assert collect_results(deduplicated_df, "doc_id", "text", "n_deleted") == in_order(
        brute_force(rows, min_lines)
    )


def test_removes_duplicate_line_runs(spark):
    assert_matches_brute_force(spark, min_lines=2)


def test_removes_duplicate_single_lines(spark):
    assert_matches_brute_force(spark, min_lines=1)


def test_keeps_only_first_occurrence_of_short_footer(spark):
    bodies = [generate_text(doc_id, 20) for doc_id in range(32)]
    footers = ["All rights reserved."] * 30 + ["Top"] * 2
    rows = list(enumerate(map("\n".join, zip(bodies, footers))))
    expected = [
        (doc_id, text if doc_id in (0, 30) else bodies[doc_id]) for doc_id, text in rows
    ]
    deduplicated_df = delete_repeated_lines(documents(spark, rows))
    assert collect_results(deduplicated_df, "doc_id", "text") == in_order(expected)


def test_supports_non_power_of_two_run_length(spark, as_if_large):
    assert_matches_brute_force(spark, min_lines=3)


def test_handles_edge_case_rows(spark):
    cases = [
        (None, LONG_LINE, LONG_LINE, []),
        (1, "a\nb\nc", "a\nb\nc", []),
        (1, "a\nb\nc", "a\nb\nc", []),
        (
            2,
            "x\n\na\n\nb\n\ny\nc",
            "x\n\n\ny",
            [{"start": 2, "end": 5}, {"start": 7, "end": 8}],
        ),
        (2, "same id\nother text\nb", "same id\nother text", [{"start": 2, "end": 3}]),
        (3, None, None, []),
        (4, "", "", []),
        (5, LONG_LINE, "", [{"start": 0, "end": 1}]),
        (6, "\n".join(["again"] * 7), "again", [{"start": 1, "end": 7}]),
    ]
    deduplicated_df = delete_repeated_lines(
        documents(spark, [case[:2] for case in cases])
    )
    expected = [
        (doc_id, expected_text, runs) for doc_id, _, expected_text, runs in cases
    ]
    assert collect_results(
        deduplicated_df, "doc_id", "text", "repeated_runs"
    ) == in_order(expected)


def test_handles_empty_input(spark):
    assert delete_repeated_lines(documents(spark, [])).collect() == []
