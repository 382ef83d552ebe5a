import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.words import Words, chunk_slices, shingles
from tests.llm.corpora import shingle_set, split_on_whitespace

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\0",
    "long-word-",
    " ",
    "  ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "😀",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_and_ids_uniquely_identify_words(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert np.diff(words.bounds).tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]
    for word_keys in (words.hashes().values.tolist(), words.numbers().tolist()):
        assert (
            len(set(word_keys))
            == len(set(expected))
            == len(set(zip(word_keys, expected, strict=True)))
        )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    actual = shingles(pa.array(texts, pa.string()), width).distinct()
    expected = [shingle_set(text, width) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    for i, expected_shingles in enumerate(expected):
        assert len(np.intersect1d(actual[0], actual[i])) == len(
            expected[0] & expected_shingles
        )


def test_chunk_ends_after_row_that_reaches_size_limit():
    sizes = np.array([10, 10, 50_000, 10, 10])
    assert chunk_slices(sizes, limit=10_000) == [slice(0, 3), slice(3, 5)]
    assert chunk_slices(sizes[:0]) == []
