"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword of +1 and -1, and each bit has its own linear classifier over hashed
byte n-grams. A text is assigned the language whose codeword is nearest to the classifiers' margins
under loss-weighted decoding (Escalera, Pujol and Radeva, 2010): each bit's exponential loss is
weighted by its classifier's accuracy on that language.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from starloom.llm.corpus import with_struct_fields
from starloom.llm.words import (
    Lists,
    apply_in_chunks,
    to_byte_buffers,
    lower_and_blank_chars,
    padded,
    iter_text_chunks,
)

UNDETERMINED = "und"
NGRAM_BYTE_LENGTHS = (2, 3, 4)
FEATURE_BITS = 16
# Up to this many languages, use an exhaustive code with one bit for every binary split.
MAX_EXHAUSTIVE_LANGUAGES = 5

_NOT_LETTERS = "".join(chr(code) for code in range(128) if not chr(code).isalpha())
_HAS_LETTER = r"\p{L}"
_HASH_FACTOR = np.uint32(2654435761)
_CHUNK_BYTES = 256 * 1024
_MAX_CELLS_PER_BATCH = 4_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``codewords`` and ``reliability`` have one row per language; ``weights`` has one per feature.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a row of language probabilities per text. Losses weigh more for longer texts."""
        margins, ngram_counts = _compute_margins(self.weights, texts)
        positive_weights = self.reliability * (self.codewords > 0)
        negative_weights = self.reliability - positive_weights
        losses = (
            np.exp(-margins) @ positive_weights.T + np.exp(margins) @ negative_weights.T
        )
        odds = np.exp(
            (losses.min(axis=1, keepdims=True) - losses)
            * np.sqrt(ngram_counts)[:, None]
        )
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame, max_languages: int = 200) -> LanguageModel:
    """Fit a model in two passes over all rows that have a ``lang`` and a letter in their ``text``.

    Fitting needs a vector of feature counts per language, so exceeding ``max_languages`` raises a
    ValueError.
    """
    examples = (
        docs.where(col("text").rlike(_HAS_LETTER)).select("text", "lang").dropna()
    )
    language_rows = (
        examples.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(f"expected at most {max_languages} languages")
    languages = tuple(sorted(row.lang for row in language_rows))
    codewords = _build_codewords(len(languages))
    counts = _sum_by_language(examples, languages, _count_features, 2**FEATURE_BITS)
    weights = _fit_discriminants(counts, codewords)

    def count_votes(texts: pa.Array) -> np.ndarray:
        margins, _ = _compute_margins(weights, texts)
        return np.append((margins > 0).sum(axis=0), len(texts))

    vote_counts = _sum_by_language(
        examples, languages, count_votes, codewords.shape[1] + 1
    )
    positive_rate = (vote_counts[:, :-1] + 1) / (vote_counts[:, -1:] + 2)
    accuracy = np.where(codewords > 0, positive_rate, 1 - positive_rate)
    return LanguageModel(
        languages, codewords, weights, accuracy / accuracy.sum(1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_prob_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its probability ``lang_score`` and an ``ambiguous`` flag, without a shuffle.

    A prediction is ambiguous if its probability exceeds the runner-up's by less than
    ``min_prob_gap``. Ties are broken alphabetically. If the text is null or has no letters, or the
    model has no languages, the result is "und" with score 0 and is flagged as ambiguous.
    """
    labels = np.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, _HAS_LETTER).fill_null(False)
        # Pad with two zero columns so that there is always a best score and a runner-up.
        probs = np.zeros((len(texts), len(model.languages) + 2))
        if model.languages:
            probs[:, :-2] = model.probabilities(texts) * np.asarray(has_letter)[:, None]
        runner_up, best = np.sort(probs)[:, -2:].T
        columns = {
            "lang_pred": labels[np.where(best > 0, probs.argmax(axis=1), -1)].tolist(),
            "lang_score": best.copy(),
            "ambiguous": (best - runner_up < min_prob_gap) | (best == 0),
        }
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf("lang_pred string, lang_score double, ambiguous boolean")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(predict, texts, _CHUNK_BYTES)

    return with_struct_fields(docs, predict_udf("text"))


def _build_codewords(num_languages: int) -> np.ndarray:
    """Build the exhaustive code, or for many languages the best separated of 100 seeded random codes."""
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2**num_languages // 2, 2))
        return 2 * ((splits >> np.arange(num_languages)[:, None]) & 1) - 1
    num_bits = int(np.ceil(10 * np.log2(num_languages)))
    codes = np.random.default_rng(num_languages).choice(
        [-1, 1], (100, num_languages, num_bits)
    )
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _fit_discriminants(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit minimum-variance weights per bit that map each language's average text to its codeword."""
    profiles = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Additive smoothing keeps an n-gram seen only once or twice from getting full weight.
    shares = profiles / (
        profiles.sum(axis=0) + 2 * len(counts) / max(counts.sum(), 1) + 1e-12
    )
    gram_matrix = shares @ profiles.T + 1e-3 * np.eye(len(counts))
    return (shares.T @ np.linalg.solve(gram_matrix, codewords)).astype(np.float32)


def _extract_features(texts: pa.Array) -> Iterator[Lists]:
    """For each n-gram length, yield the hashed n-gram at every byte of the normalized texts."""
    data, offsets = to_byte_buffers(lower_and_blank_chars(padded(texts), _NOT_LETTERS))
    keep_mask = data != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    normalized = Lists(data, offsets).where(keep_mask)
    buffer = np.append(normalized.values, np.zeros(4, np.uint8))
    windows = np.ndarray(len(normalized.values), "<u4", buffer, strides=(1,)).copy()
    # Mask n-grams at the end of a text so that they don't include bytes from the next text.
    for remaining in (1, 2, 3):
        windows[
            normalized.bounds[1:][normalized.sizes >= remaining] - remaining
        ] &= np.uint32(256**remaining - 1)
    for size in NGRAM_BYTE_LENGTHS:
        ngrams = windows & np.uint32(256**size - 1)
        yield Lists(
            ngrams * _HASH_FACTOR >> np.uint32(32 - FEATURE_BITS), normalized.bounds
        )


def _count_features(texts: pa.Array) -> np.ndarray:
    return sum(
        np.bincount(ngrams.values, minlength=2**FEATURE_BITS)
        for ngrams in _extract_features(texts)
    )


def _compute_margins(
    weights: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each classifier's mean score over each text's n-grams, and the n-gram counts."""
    totals = np.zeros((len(texts), weights.shape[1]))
    ngram_counts = 0
    for ngrams in _extract_features(texts):
        ngram_counts += ngrams.sizes
        bits_per_batch = max(_MAX_CELLS_PER_BATCH // len(ngrams.values), 1)
        for start in range(0, weights.shape[1], bits_per_batch):
            bits = slice(start, start + bits_per_batch)
            scores = weights[:, bits].take(ngrams.values, axis=0)
            totals[:, bits] += np.add.reduceat(scores, ngrams.bounds[:-1])
    return np.clip(totals / ngram_counts[:, None], -2, 2), ngram_counts


def _sum_by_language(
    examples: DataFrame,
    languages: tuple[str, ...],
    count_fn: Callable[[pa.Array], np.ndarray],
    width: int,
) -> np.ndarray:
    """Sum ``count_fn`` over the texts into one row per language, pre-aggregating in each partition."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), width), np.int64)
        for chunk in iter_text_chunks(batches, 4 * _CHUNK_BYTES):
            for language in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
                sums[languages.index(language.as_py())] += count_fn(texts)
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "total": sums.ravel()[cells]})

    partial_sums = examples.mapInArrow(aggregate_partition, "cell bigint, total bigint")
    cells, totals = partial_sums.groupBy("cell").sum("total").toArrow().columns
    sums = np.zeros((len(languages), width), np.int64)
    sums.ravel()[cells.to_numpy()] = totals.to_numpy()
    return sums
