"""Document fingerprints using one-permutation MinHash (Li, Owen and Zhang, 2012).

Each shingle is hashed once and assigned to one bin, which keeps its minimum hash. An empty bin
copies the first non-empty bin in its own fixed probe sequence (optimal densification;
Shrivastava, 2017). Only a few low bits of each bin are stored (Li and König, 2010).
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    conv,
    expr,
    greatest,
    isnotnull,
    lit,
    shiftright,
    substring,
    transform,
    when,
)

from starloom.llm.words import from_byte_buffers, apply_in_chunks, mix64, shingles

_EMPTY = np.iinfo(np.uint64).max
# The most whole bytes that fit in a signed 64-bit integer without overflow.
_BYTES_PER_COMPARISON = 7


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash parameters. Each fingerprint is ``bins * bits / 8`` bytes long."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 8:
            raise ValueError("bins of 1, 2, 4 or 8 bits must add up to whole bytes")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a text's shingle set. Null and blank texts get the same one."""

        @arrow_udf("binary")
        def fingerprint(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(self._fingerprints, texts)

        return fingerprint(text)

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, between two fingerprint columns.

        The estimate is corrected for chance collisions between the truncated hashes of unrelated
        bins. Returns null if either fingerprint is null.
        """
        low_bit_mask = sum(
            1 << bit for bit in range(0, 8 * _BYTES_PER_COMPARISON, self.bits)
        )

        def xor_at(start: Column) -> Column:
            return _read_bigint_at(left_col, start).bitwiseXOR(
                _read_bigint_at(right_col, start)
            )

        def add_mismatched_bins(acc: Column, diff_bits: Column) -> Column:
            any_bit = diff_bits
            for shift in range(1, self.bits):
                any_bit = any_bit.bitwiseOR(shiftright(diff_bits, shift))
            return acc + bit_count(any_bit.bitwiseAND(low_bit_mask))

        starts = expr(
            f"sequence(1, {self.bins * self.bits // 8}, {_BYTES_PER_COMPARISON})"
        )
        mismatches = aggregate(transform(starts, xor_at), lit(0), add_mismatched_bins)
        similarity = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return when(
            isnotnull(left_col) & isnotnull(right_col), greatest(similarity, lit(0.0))
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        text_shingles = shingles(texts, self.shingle_words)
        hashes = text_shingles.values.view(np.uint64)
        bin_ids = (
            (hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        ).view(np.int64)
        min_hashes = np.full((len(texts), self.bins), _EMPTY)
        np.minimum.at(
            min_hashes.reshape(-1), text_shingles.rows * self.bins + bin_ids, hashes
        )
        min_hashes[text_shingles.sizes == 0] = 0
        # Mix in the bin index so that bins densified from the same hash collide independently.
        low_bytes = mix64(
            _densify(min_hashes) + np.arange(self.bins, dtype=np.uint64)
        ).astype(np.uint8)
        low_bits = np.unpackbits(low_bytes[..., None], axis=-1)[..., -self.bits :]
        offsets = np.arange(len(texts) + 1) * (self.bins * self.bits // 8)
        return from_byte_buffers(np.packbits(low_bits), offsets).cast(pa.binary())


def with_fingerprints(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add a binary ``fingerprint`` of each full text, without a shuffle. Null is treated as empty."""
    return docs.withColumn("fingerprint", config.fingerprint("text"))


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row. The probe sequence depends only on the bin, not the row."""
    num_bins = min_hashes.shape[1]
    dense = min_hashes.copy()
    rows, empty_bins = np.nonzero(min_hashes == _EMPTY)
    for attempt in count():
        if not len(rows):
            return dense
        probes = (
            mix64(np.arange(num_bins) + attempt * num_bins) % np.uint64(num_bins)
        ).view(np.int64)
        fill_values = min_hashes[rows, probes[empty_bins]]
        dense[rows, empty_bins] = fill_values
        still_empty = fill_values == _EMPTY
        rows = rows[still_empty]
        empty_bins = empty_bins[still_empty]


def _read_bigint_at(fingerprint_col: str, start: Column) -> Column:
    hex_digits = F.hex(substring(fingerprint_col, start, _BYTES_PER_COMPARISON))
    return conv(hex_digits, 16, 10).cast("bigint")
