"""Compact document fingerprints using one-permutation MinHash, with only built-in functions and no shuffle.

Each shingle is hashed once. The hash's leading bits select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). Empty bins are filled by optimal densification (Shrivastava, 2017), and only the low bits of each bin are
stored (Li and König, 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import bind_once, sanitize_text, split_words


@dataclass(frozen=True)
class MinHash:
    """MinHash scheme for fingerprints of ``bins * bits`` bits, over shingles of ``shingle_words`` lowercased words."""

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two, with at most 32 bits a bin and at least 64 in all"
            )
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a non-null text, packed into an array of 64-bit integers."""
        hashes = F.sort_array(
            bind_once(split_words(F.lower(text)), self._shingle_hashes)
        )
        sparse_bins = bind_once(
            bind_once(hashes, self._least_of_each_bin), self._in_their_bins
        )
        return bind_once(bind_once(sparse_bins, self._densified), self._packed)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints, correcting for random collisions."""
        low_bit_mask = _to_signed_int64(
            sum(1 << offset for offset in range(0, 64, self.bits))
        )

        def count_differing_bins(left_packed: Column, right_packed: Column) -> Column:
            difference = left_packed.bitwiseXOR(right_packed)
            for exponent in range(self.bits.bit_length() - 1):
                difference = bind_once(
                    difference,
                    lambda bits: bits.bitwiseOR(
                        F.shiftrightunsigned(bits, 1 << exponent)
                    ),
                )
            return F.bit_count(difference.bitwiseAND(low_bit_mask))

        mismatch_count = F.aggregate(
            F.zip_with(left, right, count_differing_bins),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        collision_probability = 2.0**-self.bits
        estimate = (1 - mismatch_count / self.bins - collision_probability) / (
            1 - collision_probability
        )
        return bind_once(
            estimate, lambda value: F.when(value < 0, 0.0).otherwise(value)
        )

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, self.shingle_words))
        )

    def _bin(self, hash_value: Column) -> Column:
        """Return a hash's bin index. It is monotonic in the signed hash, so sorting by hash also sorts by bin."""
        return (
            F.shiftright(hash_value, 65 - self.bins.bit_length()).cast("int")
            + self.bins // 2
        )

    def _least_of_each_bin(self, sorted_hashes: Column) -> Column:
        def is_first_in_bin(hash_value: Column, index: Column) -> Column:
            differing_bits = hash_value.bitwiseXOR(F.get(sorted_hashes, index - 1))
            return (index == 0) | (
                F.shiftright(differing_bits, 65 - self.bins.bit_length()) != 0
            )

        return F.filter(sorted_hashes, is_first_in_bin)

    def _in_their_bins(self, min_hashes: Column) -> Column:
        """Place each hash at its bin index, with nulls for empty bins. Trailing empty bins are omitted."""

        def pad_empty_bins(hash_value: Column, index: Column) -> Column:
            previous_bin = F.coalesce(
                self._bin(F.get(min_hashes, index - 1)), F.lit(-1)
            )
            return F.concat(
                F.array_repeat(
                    F.lit(None).cast("long"), self._bin(hash_value) - previous_bin - 1
                ),
                F.array(hash_value),
            )

        return F.flatten(F.transform(min_hashes, pad_empty_bins))

    def _densified(self, sparse_bins: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in a probe sequence derived from the hash of its index.

        The probe sequence is the same for all documents. Its stride is odd, so it visits every bin.
        """
        bin_indices = F.sequence(F.lit(0), F.lit(self.bins - 1))

        def find_fill_value(index_hash: Column) -> Column:
            start = F.shiftrightunsigned(index_hash, 32)
            stride = index_hash.bitwiseAND(self.bins - 1).bitwiseOR(1)

            def probe_bin(acc: Column, attempt: Column) -> Column:
                return F.coalesce(
                    acc,
                    F.get(
                        sparse_bins,
                        ((start + attempt * stride) % self.bins).cast("int"),
                    ),
                )

            return F.aggregate(bin_indices, F.lit(None).cast("long"), probe_bin)

        return F.transform(
            bin_indices,
            lambda i: F.coalesce(
                F.get(sparse_bins, i), bind_once(F.xxhash64(i), find_fill_value)
            ),
        )

    def _packed(self, dense_bins: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(packed: Column, hash_value: Column) -> Column:
            return F.shiftleft(packed, self.bits).bitwiseOR(
                hash_value.bitwiseAND(2**self.bits - 1)
            )

        starts = F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_long))
        zero = F.lit(0).cast("long")
        return F.transform(
            starts,
            lambda start: F.aggregate(
                F.slice(dense_bins, start, bins_per_long), zero, append_bits
            ),
        )


def fingerprint_documents(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    *,
    text_column: str = "text",
    output_column: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of each document's full text, for comparison with :meth:`MinHash.similarity`.

    A text shorter than the shingle size is a single shingle, so null, empty and blank texts share one fingerprint that
    is dissimilar to all others. Identical texts have identical fingerprints, rows are processed independently, and no
    other column is read.
    """
    return docs.withColumn(
        output_column, scheme.fingerprint(sanitize_text(text_column))
    )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def _to_signed_int64(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value
