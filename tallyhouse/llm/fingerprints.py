"""Order MinHash fingerprints for approximating edit similarity.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer (here a word n-gram) is
tagged with its occurrence number so that duplicates stay distinct. Each fingerprint slot randomly permutes the
k-mers, takes the first few, restores their text order and hashes the tuple. Two texts match in a slot only if they
contain the selected k-mers in the same order.

The permutations for all slots are generated together. Each k-mer is assigned to one slot per round, cycling through
the slots in pseudorandom order, and each slot keeps its earliest assignments. A long text fills every slot in one
round, so the cost per k-mer does not grow with the number of slots.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_or_empty, words
from tallyhouse.llm.expressions import count_below, index_range, let

# Each assignment is packed into one long sort key. From high to low bits: slot, round, random rank, text position.
_POSITION_BITS = 26
_POSITION_MASK = 2**_POSITION_BITS - 1

# Oversampling factor: run enough rounds for each slot to expect this many times the k-mers it needs.
_EXTRA_CANDIDATES = 4


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint configuration: ``slots`` hashes, each covering ``tuple_size`` k-mers of ``kmer_words`` words."""

    slots: int = 64
    tuple_size: int = 2
    kmer_words: int = 2

    def __post_init__(self) -> None:
        if self.slots.bit_count() != 1 or self.slots > 256:
            raise ValueError("The number of slots must be a power of two, 256 at most")

    def of(self, text: Column) -> Column:
        """Compute the fingerprint of a non-null text as an array of integers."""
        kmers = let(F.sort_array(let(words(text), self._kmers)), _hash_with_occurrence)
        return let(F.sort_array(let(kmers, self._visits)), self._tuple_hashes)

    def _kmers(self, tokens: Column) -> Column:
        """Hash each k-mer and pack its position into the low bits. A text shorter than k words yields one k-mer."""

        def hash_kmer(start: Column) -> Column:
            kmer_hash = F.xxhash64(
                *(F.get(tokens, start + offset) for offset in range(self.kmer_words))
            )
            return kmer_hash.bitwiseAND(~_POSITION_MASK) + start.bitwiseAND(
                _POSITION_MASK
            )

        return F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(tokens) - self.kmer_words, F.lit(0))
            ),
            hash_kmer,
        )

    def _visits(self, kmers: Column) -> Column:
        """Assign each k-mer to one slot per round and return the packed sort keys.

        A k-mer's top bits select its first slot. The next bits select an odd stride, which cycles through all slots.
        """
        slot_shift = 63 - self._slot_bits
        round_shift = 63 - 2 * self._slot_bits

        def assign_slot(kmer: Column, round_index: Column) -> Column:
            stride = F.shiftright(kmer, round_shift).bitwiseOR(1)
            slot = (F.shiftright(kmer, slot_shift) + round_index * stride).bitwiseAND(
                self.slots - 1
            )
            return (
                F.shiftleft(slot, slot_shift)
                + F.shiftleft(round_index, round_shift)
                + kmer.bitwiseAND(2**round_shift - 1)
            )

        target_assignments = _EXTRA_CANDIDATES * self.tuple_size * self.slots
        rounds = index_range(
            F.least(F.ceil(target_assignments / F.size(kmers)), F.lit(self.slots))
        )
        return F.flatten(
            F.transform(
                rounds,
                lambda round_index: F.transform(
                    kmers, lambda kmer: assign_slot(kmer, round_index)
                ),
            )
        )

    def _tuple_hashes(self, assignments: Column) -> Column:
        """Hash each slot's first ``tuple_size`` k-mers in text order. The rank identifies a k-mer occurrence."""
        slot_shift = 63 - self._slot_bits
        rank_mask = 2 ** (63 - 2 * self._slot_bits - _POSITION_BITS) - 1

        def to_position_key(assignment: Column) -> Column:
            position = F.shiftleft(
                assignment.bitwiseAND(_POSITION_MASK), 63 - _POSITION_BITS
            )
            return position + F.shiftright(assignment, _POSITION_BITS).bitwiseAND(
                rank_mask
            )

        def hash_tuple(slot: Column) -> Column:
            earliest = F.slice(
                assignments,
                count_below(assignments, F.shiftleft(slot, slot_shift)) + 1,
                self.tuple_size,
            )
            slot_assignments = F.filter(
                earliest,
                lambda assignment: F.shiftright(assignment, slot_shift) == slot,
            )
            in_text_order = F.sort_array(F.transform(slot_assignments, to_position_key))
            return F.hash(
                F.transform(in_text_order, lambda kmer: kmer.bitwiseAND(rank_mask))
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.slots - 1).cast("long")), hash_tuple
        )

    @property
    def _slot_bits(self) -> int:
        return self.slots.bit_length() - 1


def fingerprint_documents(
    documents: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from the full text without a shuffle.

    Texts with the same word sequence, including duplicate rows, get the same fingerprint. Null, empty and blank
    texts share one fingerprint. Other columns pass through, including nulls, and empty input gives empty output.
    Long texts are never truncated, but word order is no longer exact beyond 67 million words.
    """
    return documents.withColumn("fingerprint", minhash.of(text_or_empty()))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots: 1 for identical texts and near 0 for unrelated ones."""
    return F.size(
        F.filter(
            F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
        )
    ) / F.size(left)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a hex string with eight digits per slot."""
    digits = F.transform(
        fingerprint,
        lambda slot: F.lpad(F.hex(slot.cast("long").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return F.lower(F.array_join(digits, ""))


def _hash_with_occurrence(ordered: Column) -> Column:
    """Rehash each k-mer in a sorted array with its occurrence number (its index among identical k-mers)."""

    def rehash(kmer: Column, i: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(~_POSITION_MASK)
        occurrence = F.when(
            F.get(ordered, i - 1) >= kmer_hash, i - count_below(ordered, kmer_hash)
        ).otherwise(0)
        return F.xxhash64(kmer_hash, occurrence).bitwiseAND(
            ~_POSITION_MASK
        ) + kmer.bitwiseAND(_POSITION_MASK)

    return F.transform(ordered, rehash)
