"""Document fingerprints by one-permutation MinHash, in built-in column functions only.

Every run of five words (a shingle) is hashed once.  The top bits of a hash name its bin
and each bin keeps its smallest hash.  An empty bin borrows from a bin that has a hash,
tried in an order of its own (optimal densification), so that two texts borrow alike.
Each bin then stores only its lowest ``LANE_BITS`` bits, packed into 64-bit numbers; the
share of equal bins, corrected for equality by chance, estimates the share of common
shingles of two texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.llm.common import let

WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
#: Attempts written out one by one, so that most borrowing stops early.
QUICK_PROBES = 6
LANE_BITS = 8
LANES = 64 // LANE_BITS
CHANCE = 2.0**-LANE_BITS
#: The lowest bit of every lane of a packed number.
LANE_FLAGS = sum(1 << (LANE_BITS * lane) for lane in range(LANES))


def probe(bin_number: Column, attempt: Column | int) -> Column:
    """The bin that an empty bin tries at an attempt; over ``BINS`` attempts it tries all."""
    mixed = F.xxhash64(bin_number)
    # An odd step walks through all bins, as their number is a power of two.
    step = F.shiftrightunsigned(mixed, 32).bitwiseOR(F.lit(1)).bitwiseAND(F.lit(BINS - 1))
    start = mixed.bitwiseAND(F.lit(BINS - 1))
    return (start + step * attempt).bitwiseAND(F.lit(BINS - 1)).cast("int")


def shingle_hashes(text: Column) -> Column:
    """A hash per run of five words; a shorter text is one run, a text without words has none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")

    def runs(hashes: Column) -> Column:
        n = F.size(hashes)
        whole = F.array(F.xxhash64(hashes))
        each = F.transform(
            F.sequence(F.lit(0), F.greatest(n - WORDS, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WORDS)]),
        )
        return F.when(n == 0, F.array().cast("array<bigint>")).when(n < WORDS, whole).otherwise(each)

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def smallest_by_bin(hashes: Column) -> Column:
    """The smallest hash of each bin as an array over all bins, null for empty bins."""

    def bin_of(h: Column) -> Column:
        return F.shiftrightunsigned(h, 64 - BIN_BITS).cast("int")

    def firsts(ordered: Column) -> Column:
        # Hashes of a bin adjoin in sorted order, the smallest first.
        return F.filter(
            ordered, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(ordered, i - 1)))
        )

    def spread(kept: Column) -> Column:
        by_bin = F.map_from_arrays(F.transform(kept, bin_of), kept)
        return let(by_bin, lambda m: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.try_element_at(m, b)))

    return let(let(F.sort_array(hashes), firsts), spread)


def fill_empty_bins(bins: Column) -> Column:
    """Give each empty bin the value of the first bin it tries that has one."""

    def borrow(i: Column) -> Column:
        quick = [F.get(bins, probe(i, attempt)) for attempt in range(QUICK_PROBES)]
        attempts = F.sequence(F.lit(QUICK_PROBES), F.lit(BINS - 1))
        rest = F.filter(F.transform(attempts, lambda a: F.get(bins, probe(i, a))), lambda v: v.isNotNull())
        return F.coalesce(*quick, F.get(rest, F.lit(0)))

    return F.transform(bins, lambda v, i: F.coalesce(v, borrow(i)))


def packed_lanes(bins: Column) -> Column:
    """The lowest bits of every bin, ``LANES`` bins to a 64-bit number."""

    def pack(first: Column) -> Column:
        number = F.lit(0).cast("bigint")
        for lane in range(LANES):
            low = F.get(bins, first * LANES + lane).bitwiseAND(F.lit((1 << LANE_BITS) - 1))
            number = number.bitwiseOR(F.shiftleft(low, lane * LANE_BITS))
        return number

    return F.transform(F.sequence(F.lit(0), F.lit(BINS // LANES - 1)), pack)


def fingerprint(text: Column) -> Column:
    """Packed fingerprint of a text: an array of 64-bit numbers, empty for a text without words.

    A null text counts as empty.  Equal texts have equal fingerprints.
    """

    def of_hashes(hashes: Column) -> Column:
        filled = let(smallest_by_bin(hashes), fill_empty_bins)
        return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(let(filled, packed_lanes))

    return let(shingle_hashes(text), of_hashes)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of common shingles of two fingerprinted texts.

    Two texts without words are alike (1); such a text and any other are not (0).
    """

    def unequal(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        shift = LANE_BITS // 2
        while shift:
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
            shift //= 2
        return F.bit_count(bits.bitwiseAND(F.lit(LANE_FLAGS)))

    differing = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda total, n: total + n)
    equal = 1 - differing / F.lit(float(BINS))
    corrected = F.greatest((equal - CHANCE) / (1 - CHANCE), F.lit(0.0))
    none = (F.size(a) == 0).cast("int") + (F.size(b) == 0).cast("int")
    return F.when(none == 2, 1.0).when(none == 1, 0.0).otherwise(corrected)


def fingerprint_text(packed: Column) -> Column:
    """A packed fingerprint as hexadecimal text."""
    return F.concat_ws("", F.transform(packed, lambda n: F.lpad(F.hex(n), 16, "0")))
