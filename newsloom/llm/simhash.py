"""64-bit SimHash fingerprints and multi-index Hamming search, as column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    coalesce,
    concat,
    expr,
    getbit,
    lit,
    reverse,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
)

FINGERPRINT_BITS = 64


def simhash(key: Column | str, weight: Column) -> Column:
    """An aggregate: the group's fingerprint, each bit of which is the weighted majority of the keys' bits."""
    return majority_bits(map(F.sum, bit_votes(key, weight)))


def bit_votes(key: Column | str, weight: Column) -> list[Column]:
    """For each bit of ``key``, lowest first: ``weight`` if it is set, else minus that."""
    return [weight * (2 * getbit(key, lit(bit)) - 1) for bit in range(FINGERPRINT_BITS)]


def majority_bits(balances: Iterable[Column]) -> Column:
    """The fingerprint that has the bits whose summed ``votes`` are positive."""

    def with_bit(found: Column, balance: Column) -> Column:
        return shiftleft(found, 1).bitwiseOR((balance > 0).cast("bigint"))

    # Known not to be null, a fingerprint is not computed once more for each join's null check.
    return coalesce(
        aggregate(reverse(array(*balances)), lit(0).cast("bigint"), with_bit), lit(0)
    )


def hamming_distance(first: Column, second: Column) -> Column:
    return bit_count(first.bitwiseXOR(second))


@dataclass(frozen=True)
class HammingIndex:
    """Finds all fingerprints within ``radius`` by an equi-join (Norouzi, Punjani and Fleet, 2012).

    Such fingerprints differ in at most ``radius // n_blocks`` bits in one of their blocks. The indexed
    side lists every block with all those flips, and the probing side lists its blocks as they are.
    """

    radius: int = 15
    n_blocks: int = 8

    def __post_init__(self) -> None:
        if self.radius < 0 or not 2 <= self.n_blocks <= FINGERPRINT_BITS:
            raise ValueError(
                f"The radius must not be negative, and there must be 2 to {FINGERPRINT_BITS} blocks."
            )

    def entries(self, fingerprint: Column) -> Column:
        """The ``(block, value)`` pairs under which a fingerprint is indexed."""
        blocks = enumerate(zip(self._blocks(fingerprint), self._bounds))
        return concat(
            *(
                self._flipped(number, value, stop - start)
                for number, (value, (start, stop)) in blocks
            )
        )

    def probes(self, fingerprint: Column) -> Column:
        """The ``(block, value)`` pairs under which a fingerprint is looked up."""
        return array(
            *(
                _block_key(number, value)
                for number, value in enumerate(self._blocks(fingerprint))
            )
        )

    def accepts(self, first: Column, second: Column, block: Column) -> Column:
        """Whether two fingerprints are within the radius, and ``block`` is the first in which they meet."""
        meets = [
            bit_count(value) <= self._flips
            for value in self._blocks(first.bitwiseXOR(second))
        ]
        return (hamming_distance(first, second) <= self.radius) & (
            array_position(array(*meets), True) == block + 1
        )

    @property
    def _flips(self) -> int:
        return self.radius // self.n_blocks

    @property
    def _bounds(self) -> list[tuple[int, int]]:
        return list(
            pairwise(
                FINGERPRINT_BITS * number // self.n_blocks
                for number in range(self.n_blocks + 1)
            )
        )

    def _blocks(self, bits: Column) -> list[Column]:
        return [
            shiftrightunsigned(bits, start).bitwiseAND(2 ** (stop - start) - 1)
            for start, stop in self._bounds
        ]

    def _flipped(self, number: int, value: Column, width: int) -> Column:
        flips = (
            bits
            for n_bits in range(self._flips + 1)
            for bits in combinations(range(width), n_bits)
        )
        masks = expr(
            f"array({', '.join(f'{sum(1 << bit for bit in bits)}L' for bits in flips)})"
        )
        return transform(masks, lambda mask: _block_key(number, value.bitwiseXOR(mask)))


def _block_key(number: int, value: Column) -> Column:
    return struct(lit(number).alias("block"), value.alias("value"))
