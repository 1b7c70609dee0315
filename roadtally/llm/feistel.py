"""A keyed permutation of symbol sequences, implemented as a Spark expression."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    lit,
    pmod,
    reverse,
    sequence,
    sha2,
    transform,
    xxhash64,
)

_ROUNDS = 12


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class Feistel:
    """A Feistel network whose halves are the even and odd positions of a sequence.

    Each round shifts the symbols in one half by offsets derived from a keyed SHA-384 of the other.
    A digest of the key appears in the query plan, so treat plans and event logs as secrets too.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column, tweak: str) -> Column:
        """Apply a bijection on the arrays that satisfy `0 <= symbols[i] < radices[i]`.

        Each combination of `tweak` and `radices` selects a separate permutation.
        """
        derived_key = lit(hashlib.sha256(f"{tweak}:{self.key}".encode()).hexdigest())
        sign, rounds = 1, sequence(lit(1), lit(_ROUNDS))
        if self.inverse:
            sign, rounds = -1, reverse(rounds)

        def apply_rounds(radices: Column) -> Column:
            def apply_round(state: Column, round_number: Column) -> Column:
                fixed_half = F.filter(
                    state, lambda _, index: (index + round_number) % 2 == 0
                )
                message = concat(array(round_number), radices, fixed_half).cast(
                    "array<string>"
                )
                digest = sha2(concat_ws(",", derived_key, message), 384)
                return let(digest, lambda seed: shift_half(state, round_number, seed))

            def shift_half(state: Column, round_number: Column, seed: Column) -> Column:
                def shift_symbol(symbol: Column, index: Column) -> Column:
                    offset = (
                        (index + round_number)
                        % 2
                        * pmod(xxhash64(seed, index), radices[index])
                    )
                    return pmod(symbol + sign * offset, radices[index])

                return transform(state, shift_symbol)

            return aggregate(rounds, symbols.cast("array<long>"), apply_round)

        return let(radices, apply_rounds)
