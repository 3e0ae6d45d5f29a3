"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    transform,
    when,
    xxhash64,
)

from yieldgap.llm.frames import bind_once

ROUNDS = 10


@dataclass(frozen=True)
class FeistelNetwork:
    """A Feistel network whose halves are the digits at the even and odd positions of a number.

    Each round adds a keystream to one half, digit by digit and modulo the radix. The keystream is derived from the
    SHA-256 of the key and the other half. The ``inverse`` network subtracts the same keystreams in reverse order.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, domain: str) -> Column:
        """Map an array of digits to another with the same radices. Each ``domain`` has its own permutation."""
        domain_key = hashlib.sha256(f"{domain}\n{self.key}".encode()).hexdigest()
        first_round, last_round, sign = (
            (ROUNDS - 1, 0, -1) if self.inverse else (0, ROUNDS - 1, 1)
        )

        def apply_all_rounds(bases: Column) -> Column:
            def apply_round(state: Column, round_no: Column) -> Column:
                def apply_keystream(seed: Column) -> Column:
                    def shift_digit(digit: Column, index: Column) -> Column:
                        shifted = pmod(
                            digit + sign * (xxhash64(seed, index) % bases[index]),
                            bases[index],
                        )
                        return when((index + round_no) % 2 == 0, shifted).otherwise(
                            digit
                        )

                    return transform(state, shift_digit)

                fixed_half = F.filter(
                    state, lambda _, index: (index + round_no) % 2 == 1
                )
                message = concat_ws(
                    "|",
                    lit(domain_key),
                    *(part.cast("string") for part in (round_no, bases, fixed_half)),
                )
                return bind_once(sha2(message, 256), apply_keystream)

            return aggregate(
                sequence(lit(first_round), lit(last_round)),
                digits.cast("array<long>"),
                apply_round,
            )

        return bind_once(radices, apply_all_rounds)
