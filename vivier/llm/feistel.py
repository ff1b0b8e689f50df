"""Keyed permutations of small domains, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with arbitrary finite domains" (2002).
"""

from __future__ import annotations

import hashlib
import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """A keyed permutation of ``range(size)``, or its inverse, for each domain size and tweak."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(self, number: int, size: int, tweak: str) -> int:
        """Return the permuted value of ``number``. Input and output are both in ``range(size)``."""
        half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        num_bytes = (half_bits + 7) // 8
        subkey = hmac.digest(self.key, f"{tweak}:{size:x}".encode(), "sha256")

        def round_function(round_index: int, value: int) -> int:
            stream = hashlib.shake_256(
                subkey + bytes([round_index]) + value.to_bytes(num_bytes)
            )
            return int.from_bytes(stream.digest(num_bytes)) & mask

        # The network's domain is up to four times too large, so cycle-walk until back in range.
        while True:
            halves = [number >> half_bits, number & mask]
            for round_index in (
                reversed(range(_ROUNDS)) if self.inverse else range(_ROUNDS)
            ):
                halves[round_index % 2] ^= round_function(
                    round_index, halves[1 - round_index % 2]
                )
            number = halves[0] << half_bits | halves[1]
            if number < size:
                return number

    def permute_fields(
        self, values: Sequence, choices: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a tuple as one mixed-radix number, keeping each field within its ``choices``."""
        number = 0
        for value, options in zip(values, choices, strict=True):
            number = number * len(options) + options.index(value)
        number = self.permute(number, math.prod(map(len, choices)), tweak)
        permuted = []
        for options in reversed(choices):
            number, index = divmod(number, len(options))
            permuted.append(options[index])
        return permuted[::-1]
