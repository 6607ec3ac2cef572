"""Keyed permutations of integer ranges, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by the key, tweak and domain size. Set ``inverse`` to decrypt."""

    key: bytes
    tweak: str
    inverse: bool = False

    def __repr__(self) -> str:
        return f"Feistel(tweak={self.tweak!r}, inverse={self.inverse})"

    def number(self, value: int, domain_size: int) -> int:
        """Permute ``value`` within ``range(domain_size)``."""
        half_bits = max(((domain_size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        n_bytes = (half_bits + 7) // 8
        seed = (
            hashlib.sha256(self.key).digest()
            + f"{self.tweak}:{domain_size:x}:".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            digest = hashlib.shake_256(
                seed + bytes([round_index]) + half.to_bytes(n_bytes, "big")
            )
            return int.from_bytes(digest.digest(n_bytes), "big") & mask

        while True:
            left, right = value >> half_bits, value & mask
            for round_index in range(_ROUNDS):
                if self.inverse:
                    left, right = (
                        right ^ round_function(_ROUNDS - 1 - round_index, left),
                        left,
                    )
                else:
                    left, right = right, left ^ round_function(round_index, right)
            value = left << half_bits | right
            if value < domain_size:
                return value

    def choices(self, values: Sequence, domains: Sequence[Sequence]) -> list:
        """Permute ``values`` within the Cartesian product of ``domains``."""
        rank = 0
        for value, domain in zip(values, domains):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, math.prod(map(len, domains)))
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def text(self, text: str, *alphabets: str) -> str:
        """Replace each character within the first alphabet containing it; keep others unchanged."""
        domains = [next((a for a in alphabets if char in a), char) for char in text]
        return "".join(self.choices(text, domains))
