"""Keyed permutations over arbitrary integer ranges.

Uses a Feistel network with modular addition and cycle walking, based on Black and Rogaway,
"Ciphers with arbitrary finite domains", CT-RSA 2002.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

NUM_PASSES = 12


@dataclass(frozen=True)
class FeistelCipher:
    """A cipher with one permutation per domain size and tweak. Set `inverse` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(
        self,
        value: int,
        size: int,
        tweak: str,
        is_valid: Callable[[int], bool] | None = None,
    ) -> int:
        """Permute `value` within [0, `size`). If it satisfies `is_valid`, so does the result."""
        modulus = math.isqrt(size - 1) + 1
        prf = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}|{size}|".encode()
        )
        digest_bytes = modulus.bit_length() // 8 + 16

        def round_function(round_index: int, half: int) -> int:
            hasher = prf.copy()
            hasher.update(b"%d|%d" % (round_index, half))
            return int.from_bytes(hasher.digest(digest_bytes), "big")

        while True:
            left, right = divmod(value, modulus)
            if self.inverse:
                for round_index in reversed(range(NUM_PASSES)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(NUM_PASSES):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size and (is_valid is None or is_valid(value)):
                return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as one mixed-radix number, preserving each position's alphabet."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self.permute(number, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
