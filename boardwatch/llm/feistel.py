"""Keyed permutations over integer ranges of arbitrary size."""

import hashlib

_ROUNDS = 10


class Feistel:
    """A balanced Feistel network with cycle walking (Black and Rogaway, 2002).

    Each ``domain_size`` and ``tweak`` pair selects its own permutation. Set ``inverse`` to apply
    the inverse permutation.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._rounds = range(_ROUNDS)[:: -1 if inverse else 1]

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` to its permuted value in ``range(domain_size)``."""
        half_bits = ((domain_size - 1).bit_length() + 1) // 2
        half_bytes = (half_bits + 7) // 8
        mask = (1 << half_bits) - 1
        keyed_hash = hashlib.shake_256(self._key + f"{tweak}:{domain_size:x}:".encode())
        while True:
            left, right = value >> half_bits, value & mask
            for round_index in self._rounds:
                round_hash = keyed_hash.copy()
                round_hash.update(
                    bytes([round_index]) + right.to_bytes(half_bytes, "big")
                )
                left, right = (
                    right,
                    left ^ int.from_bytes(round_hash.digest(half_bytes), "big") & mask,
                )
            value = right << half_bits | left
            if value < domain_size:
                return value
