"""Composable digests of conversation prefixes that can be computed in parallel chunks.

Each turn's SHA-256 defines an affine transform ``x -> factor * x + shift`` modulo a 127-bit prime.
A prefix's digest is the result of applying its turns' transforms in order, starting from zero.
Affine transforms compose, so any sequence of turns reduces to two coefficients, independent of the
preceding turns. Accidental collisions are as rare as for any hash of this width, but the digest is
not collision-resistant against adversarial input.
"""

from __future__ import annotations

from typing import NamedTuple

DIGEST_BYTES = 16
ROOT = bytes(DIGEST_BYTES)

_PRIME = 2**127 - 1


class DigestTransform(NamedTuple):
    """The affine transform that consecutive turns apply to a digest. Defaults to the identity."""

    length: int = 0
    factor: int = 1
    shift: int = 0

    @classmethod
    def of_turn(cls, sha256: bytes) -> DigestTransform:
        """Build the transform for a single turn from its SHA-256 hash."""
        high = int.from_bytes(sha256[:DIGEST_BYTES])
        low = int.from_bytes(sha256[DIGEST_BYTES:])
        return cls(1, 1 + high % (_PRIME - 1), low % _PRIME)

    def then(self, other: DigestTransform) -> DigestTransform:
        """Return the composition that applies this transform first, then ``other``."""
        return DigestTransform(
            length=self.length + other.length,
            factor=self.factor * other.factor % _PRIME,
            shift=(self.shift * other.factor + other.shift) % _PRIME,
        )

    def extend(self, digest: bytes) -> bytes:
        """Return the digest of a prefix after appending this transform's turns."""
        return ((self.factor * int.from_bytes(digest) + self.shift) % _PRIME).to_bytes(
            DIGEST_BYTES
        )
