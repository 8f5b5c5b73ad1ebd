"""Deterministic random values derived from a seed and a row's key columns.

Unlike ``rand()``, they do not depend on partitioning, so task retries produce the same values and
the same seed generates the same table on any cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import blake2b
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.numeric import bucketize

_FRACTION_BITS = 52


class DeterministicRandom:
    """Hash-based random column generator, namespaced by ``kind`` and keyed by the ``identity`` columns.

    Each ``name`` passed to a method produces an independent sample.
    """

    def __init__(self, seed: int, kind: str, *identity: Column | str):
        self._prefix = f"{seed}/{kind}"
        self._identity = identity

    def _bits(self, name: str) -> Column:
        salt = blake2b(f"{self._prefix}/{name}".encode(), digest_size=8).digest()
        return F.xxhash64(F.lit(int.from_bytes(salt, signed=True)), *self._identity)

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample a double uniformly between ``low`` and ``high``, by default from the open interval (0, 1)."""
        steps = F.shiftrightunsigned(self._bits(name), 64 - _FRACTION_BITS) + 0.5
        return steps * ((high - low) / 2**_FRACTION_BITS) + low

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample a bigint between ``low`` and ``high``, inclusive."""
        return F.pmod(self._bits(name), F.lit(high - low + 1)) + low

    def chance(self, name: str, probability: float) -> Column:
        return self.uniform(name) < probability

    def exponential(self, name: str) -> Column:
        return -F.log(self.uniform(name))

    def choice(self, name: str, options: Sequence[object]) -> Column:
        return F.get(
            F.lit(list(options)), self.integer(name, 0, len(options) - 1).cast("int")
        )

    def weighted(self, name: str, weights: Mapping[object, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        *upper_bounds, total_weight = accumulate(weights.values())
        return bucketize(
            self.uniform(name, 0, total_weight), upper_bounds, list(weights)
        )
