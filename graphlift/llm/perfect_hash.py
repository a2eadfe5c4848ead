"""Minimal perfect hashing of 128-bit keys, allowing flat arrays to replace a dictionary.

Keys are hashed into a table, and each key without a collision is assigned the next slot. Colliding
keys are rehashed into a smaller table until all are assigned. This is the cascade from Limasset et
al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
"""

import numpy as np

from graphlift.llm.arrays import splitmix64

ABSENT = -1

_CELLS_PER_KEY = 2


class PerfectHash:
    """Maps ``n`` distinct keys, each a pair of unsigned 64-bit words, to slots 0 to ``n - 1``.

    Duplicate keys are allowed. :attr:`keys` stores each slot's key and is used to verify lookups.
    """

    def __init__(self, keys: np.ndarray):
        packed_keys = np.ascontiguousarray(keys).view("V16")
        pending_keys = np.unique(packed_keys).view(np.uint64).reshape(-1, 2)
        assigned_keys = [pending_keys[:0]]
        self._levels = []
        while len(pending_keys):
            slots = np.full(_CELLS_PER_KEY * len(pending_keys), ABSENT, np.int32)
            cells = _hash_to_cells(pending_keys, len(self._levels), len(slots))
            collision_free = np.bincount(cells)[cells] == 1
            slots[cells[collision_free]] = sum(map(len, assigned_keys)) + np.arange(
                collision_free.sum()
            )
            self._levels.append(slots)
            assigned_keys.append(pending_keys[collision_free])
            pending_keys = pending_keys[~collision_free]
        self.keys = np.concatenate(assigned_keys)

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key, or :data:`ABSENT` if the key is not in the table."""
        result = np.full(len(keys), ABSENT)
        pending_rows = np.arange(len(keys))
        for level, slots in enumerate(self._levels):
            lookup_keys = keys[pending_rows]
            candidate_slots = slots[_hash_to_cells(lookup_keys, level, len(slots))]
            is_match = (candidate_slots != ABSENT) & (
                self.keys[candidate_slots] == lookup_keys
            ).all(axis=1)
            result[pending_rows[is_match]] = candidate_slots[is_match]
            pending_rows = pending_rows[candidate_slots == ABSENT]
        return result


def _hash_to_cells(keys: np.ndarray, level: int, table_size: int) -> np.ndarray:
    hashes = splitmix64(splitmix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
    return (hashes % np.uint64(table_size)).astype(np.int64)
