"""Minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into small buckets. Each bucket has a pilot, a seed chosen so that its keys map to slots without
collisions. A single-key bucket stores a free slot directly, encoded as a negative pilot. As a result, n keys fill
exactly n slots and a lookup reads one pilot. Unknown keys also map to a slot, so detecting them requires a fingerprint.
"""

from itertools import count

import numpy as np

from itinera.llm.arrays import GOLDEN_RATIO_64, mix64

PILOT_DTYPE = np.dtype("<i4")
KEYS_PER_BUCKET = 2


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for `num_keys` keys."""
    return num_keys // KEYS_PER_BUCKET + 1


def bucket_indices(hashes: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket index of each 64-bit hash."""
    return (mix64(hashes) % np.uint64(bucket_count(num_keys))).view(np.int64)


def slot_indices(hashes: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the slot index of each hash, given its bucket's pilot."""
    displaced = mix64(hashes + pilots.astype(np.uint64) * GOLDEN_RATIO_64) % np.uint64(
        num_keys
    )
    return np.where(pilots < 0, ~pilots, displaced.view(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct hashes to distinct slots. Large buckets go first, while most slots are free."""
    num_keys = len(hashes)
    if len(np.unique(hashes)) < num_keys:
        raise ValueError("A perfect hash needs distinct keys")
    buckets = bucket_indices(hashes, num_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    bucket_order = np.argsort(buckets, kind="stable")
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_free = np.ones(num_keys, bool)
    for bucket_size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        keys = hashes[
            bucket_order[bucket_sizes[buckets[bucket_order]] == bucket_size]
        ].reshape(-1, bucket_size)
        # Try the same pilot on all pending buckets at once. On a slot collision, the earlier bucket takes priority.
        for pilot in count(1):
            slots = slot_indices(keys, np.full(1, pilot), num_keys)
            candidates = np.flatnonzero(is_free[slots].all(axis=1))
            first_indices = np.unique(slots[candidates], return_index=True)[1]
            assigned = candidates[
                np.bincount(first_indices // bucket_size, minlength=len(candidates))
                == bucket_size
            ]
            pilots[pending[assigned]], is_free[slots[assigned]] = pilot, False
            pending = np.delete(pending, assigned)
            keys = np.delete(keys, assigned, axis=0)
            if not len(pending):
                break
    pilots[bucket_sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
