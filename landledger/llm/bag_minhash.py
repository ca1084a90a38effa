"""BagMinHash (Ertl, 2018): signatures whose match rate estimates weighted Jaccard similarity.

Weights are discrete levels, in this case counts. Each level of each element is a rate-1 Poisson
process whose points are assigned to random signature slots, and each slot keeps its minimum arrival
time. The processes are nested: a range of levels is treated as one process and is split in two only
if its first point arrives early enough to affect the signature. As a result, high-weight elements
cost little more than low-weight ones.
"""

import math

import numpy as np

from landledger.llm.arrays import GOLDEN_GAMMA, mix64, expand_runs
from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

_SLOT_BITS = np.uint64(24)
_SLOT_MASK = np.uint64((1 << 24) - 1)


def _exponential_variates(bits: np.ndarray) -> np.ndarray:
    """Convert the upper 40 random bits to exponential variates."""
    return -np.log(((bits >> _SLOT_BITS).view(np.int64) + 0.5) * 2.0**-40)


def _derive_seeds(
    elements: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return mix64(elements + (low + (high << 32)).view(np.uint64) * GOLDEN_GAMMA)


def _split_to_single_levels(
    elements: np.ndarray, weights: np.ndarray, cutoffs: np.ndarray
) -> tuple:
    """Return the element index, seed and first arrival time of each level within its cutoff."""
    # The initial ranges are (0, 1], (1, 2], (2, 4] and so on, until the weight is covered.
    element_idx, exponent = expand_runs(np.frexp(weights - 1)[1] + 1)
    low, high = (1 << exponent) >> 1, 1 << exponent
    time = np.zeros(len(element_idx))
    inherits_point = np.zeros(len(element_idx), bool)
    leaves = []
    while len(element_idx):
        seeds = _derive_seeds(elements[element_idx], low, high)
        time = np.where(
            inherits_point, time, time + _exponential_variates(seeds) / (high - low)
        )
        is_relevant = (low < weights[element_idx]) & (time <= cutoffs[element_idx])
        leaf_idx = np.flatnonzero(is_relevant & (high - low == 1))
        split_idx = np.flatnonzero(is_relevant & (high - low > 1))
        leaves.append((element_idx[leaf_idx], seeds[leaf_idx], time[leaf_idx]))
        # One half inherits the range's first point; the other half's first point arrives later.
        mid = (low[split_idx] + high[split_idx]) >> 1
        in_lower = (seeds[split_idx] & np.uint64(1)).astype(bool)
        low = np.append(low[split_idx], mid)
        high = np.append(mid, high[split_idx])
        element_idx = np.tile(element_idx[split_idx], 2)
        time = np.tile(time[split_idx], 2)
        inherits_point = np.append(in_lower, ~in_lower)
    return tuple(map(np.concatenate, zip(*leaves)))


def compute_signatures(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return one signature of ``num_slots`` 32-bit values per bag.

    Args:
        bag_ids: Each entry's bag index. Bags are numbered from 0 and must be non-empty.
        elements: Each entry's unsigned 64-bit hash, unique within its bag.
        weights: Each entry's positive count.
        num_slots: The signature length.
    """
    total_weights = np.bincount(bag_ids, weights)
    min_times = np.full((len(total_weights), num_slots), np.inf)
    # Points later than every slot's minimum cannot change the signature. This cutoff is enough
    # for 95% of bags; the rest are retried with a larger one.
    cutoffs = num_slots * (math.log(num_slots) + 3) / total_weights
    while len(bag_ids):
        element_idx, seeds, time = _split_to_single_levels(
            elements, weights, cutoffs[bag_ids]
        )
        level_bags, num_drawn = bag_ids[element_idx], 0
        while len(level_bags):
            num_steps = 1 + num_drawn // 2
            steps = np.arange(num_drawn, num_drawn + num_steps, dtype=np.uint64)[
                :, None
            ]
            bits = mix64(seeds + steps * GOLDEN_GAMMA)
            times = np.vstack((time, _exponential_variates(bits)))
            for step in range(num_steps):
                times[step + 1] += times[step]
            slots = ((bits & _SLOT_MASK) * np.uint64(num_slots) >> _SLOT_BITS).view(
                np.int64
            )
            np.minimum.at(
                min_times.ravel(),
                (level_bags * num_slots + slots).ravel(),
                times[:-1].ravel(),
            )
            active = np.flatnonzero(times[-1] <= cutoffs[level_bags])
            level_bags = level_bags[active]
            seeds = seeds[active]
            time = times[-1, active]
            num_drawn = num_drawn + num_steps
        needs_retry = (min_times.max(axis=1) > cutoffs)[bag_ids]
        bag_ids = bag_ids[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        cutoffs *= 2
    return min_times.astype(np.float32).view(np.uint32)
