"""BagMinHash signatures (Ertl, 2018) for bags with integer weights.

Each unit of an element's weight has its own Poisson process, whose points are assigned to random
signature components; each component keeps its earliest point. Two bags share the processes of the
weight they have in common, so the probability that a component matches equals their weighted
Jaccard similarity.

The processes form a hierarchy. One process represents a range of weight units and is split in half
only if its first point arrives early enough to affect the signature. The cost per bag is therefore
about one draw per element plus ``m log m`` points for ``m`` components, regardless of the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from shopquay.llm.arrays import combine_hashes, lengths_to_run_ids, ranges

# With this margin, 90% of bags have all components filled within the initial time horizon.
_HORIZON_MARGIN = 2.5


def compute_bag_signatures(
    bag_ids: np.ndarray,
    element_hashes: np.ndarray,
    weights: np.ndarray,
    signature_size: int,
) -> np.ndarray:
    """Compute one row of ``signature_size`` 16-bit components per bag, independent of other bags.

    Bag ``bag_ids[i]`` contains ``element_hashes[i]`` with positive weight ``weights[i]``. Bags must
    be numbered from 0 and non-empty. Points are sampled up to a time horizon, which doubles for
    bags that still have an empty component.
    """
    horizons = (
        signature_size
        * (math.log(signature_size) + _HORIZON_MARGIN)
        / np.bincount(bag_ids, weights)
    )
    min_times = np.full(len(horizons) * signature_size, np.inf)
    signatures = np.zeros(len(min_times), "<u2")
    while len(bag_ids):
        time_limits = horizons[bag_ids]
        for element_idx, times, point_hashes in _generate_points(
            *_init_unit_processes(element_hashes, weights, time_limits), time_limits
        ):
            component_idx = bag_ids[element_idx] * signature_size + (
                (point_hashes & 0xFFFF) * signature_size >> 16
            ).view(np.int64)
            np.minimum.at(min_times, component_idx, times)
            is_earliest = min_times[component_idx] == times
            signatures[component_idx[is_earliest]] = point_hashes[is_earliest] >> 16
        is_incomplete = np.isinf(min_times).reshape(-1, signature_size).any(1)[bag_ids]
        bag_ids = bag_ids[is_incomplete]
        element_hashes = element_hashes[is_incomplete]
        weights = weights[is_incomplete]
        horizons *= 2
    return signatures.reshape(-1, signature_size)


def _init_unit_processes(
    element_hashes: np.ndarray, weights: np.ndarray, time_limits: np.ndarray
) -> list[np.ndarray]:
    """Return the element index, seed and first arrival of each weight unit within its time limit.

    The top-level processes cover the units (0, 1], (1, 2], (2, 4], (4, 8] and so on. When one is
    split, a uniformly chosen half inherits its first point, and the other half adds an exponential
    waiting time to it.
    """
    num_levels = 1 + np.frexp(weights - 1)[1]
    element_idx = lengths_to_run_ids(num_levels)
    level = ranges(0, num_levels)
    lower_bounds = 1 << level >> 1
    widths = np.maximum(lower_bounds, 1)
    seeds = combine_hashes(element_hashes[element_idx], level + 1)
    times = _exponential_waiting_times(seeds) / widths
    unit_processes = []
    while len(element_idx):
        is_active = (times <= time_limits[element_idx]) & (
            lower_bounds < weights[element_idx]
        )
        leaf_idx = np.flatnonzero(is_active & (widths == 1))
        unit_processes.append((element_idx[leaf_idx], seeds[leaf_idx], times[leaf_idx]))
        parent_idx = np.flatnonzero(is_active & (widths > 1)).repeat(2)
        child_side = np.arange(len(parent_idx)) % 2
        needs_new_point = (seeds[parent_idx] & 1) != child_side
        element_idx = element_idx[parent_idx]
        widths = widths[parent_idx] // 2
        lower_bounds = lower_bounds[parent_idx] + child_side * widths
        seeds = combine_hashes(seeds[parent_idx], child_side + 1)
        times = (
            times[parent_idx]
            + needs_new_point * _exponential_waiting_times(seeds) / widths
        )
    return [np.concatenate(column) for column in zip(*unit_processes, strict=True)]


def _generate_points(
    element_idx: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    time_limits: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element indices, times and hashes of all unit-process points within their limits."""
    num_drawn = 0
    while len(element_idx):
        batch_size = 1 + num_drawn // 2
        point_hashes = combine_hashes(
            seeds, np.arange(num_drawn + 1, num_drawn + batch_size + 1)[:, None]
        )
        arrivals = np.vstack([times, _exponential_waiting_times(point_hashes)]).cumsum(
            0
        )
        is_within_limit = arrivals <= time_limits[element_idx]
        point_idx = np.flatnonzero(is_within_limit[:-1])
        yield np.tile(element_idx, batch_size).take(point_idx), arrivals.take(
            point_idx
        ), point_hashes.take(point_idx)
        active_idx = np.flatnonzero(is_within_limit[-1])
        element_idx = element_idx[active_idx]
        seeds = seeds[active_idx]
        times = arrivals[-1, active_idx]
        num_drawn += batch_size


def _exponential_waiting_times(hashes: np.ndarray) -> np.ndarray:
    """Derive exponential waiting times with mean 1 from the upper 32 bits of each hash."""
    return -np.log(((hashes >> 32).view(np.int64) + 0.5) / 2**32)
