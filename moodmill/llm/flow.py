"""A minimum-cost flow solver for moving supplies from sources to sinks of limited capacity."""

from __future__ import annotations

import numpy as np


def min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the optimal flow from each source to each sink, given integer unit costs ``costs[source, sink]``.

    Uses the successive shortest path algorithm. An augmenting path may cancel earlier flow, so the
    result is optimal even where a greedy assignment is not.
    """
    excess = np.array(supplies, np.int64)
    spare_capacity = np.array(capacities, np.int64)
    if excess.sum() > spare_capacity.sum():
        raise ValueError(
            f"a capacity of {spare_capacity.sum()} cannot take {excess.sum()}"
        )
    flow = np.zeros(costs.shape, np.int64)
    while excess.any():
        sources, sinks = _shortest_path(excess > 0, spare_capacity > 0, costs, flow > 0)
        reverse_edges = sources[:-1], sinks[1:]
        bottleneck = min(
            excess[sources[-1]], spare_capacity[sinks[0]], *flow[reverse_edges]
        )
        flow[sources, sinks] += bottleneck
        flow[reverse_edges] -= bottleneck
        excess[sources[-1]] -= bottleneck
        spare_capacity[sinks[0]] -= bottleneck
    return flow


def _shortest_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    costs: np.ndarray,
    has_flow: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the cheapest augmenting path with Bellman-Ford and return its sources and sinks in reverse order."""
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(len(has_capacity), np.inf)
    prev_sink = np.full(len(has_supply), -1)
    prev_source = np.full(len(has_capacity), -1)
    relaxed = has_supply
    while relaxed.any():
        forward = source_dist[:, None] + costs
        prev_source = np.where(
            forward.min(axis=0) < sink_dist, forward.argmin(axis=0), prev_source
        )
        sink_dist = forward.min(axis=0)
        backward = np.where(has_flow, sink_dist - costs, np.inf)
        relaxed = backward.min(axis=1) < source_dist
        prev_sink = np.where(relaxed, backward.argmin(axis=1), prev_sink)
        source_dist = np.minimum(source_dist, backward.min(axis=1))

    sources, sinks = [], []
    sink = np.where(has_capacity, sink_dist, np.inf).argmin()
    while sink >= 0:
        sinks.append(sink)
        sources.append(prev_source[sink])
        sink = prev_sink[sources[-1]]
    return np.array(sources), np.array(sinks)
